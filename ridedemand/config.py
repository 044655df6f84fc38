"""Default settings for the service area, schedule and demand model."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (
            -90 <= self.south <= self.north <= 90
            and -180 <= self.west <= self.east <= 180
        ):
            raise ValueError(f"not an area on the globe: {self}")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the gradient-boosted trees.

    Training runs one Spark job per tree level, so ``rows_per_task`` must be large enough to
    amortize task launch overhead. The setting never drops rows, but each task draws its own
    subsample, so it affects reproducibility just as ``seed`` does.
    """

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = 42
    max_bins: int = 256
    rows_per_task: int = 50_000


# The service area. Pickups outside it are not counted.
SERVICE_BBOX = BoundingBox(south=37.4, north=37.7, west=126.8, east=127.2)
GLOBAL_BBOX = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)

# Each service day starts at 02:00 local time, when the previous 24 hours are aggregated.
LOCAL_ZONE = "Asia/Seoul"
LOOKBACK_HOURS = 24
SERVICE_DAY_START_HOUR = 2

DEFAULT_MODEL = ModelSettings()
