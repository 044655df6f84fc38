"""Exact nearest-neighbour join from points to stands, at any distance and without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import GLOBAL_BBOX, SERVICE_BBOX, BoundingBox
from ridedemand.functions.geo import haversine_sql, in_bbox, is_finite
from ridedemand.operators.stand_grid import (
    build_broadcast_grid,
    build_shuffled_grid,
    tile_size,
)

MAX_BROADCAST_STANDS = 20_000

# Spark interprets lambdas but generates code for plain expressions, which is several times faster.
# A grid cell's first candidates are therefore unrolled, and only the rare overflow uses a lambda.
_COMPILED_CANDIDATES = 6
_CANDIDATES_TYPE = "array<struct<id: string, latitude: double, longitude: double>>"


def stands_with_coordinates(stands: DataFrame) -> DataFrame:
    """Return the id and coordinates of every stand with a finite latitude and longitude."""
    has_coordinates = is_finite("latitude") & is_finite("longitude")
    return stands.filter(has_coordinates).select("id", "latitude", "longitude")


class StandLocator:
    """Finds each point's ``k`` nearest stands by haversine distance, breaking ties by smallest id.

    The coverage area is ``box``, or the whole globe if ``worldwide`` is set. Stands may be
    anywhere in either case. With ``tolerance_km``, the search is approximate: it evaluates a
    single stand per point, which may be up to that much farther away than the nearest.

    Each point is joined to its grid cell and compared only with that cell's few candidates. With
    up to ``max_broadcast_stands`` stands the grid is broadcast, so points are not shuffled and
    hotspots cause no skew. Above that threshold, the grid is built and joined using shuffles.
    """

    def __init__(
        self,
        stands: DataFrame,
        k: int = 1,
        box: BoundingBox = SERVICE_BBOX,
        worldwide: bool = False,
        tolerance_km: float = 0.0,
        max_broadcast_stands: int = MAX_BROADCAST_STANDS,
    ) -> None:
        if k < 1 or (tolerance_km and (k > 1 or worldwide)):
            raise ValueError(
                "k must be at least 1, and a tolerance needs k = 1 within a box"
            )
        self._k, self._tile = k, tile_size(tolerance_km)
        self._compiled = min(
            _COMPILED_CANDIDATES + 2 * (k - 1), 2 * _COMPILED_CANDIDATES
        )
        self._area = GLOBAL_BBOX if worldwide else box
        self._stands = stands_with_coordinates(stands)
        collected_stands = self._stands.limit(max_broadcast_stands + 1).toArrow()
        self.has_placed_stands = len(collected_stands) > 0
        self._broadcast_grid = None
        if 0 < len(collected_stands) <= max_broadcast_stands:
            self._broadcast_grid = build_broadcast_grid(
                stands.sparkSession, collected_stands, k, box, worldwide, self._tile
            )

    def nearest(
        self, points: DataFrame, lat: str, lon: str, prefix: str = "stand"
    ) -> DataFrame:
        """Add the nearest stand to every row as ``<prefix>_id`` and ``<prefix>_distance_km``.

        Both are null if the point is outside the coverage area or no stand has coordinates.
        """
        unrolled_sql, overflow_sql = self._measured_candidates(lat, lon)
        exact_sql = f"least({unrolled_sql}, if(size(candidates) > {self._compiled}, array_min({overflow_sql}), NULL))"
        approx_sql = _candidate_distance_sql("candidates[0]", lat, lon)
        nearest_sql = approx_sql if self._tile and self.has_placed_stands else exact_sql
        nearest_stand = F.when(in_bbox(lat, lon, self._area), F.expr(nearest_sql))
        matched_df = self._with_candidates(points, lat, lon).withColumn(
            "best", nearest_stand
        )
        result_df = matched_df.selectExpr(
            "*", f"best.id AS {prefix}_id", f"best.km AS {prefix}_distance_km"
        )
        return result_df.drop("candidates", "best")

    def ranked(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Return up to ``k`` rows per point, one for each of its nearest stands.

        Each row has ``stand_rank``, ``stand_id`` and ``stand_distance_km``.
        """
        unrolled_sql, overflow_sql = self._measured_candidates(lat, lon)
        # Skip the null placeholders for missing candidates, which sort first.
        start_sql = f"greatest({self._compiled} - size(candidates), 0) + 1"
        top_k_sql = f"slice(sort_array(array({unrolled_sql}) || {overflow_sql}), {start_sql}, {self._k})"
        return (
            self._with_candidates(
                points.filter(in_bbox(lat, lon, self._area)), lat, lon
            )
            .withColumn("candidates", F.expr(top_k_sql))
            .selectExpr("*", "posexplode_outer(candidates) AS (i, best)")
            .filter("best IS NOT NULL")
            .selectExpr(
                "*",
                "i + 1 AS stand_rank",
                "best.id AS stand_id",
                "best.km AS stand_distance_km",
            )
            .drop("candidates", "i", "best")
        )

    def _measured_candidates(self, lat: str, lon: str) -> tuple[str, str]:
        """Build distance SQL: a null-padded list of unrolled candidates and an array of the rest."""
        unrolled_sql = ", ".join(
            f"if(size(candidates) > {i}, {_candidate_distance_sql(f'candidates[{i}]', lat, lon)}, NULL)"
            for i in range(self._compiled)
        )
        overflow_sql = f"slice(candidates, {self._compiled + 1}, size(candidates))"
        return (
            unrolled_sql,
            f"transform({overflow_sql}, stand -> {_candidate_distance_sql('stand', lat, lon)})",
        )

    def _with_candidates(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        if not self.has_placed_stands:
            return points.withColumn("candidates", F.lit(None).cast(_CANDIDATES_TYPE))
        grid = self._broadcast_grid
        if grid is None:
            points_in_area = points.filter(in_bbox(lat, lon, self._area))
            grid = build_shuffled_grid(
                self._stands, self._k, self._area, self._tile, points_in_area, lat, lon
            )
        return grid.attach(points, lat, lon)


def _candidate_distance_sql(stand_sql: str, lat: str, lon: str) -> str:
    """Build SQL for a candidate's (km, id) struct, which sorts by distance and then by id."""
    distance_sql = haversine_sql(
        lat, lon, f"{stand_sql}.latitude", f"{stand_sql}.longitude"
    )
    return f"named_struct('km', {distance_sql}, 'id', {stand_sql}.id)"
