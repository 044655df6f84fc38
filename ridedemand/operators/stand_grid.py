"""Spatial grid indexes that map each square to the candidate nearest stands for its points.

A grid starts as one square covering the globe, with every stand as a candidate. Squares are then
subdivided 4x4, and each child keeps those of its parent's candidates that could still be among
the ``k`` nearest to some point within it. No other candidates are pruned, so a nearest-neighbour
search through the grid is exact at any distance.

Square sizes are powers of two. A square's centre is therefore exact in floating point and
unique across sizes, so it is used as the join key.

With a tolerance, a point has a single candidate: the stand nearest to the centre of its tile, the
largest square with a diagonal within the tolerance. By the triangle inequality, that stand is at
most one diagonal farther from the point than the true nearest stand.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.config import BoundingBox
from ridedemand.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridedemand.operators.ranking import top_k_per_group
from ridedemand.operators.skew import allow_skew_split
from ridedemand.runtime import stage_as_parquet

SQUARE_COLUMNS = ["square_latitude", "square_longitude"]

SPLIT_FACTOR = 4
GLOBE_DEGREES = 1024.0
FINEST_DEGREES = 2.0**-22

# Broadcast limits: the number of squares in the bounding box, and the total size of the candidates.
MAX_BROADCAST_SQUARES = 20_000
MAX_BROADCAST_BYTES = 32 << 20
# Each grid level covers a buffer this many squares wide around the bounding box.
BUFFER_SQUARES = 6

# A shuffled grid is refined until no square has more candidates, or to the finest size (3 cm).
TARGET_CANDIDATES = 64

# Margin, in degrees, that prevents rounding errors from excluding a square or a tied stand.
_TOLERANCE_DEGREES = 1e-7


@dataclass(frozen=True)
class StandGrid:
    """A spatial index of grid squares and their ``candidates``.

    ``sizes`` is ordered from the finest level, which covers ``box``, to the coarsest, which covers
    everything outside the finer levels' buffers. If ``tile`` is set, each square also has
    ``owners``: the index of the candidate assigned to each of its tiles, in row-major order.
    """

    squares: DataFrame
    sizes: list[float]
    box: BoundingBox
    tile: float | None = None

    def attach(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Add each point's ``candidates`` without dropping or duplicating rows."""
        box = self.box
        degrees_outside = (
            f"greatest({box.south}D - {lat}, {lat} - {box.north}D,"
            f" {box.west}D - {lon}, {lon} - {box.east}D)"
        )
        size_sql = f"{self.sizes[-1]}D"
        for finer_size in reversed(self.sizes[:-1]):
            size_sql = f"if({degrees_outside} <= {BUFFER_SQUARES * finer_size}D, {finer_size}D, {size_sql})"
        keyed_points = points.select("*", *_square_centre_columns(lat, lon, size_sql))
        joined = keyed_points.join(self.squares, SQUARE_COLUMNS, "left").drop(
            *SQUARE_COLUMNS
        )
        if not self.tile:
            return joined
        tiles_per_side = round(self.sizes[0] / self.tile)
        row, column = (
            f"pmod(floor({coord} / {self.tile}D), {tiles_per_side})"
            for coord in (lat, lon)
        )
        candidate_sql = (
            f"array(candidates[owners[int({row} * {tiles_per_side} + {column})]])"
        )
        return joined.withColumn("candidates", F.expr(candidate_sql)).drop("owners")


def tile_size(tolerance_km: float) -> float | None:
    """Return the tile side length in degrees, or None if no tile fits within the tolerance."""
    size = GLOBE_DEGREES / SPLIT_FACTOR
    while (
        size >= FINEST_DEGREES
        and 2 * _max_square_radius(size) * EARTH_RADIUS_KM > tolerance_km
    ):
        size /= SPLIT_FACTOR
    return size if size >= FINEST_DEGREES else None


def build_broadcast_grid(
    spark: SparkSession,
    stands: pa.Table,
    k: int,
    box: BoundingBox,
    worldwide: bool,
    tile: float | None,
) -> StandGrid | None:
    """Build a fine grid over ``box``, or return None if it would be too large to broadcast.

    The grid depends only on the stands, so points are looked up map-side, without a shuffle.
    A ``worldwide`` grid adds progressively coarser buffers around the box, and has no tiles.
    """
    # Among stands with identical coordinates, only the k smallest ids can ever be selected.
    sorted_stands = stands.sort_by("id")
    stands = sorted_stands.take(
        sorted_stands.to_pandas()
        .groupby(["latitude", "longitude"])
        .head(k)
        .index.values
    )
    max_candidates = MAX_BROADCAST_BYTES * len(stands) // stands.nbytes
    stand_vectors = _to_unit_vectors(
        np.column_stack([stands["latitude"], stands["longitude"]])
    )
    level = _Level.whole_globe(len(stands))
    area = (box.north - box.south) * (box.east - box.west)
    half_perimeter = (box.north - box.south) + (box.east - box.west)
    levels = []
    while (size := level.size / SPLIT_FACTOR) >= (tile or FINEST_DEGREES):
        if area / size**2 + half_perimeter / size > MAX_BROADCAST_SQUARES:
            break
        level = level.split(box, BUFFER_SQUARES if worldwide else 0).pruned(
            stand_vectors, k
        )
        levels = [level, *levels] if worldwide else [level]
        if sum(len(grid_level.members) for grid_level in levels) > max_candidates:
            return None

    members = np.concatenate([level.members for level in levels])
    offsets = np.concatenate([[0], *(level.counts for level in levels)]).cumsum()
    candidates = stands.to_struct_array().combine_chunks().take(members)
    candidate_lists = pa.ListArray.from_arrays(offsets, candidates)
    centres = np.concatenate([level.centres for level in levels])
    squares = pa.table(
        [*centres.T, candidate_lists], names=[*SQUARE_COLUMNS, "candidates"]
    )
    if tile:
        index_dtype = np.min_scalar_type(-level.counts.max())
        if (
            len(centres) * (level.size / tile) ** 2 * index_dtype.itemsize
            > MAX_BROADCAST_BYTES
        ):
            return None
        nearest_indices = level.owners(stand_vectors, tile, index_dtype)
        squares = squares.append_column("owners", pa.array(list(nearest_indices)))
    sizes = [level.size for level in levels]
    return StandGrid(F.broadcast(spark.createDataFrame(squares)), sizes, box, tile)


def build_shuffled_grid(
    stands: DataFrame,
    k: int,
    box: BoundingBox,
    tile: float | None,
    points: DataFrame,
    lat: str,
    lon: str,
) -> StandGrid:
    """Build a grid of the squares containing ``points``, using joins to scale to any stand count."""
    min_size = tile or FINEST_DEGREES
    occupied = stage_as_parquet(
        points.select(*_square_centre_columns(lat, lon, min_size)).distinct(), "grid"
    )
    # Start from the smallest squares that are still larger than the box: at most four intersect it.
    level = _Level.whole_globe(0)
    extent = max(box.north - box.south, box.east - box.west, min_size)
    while level.size == GLOBE_DEGREES or level.size / SPLIT_FACTOR > extent:
        level = level.split(box, belt=0)
    size = level.size
    centres = ", ".join(f"struct({y}D, {x}D)" for y, x in level.centres)
    candidates = top_k_per_group(stands, ["latitude", "longitude"], ["id"], k)
    pairs = candidates.select(
        "*", F.inline(F.expr(f"array({centres})")).alias(*SQUARE_COLUMNS)
    )
    while size > min_size:
        children = occupied.select(
            *_square_centre_columns(*SQUARE_COLUMNS, size / SPLIT_FACTOR)
        ).distinct()
        parents = children.select(
            F.struct(*SQUARE_COLUMNS).alias("child"),
            *_square_centre_columns(*SQUARE_COLUMNS, size),
        )
        size /= SPLIT_FACTOR
        child_candidates = pairs.join(parents, SQUARE_COLUMNS).select(
            *stands.columns, "child.*"
        )
        pairs = stage_as_parquet(_prune_candidates(child_candidates, size, k), "grid")
        if (
            pairs.groupBy(SQUARE_COLUMNS)
            .count()
            .where(F.col("count") > TARGET_CANDIDATES)
            .isEmpty()
        ):
            break
    if tile:
        tiles = occupied.select(
            F.struct(*SQUARE_COLUMNS).alias("child"),
            *_square_centre_columns(*SQUARE_COLUMNS, size),
        )
        child_candidates = pairs.join(tiles, SQUARE_COLUMNS).select(
            *stands.columns, "child.*"
        )
        centre_distance = haversine_km(*SQUARE_COLUMNS, "latitude", "longitude")
        pairs = top_k_per_group(
            child_candidates, SQUARE_COLUMNS, [centre_distance, "id"]
        )
        size = tile
    candidate_lists = pairs.groupBy(SQUARE_COLUMNS).agg(
        F.collect_list(F.struct(*stands.columns)).alias("candidates")
    )
    return StandGrid(allow_skew_split(candidate_lists), [size], box)


def _square_centre_columns(lat: str, lon: str, size: str | float) -> list[Column]:
    return [
        F.expr(f"(floor({coord} / double({size})) + 0.5D) * double({size}) AS {name}")
        for name, coord in zip(SQUARE_COLUMNS, (lat, lon))
    ]


def _prune_candidates(pairs: DataFrame, size: float, k: int) -> DataFrame:
    """Drop stands more than one diagonal farther from a square's centre than its k-th nearest."""
    with_distance = pairs.withColumn(
        "km", haversine_km(*SQUARE_COLUMNS, "latitude", "longitude")
    )
    distances = with_distance.select(*SQUARE_COLUMNS, "km")
    if k == 1:
        kth_nearest = distances.groupBy(SQUARE_COLUMNS).min("km")
    else:
        kth_nearest = (
            top_k_per_group(distances, SQUARE_COLUMNS, ["km"], k)
            .groupBy(SQUARE_COLUMNS)
            .max("km")
        )
    diagonal_km = 2 * float(_max_square_radius(size)) * EARTH_RADIUS_KM
    bounds = allow_skew_split(kth_nearest.toDF(*SQUARE_COLUMNS, "kth_km"))
    within_bounds = with_distance.join(bounds, SQUARE_COLUMNS).where(
        F.col("km") <= F.col("kth_km") + diagonal_km
    )
    return within_bounds.select(pairs.columns)


@dataclass(frozen=True)
class _Level:
    """One grid level. Square i's candidates are the next ``counts[i]`` stand indices in ``members``."""

    size: float
    centres: np.ndarray
    counts: np.ndarray
    members: np.ndarray

    @classmethod
    def whole_globe(cls, num_stands: int) -> "_Level":
        return cls(
            GLOBE_DEGREES,
            np.zeros((1, 2)),
            np.array([num_stands]),
            np.arange(num_stands),
        )

    def split(self, box: BoundingBox, belt: int) -> "_Level":
        """Return the children within ``belt`` squares of ``box``, with their parents' candidates."""
        size = self.size / SPLIT_FACTOR
        offsets = (np.arange(SPLIT_FACTOR) + 0.5) * size - self.size / 2
        children = self.centres[:, None, :] + [
            (dlat, dlon) for dlat in offsets for dlon in offsets
        ]
        degrees_outside = np.maximum(
            (box.south, box.west) - children, children - (box.north, box.east)
        )
        in_range = (
            degrees_outside.max(axis=2) <= (belt + 0.5) * size + _TOLERANCE_DEGREES
        )
        parents = in_range.nonzero()[0]
        candidate_lists = np.split(self.members, self.counts.cumsum())
        members = np.concatenate([candidate_lists[parent] for parent in parents])
        return _Level(size, children[in_range], self.counts[parents], members)

    def pruned(self, stand_vectors: np.ndarray, k: int) -> "_Level":
        """Prune candidates that are dominated by at least ``k`` others across a whole square.

        A closer stand dominates a candidate if their bisecting plane does not intersect the square's
        bounding sphere: the filtering test of Kanungo et al. (2002), on unit vectors. Any choice of
        reference stands is correct; those nearest the centre prune the most.
        """
        square_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        similarity = (
            _to_unit_vectors(self.centres)[square_idx] * stand_vectors[self.members]
        ).sum(axis=1)
        order = np.lexsort((-similarity, square_idx))
        members = self.members[order]
        similarity = similarity[order]
        candidate_vectors = stand_vectors[members]
        ends = self.counts.cumsum()
        dominator_counts = np.zeros(len(members), int)
        radius = _max_square_radius(self.size, self.centres[:, 0])[square_idx]
        for rank in range(k + 3):
            reference_idx = np.minimum(ends - self.counts + rank, ends - 1)[square_idx]
            chord_length = np.linalg.norm(
                candidate_vectors[reference_idx] - candidate_vectors, axis=1
            )
            dominator_counts += (
                similarity[reference_idx] - similarity > radius * chord_length + 1e-14
            )
        keep_mask = dominator_counts < k
        return _Level(
            self.size,
            self.centres,
            np.bincount(square_idx[keep_mask]),
            members[keep_mask],
        )

    def owners(
        self, stand_vectors: np.ndarray, tile: float, index_dtype: np.dtype
    ) -> np.ndarray:
        """Return, for each square, the index of the candidate nearest to each tile's centre."""
        offsets = np.arange(tile / 2, self.size, tile) - self.size / 2
        nearest_indices = np.zeros(
            (len(self.counts), len(offsets), len(offsets)), index_dtype
        )
        starts = self.counts.cumsum() - self.counts
        for count in np.unique(self.counts[self.counts > 1]):
            squares = np.flatnonzero(self.counts == count)
            candidate_vectors = stand_vectors[
                self.members[starts[squares, None] + np.arange(count)]
            ]
            x, y, z = np.moveaxis(candidate_vectors, 2, 0)[:, :, None, :]
            lat, lon = np.radians(self.centres[squares].T[:, :, None] + offsets)[
                ..., None
            ]
            equatorial_component = np.cos(lon) * x + np.sin(lon) * y
            for row in range(len(offsets)):
                row_lat = lat[:, row, None]
                similarity = (
                    np.cos(row_lat) * equatorial_component + np.sin(row_lat) * z
                )
                nearest_indices[squares, row] = similarity.argmax(axis=2)
        return nearest_indices.reshape(len(self.counts), -1)


def _max_square_radius(size: float, latitude: np.ndarray | float = 0.0) -> np.ndarray:
    """Return an upper bound, in radians, on the distance from a square's centre to its corners."""
    max_lon_scale = np.cos(np.radians(np.maximum(np.abs(latitude) - size / 2, 0)))
    return np.radians(np.hypot(1, max_lon_scale) * size / 2 + _TOLERANCE_DEGREES)


def _to_unit_vectors(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
