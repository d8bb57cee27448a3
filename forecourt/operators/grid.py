"""Radius search on a hierarchical spatial grid, using bounding boxes to avoid pairwise comparison.

Space is partitioned into cubes. Level 0 cubes, called cells, have the search radius as their
diagonal, so all points in a cell are within the radius of each other. Each further level subdivides
the cubes. A `box` holds the bounding box of a cube's points, their count and one sample point.

A search pairs each `origin` with the few neighbouring boxes. If a box lies only partly within the
radius and can still affect the result, the search continues with its child boxes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import arc_to_chord_km, distance_km
from forecourt.operators.relational import skew_aware_join
from forecourt.session import materialize

# At this level the cube size is below the precision of the coordinates.
MAX_GRID_LEVEL = 14

_SPLITS_PER_AXIS = 8
_AXES = ("x", "y", "z")

# Safety margin around the radius, so that rounding errors never decide a bounding box check.
_TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class SpatialGrid:
    """Spatial index for the search radius `reach_km`. Point DataFrames need a `place` column."""

    reach_km: float

    def cube(self, point_column: str = "place", level: int = 0) -> Column:
        """Return the grid coordinates of the cube that contains the point at the given level."""
        cell_side = (arc_to_chord_km(self.reach_km) - 2 * _TOLERANCE_KM) / math.sqrt(3)
        cube_side = cell_side / _SPLITS_PER_AXIS**level
        return F.struct(
            *[
                F.floor(F.col(point_column)[axis] / cube_side).alias(axis)
                for axis in _AXES
            ]
        )

    def boxes_around(self, points: DataFrame) -> DataFrame:
        """Pair each distinct point (`origin`) with the `cube` and `box` of each candidate cell."""
        points = points.select("place").distinct()
        boxes = points.groupBy(self.cube().alias("cube")).agg(
            _bounding_box().alias("box")
        )
        offsets_sql = ", ".join(
            f"struct{offset}" for offset in product(range(-2, 3), repeat=3)
        )
        neighbour_cell = F.struct(
            *[(F.col("cube")[axis] + F.col(axis)).alias(axis) for axis in _AXES]
        )
        # Spark's size estimates ignore the neighbour fan-out, so hint a merge join to avoid a broadcast.
        neighbours = (
            boxes.select("*", F.expr(f"inline(array({offsets_sql}))").alias(*_AXES))
            .select("cube", "box", neighbour_cell.alias("origin_cell"))
            .hint("merge")
        )
        origins = points.toDF("origin").withColumn("origin_cell", self.cube("origin"))
        return origins.join(neighbours, "origin_cell").filter(self._touches_box())

    def smaller_boxes(
        self, pairs: DataFrame, points: DataFrame, level: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Replace each pair's box at `level` with the child boxes of points with matching `keys`."""
        cube_columns = (
            self.cube(level=level).alias("cube"),
            self.cube(level=level + 1).alias("smaller"),
        )
        child_boxes = points.groupBy(*keys, *cube_columns).agg(
            _bounding_box().alias("box")
        )
        child_pairs = skew_aware_join(
            pairs.drop("box"), child_boxes, [*keys, "cube"]
        ).filter(self._touches_box())
        return child_pairs.drop("cube").withColumnRenamed("smaller", "cube")

    def covers_box(self) -> Column:
        """Check whether `box` lies entirely within the search radius of `origin`."""
        return (
            _chord_distance_to_box("high", "low")
            <= arc_to_chord_km(self.reach_km) - _TOLERANCE_KM
        )

    def _touches_box(self) -> Column:
        return (
            _chord_distance_to_box("low", "high")
            <= arc_to_chord_km(self.reach_km) + _TOLERANCE_KM
        )

    def linked_cells(self, points: DataFrame) -> DataFrame:
        """Return the cell pairs (`a` < `b`) that have points within the radius of each other.

        The search for a pair stops as soon as a point in one cell is within the radius of a sample
        point in the other.
        """
        points = points.select("place").distinct()
        candidates = (
            self.boxes_around(points)
            .withColumns({"a": F.col("origin_cell"), "b": F.col("cube")})
            .filter(F.col("a") < F.col("b"))
        )
        is_sample_in_radius = (
            distance_km(F.col("origin"), F.col("box.sample")) <= self.reach_km
        )
        edges = []
        for level in range(MAX_GRID_LEVEL + 1):
            candidates = materialize(
                candidates.withColumn("is_link", is_sample_in_radius)
            )
            edges.append(candidates.filter("is_link").select("a", "b").distinct())
            candidates = skew_aware_join(
                candidates.filter(F.col("box.places") > 1),
                edges[-1],
                ["a", "b"],
                "left_anti",
            )
            if candidates.isEmpty():
                break
            candidates = self.smaller_boxes(candidates, points, level)
        return reduce(DataFrame.union, edges)


def _bounding_box() -> Column:
    point = F.col("place")
    return F.struct(
        *[F.min(point[axis]).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(point[axis]).alias(f"high_{axis}") for axis in _AXES],
        F.count("*").alias("places"),
        F.min("place").alias("sample"),
    )


def _chord_distance_to_box(first_bound: str, second_bound: str) -> Column:
    """Return the Euclidean distance from `origin` to `box`.

    Pass ("low", "high") for the minimum distance, or ("high", "low") for the maximum.
    """
    point, box = F.col("origin"), F.col("box")
    axis_distances = [
        F.greatest(
            box[f"{first_bound}_{axis}"] - point[axis],
            point[axis] - box[f"{second_bound}_{axis}"],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    return reduce(F.hypot, axis_distances)
