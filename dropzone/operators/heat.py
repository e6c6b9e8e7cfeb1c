"""Heat maps: bin positions on a per-map grid, count cells, scale to levels.

The pipeline is ``project points -> filter extent -> bin -> count -> scale``.
Counting is a hash aggregation with a partial (map-side) count before the
shuffle, so a hot cell or a hot match costs one pre-aggregated row per task
rather than a skewed partition. Scaling works on the counted cells, which are
bounded by maps x cells (at most 4,096 per map on the 64 x 64 grid).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions.grid import Grid, cell_of, in_extent

MAP_CELLS = 64  # cells per side of the standard map grid


def map_grid(cells: int = MAP_CELLS) -> Grid:
    """Square grid over each map, sized by the row's ``extent_cm`` column."""
    return Grid.square("extent_cm", cells)


def filter_extent(points: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """Keep points that lie inside the grid (null and NaN coordinates drop)."""
    return points.where(in_extent(x, y, grid))


def bin_points(points: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """Drop unplaceable points and add the cell columns ``cx``, ``cy``."""
    cx, cy = cell_of(x, y, grid)
    return filter_extent(points, grid, x, y).withColumn("cx", cx).withColumn("cy", cy)


def count_cells(
    binned: DataFrame,
    keys: Sequence[str] = ("map_code",),
    distinct_col: str | None = None,
) -> DataFrame:
    """Events per layer key and cell: ``(*keys, cx, cy, n)``, occupied cells only.

    With ``distinct_col`` the count is of distinct values of that column.
    """
    n: Column = F.countDistinct(distinct_col) if distinct_col else F.count(F.lit(1))
    return binned.groupBy(*keys, "cx", "cy").agg(n.cast("long").alias("n"))


def scale_intensity(cells: DataFrame, keys: Sequence[str] = ("map_code",)) -> DataFrame:
    """Add ``level = 1 + (254 * n) div peak`` with ``peak`` the largest ``n`` per layer.

    Occupied cells get 1..255 and 0 stays free for empty pixels. The peak
    comes from a window over the layer's cells; a layer holds at most one
    grid's worth of cells, so each window partition stays small.
    """
    peak = F.max("n").over(Window.partitionBy(*keys))
    return (
        cells.withColumn("_peak", peak)
        .withColumn("level", F.expr("CAST(1 + (254 * n) div _peak AS INT)"))
        .drop("_peak")
    )


def heatmap(
    points: DataFrame,
    grid: Grid,
    keys: Sequence[str] = ("map_code",),
    distinct_col: str | None = None,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Per-layer heat table ``(*keys, cx, cy, n, level)`` from positioned points."""
    cells = count_cells(bin_points(points, grid, x, y), keys, distinct_col)
    return scale_intensity(cells, keys)


def project_points(raw: DataFrame, layer: str, x: str, y: str, event_id: str | None = None) -> DataFrame:
    """Typed ``(event_id, layer, x, y)`` points from raw records.

    Coordinates are cast with ``try_cast`` so unparseable text becomes null
    (and the point is dropped by :func:`filter_extent`); rows without a
    layer, or with an empty one, are dropped.
    """
    cols = [F.col(event_id).alias("event_id")] if event_id else []
    pts = raw.select(
        *cols,
        F.col(layer).cast("string").alias("layer"),
        F.col(x).try_cast("double").alias("x"),
        F.col(y).try_cast("double").alias("y"),
    )
    return pts.where(F.col("layer").isNotNull() & (F.col("layer") != ""))
