"""Where deaths gather: cells that adapt to density, and parts of a map that chance does not explain."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.operators.heat import MAP_CELLS, bin_points, count_cells, map_grid
from dropzone.plans.common import distinct_rows, load
from dropzone.plans.heat_maps import death_cells, kill_points

MOST_DEATHS = 50
MOST_DEPTH = 12
FALSE_ALARMS = 0.05


def adaptive_heat_cells(spark: SparkSession, root: str, most: int = MOST_DEATHS, depth: int = MOST_DEPTH) -> DataFrame:
    """Death map whose squares are split in four until none holds more than ``most`` deaths, or ``depth`` times.

    Deaths are counted once in the smallest squares. Their counts, which no
    longer grow with the data, are then added up for every depth; a square
    stays whole if it holds few enough and the one around it does not.
    """
    kills = load(spark, root, "kill_events").select("map_code", "victim_x", "victim_y")
    smallest = count_cells(bin_points(kill_points(kills, load(spark, root, "maps")), map_grid(1 << depth)))
    every = smallest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    larger = [F.expr(f"shiftright({c}, {depth} - depth)").alias(c) for c in ("cx", "cy")]
    squares = every.select("map_code", "depth", *larger, "n").groupBy("map_code", "depth", "cx", "cy").agg(F.sum("n").alias("n"))
    # the four squares of one larger square
    around = F.sum("n").over(Window.partitionBy("map_code", "depth", F.expr("cx div 2"), F.expr("cy div 2")))
    split = (F.col("depth") == 0) | (around > most)
    whole = (F.col("n") <= most) | (F.col("depth") == depth)
    return squares.withColumn("split", split).where(F.col("split") & whole).select("map_code", "depth", "cx", "cy", "n")


def binomial_tail(hits: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of at least ``hits`` in ``trials``, by the continued fraction of the incomplete beta function."""
    a, b, x = np.maximum(hits, 1).astype(float), trials - np.maximum(hits, 1) + 1.0, chance.astype(float)
    swap = x >= (a + 1) / (a + b + 2)  # the fraction converges fast on one side of the mean
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(gamma(a + b) - gamma(a) - gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    c, d = np.ones_like(a), 1 / (1 - (a + b) * x / (a + 1))
    value, step, m = d, np.full_like(a, 2), 0
    while np.abs(step - 1).max(initial=0) > 1e-14:
        m += 1
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            c, d = 1 + term / c, 1 / (1 + term * d)
            step = c * d
            value = value * step
    return np.where(hits < 1, 1.0, np.clip(np.where(swap, 1 - front * value, front * value), 0, 1))


def significant_hotspots(spark: SparkSession, root: str, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Cells around which more players die than an even spread explains, with at most ``false_alarms`` of them by chance.

    An area is a cell and its neighbours within the grid. Its deaths are
    compared with those of equally likely cells, and the Benjamini-Hochberg
    rule draws the line over all cells of a map, empty ones included. Exact
    copies of a death count once. ``excess`` is the ratio to the expected deaths.
    """
    kills = distinct_rows(load(spark, root, "kill_events")).select("map_code", "victim_x", "victim_y")
    cells = death_cells(kills, load(spark, root, "maps"))
    side = F.sequence(F.lit(0), F.lit(MAP_CELLS - 1))
    grid = (
        cells.groupBy("map_code").agg(F.sum("n").alias("total")).withColumn("cx", F.explode(side)).withColumn("cy", F.explode(side))
    )
    offsets = F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)]))
    around = cells.withColumn("dx", offsets).withColumn("dy", offsets)
    areas = around.groupBy("map_code", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")).agg(
        F.sum("n").alias("deaths")
    )
    wide = lambda c: F.when(F.col(c).isin(0, MAP_CELLS - 1), 2).otherwise(3)
    share = wide("cx") * wide("cy") / F.lit(float(MAP_CELLS**2))
    every = grid.join(areas, ["map_code", "cx", "cy"], "left").select(
        "map_code", "cx", "cy", "total", F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"), share.alias("share")
    )

    @F.pandas_udf("double")
    def tail(deaths: pd.Series, total: pd.Series, share: pd.Series) -> pd.Series:
        return pd.Series(binomial_tail(deaths.to_numpy(), total.to_numpy(), share.to_numpy()))

    on_map = Window.partitionBy("map_code")  # the cells of one grid
    ranked = every.withColumn("p", tail("deaths", "total", "share")).withColumn("rank", F.row_number().over(on_map.orderBy("p")))
    passed = F.when(F.col("p") <= false_alarms * F.col("rank") / MAP_CELLS**2, F.col("p"))
    return ranked.withColumn("limit", F.max(passed).over(on_map)).where("p <= limit").select(
        "map_code", "cx", "cy", "deaths", (F.col("deaths") / (F.col("total") * F.col("share"))).alias("excess")
    )


# Jobs of this module, each a function of (spark, data root).
JOBS = ("adaptive_heat_cells", "significant_hotspots")
