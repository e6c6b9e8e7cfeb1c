"""Path length along time-ordered position samples, split into time buckets.

Consecutive-sample distances are summed inside each (key, bucket) with a
window, and the step between the last sample of one bucket and the first of
the next is added from one summary row per bucket. A key with a very long
series (a player in a month-long lobby) is spread over many buckets instead
of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def path_length(
    samples: DataFrame,
    keys: Sequence[str],
    time_us: str,
    tiebreak: str,
    x: str = "x",
    y: str = "y",
    bucket_us: int = 3_600_000_000,
) -> DataFrame:
    """``(*keys, samples, length)``: sample count and summed planar step lengths per key."""
    keys = list(keys)
    s = samples.withColumn("_b", F.floor(F.col(time_us) / F.lit(bucket_us)))
    w = Window.partitionBy(*keys, "_b").orderBy(time_us, tiebreak)
    step = F.sqrt((F.col(x) - F.lag(x).over(w)) ** 2 + (F.col(y) - F.lag(y).over(w)) ** 2)
    s = s.withColumn("_step", F.coalesce(step, F.lit(0.0)))
    order = F.struct(F.col(time_us), F.col(tiebreak))
    point = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    per_bucket = s.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_step").alias("_inside"),
        F.min_by(point, order).alias("_first"),
        F.max_by(point, order).alias("_last"),
    )
    wb = Window.partitionBy(*keys).orderBy("_b")
    prev = F.lag("_last").over(wb)
    link = F.sqrt((F.col("_first.x") - prev["x"]) ** 2 + (F.col("_first.y") - prev["y"]) ** 2)
    per_bucket = per_bucket.withColumn("_link", F.coalesce(link, F.lit(0.0)))
    return per_bucket.groupBy(*keys).agg(
        F.sum("_n").alias("samples"), F.sum(F.col("_inside") + F.col("_link")).alias("length")
    )
