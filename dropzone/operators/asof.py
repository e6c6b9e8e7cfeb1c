"""As-of join: each left row takes the latest right row at or before its time.

Rows are cut into time buckets per key. Inside a bucket a window carries the
latest right row forward over the left rows (right rows sort first on equal
times, so an equal time matches). A left row with no right row earlier in its
bucket takes the last right row of the nearest earlier bucket, found with a
window over one summary row per key and bucket. No window partition holds
more than one bucket of one key, so a hot key cannot pile onto one task, and
no pairs of rows are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    bucket: float,
) -> DataFrame:
    """Left rows with ``right_cols`` (and ``right_time``) of their latest right row; unmatched rows drop.

    ``bucket`` is the bucket width in the unit of the time columns; times
    must be numeric.
    """
    by = list(by)
    payload = F.struct(F.col(right_time).alias("_rt"), *[F.col(c) for c in right_cols])
    width = F.lit(float(bucket))
    lcols = [c for c in left.columns if c not in by]
    right_type = right.select(payload.alias("p")).schema["p"].dataType
    l = left.select(
        *by,
        F.col(left_time).cast("double").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in lcols]).alias("_left"),
        F.lit(None).cast(right_type).alias("_right"),
    )
    r = right.select(
        *by,
        F.col(right_time).cast("double").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(l.schema["_left"].dataType).alias("_left"),
        payload.alias("_right"),
    )
    both = l.unionByName(r).withColumn("_b", F.floor(F.col("_t") / width))
    w = Window.partitionBy(*by, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_m", F.last("_right", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    last_per_bucket = r.withColumn("_b", F.floor(F.col("_t") / width)).groupBy(*by, "_b").agg(
        F.max_by("_right", "_t").alias("_last")
    )
    buckets = inside.select(*by, "_b").distinct().unionByName(last_per_bucket.select(*by, "_b")).distinct()
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        buckets.join(last_per_bucket, [*by, "_b"], "left")
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
        .select(*by, "_b", "_carry")
    )
    j = inside.join(carry, [*by, "_b"], "left").withColumn("_hit", F.coalesce("_m", "_carry"))
    j = j.where(F.col("_hit").isNotNull())
    return j.select(
        *by,
        *[F.col("_left")[c].alias(c) for c in lcols],
        F.col("_hit")["_rt"].alias(right_time),
        *[F.col("_hit")[c].alias(c) for c in right_cols],
    )
