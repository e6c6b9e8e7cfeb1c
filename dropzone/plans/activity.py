"""Players active in any range of days, answered from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.columns import utc_date
from dropzone.plans.common import load
from dropzone.session import new_output_dir

# 65,536 registers: a standard error of 0.4 per cent in 64 KB a day.
SKETCH_BITS = 16
DAY_SKETCHES = "day DATE, accounts BINARY"

# Exact numbers for every range of play days.
ACTIVE_PLAYERS_EXACT_SQL = """WITH p AS (SELECT DISTINCT CAST(timezone('UTC', started_at) AS DATE) AS day, account_id FROM match_players JOIN matches USING (match_id)),
d AS (SELECT DISTINCT day FROM p), f AS (SELECT account_id, min(day) AS first_day FROM p GROUP BY 1)
SELECT a.day AS from_day, b.day AS to_day, count(DISTINCT account_id) AS players,
       count(DISTINCT account_id) FILTER (WHERE first_day < a.day) AS returning,
       (SELECT count(*) FROM f WHERE first_day <= b.day) AS so_far
FROM d a JOIN d b ON a.day <= b.day JOIN p ON p.day BETWEEN a.day AND b.day JOIN f USING (account_id) GROUP BY 1, 2"""


def store_day_sketches(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write one sketch of the accounts that played on each UTC day.

    Sketches are built by partial aggregation, and repeated rows do not change
    them. Rows of unknown matches are left out.
    """
    matches = load(spark, root, "matches").select("match_id", utc_date("started_at").alias("day"))
    played = load(spark, root, "match_players").select("match_id", "account_id").join(matches, "match_id")
    played.groupBy("day").agg(F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts")).write.parquet(out_dir)


def players_in_ranges(sketches: DataFrame) -> DataFrame:
    """``players`` and ``returning`` of every range between two days with a sketch.

    ``returning`` are the accounts of the range that also played before it:
    those of the range and those before it, less those of both together.
    """
    days = sketches.select(F.col("day").alias("from_day"))
    # one row per pair of days, which is also the size of the result
    pairs = days.join(sketches, F.col("from_day") <= F.col("day"))
    union = F.hll_union_agg("accounts").over(Window.partitionBy("from_day").orderBy("day"))
    ranges = pairs.select("from_day", F.col("day").alias("to_day"), F.hll_sketch_estimate(union).alias("players"))
    first = ranges.agg(F.min("from_day")).first()[0]
    so_far = ranges.where(F.col("from_day") == F.lit(first)).select("to_day", F.col("players").alias("so_far"))
    earlier = so_far.select(
        F.col("to_day").alias("from_day"), F.coalesce(F.lag("so_far").over(Window.orderBy("to_day")), F.lit(0)).alias("earlier")
    )  # one row per day
    returning = F.greatest(F.col("players") + F.col("earlier") - F.col("so_far"), F.lit(0))
    joined = ranges.join(so_far, "to_day").join(earlier, "from_day")
    return joined.select("from_day", "to_day", "players", F.least(returning, "players").alias("returning"))


def active_players_any_range(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct accounts, and how many of them had played before, for every range of play days."""
    out = out_dir or new_output_dir(spark, "active_players")
    store_day_sketches(spark, root, out)
    return players_in_ranges(spark.read.schema(DAY_SKETCHES).parquet(out))


# Jobs of this module, each a function of (spark, data root).
JOBS = ("active_players_any_range",)
