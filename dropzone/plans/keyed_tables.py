"""Keyed tables maintained by merging batches: rosters and display-name history.

Both tables are Parquet partitioned by a hash bucket of their key. New
rosters and observations are appended; a bucket is rewritten only when a
stored row changes (see :mod:`dropzone.operators.upsert`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.operators.upsert import merge_into, upsert_rows
from dropzone.plans.common import load
from dropzone.session import new_output_dir, work_root
from dropzone.sources.schemas import schema_of

BUCKETS = 64

ROSTER_UPSERT_SQL = "SELECT DISTINCT ON (match_id, account_id) * FROM match_players"

PLAYER_NAME_HISTORY_SQL = """WITH o AS (
  SELECT DISTINCT r.account_id, r.player_name, g.started_at, g.match_id
  FROM match_players r JOIN matches g USING (match_id)),
s AS (SELECT *, CASE WHEN player_name IS NOT DISTINCT FROM lag(player_name) OVER w THEN 0 ELSE 1 END AS new_period
      FROM o WINDOW w AS (PARTITION BY account_id ORDER BY started_at, match_id)),
p AS (SELECT *, sum(new_period) OVER (PARTITION BY account_id ORDER BY started_at, match_id) AS pid FROM s),
q AS (SELECT account_id, pid, any_value(player_name) AS player_name, min(started_at) AS valid_from FROM p GROUP BY 1, 2)
SELECT account_id, player_name, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) IS NULL AS is_current
FROM q"""

HISTORY = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("first_match_id", T.StringType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("last_match_id", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _bucket(col: str, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def merge_roster_batch(spark: SparkSession, table: str, batch: DataFrame, run_id: str | None = None) -> bool:
    """Merge a delivered batch of roster rows into the keyed roster table."""
    b = batch.select(*schema_of("match_players").names).withColumn("bucket", _bucket("match_id"))
    return upsert_rows(spark, table, b, ["match_id", "account_id"], ["bucket"], run_id)


def read_rosters(spark: SparkSession, table: str) -> DataFrame:
    """The keyed roster table with the columns of ``match_players`` (bucket dropped)."""
    schema = T.StructType(schema_of("match_players").fields + [T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(table).select(*schema_of("match_players").names)


def roster_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the delivered roster rows into a keyed table, one row per (match_id, account_id)."""
    table = table or new_output_dir(spark, "rosters")
    merge_roster_batch(spark, table, load(spark, root, "match_players"))
    return read_rosters(spark, table)


def _periods(obs: DataFrame) -> DataFrame:
    """Name periods from observations ``(account_id, player_name, seen_at, match_id)``."""
    w = Window.partitionBy("account_id").orderBy("seen_at", "match_id")
    new = (~F.col("player_name").eqNullSafe(F.lag("player_name").over(w))).cast("int")
    o = obs.withColumn("_new", F.coalesce(new, F.lit(1)))
    o = o.withColumn("_pid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct("seen_at", "match_id")
    p = o.groupBy("account_id", "_pid").agg(
        F.first("player_name").alias("player_name"),
        F.min_by(first, first).alias("_first"),
        F.max_by(first, first).alias("_last"),
    )
    wp = Window.partitionBy("account_id").orderBy("_pid")
    nxt = F.lead(F.col("_first.seen_at")).over(wp)
    return p.select(
        "account_id",
        "player_name",
        F.col("_first.seen_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        F.col("_first.match_id").alias("first_match_id"),
        F.col("_last.seen_at").alias("last_seen"),
        F.col("_last.match_id").alias("last_match_id"),
        _bucket("account_id").alias("bucket"),
    )


OBSERVATIONS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def merge_name_observations(spark: SparkSession, table: str, obs: DataFrame, run_id: str | None = None) -> bool:
    """Merge name observations ``(account_id, player_name, seen_at, match_id)`` into the history.

    Observations are first merged into a log kept beside the history
    (``_observations``, keyed by account and match, same buckets). The periods
    of every account the batch touches are then cut again from that
    account's whole log and replace its stored periods: a new name closes the
    open period, batches may arrive in any order, and a repeated batch leaves
    the table as it was. Window partitions hold one account's observations.
    """
    log = f"{table}/_observations"
    obs = obs.select("account_id", "match_id", "player_name", "seen_at").distinct().withColumn(
        "bucket", _bucket("account_id")
    )
    upsert_rows(spark, log, obs.select(*OBSERVATIONS.names), ["account_id", "match_id"], ["bucket"])
    touched = obs.select("account_id").distinct()
    history_of_touched = (
        spark.read.schema(OBSERVATIONS).parquet(log).join(touched, "account_id", "left_semi").drop("bucket")
    )
    work_root(spark)  # checkpoints go to the session's shared folder
    periods = _periods(history_of_touched).checkpoint()
    return merge_into(spark, table, periods, ["account_id"], ["bucket"], "replace", run_id, dedupe=False)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The name history: one row per account and period, with validity and current flag."""
    return spark.read.schema(HISTORY).parquet(table).select("account_id", "player_name", "valid_from", "valid_to", "is_current")


def name_observations(spark: SparkSession, root: str) -> DataFrame:
    """Display names seen per account and match, stamped with the match start."""
    m = load(spark, root, "matches").select("match_id", F.col("started_at").alias("seen_at"))
    return load(spark, root, "match_players").select("account_id", "player_name", "match_id").join(m, "match_id")


def player_name_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the names seen in the delivered rosters into a per-account name history table."""
    table = table or new_output_dir(spark, "name_history")
    merge_name_observations(spark, table, name_observations(spark, root))
    return read_history(spark, table)


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "roster_upsert",
    "player_name_history",
)
