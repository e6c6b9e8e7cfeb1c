"""Validation of raw kill and roster rows: per-rule counts, quarantine and clean tables.

Every raw row gets the first rule it breaks, in a fixed order. The
classified rows are kept (memory, then disk) while both outputs are
written, so the raw table is read and shuffled once. Copies are
numbered with a window over all columns, so a group of copies is as small as
the number of copies and no key becomes hot. Failing rows go to a quarantine
table with their reason; passing rows go, once each, to a clean table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.columns import norm_code
from dropzone.functions.grid import in_extent
from dropzone.operators.heat import map_grid
from dropzone.operators.lookup import causer_dim, map_dim
from dropzone.plans.common import load
from dropzone.session import new_output_dir
from dropzone.sources.schemas import schema_of

_KCOLS = ", ".join(schema_of("kill_events").names)
_RCOLS = ", ".join(schema_of("match_players").names)

KILL_VALIDATION_SQL = f"""WITH k AS (SELECT *, row_number() OVER (PARTITION BY {_KCOLS}) AS copy FROM kill_events),
m AS (SELECT upper(map_code) AS mk, extent_cm FROM maps),
d AS (SELECT upper(causer_code) AS ck FROM damage_causers),
c AS (SELECT k.shard,
             CASE WHEN copy > 1 THEN 'duplicate'
                  WHEN m.mk IS NULL THEN 'unknown_map'
                  WHEN victim_x IS NULL OR victim_y IS NULL OR isnan(victim_x) OR isnan(victim_y)
                       OR victim_x < 0 OR victim_y < 0 OR victim_x >= extent_cm OR victim_y >= extent_cm
                    THEN 'bad_victim_position'
                  WHEN d.ck IS NULL THEN 'unknown_causer'
                  ELSE 'ok' END AS reason
      FROM k LEFT JOIN m ON upper(trim(k.map_code)) = m.mk LEFT JOIN d ON upper(trim(k.causer_code)) = d.ck)
SELECT shard, reason, count(*) AS rows FROM c GROUP BY 1, 2"""

ROSTER_VALIDATION_SQL = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_RCOLS}) AS copy FROM match_players),
c AS (SELECT r.match_id, r.account_id,
             CASE WHEN g.match_id IS NULL THEN 'unknown_match'
                  WHEN copy > 1 THEN 'duplicate'
                  WHEN r.placement IS NULL AND NOT g.is_custom THEN 'no_placement'
                  WHEN r.placement < 1 OR r.placement > g.player_count THEN 'bad_placement'
                  WHEN r.headshot_kills > r.kills THEN 'headshots_over_kills'
                  WHEN g.duration_s IS NOT NULL AND r.time_survived > g.duration_s + 1 THEN 'survived_too_long'
             END AS reason
      FROM r LEFT JOIN matches g ON g.match_id = r.match_id)
SELECT match_id, account_id, reason, count(*) AS rows FROM c WHERE reason IS NOT NULL GROUP BY 1, 2, 3"""


def _copy_number(df: DataFrame) -> F.Column:
    """1 for the first of a group of exact copies, 2.. for the later ones."""
    return F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(1)))


def classify_kills(kills: DataFrame, maps: DataFrame, causers: DataFrame) -> DataFrame:
    """Raw kill rows with ``reason`` (first failing rule, or ``ok``) and normalised codes."""
    cols = kills.columns
    k = kills.withColumn("_copy", _copy_number(kills))
    mdim, cdim = map_dim(maps), causer_dim(causers)
    k = k.join(mdim, norm_code("map_code") == mdim["map_key"], "left")
    k = k.join(cdim, norm_code("causer_code") == cdim["causer_key"], "left")
    ok_pos = in_extent("victim_x", "victim_y", map_grid())
    reason = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(F.col("dim_map_code").isNull(), "unknown_map")
        .when(~ok_pos, "bad_victim_position")
        .when(F.col("dim_causer_code").isNull(), "unknown_causer")
        .otherwise("ok")
    )
    return k.select(*cols, reason.alias("reason"), F.col("dim_map_code").alias("norm_map"), F.col("dim_causer_code").alias("norm_causer"))


def kill_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw kill rows failing checks per shard and reason; writes quarantine and clean kill tables.

    ``{out}/quarantine`` holds failing rows with their reason, ``{out}/clean``
    the passing rows with map and causer codes in the dimension spelling.
    The counts are read back from the two written tables.
    """
    out = out_dir or new_output_dir(spark, "kill_validation")
    c = classify_kills(load(spark, root, "kill_events"), load(spark, root, "maps"), load(spark, root, "damage_causers"))
    c = c.persist(StorageLevel.MEMORY_AND_DISK)
    raw_cols = schema_of("kill_events").names
    bad = c.where(F.col("reason") != "ok").select(*raw_cols, "reason")
    clean_cols = [F.col("norm_map").alias("map_code") if n == "map_code" else F.col("norm_causer").alias("causer_code") if n == "causer_code" else F.col(n) for n in raw_cols]
    clean = c.where(F.col("reason") == "ok").select(*clean_cols)
    bad.write.mode("overwrite").partitionBy("shard").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").partitionBy("shard").parquet(f"{out}/clean")
    c.unpersist()
    # declared schemas: a table without rows has no file to infer one from
    raw = schema_of("kill_events")
    q = spark.read.schema(T.StructType([*raw.fields, T.StructField("reason", T.StringType())])).parquet(f"{out}/quarantine").groupBy("shard", "reason").agg(F.count(F.lit(1)).alias("rows"))
    ok = spark.read.schema(raw).parquet(f"{out}/clean").groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    ok = ok.select("shard", F.lit("ok").alias("reason"), "rows")
    return q.unionByName(ok).select(F.col("shard").cast("int"), "reason", "rows")


def classify_rosters(rosters: DataFrame, matches: DataFrame) -> DataFrame:
    """Roster rows with ``reason`` = first broken rule, null when the row passes."""
    cols = rosters.columns
    r = rosters.withColumn("_copy", _copy_number(rosters))
    g = matches.select(
        F.col("match_id").alias("_mid"), "is_custom", "player_count", "duration_s"
    )
    r = r.join(g, r["match_id"] == g["_mid"], "left")
    reason = (
        F.when(F.col("_mid").isNull(), "unknown_match")
        .when(F.col("_copy") > 1, "duplicate")
        .when(F.col("placement").isNull() & (F.col("is_custom") == F.lit(False)), "no_placement")
        .when((F.col("placement") < 1) | (F.col("placement") > F.col("player_count")), "bad_placement")
        .when(F.col("headshot_kills") > F.col("kills"), "headshots_over_kills")
        .when(F.col("duration_s").isNotNull() & (F.col("time_survived") > F.col("duration_s") + 1), "survived_too_long")
    )
    return r.select(*cols, reason.alias("reason"))


def roster_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Roster rows quarantined per match, account and reason; writes quarantine and clean rosters."""
    out = out_dir or new_output_dir(spark, "roster_validation")
    c = classify_rosters(load(spark, root, "match_players"), load(spark, root, "matches"))
    c = c.persist(StorageLevel.MEMORY_AND_DISK)
    raw_cols = schema_of("match_players").names
    c.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    c.where(F.col("reason").isNull()).select(*raw_cols).write.mode("overwrite").parquet(f"{out}/clean")
    c.unpersist()
    q = spark.read.schema(T.StructType([*schema_of("match_players").fields, T.StructField("reason", T.StringType())])).parquet(f"{out}/quarantine")
    return q.groupBy("match_id", "account_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "kill_validation",
    "roster_validation",
)
