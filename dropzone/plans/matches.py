"""Match-level reports: summaries, winners, mix rollups, concurrency, lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.operators.lookup import attach_map
from dropzone.plans.common import distinct_rosters, distinct_rows, load, ordinary
from dropzone.plans.kills import QUANTILE_ACCURACY

_MAPS = "m AS (SELECT upper(map_code) AS k, map_code FROM maps)"

MATCH_SUMMARY_SQL = f"""WITH {_MAPS},
dk AS (SELECT DISTINCT * FROM kill_events),
r AS (SELECT match_id, count(DISTINCT account_id) AS players, count(DISTINCT team_id) AS teams,
             CASE WHEN min(team_id) FILTER (WHERE placement = 1) = max(team_id) FILTER (WHERE placement = 1)
                  THEN min(team_id) FILTER (WHERE placement = 1) END AS winner_team
      FROM match_players GROUP BY 1),
k AS (SELECT match_id, count(killer_account) AS kills, count(*) AS deaths FROM dk GROUP BY 1)
SELECT g.match_id, m.map_code, g.game_mode, g.duration_s, coalesce(r.players, 0) AS players,
       coalesce(r.teams, 0) AS teams, coalesce(k.kills, 0) AS kills, coalesce(k.deaths, 0) AS deaths,
       r.winner_team
FROM matches g LEFT JOIN m ON upper(trim(g.map_code)) = m.k
LEFT JOIN r ON r.match_id = g.match_id LEFT JOIN k ON k.match_id = g.match_id"""

WINNING_ROSTERS_SQL = """WITH r AS (SELECT DISTINCT ON (match_id, account_id) * FROM match_players)
SELECT match_id, list_sort(list(DISTINCT account_id)) AS accounts, CAST(sum(kills) AS BIGINT) AS team_kills
FROM r WHERE placement = 1 AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
GROUP BY 1"""

MATCH_MIX_ROLLUP_SQL = f"""WITH {_MAPS},
g AS (SELECT coalesce(m.map_code, 'unknown') AS map_code, game_mode, platform, player_count
      FROM matches x LEFT JOIN m ON upper(trim(x.map_code)) = m.k)
SELECT CAST(3 - bit_count(CAST(grouping(map_code, game_mode, platform) AS INTEGER)) AS INTEGER) AS level,
       map_code, game_mode, platform, count(*) AS matches, CAST(sum(player_count) AS BIGINT) AS players
FROM g GROUP BY ROLLUP (map_code, game_mode, platform)"""

CONCURRENT_MATCHES_SQL = """WITH r AS (
  SELECT epoch_us(started_at) AS s, epoch_us(started_at) + CAST(duration_s AS BIGINT) * 1000000 AS e
  FROM matches WHERE duration_s IS NOT NULL),
slots AS (SELECT unnest(range(CAST(floor(s / 600000000.0) AS BIGINT), CAST(ceil(e / 600000000.0) AS BIGINT))) AS k FROM r),
run AS (SELECT k, count(*) AS running FROM slots GROUP BY 1),
st AS (SELECT CAST(floor(s / 600000000.0) AS BIGINT) AS k, count(*) AS started FROM r GROUP BY 1)
SELECT make_timestamp(run.k * 600000000) AS slot_start, running, coalesce(started, 0) AS started
FROM run LEFT JOIN st USING (k)"""

MATCHES_MISSING_TELEMETRY_SQL = """SELECT match_id, started_at, telemetry_url FROM matches
WHERE match_id NOT IN (SELECT DISTINCT match_id FROM telemetry)"""


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per match: map, mode, length, roster size, teams, kills, deaths and winning team."""
    matches = attach_map(
        load(spark, root, "matches").select("match_id", "map_code", "game_mode", "duration_s"),
        load(spark, root, "maps"),
        how="left",
    )
    roster = load(spark, root, "match_players")
    winners = F.when(F.col("placement") == 1, F.col("team_id"))
    r = roster.groupBy("match_id").agg(
        F.countDistinct("account_id").alias("players"),
        F.countDistinct("team_id").alias("teams"),
        F.min(winners).alias("w_lo"),
        F.max(winners).alias("w_hi"),
    )
    k = distinct_rows(load(spark, root, "kill_events")).groupBy("match_id").agg(
        F.count("killer_account").alias("kills"), F.count(F.lit(1)).alias("deaths")
    )
    j = matches.join(r, "match_id", "left").join(k, "match_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "match_id",
        "map_code",
        "game_mode",
        "duration_s",
        F.coalesce("players", zero).alias("players"),
        F.coalesce("teams", zero).alias("teams"),
        F.coalesce("kills", zero).alias("kills"),
        F.coalesce("deaths", zero).alias("deaths"),
        F.when(F.col("w_lo") == F.col("w_hi"), F.col("w_lo")).alias("winner_team"),
    )


def winning_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of each ordinary match's winning team and the kills they made together.

    The collected list is bounded by the team size of one match.
    """
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    r = distinct_rosters(load(spark, root, "match_players")).where(F.col("placement") == 1)
    r = r.join(ids, "match_id", "left_semi")
    return r.groupBy("match_id").agg(
        F.array_sort(F.collect_set("account_id")).alias("accounts"), F.sum("kills").cast("long").alias("team_kills")
    )


def match_mix_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Match counts by map, mode and platform with map-mode, map and grand subtotals."""
    g = attach_map(load(spark, root, "matches"), load(spark, root, "maps"), how="left")
    g = g.withColumn("map_code", F.coalesce("map_code", F.lit("unknown")))
    r = g.rollup("map_code", "game_mode", "platform").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("matches"), F.sum("player_count").cast("long").alias("players")
    )
    return r.select(
        (F.lit(3) - F.bit_count("gid")).cast("int").alias("level"), "map_code", "game_mode", "platform", "matches", "players"
    )


SLOT_US = 600_000_000


def concurrent_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches running and starting in each ten-minute slot (aligned to UTC midnight).

    Each match expands to the slots its run overlaps, a number bounded by
    its length, and the slots are counted with a partial aggregation.
    """
    m = load(spark, root, "matches").where(F.col("duration_s").isNotNull())
    s = F.unix_micros("started_at")
    e = s + F.col("duration_s").cast("long") * F.lit(1_000_000)
    m = m.select(
        F.floor(s / F.lit(SLOT_US)).alias("lo"),
        (F.ceil(e / F.lit(SLOT_US)) - 1).alias("hi"),
    )
    running = (
        m.where(F.col("hi") >= F.col("lo"))
        .select(F.explode(F.sequence("lo", "hi")).alias("k"))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("running"))
    )
    started = m.groupBy(F.col("lo").alias("k")).agg(F.count(F.lit(1)).alias("started"))
    j = running.join(started, "k", "left")
    return j.select(
        F.timestamp_micros(F.col("k") * F.lit(SLOT_US)).alias("slot_start"),
        "running",
        F.coalesce("started", F.lit(0).cast("long")).alias("started"),
    )


def match_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile match length per map and mode (ordinary matches)."""
    m = load(spark, root, "matches").where(ordinary() & F.col("duration_s").isNotNull())
    m = attach_map(m.select("map_code", "game_mode", "duration_s"), load(spark, root, "maps"))
    q = F.percentile_approx("duration_s", [0.5, 0.9], QUANTILE_ACCURACY)
    a = m.groupBy("map_code", "game_mode").agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
    return a.select(
        "map_code", "game_mode", "matches", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def matches_missing_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Matches with no telemetry row yet, with the URL to fetch it from.

    Telemetry match ids are de-duplicated with a partial aggregation before
    the anti-join, so the hot lobby contributes one row per task.
    """
    seen = load(spark, root, "telemetry").select("match_id").distinct()
    m = load(spark, root, "matches").select("match_id", "started_at", "telemetry_url")
    return m.join(seen, "match_id", "left_anti")


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "match_summary",
    "winning_rosters",
    "match_mix_rollup",
    "concurrent_matches",
    "match_duration_quantiles",
    "matches_missing_telemetry",
)
