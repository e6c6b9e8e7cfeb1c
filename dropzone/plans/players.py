"""Player-level reports: careers, leaderboards, activity, sessions, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.columns import utc_date, utc_monday
from dropzone.operators.lookup import attach_map
from dropzone.operators.ranking import dense_rank_by
from dropzone.plans.common import distinct_rosters, load, ordinary

_R = "r AS (SELECT DISTINCT ON (match_id, account_id) * FROM match_players)"
_MAPS = "m AS (SELECT upper(map_code) AS k, map_code FROM maps)"

PLAYER_CAREER_STATS_SQL = f"""WITH {_R}
SELECT account_id, count(DISTINCT match_id) AS matches,
       count(*) FILTER (WHERE placement = 1) AS wins,
       count(*) FILTER (WHERE placement BETWEEN 1 AND 10) AS top10,
       CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills, avg(damage_dealt) AS avg_damage,
       sum(time_survived) AS time_survived
FROM r GROUP BY 1"""

KD_LEADERBOARD_SQL = f"""WITH {_R},
a AS (SELECT account_id, count(*) AS matches, CAST(sum(kills) AS BIGINT) AS kills,
             count(*) FILTER (WHERE placement > 1) AS deaths
      FROM r WHERE kills IS NOT NULL AND placement IS NOT NULL
        AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
      GROUP BY 1 HAVING count(*) >= 10),
b AS (SELECT *, kills / greatest(deaths, 1) AS kd FROM a)
SELECT account_id, CAST(dense_rank() OVER (ORDER BY kd DESC) AS INTEGER) AS rank, kd, kills, deaths, matches FROM b"""

PLACEMENT_PROFILE_SQL = f"""WITH {_R}
SELECT g.game_mode,
       CASE WHEN placement = 1 THEN '1' WHEN placement <= 5 THEN '2-5' WHEN placement <= 10 THEN '6-10'
            WHEN placement <= 25 THEN '11-25' ELSE '26+' END AS band,
       count(*) AS players, avg(kills) AS avg_kills, avg(damage_dealt) AS avg_damage, avg(time_survived) AS avg_survived
FROM r JOIN matches g USING (match_id)
WHERE placement IS NOT NULL AND kills IS NOT NULL GROUP BY 1, 2"""

SURVIVAL_HISTOGRAM_SQL = f"""WITH {_R}, {_MAPS}
SELECT m.map_code, CAST(floor(time_survived / 60) AS INTEGER) AS minute, count(*) AS players
FROM r JOIN matches g USING (match_id) JOIN m ON upper(trim(g.map_code)) = m.k
WHERE NOT g.is_custom GROUP BY 1, 2"""

DAILY_ACTIVE_PLAYERS_SQL = """SELECT CAST(timezone('UTC', g.started_at) AS DATE) AS day,
       count(DISTINCT r.account_id) AS players, count(DISTINCT r.match_id) AS matches
FROM match_players r JOIN matches g USING (match_id) GROUP BY 1"""

DAILY_ACTIVE_PLAYERS_APPROX_SQL = """SELECT CAST(timezone('UTC', g.started_at) AS DATE) AS day, g.platform,
       count(DISTINCT r.account_id) AS players
FROM match_players r JOIN matches g USING (match_id) GROUP BY 1, 2"""

PLAY_SESSIONS_SQL = """WITH p AS (
  SELECT DISTINCT r.account_id, r.match_id, g.started_at,
         g.started_at + to_seconds(coalesce(g.duration_s, 0)) AS ended
  FROM match_players r JOIN matches g USING (match_id)),
q AS (SELECT *, max(ended) OVER (PARTITION BY account_id ORDER BY started_at, match_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM p),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR started_at > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY account_id ORDER BY started_at, match_id) AS sid FROM q)
SELECT account_id, min(started_at) AS session_start, max(ended) AS session_end, count(*) AS matches
FROM s GROUP BY account_id, sid"""

WEEKLY_RETENTION_SQL = """WITH a AS (
  SELECT DISTINCT r.account_id, CAST(date_trunc('week', timezone('UTC', g.started_at)) AS DATE) AS week
  FROM match_players r JOIN matches g USING (match_id)),
c AS (SELECT account_id, min(week) AS cohort_week FROM a GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS accounts
FROM a JOIN c USING (account_id) GROUP BY 1, 2"""


def _rosters(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rosters(load(spark, root, "match_players"))


def player_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per account: matches, wins, top tens, kills, average damage, time survived."""
    r = _rosters(spark, root)
    return r.groupBy("account_id").agg(
        F.countDistinct("match_id").alias("matches"),
        F.count(F.when(F.col("placement") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("placement").between(1, 10), 1)).alias("top10"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("long").alias("kills"),
        F.avg("damage_dealt").alias("avg_damage"),
        F.sum("time_survived").alias("time_survived"),
    )


def kd_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Kills per death of regular players (10+ ordinary matches), dense-ranked.

    The rank is computed without a single-partition window: distinct ratios
    are range-partitioned and ranked per partition plus an offset.
    """
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    r = _rosters(spark, root).where(F.col("kills").isNotNull() & F.col("placement").isNotNull())
    r = r.join(ids, "match_id", "left_semi")
    a = r.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("kills").cast("long").alias("kills"),
        F.count(F.when(F.col("placement") > 1, 1)).alias("deaths"),
    ).where(F.col("matches") >= 10)
    a = a.withColumn("kd", F.col("kills") / F.greatest(F.col("deaths"), F.lit(1)))
    return dense_rank_by(a, "kd", ascending=False).select("account_id", "rank", "kd", "kills", "deaths", "matches")


def placement_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average kills, damage and survival per game mode and placement band."""
    r = _rosters(spark, root).where(F.col("placement").isNotNull() & F.col("kills").isNotNull())
    r = r.join(load(spark, root, "matches").select("match_id", "game_mode"), "match_id")
    p = F.col("placement")
    band = (
        F.when(p == 1, "1").when(p <= 5, "2-5").when(p <= 10, "6-10").when(p <= 25, "11-25").otherwise("26+")
    )
    return r.groupBy("game_mode", band.alias("band")).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("kills").alias("avg_kills"),
        F.avg("damage_dealt").alias("avg_damage"),
        F.avg("time_survived").alias("avg_survived"),
    )


def survival_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Players per map and minute survived, in ordinary matches."""
    m = load(spark, root, "matches").where(ordinary()).select("match_id", "map_code")
    m = attach_map(m, load(spark, root, "maps"))
    r = _rosters(spark, root).select("match_id", "time_survived").join(m, "match_id")
    return r.groupBy("map_code", F.floor(F.col("time_survived") / 60).cast("int").alias("minute")).agg(
        F.count(F.lit(1)).alias("players")
    )


def _activity(spark: SparkSession, root: str) -> DataFrame:
    m = load(spark, root, "matches").select("match_id", "started_at", "duration_s", "platform")
    return load(spark, root, "match_players").select("match_id", "account_id", "player_name").join(m, "match_id")


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts and matches per UTC day of match start."""
    a = _activity(spark, root).withColumn("day", utc_date("started_at"))
    return a.groupBy("day").agg(F.countDistinct("account_id").alias("players"), F.countDistinct("match_id").alias("matches"))


# Groups whose estimate falls below this are recounted exactly.
EXACT_BELOW = 1_000


def daily_active_players_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts per day and platform (HyperLogLog++, 1% standard error).

    Sketches merge across tasks, so the cost does not depend on how many
    accounts a group holds. Groups estimated below ``EXACT_BELOW`` are
    recounted exactly, which keeps small groups exact; the per-group sketch
    results (one row per day and platform) are cached, and the recount pass
    runs only when such a group exists.
    """
    a = _activity(spark, root).select(utc_date("started_at").alias("day"), "platform", "account_id")
    est = a.groupBy("day", "platform").agg(F.approx_count_distinct("account_id", 0.01).alias("est")).cache()
    small = est.where(F.col("est") < EXACT_BELOW).select("day", "platform")
    if small.limit(1).count() == 0:
        return est.select("day", "platform", F.col("est").cast("long").alias("players"))
    exact = (
        a.join(small, ["day", "platform"], "left_semi")
        .groupBy("day", "platform")
        .agg(F.countDistinct("account_id").alias("exact"))
    )
    j = est.join(exact, ["day", "platform"], "left")
    return j.select("day", "platform", F.coalesce("exact", "est").cast("long").alias("players"))


SESSION_GAP_US = 30 * 60 * 1_000_000


def play_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's matches split into sessions at breaks of more than 30 minutes.

    A match opens a new session when it starts more than 30 minutes after
    the latest end so far; a running maximum over the account's earlier
    matches gives that end, and a running sum of session starts numbers the
    sessions. An account's window holds its own matches only.
    """
    a = _activity(spark, root).select("account_id", "match_id", "started_at", "duration_s").dropDuplicates(
        ["account_id", "match_id"]
    )
    s = F.unix_micros("started_at")
    a = a.withColumn("s", s).withColumn("e", s + F.coalesce(F.col("duration_s").cast("long"), F.lit(0)) * 1_000_000)
    w = Window.partitionBy("account_id").orderBy("s", "match_id")
    prev = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    a = a.withColumn("prev_end", prev)
    new = (F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end") + F.lit(SESSION_GAP_US))).cast("int")
    a = a.withColumn("sid", F.sum(new).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = a.groupBy("account_id", "sid").agg(F.min("s").alias("s0"), F.max("e").alias("e1"), F.count(F.lit(1)).alias("matches"))
    return g.select(
        "account_id",
        F.timestamp_micros("s0").alias("session_start"),
        F.timestamp_micros("e1").alias("session_end"),
        "matches",
    )


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of each first-seen-week cohort active again N weeks later."""
    a = _activity(spark, root).select("account_id", utc_monday("started_at").alias("week")).distinct()
    c = a.groupBy("account_id").agg(F.min("week").alias("cohort_week"))
    j = a.join(c, "account_id")
    off = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    return j.groupBy("cohort_week", off).agg(F.count(F.lit(1)).alias("accounts"))


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "player_career_stats",
    "kd_leaderboard",
    "placement_profile",
    "survival_histogram",
    "daily_active_players",
    "daily_active_players_approx",
    "play_sessions",
    "weekly_retention",
)
