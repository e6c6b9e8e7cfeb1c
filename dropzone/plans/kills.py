"""Kill record analytics: weapons, distances, pairs, streaks and checks.

Most jobs start from the distinct kill rows (exact repeats once). The
de-duplication hashes all columns, so the hot respawn lobby spreads over
all tasks; per-player aggregations run with a partial aggregation before
their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.columns import distance_m, finite
from dropzone.operators.lookup import attach_causer, attach_map
from dropzone.operators.ranking import top_k
from dropzone.plans.common import distinct_rosters, distinct_rows, join_match_slices, load, ordinary

# SQL (DuckDB) of the expected result, stating what each job returns.

_DK = "dk AS (SELECT DISTINCT * FROM kill_events)"
_MAPS = "m AS (SELECT upper(map_code) AS k, map_code FROM maps)"
_CAUSERS = "d AS (SELECT upper(causer_code) AS ck, causer_code, category FROM damage_causers)"
_FIN = "{0} IS NOT NULL AND NOT isnan({0})"
_FOUR = " AND ".join(_FIN.format(c) for c in ("killer_x", "killer_y", "victim_x", "victim_y"))
_DIST = "sqrt((killer_x - victim_x) ^ 2 + (killer_y - victim_y) ^ 2) / 100"

WEAPON_KILL_SHARE_SQL = f"""WITH {_DK}, {_MAPS}, {_CAUSERS},
c AS (SELECT m.map_code, coalesce(d.causer_code, 'unknown') AS causer_code, count(*) AS kills
      FROM dk JOIN m ON upper(trim(dk.map_code)) = m.k LEFT JOIN d ON upper(trim(dk.causer_code)) = d.ck
      GROUP BY 1, 2)
SELECT map_code, causer_code, kills, kills / sum(kills) OVER (PARTITION BY map_code) AS share FROM c"""

KILL_DISTANCE_BY_WEAPON_SQL = f"""WITH {_DK}, {_CAUSERS}
SELECT d.causer_code, count(*) AS kills, avg({_DIST}) AS mean_m, max({_DIST}) AS max_m
FROM dk JOIN d ON upper(trim(dk.causer_code)) = d.ck
WHERE killer_account IS NOT NULL AND {_FOUR}
GROUP BY 1"""

KILL_DISTANCE_QUANTILES_SQL = f"""WITH {_DK}, {_CAUSERS},
r AS (SELECT d.category, {_DIST} AS dist,
             row_number() OVER (PARTITION BY d.category ORDER BY {_DIST}) AS rn,
             count(*) OVER (PARTITION BY d.category) AS kills
      FROM dk JOIN d ON upper(trim(dk.causer_code)) = d.ck
      WHERE killer_account IS NOT NULL AND {_FOUR})
SELECT category, any_value(kills) AS kills,
       max(dist) FILTER (WHERE rn = greatest(1, ceil(0.5 * kills))) AS p50,
       max(dist) FILTER (WHERE rn = greatest(1, ceil(0.9 * kills))) AS p90,
       max(dist) FILTER (WHERE rn = greatest(1, ceil(0.99 * kills))) AS p99
FROM r GROUP BY 1"""

HEADSHOT_RATE_BY_CATEGORY_SQL = f"""WITH {_DK}, {_CAUSERS}
SELECT d.category, count(*) AS kills, count(*) FILTER (WHERE damage_reason = 'HeadShot') AS headshots,
       count(*) FILTER (WHERE damage_reason = 'HeadShot') / count(*) AS rate
FROM dk JOIN d ON upper(trim(dk.causer_code)) = d.ck
WHERE killer_account IS NOT NULL GROUP BY 1"""

TEAMKILLS_SQL = f"""WITH {_DK},
r AS (SELECT DISTINCT match_id, account_id, team_id FROM match_players)
SELECT DISTINCT dk.match_id, dk.event_ts, dk.killer_account, dk.victim_account, a.team_id
FROM dk JOIN r a ON a.match_id = dk.match_id AND a.account_id = dk.killer_account
JOIN r b ON b.match_id = dk.match_id AND b.account_id = dk.victim_account
WHERE a.team_id = b.team_id AND dk.killer_account <> dk.victim_account"""

ENVIRONMENT_DEATHS_SQL = f"""WITH {_DK}, {_MAPS}, {_CAUSERS},
x AS (SELECT m.map_code, coalesce(d.causer_code, 'unknown') AS causer_code, killer_account IS NULL AS env
      FROM dk JOIN m ON upper(trim(dk.map_code)) = m.k LEFT JOIN d ON upper(trim(dk.causer_code)) = d.ck),
t AS (SELECT map_code, count(*) AS total FROM x GROUP BY 1)
SELECT x.map_code, causer_code, count(*) AS deaths, count(*) / any_value(total) AS share
FROM x JOIN t USING (map_code) WHERE env GROUP BY 1, 2"""

TOP_KILLERS_SQL = f"""WITH {_DK},
c AS (SELECT killer_account AS account_id, count(*) AS kills FROM dk
      WHERE killer_account IS NOT NULL AND killer_account <> victim_account GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY kills DESC, account_id) AS INTEGER) AS rank, account_id, kills
FROM c ORDER BY kills DESC, account_id LIMIT 100"""

NEMESIS_PAIRS_SQL = f"""WITH {_DK}
SELECT killer_account, victim_account, count(*) AS kills, count(DISTINCT match_id) AS matches
FROM dk WHERE killer_account IS NOT NULL AND killer_account <> victim_account
GROUP BY 1, 2 HAVING count(*) >= 3"""

TIME_TO_FIRST_KILL_SQL = f"""WITH {_MAPS}
SELECT g.match_id, m.map_code, g.game_mode, min(e.elapsed_s) AS first_kill_s
FROM matches g JOIN kill_events e ON e.match_id = g.match_id
LEFT JOIN m ON upper(trim(g.map_code)) = m.k
WHERE NOT g.is_custom AND e.killer_account IS NOT NULL
GROUP BY 1, 2, 3"""

KILL_TIMELINE_SQL = f"""WITH {_DK}, {_MAPS}
SELECT m.map_code, CAST(floor(elapsed_s / 60) AS INTEGER) AS minute,
       count(killer_account) AS kills, count(*) AS deaths
FROM dk JOIN m ON upper(trim(dk.map_code)) = m.k
WHERE dk.match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
GROUP BY 1, 2"""

KILL_STREAKS_SQL = f"""WITH {_DK},
k AS (SELECT match_id, killer_account, event_ts FROM dk
      WHERE killer_account IS NOT NULL AND killer_account <> victim_account),
w AS (SELECT match_id, killer_account,
             count(*) OVER (PARTITION BY match_id, killer_account ORDER BY event_ts
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECOND FOLLOWING) AS c
      FROM k)
SELECT match_id, killer_account AS account_id, max(c) AS best,
       (SELECT count(*) FROM k k2 WHERE k2.match_id = w.match_id AND k2.killer_account = w.killer_account) AS kills
FROM w GROUP BY match_id, killer_account HAVING max(c) >= 3"""

KILL_RECONCILIATION_SQL = f"""WITH {_DK},
o AS (SELECT match_id FROM matches WHERE NOT is_custom),
r AS (SELECT DISTINCT ON (match_id, account_id) match_id, account_id, kills FROM match_players
      WHERE match_id IN (SELECT match_id FROM o)),
e AS (SELECT match_id, killer_account AS account_id, count(*) AS n FROM dk
      WHERE killer_account IS NOT NULL AND match_id IN (SELECT match_id FROM o) GROUP BY 1, 2)
SELECT coalesce(r.match_id, e.match_id) AS match_id, coalesce(r.account_id, e.account_id) AS account_id,
       r.kills AS roster_kills, coalesce(e.n, 0) AS event_kills
FROM r FULL OUTER JOIN e ON r.match_id = e.match_id AND r.account_id = e.account_id
WHERE r.kills IS NULL OR r.kills <> coalesce(e.n, 0)"""

BANNED_PLAYER_KILLS_SQL = f"""WITH {_DK}
SELECT p.account_id, p.banned_at,
       count(*) FILTER (WHERE dk.event_ts < p.banned_at) AS kills_before,
       count(*) FILTER (WHERE dk.event_ts >= p.banned_at) AS kills_after,
       count(DISTINCT dk.victim_account) AS victims
FROM players p JOIN dk ON dk.killer_account = p.account_id
WHERE p.banned_at IS NOT NULL AND dk.killer_account <> dk.victim_account
GROUP BY 1, 2"""

SUSPICIOUS_ACCURACY_SQL = f"""WITH {_DK},
a AS (SELECT killer_account AS account_id, count(*) AS kills,
             count(*) FILTER (WHERE damage_reason = 'HeadShot') / count(*) AS headshot_share,
             avg(CASE WHEN {_FOUR} THEN {_DIST} END) AS mean_m
      FROM dk WHERE killer_account IS NOT NULL AND killer_account <> victim_account GROUP BY 1)
SELECT * FROM a WHERE kills >= 20 AND headshot_share >= 0.4 AND mean_m >= 60"""


def _distinct_kills(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(load(spark, root, "kill_events"))


def _player_kills(spark: SparkSession, root: str) -> DataFrame:
    """Distinct kills by a player of another player (no environment deaths, no self-kills)."""
    k = _distinct_kills(spark, root)
    return k.where(F.col("killer_account").isNotNull() & (F.col("killer_account") != F.col("victim_account")))


def _with_distance(kills: DataFrame) -> DataFrame:
    four = finite("killer_x") & finite("killer_y") & finite("victim_x") & finite("victim_y")
    return kills.withColumn("distance_m", F.when(four, distance_m("killer_x", "killer_y", "victim_x", "victim_y")))


def weapon_kill_share(spark: SparkSession, root: str) -> DataFrame:
    """Kills per map and damage causer with the causer's share of the map's kills."""
    k = _distinct_kills(spark, root).select("map_code", "causer_code")
    k = attach_causer(attach_map(k, load(spark, root, "maps")), load(spark, root, "damage_causers"), how="left", unknown="unknown")
    c = k.groupBy("map_code", "causer_code").agg(F.count(F.lit(1)).alias("kills"))
    return c.withColumn("share", F.col("kills") / F.sum("kills").over(Window.partitionBy("map_code")))


def _weapon_distances(spark: SparkSession, root: str) -> DataFrame:
    k = _distinct_kills(spark, root).where(F.col("killer_account").isNotNull())
    k = attach_causer(k, load(spark, root, "damage_causers"))
    return _with_distance(k).where(F.col("distance_m").isNotNull())


def kill_distance_by_weapon(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest kill distance in metres per weapon."""
    d = _weapon_distances(spark, root)
    return d.groupBy("causer_code").agg(
        F.count(F.lit(1)).alias("kills"), F.avg("distance_m").alias("mean_m"), F.max("distance_m").alias("max_m")
    )


# Relative rank error of the streaming quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def kill_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile kill distance per weapon category.

    One streaming quantile sketch per category (``percentile_approx``),
    merged across tasks: memory per group is bounded by the accuracy, not by
    the number of kills.
    """
    d = _weapon_distances(spark, root)
    q = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    a = d.groupBy("category").agg(F.count(F.lit(1)).alias("kills"), q.alias("q"))
    return a.select("category", "kills", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def headshot_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of player kills by headshot per weapon category."""
    k = _distinct_kills(spark, root).where(F.col("killer_account").isNotNull())
    k = attach_causer(k.select("causer_code", "damage_reason"), load(spark, root, "damage_causers"))
    a = k.groupBy("category").agg(
        F.count(F.lit(1)).alias("kills"), F.count(F.when(F.col("damage_reason") == "HeadShot", 1)).alias("headshots")
    )
    return a.withColumn("rate", F.col("headshots") / F.col("kills"))


def teamkills(spark: SparkSession, root: str) -> DataFrame:
    """Kills where killer and victim were on the same team of that match."""
    k = load(spark, root, "kill_events").where("killer_account <> victim_account")
    k = k.select("match_id", "event_ts", "killer_account", "victim_account")
    teams = distinct_rosters(load(spark, root, "match_players")).select("match_id", "account_id", "team_id")
    killer = teams.withColumnRenamed("account_id", "killer_account").withColumnRenamed("team_id", "kt")
    victim = teams.withColumnRenamed("account_id", "victim_account").withColumnRenamed("team_id", "vt")
    j = k.join(killer, ["match_id", "killer_account"]).join(victim, ["match_id", "victim_account"])
    return (
        j.where(F.col("kt") == F.col("vt"))
        .select("match_id", "event_ts", "killer_account", "victim_account", F.col("kt").alias("team_id"))
        .distinct()
    )


def environment_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Zone, fall and drowning deaths per map and cause, with their share of the map's deaths."""
    k = _distinct_kills(spark, root).select("map_code", "causer_code", "killer_account")
    k = attach_causer(attach_map(k, load(spark, root, "maps")), load(spark, root, "damage_causers"), how="left", unknown="unknown")
    c = k.groupBy("map_code", "causer_code").agg(
        F.count(F.when(F.col("killer_account").isNull(), 1)).alias("deaths"), F.count(F.lit(1)).alias("all")
    )
    c = c.withColumn("total", F.sum("all").over(Window.partitionBy("map_code")))
    return c.where(F.col("deaths") > 0).select(
        "map_code", "causer_code", "deaths", (F.col("deaths") / F.col("total")).alias("share")
    )


def top_killers(spark: SparkSession, root: str) -> DataFrame:
    """The hundred accounts with the most player kills."""
    c = _player_kills(spark, root).groupBy(F.col("killer_account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("kills")
    )
    return top_k(c, 100, [F.col("kills").desc(), F.col("account_id").asc()]).select(
        F.col("rank").cast("int"), "account_id", "kills"
    )


def nemesis_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered killer-victim pairs where one killed the other at least three times."""
    a = _player_kills(spark, root).groupBy("killer_account", "victim_account").agg(
        F.count(F.lit(1)).alias("kills"), F.countDistinct("match_id").alias("matches")
    )
    return a.where(F.col("kills") >= 3)


def time_to_first_kill(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from the start of each ordinary match to its first player kill."""
    k = load(spark, root, "kill_events").where(F.col("killer_account").isNotNull())
    first = k.groupBy("match_id").agg(F.min("elapsed_s").alias("first_kill_s"))
    matches = load(spark, root, "matches").where(ordinary()).select("match_id", "map_code", "game_mode")
    matches = attach_map(matches, load(spark, root, "maps"), how="left")
    return matches.join(first, "match_id").select("match_id", "map_code", "game_mode", "first_kill_s")


def kill_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Kills and deaths per map and minute of match time in ordinary matches."""
    k = _distinct_kills(spark, root).select("match_id", "map_code", "elapsed_s", "killer_account")
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    k = attach_map(join_match_slices(k, ids, "elapsed_s"), load(spark, root, "maps"))
    k = k.withColumn("minute", F.floor(F.col("elapsed_s") / 60).cast("int"))
    return k.groupBy("map_code", "minute").agg(
        F.count("killer_account").alias("kills"), F.count(F.lit(1)).alias("deaths")
    )


STREAK_SPAN_US = 60_000_000


def kill_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Most kills each player made within any 60-second span of one match, when at least three.

    Kills are cut into 60-second buckets of event time. A span starting in
    bucket b ends in b or b + 1, so each bucket is ranged over together with
    a copy of the next bucket's kills. Window partitions are then bounded by
    how many kills fit into two minutes, even for a player with a huge share
    of a hot match.
    """
    k = _player_kills(spark, root).select(
        "match_id", F.col("killer_account").alias("account_id"), F.unix_micros("event_ts").alias("t")
    )
    k = k.withColumn("b", F.floor(F.col("t") / F.lit(STREAK_SPAN_US)))
    heads = k.withColumn("head", F.lit(True))
    tails = k.withColumn("b", F.col("b") - 1).withColumn("head", F.lit(False))
    w = Window.partitionBy("match_id", "account_id", "b").orderBy("t").rangeBetween(0, STREAK_SPAN_US)
    spans = heads.unionByName(tails).withColumn("c", F.count(F.lit(1)).over(w)).where(F.col("head"))
    a = spans.groupBy("match_id", "account_id").agg(F.max("c").alias("best"), F.count(F.lit(1)).alias("kills"))
    return a.where(F.col("best") >= 3)


def kill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Players whose end-of-match kill count differs from the match's kill records."""
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    roster = distinct_rosters(load(spark, root, "match_players")).join(ids, "match_id", "left_semi")
    roster = roster.select("match_id", "account_id", F.col("kills").alias("roster_kills"))
    k = _distinct_kills(spark, root).where(F.col("killer_account").isNotNull())
    # counted before the matches are narrowed: a lobby with many kills joins as one row per player
    events = k.groupBy("match_id", F.col("killer_account").alias("account_id")).agg(F.count(F.lit(1)).alias("n"))
    events = events.join(ids, "match_id", "left_semi")
    j = roster.join(events, ["match_id", "account_id"], "full_outer")
    ev = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.where(F.col("roster_kills").isNull() | (F.col("roster_kills") != ev)).select(
        "match_id", "account_id", "roster_kills", ev.alias("event_kills")
    )


def banned_player_kills(spark: SparkSession, root: str) -> DataFrame:
    """Kills by banned accounts, before and after their ban."""
    banned = load(spark, root, "players").where(F.col("banned_at").isNotNull()).select("account_id", "banned_at")
    k = _player_kills(spark, root).select(F.col("killer_account").alias("account_id"), "event_ts", "victim_account")
    j = k.join(banned, "account_id")
    return j.groupBy("account_id", "banned_at").agg(
        F.count(F.when(F.col("event_ts") < F.col("banned_at"), 1)).alias("kills_before"),
        F.count(F.when(F.col("event_ts") >= F.col("banned_at"), 1)).alias("kills_after"),
        F.countDistinct("victim_account").alias("victims"),
    )


def suspicious_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with at least 20 kills, 40% headshots and a 60 m mean kill distance."""
    k = _with_distance(_player_kills(spark, root))
    a = k.groupBy(F.col("killer_account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("kills"),
        (F.count(F.when(F.col("damage_reason") == "HeadShot", 1)) / F.count(F.lit(1))).alias("headshot_share"),
        F.avg("distance_m").alias("mean_m"),
    )
    return a.where((F.col("kills") >= 20) & (F.col("headshot_share") >= 0.4) & (F.col("mean_m") >= 60))


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "weapon_kill_share",
    "kill_distance_by_weapon",
    "kill_distance_quantiles",
    "headshot_rate_by_category",
    "teamkills",
    "environment_deaths",
    "top_killers",
    "nemesis_pairs",
    "time_to_first_kill",
    "kill_timeline",
    "kill_streaks",
    "kill_reconciliation",
    "banned_player_kills",
    "suspicious_accuracy",
)
