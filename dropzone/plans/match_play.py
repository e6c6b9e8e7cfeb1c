"""What happens inside matches: landing spots, loot, fights, secret teams and replay frames."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.columns import json_text, valid_json_object
from dropzone.operators.graph import connected_components
from dropzone.operators.heat import bin_points, map_grid
from dropzone.operators.lookup import attach_map
from dropzone.plans.common import distinct_rosters, distinct_rows, join_match_slices, load, ordinary
from dropzone.session import new_output_dir

# Landings of ordinary matches by map cell, with how the players who landed there fared.
LANDING_SPOT_OUTCOMES_SQL = """WITH l AS (
  SELECT DISTINCT ON (match_id, account_id) match_id, account_id, location.x AS x, location.y AS y
  FROM telemetry WHERE event_type = 'LogParachuteLanding' AND account_id IS NOT NULL
  ORDER BY match_id, account_id, event_ts, event_id),
r AS (SELECT DISTINCT match_id, account_id, placement, kills, time_survived FROM match_players),
p AS (SELECT maps.map_code, extent_cm / 64.0 AS w, x, y, placement, kills, time_survived
  FROM l JOIN matches m USING (match_id) JOIN maps ON upper(trim(m.map_code)) = upper(trim(maps.map_code))
  JOIN r USING (match_id, account_id)
  WHERE NOT is_custom AND NOT isnan(x) AND NOT isnan(y) AND x >= 0 AND x < extent_cm AND y >= 0 AND y < extent_cm)
SELECT map_code, CAST(least(63, floor(x / w)) AS INT) AS cx, CAST(least(63, floor(y / w)) AS INT) AS cy,
       count(*) AS players, count(*) FILTER (WHERE placement = 1) AS wins, avg(kills) AS avg_kills,
       avg(time_survived) AS avg_survived_s
FROM p GROUP BY 1, 2, 3"""

# Fights: deaths of one match linked within 60 seconds and 100 metres, as connected groups.
MATCH_FIGHTS_SQL = """WITH RECURSIVE k AS MATERIALIZED (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM kill_events)
  WHERE isfinite(victim_x) AND isfinite(victim_y) AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)),
e AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM k a JOIN k b USING (match_id)
  WHERE a.id <> b.id AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 60000000
    AND sqrt((a.victim_x - b.victim_x) ^ 2 + (a.victim_y - b.victim_y) ^ 2) <= 10000),
reach AS (SELECT a AS id, a AS other FROM e UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.other = e.a),
f AS (SELECT id, min(other) AS fight FROM reach GROUP BY 1),
g AS (SELECT fight, match_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS deaths
      FROM f JOIN k USING (id) GROUP BY 1, 2),
w AS (SELECT fight, match_id, unnest([victim_account, killer_account]) AS account_id FROM f JOIN k USING (id)),
t AS (SELECT fight, count(DISTINCT team_id) AS teams FROM w JOIN match_players USING (match_id, account_id) GROUP BY 1)
SELECT match_id, started_at, ended_at, deaths, coalesce(teams, 0) AS teams FROM g LEFT JOIN t USING (fight)"""

# Opponents who kept within 100 metres in two or more minutes of a match and never hurt each other.
TEAMING_SUSPECTS_SQL = """WITH s AS MATERIALIZED (
  SELECT DISTINCT event_id, match_id, account_id, team_id, epoch_us(event_ts) AS t, location.x AS x, location.y AS y
  FROM telemetry JOIN match_players USING (match_id, account_id)
  WHERE event_type = 'LogPlayerPosition' AND isfinite(location.x) AND isfinite(location.y)
    AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)),
m AS (SELECT a.match_id, a.account_id AS account_a, b.account_id AS account_b, least(a.t, b.t) // 60000000 AS minute,
         sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS apart
  FROM s a JOIN s b ON a.match_id = b.match_id AND a.account_id < b.account_id AND a.team_id <> b.team_id
    AND abs(a.t - b.t) <= 10000000 AND sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 10000),
h AS (SELECT match_id, killer_account AS one, victim_account AS other FROM kill_events
  UNION SELECT match_id, CASE WHEN json_valid(payload) THEN payload ->> '$.attacker' END, account_id
  FROM telemetry WHERE event_type = 'LogPlayerTakeDamage')
SELECT match_id, account_a, account_b, count(DISTINCT minute) AS minutes, min(apart) / 100 AS closest_m
FROM m WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.match_id = m.match_id AND (
  (one = account_a AND other = account_b) OR (one = account_b AND other = account_a)))
GROUP BY 1, 2, 3 HAVING count(DISTINCT minute) >= 2"""

# Positions every ten seconds, on the line between samples at most ten minutes apart.
REPLAY_TRACKS_SQL = """WITH s AS (
  SELECT DISTINCT ON (match_id, account_id, t) match_id, account_id, epoch_us(event_ts) - epoch_us(started_at) AS t,
         location.x AS x, location.y AS y
  FROM telemetry JOIN matches USING (match_id)
  WHERE event_type IN ('LogPlayerPosition', 'LogParachuteLanding', 'LogVehicleRide') AND account_id IS NOT NULL
    AND isfinite(location.x) AND isfinite(location.y) AND location.x >= 0 AND location.y >= 0
  ORDER BY match_id, account_id, t, event_id),
n AS (SELECT *, lead(t) OVER w AS t2, lead(x) OVER w AS x2, lead(y) OVER w AS y2
      FROM s WINDOW w AS (PARTITION BY match_id, account_id ORDER BY t)),
f AS (SELECT *, unnest(generate_series(CAST(ceil(t / 1e7) AS BIGINT),
        CASE WHEN t2 - t <= 600000000 THEN CAST(ceil(t2 / 1e7) AS BIGINT) - 1 ELSE CAST(floor(t / 1e7) AS BIGINT) END)) AS i FROM n)
SELECT match_id, account_id, i * 10 AS frame_s,
       CASE WHEN i * 10000000 = t THEN x ELSE x + (x2 - x) * (i * 10000000 - t) / (t2 - t) END AS x,
       CASE WHEN i * 10000000 = t THEN y ELSE y + (y2 - y) * (i * 10000000 - t) / (t2 - t) END AS y
FROM f"""


def _on_plane(x: str, y: str) -> Column:
    """Both coordinates are non-null, finite numbers."""
    infinite = F.lit(float("inf"))
    return (F.abs(x) < infinite) & (F.abs(y) < infinite)


def landing_spot_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How players who landed in a map cell fared: survival, kills and wins, in ordinary matches.

    A player's first landing of a match counts. Landings shrink to one row per
    player and match before any join, so the lobby's repeated landings do too.
    """
    t = load(spark, root, "telemetry").where("event_type = 'LogParachuteLanding' AND account_id IS NOT NULL")
    spot = F.struct(F.col("location.x").alias("x"), F.col("location.y").alias("y"))
    landings = t.groupBy("match_id", "account_id").agg(F.min_by(spot, F.struct("event_ts", "event_id")).alias("spot"))
    matches = load(spark, root, "matches").where(ordinary()).select("match_id", "map_code")
    rosters = distinct_rosters(load(spark, root, "match_players")).select(
        "match_id", "account_id", "placement", "kills", "time_survived"
    )
    landed = landings.join(attach_map(matches, load(spark, root, "maps")), "match_id").join(rosters, ["match_id", "account_id"])
    return bin_points(landed.select("*", "spot.*"), map_grid()).groupBy("map_code", "cx", "cy").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("placement") == 1).alias("wins"),
        F.avg("kills").alias("avg_kills"),
        F.avg("time_survived").alias("avg_survived_s"),
    )


def loot_combinations(spark: SparkSession, root: str, percent: int = 1) -> DataFrame:
    """Sets of items that players pick up together in at least ``percent`` per cent of their matches.

    A basket holds the distinct items one player picked up in one ordinary
    match. ``lift`` is how much more often the set occurs than it would if
    its items were picked up independently.
    """
    item = F.when(valid_json_object("payload"), json_text("payload", "$.item.itemId")).alias("item")
    t = load(spark, root, "telemetry").where("event_type = 'LogItemPickup' AND account_id IS NOT NULL")
    picked = t.select("match_id", "account_id", item).where(F.col("item").isNotNull()).distinct()
    baskets = picked.groupBy("match_id", "account_id").agg(F.collect_list("item").alias("items"))
    baskets = baskets.join(load(spark, root, "matches").where(ordinary()).select("match_id"), "match_id", "left_semi")
    path = new_output_dir(spark, "loot_baskets")
    baskets.select("items").write.parquet(path)
    baskets = spark.read.schema("items array<string>").parquet(path)
    n = baskets.count()
    # slightly below the wanted share, as the product with n is rounded; the exact test follows
    found = FPGrowth(itemsCol="items", minSupport=percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = found.where(F.col("freq") * 100 >= n * percent).select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    shares = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("baskets") / n).alias("share"))
    parts = sets.where(F.size("items") > 1).withColumn("item", F.explode("items")).join(shares, "item")
    chance = parts.groupBy("items", "baskets").agg(F.product("share").alias("chance"))
    return chance.select("items", "baskets", (F.col("baskets") / n / F.col("chance")).alias("lift"))


FIGHT_GAP_US = 60_000_000
FIGHT_REACH_CM = 10_000


def match_fights(spark: SparkSession, root: str) -> DataFrame:
    """Fights of ordinary matches: deaths chained by at most 60 seconds and 100 metres.

    Deaths meet by match and minute, with a copy of each in the minute before,
    so only deaths close in time are compared; in an ordinary match everybody
    dies once, which bounds each minute.
    """
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    deaths = distinct_rows(load(spark, root, "kill_events")).where(_on_plane("victim_x", "victim_y"))
    deaths = deaths.join(ids, "match_id", "left_semi").select(
        F.monotonically_increasing_id().alias("id"), "match_id", "event_ts", "victim_x", "victim_y", "victim_account", "killer_account"
    )
    # written once, so that the numbers stay with their rows
    path = new_output_dir(spark, "fight_deaths")
    deaths.write.parquet(path)
    deaths = spark.read.schema(deaths.schema).parquet(path)

    t = F.unix_micros("event_ts")
    points = deaths.select("match_id", "id", t.alias("t"), F.col("victim_x").alias("x"), F.col("victim_y").alias("y"))
    points = points.withColumn("minute", F.floor(F.col("t") / FIGHT_GAP_US))
    later = points.select("match_id", *[F.col(c).alias(f"{c}2") for c in ("id", "t", "x", "y")], F.explode(F.array("minute", F.col("minute") - 1)).alias("minute"))
    near = (F.abs(F.col("t2") - F.col("t")) <= FIGHT_GAP_US) & (
        F.sqrt((F.col("x2") - F.col("x")) ** 2 + (F.col("y2") - F.col("y")) ** 2) <= FIGHT_REACH_CM
    )
    links = points.join(later, ["match_id", "minute"]).where((F.col("id") != F.col("id2")) & near)
    fights = connected_components(links.select(F.col("id").alias("src"), F.col("id2").alias("dst")))
    members = deaths.join(fights.withColumnRenamed("component", "fight"), "id")
    spans = members.groupBy("match_id", "fight").agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("deaths")
    )
    fighters = members.select("match_id", "fight", F.explode(F.array("victim_account", "killer_account")).alias("account_id"))
    rosters = load(spark, root, "match_players").select("match_id", "account_id", "team_id")
    teams = fighters.join(rosters, ["match_id", "account_id"]).groupBy("match_id", "fight").agg(F.countDistinct("team_id").alias("teams"))
    return spans.join(teams, ["match_id", "fight"], "left").select(
        "match_id", "started_at", "ended_at", "deaths", F.coalesce("teams", F.lit(0)).cast("long").alias("teams")
    )


MEETING_GAP_US = 10_000_000
MEETING_REACH_CM = 10_000


def _harmed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``(match_id, account_a, account_b)`` of players of whom one hit or killed the other."""
    kills = load(spark, root, "kill_events").select("match_id", F.col("killer_account").alias("one"), F.col("victim_account").alias("other"))
    attacker = F.when(valid_json_object("payload"), json_text("payload", "$.attacker"))
    hits = load(spark, root, "telemetry").where("event_type = 'LogPlayerTakeDamage'").select("match_id", attacker, "account_id")
    harmed = kills.union(hits).where("one IS NOT NULL AND other IS NOT NULL")
    return harmed.select("match_id", F.least("one", "other").alias("account_a"), F.greatest("one", "other").alias("account_b")).distinct()


def teaming_suspects(spark: SparkSession, root: str, min_minutes: int = 2) -> DataFrame:
    """Opponents of an ordinary match who met in several minutes and never hurt each other.

    Two players meet when samples at most ten seconds apart place them within
    100 metres. The earlier sample looks into every cell of map and time that
    its partner may lie in, so only samples close to each other are compared.
    Repeated samples change neither the minutes nor the distance and stay in.
    """
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    rosters = distinct_rosters(load(spark, root, "match_players")).select("match_id", "account_id", "team_id")
    samples = load(spark, root, "telemetry").where("event_type = 'LogPlayerPosition'").where(_on_plane("location.x", "location.y"))
    samples = samples.select("match_id", "account_id", F.unix_micros("event_ts").alias("t"), "location.x", "location.y")
    samples = samples.join(rosters.join(ids, "match_id", "left_semi"), ["match_id", "account_id"])

    side = 2 * MEETING_REACH_CM
    slot = F.floor(F.col("t") / MEETING_GAP_US)
    later = samples.select(
        "match_id",
        slot.alias("slot"),
        F.floor(F.col("x") / side).alias("gx"),
        F.floor(F.col("y") / side).alias("gy"),
        *[F.col(c).alias(f"{c}2") for c in ("account_id", "team_id", "t", "x", "y")],
    )

    def reached(axis: str) -> Column:
        reach = MEETING_REACH_CM + 1  # a centimetre more, so that rounding hides no cell
        return F.explode(F.sequence(F.floor((F.col(axis) - reach) / side), F.floor((F.col(axis) + reach) / side)))

    earlier = samples.withColumn("slot", F.explode(F.array(slot, slot + 1))).withColumn("gx", reached("x")).withColumn("gy", reached("y"))
    apart = F.sqrt((F.col("x2") - F.col("x")) ** 2 + (F.col("y2") - F.col("y")) ** 2)
    met = earlier.join(later, ["match_id", "slot", "gx", "gy"]).where(
        (F.col("team_id") != F.col("team_id2")) & (F.col("t2") - F.col("t")).between(0, MEETING_GAP_US) & (apart <= MEETING_REACH_CM)
    )
    pairs = met.groupBy(
        "match_id", F.least("account_id", "account_id2").alias("account_a"), F.greatest("account_id", "account_id2").alias("account_b")
    ).agg(F.countDistinct(F.floor(F.col("t") / 60_000_000)).alias("minutes"), (F.min(apart) / 100).alias("closest_m"))
    return pairs.where(F.col("minutes") >= min_minutes).join(
        _harmed_pairs(spark, root), ["match_id", "account_a", "account_b"], "left_anti"
    )


FRAME_US = 10_000_000
TRACK_GAP_US = 600_000_000
TRACK_BUCKET_US = 3_600_000_000


def replay_tracks(spark: SparkSession, root: str, matches: DataFrame | None = None) -> DataFrame:
    """Where each player was every ten seconds of a match, between samples at most ten minutes apart.

    ``matches`` (``match_id``, ``started_at``) narrows the matches; it defaults to all.

    Samples are ordered within hours of match time. Each hour also sees the
    next hour's first ten minutes, which hold every sample that a line may
    lead to, so a player of a lobby that runs for weeks is spread over tasks.
    """
    types = ["LogPlayerPosition", "LogParachuteLanding", "LogVehicleRide"]
    s = load(spark, root, "telemetry").where(F.col("event_type").isin(types) & F.col("account_id").isNotNull())
    s = s.select("match_id", "account_id", "event_id", "event_ts", F.col("location.x").alias("x"), F.col("location.y").alias("y"))
    s = s.where(_on_plane("x", "y") & (F.col("x") >= 0) & (F.col("y") >= 0))
    matches = load(spark, root, "matches").select("match_id", "started_at") if matches is None else matches
    s = join_match_slices(s, matches, "event_id")
    t = F.unix_micros("event_ts") - F.unix_micros("started_at")
    s = s.groupBy("match_id", "account_id", t.alias("t")).agg(F.min_by(F.struct("x", "y"), "event_id").alias("p"))
    hour = F.floor(F.col("t") / TRACK_BUCKET_US)
    early = F.col("t") - hour * TRACK_BUCKET_US <= TRACK_GAP_US
    s = s.withColumn("hour", F.explode(F.when(early, F.array(hour, hour - 1)).otherwise(F.array(hour)))).withColumn("own", F.col("hour") == hour)
    w = Window.partitionBy("match_id", "account_id", "hour").orderBy("t")
    s = s.withColumn("t2", F.lead("t").over(w)).withColumn("p2", F.lead("p").over(w)).where("own")
    first = F.ceil(F.col("t") / FRAME_US)
    last = F.when(F.col("t2") - F.col("t") <= TRACK_GAP_US, F.ceil(F.col("t2") / FRAME_US) - 1).otherwise(F.floor(F.col("t") / FRAME_US))
    frames = s.where(first <= last).withColumn("frame", F.explode(F.sequence(first, last)))
    since = F.col("frame") * FRAME_US - F.col("t")

    def at_frame(axis: str) -> Column:
        here, there = F.col(f"p.{axis}"), F.col(f"p2.{axis}")
        return F.when(since == 0, here).otherwise(here + (there - here) * since / (F.col("t2") - F.col("t"))).alias(axis)

    return frames.select("match_id", "account_id", (F.col("frame") * 10).alias("frame_s"), at_frame("x"), at_frame("y"))


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "landing_spot_outcomes",
    "loot_combinations",
    "match_fights",
    "teaming_suspects",
    "replay_tracks",
)
