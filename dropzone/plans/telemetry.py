"""Telemetry jobs: typed landing, lag reports, zone states, items, vehicles, damage, travel.

Telemetry is the largest table and arrives with copies of events; every job
first keeps the event types it needs (pushed into the scan) and then one row
per ``event_id``. JSON payload fields are read with built-in JSON path
functions, so parsing stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.columns import distance_m, finite, json_double, json_text, utc_date, valid_json_object
from dropzone.operators.asof import asof_join
from dropzone.operators.lookup import attach_causer
from dropzone.operators.series import path_length
from dropzone.plans.common import join_match_slices, load, match_maps, ordinary, telemetry_events
from dropzone.session import new_output_dir

_T = "t AS (SELECT DISTINCT ON (event_id) * FROM telemetry WHERE event_type = '{0}')"
_MAPS = "m AS (SELECT upper(map_code) AS k, map_code FROM maps)"
_MM = f"{_MAPS}, mm AS (SELECT g.match_id, m.map_code FROM matches g JOIN m ON upper(trim(g.map_code)) = m.k)"

INGESTED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("lag_s", T.DoubleType()),
    ]
)

TELEMETRY_INGEST_SQL = """SELECT DISTINCT ON (event_id) event_id, match_id, event_type, event_ts, ingest_ts, account_id,
       location.x AS x, location.y AS y, location.z AS z, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS lag_s
FROM telemetry WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"""

INGEST_LAG_REPORT_SQL = """WITH t AS (SELECT DISTINCT ON (event_id) * FROM telemetry)
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, event_type, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 > 3600) AS late,
       max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6) AS max_lag_s
FROM t GROUP BY 1, 2"""

_ZONE = f"""{_T.format('LogGameStatePeriodic')},
z AS (SELECT match_id, event_id, event_ts,
             CAST(TRY_CAST(json_extract_string(payload, '$.gameState.elapsedTime') AS DOUBLE) AS BIGINT) AS el,
             CAST(CAST(TRY_CAST(json_extract_string(payload, '$.gameState.numAlivePlayers') AS DOUBLE) AS BIGINT) AS INTEGER) AS alive,
             TRY_CAST(json_extract_string(payload, '$.gameState.safetyZonePosition.x') AS DOUBLE) AS zone_x,
             TRY_CAST(json_extract_string(payload, '$.gameState.safetyZonePosition.y') AS DOUBLE) AS zone_y,
             TRY_CAST(json_extract_string(payload, '$.gameState.safetyZoneRadius') AS DOUBLE) AS zone_radius
      FROM t WHERE json_valid(payload)),
zs AS (SELECT DISTINCT ON (match_id, el) match_id, CAST(el AS INTEGER) AS elapsed_s, event_ts, alive, zone_x, zone_y, zone_radius
       FROM z WHERE el IS NOT NULL ORDER BY match_id, el, event_id)"""

ZONE_TIMELINE_SQL = f"WITH {_ZONE} SELECT * FROM zs"

SURVIVORS_CURVE_SQL = f"""WITH {_ZONE}, {_MM}
SELECT mm.map_code, CAST(floor(elapsed_s / 60) AS INTEGER) AS minute, avg(alive) AS avg_alive,
       count(DISTINCT zs.match_id) AS matches
FROM zs JOIN mm USING (match_id)
WHERE alive IS NOT NULL AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
GROUP BY 1, 2"""

ZONE_DEATHS_OUTSIDE_SQL = f"""WITH {_ZONE},
d AS (SELECT DISTINCT k.match_id, k.event_ts, k.victim_account, k.elapsed_s, k.victim_x, k.victim_y
      FROM (SELECT DISTINCT * FROM kill_events) k JOIN damage_causers c ON upper(trim(k.causer_code)) = upper(c.causer_code)
      WHERE k.killer_account IS NULL AND c.causer_code = 'BlueZone'
        AND k.victim_x IS NOT NULL AND NOT isnan(k.victim_x) AND k.victim_y IS NOT NULL AND NOT isnan(k.victim_y)),
v AS (SELECT * FROM zs WHERE zone_x IS NOT NULL AND zone_y IS NOT NULL AND zone_radius IS NOT NULL),
j AS (SELECT d.*, v.elapsed_s AS state_elapsed_s, v.zone_x, v.zone_y, v.zone_radius,
             row_number() OVER (PARTITION BY d.match_id, d.event_ts, d.victim_account, d.elapsed_s, d.victim_x, d.victim_y
                                ORDER BY v.elapsed_s DESC) AS rn
      FROM d JOIN v ON v.match_id = d.match_id AND v.elapsed_s <= d.elapsed_s)
SELECT match_id, event_ts, victim_account, state_elapsed_s,
       sqrt((victim_x - zone_x) ^ 2 + (victim_y - zone_y) ^ 2) AS dist, zone_radius,
       sqrt((victim_x - zone_x) ^ 2 + (victim_y - zone_y) ^ 2) > zone_radius AS outside
FROM j WHERE rn = 1"""

ITEM_PICKUP_POPULARITY_SQL = f"""WITH {_T.format('LogItemPickup')}, {_MM},
p AS (SELECT mm.map_code, json_extract_string(payload, '$.item.itemId') AS item_id, event_id, account_id
      FROM t JOIN mm USING (match_id) WHERE json_valid(payload)),
c AS (SELECT map_code, item_id, count(*) AS pickups, count(DISTINCT account_id) AS pickers
      FROM p WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY map_code) AS share FROM c"""

VEHICLE_USAGE_SQL = f"""WITH {_T.format('LogVehicleRide')}, {_MM},
p AS (SELECT mm.map_code, json_extract_string(payload, '$.vehicle.vehicleId') AS vehicle_id, t.*
      FROM t JOIN mm USING (match_id) WHERE json_valid(payload))
SELECT map_code, vehicle_id, count(*) AS rides, count(DISTINCT account_id) AS riders, count(DISTINCT match_id) AS matches
FROM p WHERE vehicle_id IS NOT NULL GROUP BY 1, 2"""

DAMAGE_BY_ATTACKER_SQL = f"""WITH {_T.format('LogPlayerTakeDamage')},
p AS (SELECT match_id, account_id, json_extract_string(payload, '$.attacker') AS attacker,
             json_extract_string(payload, '$.damageCauserName') AS causer,
             TRY_CAST(json_extract_string(payload, '$.damage') AS DOUBLE) AS damage
      FROM t WHERE json_valid(payload))
SELECT match_id, attacker, causer, count(*) AS hits, sum(damage) AS damage, count(DISTINCT account_id) AS victims
FROM p WHERE attacker IS NOT NULL AND damage IS NOT NULL GROUP BY 1, 2, 3"""

PLAYER_TRAVEL_SQL = """WITH t AS (SELECT DISTINCT ON (event_id) * FROM telemetry
           WHERE event_type IN ('LogPlayerPosition', 'LogParachuteLanding', 'LogVehicleRide') AND account_id IS NOT NULL),
s AS (SELECT match_id, account_id, event_ts, event_id, location.x AS x, location.y AS y FROM t
      WHERE location IS NOT NULL AND location.x IS NOT NULL AND location.y IS NOT NULL
        AND NOT isnan(location.x) AND NOT isnan(location.y) AND location.x >= 0 AND location.y >= 0),
d AS (SELECT *, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2) AS step FROM s
      WINDOW w AS (PARTITION BY match_id, account_id ORDER BY event_ts, event_id))
SELECT match_id, account_id, count(*) AS samples, coalesce(sum(step), 0) / 100 AS distance_m FROM d GROUP BY 1, 2"""

LANDING_TO_DEATH_SQL = f"""WITH {_T.format('LogParachuteLanding')}, {_MM},
l AS (SELECT DISTINCT ON (match_id, account_id) match_id, account_id, location.x AS lx, location.y AS ly FROM t
      WHERE account_id IS NOT NULL AND location.x IS NOT NULL AND location.y IS NOT NULL
        AND NOT isnan(location.x) AND NOT isnan(location.y)
      ORDER BY match_id, account_id, event_ts, event_id),
d AS (SELECT DISTINCT ON (match_id, victim_account) match_id, victim_account AS account_id, victim_x AS dx, victim_y AS dy
      FROM (SELECT DISTINCT * FROM kill_events)
      WHERE victim_x IS NOT NULL AND victim_y IS NOT NULL AND NOT isnan(victim_x) AND NOT isnan(victim_y)
      ORDER BY match_id, victim_account, event_ts),
p AS (SELECT mm.map_code, sqrt((lx - dx) ^ 2 + (ly - dy) ^ 2) / 100 AS d
      FROM l JOIN d USING (match_id, account_id) JOIN mm USING (match_id)
      WHERE match_id IN (SELECT match_id FROM matches WHERE NOT is_custom))
SELECT map_code, count(*) AS players, avg(d) AS avg_m, max(d) AS max_m FROM p GROUP BY 1"""


def _lag_s() -> F.Column:
    return (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)


def typed_events(telemetry: DataFrame) -> DataFrame:
    """Typed event rows (positions unpacked, date and lag added) with a validity flag."""
    return telemetry.select(
        "event_id",
        "match_id",
        "event_type",
        "event_ts",
        "ingest_ts",
        "account_id",
        F.col("location.x").alias("x"),
        F.col("location.y").alias("y"),
        F.col("location.z").alias("z"),
        utc_date("event_ts").alias("event_date"),
        _lag_s().alias("lag_s"),
        "payload",
        valid_json_object("payload").alias("_valid"),
    )


def land_telemetry(telemetry: DataFrame, out_dir: str) -> None:
    """Write one row per event to ``{out_dir}/landed``, partitioned by validity, event date and type.

    Only invalid events keep their payload, so the shuffle on which copies of
    an event meet carries few texts, and every payload is parsed once. A
    rebalance on the output partition columns then clusters rows before the
    write, and adaptive execution splits a date and type that is too large for
    one task and merges small ones, so files stay few and evenly sized. A
    rerun replaces the output.
    """
    kept = F.when(~F.col("_valid"), F.col("payload")).alias("payload")
    events = typed_events(telemetry).select(*INGESTED.names, kept, F.col("_valid").alias("valid")).distinct()
    parts = ["valid", "event_date", "event_type"]
    events.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(f"{out_dir}/landed")


_LANDED = T.StructType([*INGESTED.fields, T.StructField("payload", T.StringType()), T.StructField("valid", T.BooleanType())])


def read_valid_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed events whose payload is a JSON object."""
    return spark.read.schema(_LANDED).parquet(f"{out_dir}/landed").where("valid").select(*INGESTED.names)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Id and raw payload of landed events whose payload is not a JSON object."""
    return spark.read.schema(_LANDED).parquet(f"{out_dir}/landed").where("NOT valid").select("event_id", "payload")


def telemetry_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land raw telemetry as a clean typed event table; returns the landed events."""
    out = out_dir or new_output_dir(spark, "telemetry_landing")
    land_telemetry(load(spark, root, "telemetry"), out)
    return read_valid_events(spark, out)


def ingest_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Events, late events (over an hour) and worst delay per event date and type."""
    t = load(spark, root, "telemetry").select("event_id", "event_type", "event_ts", "ingest_ts").distinct()
    t = t.withColumn("lag_s", _lag_s())
    return t.groupBy(utc_date("event_ts").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag_s") > 3600, 1)).alias("late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def zone_states(spark: SparkSession, root: str) -> DataFrame:
    """Safe-zone states per match and elapsed second, from periodic game-state events."""
    el = json_double("payload", "$.gameState.elapsedTime").try_cast("long")
    cols = [
        "match_id",
        "event_id",
        "event_ts",
        F.when(valid_json_object("payload"), el).alias("el"),
        json_double("payload", "$.gameState.numAlivePlayers").try_cast("long").try_cast("int").alias("alive"),
        json_double("payload", "$.gameState.safetyZonePosition.x").alias("zone_x"),
        json_double("payload", "$.gameState.safetyZonePosition.y").alias("zone_y"),
        json_double("payload", "$.gameState.safetyZoneRadius").alias("zone_radius"),
    ]
    s = telemetry_events(spark, root, ["LogGameStatePeriodic"], cols).where(F.col("el").isNotNull())
    state = F.struct("event_ts", "alive", "zone_x", "zone_y", "zone_radius")
    g = s.groupBy("match_id", F.col("el").try_cast("int").alias("elapsed_s")).agg(F.min_by(state, "event_id").alias("s"))
    return g.select("match_id", "elapsed_s", "s.event_ts", "s.alive", "s.zone_x", "s.zone_y", "s.zone_radius")


def zone_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Safe-zone centre, radius and alive count over time for each match."""
    return zone_states(spark, root)


def survivors_curve(spark: SparkSession, root: str) -> DataFrame:
    """Average players alive per map and minute of ordinary matches."""
    z = zone_states(spark, root).where(F.col("alive").isNotNull())
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    z = z.join(ids, "match_id", "left_semi").join(match_maps(spark, root).select("match_id", "map_code"), "match_id")
    return z.groupBy("map_code", F.floor(F.col("elapsed_s") / 60).cast("int").alias("minute")).agg(
        F.avg("alive").alias("avg_alive"), F.countDistinct("match_id").alias("matches")
    )


# Width of the as-of join's time buckets, in elapsed match seconds.
ZONE_BUCKET_S = 3600


def zone_deaths_outside(spark: SparkSession, root: str) -> DataFrame:
    """Whether each zone death stood outside the safe zone known at that moment."""
    k = load(spark, root, "kill_events").where(F.col("killer_account").isNull())
    k = k.where(finite("victim_x") & finite("victim_y"))
    k = attach_causer(k, load(spark, root, "damage_causers")).where(F.col("causer_code") == "BlueZone")
    deaths = k.select("match_id", "event_ts", "victim_account", "elapsed_s", "victim_x", "victim_y").distinct()
    states = zone_states(spark, root).where(
        F.col("zone_x").isNotNull() & F.col("zone_y").isNotNull() & F.col("zone_radius").isNotNull()
    )
    states = states.select("match_id", F.col("elapsed_s").alias("state_elapsed_s"), "zone_x", "zone_y", "zone_radius")
    j = asof_join(
        deaths, states, ["match_id"], "elapsed_s", "state_elapsed_s", ["zone_x", "zone_y", "zone_radius"], ZONE_BUCKET_S
    )
    dist = F.sqrt((F.col("victim_x") - F.col("zone_x")) ** 2 + (F.col("victim_y") - F.col("zone_y")) ** 2)
    return j.select(
        "match_id",
        "event_ts",
        "victim_account",
        F.col("state_elapsed_s").cast("int").alias("state_elapsed_s"),
        dist.alias("dist"),
        "zone_radius",
        (dist > F.col("zone_radius")).alias("outside"),
    )


def _payload_events(spark: SparkSession, root: str, event_type: str, field: str, path: str) -> DataFrame:
    value = F.when(valid_json_object("payload"), json_text("payload", path)).alias(field)
    t = telemetry_events(spark, root, [event_type], ["event_id", "match_id", "account_id", value])
    t = t.where(F.col(field).isNotNull())
    return join_match_slices(t, match_maps(spark, root).select("match_id", "map_code"), "event_id")


def item_pickup_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and distinct pickers per map and item, with the item's share of the map's pickups."""
    t = _payload_events(spark, root, "LogItemPickup", "item_id", "$.item.itemId")
    c = t.groupBy("map_code", "item_id").agg(
        F.count(F.lit(1)).alias("pickups"), F.countDistinct("account_id").alias("pickers")
    )
    return c.withColumn("share", F.col("pickups") / F.sum("pickups").over(Window.partitionBy("map_code")))


def vehicle_usage(spark: SparkSession, root: str) -> DataFrame:
    """Rides, distinct riders and matches per map and vehicle type."""
    t = _payload_events(spark, root, "LogVehicleRide", "vehicle_id", "$.vehicle.vehicleId")
    return t.groupBy("map_code", "vehicle_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.countDistinct("account_id").alias("riders"),
        F.countDistinct("match_id").alias("matches"),
    )


def damage_by_attacker(spark: SparkSession, root: str) -> DataFrame:
    """Hits, damage and distinct victims per match, attacker and damage causer."""
    valid = valid_json_object("payload")
    cols = [
        "event_id",
        "match_id",
        "account_id",
        F.when(valid, json_text("payload", "$.attacker")).alias("attacker"),
        json_text("payload", "$.damageCauserName").alias("causer"),
        json_double("payload", "$.damage").alias("damage"),
    ]
    t = telemetry_events(spark, root, ["LogPlayerTakeDamage"], cols)
    t = t.where(F.col("attacker").isNotNull() & F.col("damage").isNotNull())
    return t.groupBy("match_id", "attacker", "causer").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("damage").alias("damage"), F.countDistinct("account_id").alias("victims")
    )


def player_travel(spark: SparkSession, root: str) -> DataFrame:
    """Distance each player covered per match along their position, landing and ride samples."""
    cols = [
        "match_id",
        "account_id",
        "event_id",
        F.unix_micros("event_ts").alias("t"),
        F.col("location.x").alias("x"),
        F.col("location.y").alias("y"),
    ]
    t = telemetry_events(spark, root, ["LogPlayerPosition", "LogParachuteLanding", "LogVehicleRide"], cols)
    t = t.where(F.col("account_id").isNotNull())
    t = t.where(finite("x") & finite("y") & (F.col("x") >= 0) & (F.col("y") >= 0))
    p = path_length(t, ["match_id", "account_id"], "t", "event_id")
    return p.select("match_id", "account_id", "samples", (F.col("length") / 100).alias("distance_m"))


def landing_to_death(spark: SparkSession, root: str) -> DataFrame:
    """How far players got from their landing spot before dying, per map (ordinary matches)."""
    cols = ["event_id", "match_id", "account_id", "event_ts", F.col("location.x").alias("x"), F.col("location.y").alias("y")]
    t = telemetry_events(spark, root, ["LogParachuteLanding"], cols).where(F.col("account_id").isNotNull())
    t = t.where(finite("x") & finite("y"))
    first = F.struct("x", "y")
    landings = t.groupBy("match_id", "account_id").agg(
        F.min_by(first, F.struct("event_ts", "event_id")).alias("l")
    )
    k = load(spark, root, "kill_events").where(finite("victim_x") & finite("victim_y"))
    deaths = k.groupBy("match_id", F.col("victim_account").alias("account_id")).agg(
        F.min_by(F.struct(F.col("victim_x").alias("x"), F.col("victim_y").alias("y")), "event_ts").alias("d")
    )
    ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    j = landings.join(deaths, ["match_id", "account_id"]).join(ids, "match_id", "left_semi")
    j = j.join(match_maps(spark, root).select("match_id", "map_code"), "match_id")
    j = j.withColumn("dm", distance_m("l.x", "l.y", "d.x", "d.y"))
    return j.groupBy("map_code").agg(F.count(F.lit(1)).alias("players"), F.avg("dm").alias("avg_m"), F.max("dm").alias("max_m"))


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "telemetry_ingest",
    "ingest_lag_report",
    "zone_timeline",
    "survivors_curve",
    "zone_deaths_outside",
    "item_pickup_popularity",
    "vehicle_usage",
    "damage_by_attacker",
    "player_travel",
    "landing_to_death",
)
