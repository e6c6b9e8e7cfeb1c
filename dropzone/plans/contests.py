"""Care packages that teams fight over: who was near each one, and for how long rivals were there together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.plans.common import distinct_rosters, load, ordinary

NEAR_CM = 30_000
HOLD_US = 60_000_000

# Presence at care packages, cut at every arrival and departure.
CARE_PACKAGE_CONTESTS_SQL = """WITH t AS (
  SELECT DISTINCT event_id, event_type, match_id, account_id, epoch_us(event_ts) AS t, location.x AS x, location.y AS y
  FROM telemetry WHERE isfinite(location.x) AND isfinite(location.y) AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)),
s AS (SELECT DISTINCT ON (match_id, account_id, t) match_id, account_id, team_id, t, x, y
  FROM t JOIN (SELECT DISTINCT match_id, account_id, team_id FROM match_players) USING (match_id, account_id)
  WHERE event_type = 'LogPlayerPosition' ORDER BY match_id, account_id, t, event_id DESC),
h AS (SELECT *, least(t + 60000000, coalesce(lead(t) OVER (PARTITION BY match_id, account_id ORDER BY t), t + 60000000)) AS until FROM s),
p AS (SELECT event_id, match_id, t, x, y FROM t WHERE event_type = 'LogCarePackageLand'),
v AS (SELECT p.event_id, account_id, team_id, greatest(h.t, p.t) AS a, until AS b FROM p JOIN h USING (match_id)
  WHERE until > p.t AND sqrt((h.x - p.x) ^ 2 + (h.y - p.y) ^ 2) <= 30000),
c AS (SELECT event_id, a AS t FROM v UNION SELECT event_id, b FROM v),
g AS (SELECT event_id, t, lead(t) OVER (PARTITION BY event_id ORDER BY t) AS t2 FROM c),
o AS (SELECT event_id, sum(t2 - t) / 1e6 AS contested_s FROM g WHERE (
    SELECT count(DISTINCT team_id) FROM v WHERE v.event_id = g.event_id AND a <= g.t AND b >= g.t2) >= 2 GROUP BY 1)
SELECT event_id, match_id, count(DISTINCT account_id) AS visitors, count(DISTINCT team_id) AS teams, coalesce(any_value(contested_s), 0) AS contested_s
FROM p LEFT JOIN v USING (event_id) LEFT JOIN o USING (event_id) GROUP BY 1, 2"""


def overlap_seconds(spans: DataFrame, place: str, side: str) -> DataFrame:
    """``(place, contested_s)``: seconds in which spans ``(a, b)`` of two or more sides overlap at a place.

    Arrivals and departures are added up in order, first within a side and
    then over the sides, so no span meets another one.
    """
    edge = lambda at, d: F.struct(F.col(at).alias("t"), F.lit(d).alias("d"))
    edges = spans.select(place, side, F.explode(F.array(edge("a", 1), edge("b", -1))).alias("e"))
    steps = edges.groupBy(place, side, F.col("e.t").alias("t")).agg(F.sum("e.d").alias("d"))
    own = Window.partitionBy(place, side).orderBy("t")
    there = steps.withColumn("there", (F.sum("d").over(own) > 0).cast("int"))
    changes = there.withColumn("change", F.col("there") - F.coalesce(F.lag("there").over(own), F.lit(0)))
    moments = changes.groupBy(place, "t").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(place).orderBy("t")
    counted = moments.select(place, F.sum("change").over(order).alias("sides"), (F.lead("t").over(order) - F.col("t")).alias("us"))
    return counted.where("sides >= 2").groupBy(place).agg((F.sum("us") / 1_000_000).alias("contested_s"))


def care_package_contests(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, their teams and the contested seconds of every care package in ordinary matches.

    A position sample holds until the player's next one, a minute at most.
    Packages meet only the samples of their own match.
    """
    infinite = F.lit(float("inf"))
    t = load(spark, root, "telemetry").where(F.col("event_type").isin("LogPlayerPosition", "LogCarePackageLand")).select(
        "event_id", "event_type", "match_id", "account_id", F.unix_micros("event_ts").alias("t"), F.col("location.x").alias("x"), F.col("location.y").alias("y")
    )
    placed = t.where((F.abs("x") < infinite) & (F.abs("y") < infinite)).join(
        load(spark, root, "matches").where(ordinary()).select("match_id"), "match_id"
    )
    packages = placed.where("event_type = 'LogCarePackageLand'").select(
        "event_id", "match_id", F.col("t").alias("landed"), F.col("x").alias("px"), F.col("y").alias("py")
    ).distinct()
    rosters = distinct_rosters(load(spark, root, "match_players")).select("match_id", "account_id", "team_id")
    latest = placed.where("event_type = 'LogPlayerPosition'").groupBy("match_id", "account_id", "t").agg(
        F.max_by(F.struct("x", "y"), "event_id").alias("spot")
    )
    following = F.lead("t").over(Window.partitionBy("match_id", "account_id").orderBy("t"))
    samples = latest.join(rosters, ["match_id", "account_id"]).select(
        "match_id", "account_id", "team_id", "t", "spot.*", F.least(following, F.col("t") + HOLD_US).alias("b")
    )
    apart = F.sqrt((F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2)
    visits = packages.join(samples, "match_id").where((F.col("b") > F.col("landed")) & (apart <= NEAR_CM)).select(
        "event_id", "account_id", "team_id", F.greatest("t", "landed").alias("a"), "b"
    )
    found = visits.groupBy("event_id").agg(F.count_distinct("account_id").alias("visitors"), F.count_distinct("team_id").alias("teams"))
    joined = packages.select("event_id", "match_id").join(found, "event_id", "left").join(
        overlap_seconds(visits, "event_id", "team_id"), "event_id", "left"
    )
    return joined.na.fill(0, ["visitors", "teams", "contested_s"])


# Jobs of this module, each a function of (spark, data root).
JOBS = ("care_package_contests",)
