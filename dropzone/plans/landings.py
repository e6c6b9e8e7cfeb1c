"""What landings tell: the line a match's plane flew, and how long players live where they land."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.operators.heat import bin_points, map_grid
from dropzone.operators.lookup import attach_map
from dropzone.plans.common import distinct_rosters, load, ordinary

AREAS = 16
# Distance between the two points that are given of a path.
PATH_CM = 200_000.0

# Kaplan-Meier estimates of survival by landing area.
LANDING_SURVIVAL_CURVES_SQL = """WITH l AS (
  SELECT DISTINCT ON (match_id, account_id) match_id, account_id, location.x AS x, location.y AS y
  FROM telemetry WHERE event_type = 'LogParachuteLanding' AND account_id IS NOT NULL
  ORDER BY match_id, account_id, event_ts, event_id),
r AS (SELECT DISTINCT match_id, account_id, time_survived FROM match_players),
p AS (SELECT maps.map_code, CAST(least(15, floor(x / (extent_cm / 16.0))) AS INT) AS cx,
    CAST(least(15, floor(y / (extent_cm / 16.0))) AS INT) AS cy, time_survived AS time_s,
    EXISTS (SELECT 1 FROM kill_events k WHERE k.match_id = l.match_id AND k.victim_account = l.account_id) AS died
  FROM l JOIN matches m USING (match_id) JOIN maps ON upper(trim(m.map_code)) = upper(trim(maps.map_code))
  JOIN r USING (match_id, account_id)
  WHERE NOT is_custom AND NOT isnan(x) AND NOT isnan(y) AND x >= 0 AND x < extent_cm AND y >= 0 AND y < extent_cm),
d AS (SELECT map_code, cx, cy, time_s, count(*) AS deaths FROM p WHERE died GROUP BY ALL),
n AS (SELECT d.map_code, d.cx, d.cy, d.time_s, any_value(deaths) AS deaths, count(*) AS at_risk
  FROM d JOIN p ON d.map_code = p.map_code AND d.cx = p.cx AND d.cy = p.cy AND p.time_s >= d.time_s GROUP BY ALL)
SELECT map_code, cx, cy, time_s, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY map_code, cx, cy ORDER BY time_s) AS survival FROM n"""


def landing_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Chance of still being alive over time, by the area where players landed in ordinary matches.

    A player without a recorded death is known to have lived as long as the
    roster says and leaves the count there (the Kaplan-Meier estimate). Players
    are counted by area and time before anything is ordered, so an area has one
    row for each different time that a match can last, however many matches.
    """
    t = load(spark, root, "telemetry").where("event_type = 'LogParachuteLanding' AND account_id IS NOT NULL")
    spot = F.struct(F.col("location.x").alias("x"), F.col("location.y").alias("y"))
    landings = t.groupBy("match_id", "account_id").agg(F.min_by(spot, F.struct("event_ts", "event_id")).alias("spot"))
    matches = load(spark, root, "matches").where(ordinary()).select("match_id", "map_code")
    rosters = distinct_rosters(load(spark, root, "match_players")).select("match_id", "account_id", "time_survived")
    victims = load(spark, root, "kill_events").select("match_id", F.col("victim_account").alias("account_id")).distinct()
    landed = landings.join(attach_map(matches, load(spark, root, "maps")), "match_id").join(rosters, ["match_id", "account_id"])
    players = landed.join(victims.withColumn("died", F.lit(True)), ["match_id", "account_id"], "left")
    area = ["map_code", "cx", "cy"]
    counted = bin_points(players.select("*", "spot.*"), map_grid(AREAS)).groupBy(*area, F.col("time_survived").alias("time_s")).agg(
        F.count("*").alias("players"), F.count("died").alias("deaths")
    )
    later = Window.partitionBy(*area).orderBy(F.desc("time_s"))
    at_risk = counted.withColumn("at_risk", F.sum("players").over(later)).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(Window.partitionBy(*area).orderBy("time_s"))
    return at_risk.select(*area, "time_s", "at_risk", "deaths", survival.alias("survival"))


def nearest_line(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Point, direction and average distance of the line that is nearest to ``points`` on average.

    One such line runs through two of the points, so those lines are compared.
    Distant points pull it no more than near ones. None without three different points.
    """
    different = np.unique(points, axis=0)
    if len(different) < 3:
        return None
    best = None
    for i, start in enumerate(different[:-1]):
        ways = different[i + 1 :] - start
        ways /= np.hypot(*ways.T)[:, None]
        apart = points - start
        far = np.abs(np.outer(ways[:, 0], apart[:, 1]) - np.outer(ways[:, 1], apart[:, 0])).mean(axis=1)
        at = int(far.argmin())
        if best is None or far[at] < best[2]:
            best = start, ways[at], float(far[at])
    return best


def flight_paths(spark: SparkSession, root: str) -> DataFrame:
    """Line along which each ordinary match's plane flew, from where its players first landed.

    ``avg_m`` is the average distance of the landings from the line. A match
    needs three different landing points. A task fits one match at a time,
    with one point for each of its players.
    """
    t = load(spark, root, "telemetry").where("event_type = 'LogParachuteLanding' AND account_id IS NOT NULL")
    infinite = F.lit(float("inf"))
    placed = t.where((F.abs("location.x") < infinite) & (F.abs("location.y") < infinite))
    spot = F.struct(F.col("location.x").alias("x"), F.col("location.y").alias("y"))
    first = placed.groupBy("match_id", "account_id").agg(F.min_by(spot, F.struct("event_ts", "event_id")).alias("spot"))
    landings = first.join(load(spark, root, "matches").where(ordinary()).select("match_id"), "match_id").select("match_id", "spot.*")

    def fit(match: pd.DataFrame) -> pd.DataFrame:
        line = nearest_line(match[["x", "y"]].to_numpy())
        if line is None:
            return pd.DataFrame({"match_id": [], "x1": [], "y1": [], "x2": [], "y2": [], "avg_m": []})
        start, way, apart = line
        end = start + PATH_CM * way
        return pd.DataFrame({"match_id": match["match_id"].iloc[:1], "x1": start[0], "y1": start[1], "x2": end[0], "y2": end[1], "avg_m": apart / 100})

    return landings.groupBy("match_id").applyInPandas(fit, "match_id string, x1 double, y1 double, x2 double, y2 double, avg_m double")


# Jobs of this module, each a function of (spark, data root).
JOBS = ("landing_survival_curves", "flight_paths")
