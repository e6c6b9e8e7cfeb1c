"""Routes that many players take across a map, as sequences of areas."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.operators.heat import bin_points, map_grid
from dropzone.plans.common import distinct_rows, load, match_maps, ordinary
from dropzone.session import new_output_dir

AREAS = 8
LEAST_TRACKS = 10
LEAST_PERCENT = 1
ROUTES = "map_code STRING, route ARRAY<INT>, tracks BIGINT, share DOUBLE"
MOVES = ("LogParachuteLanding", "LogPlayerPosition", "LogVehicleRide")


def player_tracks(spark: SparkSession, root: str) -> DataFrame:
    """``(map_code, areas)``: the areas each player passed through in each ordinary match, in order, none twice in a row.

    Areas are numbered along the rows of an 8 by 8 grid. A track holds what
    one player did in one match.
    """
    samples = load(spark, root, "telemetry").where(F.col("event_type").isin(*MOVES) & F.col("account_id").isNotNull())
    points = distinct_rows(
        samples.select("event_id", "match_id", "account_id", "event_ts", F.col("location.x").alias("x"), F.col("location.y").alias("y"))
    )
    matches = match_maps(spark, root).join(load(spark, root, "matches").where(ordinary()).select("match_id"), "match_id")
    placed = bin_points(points.join(matches, "match_id"), map_grid(AREAS))
    step = F.struct("event_ts", "event_id", (AREAS * F.col("cy") + F.col("cx")).alias("area"))
    passed = F.array_sort(F.collect_list(step))["area"]
    tracks = placed.groupBy("map_code", "match_id", "account_id").agg(passed.alias("passed"))
    # the first area, and each one that differs from the one before
    moved = F.filter("passed", lambda area, i: (i == 0) | (area != F.get("passed", i - 1)))
    return tracks.select("map_code", moved.alias("areas"))


def common_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes of two or more areas that at least ten tracks and one per cent of a map's tracks follow.

    A track follows a route if it visits its areas in that order, with any
    others in between. Each map is mined on its own with prefix-projected
    growth (PrefixSpan), which finds routes of every length; the loop runs over
    the few maps of the game.
    """
    folder = new_output_dir(spark, "tracks")
    player_tracks(spark, root).write.partitionBy("map_code").parquet(folder)
    tracks = spark.read.schema("areas ARRAY<INT>, map_code STRING").parquet(folder)
    found = [spark.createDataFrame([], ROUTES)]
    for name, total in tracks.groupBy("map_code").count().orderBy("map_code").collect():  # one row for each map
        least = max(LEAST_TRACKS, -(-total * LEAST_PERCENT // 100))
        if total < least:
            continue
        own = tracks.where(F.col("map_code") == name).select(F.transform("areas", lambda area: F.array(area)).alias("sequence"))
        # half a track less, so that rounding cannot raise the limit
        mined = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=1_000).findFrequentSequentialPatterns(own)
        route = F.flatten("sequence")
        moves = F.forall(F.sequence(F.lit(1), F.size("route") - 1), lambda i: F.get("route", i) != F.get("route", i - 1))
        routes = mined.select(F.lit(name).alias("map_code"), route.alias("route"), F.col("freq").alias("tracks")).where(F.size("route") > 1)
        found.append(routes.where(moves).withColumn("share", F.col("tracks") / F.lit(total)))
    return reduce(DataFrame.unionByName, found)


# Jobs of this module, each a function of (spark, data root).
JOBS = ("common_routes",)
