"""Learned and iterative models: placement, ban risk, last safe zone, skill rating, hotspot clusters.

Training uses Spark ML estimators, which fit on the executors from
partitioned data; features are built with DataFrame expressions and
windows bounded by one match or one account.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.columns import distance_m, finite, json_double, valid_json_object
from dropzone.operators.graph import connected_components
from dropzone.operators.heat import bin_points, map_grid
from dropzone.plans.common import distinct_rosters, distinct_rows, load, match_maps, ordinary, ordinary_match_ids, telemetry_events
from dropzone.plans.heat_maps import kill_points
from dropzone.session import new_output_dir

_STATS = [
    "kills",
    "assists",
    "dbnos",
    "headshot_kills",
    "damage_dealt",
    "walk_distance",
    "ride_distance",
    "swim_distance",
    "time_survived",
    "heals",
    "boosts",
    "revives",
    "longest_kill",
]


def placement_rows(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows of ordinary matches with label ``p`` in [0, 1] and match-relative features.

    Relative features compare a player with the rest of the same match
    (windows over one match's roster).
    """
    m = load(spark, root, "matches").where(ordinary()).select("match_id", "player_count", "team_size", "duration_s")
    r = distinct_rosters(load(spark, root, "match_players")).where(F.col("placement").isNotNull()).join(m, "match_id")
    per_match = Window.partitionBy("match_id")
    r = r.withColumn("teams", F.max("placement").over(per_match)).where(F.col("teams") >= 2)
    r = r.withColumn("p", (F.col("placement") - 1) / (F.col("teams") - 1))
    r = r.fillna(0, subset=_STATS + ["duration_s"])
    rel = []
    for c in ("time_survived", "kills", "damage_dealt", "walk_distance"):
        r = r.withColumn(f"{c}_rank", F.percent_rank().over(per_match.orderBy(c)))
        r = r.withColumn(f"{c}_share", F.col(c) / F.greatest(F.max(c).over(per_match), F.lit(1e-9)))
        rel += [f"{c}_rank", f"{c}_share"]
    r = r.withColumn("survived_frac", F.col("time_survived") / F.greatest(F.col("duration_s"), F.lit(1)))
    r = r.withColumn("holdout", F.col("match_id").endswith("0"))
    features = _STATS + ["player_count", "team_size", "duration_s", "survived_frac"] + rel
    return r.select("match_id", "account_id", "p", "holdout", *[F.col(c).cast("double").alias(c) for c in features])


PLACEMENT_FEATURES = _STATS + ["player_count", "team_size", "duration_s", "survived_frac"] + [
    f"{c}_{k}" for c in ("time_survived", "kills", "damage_dealt", "walk_distance") for k in ("rank", "share")
]


def placement_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit a gradient-boosted model of relative placement on non-hold-out matches and score the hold-out.

    Hold-out matches are those whose id ends in ``0``. The fitted pipeline is
    saved under ``model_dir`` for later scoring.
    """
    rows = placement_rows(spark, root)
    assembler = VectorAssembler(inputCols=PLACEMENT_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="p", maxIter=30, maxDepth=5, stepSize=0.1, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(rows.where(~F.col("holdout")))
    model.write().overwrite().save(model_dir or new_output_dir(spark, "placement_model"))
    scored = model.transform(rows.where(F.col("holdout")))
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.select("match_id", "account_id", predicted.alias("predicted"))


FORECAST_AT_S = 600
ZONE_FEATURES = ["drift_per_loss", "drift", "drift_by_loss"]


def zone_forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordinary match and axis: the zone's drift known at ten minutes, and its last drift.

    Drift is the zone centre's distance from the map's centre along the axis,
    as a share of the map's side. ``last`` is null for matches without a later
    state. ``drift_per_loss`` relates the drift to the share of its radius that
    the zone has lost, which tells how far through the match it is; it is 0
    where no loss is known.
    """
    path = "$.gameState.safetyZonePosition"
    elapsed = F.when(valid_json_object("payload"), json_double("payload", "$.gameState.elapsedTime")).alias("e")
    cols = [
        "match_id",
        "event_id",
        elapsed,
        json_double("payload", f"{path}.x").alias("x"),
        json_double("payload", f"{path}.y").alias("y"),
        json_double("payload", "$.gameState.safetyZoneRadius").alias("radius"),
    ]
    states = telemetry_events(spark, root, ["LogGameStatePeriodic"], cols).where("e IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    latest = F.struct("e", -F.col("event_id"))
    known = F.col("e") <= FORECAST_AT_S
    matches = states.join(ordinary_match_ids(spark, root), "match_id", "left_semi").groupBy("match_id").agg(
        F.max_by(F.struct("x", "y", "radius"), F.when(known, latest)).alias("now"),
        F.max_by(F.struct("x", "y"), F.when(~known, latest)).alias("end"),
    )
    matches = matches.where(F.col("now").isNotNull()).join(match_maps(spark, root), "match_id")
    axes = F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(f"now.{a}").alias("at"), F.col(f"end.{a}").alias("end_at")) for a in "xy"]))
    rows = matches.select("match_id", "extent_cm", "now.radius", axes.alias("a")).select("match_id", "extent_cm", "radius", "a.*")
    drift, loss = F.col("at") / F.col("extent_cm") - 0.5, F.coalesce(1 - 2 * F.col("radius") / F.col("extent_cm"), F.lit(0.0))
    return rows.select(
        "match_id",
        "extent_cm",
        "axis",
        F.col("match_id").rlike("[89A-Za-z]$").alias("holdout"),
        F.when(loss > 0, drift / loss).otherwise(0.0).alias("drift_per_loss"),
        drift.alias("drift"),
        (drift * loss).alias("drift_by_loss"),
        (F.col("end_at") / F.col("extent_cm") - 0.5).alias("last"),
    )


def final_zone_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Forecast, ten minutes into a match, the centre of its last safe zone, in centimetres.

    A linear model learns how the zone's drift continues from the matches
    whose id does not end in 8, 9 or a letter, and forecasts the others that
    went on after ten minutes. The fitted pipeline is saved under
    ``model_dir`` for later matches.
    """
    rows = zone_forecast_rows(spark, root).where(F.col("last").isNotNull())
    assembler = VectorAssembler(inputCols=ZONE_FEATURES, outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="last", fitIntercept=False)
    model = Pipeline(stages=[assembler, line]).fit(rows.where(~F.col("holdout")))
    model.write().overwrite().save(model_dir or new_output_dir(spark, "final_zone_forecast"))
    centre = (F.col("prediction") + 0.5) * F.col("extent_cm")
    return model.transform(rows.where("holdout")).groupBy("match_id").agg(
        *[F.max(F.when(F.col("axis") == a, centre)).alias(a) for a in "xy"]
    )


def _before_ban(rows: DataFrame, bans: DataFrame, account: str, at: str) -> DataFrame:
    """Rows of accounts that were never banned, and those before the ban of the others."""
    banned = bans.withColumnRenamed("account_id", account)
    return rows.join(banned, account, "left").where(F.col("banned_at").isNull() | (F.col(at) < F.col("banned_at")))


def account_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-account play and kill statistics with the ban label.

    Only matches and kills before an account's ban count, and the features
    are rates: a ban ends an account's play, so totals would give it away.
    """
    players = load(spark, root, "players").select("account_id", "banned_at")
    bans = players.where(F.col("banned_at").isNotNull())
    starts = load(spark, root, "matches").select("match_id", "started_at")
    r = _before_ban(distinct_rosters(load(spark, root, "match_players")).join(starts, "match_id"), bans, "account_id", "started_at")
    career = r.groupBy("account_id").agg(
        F.avg(F.coalesce("kills", F.lit(0))).alias("kills_pm"),
        F.avg("damage_dealt").alias("damage_pm"),
        F.avg("headshot_kills").alias("hs_pm"),
        F.avg("longest_kill").alias("longest"),
        F.avg("time_survived").alias("survived_pm"),
        F.avg(F.when(F.col("placement") == 1, 1.0).otherwise(0.0)).alias("win_rate"),
    )
    k = distinct_rows(load(spark, root, "kill_events")).where(
        F.col("killer_account").isNotNull() & (F.col("killer_account") != F.col("victim_account"))
    )
    k = _before_ban(k, bans, "killer_account", "event_ts")
    four = finite("killer_x") & finite("killer_y") & finite("victim_x") & finite("victim_y")
    kills = k.groupBy(F.col("killer_account").alias("account_id")).agg(
        F.avg(F.when(F.col("damage_reason") == "HeadShot", 1.0).otherwise(0.0)).alias("hs_share"),
        F.avg(F.when(four, distance_m("killer_x", "killer_y", "victim_x", "victim_y"))).alias("mean_m"),
    )
    p = players.select("account_id", F.col("banned_at").isNotNull().cast("double").alias("banned"))
    f = p.join(career, "account_id", "left").join(kills, "account_id", "left")
    return f.fillna(0.0)


BAN_FEATURES = ["kills_pm", "damage_pm", "hs_pm", "longest", "survived_pm", "win_rate", "hs_share", "mean_m"]


def ban_risk_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit a logistic model of the chance an account gets banned and score every account.

    Accounts are split by a hash of their id: the model trains on the
    accounts outside the evaluation slice and scores all of them.
    """
    f = account_features(spark, root).withColumn("eval", F.pmod(F.xxhash64("account_id"), F.lit(5)) == 0)
    f = f.select("account_id", "banned", "eval", *[F.col(c).cast("double") for c in BAN_FEATURES])
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=BAN_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="banned", maxIter=100, regParam=0.01),
        ]
    )
    model = pipe.fit(f.where(~F.col("eval")))
    model.write().overwrite().save(model_dir or new_output_dir(spark, "ban_risk_model"))
    scored = model.transform(f)
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array("probability")[1]
    return scored.select("account_id", p.alias("ban_probability"), F.col("banned").cast("boolean").alias("banned"), "eval")


BASE_RATING = 1500.0
K_FACTOR = 32.0


def skill_rating(spark: SparkSession, root: str) -> DataFrame:
    """Skill rating per account, updated match by match in time order from placement and kills.

    A match's score blends relative placement (1 for the winner, 0 for the
    last team) with kills (capped at 5). Ratings are sequential per account,
    so each account's ordinary matches are sorted into one array and folded.
    """
    m = load(spark, root, "matches").where(ordinary()).select("match_id", "started_at")
    r = distinct_rosters(load(spark, root, "match_players")).where(F.col("placement").isNotNull()).join(m, "match_id")
    teams = F.max("placement").over(Window.partitionBy("match_id"))
    r = r.withColumn("teams", teams)
    rel = F.when(F.col("teams") > 1, 1 - (F.col("placement") - 1) / (F.col("teams") - 1)).otherwise(F.lit(1.0))
    score = 0.8 * rel + 0.2 * F.least(F.coalesce(F.col("kills"), F.lit(0)) / 5.0, F.lit(1.0))
    played = F.struct("started_at", "match_id", score.cast("double").alias("score"))
    history = r.groupBy("account_id").agg(F.sort_array(F.collect_list(played)).alias("history"))

    def rate(state: Column, match: Column) -> Column:
        """Elo-style update against a field of base strength."""
        expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (BASE_RATING - state["rating"]) / 400.0))
        rating = state["rating"] + K_FACTOR * (match["score"] - expected)
        return F.struct(rating.alias("rating"), F.greatest(state["peak"], rating).alias("peak"))

    start = F.struct(F.lit(BASE_RATING).alias("rating"), F.lit(BASE_RATING).alias("peak"))
    rated = history.withColumn("state", F.aggregate("history", start, rate))
    return rated.select(
        "account_id",
        F.col("state.rating").alias("rating"),
        F.col("state.peak").alias("peak_rating"),
        F.size("history").cast("long").alias("matches"),
        F.element_at("history", -1)["started_at"].alias("last_played"),
    )


HOT_FACTOR = 2.0  # a cell is hot when it holds at least this many times the map's mean deaths per occupied cell


def _binned_deaths(spark: SparkSession, root: str) -> DataFrame:
    kills = load(spark, root, "kill_events").select("match_id", "event_ts", "victim_account", "map_code", "victim_x", "victim_y")
    return bin_points(kill_points(kills, load(spark, root, "maps")), map_grid())


def _hot_cells(spark: SparkSession, binned: DataFrame) -> DataFrame:
    """Hot cells with their cluster, deaths ``n`` and coordinate sums; at most one row per grid cell."""
    cells = binned.groupBy("map_code", "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y")
    )
    mean = F.avg("n").over(Window.partitionBy("map_code"))
    hot = cells.withColumn("mean", mean).where((F.col("n") >= HOT_FACTOR * F.col("mean")) & (F.col("n") >= 2)).drop("mean")
    cell_id = F.concat_ws(":", "map_code", F.lpad(F.col("cx").cast("string"), 2, "0"), F.lpad(F.col("cy").cast("string"), 2, "0"))
    hot = hot.withColumn("id", cell_id)
    # the cells are used several times below; the deaths behind them are counted once
    path = new_output_dir(spark, "hot_cells")
    hot.write.parquet(path)
    hot = spark.read.schema(hot.schema).parquet(path)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    nb = (
        hot.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .select("map_code", "id", (F.col("cx") + F.col("dx")).alias("ncx"), (F.col("cy") + F.col("dy")).alias("ncy"))
    )
    other = hot.select("map_code", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("id").alias("dst"))
    edges = nb.join(other, ["map_code", "ncx", "ncy"]).select(F.col("id").alias("src"), "dst")
    comp = connected_components(edges, hot.select("id"))
    return hot.join(comp, "id").drop("id").withColumnRenamed("component", "cluster")


def _clusters(hot: DataFrame) -> DataFrame:
    deaths = F.sum("n")
    c = hot.groupBy("map_code", "cluster").agg(
        deaths.alias("deaths"),
        F.count(F.lit(1)).alias("cells"),
        (F.sum("sum_x") / deaths).alias("centre_x"),
        (F.sum("sum_y") / deaths).alias("centre_y"),
    )
    rank = F.row_number().over(Window.partitionBy("map_code").orderBy(F.col("deaths").desc(), "cluster"))
    c = c.withColumn("rank", rank)
    return c.select(
        "map_code",
        "cluster",
        F.concat_ws("-", "map_code", F.col("rank").cast("string")).alias("name"),
        F.col("rank").cast("int"),
        "cells",
        "deaths",
        "centre_x",
        "centre_y",
    )


def death_hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Death hotspots per map: connected groups of hot grid cells, with centre and size.

    Hot cells (``HOT_FACTOR`` x the map's mean per occupied cell, at least 2
    deaths) are linked to hot neighbours among their eight surrounding cells
    and grouped into connected components. Each cluster reports its deaths,
    cells, the mean position of its deaths, and a name ``<map>-<rank>`` by
    deaths. The graph has at most one vertex per grid cell.
    """
    return _clusters(_hot_cells(spark, _binned_deaths(spark, root)))


def hotspot_death_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every placeable death labelled with the hotspot it fell in (null outside hotspots).

    Replay pages colour deaths by hotspot with it. Each hot cell gets its
    hotspot's name first, so deaths meet one small table, by cell; each kill
    row keeps its own identity (match, time, victim).
    """
    binned = _binned_deaths(spark, root)
    hot = _hot_cells(spark, binned)
    names = hot.join(_clusters(hot).select("map_code", "cluster", "name"), ["map_code", "cluster"])
    names = names.select("map_code", "cx", "cy", F.col("name").alias("hotspot"))
    # at most one row per cell of the map grid, so it is small enough to broadcast whatever the number of deaths
    return binned.join(F.broadcast(names), ["map_code", "cx", "cy"], "left").select(
        "match_id", "event_ts", "victim_account", "map_code", "cx", "cy", "hotspot"
    )


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "placement_model",
    "final_zone_forecast",
    "ban_risk_model",
    "skill_rating",
    "death_hotspot_clusters",
    "hotspot_death_labels",
)
