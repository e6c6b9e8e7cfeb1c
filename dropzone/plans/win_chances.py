"""How likely each team is to win, told ten minutes into a match."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.plans.common import distinct_rosters, load, ordinary
from dropzone.session import new_output_dir

FORECAST_AT_S = 600
TEAM_FEATURES = ["kills", "log_kills", "log_alive", "has_losses"]
# Log-odds taken from a team without living players, which wins only if the kill records are wrong.
ELIMINATED = 10.0
# Scores further than this below a match's best count as this far, so that every chance stays above 0.
WIDEST = 50.0


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    """One row per team of each ordinary match with a single winner: its standing at ten minutes, and whether it ``won``."""
    rosters = distinct_rosters(load(spark, root, "match_players")).select("match_id", "account_id", "team_id", "placement")
    winners = rosters.where("placement = 1").groupBy("match_id").agg(F.min("team_id").alias("winner"), F.max("team_id").alias("other"))
    matches = load(spark, root, "matches").where(ordinary()).select("match_id").join(winners.where("winner = other"), "match_id")
    early = load(spark, root, "kill_events").where(F.col("elapsed_s") <= FORECAST_AT_S)
    early = early.select("match_id", "event_ts", "killer_account", "victim_account").distinct()
    killed = F.struct(F.col("victim_account").alias("account_id"), F.lit(1).alias("died"), F.lit(0).alias("kills"))
    scored = (F.col("killer_account") != F.col("victim_account")).cast("int")
    killer = F.struct(F.col("killer_account").alias("account_id"), F.lit(0).alias("died"), scored.alias("kills"))
    deeds = early.select("match_id", F.inline(F.array(killed, killer))).groupBy("match_id", "account_id").agg(
        F.max("died").alias("died"), F.sum("kills").alias("kills")
    )
    players = rosters.join(matches.select("match_id", "winner"), "match_id").join(deeds, ["match_id", "account_id"], "left")
    died, kills = F.coalesce("died", F.lit(0)), F.coalesce("kills", F.lit(0))
    teams = players.groupBy("match_id", "winner", "team_id").agg(
        F.sum(1 - died).alias("alive"), F.max(died).cast("double").alias("has_losses"), F.sum(kills).cast("double").alias("kills")
    )
    return teams.select(
        "match_id",
        "team_id",
        F.col("match_id").rlike("[89A-Za-z]$").alias("holdout"),
        (F.col("team_id") == F.col("winner")).alias("won"),
        "alive",
        "kills",
        F.log1p("kills").alias("log_kills"),
        F.log(F.greatest("alive", F.lit(1))).alias("log_alive"),
        "has_losses",
    )


def winner_comparisons(teams: DataFrame) -> DataFrame:
    """Each match's winner compared with every other living team: the difference of their features, in both directions.

    All comparisons of a match weigh 1 together.
    """
    living = teams.where("alive > 0")
    best = living.where("won").select("match_id", *[F.col(f).alias(f"won_{f}") for f in TEAM_FEATURES])
    both = living.where("NOT won").join(best, "match_id").withColumn("label", F.explode(F.array(F.lit(1.0), F.lit(0.0))))
    sign = 2 * F.col("label") - 1
    weight = 1 / F.count("*").over(Window.partitionBy("match_id"))  # the teams of one match
    return both.select("label", weight.alias("weight"), *[(sign * (F.col(f"won_{f}") - F.col(f))).alias(f) for f in TEAM_FEATURES])


def win_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Chance of each team to win, as known after ten minutes: ``(match_id, team_id, win_chance)``.

    A logistic model learns from the matches whose id does not end in 8, 9 or
    a letter what sets a winner apart from the other living teams; its scores
    give the chances in the remaining matches, which add up to 1. The fitted
    pipeline is saved under ``model_dir``. Without a match to learn from, all
    living teams have equal chances and nothing is saved.
    """
    teams = team_standings(spark, root)
    examples = winner_comparisons(teams.where("NOT holdout")).persist()
    later = teams.where("holdout")
    if examples.isEmpty():
        scored = later.withColumn("score", F.lit(0.0))
    else:
        assembler = VectorAssembler(inputCols=TEAM_FEATURES, outputCol="features")
        odds = LogisticRegression(weightCol="weight", fitIntercept=False, regParam=0.01)
        model = Pipeline(stages=[assembler, odds]).fit(examples)
        model.write().overwrite().save(model_dir or new_output_dir(spark, "win_forecast"))
        scored = model.transform(later).withColumn("score", vector_to_array("rawPrediction")[1])
    examples.unpersist()
    match = Window.partitionBy("match_id")  # the teams of one match
    score = F.when(F.col("alive") > 0, F.col("score")).otherwise(F.col("score") - ELIMINATED)
    scored = scored.withColumn("score", score)
    odds = F.exp(F.greatest(F.col("score") - F.max("score").over(match), F.lit(-WIDEST)))
    return scored.withColumn("odds", odds).select("match_id", "team_id", (F.col("odds") / F.sum("odds").over(match)).alias("win_chance"))


# Jobs of this module, each a function of (spark, data root).
JOBS = ("win_forecast",)
