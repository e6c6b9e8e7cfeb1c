"""Iterative graph algorithms as DataFrame jobs: PageRank and connected components.

Each iteration is one join of the edge table with the current vertex values
and one aggregation per target vertex (partial aggregation first, so a
vertex with a huge in-degree does not skew a task). The new vertex values
are written to the session's shared working folder and the iteration before
is removed, so plans stay small and a lost executor costs one iteration.
Only scalars (the convergence measure) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.session import new_output_dir
from dropzone.sources import fs


def _saver(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Function that writes a table under ``folder`` and reads it back."""

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return saved


def pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 5e-5,
    max_iter: int = 500,
) -> DataFrame:
    """PageRank scores ``(id, score)`` of a weighted directed graph; scores sum to 1.

    ``edges`` has ``src``, ``dst``, ``w``; ``vertices`` has ``id``. Rank of a
    vertex without out-edges is spread evenly over all vertices. Each score is
    within ``rel_tol`` of its exact value, relative to that value: a step that
    changes no vertex by more than ``rel_tol * (1 - damping) / N`` proves it,
    since the exact scores are the same linear function of ``(1 - damping) / N``
    as the remaining error is of the last change. Each step also subtracts the
    part of its change that the step before predicts (Anderson acceleration of
    depth one), which halves the number of steps. Raises an error if
    ``max_iter`` steps do not suffice.
    """
    spark = edges.sparkSession
    folder = new_output_dir(spark, "ranks")
    saved = _saver(spark, folder)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    trans = saved(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")), "edges")
    has_out = trans.select(F.col("src").alias("id")).distinct().withColumn("dangling", F.lit(False))
    v = saved(
        vertices.select("id").distinct().join(has_out, "id", "left").select("id", F.coalesce("dangling", F.lit(True)).alias("dangling")),
        "vertices",
    )
    n, dangling = v.agg(F.count(F.lit(1)), F.count_if("dangling")).collect()[0]
    if n == 0:
        return v.select("id", F.lit(None).cast("double").alias("score"))
    base = (1.0 - damping) / n
    # r: input of the step, y: its output
    ranks = v.select("id", "dangling", F.lit(1.0 / n).alias("r"), F.lit(None).cast("double").alias("y0"), F.lit(None).cast("double").alias("d0"))
    mass, mass0 = dangling / n, 0.0
    change = F.col("y") - F.col("r")
    turn = change - F.col("d0")
    for i in range(1, max_iter + 1):
        passed = trans.join(ranks.select(F.col("id").alias("src"), "r"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("r")).alias("c")
        )
        y = F.lit(base + damping * mass / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        step = saved(ranks.join(passed, F.col("id") == F.col("dst"), "left").select("id", "dangling", "r", "y0", "d0", y.alias("y")), f"step-{i}")
        largest, along, length, mass_y = step.agg(
            F.max(F.abs(change)), F.sum(change * turn), F.sum(turn * turn), F.sum(F.when(F.col("dangling"), F.col("y")).otherwise(0.0))
        ).collect()[0]
        if i > 1:
            fs.remove_own(spark, f"{folder}/step-{i - 1}")
        if largest <= rel_tol * base:
            fs.remove_own(spark, f"{folder}/edges")
            return step.select("id", F.col("y").alias("score"))
        back = along / length if length else 0.0
        following = F.col("y") - F.lit(back) * (F.col("y") - F.coalesce("y0", "y"))
        ranks = step.select("id", "dangling", following.alias("r"), F.col("y").alias("y0"), change.alias("d0"))
        mass, mass0 = mass_y - back * (mass_y - mass0), mass_y
    raise RuntimeError(f"ranks did not converge within {max_iter} iterations")


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, max_iter: int = 200) -> DataFrame:
    """``(id, component)`` with ``component`` = smallest id of the vertex's component.

    Undirected: each edge ``(src, dst)`` links both ways. Labels start as the
    smallest id among a vertex and its neighbours and repeatedly take the
    smallest label among neighbours, then the label of that label, until no
    label changes. A vertex also tells its new label to the vertex it was
    labelled with before, so whole groups merge at once: 5,000 vertices linked
    in a row in random order take about 20 rounds, not thousands. Each round is
    written to the shared working folder and the round before it removed.
    Labels are joined by shuffling: as broadcasts, all of them would pass through
    the driver several times a round.
    Raises an error if labels still change after ``max_iter`` rounds.
    """
    spark = edges.sparkSession
    folder = new_output_dir(spark, "components")
    saved = _saver(spark, folder)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    if vertices is not None:
        both = both.unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst")))
    both = saved(both.distinct(), "edges")
    labels = saved(both.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("id"), F.least("src", "m").alias("label"), F.col("src").alias("before")
    ), "round-0")
    for i in range(1, max_iter + 1):
        told = both.join(labels.select(F.col("id").alias("src"), "label").hint("merge"), "src").select("dst", "label")
        merged = labels.where("label < before").select(F.col("before").alias("dst"), "label")
        msgs = told.unionByName(merged).groupBy("dst").agg(F.min("label").alias("m"))
        # pointer jumping: a vertex's label is a vertex of the same component,
        # so taking that vertex's own label is safe and halves chains
        jump = labels.select(F.col("id").alias("m"), F.col("label").alias("further"))
        step = msgs.join(jump.hint("merge"), "m").select(F.col("dst").alias("id"), F.least("m", "further").alias("new"))
        new = labels.join(step.hint("merge"), "id").select(
            "id", F.least("label", "new").alias("label"), F.col("label").alias("before")
        )
        new = saved(new, f"round-{i}")
        fs.remove_own(spark, f"{folder}/round-{i - 1}")
        labels = new
        if not labels.where("label < before").limit(1).count():
            fs.remove_own(spark, f"{folder}/edges")
            return labels.select("id", F.col("label").alias("component"))
    raise RuntimeError(f"components still change after {max_iter} rounds")
