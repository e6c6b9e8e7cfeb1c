"""Mixing of sources to target weights by repeating documents.

Words are summed per source, the budget is shared out by weight, and each
source gets a repetition rate. A document is taken ``floor(rate)`` times plus
one copy drawn with the remaining fraction as its probability, from a hash of
its id and its source's seed. The draw needs no shuffle of texts and a rerun
takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
# Seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _drawn(doc_id: Column, seed: Column, fraction: Column) -> Column:
    """True with probability ``fraction``, decided by a hash of the id and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.coalesce(doc_id, F.lit(-1)), seed), 11)
    return bits / F.lit(float(1 << 53)) < fraction


def source_rates(sizes: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words, whole copies, fraction and seed of each source of ``(doc_id, source, size)``.

    Sources in code point order, null last, take ``weights`` in turn. Their
    targets add up to ``share`` times all words; none exceeds ``cap`` times its
    source, and what a capped source leaves goes to the others by weight.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * cap
    ranked = totals.withColumn("weight", weight).withColumn("full", full)
    # sources fill up in order of full / weight; the highest level that its own source can take is the one to use
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spare = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    levels = ranked.withColumn("level", spare / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))
    rated = (
        levels.withColumn("level", F.max(fits).over(everything))
        .withColumn("target", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("source", "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("fraction"))
    )
    rated = materialize(rated, "source-rates")
    tries = [
        F.sum(F.when(_drawn(F.col("doc_id"), F.lit(seed), F.col("fraction")), F.col("size")).otherwise(0)).alias(f"t{seed}")
        for seed in range(SEEDS)
    ]
    drawn = with_rates(sizes, rated).groupBy(F.col("source").alias("tried")).agg(*tries)
    goal = F.col("fraction") * F.col("source_size")
    errors = F.array(*[F.abs(F.col(f"t{seed}") - goal) for seed in range(SEEDS)])
    seeded = rated.join(drawn, F.col("source").eqNullSafe(F.col("tried")))
    return materialize(
        seeded.select(*rated.columns, (F.array_position(errors, F.array_min(errors)) - 1).cast("int").alias("seed")),
        "source-seeds",
    )


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source's rate; Spark broadcasts ``rates`` by its written size."""
    named = rates.withColumnRenamed("source", "rated_source")
    return docs.join(named, F.col("source").eqNullSafe(F.col("rated_source"))).drop("rated_source")


def copies() -> Column:
    """How often a document is taken, from its id and the columns of its source's rate."""
    extra = _drawn(F.col("doc_id"), F.col("seed"), F.col("fraction")).cast("int")
    return (F.col("whole") + extra).cast("int")


def mix_report(docs: DataFrame) -> DataFrame:
    """Words taken of every document: ``(doc_id, size, source_size, target, taken)``.

    Null and empty texts have no words and take none. Sources without words
    have target 0. Rows that share a ``doc_id`` and source are drawn alike.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    rated = with_rates(sizes, source_rates(sizes))
    return rated.select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the target weights: each row repeated as often as it is taken, all columns kept."""
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    rates = source_rates(sizes).select("source", "whole", "fraction", "seed")
    named = rates.select([F.col(c).alias(f"_mix_{c}") for c in rates.columns])
    extra = _drawn(F.col("doc_id"), F.col("_mix_seed"), F.col("_mix_fraction")).cast("int")
    repeated = F.array_repeat(F.lit(True), (F.col("_mix_whole") + extra).cast("int"))
    return (
        docs.join(named, F.col("source").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(repeated))
        .select(docs.columns)
    )
