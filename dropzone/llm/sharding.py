"""Contiguous shards of nearly equal size, cut from global prefix sums.

Documents are ordered by id over range partitions. Each partition sums its
sizes, the partition totals give each partition its place in the global sum,
and every document falls into the shard in which its middle byte lies. Only
ids, sizes and checksums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize

# Bytes that a stored document takes besides its text.
RECORD_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int = 40, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Shard and place of every document: ``(doc_id, size, text_crc32, shard, slot)``.

    ``size`` is the text's UTF-8 bytes plus ``record_bytes``; shards hold
    neighbouring ids and differ in bytes by about one document. ``slot`` counts
    the documents of a shard from 0. A null text counts as empty, null ids come
    first, repeated rows are placed one after the other, other columns are
    ignored. A document longer than a shard's share leaves a neighbour empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + record_bytes).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    order = ["doc_id", "text_crc32", "size"]
    placed = materialize(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    numbered = materialize(
        placed.join(F.broadcast(offsets), "part").select(  # a row for each range partition
            *order,
            F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("row"),
        ),
        "shard-rows",
    )
    first = numbered.groupBy("shard").agg(F.min("row").alias("first_row"))
    return numbered.join(F.broadcast(first), "shard").select(  # a row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write ``docs`` to ``path``, one ``shard=N`` folder each, in slot order. Ids must be unique."""
    placed = balanced_shards(docs, shards).select("doc_id", "shard", "slot")
    joined = docs.drop("shard", "slot").join(placed, "doc_id")
    joined.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
