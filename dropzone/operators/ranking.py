"""Ranks and top-k without moving a whole table into one task.

A window with no partition clause runs in a single task. ``dense_rank_by``
instead range-partitions the distinct values of the ranking column, ranks
within each partition, and shifts by the number of distinct values in the
earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.session import new_output_dir


def dense_rank_by(df: DataFrame, col: str, ascending: bool = True, out: str = "rank", parts: int | None = None) -> DataFrame:
    """Add ``out`` = dense rank of ``col`` (equal values share a rank, no gaps)."""
    order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    values = df.select(col).distinct()
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = values.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id())
    # written once: ranks and offsets must see the same partitions
    path = new_output_dir(df.sparkSession, "dense-rank")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    # one row per partition of the ranking shuffle, so the broadcast is small by construction
    ranks = local.join(F.broadcast(offsets), "_part").select(col, (F.col("_offset") + F.col("_local")).cast("int").alias(out))
    return df.join(ranks, col)


def top_k(df: DataFrame, k: int, order: list, out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``out`` = 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    ``k`` rows per task, so only the survivors are ranked in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)))
