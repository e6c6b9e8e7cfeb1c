"""Keyed merges into partitioned Parquet tables, safe to repeat.

A merge rewrites only the partitions its batch touches: the touched
partitions are read (partition pruning), combined with the batch, written to
a staging folder, and then swapped in with dynamic partition overwrite. Each
merge may carry a run id; committed ids are kept in the table's ``_runs``
ledger, so merging a run again is a no-op. A crash at any point can be
resumed by running the same merge again: a completed staging folder is
reused, so the swapped-in content is identical. A merge removes only a
staging folder it wrote itself; one reused from an interrupted run is left
in place.

``_runs`` and ``_staging`` start with an underscore, so Spark ignores them
when it reads the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.sources import fs

_LEDGER = T.StructType([T.StructField("run_id", T.StringType(), False)])


def merged_runs(spark: SparkSession, table: str) -> DataFrame:
    """Run ids already merged into ``table``."""
    ledger = f"{table}/_runs"
    if not fs.exists(spark, ledger):
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).parquet(ledger)


def _already_merged(spark: SparkSession, table: str, run_id: str) -> bool:
    return merged_runs(spark, table).where(F.col("run_id") == run_id).limit(1).count() > 0


def touched_partitions(
    spark: SparkSession, table: str, schema: T.StructType, batch: DataFrame, partition_by: Sequence[str]
) -> DataFrame | None:
    """Rows of ``table`` in the partitions that hold rows of ``batch``; None if there are none.

    Lists of values per partition column prune the scan, whatever their
    number; with several columns a join keeps only the combinations that occur.
    """
    if not fs.exists(spark, table):
        return None
    values = batch.select(*partition_by).distinct()
    rows = values.collect()  # one row for each partition written
    if not rows:
        return None
    stored = spark.read.schema(schema).parquet(table).select(*schema.names)
    for i, name in enumerate(partition_by):
        own = {row[i] for row in rows}
        found = F.col(name).isin([v for v in own if v is not None])
        stored = stored.where(found | F.col(name).isNull() if None in own else found)
    if len(partition_by) > 1:
        wanted = spark.createDataFrame(rows, values.schema).select([F.col(c).alias(f"_{c}") for c in partition_by])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by]
        stored = stored.join(wanted, same, "left_semi")
    return stored


def query_run_id(spark: SparkSession, batch_id: int) -> str:
    """Run id of a streaming query's micro-batch.

    Holds the query's own id, so a query with a new checkpoint, whose batches
    count from 0 again, is not taken for one that was merged before.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-batch-{batch_id}"


def merge_into(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    combine: str = "replace",
    run_id: str | None = None,
    dedupe: bool = True,
) -> bool:
    """Merge ``batch`` into the Parquet table at ``table``; return False if ``run_id`` was merged before.

    ``combine="replace"`` keeps the batch's row for a key (insert or update
    in place); ``combine="add"`` adds the numeric non-key columns of both
    sides. ``partition_by`` must be non-empty and a function of the keys, so
    every key lives in exactly one partition. With ``dedupe=False`` the batch
    may hold several rows per key, which then replace all stored rows of
    that key together (for example every period of one account).
    """
    if not partition_by:
        raise ValueError("a merged table must be partitioned")
    if combine not in ("replace", "add"):
        raise ValueError("combine must be 'replace' or 'add'")
    if run_id is not None and _already_merged(spark, table, run_id):
        return False
    run = run_id or uuid.uuid4().hex
    staging = f"{table}/_staging/{run}"
    schema = batch.schema
    made_staging = not fs.committed(spark, staging)
    if made_staging:
        existing = touched_partitions(spark, table, schema, batch, partition_by)
        if combine == "replace":
            fresh = batch.dropDuplicates(list(keys)) if dedupe else batch
            merged = fresh if existing is None else existing.join(fresh, list(keys), "left_anti").unionByName(fresh)
        else:
            values = [c for c in schema.names if c not in keys and c not in partition_by]
            both = batch if existing is None else existing.unionByName(batch)
            extra = [c for c in partition_by if c not in keys]
            merged = both.groupBy(*keys, *extra).agg(*[F.sum(c).cast(schema[c].dataType).alias(c) for c in values])
        merged = merged.select(*schema.names).hint("rebalance", *partition_by)  # few files for each partition
        merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    staged = spark.read.schema(schema).parquet(staging).select(*schema.names)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table)
    )
    if run_id is not None:
        spark.createDataFrame([(run_id,)], _LEDGER).coalesce(1).write.mode("append").parquet(f"{table}/_runs")
    if made_staging:
        fs.remove_own(spark, staging)
    return True


def upsert_rows(
    spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str], partition_by: Sequence[str], run_id: str | None = None
) -> bool:
    """Insert or update the rows of ``batch``; return False if ``run_id`` was merged before.

    For tables that mostly grow: new keys are appended, rows already stored
    are left alone, and only partitions in which a stored row changes are
    rewritten. After a crash, the same call finds what was stored and adds the
    rest. ``partition_by`` must be a function of the keys, as in
    :func:`merge_into`.
    """
    if run_id is not None and _already_merged(spark, table, run_id):
        return False
    names = batch.schema.names
    changes = batch.dropDuplicates(list(keys))
    stored = touched_partitions(spark, table, batch.schema, batch, partition_by)
    if stored is None:
        changes = changes.withColumn("_known", F.lit(False))
    else:
        old = stored.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.struct(*names).alias("_old"))
        changes = changes.join(old, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys], "left")
        changes = changes.where(~F.struct(*names).eqNullSafe(F.col("_old"))).select(*names, F.col("_old").isNotNull().alias("_known"))
    staging = f"{table}/_staging/{uuid.uuid4().hex}"
    changes.write.parquet(staging)
    changes = spark.read.schema(changes.schema).parquet(staging)
    updates = changes.where("_known").drop("_known")
    if not updates.isEmpty():
        merge_into(spark, table, updates, keys, partition_by)
    new = changes.where("NOT _known").drop("_known").hint("rebalance", *partition_by)
    new.write.mode("append").partitionBy(*partition_by).parquet(table)
    if run_id is not None:
        spark.createDataFrame([(run_id,)], _LEDGER).coalesce(1).write.mode("append").parquet(f"{table}/_runs")
    fs.remove_own(spark, staging)
    return True


def read_merged(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current content of a merged table, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(table).select(*schema.names)
