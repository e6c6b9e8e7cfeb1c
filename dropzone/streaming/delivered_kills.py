"""Death cell counts over delivered kill files that may arrive again under a new name.

Two files are copies when they hold the same rows, each equally often, in any
order. A file is known by its number of rows and two 64-bit sums of row hashes,
which do not depend on the order of rows. The table keeps these fingerprints in
``_files``, one row per counted file, so a copy is recognised however much
later it arrives. Each delivered file must be one Parquet file: a micro-batch
then always holds it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.grid import cell_of, in_extent
from dropzone.operators.heat import map_grid
from dropzone.operators.lookup import attach_map
from dropzone.operators.upsert import merge_into, query_run_id
from dropzone.sources import fs
from dropzone.sources.schemas import CELLS, schema_of
from dropzone.streaming.arrivals import arriving_files

FINGERPRINT = ["file_rows", "hash_a", "hash_b"]
COUNTED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_rows", T.LongType()),
        T.StructField("hash_a", T.DecimalType(38, 0)),
        T.StructField("hash_b", T.DecimalType(38, 0)),
        T.StructField("run", T.StringType()),
    ]
)


def file_cells(deliveries: DataFrame, maps: DataFrame) -> DataFrame:
    """Rows and summed row hashes per file, map and cell; the cell is null for rows that have no place on a map."""
    record = [c for c in deliveries.columns if c not in ("file_name", "delivered_at")]
    # hashing skips nulls, so which values are null is hashed too
    values = [*record, *[F.col(c).isNull() for c in record]]
    for name, seed in (("hash_a", 1), ("hash_b", 2)):
        deliveries = deliveries.withColumn(name, F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))
    grid = map_grid()
    points = attach_map(deliveries, maps, how="left")
    placed = in_extent("victim_x", "victim_y", grid)
    cx, cy = cell_of("victim_x", "victim_y", grid)
    return points.groupBy("file_name", "map_code", F.when(placed, cx).alias("cx"), F.when(placed, cy).alias("cy")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("hash_a").alias("hash_a"), F.sum("hash_b").alias("hash_b")
    )


def count_new_files(spark: SparkSession, table: str, deliveries: DataFrame, maps: DataFrame, run_id: str) -> None:
    """Add the cells of files whose content was not counted before to ``table``.

    Repeating a run changes nothing: its counts are merged once, and
    fingerprints it stored itself do not make its files look known.
    """
    cells = file_cells(deliveries, maps).persist()
    files = cells.groupBy("file_name").agg(
        F.sum("n").alias("file_rows"), *[F.sum(h).cast("decimal(38,0)").alias(h) for h in FINGERPRINT[1:]]
    )
    new = files.groupBy(*FINGERPRINT).agg(F.min("file_name").alias("file_name")).withColumn("run", F.lit(run_id))
    ledger = f"{table}/_files"
    if fs.exists(spark, ledger):
        known = spark.read.schema(COUNTED_FILES).parquet(ledger).where(F.col("run") != run_id)
        new = new.join(known, FINGERPRINT, "left_anti")
    new = new.select(*COUNTED_FILES.names).persist()
    counted = cells.where("map_code IS NOT NULL AND cx IS NOT NULL").join(new.select("file_name"), "file_name", "left_semi")
    added = counted.groupBy("map_code", "cx", "cy").agg(F.sum("n").alias("n"))
    merge_into(spark, table, added.select(*CELLS.names), ["map_code", "cx", "cy"], ["map_code"], "add", run_id)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(ledger)
    new.unpersist()
    cells.unpersist()


def run_delivered_kill_cells(
    spark: SparkSession, source: str, maps_path: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Count every delivered file now under ``source`` that earlier runs did not see, then stop.

    Call again when more files have arrived. Progress is kept in
    ``checkpoint``, the counts in the Parquet table ``table`` (see
    :func:`dropzone.streaming.kill_cells.read_cell_table`).
    """
    maps = spark.read.schema(schema_of("maps")).parquet(maps_path)
    query = (
        arriving_files(spark, "kill_deliveries", source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, i: count_new_files(spark, table, batch, maps, query_run_id(spark, i)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
