"""Death cell counts kept current while kill shard files arrive.

The stream bins each kill on its map grid and keeps a running count per
cell in Spark's checkpointed state (one state row per occupied cell, so the
state is bounded by maps x grid cells). Each micro-batch upserts the
absolute counts of the cells it changed into the result table, which makes a
replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.operators.heat import bin_points, map_grid
from dropzone.operators.upsert import merge_into, read_merged, query_run_id
from dropzone.plans.heat_maps import kill_points
from dropzone.sources.schemas import CELLS, schema_of
from dropzone.streaming.arrivals import arriving_files


def cell_count_stream(spark: SparkSession, source: str, maps_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming running counts ``(map_code, cx, cy, n)`` over kill shard files under ``source``."""
    kills = arriving_files(spark, "kill_events", source, max_files_per_trigger).select("map_code", "victim_x", "victim_y")
    maps = spark.read.schema(schema_of("maps")).parquet(maps_path)
    binned = bin_points(kill_points(kills, maps), map_grid())
    return binned.groupBy("map_code", "cx", "cy").agg(F.count(F.lit(1)).alias("n"))


def run_kill_heat_stream(
    spark: SparkSession,
    source: str,
    maps_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every shard file now under ``source`` that earlier runs did not, then stop.

    Call again when more files have arrived; progress is kept in
    ``checkpoint`` and the counts in the Parquet table ``table``
    (partitioned by ``map_code``).
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*CELLS.names).persist()
        merge_into(spark, table, batch, ["map_code", "cx", "cy"], ["map_code"], "replace", query_run_id(spark, batch_id))
        batch.unpersist()

    query = (
        cell_count_stream(spark, source, maps_path, max_files_per_trigger)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_cell_table(spark: SparkSession, table: str) -> DataFrame:
    """Current content of the streamed cell table."""
    return read_merged(spark, table, CELLS)
