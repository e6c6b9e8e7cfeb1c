"""Continuous landing of telemetry files as the typed event table.

Each micro-batch keeps one row per ``event_id``, drops events already landed
by earlier batches (an anti-join against only the event-date and event-type
partitions the batch touches), and appends the rest: valid events to the
event table, invalid payloads to the quarantine. A replayed batch finds its
events already landed and appends nothing, so every event lands once across
batches, restarts and failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.operators.upsert import touched_partitions
from dropzone.plans.telemetry import INGESTED, typed_events
from dropzone.streaming.arrivals import arriving_files

STREAM_QUARANTINE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def land_batch(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    """Append the not yet landed events of one batch to ``events`` and ``quarantine``."""
    typed = typed_events(batch).distinct().persist()  # copies of an event are equal in all columns
    events_path, quarantine_path = f"{out_dir}/events", f"{out_dir}/quarantine"

    good = typed.where(F.col("_valid")).select(*INGESTED.names)
    seen = touched_partitions(spark, events_path, INGESTED, good, ["event_date", "event_type"])
    if seen is not None:
        good = good.join(seen.select("event_id"), "event_id", "left_anti")
    good = good.hint("rebalance", "event_date", "event_type")  # or every task would write a file for each date and type
    good.write.mode("append").partitionBy("event_date", "event_type").parquet(events_path)

    bad = typed.where(~F.col("_valid")).select(
        "event_id", "payload", F.lit("payload_not_json_object").alias("reason"), "event_date"
    )
    seen_bad = touched_partitions(spark, quarantine_path, STREAM_QUARANTINE, bad, ["event_date"])
    if seen_bad is not None:
        bad = bad.join(seen_bad.select("event_id"), "event_id", "left_anti")
    bad.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(quarantine_path)
    typed.unpersist()


def run_telemetry_landing(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Land every telemetry file now under ``source`` not processed before, then stop."""
    stream = arriving_files(spark, "telemetry", source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda b, _: land_batch(spark, b, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed event table under ``out_dir``, columns in declared order."""
    return spark.read.schema(INGESTED).parquet(f"{out_dir}/events").select(*INGESTED.names)
