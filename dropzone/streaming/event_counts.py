"""Streaming five-minute event counts per event type, correct under late and repeated events.

Counting distinct events across micro-batches needs to know which event ids
were counted before. Instead of holding every id in streaming state, the job
keeps a table of counted ids partitioned by event date and anti-joins each
batch against the dates it touches. Per batch:

1. keep new events (one per ``event_id``, not counted before) and save them
   to a staging folder named by the batch id, reused if the batch is replayed;
2. add their counts per window into the result table under the batch id
   (a ledger makes a repeated merge a no-op);
3. record their ids as counted.

With ``lateness`` set, windows are finalised once the watermark (latest
event time seen in earlier batches minus the lateness) passes their end;
events for finalised windows go to a late-data table instead of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.columns import utc_date, utc_slot
from dropzone.operators.upsert import merge_into, query_run_id, touched_partitions
from dropzone.sources import fs
from dropzone.streaming.arrivals import arriving_files

WINDOW_S = 300

COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("window_date", T.DateType()),
    ]
)
SEEN = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event_date", T.DateType())])
NEW = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("late", T.BooleanType()),
    ]
)
LATE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
MARKS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_event_us", T.LongType())])


def _watermark_us(spark: SparkSession, state: str, lateness_s: int) -> int | None:
    path = f"{state}/marks"
    if not fs.exists(spark, path):
        return None
    top = spark.read.schema(MARKS).parquet(path).agg(F.max("max_event_us")).collect()[0][0]
    return None if top is None else int(top) - lateness_s * 1_000_000


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, lateness_s: int | None = None) -> None:
    """Fold one micro-batch of raw telemetry into the counts under ``state``."""
    run_id = query_run_id(spark, batch_id)
    staged = f"{state}/_new/{run_id}"
    seen_path = f"{state}/seen"
    made_staging = not fs.committed(spark, staged)
    if made_staging:
        b = batch.select("event_id", "event_type", "event_ts").distinct()
        b = b.withColumn("event_date", utc_date("event_ts"))
        seen = touched_partitions(spark, seen_path, SEEN, b, ["event_date"])
        if seen is not None:
            b = b.join(seen.select("event_id"), "event_id", "left_anti")
        mark = _watermark_us(spark, state, lateness_s) if lateness_s is not None else None
        window_end_us = F.unix_micros(utc_slot("event_ts", WINDOW_S)) + F.lit(WINDOW_S * 1_000_000)
        late = window_end_us <= F.lit(mark) if mark is not None else F.lit(False)
        b.withColumn("late", late).select(*NEW.names).write.mode("overwrite").parquet(staged)
    new = spark.read.schema(NEW).parquet(staged)

    on_time = new.where(~F.col("late"))
    counts = on_time.groupBy(utc_slot("event_ts", WINDOW_S).alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    counts = counts.withColumn("window_date", utc_date("window_start")).select(*COUNTS.names)
    merge_into(spark, f"{state}/counts", counts, ["window_start", "event_type"], ["window_date"], "add", run_id)
    if lateness_s is not None:
        late_path = f"{state}/late"
        late_rows = new.where(F.col("late")).select("event_id", "event_type", "event_ts", "event_date")
        if fs.exists(spark, late_path):
            late_rows = late_rows.join(spark.read.schema(LATE).parquet(late_path).select("event_id"), "event_id", "left_anti")
        late_rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(late_path)
        top = new.agg(F.max(F.unix_micros("event_ts"))).collect()[0][0]
        if top is not None:
            spark.createDataFrame([(batch_id, int(top))], MARKS).write.mode("append").parquet(f"{state}/marks")

    ids = new.select("event_id", "event_date")
    old = touched_partitions(spark, seen_path, SEEN, ids, ["event_date"])
    if old is not None:
        ids = ids.join(old.select("event_id"), "event_id", "left_anti")
    ids.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(seen_path)
    if made_staging:
        fs.remove_own(spark, staged)


def run_event_counts(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    lateness_s: int | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count the events of every telemetry file now under ``source`` not processed before, then stop."""
    stream = arriving_files(spark, "telemetry", source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda b, i: count_batch(spark, b, i, state, lateness_s))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, state: str) -> DataFrame:
    """Current ``(window_start, event_type, events)`` rows."""
    return spark.read.schema(COUNTS).parquet(f"{state}/counts").select("window_start", "event_type", "events")


def read_late(spark: SparkSession, state: str) -> DataFrame:
    """Events that arrived after their window was finalised."""
    return spark.read.schema(LATE).parquet(f"{state}/late").select(*LATE.names)


def read_final_counts(spark: SparkSession, state: str, lateness_s: int) -> DataFrame:
    """Counts with ``final`` = the window's end has passed the current watermark."""
    mark = _watermark_us(spark, state, lateness_s)
    end = F.unix_micros("window_start") + F.lit(WINDOW_S * 1_000_000)
    final = end <= F.lit(mark) if mark is not None else F.lit(False)
    return read_counts(spark, state).withColumn("final", final)


def batch_event_counts(telemetry: DataFrame) -> DataFrame:
    """The same counts over a table read as a batch: distinct events per window and type."""
    t = telemetry.select("event_id", "event_type", "event_ts").distinct()
    return t.groupBy(utc_slot("event_ts", WINDOW_S).alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


