"""Running matches followed while telemetry streams in, each closed with a summary once it goes quiet.

A stretch of a match is a run of events at most ten minutes apart. Two events
within one slot of ten minutes always belong together, so the stream keeps its
state by match and slot: a lobby that runs for weeks is spread over thousands
of keys, and no key holds more than ten minutes of events. The state lies on
disk in RocksDB, knows every event it has counted and never expires, so an
event counts once, however late it comes.

A timer tells when the clock of arrivals has passed a slot's last event by ten
minutes. Each batch stores the slots that changed, joins the slots of their
matches into stretches and replaces these matches' summaries. A late event may
so lengthen a closed stretch or join two; the summaries before it disappear.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from dropzone.functions.columns import json_int, valid_json_object
from dropzone.operators.upsert import merge_into, query_run_id
from dropzone.streaming.arrivals import arriving_files
from dropzone.streaming.state import state_on_disk

QUIET_S = 600
# Folders that the stored slots and summaries of all matches are dealt over.
BUCKETS = 16

# Every stretch of every match, from the whole table at once.
LIVE_MATCH_STATE_SQL = """WITH t AS (SELECT DISTINCT ON (event_id) *, epoch_us(event_ts) AS us FROM telemetry),
g AS (SELECT *, coalesce(us - lag(us) OVER w > 600000000, true) AS apart FROM t WINDOW w AS (PARTITION BY match_id ORDER BY us, event_id)),
n AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY match_id ORDER BY us, event_id) AS stretch,
  CASE WHEN event_type = 'LogGameStatePeriodic' AND json_valid(payload) THEN
    CAST(trunc(TRY_CAST(json_extract_string(payload, '$.gameState.numAlivePlayers') AS DOUBLE)) AS INT) END AS alive FROM g)
SELECT match_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events, count(DISTINCT account_id) AS players,
       arg_max(alive, (us, event_id)) FILTER (WHERE alive IS NOT NULL) AS alive
FROM n GROUP BY match_id, stretch"""

SLOT = (
    "match_id string, slot long, first_us long, last_us long, events long, players array<string>,"
    " alive int, alive_us long, alive_id long, quiet boolean"
)
SUMMARY = "match_id string, first_ts timestamp, last_ts timestamp, events long, players long, alive int, closed boolean, bucket int"


class SlotState(StatefulProcessor):
    """Events of one match in one slot, each counted once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Open the state of a key."""
        self.handle = handle
        self.counted = handle.getListState("counted", "event_id long, account_id string")
        self.summary = handle.getValueState("summary", "first_us long, last_us long, alive int, alive_us long, alive_id long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        """Count new events and return the slot as it is now, unless all were known."""
        counted = {r[0]: r[1] for r in self.counted.get()}
        new = {r.event_id: r for r in rows if r.event_id not in counted}
        if not new:
            return
        first, last, *alive = self.summary.get() if self.summary.exists() else (None, None, None, None, None)
        times = [r.event_us for r in new.values()] + [t for t in (first, last) if t is not None]
        states = [(r.event_us, r.event_id, r.alive) for r in new.values() if r.alive is not None]
        if alive[0] is not None:
            states.append((alive[1], alive[2], alive[0]))
        latest = max(states, default=(None, None, None))
        values = (min(times), max(times), latest[2], latest[0], latest[1])
        self.counted.appendList([(r.event_id, r.account_id) for r in new.values()])
        self.summary.update(values)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(values[1] // 1000 + QUIET_S * 1000)
        yield self._row(key, values, {**counted, **{i: r.account_id for i, r in new.items()}}, False)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """Return the slot again, marked as quiet."""
        yield self._row(key, tuple(self.summary.get()), {r[0]: r[1] for r in self.counted.get()}, True)

    def close(self) -> None:
        """Nothing to release."""

    @staticmethod
    def _row(key: tuple, values: tuple, accounts: dict[int, str | None], quiet: bool) -> Row:
        first, last, alive, alive_us, alive_id = values
        players = sorted({a for a in accounts.values() if a is not None})
        return Row(
            match_id=key[0], slot=key[1], first_us=first, last_us=last, events=len(accounts), players=players,
            alive=alive, alive_us=alive_us, alive_id=alive_id, quiet=quiet,
        )


def match_slots(telemetry: DataFrame) -> DataFrame:
    """Slots of raw telemetry rows, one row for each slot with an event."""
    state = (F.col("event_type") == "LogGameStatePeriodic") & valid_json_object("payload")
    return telemetry.select(
        "match_id",
        "event_id",
        "ingest_ts",
        "account_id",
        F.unix_micros("event_ts").alias("event_us"),
        F.floor(F.unix_micros("event_ts") / F.lit(QUIET_S * 1_000_000)).alias("slot"),
        F.when(state, json_int("payload", "$.gameState.numAlivePlayers")).alias("alive"),
    )


def stretches(slots: DataFrame) -> DataFrame:
    """Summary of every stretch, from the slots of whole matches."""
    order = Window.partitionBy("match_id").orderBy("slot")  # one row for ten minutes of a match
    apart = F.col("first_us") - F.lag("last_us").over(order) > QUIET_S * 1_000_000
    numbered = slots.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("stretch", F.sum("apart").over(order))
    alive = F.when(F.col("alive").isNotNull(), F.struct("alive_us", "alive_id", "alive"))
    players = numbered.select("match_id", "stretch", F.explode("players").alias("account_id")).groupBy("match_id", "stretch").agg(
        F.count_distinct("account_id").alias("players")
    )
    summed = numbered.groupBy("match_id", "stretch").agg(
        F.timestamp_micros(F.min("first_us")).alias("first_ts"),
        F.timestamp_micros(F.max("last_us")).alias("last_ts"),
        F.sum("events").alias("events"),
        F.max(alive)["alive"].alias("alive"),
        F.max_by("quiet", "slot").alias("closed"),
    )
    return summed.join(players, ["match_id", "stretch"], "left").select(
        "match_id", "first_ts", "last_ts", "events", F.coalesce("players", F.lit(0)).cast("long").alias("players"), "alive", "closed"
    )


def summarize_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the slots of one batch and replace the summaries of their matches."""
    run_id = query_run_id(spark, batch_id)
    schema = StructType.fromDDL(SLOT)
    bucket = F.pmod(F.xxhash64("match_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    # a slot may have changed and gone quiet in one batch
    latest = F.max_by(F.struct(*schema.names[2:]), F.struct("events", "quiet")).alias("s")
    changed = batch.groupBy("match_id", "slot").agg(latest).select("match_id", "slot", "s.*", bucket).persist()
    if not changed.isEmpty():
        merge_into(spark, f"{out_dir}/slots", changed, ["match_id", "slot"], ["bucket"], run_id=run_id)
        buckets = [r.bucket for r in changed.select("bucket").distinct().collect()]  # at most BUCKETS
        slots = read_slots(spark, out_dir).where(F.col("bucket").isin(buckets))
        own = slots.join(changed.select("match_id").distinct(), "match_id", "left_semi")
        merge_into(
            spark, f"{out_dir}/summaries", stretches(own).select("*", bucket), ["match_id"], ["bucket"], run_id=run_id, dedupe=False
        )
    changed.unpersist()


def run_live_matches(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, disorder: str = "1 hour"
) -> None:
    """Follow the matches in every telemetry file now under ``source`` not processed before, then stop.

    The clock of arrivals is the latest ``ingest_ts`` less ``disorder``, the time
    by which rows may arrive out of order before a summary is closed too early.
    Rows behind the clock still count. Needs protobuf in Python.
    """
    files = arriving_files(spark, "telemetry", source, max_files_per_trigger)
    slots = (
        match_slots(files)
        .withWatermark("ingest_ts", disorder)
        .drop("ingest_ts")  # it drives the timers; were it still here, the operator would drop rows behind it
        .groupBy("match_id", "slot")
        .transformWithState(SlotState(), SLOT, outputMode="Update", timeMode="EventTime")
    )
    writer = (
        slots.writeStream.foreachBatch(lambda batch, number: summarize_batch(spark, batch, number, out_dir))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        writer.start().awaitTermination()


def read_slots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored slots of all matches."""
    return spark.read.schema(f"{SLOT}, bucket int").parquet(f"{out_dir}/slots")


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current summaries; ``closed`` ones have gone quiet."""
    return spark.read.schema(SUMMARY).parquet(f"{out_dir}/summaries").drop("bucket")
