import os

from pyspark.sql import functions as F

from dropzone.plans import heat_maps as hm
from dropzone.plans import telemetry as tm
from dropzone.streaming import delivered_kills as dk
from dropzone.streaming import event_counts as ec
from dropzone.streaming import kill_cells as kc
from dropzone.streaming import telemetry_landing as tl
from tests.oracle import assert_same, duck, rows_of_spark


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in row order, one sub-folder each, oldest first."""
    numbered = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = numbered.agg(F.min("_i"), F.max("_i")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for p in range(parts):
        chunk = numbered.where((F.col("_i") >= lo + p * step) & (F.col("_i") < lo + (p + 1) * step)).drop("_i")
        path = os.path.join(folder, f"chunk-{p:03d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_kill_heat_stream_survives_restarts(spark, odd, scratch):
    kills = spark.read.parquet(os.path.join(odd, "kill_events.parquet"))
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    chunks = [kills.where(F.col("shard") == s) for s in range(8)]
    maps = os.path.join(odd, "maps.parquet")
    table, ckpt = os.path.join(scratch, "cells"), os.path.join(scratch, "ckpt")
    for phase in (range(0, 3), range(3, 8)):
        for s in phase:
            chunks[s].coalesce(1).write.parquet(os.path.join(staging, f"shard-{s}"))
            os.rename(os.path.join(staging, f"shard-{s}"), os.path.join(landing, f"shard-{s}"))
        kc.run_kill_heat_stream(spark, f"{landing}/*", maps, table, ckpt, max_files_per_trigger=2)
    kc.run_kill_heat_stream(spark, f"{landing}/*", maps, table, ckpt)
    got = kc.read_cell_table(spark, table)
    assert_same(got, duck(odd), hm.KILL_CELLS_SQL)


def test_delivered_files_count_once_whatever_their_name(spark, odd, scratch):
    """Made-up deliveries of real kill rows: copies in another order, and one file that only looks like a copy."""
    kills = spark.read.parquet(os.path.join(odd, "kill_events.parquet"))
    maps = os.path.join(odd, "maps.parquet")
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "cells")

    def deliver(name, rows):
        named = rows.drop("shard").selectExpr(f"'{name}' AS file_name", "current_timestamp() AS delivered_at", "*")
        named.coalesce(1).write.parquet(os.path.join(landing, name))

    def run(checkpoint):
        dk.run_delivered_kill_cells(spark, f"{landing}/*", maps, table, os.path.join(scratch, checkpoint), 2)
        return rows_of_spark(kc.read_cell_table(spark, table))

    first, second = kills.where("shard < 4"), kills.where("shard >= 4")
    deliver("a", first)
    deliver("b", first.orderBy(F.desc("event_ts")))
    run("ckpt")
    deliver("c", second)
    deliver("d", first.orderBy("victim_x"))
    once = run("ckpt")
    assert_same(kc.read_cell_table(spark, table), duck(odd), hm.KILL_CELLS_SQL)
    assert run("another-ckpt") == once  # every file again, from the start
    # the same values as in the second file, but one of them stands in another column
    deliver("e", second.withColumn("killer_name", F.col("killer_account")).withColumn("killer_account", F.lit(None).cast("string")))
    deliver("f", second.withColumn("killer_name", F.lit(None).cast("string")))
    total = sum(r[3] for r in once)
    placed = sum(r[3] for r in rows_of_spark(hm.death_cells(second, spark.read.parquet(maps))))
    assert sum(r[3] for r in run("ckpt")) == total + 2 * placed


def test_telemetry_landing_lands_each_event_once(spark, odd, scratch):
    tel = spark.read.parquet(os.path.join(odd, "telemetry.parquet"))
    landing = os.path.join(scratch, "landing")
    chunks = split_into_files(tel, os.path.join(scratch, "staged"), 4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    for i, c in enumerate(chunks):
        os.rename(c, os.path.join(landing, os.path.basename(c)))
        if i == 1:
            tl.run_telemetry_landing(spark, f"{landing}/*", out, ckpt)
    # a re-delivered copy of the first file arrives after a restart
    tel.limit(200).coalesce(1).write.parquet(os.path.join(landing, "chunk-redelivered"))
    tl.run_telemetry_landing(spark, f"{landing}/*", out, ckpt)
    assert_same(tl.read_landed(spark, out), duck(odd), tm.TELEMETRY_INGEST_SQL)


def test_event_counts_match_batch_counts(spark, odd, scratch):
    tel = spark.read.parquet(os.path.join(odd, "telemetry.parquet"))
    landing = os.path.join(scratch, "landing")
    chunks = split_into_files(tel, os.path.join(scratch, "staged"), 3)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    for c in chunks:
        os.rename(c, os.path.join(landing, os.path.basename(c)))
        ec.run_event_counts(spark, f"{landing}/*", state, ckpt)
    tel.limit(300).coalesce(1).write.parquet(os.path.join(landing, "chunk-redelivered"))
    ec.run_event_counts(spark, f"{landing}/*", state, ckpt)
    assert rows_of_spark(ec.read_counts(spark, state)) == rows_of_spark(ec.batch_event_counts(tel))


def test_watermarked_counts_divert_late_events(spark, odd, scratch):
    tel = spark.read.parquet(os.path.join(odd, "telemetry.parquet"))
    landing = os.path.join(scratch, "landing")
    chunks = split_into_files(tel, os.path.join(scratch, "staged"), 3)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    seen, latest, expected_late = set(), None, set()
    for c in chunks:
        arrived = spark.read.parquet(c).select("event_id", F.unix_micros("event_ts")).distinct().collect()
        fresh = [(i, us) for i, us in arrived if i not in seen]
        if latest is not None:
            closed = latest - 3_600_000_000
            expected_late |= {i for i, us in fresh if (us // 300_000_000 + 1) * 300_000_000 <= closed}
        seen |= {i for i, _ in fresh}
        latest = max([us for _, us in fresh] + ([latest] if latest is not None else []))
        os.rename(c, os.path.join(landing, os.path.basename(c)))
        ec.run_event_counts(spark, f"{landing}/*", state, ckpt, lateness_s=3600)
    assert expected_late
    assert sorted(r.event_id for r in ec.read_late(spark, state).collect()) == sorted(expected_late)
    counted = ec.read_counts(spark, state).agg(F.sum("events")).collect()[0][0]
    late = ec.read_late(spark, state).count()
    distinct = tel.select("event_id").distinct().count()
    assert counted + late == distinct
    final = ec.read_final_counts(spark, state, 3600)
    assert final.where("final").count() > 0


def test_kill_heat_stream_ignores_arrival_order(spark, odd, scratch):
    kills = spark.read.parquet(os.path.join(odd, "kill_events.parquet"))
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    maps = os.path.join(odd, "maps.parquet")
    table, ckpt = os.path.join(scratch, "cells"), os.path.join(scratch, "ckpt")
    for wave in ([7, 6, 5], [4], [3, 2, 1, 0]):
        for s in wave:
            kills.where(F.col("shard") == s).coalesce(1).write.parquet(os.path.join(staging, f"shard-{s}"))
            os.rename(os.path.join(staging, f"shard-{s}"), os.path.join(landing, f"shard-{s}"))
        kc.run_kill_heat_stream(spark, f"{landing}/*", maps, table, ckpt, max_files_per_trigger=3)
    assert_same(kc.read_cell_table(spark, table), duck(odd), hm.KILL_CELLS_SQL)


def micro_batches(checkpoint):
    """Number of micro-batches a stream has run."""
    return len([name for name in os.listdir(os.path.join(checkpoint, "offsets")) if name.isdigit()])


def test_many_small_kill_files_are_counted_in_one_batch(spark, odd, scratch):
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("landing", "cells", "ckpt"))
    spark.read.parquet(os.path.join(odd, "kill_events.parquet")).repartition(12).write.parquet(landing)
    kc.run_kill_heat_stream(spark, landing, os.path.join(odd, "maps.parquet"), table, ckpt)
    assert micro_batches(ckpt) == 1
    assert_same(kc.read_cell_table(spark, table), duck(odd), hm.KILL_CELLS_SQL)


def test_many_small_deliveries_are_counted_in_one_batch(spark, odd, scratch):
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("landing", "cells", "ckpt"))
    kills = spark.read.parquet(os.path.join(odd, "kill_events.parquet")).drop("shard")
    named = kills.selectExpr("concat('match-', match_id) AS file_name", "current_timestamp() AS delivered_at", "*")
    named.withColumn("part", F.pmod(F.hash("file_name"), F.lit(120))).repartition("part").write.partitionBy("part").parquet(landing)
    dk.run_delivered_kill_cells(spark, f"{landing}/*", os.path.join(odd, "maps.parquet"), table, ckpt)
    assert micro_batches(ckpt) == 1


def test_many_small_telemetry_files_land_in_one_batch(spark, odd, scratch):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))
    spark.read.parquet(os.path.join(odd, "telemetry.parquet")).repartition(12).write.parquet(landing)
    tl.run_telemetry_landing(spark, landing, out, ckpt)
    assert micro_batches(ckpt) == 1
    assert_same(tl.read_landed(spark, out), duck(odd), tm.TELEMETRY_INGEST_SQL)


def test_many_small_telemetry_files_are_counted_in_one_batch(spark, odd, scratch):
    landing, state, ckpt = (os.path.join(scratch, name) for name in ("landing", "state", "ckpt"))
    telemetry = spark.read.parquet(os.path.join(odd, "telemetry.parquet"))
    telemetry.repartition(12).write.parquet(landing)
    ec.run_event_counts(spark, landing, state, ckpt)
    assert micro_batches(ckpt) == 1
    assert rows_of_spark(ec.read_counts(spark, state)) == rows_of_spark(ec.batch_event_counts(telemetry))
