"""Jobs on clean, corrected and widely spread input."""

import datetime

import pytest
from pyspark.sql import functions as F

from dropzone.functions.columns import valid_json_object
from dropzone.operators.ranking import dense_rank_by
from dropzone.operators.tiles import rasterize_tiles
from dropzone.operators.upsert import merge_into, read_merged
from dropzone.plans.heat_files import daily_kill_heat
from dropzone.plans.quality import kill_validation


def copy_tables(spark, source, target, kills):
    for name in ("maps", "damage_causers"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    kills.write.parquet(f"{target}/kill_events.parquet")


def test_merge_touching_more_than_a_thousand_partitions(spark, scratch):
    rows = spark.range(1500).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"), (F.col("id") * 3).alias("p"))
    rows = rows.coalesce(1)
    for _ in range(2):
        merge_into(spark, f"{scratch}/t", rows, ["k"], ["p"], "add")
    assert read_merged(spark, f"{scratch}/t", rows.schema).agg(F.count("*"), F.min("n"), F.max("n")).first() == (1500, 2, 2)


@pytest.mark.parametrize("keep", ["ok", "bad"])
def test_kill_validation_without_failing_or_without_passing_rows(spark, sf0001, scratch, keep):
    kills = spark.read.parquet(f"{sf0001}/kill_events.parquet")
    maps = spark.read.parquet(f"{sf0001}/maps.parquet").limit(1).first()
    causer = spark.read.parquet(f"{sf0001}/damage_causers.parquet").first()[0]
    kills = kills.distinct().withColumn("map_code", F.lit(maps.map_code if keep == "ok" else "nowhere"))
    kills = kills.withColumns({"causer_code": F.lit(causer), "victim_x": F.lit(1.0), "victim_y": F.lit(1.0)}).distinct()
    copy_tables(spark, sf0001, scratch, kills)
    found = kill_validation(spark, scratch).groupBy("reason").agg(F.sum("rows")).collect()
    assert [tuple(r) for r in found] == [("ok" if keep == "ok" else "unknown_map", kills.count())]


def test_a_map_whose_deaths_vanish_on_a_day_vanishes_from_that_day(spark, sf0001, scratch):
    kills = spark.read.parquet(f"{sf0001}/kill_events.parquet")
    copy_tables(spark, sf0001, f"{scratch}/a", kills)
    before = daily_kill_heat(spark, f"{scratch}/a", f"{scratch}/out").toPandas()
    day, code = before.day.iloc[0], before.map_code.iloc[0]
    on_day = F.to_date("event_ts") == F.lit(day)
    same_map = F.upper(F.trim("map_code")) == code.upper()
    copy_tables(spark, sf0001, f"{scratch}/b", kills.where(~F.coalesce(on_day & same_map, F.lit(False))))
    after = daily_kill_heat(spark, f"{scratch}/b", f"{scratch}/out", [day.isoformat()]).toPandas()
    expected = before[~((before.day == day) & (before.map_code == code))]
    assert sorted(after.itertuples(index=False)) == sorted(expected.itertuples(index=False))
    assert isinstance(day, datetime.date)


def test_text_behind_a_json_object_makes_it_invalid(spark):
    # made-up payloads, most of them damaged on purpose
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, '{"a":1} xyz': False, '{"a":1}, "b":2': False,
             '{"a":1}] [': False, '{"a":1},{"b":2}': False, '{"a":': False, "5": False, "": False, "[{}]": False}
    df = spark.createDataFrame([*((k,) for k in cases), (None,)], "t string").select("t", valid_json_object("t").alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == {**cases, None: False}


def test_dense_rank_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = dense_rank_by(spark.range(50_000).select((F.col("id") * 7 % 40_009).alias("v")), "v")
        assert ranks.agg(F.count_distinct("v"), F.count_distinct("rank"), F.max("rank")).first() == (40_009, 40_009, 40_009)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_dense_tile_of_256_pixels(spark):
    cells = spark.range(65_536).where("id % 5 != 0").select(
        F.lit("m").alias("map_code"), (F.col("id") % 256).alias("cx"), (F.col("id") / 256).cast("int").alias("cy"), (F.col("id") % 255 + 1).alias("level")
    )
    pixels = rasterize_tiles(cells, size=256).first().pixels
    assert pixels == [i % 255 + 1 if i % 5 else 0 for i in range(65_536)]


def test_a_day_that_is_gone_from_the_input_leaves_the_daily_heat(spark, sf0001, scratch):
    kills = spark.read.parquet(f"{sf0001}/kill_events.parquet")
    day = kills.groupBy(F.to_date("event_ts").alias("day")).count().orderBy(F.desc("count")).first().day
    copy_tables(spark, sf0001, f"{scratch}/all", kills)
    copy_tables(spark, sf0001, f"{scratch}/rest", kills.where(F.to_date("event_ts") != F.lit(day)))
    before = daily_kill_heat(spark, f"{scratch}/all", f"{scratch}/out").where(F.col("day") == F.lit(day)).count()
    rerun = daily_kill_heat(spark, f"{scratch}/rest", f"{scratch}/out")
    assert before > 0 and sorted(rerun.collect()) == sorted(daily_kill_heat(spark, f"{scratch}/rest").collect())
