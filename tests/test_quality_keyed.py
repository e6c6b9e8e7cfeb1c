import os

import pytest
from pyspark.sql import functions as F

from dropzone.plans import keyed_tables as kt
from dropzone.plans import quality as qa
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kill_validation(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    out = os.path.join(scratch, "kv")
    con = duck(root)
    assert_same(qa.kill_validation(spark, root, out), con, qa.KILL_VALIDATION_SQL)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    codes = {r.map_code for r in clean.select("map_code").distinct().collect()}
    assert codes <= {r[0] for r in con.execute("SELECT map_code FROM maps").fetchall()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_roster_validation(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    out = os.path.join(scratch, "rv")
    con = duck(root)
    assert_same(qa.roster_validation(spark, root, out), con, qa.ROSTER_VALIDATION_SQL)
    total = con.execute("SELECT count(*) FROM match_players").fetchall()[0][0]
    q = spark.read.parquet(os.path.join(out, "quarantine")).count()
    c = spark.read.parquet(os.path.join(out, "clean")).count()
    assert q + c == total


def test_roster_upsert_in_batches(spark, odd, scratch):
    table = os.path.join(scratch, "rosters")
    mp = kt.load(spark, odd, "match_players")
    h = F.pmod(F.xxhash64("match_id", "account_id", "team_id"), F.lit(3))
    batches = [mp.where(h == i) for i in range(3)]
    for i, b in enumerate([batches[2], batches[0], batches[1], batches[0]]):
        kt.merge_roster_batch(spark, table, b)
    assert_same(kt.read_rosters(spark, table), duck(odd), kt.ROSTER_UPSERT_SQL)
    before = rows_of_spark(kt.read_rosters(spark, table))
    kt.merge_roster_batch(spark, table, batches[1], run_id="again")
    assert kt.merge_roster_batch(spark, table, batches[1], run_id="again") is False
    assert rows_of_spark(kt.read_rosters(spark, table)) == before


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_name_history(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    table = os.path.join(scratch, "names")
    con = duck(root)
    hist = kt.player_name_history(spark, root, table)
    assert_same(hist, con, kt.PLAYER_NAME_HISTORY_SQL)
    first = rows_of_spark(hist)
    kt.merge_name_observations(spark, table, kt.name_observations(spark, root))
    assert rows_of_spark(kt.read_history(spark, table)) == first


def test_name_history_in_time_order_batches(spark, sf001, scratch):
    table = os.path.join(scratch, "names2")
    obs = kt.name_observations(spark, sf001)
    cut = obs.agg(F.percentile_approx(F.unix_micros("seen_at"), 0.5)).collect()[0][0]
    kt.merge_name_observations(spark, table, obs.where(F.unix_micros("seen_at") <= cut))
    kt.merge_name_observations(spark, table, obs.where(F.unix_micros("seen_at") > cut))
    assert_same(kt.read_history(spark, table), duck(sf001), kt.PLAYER_NAME_HISTORY_SQL)


def test_name_history_out_of_order_batches(spark, odd, scratch):
    table = os.path.join(scratch, "names3")
    obs = kt.name_observations(spark, odd)
    h = F.pmod(F.xxhash64("match_id"), F.lit(3))
    for i in (2, 0, 1, 0):
        kt.merge_name_observations(spark, table, obs.where(h == i))
    assert_same(kt.read_history(spark, table), duck(odd), kt.PLAYER_NAME_HISTORY_SQL)
