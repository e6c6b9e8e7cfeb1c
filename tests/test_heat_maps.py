import pytest

from dropzone.plans import heat_maps as hm
from tests.oracle import assert_same, duck

CASES = [
    (hm.kill_heatmap, hm.KILL_HEATMAP_SQL),
    (hm.shard_subset_heat, hm.SHARD_SUBSET_HEAT_SQL),
    (hm.killer_position_heat, hm.KILLER_POSITION_HEAT_SQL),
    (hm.early_kill_heat, hm.EARLY_KILL_HEAT_SQL),
    (hm.weapon_category_heat, hm.WEAPON_CATEGORY_HEAT_SQL),
    (hm.match_death_heat, hm.MATCH_DEATH_HEAT_SQL),
    (hm.kill_heat_week_change, hm.KILL_HEAT_WEEK_CHANGE_SQL),
    (hm.mode_heat_difference, hm.MODE_HEAT_DIFFERENCE_SQL),
    (hm.smoothed_kill_heat, hm.SMOOTHED_KILL_HEAT_SQL),
    (hm.heat_zoom_levels, hm.HEAT_ZOOM_LEVELS_SQL),
    (hm.top_hot_cells, hm.TOP_HOT_CELLS_SQL),
    (hm.landing_heatmap, hm.LANDING_HEATMAP_SQL),
    (hm.care_package_heat, hm.CARE_PACKAGE_HEAT_SQL),
    (hm.vehicle_ride_heat, hm.VEHICLE_RIDE_HEAT_SQL),
    (hm.loot_heat, hm.LOOT_HEAT_SQL),
    (hm.hot_drop_zones, hm.HOT_DROP_ZONES_SQL),
    (hm.position_heat_by_phase, hm.POSITION_HEAT_BY_PHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_daily_heat_matches_sql(spark, sf001):
    df = hm.daily_death_heat(hm.load(spark, sf001, "kill_events"), hm.load(spark, sf001, "maps"))
    assert_same(df, duck(sf001), hm.DAILY_KILL_HEAT_SQL)


def test_heat_laws(spark, sf001):
    heat = hm.kill_heatmap(spark, sf001)
    rows = heat.collect()
    by_map = {}
    for r in rows:
        by_map.setdefault(r.map_code, []).append(r)
    for cells in by_map.values():
        peak = max(c.n for c in cells)
        assert all(c.level == 255 for c in cells if c.n == peak)
        assert all(1 <= c.level <= 255 for c in cells)
        ordered = sorted(cells, key=lambda c: c.n)
        assert all(a.level <= b.level for a, b in zip(ordered, ordered[1:]))


def test_heat_from_csv_shards(spark, odd, scratch):
    import os

    shards = os.path.join(scratch, "csv_shards")
    kills = spark.read.parquet(os.path.join(odd, "kill_events.parquet"))
    kills.write.option("header", "true").partitionBy("shard").csv(shards)
    heat = hm.kill_heat_from_shards(spark, shards, os.path.join(odd, "maps.parquet"), fmt="csv")
    assert_same(heat, duck(odd), hm.KILL_HEATMAP_SQL)
