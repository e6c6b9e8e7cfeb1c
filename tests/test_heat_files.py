import os

import pytest
from pyspark.errors import AnalysisException

from dropzone.operators.tiles import decode_png
from dropzone.plans import heat_files as hf
from dropzone.plans import heat_maps as hm
from dropzone.plans import standin
from dropzone.sources.results import read_results
from dropzone.sources.schemas import CELLS
from tests.oracle import assert_same, duck, rows_of_spark


def test_cells_files_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "cells")
    cells = hf.kill_shards_to_cells(spark, sf001, out)
    con = duck(sf001)
    assert_same(cells, con, hm.KILL_CELLS_SQL)
    first = rows_of_spark(cells)
    tsv = read_results(spark, os.path.join(out, "tsv"), CELLS, "tsv")
    assert rows_of_spark(tsv) == first
    with pytest.raises(AnalysisException):
        hf.kill_shards_to_cells(spark, sf001, out)
    again = hf.kill_shards_to_cells(spark, sf001, out, overwrite=True)
    assert rows_of_spark(again) == first


def test_dropped_rows_are_counted(spark, odd, scratch):
    from dropzone.sources.tables import table_path

    run = hf.reduce_shards_to_cells(
        spark, table_path(odd, "kill_events"), table_path(odd, "maps"), os.path.join(scratch, "c")
    )
    con = duck(odd)
    total = con.execute("SELECT count(*) FROM kill_events").fetchall()[0][0]
    kept = sum(r.n for r in run.cells.collect())
    assert kept + run.dropped_unknown_map + run.dropped_bad_position == total
    assert run.dropped_unknown_map > 0 and run.dropped_bad_position > 0


def test_tiles_decode_to_pixels(spark, sf001, scratch):
    tiles = hf.cells_to_heat_tiles(spark, sf001, out_dir=os.path.join(scratch, "tiles")).collect()
    heat = {(r.map_code, r.cx, r.cy): r.level for r in hm.kill_heatmap(spark, sf001).collect()}
    seen = {}
    for t in tiles:
        w, h, px = decode_png(bytes(t.png))
        assert (w, h) == (16, 16) and px == list(t.pixels)
        assert all(0 <= p <= 255 for p in t.pixels)
        for i, p in enumerate(t.pixels):
            if p:
                seen[(t.map_code, t.tx * 16 + i % 16, t.ty * 16 + i // 16)] = p
    assert seen == heat


def test_merge_runs_equals_all_shards_and_is_idempotent(spark, sf001, scratch):
    table = os.path.join(scratch, "merged")
    merged = rows_of_spark(hf.merge_cell_results(spark, sf001, table))
    assert_same(spark.read.schema(CELLS).parquet(table).select(*CELLS.names), duck(sf001), hm.KILL_CELLS_SQL)
    cells = hf.reduce_shards_to_cells(
        spark, f"{sf001}/kill_events.parquet", f"{sf001}/maps.parquet", os.path.join(scratch, "again"), shards=[4, 5, 6, 7]
    ).cells
    assert hf.merge_cells_run(spark, table, cells, "shards-4-7") is False
    assert rows_of_spark(spark.read.schema(CELLS).parquet(table).select(*CELLS.names)) == merged


def test_daily_rerun_replaces_only_that_day(spark, sf001, scratch):
    out = os.path.join(scratch, "daily")
    full = rows_of_spark(hf.daily_kill_heat(spark, sf001, out))
    assert_same(spark.read.parquet(out).select("map_code", "day", "cx", "cy", "n", "level"), duck(sf001), hm.DAILY_KILL_HEAT_SQL)
    day = str(full[0][1])
    again = rows_of_spark(hf.daily_kill_heat(spark, sf001, out, days=[day]))
    assert again == full


def test_all_layer_tiles(spark, sf001, scratch):
    tiles = hf.heat_tiles_all_layers(spark, sf001, os.path.join(scratch, "layers")).collect()
    assert {t.layer for t in tiles} == {"death", "kill", "landing"}
    want = {}
    for layer, job in (("death", hm.kill_heatmap), ("kill", hm.killer_position_heat), ("landing", hm.landing_heatmap)):
        for r in job(spark, sf001).collect():
            want[(layer, r.map_code, r.cx, r.cy)] = r.level
    got = {}
    for t in tiles:
        assert decode_png(bytes(t.png))[2] == list(t.pixels)
        for i, p in enumerate(t.pixels):
            if p:
                got[(t.layer, t.map_code, t.tx * 16 + i % 16, t.ty * 16 + i // 16)] = p
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_standin_heat_and_tiles(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(standin.events_standin_heat(spark, root), con, standin.EVENTS_STANDIN_HEAT_SQL)
    assert_same(standin.events_standin_tiles(spark, root), con, standin.EVENTS_STANDIN_TILES_SQL)


STAGES = [
    (standin.standin_points, standin.STANDIN_POINTS_SQL),
    (standin.standin_valid_points, standin.STANDIN_VALID_SQL),
    (standin.standin_binned_points, standin.STANDIN_BINNED_SQL),
    (standin.standin_cells, standin.STANDIN_CELLS_SQL),
    (standin.standin_scaled_cells, standin.EVENTS_STANDIN_HEAT_SQL),
    (standin.standin_cells_written, standin.STANDIN_CELLS_SQL),
    (standin.standin_cells_reloaded, standin.STANDIN_CELLS_SQL),
    (standin.kill_rows_of_shards, standin.KILL_ROWS_OF_SHARDS_SQL),
]


@pytest.mark.parametrize("job,sql", STAGES, ids=[s[0].__name__ for s in STAGES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_operator_stages(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_rendered_standin_tiles_decode(spark, sf001):
    for t in standin.standin_rendered_tiles(spark, sf001).collect():
        assert decode_png(bytes(t.png))[2] == list(t.pixels)


def test_daily_heat_tiles_are_the_daily_levels(spark, odd, scratch):
    tiles = hf.daily_heat_tiles(spark, odd, os.path.join(scratch, "frames")).collect()
    heat = hm.daily_death_heat(hm.load(spark, odd, "kill_events"), hm.load(spark, odd, "maps")).collect()
    want = {(r.map_code, r.day, r.cx, r.cy): r.level for r in heat}
    got = {}
    for t in tiles:
        assert decode_png(bytes(t.png))[2] == list(t.pixels)
        for i, p in enumerate(t.pixels):
            if p:
                got[(t.map_code, t.day, t.tx * 16 + i % 16, t.ty * 16 + i // 16)] = p
    assert got == want


def test_heat_map_pyramid_pixels(spark, odd):
    got = {(r.map_code, r.zoom, r.tx, r.ty): r for r in hf.heat_map_pyramid(spark, odd).collect()}
    want = {}
    for zoom in range(3):
        side = 256 << zoom
        cell = f"CAST(least({side - 1}, floor({{}} / (extent_cm / {side}.0))) AS INT)"
        rows = duck(odd).execute(
            f"""WITH c AS (SELECT maps.map_code AS m, {cell.format("victim_x")} AS px, {cell.format("victim_y")} AS py, count(*) AS n
            FROM kill_events k JOIN maps ON upper(trim(k.map_code)) = upper(maps.map_code)
            WHERE victim_x >= 0 AND victim_x < extent_cm AND victim_y >= 0 AND victim_y < extent_cm GROUP BY 1, 2, 3)
            SELECT m, px, py, 1 + 254 * n // max(n) OVER (PARTITION BY m) FROM c"""
        ).fetchall()
        for m, px, py, level in rows:
            tile = want.setdefault((m, zoom, px // 256, py // 256), bytearray(256 * 256))
            tile[py % 256 * 256 + px % 256] = level
    assert set(got) == set(want)
    for key, tile in want.items():
        assert got[key].pixels == bytes(tile)
        assert decode_png(bytes(got[key].png)) == (256, 256, list(tile))
