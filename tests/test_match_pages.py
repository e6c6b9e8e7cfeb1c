import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from dropzone.operators.tiles import decode_png
from dropzone.plans import match_play, nightly, replays, telemetry, win_chances
from dropzone.plans.common import load
from tests.oracle import duck


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


WINNERS_SQL = """SELECT match_id, any_value(team_id) AS winner FROM match_players JOIN matches USING (match_id)
WHERE placement = 1 AND NOT is_custom GROUP BY 1 HAVING count(DISTINCT team_id) = 1"""


def test_win_chances_beat_a_guess_among_living_teams(spark, root, scratch):
    path = os.path.join(scratch, "model")
    con = duck(root)
    chances = defaultdict(dict)
    for match, team, chance in win_chances.win_forecast(spark, root, path).collect():
        assert chance > 0 and team not in chances[match]
        chances[match][team] = chance
    winners = {m: w for m, w in con.execute(WINNERS_SQL).fetchall() if m[-1] not in "01234567"}
    dead = set(con.execute("SELECT match_id, victim_account FROM kill_events WHERE elapsed_s <= 600").fetchall())
    teams, living = defaultdict(set), defaultdict(set)
    for match, account, team in con.execute("SELECT match_id, account_id, team_id FROM match_players").fetchall():
        teams[match].add(team)
        if (match, account) not in dead:
            living[match].add(team)
    assert winners and {m: set(c) for m, c in chances.items()} == {m: teams[m] for m in winners}
    assert all(sum(c.values()) == pytest.approx(1, abs=1e-9) for c in chances.values())
    loss = sum(-math.log(chances[m][w]) for m, w in winners.items())
    assert loss <= 0.75 * sum(math.log(len(living[m])) for m in winners)
    PipelineModel.load(path)


def test_win_chances_without_a_match_to_learn_from(spark, sf0001, scratch):
    con = duck(sf0001)
    for name in ("matches", "match_players", "kill_events"):
        con.execute(f"COPY (SELECT * FROM {name} WHERE match_id[-1] NOT IN ('0','1','2','3','4','5','6','7')) TO '{scratch}/{name}.parquet'")
    rows = win_chances.win_forecast(spark, scratch).collect()
    assert all(0 < r.win_chance <= 1 for r in rows)


def _order(element):
    """Sorting key: nulls first, NaN last, text by code point."""
    return [(0, 0) if v is None else (2, 0) if isinstance(v, float) and math.isnan(v) else (1, v) for v in element]


def _plain(element):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in element)


def test_replay_documents_hold_every_row_in_order(spark, root):
    con = duck(root)
    parts = {name: defaultdict(list) for name in replays.PARTS}
    rows = {}
    for name, table in (("players", "match_players"), ("kills", "kill_events")):
        fields = ", ".join(replays.DOCUMENT[name].dataType.elementType.names)
        rows[name] = con.execute(f"SELECT match_id, {fields} FROM (SELECT DISTINCT * FROM {table})").fetchall()
    for name, job in (("zones", telemetry.zone_timeline), ("tracks", match_play.replay_tracks)):
        rows[name] = job(spark, root).select("match_id", *replays.DOCUMENT[name].dataType.elementType.names).collect()
    for name in parts:
        for match, *element in rows[name]:
            parts[name][match].append(element)
    maps = {code.upper(): code for (code,) in con.execute("SELECT map_code FROM maps").fetchall()}
    matches = dict(con.execute("SELECT match_id, map_code FROM matches WHERE NOT is_custom").fetchall())
    found = replays.match_replay_documents(spark, root).collect()
    assert sorted(r.match_id for r in found) == sorted(matches)
    for r in found:
        assert r.map_code == maps.get((matches[r.match_id] or "").strip().upper())
        for name in parts:
            expected = sorted(parts[name][r.match_id], key=_order)
            assert [_plain(e) for e in r[name]] == [_plain(e) for e in expected], (r.match_id, name)
    assert all(any(r[name] for r in found) for name in parts)


def _tiles_by_night(con):
    """Pictures after the last night, with the night that last changed each, drawn anew for every night."""
    record = "match_id, event_ts, elapsed_s, causer_code, damage_reason, killer_account, killer_x, killer_y, victim_account, d.map_code"
    files = defaultdict(list)
    for name, night, *row in con.execute(
        f"""SELECT file_name, CAST(delivered_at AS DATE), m.map_code, extent_cm, victim_x, victim_y, {record}
        FROM kill_deliveries d LEFT JOIN maps m ON upper(trim(d.map_code)) = upper(trim(m.map_code))"""
    ).fetchall():
        files[night, name].append(row)
    cells, seen, tiles = Counter(), set(), {}
    for night in sorted({n for n, _ in files}):
        for key in sorted(k for k in files if k[0] == night):
            content = tuple(sorted(map(repr, files[key])))
            if content not in seen:
                seen.add(content)
                for name, extent, x, y, *_ in files[key]:
                    if name and x is not None and y is not None and 0 <= x < extent and 0 <= y < extent:
                        cells[name, min(63, int(x / (extent / 64))), min(63, int(y / (extent / 64)))] += 1
        peaks, now = Counter(), {}
        for (name, _, _), n in cells.items():
            peaks[name] = max(peaks[name], n)
        for (name, cx, cy), n in cells.items():
            now.setdefault((name, cx // 16, cy // 16), [0] * 256)[cy % 16 * 16 + cx % 16] = 1 + 254 * n // peaks[name]
        tiles |= {k: (p, night) for k, p in now.items() if k not in tiles or tiles[k][0] != p}
    return tiles


def test_nightly_maps_equal_drawing_everything_each_night(spark, root, scratch):
    found = nightly.nightly_hotspot_maps(spark, root, scratch)
    rows = {(r.map_code, r.tx, r.ty): (r.pixels, r.drawn_on) for r in found.collect()}
    assert rows == _tiles_by_night(duck(root)) and rows
    assert all(decode_png(bytes(r.png)) == (16, 16, r.pixels) for r in found.collect())
    # the last night again, and its files once more under new names on a later day
    deliveries, maps = load(spark, root, "kill_deliveries"), load(spark, root, "maps")
    last = max(night for _, night in rows.values())
    files = sorted(f for f in os.listdir(f"{scratch}/tiles") if f.startswith("map_code"))
    written = {f: os.stat(f"{scratch}/tiles/{f}").st_mtime_ns for f in files}
    nightly.run_night(spark, scratch, deliveries, maps, last)
    again = deliveries.selectExpr("concat('again-', file_name) AS file_name", "delivered_at + INTERVAL 90 DAYS AS delivered_at", "* EXCEPT (file_name, delivered_at)")
    first = again.selectExpr("min(to_date(delivered_at))").collect()[0][0]
    nightly.run_night(spark, scratch, again, maps, first)
    found = nightly.read_drawn_tiles(spark, scratch)
    assert {(r.map_code, r.tx, r.ty): (r.pixels, r.drawn_on) for r in found.collect()} == rows
    assert written == {f: os.stat(f"{scratch}/tiles/{f}").st_mtime_ns for f in files}
