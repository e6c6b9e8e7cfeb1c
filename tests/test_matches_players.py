import pytest

from dropzone.plans import matches as mt
from dropzone.plans import players as pl
from tests.oracle import assert_same, duck, rows_of_sql

CASES = [
    (mt.match_summary, mt.MATCH_SUMMARY_SQL),
    (mt.winning_rosters, mt.WINNING_ROSTERS_SQL),
    (mt.match_mix_rollup, mt.MATCH_MIX_ROLLUP_SQL),
    (mt.concurrent_matches, mt.CONCURRENT_MATCHES_SQL),
    (mt.matches_missing_telemetry, mt.MATCHES_MISSING_TELEMETRY_SQL),
    (pl.player_career_stats, pl.PLAYER_CAREER_STATS_SQL),
    (pl.kd_leaderboard, pl.KD_LEADERBOARD_SQL),
    (pl.placement_profile, pl.PLACEMENT_PROFILE_SQL),
    (pl.survival_histogram, pl.SURVIVAL_HISTOGRAM_SQL),
    (pl.daily_active_players, pl.DAILY_ACTIVE_PLAYERS_SQL),
    (pl.play_sessions, pl.PLAY_SESSIONS_SQL),
    (pl.weekly_retention, pl.WEEKLY_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_daily_players_within_error(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(d, p): n for d, p, n in rows_of_sql(duck(root), pl.DAILY_ACTIVE_PLAYERS_APPROX_SQL)}
    got = {(r.day, r.platform): r.players for r in pl.daily_active_players_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duration_quantiles_within_rank_error(spark, request, which):
    import math

    root = request.getfixturevalue(which)
    con = duck(root)
    rows = con.execute(
        """SELECT m.map_code, g.game_mode, g.duration_s FROM matches g
           JOIN (SELECT upper(map_code) AS k, map_code FROM maps) m ON upper(trim(g.map_code)) = m.k
           WHERE g.duration_s IS NOT NULL AND NOT g.is_custom"""
    ).fetchall()
    groups = {}
    for m, g, d in rows:
        groups.setdefault((m, g), []).append(d)
    got = {(r.map_code, r.game_mode): r for r in mt.match_duration_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.matches == n and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = max(1, math.ceil(q * n))
            tol = max(1, int(0.01 * n))
            assert any(abs(i + 1 - want) <= tol for i, x in enumerate(values) if x == v)


def test_approx_daily_players_sketch_only_path(spark, sf001, monkeypatch):
    monkeypatch.setattr(pl, "EXACT_BELOW", 0)
    exact = {(d, p): n for d, p, n in rows_of_sql(duck(sf001), pl.DAILY_ACTIVE_PLAYERS_APPROX_SQL)}
    got = {(r.day, r.platform): r.players for r in pl.daily_active_players_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
