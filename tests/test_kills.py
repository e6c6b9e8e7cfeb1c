import pytest

from dropzone.plans import kills as kl
from tests.oracle import assert_same, duck

CASES = [
    (kl.weapon_kill_share, kl.WEAPON_KILL_SHARE_SQL),
    (kl.kill_distance_by_weapon, kl.KILL_DISTANCE_BY_WEAPON_SQL),
    (kl.headshot_rate_by_category, kl.HEADSHOT_RATE_BY_CATEGORY_SQL),
    (kl.teamkills, kl.TEAMKILLS_SQL),
    (kl.environment_deaths, kl.ENVIRONMENT_DEATHS_SQL),
    (kl.top_killers, kl.TOP_KILLERS_SQL),
    (kl.nemesis_pairs, kl.NEMESIS_PAIRS_SQL),
    (kl.time_to_first_kill, kl.TIME_TO_FIRST_KILL_SQL),
    (kl.kill_timeline, kl.KILL_TIMELINE_SQL),
    (kl.kill_streaks, kl.KILL_STREAKS_SQL),
    (kl.kill_reconciliation, kl.KILL_RECONCILIATION_SQL),
    (kl.banned_player_kills, kl.BANNED_PLAYER_KILLS_SQL),
    (kl.suspicious_accuracy, kl.SUSPICIOUS_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distance_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    got = {r.category: r for r in kl.kill_distance_quantiles(spark, root).collect()}
    dists = con.execute(
        f"WITH {kl._DK}, {kl._CAUSERS} SELECT d.category, {kl._DIST} FROM dk JOIN d ON upper(trim(dk.causer_code)) = d.ck "
        f"WHERE killer_account IS NOT NULL AND {kl._FOUR}"
    ).fetchall()
    groups = {}
    for cat, d in dists:
        groups.setdefault(cat, []).append(d)
    assert set(got) == set(groups)
    import math

    for cat, values in groups.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.kills == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            want = max(1, math.ceil(q * n))
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-9 * max(1.0, abs(v))]
            assert ranks and any(abs(r - want) <= tol for r in ranks)
