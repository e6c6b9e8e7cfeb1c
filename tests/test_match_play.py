from collections import Counter
from itertools import combinations

import pytest

from dropzone.plans import match_play as mp
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job", ["landing_spot_outcomes", "match_fights", "teaming_suspects", "replay_tracks"])
def test_against_sql(spark, request, which, job):
    root = request.getfixturevalue(which)
    assert_same(getattr(mp, job)(spark, root), duck(root), getattr(mp, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loot_combinations_against_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck(root).execute(
        """SELECT list(DISTINCT payload ->> '$.item.itemId') FROM telemetry
        WHERE event_type = 'LogItemPickup' AND account_id IS NOT NULL AND json_valid(payload)
          AND payload ->> '$.item.itemId' IS NOT NULL AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
        GROUP BY match_id, account_id"""
    ).fetchall()
    baskets = [frozenset(r[0]) for r in rows]
    n = len(baskets)
    single = Counter(i for b in baskets for i in b)
    level = [(i,) for i in sorted(single) if 100 * single[i] >= n]
    want = {}
    while level:
        items = sorted({i for s in level for i in s})
        longer = {s + (i,) for s in level for i in items if i > s[-1]}
        known = set(level)
        longer = [s for s in longer if all(c in known for c in combinations(s, len(s) - 1))]
        counts = {s: sum(b.issuperset(s) for b in baskets) for s in longer}
        level = [s for s in longer if counts[s] and 100 * counts[s] >= n]
        want |= {s: counts[s] for s in level}
    got = {tuple(r["items"]): r for r in mp.loot_combinations(spark, root).collect()}
    assert {s: r.baskets for s, r in got.items()} == want
    for s, r in got.items():
        chance = 1.0
        for i in s:
            chance *= single[i] / n
        assert r.lift == pytest.approx(r.baskets / n / chance)
