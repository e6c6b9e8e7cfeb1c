import math
from collections import Counter

import numpy as np
import pytest

from dropzone.plans import contests, hotspots, landings
from tests.oracle import assert_same, duck

DEATHS = """SELECT m.map_code, extent_cm, victim_x AS x, victim_y AS y FROM {} e JOIN maps m ON upper(trim(e.map_code)) = upper(trim(m.map_code))
WHERE NOT isnan(x) AND NOT isnan(y) AND x >= 0 AND x < extent_cm AND y >= 0 AND y < extent_cm"""


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_care_packages(spark, root):
    assert_same(contests.care_package_contests(spark, root), duck(root), contests.CARE_PACKAGE_CONTESTS_SQL)


def test_survival_curves(spark, root):
    found = landings.landing_survival_curves(spark, root)
    assert_same(found, duck(root), landings.LANDING_SURVIVAL_CURVES_SQL)


def test_adaptive_cells_match_a_recursive_split(spark, root):
    expected = {}

    def split(name, points, depth, cx, cy):
        if len(points) <= 50 or depth == 12:
            expected[name, depth, cx, cy] = len(points)
            return
        quarters = {}
        for x, y in points:  # as shares of the map's side
            quarters.setdefault((int(x * 2 ** (depth + 1)), int(y * 2 ** (depth + 1))), []).append((x, y))
        for (qx, qy), inside in quarters.items():
            split(name, inside, depth + 1, qx, qy)

    by_map = {}
    for name, extent, x, y in duck(root).execute(DEATHS.format("kill_events")).fetchall():
        by_map.setdefault(name, []).append((x / extent, y / extent))
    for name, points in by_map.items():
        split(name, points, 0, 0, 0)
    assert {tuple(r)[:4]: r.n for r in hotspots.adaptive_heat_cells(spark, root).collect()} == expected


def test_binomial_tail():
    rng = np.random.default_rng(4)
    trials = rng.integers(1, 3_000, 300)
    hits, chance = (trials * rng.random(300) ** 3).astype(int), rng.random(300) ** 2 * 0.9 + 1e-4
    log = lambda n, k, p: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    expected = [math.fsum(math.exp(log(n, j, p)) for j in range(k, n + 1)) for n, k, p in zip(trials.tolist(), hits.tolist(), chance)]
    assert np.allclose(hotspots.binomial_tail(hits, trials, chance), expected, rtol=1e-8, atol=1e-12)
    assert hotspots.binomial_tail(np.array([1_000_500]), np.array([10**9]), np.array([0.001]))[0] == pytest.approx(0.3085, abs=0.01)


def test_significant_hotspots_match_brute_force(spark, root):
    cells = {}
    for name, extent, x, y in duck(root).execute(DEATHS.format("(SELECT DISTINCT * FROM kill_events)")).fetchall():
        cells.setdefault(name, Counter())[min(63, int(x / (extent / 64))), min(63, int(y / (extent / 64)))] += 1
    expected = {}
    for name, own in cells.items():
        total, areas = sum(own.values()), []
        for cx in range(64):
            for cy in range(64):
                near = [(a, b) for a in range(cx - 1, cx + 2) for b in range(cy - 1, cy + 2) if 0 <= a < 64 and 0 <= b < 64]
                deaths, share = sum(own[c] for c in near), len(near) / 4096
                # exact sums over the lower side
                p = 1 - math.fsum(math.comb(total, j) * share**j * (1 - share) ** (total - j) for j in range(deaths)) if deaths < 40 else 0
                areas.append((p, cx, cy, deaths, deaths / (total * share)))
        areas.sort()
        last = max((i for i, a in enumerate(areas, 1) if a[0] <= 0.05 * i / 4096), default=0)
        expected |= {(name, cx, cy): (deaths, excess) for p, cx, cy, deaths, excess in areas if last and p <= areas[last - 1][0]}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in hotspots.significant_hotspots(spark, root).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_paths_are_nearest_to_the_landings(spark, root):
    rows = duck(root).execute(
        """SELECT DISTINCT ON (match_id, account_id) match_id, location.x, location.y FROM telemetry
        WHERE event_type = 'LogParachuteLanding' AND account_id IS NOT NULL AND isfinite(location.x) AND isfinite(location.y)
          AND match_id IN (SELECT match_id FROM matches WHERE NOT is_custom) ORDER BY match_id, account_id, event_ts, event_id"""
    ).fetchall()
    points = {}
    for match, x, y in rows:
        points.setdefault(match, []).append((x, y))
    found = {r.match_id: r for r in landings.flight_paths(spark, root).collect()}
    assert found.keys() == {match for match, own in points.items() if len(set(own)) >= 3}
    angles = np.linspace(0, np.pi, 4_001)
    for match, r in found.items():
        own = np.array(points[match])
        across = np.outer(np.cos(angles), own[:, 0]) + np.outer(np.sin(angles), own[:, 1])
        reached = np.abs(across - np.median(across, axis=1)[:, None]).mean(axis=1).min() / 100
        way = np.array([r.x2 - r.x1, r.y2 - r.y1])
        apart = np.abs(way[0] * (own[:, 1] - r.y1) - way[1] * (own[:, 0] - r.x1)).mean() / np.hypot(*way) / 100
        assert r.avg_m == pytest.approx(apart, rel=1e-6, abs=1e-3) and apart <= reached * 1.0001 + 1e-3 and np.hypot(*way) >= 100_000


def test_a_path_is_found_among_landings_far_away():
    rng = np.random.default_rng(2)
    along = rng.uniform(0, 800_000, 60)
    points = np.vstack([np.stack([along, 100_000 + 0.5 * along + rng.normal(0, 50, 60)], axis=1), rng.uniform(0, 800_000, (20, 2))])
    _, way, _ = landings.nearest_line(points)
    assert way[1] / way[0] == pytest.approx(0.5, abs=0.002)
