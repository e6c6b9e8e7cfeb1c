from collections import defaultdict
from itertools import groupby

import pytest

from dropzone.plans import routes
from tests.oracle import duck

SAMPLES = """SELECT m.map_code, match_id, account_id, 8 * CAST(floor(y / (extent_cm / 8)) AS INT) + CAST(floor(x / (extent_cm / 8)) AS INT) AS area
FROM (SELECT DISTINCT event_id, match_id, account_id, event_ts, location.x AS x, location.y AS y FROM telemetry
  WHERE event_type IN ('LogParachuteLanding', 'LogPlayerPosition', 'LogVehicleRide') AND account_id IS NOT NULL)
JOIN matches g USING (match_id) JOIN maps m ON upper(trim(g.map_code)) = upper(trim(m.map_code))
WHERE NOT is_custom AND NOT isnan(x) AND NOT isnan(y) AND x >= 0 AND x < extent_cm AND y >= 0 AND y < extent_cm
ORDER BY event_ts, event_id"""


def follows(track, route):
    areas = iter(track)
    return all(area in areas for area in route)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_routes_match_a_search_of_all_extensions(spark, request, which):
    root = request.getfixturevalue(which)
    tracks = defaultdict(list)
    for name, *player, area in duck(root).execute(SAMPLES).fetchall():
        tracks[name, *player].append(area)
    by_map = defaultdict(list)
    for (name, *_), areas in tracks.items():
        by_map[name].append(areas)
    expected = {}
    for name, own in by_map.items():
        areas = {area for track in own for area in track}
        level = [(area,) for area in areas]
        while level:
            longer = [(*route, area) for route in level for area in areas if area != route[-1]]
            counts = {route: sum(follows(track, route) for track in own) for route in longer}
            level = [route for route, n in counts.items() if n >= 10 and 100 * n >= len(own)]
            expected |= {(name, route): (counts[route], counts[route] / len(own)) for route in level}
    found = {(r.map_code, tuple(r.route)): (r.tracks, r.share) for r in routes.common_routes(spark, root).collect()}
    assert found == expected and len(expected) > 5
    assert all(len(list(same)) == 1 for _, route in found for _, same in groupby(route))
