import os

import pytest

from dropzone.plans import telemetry as tm
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (tm.ingest_lag_report, tm.INGEST_LAG_REPORT_SQL),
    (tm.zone_timeline, tm.ZONE_TIMELINE_SQL),
    (tm.survivors_curve, tm.SURVIVORS_CURVE_SQL),
    (tm.zone_deaths_outside, tm.ZONE_DEATHS_OUTSIDE_SQL),
    (tm.item_pickup_popularity, tm.ITEM_PICKUP_POPULARITY_SQL),
    (tm.vehicle_usage, tm.VEHICLE_USAGE_SQL),
    (tm.damage_by_attacker, tm.DAMAGE_BY_ATTACKER_SQL),
    (tm.player_travel, tm.PLAYER_TRAVEL_SQL),
    (tm.landing_to_death, tm.LANDING_TO_DEATH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_lands_every_event_once(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    out = os.path.join(scratch, "landing")
    con = duck(root)
    events = tm.telemetry_ingest(spark, root, out)
    assert_same(events, con, tm.TELEMETRY_INGEST_SQL)
    quarantine = tm.read_quarantine(spark, out)
    ids = {r.event_id for r in events.select("event_id").collect()} | {r.event_id for r in quarantine.collect()}
    assert len(ids) == events.count() + quarantine.count()
    assert quarantine.where("payload IS NULL").count() == con.execute(
        "SELECT count(DISTINCT event_id) FROM telemetry WHERE payload IS NULL"
    ).fetchone()[0]
    assert ids == {r[0] for r in con.execute("SELECT DISTINCT event_id FROM telemetry").fetchall()}
    first = rows_of_spark(events)
    again = tm.telemetry_ingest(spark, root, out)
    assert rows_of_spark(again) == first
