import datetime as dt
import os

from dropzone.plans import activity
from dropzone.sources.schemas import schema_of
from dropzone.streaming import live_matches as live
from tests.oracle import duck

START = dt.datetime(2025, 5, 3, 12, tzinfo=dt.timezone.utc)


def event(number, match, minute, arrival, account="a", kind="LogItemPickup", payload="{}"):
    """A made-up telemetry row; times in minutes."""
    at, arrived = (START + dt.timedelta(minutes=m) for m in (minute, arrival))
    return (number, match, kind, at, arrived, account, None, payload, 0)


def test_a_match_is_summarized_when_it_goes_quiet_and_again_after_a_late_event(spark, scratch):
    state = '{"gameState": {"numAlivePlayers": 7}}'
    waves = [
        [event(1, "m", 0, 1), event(1, "m", 0, 1), event(2, "m", 4, 5, "b"), event(3, "m", 18, 19, None, "LogGameStatePeriodic", state)],
        [event(4, "other", 200, 201)],
        [event(5, "other", 201, 202), event(6, "m", 11, 203, "c"), event(2, "m", 4, 204, "b")],  # event 6 is hours late
    ]
    found = []
    for number, rows in enumerate(waves):
        spark.createDataFrame(rows, schema_of("telemetry")).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        live.run_live_matches(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/progress", disorder="1 minute")
        rows = live.read_summaries(spark, f"{scratch}/out").where("match_id = 'm'").orderBy("first_ts").collect()
        found.append([(r.events, r.players, r.alive, r.closed) for r in rows])
    assert [f[:3] for f in found[0]] == [(2, 2, None), (1, 0, 7)]
    assert found[1] == [(2, 2, None, True), (1, 0, 7, True)]  # closed while the stream goes on
    assert [f[:3] for f in found[2]] == [(4, 3, 7)]


def test_active_players_are_close_for_every_range(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {r[:2]: r[2:] for r in duck(root).execute(activity.ACTIVE_PLAYERS_EXACT_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in activity.active_players_any_range(spark, root, f"{scratch}/days").collect()}
    assert found.keys() == exact.keys()
    for days, (players, returning, so_far) in exact.items():
        assert abs(found[days][0] - players) <= 0.05 * players and abs(found[days][1] - returning) <= 0.05 * so_far
    first = min(days[0] for days in exact)
    assert all(found[days][1] == 0 for days in exact if days[0] == first)
