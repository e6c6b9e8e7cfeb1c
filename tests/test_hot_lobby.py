"""A lobby that holds a large share of all rows must not meet in one task."""

import re

import pytest

from dropzone.plans import heat_maps, kills, telemetry


def exchanges_by_match(df) -> list[str]:
    """Part of the plan below each shuffle on ``match_id`` alone."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+|-]*", line).group()) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(match_id#\d+, \d+\)", line):
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found.append("\n".join(lines[i:end]))
    return found


@pytest.mark.parametrize(
    "job, fact",
    [
        (heat_maps.match_death_heat, "victim_x"),
        (heat_maps.early_kill_heat, "victim_x"),
        (heat_maps.mode_heat_difference, "victim_x"),
        (heat_maps.position_heat_by_phase, "location"),
        (kills.kill_reconciliation, "killer_account"),
        (kills.kill_timeline, "killer_account"),
        (telemetry.item_pickup_popularity, "payload"),
        (telemetry.vehicle_usage, "payload"),
    ],
)
def test_events_are_counted_or_dealt_before_they_meet_by_match(spark, sf001, job, fact):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf001)
        below = exchanges_by_match(plan)
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert fact in text
    for part in below:
        if fact in part:
            assert "partial_count" in part
    assert below or "_slice" in text
