import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dropzone.plans import models as md
from tests.oracle import duck


def test_placement_model_holdout_error(spark, sf001, scratch):
    path = os.path.join(scratch, "model")
    pred = md.placement_model(spark, sf001, path)
    truth = md.placement_rows(spark, sf001).where("holdout").select("match_id", "account_id", "p")
    j = pred.join(truth, ["match_id", "account_id"])
    mae, n = j.agg(F.avg(F.abs(F.col("predicted") - F.col("p"))), F.count(F.lit(1))).collect()[0]
    assert n == truth.count() == pred.count()
    assert mae <= 0.1
    assert pred.where((F.col("predicted") < 0) | (F.col("predicted") > 1)).count() == 0
    assert not pred.where(~F.col("match_id").endswith("0")).count()
    PipelineModel.load(path)


LAST_ZONES_SQL = """WITH s AS (
  SELECT DISTINCT match_id, event_id, CAST(payload ->> '$.gameState.elapsedTime' AS DOUBLE) AS e,
         CAST(payload ->> '$.gameState.safetyZonePosition.x' AS DOUBLE) AS x,
         CAST(payload ->> '$.gameState.safetyZonePosition.y' AS DOUBLE) AS y
  FROM telemetry WHERE event_type = 'LogGameStatePeriodic' AND json_valid(payload))
SELECT match_id, any_value(extent_cm), arg_max(x, e), arg_max(y, e)
FROM s JOIN matches m USING (match_id) JOIN maps ON upper(trim(m.map_code)) = upper(trim(maps.map_code))
WHERE NOT is_custom AND regexp_matches(match_id, '[89a-zA-Z]$') AND x IS NOT NULL AND y IS NOT NULL
GROUP BY 1 HAVING min(e) <= 600 AND max(e) > 600"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_final_zone_forecast_on_held_out_matches(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    path = os.path.join(scratch, "model")
    got = {r.match_id: r for r in md.final_zone_forecast(spark, root, path).collect()}
    truth = duck(root).execute(LAST_ZONES_SQL).fetchall()
    assert truth and set(got) == {t[0] for t in truth}
    off = [math.hypot(got[m].x - x, got[m].y - y) / extent for m, extent, x, y in truth]
    assert sum(off) / len(off) <= 0.03
    PipelineModel.load(path)


def test_ban_risk_scores_every_account(spark, sf001, scratch):
    scored = md.ban_risk_model(spark, sf001, os.path.join(scratch, "ban"))
    players = md.load(spark, sf001, "players").count()
    assert scored.count() == players
    assert scored.where((F.col("ban_probability") < 0) | (F.col("ban_probability") > 1)).count() == 0


def write_banned_accounts(spark, root):
    """Made-up tables: every tenth account cheats until its ban and plays without a kill afterwards."""
    accounts = spark.range(1000).selectExpr("id", "concat('a', id) AS account_id", "id % 10 = 0 AS cheats")
    ban = "timestamp'2025-05-15 00:00:00'"
    accounts.selectExpr("account_id", f"CASE WHEN cheats THEN {ban} END AS banned_at").write.parquet(f"{root}/players.parquet")
    matches = spark.range(40).selectExpr(
        "concat('m', id) AS match_id", "timestamp_seconds(1746057600 + id * 43200) AS started_at", "false AS is_custom"
    )
    matches.write.parquet(f"{root}/matches.parquet")
    played = accounts.crossJoin(matches).where("pmod(hash(account_id, match_id), 4) = 0")
    played = played.selectExpr("*", f"cheats AND started_at < {ban} AS cheating", f"cheats AND started_at >= {ban} AS after_ban")
    played.selectExpr(
        "match_id", "account_id",
        "CAST(CASE WHEN cheating THEN 4 WHEN after_ban THEN 0 ELSE pmod(hash(match_id, id), 6) END AS INT) AS kills",
        "CAST(100 AS DOUBLE) AS damage_dealt",
    ).write.parquet(f"{root}/match_players.parquet")
    played.where("NOT after_ban").selectExpr(
        "match_id", "account_id AS killer_account", "'nobody' AS victim_account", "started_at AS event_ts",
        "CASE WHEN cheating OR pmod(hash(id, match_id), 3) = 0 THEN 'HeadShot' ELSE 'ArmShot' END AS damage_reason",
    ).write.parquet(f"{root}/kill_events.parquet")


def test_ban_risk_ranks_held_out_cheaters_first(spark, scratch):
    write_banned_accounts(spark, scratch)
    features = md.account_features(spark, scratch).where("banned = 1")
    assert features.where("kills_pm <> 4").count() == 0  # matches after the ban would lower it
    scored = md.ban_risk_model(spark, scratch, os.path.join(scratch, "ban")).where("eval").collect()
    banned = [r.ban_probability for r in scored if r.banned]
    others = [r.ban_probability for r in scored if not r.banned]
    assert len(banned) >= 10
    auc = sum((b > o) + (b == o) / 2 for b in banned for o in others) / len(banned) / len(others)
    assert auc > 0.9


def test_skill_rating_replays_in_time_order(spark, odd):
    got = {r.account_id: r for r in md.skill_rating(spark, odd).collect()}
    m = {r.match_id: r.started_at for r in md.load(spark, odd, "matches").where("NOT is_custom").collect()}
    rows = md.distinct_rosters(md.load(spark, odd, "match_players")).where("placement IS NOT NULL").collect()
    teams = {}
    for r in rows:
        if r.match_id in m:
            teams[r.match_id] = max(teams.get(r.match_id, 0), r.placement)
    hist = {}
    for r in rows:
        if r.match_id not in m:
            continue
        t = teams[r.match_id]
        rel = 1 - (r.placement - 1) / (t - 1) if t > 1 else 1.0
        s = 0.8 * rel + 0.2 * min((r.kills or 0) / 5.0, 1.0)
        hist.setdefault(r.account_id, []).append((m[r.match_id], r.match_id, s))
    assert set(got) == set(hist)
    for acc, h in hist.items():
        rating = 1500.0
        for _, _, s in sorted(h):
            rating += 32 * (s - 1 / (1 + math.pow(10, (1500 - rating) / 400)))
        assert abs(got[acc].rating - rating) < 1e-6
        assert got[acc].matches == len(h)


def test_hotspot_clusters_laws(spark, sf001):
    c = md.death_hotspot_clusters(spark, sf001).collect()
    assert c
    by_map = {}
    for r in c:
        by_map.setdefault(r.map_code, []).append(r)
        assert r.cells >= 1 and r.deaths >= 2 * r.cells
        assert r.name == f"{r.map_code}-{r.rank}"
    for rows in by_map.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.deaths >= b.deaths for a, b in zip(rows, rows[1:]))


def test_hotspot_clusters_against_brute_force(spark, sf001):
    cells = {}
    from dropzone.plans import heat_maps as hm

    for r in hm.kill_heatmap(spark, sf001).collect():
        cells.setdefault(r.map_code, {})[(r.cx, r.cy)] = r.n
    want = {}
    for m, cs in cells.items():
        mean = sum(cs.values()) / len(cs)
        hot = {c for c, n in cs.items() if n >= md.HOT_FACTOR * mean and n >= 2}
        seen = set()
        for c in sorted(hot):
            if c in seen:
                continue
            stack, comp = [c], []
            seen.add(c)
            while stack:
                x, y = stack.pop()
                comp.append((x, y))
                for dx in (-1, 0, 1):
                    for dy in (-1, 0, 1):
                        nb = (x + dx, y + dy)
                        if nb in hot and nb not in seen:
                            seen.add(nb)
                            stack.append(nb)
            want.setdefault(m, []).append((sum(cs[c] for c in comp), len(comp)))
    got = {}
    for r in md.death_hotspot_clusters(spark, sf001).collect():
        got.setdefault(r.map_code, []).append((r.deaths, r.cells))
    assert {m: sorted(v) for m, v in got.items()} == {m: sorted(v) for m, v in want.items()}


def test_hotspot_labels_agree_with_clusters(spark, odd):
    clusters = {(r.map_code, r.name): r.deaths for r in md.death_hotspot_clusters(spark, odd).collect()}
    labels = md.hotspot_death_labels(spark, odd).collect()
    from dropzone.plans import heat_maps as hm

    total = sum(r.n for r in hm.kill_heatmap(spark, odd).collect())
    assert len(labels) == total
    counted = {}
    for r in labels:
        if r.hotspot is not None:
            counted[(r.map_code, r.hotspot)] = counted.get((r.map_code, r.hotspot), 0) + 1
    assert counted == clusters
