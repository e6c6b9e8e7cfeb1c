import numpy as np
import pytest

from dropzone.operators.graph import _saver, connected_components, pagerank
from dropzone.plans import graphs as gr


def brute_pagerank(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        new = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_small_graph(spark):
    # a made-up graph with a dangling vertex, a cycle and parallel weights
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 1.0), ("d", "c", 3.0), ("e", "d", 1.0)]
    nodes = ["a", "b", "c", "d", "e", "f"]
    e = spark.createDataFrame(edges, "src string, dst string, w double")
    v = spark.createDataFrame([(x,) for x in nodes], "id string")
    got = {r.id: r.score for r in pagerank(e, v).collect()}
    want = brute_pagerank(edges, nodes)
    for k in nodes:
        assert abs(got[k] - want[k]) <= 1e-4 * want[k]
    assert abs(sum(got.values()) - 1) < 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kill_graph_rank_against_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    edges, nodes = gr.kill_graph(spark, root)
    e = [(r.src, r.dst, r.w) for r in edges.collect()]
    v = [r.id for r in nodes.collect()]
    want = brute_pagerank(e, v)
    got = {r.account_id: r.score for r in gr.kill_graph_rank(spark, root).collect()}
    assert set(got) == set(want)
    for k, s in want.items():
        assert abs(got[k] - s) <= 1e-4 * s
    killers = {d for _, d, _ in e}
    never = [got[k] for k in v if k not in killers]
    if never:
        assert max(never) - min(never) <= 1e-9 * max(never)
        assert min(never) <= min(got.values()) + 1e-12


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_small(spark):
    # a made-up chain whose smallest id sits at the far end
    pairs = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y")]
    e = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.id: r.component for r in connected_components(e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x"}


def test_components_of_a_long_chain_in_random_order(spark):
    order = np.random.default_rng(1).permutation(1000).tolist()
    e = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(e, max_iter=25).collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_squad_groups_against_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    import duckdb

    con = duckdb.connect()
    pairs = con.execute(
        f"""WITH r AS (SELECT DISTINCT match_id, team_id, account_id FROM read_parquet('{root}/match_players.parquet'))
        SELECT a.account_id, b.account_id FROM r a JOIN r b
        ON a.match_id = b.match_id AND a.team_id = b.team_id AND a.account_id < b.account_id
        GROUP BY 1, 2 HAVING count(DISTINCT a.match_id) >= 2"""
    ).fetchall()
    want = union_find(pairs)
    got = {r.account_id: (r.group_id, r.size) for r in gr.squad_groups(spark, root).collect()}
    assert got == want


def test_components_broadcast_no_labels(spark, monkeypatch):
    plans = []

    def recording(session, folder):
        save = _saver(session, folder)

        def saved(df, name):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return save(df, name)

        return saved

    monkeypatch.setattr("dropzone.operators.graph._saver", recording)
    found = connected_components(spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e")], "src string, dst string"))
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")}
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
