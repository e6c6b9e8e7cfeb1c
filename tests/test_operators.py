import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.grid import Grid
from dropzone.operators.heat import heatmap, project_points
from dropzone.sources.results import read_results, write_results
from dropzone.sources.tables import scan_shards, select_shards

GRID = Grid(x0=0.0, x1=256.0, y0=0.0, y1=100.0, nx=32, ny=20)

# Made-up rows on cell borders, outside the extent, with NaN, with no layer,
# and two malformed lines (a text coordinate and a missing field).
EDGE_CSV = """event_id,layer,x,y
1,a,0,0
2,a,7.99,4.99
2,a,7.99,4.99
3,a,8,5
4,a,255.99,99.99
5,b,0,0
6,a,256,10
7,a,-0.4,10
8,a,,10
9,a,NaN,10
10,,1,1
11,a,abc,10
12,a,1
"""

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def test_edge_rows(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    raw = scan_shards(spark, path, EDGE_SCHEMA, "csv").cache()
    corrupt = sorted(r.event_id for r in raw.where(F.col("_corrupt_record").isNotNull()).select("event_id").collect())
    assert corrupt == [11, 12]
    heat = heatmap(project_points(raw, "layer", "x", "y", "event_id"), GRID, ["layer"])
    got = sorted(tuple(r) for r in heat.select("layer", "cx", "cy", "n", "level").collect())
    assert got == [("a", 0, 0, 3, 255), ("a", 1, 1, 1, 85), ("a", 31, 19, 1, 85), ("b", 0, 0, 1, 255)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], "layer string, x double, y double")
    assert heatmap(empty, GRID, ["layer"]).count() == 0


def test_cell_counts_do_not_depend_on_order_or_sharding(spark):
    # made-up points, including one just below the upper bound
    rows = [("a", float(i % 256), float((i * 7) % 100)) for i in range(500)] + [("a", 0.9999999999999999 * 256, 99.9999)]
    df = spark.createDataFrame(rows, "layer string, x double, y double")
    a = sorted(tuple(r) for r in heatmap(df.repartition(1), GRID, ["layer"]).collect())
    b = sorted(tuple(r) for r in heatmap(df.repartition(7).orderBy(F.rand(3)), GRID, ["layer"]).collect())
    assert a == b
    assert sum(r[3] for r in a) == len(rows)
    assert max(r[1] for r in a) == 31


def test_shard_selection_prunes_partitions(spark, sf001, scratch):
    kills = spark.read.parquet(os.path.join(sf001, "kill_events.parquet"))
    laid_out = os.path.join(scratch, "by_shard")
    kills.write.partitionBy("shard").parquet(laid_out)
    from dropzone.sources.schemas import schema_of

    raw = scan_shards(spark, laid_out, schema_of("kill_events"))
    chosen = select_shards(raw, [0, 1])
    plan = formatted_plan(chosen)
    assert "PartitionFilters: [shard#" in plan and "IN (0,1)]" in plan
    assert chosen.count() == kills.where(F.col("shard").isin(0, 1)).count()
    assert select_shards(raw, []).count() == 0


def formatted_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_result_round_trip_formats(spark, scratch):
    cells = spark.createDataFrame(
        [("007", 1, 2, 3), ("a b", 0, 0, 1)], "map_code string, cx int, cy int, n long"
    )
    schema = cells.schema
    for fmt in ("parquet", "tsv"):
        path = os.path.join(scratch, fmt)
        write_results(cells, path, fmt, ["map_code"])
        back = read_results(spark, path, schema, fmt)
        assert back.columns == cells.columns
        assert sorted(back.collect()) == sorted(cells.collect())


def test_heat_plan_shape(spark, sf001):
    from dropzone.plans.heat_maps import kill_heatmap

    df = kill_heatmap(spark, sf001)
    plan = formatted_plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<map_code:string,victim_x:double,victim_y:double>" in plan


def test_json_shards_with_a_broken_line(spark, scratch):
    folder = os.path.join(scratch, "json")
    os.makedirs(folder)
    # made-up shard lines; the third one is cut off mid-record
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"event_id": 1, "layer": "a", "x": 1.5, "y": 2.5}\n')
        f.write('{"event_id": 2, "layer": "b", "x": 300.0, "y": 2.5}\n')
        f.write('{"event_id": 3, "layer": "a", "x": 1\n')
    raw = scan_shards(spark, folder, EDGE_SCHEMA, "json").cache()
    assert raw.where(F.col("_corrupt_record").isNotNull()).count() == 1
    heat = heatmap(project_points(raw, "layer", "x", "y"), GRID, ["layer"]).collect()
    assert [(r.layer, r.cx, r.cy, r.n, r.level) for r in heat] == [("a", 0, 0, 1, 255)]


def test_cell_count_shuffles_once(spark, sf001):
    from dropzone.plans.heat_maps import death_cells, load

    cells = death_cells(load(spark, sf001, "kill_events"), load(spark, sf001, "maps"))
    plan = formatted_plan(cells)
    shuffles = [line for line in plan.splitlines() if line.strip().startswith("Arguments: hashpartitioning")]
    # the kill rows shuffle once, as partial counts per cell; the other exchange
    # only de-duplicates the small map lookup before it is broadcast
    fact = [line for line in shuffles if "map_key" not in line]
    assert len(fact) == 1 and "cx#" in fact[0]
    assert len(shuffles) == 2


def _python_cell(x, y, x0, x1, y0, y1, nx, ny):
    import math

    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return None
    if not (x0 <= x < x1 and y0 <= y < y1):
        return None
    cx = min(math.floor((x - x0) / ((x1 - x0) / nx)), nx - 1)
    cy = min(math.floor((y - y0) / ((y1 - y0) / ny)), ny - 1)
    return cx, cy



_coord = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0.0, -0.0, 255.99999999999997, 256.0, 99.99999999999999, 100.0, 8.0, 5.0]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(_coord, _coord), min_size=1, max_size=200))
def test_binning_matches_python(spark, points):
    from dropzone.operators.heat import bin_points

    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "i int, x double, y double")
    got = {r.i: (r.cx, r.cy) for r in bin_points(df, GRID).collect()}
    want = {}
    for i, (x, y) in enumerate(points):
        c = _python_cell(x, y, 0.0, 256.0, 0.0, 100.0, 32, 20)
        if c is not None:
            want[i] = c
    assert got == want


def test_filter_projection_and_partial_count_share_a_codegen_stage(spark, sf001):
    import re

    from dropzone.plans.heat_maps import death_cells, load

    cells = death_cells(load(spark, sf001, "kill_events"), load(spark, sf001, "maps"))
    cells.collect()  # the final adaptive plan, with codegen stages, exists after a run
    plan = formatted_plan(cells)
    stage_of = {}
    for node, stage in re.findall(r"^\(\d+\) (\w+)[^\n]*\[codegen id : (\d+)\]", plan, re.M):
        stage_of.setdefault(node, set()).add(stage)
    partial = [
        m.group(1)
        for m in re.finditer(r"\(\d+\) HashAggregate \[codegen id : (\d+)\]\nInput[^\n]*\nKeys[^\n]*\nFunctions \[1\]: \[partial_count", plan)
    ]
    assert partial, plan
    assert partial[0] in stage_of.get("Filter", set())
    assert partial[0] in stage_of.get("Project", set())
