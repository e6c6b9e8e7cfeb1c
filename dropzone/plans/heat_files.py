"""Heat jobs that save and reload result files.

The kill shards are reduced once to per-cell counts, saved as Parquet and as
tab-separated text partitioned by map; later jobs scale, tile and render from
those files without touching the raw shards again. Separate runs on the same
grid merge by adding counts per cell.
"""

from __future__ import annotations

from datetime import date, timedelta
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.grid import cell_of, in_extent
from dropzone.operators.heat import MAP_CELLS, bin_points, count_cells, map_grid, scale_intensity
from dropzone.operators.lookup import map_dim
from dropzone.operators.tiles import pack_pixels, rasterize_tiles, render_tiles
from dropzone.operators.upsert import merge_into, read_merged
from dropzone.plans import heat_maps as hm
from dropzone.plans.common import load
from dropzone.session import new_output_dir
from dropzone.sources import fs
from dropzone.sources.results import read_results, write_results
from dropzone.sources.schemas import CELLS, schema_of
from dropzone.sources.tables import scan_shards, select_shards, table_path

TILE = 16

TILES = T.StructType(
    [
        T.StructField("map_code", T.StringType()),
        T.StructField("tx", T.IntegerType()),
        T.StructField("ty", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
        T.StructField("png", T.BinaryType()),
    ]
)

LAYER_TILES = T.StructType(
    [
        T.StructField("map_code", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("tx", T.IntegerType()),
        T.StructField("ty", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
        T.StructField("png", T.BinaryType()),
    ]
)

PYRAMID_TILE = 256
PYRAMID_ZOOMS = 3
PYRAMID = T.StructType(
    [
        T.StructField("map_code", T.StringType()),
        T.StructField("zoom", T.IntegerType()),
        T.StructField("tx", T.IntegerType()),
        T.StructField("ty", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("png", T.BinaryType()),
    ]
)

DAILY_HEAT = T.StructType(
    [
        T.StructField("map_code", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("cx", T.IntegerType()),
        T.StructField("cy", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("level", T.IntegerType()),
    ]
)


@dataclass
class CellsRun:
    """Outcome of reducing kill shards to cells."""

    cells: DataFrame
    parquet_path: str
    tsv_path: str
    dropped_unknown_map: int
    dropped_bad_position: int


def place_kills(kills: DataFrame, maps: DataFrame, cells: int = MAP_CELLS) -> DataFrame:
    """Give every kill row a status (``ok``, ``unknown_map``, ``bad_position``) and its cell."""
    dim = map_dim(maps)
    joined = kills.join(dim, F.upper(F.trim("map_code")) == dim["map_key"], "left")
    grid = map_grid(cells)
    ok_pos = in_extent("victim_x", "victim_y", grid)
    status = (
        F.when(F.col("dim_map_code").isNull(), "unknown_map").when(~ok_pos, "bad_position").otherwise("ok")
    )
    cx, cy = cell_of("victim_x", "victim_y", grid)
    placed = joined.select(F.col("dim_map_code").alias("map_code"), status.alias("status"), "victim_x", "victim_y", "extent_cm")
    ok = F.col("status") == "ok"
    return placed.select(
        "status",
        F.when(ok, F.col("map_code")).alias("map_code"),
        F.when(ok, cx).alias("cx"),
        F.when(ok, cy).alias("cy"),
    )


def reduce_shards_to_cells(
    spark: SparkSession,
    shards_path: str | list[str],
    maps_path: str,
    out_dir: str,
    overwrite: bool = False,
    shards: Iterable[int] | None = None,
) -> CellsRun:
    """Read raw kill shards, count deaths per map cell and save them.

    One pass over the shards counts cells and dropped rows together (a
    grouped count with a partial aggregation before the shuffle). The cells
    are written under ``out_dir`` as ``parquet`` and ``tsv``, partitioned by
    ``map_code``, and the rows dropped for an unknown map or an unplaceable
    position as ``dropped``; an existing output is refused unless
    ``overwrite``.
    """
    kills = scan_shards(spark, shards_path, schema_of("kill_events"))
    if shards is not None:
        kills = select_shards(kills, shards)
    kills = kills.select("map_code", "victim_x", "victim_y")
    maps = spark.read.schema(schema_of("maps")).parquet(maps_path)
    counted = (
        place_kills(kills, maps).groupBy("status", "map_code", "cx", "cy").agg(F.count(F.lit(1)).alias("n")).cache()
    )
    cells = counted.where(F.col("status") == "ok").select(*CELLS.names)
    mode = "overwrite" if overwrite else "errorifexists"
    pq, tsv = f"{out_dir}/parquet", f"{out_dir}/tsv"
    write_results(cells, pq, "parquet", ["map_code"], mode)
    write_results(cells, tsv, "tsv", ["map_code"], mode)
    dropped = counted.where(F.col("status") != "ok").groupBy(F.col("status").alias("reason")).agg(
        F.sum("n").alias("rows")
    )
    dropped.coalesce(1).write.mode(mode).parquet(f"{out_dir}/dropped")
    drops = {r["reason"]: r["rows"] for r in spark.read.parquet(f"{out_dir}/dropped").collect()}
    counted.unpersist()
    return CellsRun(
        read_results(spark, pq, CELLS),
        pq,
        tsv,
        int(drops.get("unknown_map", 0)),
        int(drops.get("bad_position", 0)),
    )


def kill_shards_to_cells(spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Reduce all raw kill shards to saved per-cell death counts; returns the files read back."""
    out = out_dir or new_output_dir(spark, "kill_cells")
    run = reduce_shards_to_cells(spark, table_path(root, "kill_events"), table_path(root, "maps"), out, overwrite)
    return run.cells


def tiles_from_cells(cells: DataFrame, size: int = TILE) -> DataFrame:
    """Scale saved cells per map and cut them into rendered ``size`` x ``size`` tiles."""
    heat = scale_intensity(cells)
    return render_tiles(rasterize_tiles(heat, ["map_code"], size), size).select(*TILES.names)


def cells_to_heat_tiles(
    spark: SparkSession, root: str, cells_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Reload saved cell counts, scale them, and write 16 x 16 tiles with PNGs partitioned by map.

    Without ``cells_path`` the cells are first produced from the raw kill
    shards under ``root`` and saved, then read back from those files.
    """
    if cells_path is None:
        run = reduce_shards_to_cells(
            spark, table_path(root, "kill_events"), table_path(root, "maps"), new_output_dir(spark, "kill_cells")
        )
        cells_path = run.parquet_path
    cells = read_results(spark, cells_path, CELLS)
    out = out_dir or new_output_dir(spark, "heat_tiles")
    write_results(tiles_from_cells(cells), out, "parquet", ["map_code"])
    return read_results(spark, out, TILES)


def heat_map_pyramid(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Death heat as 256-pixel picture tiles for a zoomable web map, written partitioned by map and zoom.

    Zoom 0 shows a map in one tile, and each further zoom doubles its side.
    Deaths are counted once, on the finest grid; coarser pixels add up finer
    ones. Levels are scaled per map and zoom.
    """
    kills = load(spark, root, "kill_events").select("map_code", "victim_x", "victim_y")
    finest = map_grid(PYRAMID_TILE << (PYRAMID_ZOOMS - 1))
    pixels = count_cells(bin_points(hm.kill_points(kills, load(spark, root, "maps")), finest))
    zooms = pixels.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(PYRAMID_ZOOMS - 1))))
    coarser = [F.expr(f"shiftright({c}, {PYRAMID_ZOOMS - 1} - zoom)").alias(c) for c in ("cx", "cy")]
    counted = zooms.select("map_code", "zoom", *coarser, "n").groupBy("map_code", "zoom", "cx", "cy").agg(F.sum("n").alias("n"))
    keys = ["map_code", "zoom"]
    tiles = pack_pixels(rasterize_tiles(scale_intensity(counted, keys), keys, PYRAMID_TILE))
    out = out_dir or new_output_dir(spark, "heat_map_pyramid")
    write_results(render_tiles(tiles, PYRAMID_TILE), out, "parquet", keys)
    return read_results(spark, out, PYRAMID)


def daily_kill_heat(
    spark: SparkSession, root: str, out_dir: str | None = None, days: Iterable[str] | None = None
) -> DataFrame:
    """Death heat per map and UTC day, saved partitioned by map and day.

    ``days`` (ISO dates) limits the run to those days; rerunning for a day
    replaces only that day's partitions. A map and day without deaths any more,
    of those days or of all, has its partition overwritten with no rows.
    """
    kills = load(spark, root, "kill_events").select("match_id", "map_code", "victim_x", "victim_y", "event_ts")
    if days is not None:
        days = sorted({date.fromisoformat(str(d)) for d in days})
        if not days:
            raise ValueError("days is empty")
        start, end = ((d - date(1970, 1, 1)).days * 86_400 for d in (days[0], days[-1] + timedelta(days=1)))
        in_range = (F.col("event_ts") >= F.timestamp_seconds(F.lit(start))) & (F.col("event_ts") < F.timestamp_seconds(F.lit(end)))
        kills = kills.where(in_range & hm.utc_date("event_ts").isin(days))
    heat = hm.daily_death_heat(kills, load(spark, root, "maps"))
    out = out_dir or new_output_dir(spark, "daily_kill_heat")
    emptied = []
    if fs.exists(spark, out):
        heat = heat.persist()
        before = read_results(spark, out, DAILY_HEAT).where(F.col("day").isin(days) if days else F.lit(True)).select("map_code", "day").distinct()
        emptied = before.join(heat, ["map_code", "day"], "left_anti").collect()  # at most each map and day
    (
        heat.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("map_code", "day")
        .parquet(out)
    )
    for map_code, day in emptied:
        rows = heat.drop("map_code", "day").limit(0)
        rows.write.mode("overwrite").parquet(f"{out}/map_code={map_code}/day={day}")
    return read_results(spark, out, DAILY_HEAT)


def merge_cell_results(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Build a cell table from shards 0-3, then merge a second run over shards 4-7 into it.

    Each run is merged under its run id, so repeating a merge changes
    nothing; counts of a cell add up across runs.
    """
    table = table or new_output_dir(spark, "merged_cells")
    kills_path, maps_path = table_path(root, "kill_events"), table_path(root, "maps")
    for run_id, shards in (("shards-0-3", range(0, 4)), ("shards-4-7", range(4, 8))):
        run = reduce_shards_to_cells(
            spark, kills_path, maps_path, new_output_dir(spark, f"cells-{run_id}"), shards=shards
        )
        merge_cells_run(spark, table, run.cells, run_id)
    return read_merged(spark, table, CELLS)


def merge_cells_run(spark: SparkSession, table: str, cells: DataFrame, run_id: str) -> bool:
    """Add the counts of one run to the stored cell table; False if the run was merged before."""
    return merge_into(spark, table, cells.select(*CELLS.names), ["map_code", "cx", "cy"], ["map_code"], "add", run_id)


def heat_tiles_all_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Death, kill and landing layers of every map rendered into tiles in one job."""
    layers = (
        hm.kill_heatmap(spark, root).withColumn("layer", F.lit("death"))
        .unionByName(hm.killer_position_heat(spark, root).withColumn("layer", F.lit("kill")))
        .unionByName(hm.landing_heatmap(spark, root).withColumn("layer", F.lit("landing")))
    )
    tiles = render_tiles(rasterize_tiles(layers, ["map_code", "layer"], TILE), TILE).select(*LAYER_TILES.names)
    out = out_dir or new_output_dir(spark, "layer_tiles")
    write_results(tiles, out, "parquet", ["layer", "map_code"])
    return read_results(spark, out, LAYER_TILES)



DAY_TILES = T.StructType(
    [
        T.StructField("map_code", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("tx", T.IntegerType()),
        T.StructField("ty", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
        T.StructField("png", T.BinaryType()),
    ]
)


def daily_heat_tiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Time-lapse frames: each day's death heat per map cut into 16 x 16 tiles with PNGs.

    Levels are scaled per map and day, as in :func:`daily_kill_heat`; tiles
    are written partitioned by map and day, so a player of the frames reads
    one folder per frame.
    """
    kills = load(spark, root, "kill_events").select("match_id", "map_code", "victim_x", "victim_y", "event_ts")
    heat = hm.daily_death_heat(kills, load(spark, root, "maps"))
    tiles = render_tiles(rasterize_tiles(heat, ["map_code", "day"], TILE), TILE).select(*DAY_TILES.names)
    out = out_dir or new_output_dir(spark, "daily_heat_tiles")
    write_results(tiles, out, "parquet", ["map_code", "day"])
    return read_results(spark, out, DAY_TILES)


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "heat_map_pyramid",
    "kill_shards_to_cells",
    "cells_to_heat_tiles",
    "daily_kill_heat",
    "merge_cell_results",
    "heat_tiles_all_layers",
    "daily_heat_tiles",
)
