"""Nightly run from newly delivered kill files to hotspot pictures.

A store folder holds what passes from night to night: ``cells``, the death
counts with the fingerprints of all counted files, and ``tiles``, the pictures
with one folder per tile.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.columns import utc_date
from dropzone.operators.heat import scale_intensity
from dropzone.operators.tiles import rasterize_tiles, render_tiles
from dropzone.operators.upsert import read_merged
from dropzone.plans.common import load
from dropzone.plans.heat_files import TILE, TILES
from dropzone.session import new_output_dir
from dropzone.sources import fs
from dropzone.sources.results import read_results
from dropzone.sources.schemas import CELLS
from dropzone.streaming.delivered_kills import count_new_files

DRAWN_TILES = T.StructType([*TILES.fields, T.StructField("drawn_on", T.DateType())])
TILE_KEYS = ["map_code", "tx", "ty"]


def read_drawn_tiles(spark: SparkSession, store: str) -> DataFrame:
    """The current pictures of a store, each with the night that last changed it."""
    if not fs.exists(spark, f"{store}/tiles"):
        return spark.createDataFrame([], DRAWN_TILES)
    return read_results(spark, f"{store}/tiles", DRAWN_TILES)


def run_night(spark: SparkSession, store: str, deliveries: DataFrame, maps: DataFrame, night: date) -> None:
    """Count the files delivered on ``night`` (a UTC day) and redraw the tiles whose pixels change.

    Files with the content of one counted before add nothing. Nights run in
    order; running one again, also after it broke off, changes nothing more.
    """
    start = (night - date(1970, 1, 1)) // timedelta(seconds=1)
    at = F.col("delivered_at")
    files = deliveries.where((at >= F.timestamp_seconds(F.lit(start))) & (at < F.timestamp_seconds(F.lit(start + 86_400))))
    count_new_files(spark, f"{store}/cells", files, maps, f"night-{night}")
    pixels = rasterize_tiles(scale_intensity(read_merged(spark, f"{store}/cells", CELLS)), ["map_code"], TILE)
    known = read_drawn_tiles(spark, store).select(*TILE_KEYS, "pixels")
    changed = render_tiles(pixels.join(known, [*TILE_KEYS, "pixels"], "left_anti"), TILE).withColumn("drawn_on", F.lit(night))
    drawn = new_output_dir(spark, "drawn_tiles")  # complete before the folders it was compared with are replaced
    changed.select(*DRAWN_TILES.names).write.parquet(drawn)
    changed = read_results(spark, drawn, DRAWN_TILES).coalesce(1)  # at most the tiles of one grid for each map
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*TILE_KEYS).parquet(f"{store}/tiles")
    fs.remove_own(spark, drawn)


def nightly_hotspot_maps(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run every night on which kill files were delivered, in order; returns the pictures after the last one."""
    store = store or new_output_dir(spark, "nightly_hotspot_maps")
    deliveries, maps = load(spark, root, "kill_deliveries"), load(spark, root, "maps")
    nights = deliveries.select(utc_date("delivered_at").alias("night")).where("night IS NOT NULL").distinct().collect()  # one row a day
    for night in sorted(row.night for row in nights):
        run_night(spark, store, deliveries, maps, night)
    return read_drawn_tiles(spark, store)


# Jobs of this module, each a function of (spark, data root).
JOBS = ("nightly_hotspot_maps",)
