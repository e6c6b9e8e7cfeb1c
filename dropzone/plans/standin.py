"""Heat logic on the shared ``events`` table, with two of its numbers as coordinates.

``value`` stands in for x and the number at key ``k`` of the JSON ``props``
for y, on a 32 x 20 grid over [0, 256) x [0, 100). The layer is the event
type. This checks the binning, scaling and tiling arithmetic on data that
every deployment has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from dropzone.functions.columns import valid_json_object
from dropzone.functions.grid import Grid
from dropzone.operators.heat import bin_points, count_cells, filter_extent, heatmap, project_points, scale_intensity
from dropzone.operators.tiles import rasterize_tiles, render_tiles
from dropzone.session import new_output_dir
from dropzone.sources.results import read_results, write_results
from dropzone.sources.schemas import schema_of
from dropzone.sources.tables import read_table, scan_shards, select_shards, table_path

STANDIN_GRID = Grid(x0=0.0, x1=256.0, y0=0.0, y1=100.0, nx=32, ny=20)

_RAW_POINTS = """points AS (
  SELECT event_id, event_type AS layer, value AS x,
         CASE WHEN json_valid(props) THEN TRY_CAST(json_extract_string(props, '$.k') AS DOUBLE) END AS y
  FROM events WHERE event_type IS NOT NULL AND event_type <> ''),
valid AS (SELECT * FROM points WHERE x >= 0 AND x < 256 AND y >= 0 AND y < 100 AND NOT isnan(x) AND NOT isnan(y)),
binned AS (SELECT event_id, layer, CAST(least(floor(x / 8), 31) AS INTEGER) AS cx,
                  CAST(least(floor(y / 5), 19) AS INTEGER) AS cy FROM valid),
cells AS (SELECT layer, cx, cy, count(*) AS n FROM binned GROUP BY 1, 2, 3)"""

STANDIN_POINTS_SQL = f"WITH {_RAW_POINTS} SELECT * FROM points"
STANDIN_VALID_SQL = f"WITH {_RAW_POINTS} SELECT * FROM valid"
STANDIN_BINNED_SQL = f"WITH {_RAW_POINTS} SELECT * FROM binned"
STANDIN_CELLS_SQL = f"WITH {_RAW_POINTS} SELECT * FROM cells"

_POINTS = """points AS (
  SELECT event_type AS layer, value AS x,
         CASE WHEN json_valid(props) THEN TRY_CAST(json_extract_string(props, '$.k') AS DOUBLE) END AS y
  FROM events),
heat AS (
  SELECT layer, cx, cy, n, CAST(1 + (254 * n) // max(n) OVER (PARTITION BY layer) AS INTEGER) AS level
  FROM (SELECT layer, CAST(least(floor(x / 8), 31) AS INTEGER) AS cx,
               CAST(least(floor(y / 5), 19) AS INTEGER) AS cy, count(*) AS n
        FROM points
        WHERE layer IS NOT NULL AND layer <> '' AND x >= 0 AND x < 256 AND y >= 0 AND y < 100
          AND NOT isnan(x) AND NOT isnan(y)
        GROUP BY 1, 2, 3))"""

EVENTS_STANDIN_HEAT_SQL = f"WITH {_POINTS} SELECT * FROM heat"

EVENTS_STANDIN_TILES_SQL = f"""WITH {_POINTS},
tiles AS (SELECT DISTINCT layer, cx // 16 AS tx, cy // 16 AS ty FROM heat)
SELECT t.layer, CAST(tx AS INTEGER) AS tx, CAST(ty AS INTEGER) AS ty,
       list(CAST(coalesce(level, 0) AS INTEGER) ORDER BY i) AS pixels
FROM tiles t CROSS JOIN range(256) r(i)
LEFT JOIN heat h ON h.layer = t.layer AND h.cx = tx * 16 + i % 16 AND h.cy = ty * 16 + i // 16
GROUP BY 1, 2, 3"""


def point_rows(events: DataFrame) -> DataFrame:
    """``(layer, x, y)`` from events rows; y is null when props is not JSON or k is not a number."""
    y = F.when(valid_json_object("props"), F.get_json_object("props", "$.k")).try_cast("double")
    return events.select(F.col("event_type").alias("layer"), F.col("value").alias("x"), y.alias("y")).where(
        F.col("layer").isNotNull() & (F.col("layer") != "")
    )


def events_standin_heat(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in hotspot table per event type over the shared events table."""
    pts = point_rows(read_table(spark, root, "events"))
    return heatmap(pts, STANDIN_GRID, ["layer"]).select("layer", "cx", "cy", "n", "level")


def events_standin_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Dense 16 x 16 pixel tiles of the stand-in hotspot table, padded past the grid edge."""
    return rasterize_tiles(events_standin_heat(spark, root), ["layer"], 16)


STANDIN_CELLS = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("cx", T.IntegerType()),
        T.StructField("cy", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def standin_points(spark: SparkSession, root: str) -> DataFrame:
    """Events read as raw shards with their declared schema and projected to typed points."""
    raw = scan_shards(spark, table_path(root, "events"), schema_of("events"))
    y = F.when(valid_json_object("props"), F.get_json_object("props", "$.k")).alias("k")
    return project_points(raw.select("*", y), "event_type", "value", "k", "event_id")


def standin_valid_points(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in points inside the grid's extent."""
    return filter_extent(standin_points(spark, root), STANDIN_GRID)


def standin_binned_points(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in points with their cell."""
    return bin_points(standin_points(spark, root), STANDIN_GRID).select("event_id", "layer", "cx", "cy")


def standin_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in points counted per layer and cell."""
    return count_cells(standin_binned_points(spark, root), ["layer"])


def standin_scaled_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in cell counts scaled to levels per layer."""
    return scale_intensity(standin_cells(spark, root), ["layer"])


def standin_rendered_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in tiles with their palette PNG."""
    return render_tiles(events_standin_tiles(spark, root), 16)


def standin_cells_written(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the stand-in cells as tab-separated text partitioned by layer and read them back."""
    out = out_dir or new_output_dir(spark, "standin_cells_tsv")
    write_results(standin_cells(spark, root), out, "tsv", ["layer"])
    return read_results(spark, out, STANDIN_CELLS, "tsv")


def standin_cells_reloaded(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the stand-in cells as Parquet partitioned by layer and reload them with a declared schema."""
    out = out_dir or new_output_dir(spark, "standin_cells_parquet")
    write_results(standin_cells(spark, root), out, "parquet", ["layer"])
    return read_results(spark, out, STANDIN_CELLS, "parquet")


def kill_rows_of_shards(spark: SparkSession, root: str, shards=(0, 1)) -> DataFrame:
    """The raw kill rows of the chosen shards only."""
    return select_shards(read_table(spark, root, "kill_events"), shards)


KILL_ROWS_OF_SHARDS_SQL = "SELECT * FROM kill_events WHERE shard IN (0, 1)"


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "events_standin_heat",
    "events_standin_tiles",
    "standin_points",
    "standin_valid_points",
    "standin_binned_points",
    "standin_cells",
    "standin_scaled_cells",
    "standin_rendered_tiles",
    "standin_cells_written",
    "standin_cells_reloaded",
    "kill_rows_of_shards",
)
