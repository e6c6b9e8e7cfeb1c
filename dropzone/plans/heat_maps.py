"""Hotspot heat maps of game events on each map's 64 x 64 grid.

Every job here follows one plan shape: scan only the needed columns (the
filters reach the Parquet scan), match the raw map code to ``maps`` on a
broadcast lookup, drop unplaceable points, bin, then count with a partial
aggregation before the one shuffle on the cell key. Scaling to intensity
levels works on the counted cells, which are bounded by the grid size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.columns import utc_date, utc_monday, valid_json_object
from dropzone.operators.heat import MAP_CELLS, bin_points, count_cells, map_grid, scale_intensity
from dropzone.operators.lookup import attach_causer, attach_map
from dropzone.plans.common import join_match_slices, load, ordinary, telemetry_points
from dropzone.sources.schemas import schema_of
from dropzone.sources.tables import scan_shards, select_shards, table_path

# ---------------------------------------------------------------------------
# SQL (DuckDB) of the expected result, stating what each job returns; tests compare with it.

_MAPS = "m AS (SELECT upper(map_code) AS k, map_code, CAST(extent_cm AS DOUBLE) AS ext FROM maps)"


def _valid(x: str, y: str) -> str:
    return (
        f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y}) "
        f"AND {x} >= 0 AND {x} < ext AND {y} >= 0 AND {y} < ext"
    )


def _cell(v: str) -> str:
    return f"CAST(least(floor({v} / (ext / 64.0)), 63) AS INTEGER)"


def _level(part: str) -> str:
    return f"CAST(1 + (254 * n) // max(n) OVER (PARTITION BY {part}) AS INTEGER) AS level"


_KILL_CELLS = f"""{_MAPS},
kc AS (
  SELECT m.map_code, {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy, count(*) AS n
  FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
  WHERE {_valid('victim_x', 'victim_y')}
  GROUP BY 1, 2, 3)"""

KILL_CELLS_SQL = f"WITH {_KILL_CELLS} SELECT map_code, cx, cy, n FROM kc"

KILL_HEATMAP_SQL = f"WITH {_KILL_CELLS} SELECT map_code, cx, cy, n, {_level('map_code')} FROM kc"

SHARD_SUBSET_HEAT_SQL = KILL_HEATMAP_SQL.replace(
    "WHERE victim_x IS NOT NULL", "WHERE e.shard IN (0, 1) AND victim_x IS NOT NULL"
)

KILLER_POSITION_HEAT_SQL = f"""WITH {_MAPS},
c AS (
  SELECT m.map_code, {_cell('killer_x')} AS cx, {_cell('killer_y')} AS cy, count(*) AS n
  FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
  WHERE killer_account IS NOT NULL AND {_valid('killer_x', 'killer_y')}
  GROUP BY 1, 2, 3)
SELECT map_code, cx, cy, n, {_level('map_code')} FROM c"""

EARLY_KILL_HEAT_SQL = f"""WITH {_MAPS},
c AS (
  SELECT m.map_code, {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy, count(*) AS n
  FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
  WHERE e.elapsed_s < 300
    AND e.match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
    AND {_valid('victim_x', 'victim_y')}
  GROUP BY 1, 2, 3)
SELECT map_code, cx, cy, n, {_level('map_code')} FROM c"""

WEAPON_CATEGORY_HEAT_SQL = f"""WITH {_MAPS},
d AS (SELECT upper(causer_code) AS ck, category FROM damage_causers),
c AS (
  SELECT m.map_code, coalesce(d.category, 'unknown') AS category,
         {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy, count(*) AS n
  FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
  LEFT JOIN d ON upper(trim(e.causer_code)) = d.ck
  WHERE {_valid('victim_x', 'victim_y')}
  GROUP BY 1, 2, 3, 4)
SELECT map_code, category, cx, cy, n, {_level('map_code, category')} FROM c"""

DAILY_KILL_HEAT_SQL = f"""WITH {_MAPS},
c AS (
  SELECT m.map_code, CAST(timezone('UTC', e.event_ts) AS DATE) AS day,
         {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy, count(*) AS n
  FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
  WHERE {_valid('victim_x', 'victim_y')}
  GROUP BY 1, 2, 3, 4)
SELECT map_code, day, cx, cy, n, {_level('map_code, day')} FROM c"""

KILL_HEAT_WEEK_CHANGE_SQL = f"""WITH {_MAPS},
c AS (
  SELECT m.map_code,
         CAST(date_trunc('week', timezone('UTC', e.event_ts)) AS DATE) AS week,
         {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy, count(*) AS n
  FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
  WHERE {_valid('victim_x', 'victim_y')}
  GROUP BY 1, 2, 3, 4),
bounds AS (SELECT max(week) AS last_week FROM c),
both_sides AS (
  SELECT map_code, week, cx, cy, n, 0 AS prev FROM c
  UNION ALL
  SELECT map_code, CAST(week + INTERVAL 7 DAY AS DATE), cx, cy, 0, n FROM c)
SELECT map_code, week, cx, cy, CAST(sum(n) AS BIGINT) AS n, CAST(sum(prev) AS BIGINT) AS prev_n,
       CAST(sum(n) - sum(prev) AS BIGINT) AS change
FROM both_sides, bounds WHERE week <= last_week
GROUP BY 1, 2, 3, 4"""

MATCH_DEATH_HEAT_SQL = f"""WITH {_MAPS}
SELECT e.match_id, m.map_code, {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy, count(*) AS n
FROM kill_events e JOIN m ON upper(trim(e.map_code)) = m.k
WHERE e.match_id IN (SELECT match_id FROM matches WHERE NOT is_custom)
  AND {_valid('victim_x', 'victim_y')}
GROUP BY 1, 2, 3, 4"""

MODE_HEAT_DIFFERENCE_SQL = f"""WITH {_MAPS},
v AS (
  SELECT m.map_code, {_cell('victim_x')} AS cx, {_cell('victim_y')} AS cy,
         CASE WHEN g.game_mode IN ('solo-fpp', 'duo-fpp', 'squad-fpp') THEN 'fpp'
              WHEN g.game_mode IN ('solo', 'duo', 'squad') THEN 'tpp' END AS view
  FROM kill_events e JOIN matches g ON e.match_id = g.match_id
  JOIN m ON upper(trim(e.map_code)) = m.k
  WHERE {_valid('victim_x', 'victim_y')}),
c AS (
  SELECT map_code, cx, cy,
         count(*) FILTER (WHERE view = 'fpp') AS nf, count(*) FILTER (WHERE view = 'tpp') AS nt
  FROM v WHERE view IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT map_code, sum(nf) AS tf, sum(nt) AS tt FROM c GROUP BY 1 HAVING sum(nf) > 0 AND sum(nt) > 0)
SELECT c.map_code, cx, cy, nf / tf AS share_fpp, nt / tt AS share_tpp, nf / tf - nt / tt AS diff
FROM c JOIN t USING (map_code)"""

SMOOTHED_KILL_HEAT_SQL = f"""WITH {_KILL_CELLS},
o AS (SELECT * FROM range(-1, 2) a(dx), range(-1, 2) b(dy))
SELECT map_code, CAST(cx + dx AS INTEGER) AS cx, CAST(cy + dy AS INTEGER) AS cy, CAST(sum(n) AS BIGINT) AS s
FROM kc, o
WHERE cx + dx BETWEEN 0 AND 63 AND cy + dy BETWEEN 0 AND 63
GROUP BY 1, 2, 3"""

HEAT_ZOOM_LEVELS_SQL = f"""WITH {_KILL_CELLS},
z AS (SELECT CAST(range AS INTEGER) AS zoom FROM range(0, 7))
SELECT map_code, zoom, CAST(cx // (1 << (6 - zoom)) AS INTEGER) AS zx,
       CAST(cy // (1 << (6 - zoom)) AS INTEGER) AS zy, CAST(sum(n) AS BIGINT) AS n
FROM kc, z GROUP BY 1, 2, 3, 4"""

TOP_HOT_CELLS_SQL = f"""WITH {_KILL_CELLS},
r AS (SELECT *, row_number() OVER (PARTITION BY map_code ORDER BY n DESC, cx, cy) AS rank FROM kc)
SELECT map_code, CAST(rank AS INTEGER) AS rank, cx, cy, n FROM r WHERE rank <= 10"""


def _telemetry_cells(event_type: str) -> str:
    return f"""{_MAPS},
t AS (SELECT DISTINCT ON (event_id) * FROM telemetry WHERE event_type = '{event_type}'),
p AS (
  SELECT t.event_id, m.map_code, t.location.x AS x, t.location.y AS y, m.ext, t.payload
  FROM t JOIN matches g ON t.match_id = g.match_id JOIN m ON upper(trim(g.map_code)) = m.k)"""


def _telemetry_heat_sql(event_type: str) -> str:
    return f"""WITH {_telemetry_cells(event_type)},
c AS (SELECT map_code, {_cell('x')} AS cx, {_cell('y')} AS cy, count(DISTINCT event_id) AS n
      FROM p WHERE {_valid('x', 'y')} GROUP BY 1, 2, 3)
SELECT map_code, cx, cy, n, {_level('map_code')} FROM c"""


LANDING_HEATMAP_SQL = _telemetry_heat_sql("LogParachuteLanding")
CARE_PACKAGE_HEAT_SQL = _telemetry_heat_sql("LogCarePackageLand")
VEHICLE_RIDE_HEAT_SQL = _telemetry_heat_sql("LogVehicleRide")

LOOT_HEAT_SQL = f"""WITH {_telemetry_cells('LogItemPickup')},
c AS (SELECT map_code, json_extract_string(payload, '$.item.category') AS item_category,
             {_cell('x')} AS cx, {_cell('y')} AS cy, count(DISTINCT event_id) AS n
      FROM p WHERE json_valid(payload) AND {_valid('x', 'y')}
        AND json_extract_string(payload, '$.item.category') IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT map_code, item_category, cx, cy, n, {_level('map_code, item_category')} FROM c"""

HOT_DROP_ZONES_SQL = f"""WITH {_telemetry_cells('LogParachuteLanding')},
c AS (SELECT map_code, {_cell('x')} AS cx, {_cell('y')} AS cy, count(DISTINCT event_id) AS n
      FROM p WHERE {_valid('x', 'y')} GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY map_code ORDER BY n DESC, cx, cy) AS rank,
             n / sum(n) OVER (PARTITION BY map_code) AS share FROM c)
SELECT map_code, CAST(rank AS INTEGER) AS rank, cx, cy, n, share FROM r WHERE rank <= 5"""

POSITION_HEAT_BY_PHASE_SQL = f"""WITH {_MAPS},
t AS (SELECT DISTINCT ON (event_id) * FROM telemetry WHERE event_type = 'LogPlayerPosition'),
p AS (
  SELECT t.event_id, m.map_code, t.location.x AS x, t.location.y AS y, m.ext,
         epoch_us(t.event_ts) - epoch_us(g.started_at) AS e_us
  FROM t JOIN matches g ON t.match_id = g.match_id JOIN m ON upper(trim(g.map_code)) = m.k
  WHERE NOT g.is_custom)
SELECT map_code,
       CASE WHEN e_us < 300000000 THEN 'early' WHEN e_us < 1200000000 THEN 'mid' ELSE 'late' END AS phase,
       {_cell('x')} AS cx, {_cell('y')} AS cy, count(DISTINCT event_id) AS n
FROM p WHERE {_valid('x', 'y')} GROUP BY 1, 2, 3, 4"""


# ---------------------------------------------------------------------------
# Points


def kill_points(kills: DataFrame, maps: DataFrame, x: str = "victim_x", y: str = "victim_y") -> DataFrame:
    """Kill rows with their map matched to ``maps``, and ``x``, ``y`` taken from the given columns."""
    pts = kills.withColumn("x", F.col(x)).withColumn("y", F.col(y))
    return attach_map(pts, maps)


def death_cells(kills: DataFrame, maps: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Victim positions counted per map (and extra ``keys``) and cell."""
    binned = bin_points(kill_points(kills, maps), map_grid())
    return count_cells(binned, ["map_code", *keys])


def _kills(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "kill_events").select(*cols)


_DEATH_COLS = ("match_id", "map_code", "victim_x", "victim_y")


# ---------------------------------------------------------------------------
# Death heat


def kill_heat_from_shards(
    spark: SparkSession,
    shards_path: str | list[str],
    maps_path: str,
    cells: int = MAP_CELLS,
    fmt: str = "parquet",
) -> DataFrame:
    """Death heat table from raw kill shards in one plan, no intermediate files.

    ``shards_path`` and ``maps_path`` are read with declared schemas; the
    grid has ``cells`` x ``cells`` cells per map.
    """
    kills = scan_shards(spark, shards_path, schema_of("kill_events"), fmt).select(*_DEATH_COLS)
    maps = spark.read.schema(schema_of("maps")).parquet(maps_path)
    binned = bin_points(kill_points(kills, maps), map_grid(cells))
    return scale_intensity(count_cells(binned)).select("map_code", "cx", "cy", "n", "level")


def kill_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Per-map death heat: victims counted per cell, scaled to levels 1..255."""
    return kill_heat_from_shards(spark, table_path(root, "kill_events"), table_path(root, "maps"))


def shard_subset_heat(spark: SparkSession, root: str, shards: Iterable[int] = (0, 1)) -> DataFrame:
    """Death heat over the chosen raw shards only; other shards are never read."""
    kills = select_shards(load(spark, root, "kill_events"), shards).select(*_DEATH_COLS)
    cells = death_cells(kills, load(spark, root, "maps"))
    return scale_intensity(cells).select("map_code", "cx", "cy", "n", "level")


def killer_position_heat(spark: SparkSession, root: str) -> DataFrame:
    """Where killers stood when they scored; environment deaths have no killer and never count."""
    kills = load(spark, root, "kill_events").where(F.col("killer_account").isNotNull())
    kills = kills.select("map_code", "killer_x", "killer_y")
    binned = bin_points(kill_points(kills, load(spark, root, "maps"), "killer_x", "killer_y"), map_grid())
    return scale_intensity(count_cells(binned)).select("map_code", "cx", "cy", "n", "level")


def early_kill_heat(spark: SparkSession, root: str) -> DataFrame:
    """Deaths in the first five minutes of ordinary matches: which landings turn into fights."""
    kills = _kills(spark, root, *_DEATH_COLS, "elapsed_s").where(F.col("elapsed_s") < 300)
    ordinary_ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    kills = join_match_slices(kills, ordinary_ids, "victim_x")
    cells = death_cells(kills, load(spark, root, "maps"))
    return scale_intensity(cells).select("map_code", "cx", "cy", "n", "level")


def weapon_category_heat(spark: SparkSession, root: str) -> DataFrame:
    """Death heat per map and weapon category, each category on its own intensity scale."""
    kills = _kills(spark, root, *_DEATH_COLS, "causer_code")
    kills = attach_causer(kills, load(spark, root, "damage_causers"), how="left", unknown="unknown")
    cells = death_cells(kills, load(spark, root, "maps"), ["category"])
    return scale_intensity(cells, ["map_code", "category"]).select(
        "map_code", "category", "cx", "cy", "n", "level"
    )


def daily_death_heat(kills: DataFrame, maps: DataFrame) -> DataFrame:
    """Death heat per map and UTC day, scaled per map and day."""
    kills = kills.withColumn("day", utc_date("event_ts"))
    cells = death_cells(kills, maps, ["day"])
    return scale_intensity(cells, ["map_code", "day"]).select("map_code", "day", "cx", "cy", "n", "level")


def match_death_heat(spark: SparkSession, root: str) -> DataFrame:
    """Deaths of each ordinary match binned on its map grid, for replay pages.

    Deaths are counted before the matches are narrowed, so a lobby with a
    large share of all deaths reaches the join as one row per cell.
    """
    ordinary_ids = load(spark, root, "matches").where(ordinary()).select("match_id")
    cells = death_cells(_kills(spark, root, *_DEATH_COLS), load(spark, root, "maps"), ["match_id"])
    return cells.join(ordinary_ids, "match_id", "left_semi").select("match_id", "map_code", "cx", "cy", "n")


def kill_heat_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of deaths per map cell.

    Each cell's count is sent to its own week and, as the earlier count, to
    the week after; one aggregation sums both per key, without a self-join.
    Rows past the last week with data are dropped.
    """
    kills = _kills(spark, root, *_DEATH_COLS, "event_ts").withColumn("week", utc_monday("event_ts"))
    cells = death_cells(kills, load(spark, root, "maps"), ["week"])
    none = F.lit(0).cast("long")
    own = F.struct("week", "n", none.alias("p"))
    following = F.struct(F.date_add("week", 7).alias("week"), none.alias("n"), F.col("n").alias("p"))
    weeks = cells.select("map_code", "cx", "cy", F.inline(F.array(own, following)))
    last = cells.agg(F.max("week").alias("last_week"))  # one row, so broadcasting it is safe
    both = weeks.join(F.broadcast(last), F.col("week") <= F.col("last_week"))
    out = both.groupBy("map_code", "week", "cx", "cy").agg(F.sum("n").alias("n"), F.sum("p").alias("prev_n"))
    return out.select(
        "map_code", "week", "cx", "cy", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change")
    )


def mode_heat_difference(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's share of the map's deaths in first-person against third-person matches."""
    view = (
        F.when(F.col("game_mode").isin("solo-fpp", "duo-fpp", "squad-fpp"), "fpp")
        .when(F.col("game_mode").isin("solo", "duo", "squad"), "tpp")
    )
    modes = load(spark, root, "matches").select("match_id", view.alias("view")).where(F.col("view").isNotNull())
    kills = join_match_slices(_kills(spark, root, *_DEATH_COLS), modes, "victim_x")
    cells = death_cells(kills, load(spark, root, "maps"), ["view"])
    wide = cells.groupBy("map_code", "cx", "cy").agg(
        F.sum(F.when(F.col("view") == "fpp", F.col("n")).otherwise(0)).alias("nf"),
        F.sum(F.when(F.col("view") == "tpp", F.col("n")).otherwise(0)).alias("nt"),
    )
    per_map = Window.partitionBy("map_code")
    tf, tt = F.sum("nf").over(per_map), F.sum("nt").over(per_map)
    shares = wide.withColumn("tf", tf).withColumn("tt", tt).where((F.col("tf") > 0) & (F.col("tt") > 0))
    sf, st = F.col("nf") / F.col("tf"), F.col("nt") / F.col("tt")
    return shares.select("map_code", "cx", "cy", sf.alias("share_fpp"), st.alias("share_tpp"), (sf - st).alias("diff"))


def smoothed_kill_heat(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's deaths summed with its eight neighbours (3 x 3 box filter).

    Every occupied cell sends its count to the nine cells around it and a
    second aggregation adds them up; cells off the grid are dropped.
    """
    cells = death_cells(_kills(spark, root, *_DEATH_COLS), load(spark, root, "maps"))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    spread = (
        cells.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .select("map_code", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), "n")
        .where(F.col("cx").between(0, MAP_CELLS - 1) & F.col("cy").between(0, MAP_CELLS - 1))
    )
    return spread.groupBy("map_code", "cx", "cy").agg(F.sum("n").alias("s"))


def heat_zoom_levels(spark: SparkSession, root: str) -> DataFrame:
    """Zoom pyramid: cell counts regrouped into 1x1 up to 64x64 grids (zoom 0..6)."""
    cells = death_cells(_kills(spark, root, *_DEATH_COLS), load(spark, root, "maps"))
    zooms = F.explode(F.sequence(F.lit(0), F.lit(6)))
    z = cells.withColumn("zoom", zooms)
    out = z.select(
        "map_code",
        F.col("zoom").cast("int").alias("zoom"),
        F.expr("shiftright(cx, 6 - zoom)").alias("zx"),
        F.expr("shiftright(cy, 6 - zoom)").alias("zy"),
        "n",
    )
    return out.groupBy("map_code", "zoom", "zx", "zy").agg(F.sum("n").alias("n"))


def top_cells(cells: DataFrame, k: int, keys: Iterable[str] = ("map_code",)) -> DataFrame:
    """The ``k`` busiest cells per layer, ranked by ``n`` desc, then ``cx``, ``cy``."""
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), "cx", "cy")
    return cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_hot_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten deadliest cells of each map."""
    cells = death_cells(_kills(spark, root, *_DEATH_COLS), load(spark, root, "maps"))
    return top_cells(cells, 10).select("map_code", F.col("rank").cast("int"), "cx", "cy", "n")


# ---------------------------------------------------------------------------
# Telemetry heat


def telemetry_heat(spark: SparkSession, root: str, event_type: str, keys: Iterable[str] = ()) -> DataFrame:
    """Distinct events of one telemetry type counted per map (and ``keys``) and cell."""
    pts = telemetry_points(spark, root, event_type)
    return count_cells(bin_points(pts, map_grid()), ["map_code", *keys], distinct_col="event_id")


def landing_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Hot-drop map: where players land from the plane."""
    return scale_intensity(telemetry_heat(spark, root, "LogParachuteLanding")).select(
        "map_code", "cx", "cy", "n", "level"
    )


def care_package_heat(spark: SparkSession, root: str) -> DataFrame:
    """Where care packages land."""
    return scale_intensity(telemetry_heat(spark, root, "LogCarePackageLand")).select(
        "map_code", "cx", "cy", "n", "level"
    )


def vehicle_ride_heat(spark: SparkSession, root: str) -> DataFrame:
    """Where players ride vehicles."""
    return scale_intensity(telemetry_heat(spark, root, "LogVehicleRide")).select(
        "map_code", "cx", "cy", "n", "level"
    )


def loot_heat(spark: SparkSession, root: str) -> DataFrame:
    """Item pickups per map and item category, each category on its own scale."""
    category = F.when(valid_json_object("payload"), F.get_json_object("payload", "$.item.category")).alias(
        "item_category"
    )
    pts = telemetry_points(spark, root, "LogItemPickup", [category]).where(F.col("item_category").isNotNull())
    cells = count_cells(bin_points(pts, map_grid()), ["map_code", "item_category"], distinct_col="event_id")
    return scale_intensity(cells, ["map_code", "item_category"]).select(
        "map_code", "item_category", "cx", "cy", "n", "level"
    )


def hot_drop_zones(spark: SparkSession, root: str) -> DataFrame:
    """The five most popular landing cells of each map and their share of its landings."""
    cells = telemetry_heat(spark, root, "LogParachuteLanding")
    cells = cells.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("map_code")))
    return top_cells(cells, 5).select("map_code", F.col("rank").cast("int"), "cx", "cy", "n", "share")


def position_heat_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Player presence per map and match phase (early < 5 min <= mid < 20 min <= late)."""
    matches = load(spark, root, "matches").where(ordinary()).select("match_id", "map_code", "started_at")
    pts = telemetry_points(spark, root, "LogPlayerPosition", matches=attach_map(matches, load(spark, root, "maps")))
    e_us = F.unix_micros("event_ts") - F.unix_micros("started_at")
    phase = F.when(e_us < 300_000_000, "early").when(e_us < 1_200_000_000, "mid").otherwise("late")
    cells = count_cells(bin_points(pts.withColumn("phase", phase), map_grid()), ["map_code", "phase"], "event_id")
    return cells.select("map_code", "phase", "cx", "cy", "n")


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "kill_heatmap",
    "shard_subset_heat",
    "killer_position_heat",
    "early_kill_heat",
    "weapon_category_heat",
    "match_death_heat",
    "kill_heat_week_change",
    "mode_heat_difference",
    "smoothed_kill_heat",
    "heat_zoom_levels",
    "top_hot_cells",
    "landing_heatmap",
    "care_package_heat",
    "vehicle_ride_heat",
    "loot_heat",
    "hot_drop_zones",
    "position_heat_by_phase",
)
