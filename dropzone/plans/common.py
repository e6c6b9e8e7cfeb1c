"""Loading and normalising the raw game tables, shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.operators.lookup import attach_map
from dropzone.sources.tables import read_table

# Join keys over which the rows of one match are dealt.
MATCH_SLICES = 16


def ordinary():
    """Predicate on ``matches``: the match is not a custom lobby."""
    return F.col("is_custom") == F.lit(False)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table ``name`` from the data root, read with its declared schema."""
    return read_table(spark, root, name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once. Hashes every column, so no key is hot."""
    return df.dropDuplicates()


def distinct_rosters(match_players: DataFrame) -> DataFrame:
    """One roster row per (match_id, account_id); copies of a key are equal."""
    return match_players.dropDuplicates(["match_id", "account_id"])


def match_maps(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """``(match_id, map_code, extent_cm)`` of each match, with its map matched to ``maps``."""
    matches = load(spark, root, "matches").select("match_id", "map_code")
    return attach_map(matches, load(spark, root, "maps"), how=how)


def ordinary_match_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of non-custom matches."""
    return load(spark, root, "matches").where(ordinary()).select("match_id")


def telemetry_events(spark: SparkSession, root: str, types: Iterable[str], cols: list | None = None) -> DataFrame:
    """Telemetry rows of the given event types, one row per ``event_id``.

    Copies of an event share every value, so the distinct rows of any
    projection that keeps ``event_id`` are one row per event. Projecting
    ``cols`` first (expressions allowed, such as fields read from the JSON
    payload) keeps the shuffle narrow and lets the de-duplication run as a
    hash aggregation with a partial, map-side step. The type filter is pushed
    into the Parquet scan.
    """
    wanted = list(types)
    tel = load(spark, root, "telemetry").where(F.col("event_type").isin(wanted))
    if cols is not None:
        return tel.select(*cols).distinct()
    return tel.dropDuplicates(["event_id"])


def join_match_slices(events: DataFrame, matches: DataFrame, row_key: str) -> DataFrame:
    """``events`` with the columns of their match, the rows of one match dealt over several join keys.

    A lobby that runs for weeks holds a large share of all events; joined on
    ``match_id`` alone it would land in one task. ``matches`` has one short
    row per match, so repeating it for each slice costs little.
    """
    dealt = events.withColumn("_slice", F.pmod(F.hash(row_key), F.lit(MATCH_SLICES)))
    slices = F.explode(F.sequence(F.lit(0), F.lit(MATCH_SLICES - 1)))
    return dealt.join(matches.withColumn("_slice", slices), ["match_id", "_slice"]).drop("_slice")


def telemetry_points(
    spark: SparkSession, root: str, event_type: str, extra: list | None = None, matches: DataFrame | None = None
) -> DataFrame:
    """Events of one type with ``x``, ``y`` and the map of their match; copies of an event are kept.

    ``matches`` narrows the matches and may carry more columns; it defaults to all matches with a known map.

    Callers count ``event_id`` distinctly, which removes the copies in the
    same aggregation that counts the cells.
    """
    tel = load(spark, root, "telemetry").where(F.col("event_type") == event_type)
    tel = tel.select(
        "event_id",
        "match_id",
        "event_ts",
        F.col("location.x").alias("x"),
        F.col("location.y").alias("y"),
        *(extra or []),
    )
    return join_match_slices(tel, match_maps(spark, root) if matches is None else matches, "event_id")
