"""Scans of raw tables and shard files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def scan_shards(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read raw shards at ``path`` as one DataFrame with a declared schema.

    ``fmt`` is any file format Spark reads (parquet, csv, json, orc). Text
    formats default to PERMISSIVE parsing so a broken row becomes nulls
    instead of failing the whole run; pass ``mode="FAILFAST"`` to fail.
    Columns come back in schema order even when some are partition columns
    of a ``key=value`` directory layout.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", options.pop("mode", "PERMISSIVE"))
    if fmt == "csv":
        reader = reader.option("header", options.pop("header", "true"))
    reader = reader.options(**options)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths).select(*schema.names)


def select_shards(raw: DataFrame, ids: Iterable[int], shard_col: str = "shard") -> DataFrame:
    """Restrict a run to shards ``ids``.

    On a table laid out as ``shard=N`` directories the predicate becomes a
    partition filter, so the files of other shards are never opened; on a
    plain Parquet table it is pushed into the scan as a row-group filter.
    """
    wanted = sorted({int(i) for i in ids})
    if not wanted:
        return raw.where(F.lit(False))
    cond: Column = F.col(shard_col).isin(wanted)
    return raw.where(cond)
