"""Result files: write analysis tables and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FORMATS = ("parquet", "tsv", "csv", "json", "orc")


def write_results(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Save ``df`` at ``path`` as Parquet or tab-separated text.

    ``mode`` defaults to refusing an existing path; pass ``"overwrite"`` to
    replace it. With ``partitionOverwriteMode=dynamic`` on the session an
    overwrite replaces only the partitions present in ``df``.
    """
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported result format {fmt!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "tsv":
        writer.option("sep", "\t").option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def read_results(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Reload saved results with a declared schema, columns in schema order.

    Partition columns (``key=value`` directories) are typed by ``schema``,
    so a layer named ``007`` stays a string.
    """
    reader = spark.read.schema(schema)
    if fmt == "tsv":
        df = reader.option("sep", "\t").option("header", "true").csv(path)
    else:
        df = reader.format(fmt).load(path)
    return df.select(*schema.names)
