"""Dimension lookups: game maps and damage causers.

Raw codes arrive in mixed case and padded with blanks; they are matched to
the dimension tables on a trimmed, upper-case key and reported in the
dimension's own spelling. Spark broadcasts a dimension table while its files
are below ``spark.sql.autoBroadcastJoinThreshold``; a larger one falls back to
a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions.columns import norm_code


def map_dim(maps: DataFrame) -> DataFrame:
    """``(map_key, map_code, extent_cm)`` with one row per upper-case key."""
    return maps.select(
        norm_code("map_code").alias("map_key"),
        F.col("map_code").alias("dim_map_code"),
        F.col("extent_cm").cast("double").alias("extent_cm"),
    ).dropDuplicates(["map_key"])


def causer_dim(causers: DataFrame) -> DataFrame:
    """``(causer_key, causer_code, category)`` with one row per upper-case key."""
    return causers.select(
        norm_code("causer_code").alias("causer_key"),
        F.col("causer_code").alias("dim_causer_code"),
        F.col("category").alias("dim_category"),
    ).dropDuplicates(["causer_key"])


def attach_map(df: DataFrame, maps: DataFrame, raw_col: str = "map_code", how: str = "inner") -> DataFrame:
    """Replace raw ``raw_col`` by the matching ``maps`` spelling and add ``extent_cm``.

    ``how="inner"`` drops null or unknown codes; ``how="left"`` keeps the row
    with a null ``map_code``.
    """
    dim = map_dim(maps)
    joined = df.join(dim, norm_code(F.col(raw_col)) == dim["map_key"], how)
    return joined.drop(raw_col, "map_key").withColumnRenamed("dim_map_code", "map_code")


def attach_causer(
    df: DataFrame,
    causers: DataFrame,
    raw_col: str = "causer_code",
    how: str = "inner",
    unknown: str | None = None,
) -> DataFrame:
    """Replace raw ``raw_col`` by the ``damage_causers`` spelling and add ``category``.

    With ``how="left"`` and ``unknown`` set, unmatched or null codes get that
    label as both code and category.
    """
    dim = causer_dim(causers)
    joined = df.join(dim, norm_code(F.col(raw_col)) == dim["causer_key"], how)
    code, cat = F.col("dim_causer_code"), F.col("dim_category")
    if unknown is not None:
        code, cat = F.coalesce(code, F.lit(unknown)), F.coalesce(cat, F.lit(unknown))
    return (
        joined.withColumn("causer_code_out", code)
        .withColumn("category", cat)
        .drop(raw_col, "causer_key", "dim_causer_code", "dim_category")
        .withColumnRenamed("causer_code_out", "causer_code")
    )
