"""Tables of the text corpus and working tables of its jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.session import work_root
from dropzone.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read corpus table ``name`` (documents, pages, embeddings, labels ...) from ``root``."""
    return spark.read.parquet(table_path(root, name))


def working_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` in the shared checkpoint folder."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared working table and read it back.

    Cuts the lineage with a table every executor can reach, so later steps
    see the same rows however often they are read and whichever executors
    are lost.
    """
    path = working_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


# Rows of a lookup table that may be broadcast; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``rows`` rows. It should be cheap to count."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
