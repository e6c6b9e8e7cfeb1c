"""Exact deduplication of arriving documents with disk-backed streaming state.

Document files are read as a stream. The state, kept in RocksDB and in the
checkpoint folder without expiry, holds for each text digest how many
documents carried it, the identifier of the document that stays (the largest)
and the place of its content (file and row). Each micro-batch adds its new
state rows to a table of groups, so a restarted stream goes on where it
stopped.

A digest that occurs more than once is a hit. For hits the full texts are
compared: they are grouped by digest and text, and digests shared by different
texts are grouped by their text instead. Equal texts combine within each task
before the shuffle, so a group with a third of all rows sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.tables import lower_ascii, materialize, small_side, working_path

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # no disk space set aside ahead of use: each of many partitions has a store of its own
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ["file", "row"]


def content_digest(text: Column) -> Column:
    """SHA-256 of a normalised text, lower-case hexadecimal."""
    return F.sha2(text, 256)


def _placed(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents with their normalised text, its digest and the place of their content."""
    return documents.select(
        "doc_id",
        lower_ascii(F.coalesce("text", F.lit(""))).alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ).withColumn("digest", digest(F.col("text")))


def update_groups(
    spark: SparkSession, source: str, groups: str, progress: str, digest: Callable[[Column], Column] = content_digest
) -> DataFrame:
    """Take in the files that arrived in ``source`` since the last call; returns all groups so far.

    ``groups`` holds the table of state rows and ``progress`` the stream's
    checkpoint and state. Columns: ``digest``, ``copies``, and ``last`` with
    the ``doc_id``, ``file`` and ``row`` of the document that stays.
    """
    schema = spark.read.parquet(source).schema
    # as a pattern, so that the stream also takes a table that is a single file
    pattern = f"{source[:-1]}[{source[-1]}]"
    arrivals = _placed(spark.readStream.schema(schema).parquet(pattern), digest)
    state = arrivals.groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", *PLACE)).alias("last"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{groups}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in ROCKSDB}
    for key, value in ROCKSDB.items():
        spark.conf.set(key, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", progress)
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    saved = spark.read.schema(state.schema).parquet(groups)
    return saved.groupBy("digest").agg(F.max("copies").alias("copies"), F.max("last").alias("last"))


def exact_groups(
    spark: SparkSession, source: str, digest: Callable[[Column], Column] = content_digest
) -> DataFrame:
    """Group of every document in the Parquet files at ``source``.

    Columns: ``doc_id``, its place ``file`` and ``row``, ``digest``,
    ``keep_id`` (the largest ``doc_id`` with an equal text), ``group_size``
    and ``kept``. Texts are equal when they are identical after lower-casing
    A-Z; null counts as empty. Exactly one row of a group is kept, also when
    rows repeat their ``doc_id``; a null ``doc_id`` counts as the smallest. An
    empty table gives no rows.
    """
    run = working_path(spark, "exact-dedup")
    empty = not spark.read.parquet(source).limit(1).count()
    documents = _placed(spark.read.parquet(source), digest)
    if empty:
        groups = documents.groupBy("digest").agg(
            F.count("*").alias("copies"), F.max(F.struct("doc_id", *PLACE)).alias("last")
        )
    else:
        groups = materialize(update_groups(spark, source, f"{run}/groups", f"{run}/progress", digest), "exact-groups")
    hits = small_side(groups.where("copies > 1").select("digest"))
    texts = documents.join(hits, "digest", "left_semi").groupBy("digest", "text").agg(F.count("*").alias("n"))
    clashes = materialize(texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1"), "digest-clashes")
    kept = F.struct("doc_id", *PLACE) == F.col("last")
    columns = ["doc_id", *PLACE, "digest", F.col("last.doc_id").alias("keep_id"), F.col("copies").alias("group_size")]
    plain = documents.drop("text").join(groups.join(clashes, "digest", "left_anti"), "digest").select(
        *columns, kept.alias("kept")
    )
    if not clashes.limit(1).count():
        return plain
    shared = documents.join(clashes.select("digest"), "digest")
    by_text = shared.groupBy("digest", "text").agg(
        F.count("*").alias("copies"), F.max(F.struct("doc_id", *PLACE)).alias("last")
    )
    return plain.unionByName(shared.join(by_text, ["digest", "text"]).select(*columns, kept.alias("kept")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest ``doc_id``; all columns kept.

    The documents are first written to a landing folder, from which the stream reads them.
    """
    spark = docs.sparkSession
    landing = working_path(spark, "landed-documents")
    docs.write.parquet(landing)
    dropped = exact_groups(spark, landing).where("not kept").select(*PLACE)
    dropped = small_side(materialize(dropped, "exact-copies"))
    landed = spark.read.schema(docs.schema).parquet(landing).select(
        F.struct("*").alias("document"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return landed.join(dropped, PLACE, "left_anti").select("document.*")
