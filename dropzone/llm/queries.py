"""The corpus operators over the tables of a data folder, one function of ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm import (
    exact_dedup,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    text_rules,
    vector_topk,
    warc,
    whitening,
)
from dropzone.llm.tables import id_fold, read_corpus_table, working_path
from dropzone.sources.tables import table_path


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 per cent similarity of five-word shingles."""
    return near_dedup.near_groups(read_corpus_table(spark, root, "documents"), percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read_corpus_table(spark, root, "documents"), packing.read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = read_corpus_table(spark, root, "documents")
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding by inner product."""
    vectors = read_corpus_table(spark, root, "embeddings")
    return vector_topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    archives = warc.archive_pages(read_corpus_table(spark, root, "pages"), working_path(spark, "page-archives"))
    pages = warc.read_pages(archives, with_payload=False)
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_scan.scan_licenses(read_corpus_table(spark, root, "documents"), license_scan.license_templates(spark))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents placed in 40 contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(read_corpus_table(spark, root, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    statistics = quality.document_statistics(read_corpus_table(spark, root, "documents"))
    model = quality.fit_quality(statistics, quality.training_labels(read_corpus_table(spark, root, "labels")))
    scored = quality.score_quality(statistics, model)
    return scored.select(
        "doc_id",
        (id_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes from every document."""
    return mixing.mix_report(read_corpus_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, kept by a stream over the document files."""
    groups = exact_dedup.exact_groups(spark, table_path(root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """First four whitened components of every embedding."""
    return whitening.whiten_embeddings(read_corpus_table(spark, root, "embeddings"), components=4)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document, learned from the labels outside the held-out quarter."""
    docs = read_corpus_table(spark, root, "documents")
    verdict = text_rules.learn_verdict(docs, quality.training_labels(read_corpus_table(spark, root, "labels")))
    return text_rules.judge_documents(docs, verdict)
