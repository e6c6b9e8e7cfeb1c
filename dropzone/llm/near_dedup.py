"""Near-duplicate documents: one-permutation MinHash, banded buckets, exact verification.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``similarity``; a group is everything reachable over
links. The work runs in four steps:

1. One pass over the texts gives each document its set size, a digest of its
   set and its band keys. A one-permutation hash splits the hash range into
   bins and keeps each bin's minimum; an empty bin borrows from the first
   filled bin in an order of its own (optimal densification). Documents with
   equal sets collapse to one representative here.
2. Representatives that share a band key form a bucket. Each bucket gives
   star-shaped candidate edges, from its smallest id to the others, so a
   bucket of n documents gives n - 1 edges and not n * n / 2.
3. Connected candidates form a family. The sets of its members meet in blocks
   of bounded size, where every link inside the family is found exactly.
4. Groups are the connected components of these links.

Hot groups: equal sets are counted before any shuffle of members, buckets are
reduced to their smallest id with partial aggregation, and a family larger
than a block is dealt out as pairs of blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize
from dropzone.llm.words import mix64, shingle_sets
from dropzone.operators.graph import connected_components

# Bands of 6 bins, as many as it takes that a pair at the least similarity shares none with at most this probability.
MISSED = 2e-6
BAND_ROWS = 6
# Shingles and documents that meet in one block of a family.
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 8_192
# Families are broadcast against the texts up to this many documents (16 bytes each).
BROADCAST_DOCUMENTS = 2_000_000


def band_count(percent: int) -> int:
    """Bands that find pairs of at least ``percent`` per cent similarity: 28 for 85, 44 for 80.

    Raises an error below 60 per cent, where it would take too many.
    """
    if percent < 60:
        raise ValueError("near duplicates need a similarity of at least 60 per cent")
    shared = min(percent, 99) / 100
    return math.ceil(math.log(MISSED) / math.log1p(-(shared**BAND_ROWS)))


def band_keys(shingles: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """Band keys of a sorted, non-empty set of shingle hashes."""
    edges, order = _bins(bands * rows)
    at = np.searchsorted(shingles, edges)
    filled = at[:-1] < at[1:]
    if not filled.all():
        at = at[:-1][order[np.arange(len(order)), filled[order].argmax(axis=1)]]
        minima = shingles[at]
    else:
        minima = shingles[at[:-1]]
    factors = mix64(np.arange(101, 101 + rows, dtype=np.uint64)) | np.uint64(1)
    keys = (minima.reshape(bands, rows) * factors).sum(axis=1, dtype=np.uint64)
    return mix64(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)


_BIN_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _bins(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin borders over the 64-bit hash range and, for each bin, the order in which it borrows (itself first)."""
    if n not in _BIN_TABLES:
        width = (1 << 64) // n
        edges = np.array([i * width for i in range(n)] + [(1 << 64) - 1], np.uint64)
        order = np.stack([np.random.default_rng(i).permutation(n) for i in range(n)])
        for i in range(n):
            order[i] = np.concatenate([[i], order[i][order[i] != i]])
        _BIN_TABLES[n] = edges, order
    return _BIN_TABLES[n]


def _signatures(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append(hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None)
            bands.append(band_keys(shingles, n_bands) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("family"), batch.column("blocks"), sets],
            names=["doc_id", "family", "blocks", "shingles"],
        )


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set, where sets with ``100 * overlap >= percent * union`` are linked.

    Compares each set by its difference from the set of majority shingles:
    near copies share almost everything, so differences are short and the
    overlap of two documents follows from the overlap of their differences.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(code, minlength=len(values)) * 2 > n
    core = np.flatnonzero(common)
    extra = ~common[code]
    # shingles of the core that a document lacks
    has = np.zeros((n, len(core)), bool) if n * len(core) <= 1 << 27 else None
    if has is None:  # long texts: compare the sets themselves
        extra[:], core = True, core[:0]
        lack_doc = lack_code = np.empty(0, np.int64)
    else:
        has[owner[~extra], np.searchsorted(core, code[~extra])] = True
        lack_doc, lack_at = np.nonzero(~has)
        lack_code = core[lack_at]
    diff_doc = np.concatenate([owner[extra], lack_doc])
    diff_code = np.concatenate([code[extra], lack_code])
    by_code = np.argsort(diff_code, kind="stable")
    posting = diff_doc[by_code]
    first = np.searchsorted(diff_code[by_code], np.arange(len(values) + 1))
    by_doc = np.argsort(diff_doc, kind="stable")
    codes = diff_code[by_doc]
    own = np.searchsorted(diff_doc[by_doc], np.arange(n + 1))
    length = np.diff(own)

    group = np.full(n, -1, np.int64)
    for seed in range(n):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        queue = [seed]
        while queue:
            x = queue.pop()
            shared = np.zeros(n, np.int64)
            mine = codes[own[x] : own[x + 1]]
            spans = [posting[first[c] : first[c + 1]] for c in mine if first[c + 1] - first[c] > 1]
            if spans:
                shared = np.bincount(np.concatenate(spans), minlength=n)
            apart = length[x] + length - 2 * shared
            apart = np.where(np.arange(n) == x, 0, apart)
            both = sizes[x] + sizes
            near = np.flatnonzero((group < 0) & (100 * (both - apart) >= percent * (both + apart)))
            group[near] = seed
            queue.extend(near.tolist())
    return group


def near_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Near-duplicate group of every document: ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    least ``percent`` per cent similarity, the document's own included;
    ``kept`` marks that one document. Null, empty and blank texts have no
    shingles and stay alone. Rows that share a ``doc_id`` belong together. A
    row without ``doc_id`` stays alone with a null ``component_id`` and is
    kept. Other columns are ignored.
    """
    n_bands = band_count(percent)
    signed = materialize(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _signatures(batches, n_bands), "doc_id long, n_shingles long, set_digest binary, bands array<long>"
        ),
        "near-signatures",
    )
    copies = (
        signed.where(F.col("set_digest").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    first = signed.join(copies.withColumnRenamed("first_id", "doc_id"), ["set_digest", "doc_id"]).select(
        "doc_id", "n_shingles", F.explode("bands").alias("band")
    )
    buckets = first.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    stars = (
        first.join(buckets.where("centre < last"), "band")
        .where("doc_id > centre")
        .groupBy("doc_id")
        .agg(F.min("centre").alias("src"), F.collect_set("centre").alias("centres"))  # a centre for each band at most
    )
    # a document hangs on its first centre, and so do its other centres, which many documents share
    ends = F.explode(F.array_append("centres", F.col("doc_id"))).alias("dst")
    stars = stars.select("src", ends).where("src < dst").distinct()
    families = connected_components(stars).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    links = _links(docs, signed, families, percent)
    linked = connected_components(links).select(F.col("id").alias("first_id"), F.col("component").alias("component_id"))
    named = copies.join(linked, "first_id", "left").select(
        "set_digest", F.coalesce("component_id", "first_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(named, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _links(docs: DataFrame, signed: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly the similar members of each family."""
    weight = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    sized = families.join(weight, "doc_id")
    total = sized.groupBy("family").agg(
        F.greatest(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)
        ).alias("blocks")
    )
    members = materialize(families.join(total, "family").select("doc_id", "family", "blocks"), "near-families")
    if members.count() <= BROADCAST_DOCUMENTS:
        members = F.broadcast(members)
    sets = (
        docs.select("doc_id", "text")
        .join(members, "doc_id")
        .mapInArrow(_sets, "doc_id long, family long, blocks long, shingles binary")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "doc_id", "family", "shingles", F.least(own, "other").alias("a"), F.greatest(own, "other").alias("b")
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id", ignore_index=True)
        group = linked_groups([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent)
        ids = block["doc_id"].to_numpy()
        joined = group != np.arange(len(ids))
        return pd.DataFrame({"src": ids[group[joined]], "dst": ids[joined]})

    return dealt.groupBy("family", "a", "b").applyInPandas(link, "src long, dst long")


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Keeps all columns. Rows with a null ``doc_id`` are kept.
    """
    dropped = near_groups(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
