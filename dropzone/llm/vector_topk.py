"""Exact top-k search by inner product over a bit-sliced index.

Components become integers. The index stores, for a block of vectors, one
bitmap for each component and bit: bit ``r`` of a bitmap belongs to vector
``r``. A query adds the bitmaps of all components, weighted by its own
integers, with carry-save adders, which gives the bit slices of all scores of
the block at once. The best rows are then picked from the most significant
slice downward; rows that still tie at the end have equal scores, and the
smallest ids among them are taken.

The index is built once, in blocks. Queries travel to the blocks in groups: a
task scores one group against one block and returns at most k rows for each
query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize

# Bitmaps of one block of the index, and queries that meet it at once.
BLOCK_BYTES = 4 << 20
GROUP_QUERIES = 10_000


def quantised(vector: Column, factor: int = 64) -> Column:
    """Components as ``floor(factor * x)``; null when one is null or not finite, or there are none."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf")))
    return F.when(finite & (F.size(vector) > 0), whole)


def slice_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps ``(component, bit, word)`` of non-negative integers given as ``(row, component)``."""
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.uint64)
    padded[:, : len(values)] = values.T
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1, bitorder="little") for b in range(bits)]
    return np.stack(planes, axis=1).view(np.uint64)


class BitSlices:
    """A block of the index: bitmaps of the components less ``low``, rows in ascending id order."""

    def __init__(self, slices: np.ndarray, rows: int, low: int):
        self.slices, self.low, self.bits = slices, low, slices.shape[1]
        self.inverse = ~slices
        self.everyone = _bitmap(np.arange(rows), slices.shape[2])

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Components ``(component, row)`` of some rows."""
        bits = self.slices[:, :, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
        return (bits << np.arange(self.bits, dtype=np.uint64)[:, None]).sum(axis=1, dtype=np.uint64).astype(np.int64) + self.low

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Score slices, least significant first, up to a constant that is the same for all rows.

        A negative weight adds the complement of a component, which differs
        from the negated component by a constant.
        """
        levels: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for bit in range(int(size.max()).bit_length()):
            has = (size >> bit) & 1 == 1
            plus, minus = self.slices[has & (query > 0)], self.inverse[has & (query < 0)]
            for b in range(self.bits):
                levels.setdefault(bit + b, []).extend([plus[:, b], minus[:, b]])
        total, level = [], 0
        while level in levels:
            maps = np.concatenate(levels.pop(level))
            while len(maps) > 1:
                if len(maps) == 2:
                    maps = np.concatenate([maps, np.zeros_like(maps[:1])])
                third = len(maps) // 3
                a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
                both = a ^ b
                carry = (a & b) | (both & c)
                levels.setdefault(level + 1, []).append(carry)
                maps = np.concatenate([both ^ c, maps[3 * third :]])
            total.append(maps[0] if len(maps) else np.zeros_like(self.everyone))
            level += 1
        return total

    def top(self, query: np.ndarray, k: int, leave_out: int | None) -> np.ndarray:
        """Rows of the ``k`` largest scores, ties to the smallest row; ``leave_out`` is no candidate."""
        tied = self.everyone.copy()
        if leave_out is not None:
            tied[leave_out >> 6] &= ~(np.uint64(1) << np.uint64(leave_out & 63))
        sure = np.zeros_like(tied)
        for slice_ in reversed(self.scores(query)):
            above = tied & slice_
            found = int(np.bitwise_count(sure).sum() + np.bitwise_count(above).sum())
            if found > k:
                tied = above
            else:
                sure |= above
                tied &= ~slice_
                if found == k:
                    return _rows(sure)
        sure = _rows(sure)
        return np.concatenate([sure, _rows(tied)[: k - len(sure)]])


def _bitmap(rows: np.ndarray, words: int) -> np.ndarray:
    bits = np.zeros(words * 64, bool)
    bits[rows] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : min(len(v), width)] = v[:width]
    return out


def _packed(name: str, rows: pd.DataFrame, data: np.ndarray) -> pd.DataFrame:
    ids = rows["vec_id"].to_numpy(np.int64)
    return pd.DataFrame({name: [int(rows[name].iloc[0])], "ids": [ids.tobytes()], "data": [data.tobytes()]})


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other vectors for each vector of ``vectors`` (``vec_id``, ``embedding``) that meets ``queries``.

    One row per hit: ``query_id``, ``rank`` from 1, ``vec_id`` and the integer
    ``score``; ties go to the smaller ``vec_id``. Vectors that are null, empty or
    hold null or non-finite components take no part. A repeated ``vec_id``
    counts once, with its largest vector. A shorter vector counts as filled up
    with zeros. Scores are exact while they fit into 64 bits.
    """
    whole = vectors.select("vec_id", quantised(F.col("embedding")).alias("v")).where("v is not null and vec_id is not null")
    whole = materialize(whole.groupBy("vec_id").agg(F.max("v").alias("v")), "quantised-vectors")
    asked = whole.where(queries)
    rows, width, low, high = whole.agg(
        F.count("*"), F.max(F.size("v")), F.least(F.min(F.array_min("v")), F.lit(0)), F.greatest(F.max(F.array_max("v")), F.lit(0))
    ).first()
    width, bits = width or 1, max(high - low, 1).bit_length()
    # a block for each task that can run at once, more if they would grow too large
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(parallel, -(-rows * width * bits // (8 * BLOCK_BYTES)))
    groups = max(1, -(-asked.count() // GROUP_QUERIES))

    def pack_index(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        slices = slice_bits(_matrix(block["v"], width) - low, bits)
        return _packed("block", block, slices)

    def pack_queries(group: pd.DataFrame) -> pd.DataFrame:
        return _packed("group", group, _matrix(group["v"], width))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})]
        if len(index) and len(asked):
            ids, asked_ids = (np.frombuffer(side["ids"].iloc[0], np.int64) for side in (index, asked))
            slices = BitSlices(np.frombuffer(index["data"].iloc[0], np.uint64).reshape(width, bits, -1), len(ids), low)
            own = np.searchsorted(ids, asked_ids)
            for query_id, at, query in zip(asked_ids, own, np.frombuffer(asked["data"].iloc[0], np.int64).reshape(-1, width)):
                best = slices.top(query, k, int(at) if at < len(ids) and ids[at] == query_id else None)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": query @ slices.vectors(best)}))
        return pd.concat(found)

    def dealt(rows: DataFrame, name: str, parts: int) -> DataFrame:
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).groupBy(name)

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias(name)

    index = dealt(whole, "block", blocks).applyInPandas(pack_index, "block long, ids binary, data binary")
    questions = dealt(asked, "group", groups).applyInPandas(pack_queries, "group long, ids binary, data binary")
    # every group of queries meets every block; few bytes take long to score, so Spark must not join them into few tasks
    pair = ["block", "group"]
    index = index.select("*", every("group", groups)).repartition(16 * parallel, *pair)
    questions = questions.select("*", every("block", blocks)).repartition(16 * parallel, *pair)
    hits = index.groupBy(*pair).cogroup(questions.groupBy(*pair)).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
