"""Whitening of embeddings by an exact covariance from bit planes.

Entries become integers, ``floor(256 * c)``. A task packs each dimension of a
block of vectors, less its smallest value, into bit planes: one bitmap over
the rows for each bit. The number of ones that two planes share, weighted by
their place values, adds up to the exact sum of products of two dimensions.
These sums are added over all tasks and centred as integers, so the covariance
has no rounding error before its eigenvectors are taken.

Each distinct vector counts once. Copies are removed before anything is
summed, with partial aggregation, so large groups of copies reach no single
task. The driver receives one number for each two dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize
from dropzone.llm.vector_topk import quantised

SCALE = 256
COMPONENTS = 4
# Rows whose bit planes are compared at once.
BLOCK_ROWS = 16_384


def integer_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, filled up with zeros to ``width`` entries."""
    column = column.cast(pa.list_(pa.int64()))
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps over the rows for each dimension and bit, and the smallest value that each dimension is counted from."""
    low = values.min(axis=0)
    above = (values.view(np.uint64) - low.view(np.uint64)).T
    bits = max(int(above.max()).bit_length(), 1)
    planes = np.zeros((above.shape[0], bits, -(-len(values) // 64) * 8), np.uint8)
    for bit in range(bits):
        ones = np.packbits((above >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1, bitorder="little")
        planes[:, bit, : ones.shape[1]] = ones
    return planes.view(np.uint64), low


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of every two dimensions, as Python integers."""
    planes, low = bit_planes(values)
    width, bits, words = planes.shape
    flat = planes.reshape(width * bits, words)
    shared = np.empty((len(flat), len(flat)), np.int64)
    for i, plane in enumerate(flat):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(flat[i:] & plane).sum(axis=1, dtype=np.int64)
    ones = np.diagonal(shared).reshape(width, bits)
    shared = shared.reshape(width, bits, width, bits)
    kind = np.int64 if 2 * bits + len(values).bit_length() < 63 else object
    above = sum((shared[:, b, :, c].astype(kind) << (b + c) for b in range(bits) for c in range(bits)), np.zeros((width, width), kind))
    sums = sum((ones[:, b].astype(object) << b for b in range(bits)), np.zeros(width, object))
    low = low.astype(object)
    moved = np.outer(low, sums)
    return above.astype(object) + moved + moved.T + len(values) * np.outer(low, low)


def _scatter(width: int):
    """Task that sums the cross products of its vectors; a last dimension of ones also gives the sums and the count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            values = np.ones((batch.num_rows, width + 1), np.int64)
            values[:, :width] = integer_matrix(batch.column(0), width)
            for start in range(0, len(values), BLOCK_ROWS):
                total = total + cross_products(np.ascontiguousarray(values[start : start + BLOCK_ROWS]))
        if total[width, width]:
            i, j = np.triu_indices(width + 1)
            products = pa.array([Decimal(int(p)) for p in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), products], names=["i", "j", "product"])

    return run


@dataclass
class Whitening:
    """Mean and scaled axes of a set of integer vectors; its size depends on their width alone."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @property
    def width(self) -> int:
        """Entries of a vector."""
        return len(self.sums)

    def apply(self, values: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened components of each row, and its exact squared distance from the mean, times ``n * n``.

        A distance beyond 64 bits is null.
        """
        farthest = self.n * max(map(abs, (int(values.min(initial=0)), int(values.max(initial=0))))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if self.width * farthest**2 < 1 << 63 else object
        apart = values.astype(kind) * self.n - self.sums.astype(kind)
        distances = (apart * apart).sum(axis=1).tolist()
        return (apart / self.n).astype(float) @ self.axes, [d if d < 1 << 63 else None for d in distances]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Whitening of the distinct integer vectors in the column ``x`` of ``vectors``.

    Components are numbered by falling variance. Those without any variance
    are left out, since nothing can scale them to one.
    """
    width = vectors.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    partial = vectors.select("x").mapInArrow(_scatter(width), "i int, j int, product decimal(38, 0)")
    total = np.zeros((width + 1, width + 1), object)
    for i, j, product in partial.groupBy("i", "j").agg(F.sum("product")).collect():  # a row for each two dimensions
        total[i, j] = total[j, i] = int(product)
    n, sums = int(total[width, width]), total[width, :width]
    if not n:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0))
    centred = n * total[:width, :width] - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((centred / (n * n)).astype(float))
    order = np.argsort(-variances, kind="stable")[:components]
    whole = sum(int(c) for c in np.diagonal(centred)) / (n * n)
    order = order[variances[order] > whole * width * np.finfo(float).eps]
    return Whitening(n, sums, axes[:, order] / np.sqrt(variances[order]), variances[order] / (whole or 1))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity; 0 without components."""
    count = len(whitening.explained)
    if not count:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, _ = whitening.apply(integer_matrix(batch.column(0), whitening.width))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in whitened.T], names=[f"w{i}" for i in range(count)])

    whitened = vectors.select("x").mapInArrow(run, ", ".join(f"w{i} double" for i in range(count)))
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = whitened.agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten_embeddings(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of ``vectors`` (``vec_id``, ``embedding``).

    One row for each vector and component: ``vec_id``, ``component`` from 1,
    ``n`` (distinct vectors that were fitted), ``deviation`` (squared distance
    from the mean, times ``n * n``, exact), ``whitened``, ``explained`` (share
    of the whole variance) and ``identity_error``, which is the same for all.

    Vectors that are null, empty or hold null or non-finite entries are left
    out. A shorter vector counts as filled up with zeros. Rows that share a
    vector, or a ``vec_id``, are answered one by one. Components without
    variance have no rows, so a table with one distinct vector gives none.
    Other columns are ignored.
    """
    whole = vectors.select("vec_id", quantised(F.col("embedding"), SCALE).alias("x")).where("x is not null")
    distinct = materialize(whole.select("x").distinct(), "distinct-vectors")
    whitening = fit_whitening(distinct, components)
    error = identity_error(distinct, whitening)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(whitening.explained)
        for batch in batches:
            whitened, deviations = whitening.apply(integer_matrix(batch.column(1), whitening.width))
            rows = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(deviations, pa.int64()).take(pa.array(rows)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(whitening.explained, batch.num_rows)),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    found = whole.mapInArrow(run, "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select(
        "vec_id", "component", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(float(error)).alias("identity_error"),
    )
