"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Each text gives a short vector of statistics, such as the shares of capitals,
symbols and repeated words. Random Fourier features of these approximate a
Gaussian kernel. Tasks sum the normal equations over their own labelled rows,
the sums are added in two steps, and the small system is solved once. A
separate part of the labelled rows then turns raw scores into chances with an
isotonic fit over score bins. All labelled rows are used; the driver receives
only sums whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import id_fold, materialize
from dropzone.llm.words import hash_words, row_runs, string_bytes

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
# Labelled rows that one task sums.
ROWS_PER_SUM = 200_000
BINS = 2_000
KEEP_SCORE = 0.7
STATISTICS = 14

_CLASSES = {
    "space": b" \t\n\v\f\r",
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "stop": b".,;:",
    "bang": b"!?",
    "symbol": b"#$%&*@~^=+<>{}[]\\/_`",
    "bar": b"|",
    "line": b"\n",
    "wide": bytes(range(128, 256)),
}
_CLASS_TABLE = np.array([[b in members for members in _CLASSES.values()] for b in range(256)], float)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null counts as empty."""
    return np.concatenate([np.zeros((0, STATISTICS)), *map(_run_statistics, row_runs(column))])


def _run_statistics(column: pa.Array) -> np.ndarray:
    data, rows = string_bytes(column)
    words, offsets = hash_words(column)
    out = np.zeros((len(column), STATISTICS))
    for i in range(len(column)):
        counts = np.bincount(data[rows[i] : rows[i + 1]], minlength=256) @ _CLASS_TABLE
        space, upper, lower, digit, stop, bang, symbol, bar, line, wide = counts
        own = words[offsets[i] : offsets[i + 1]]
        n = max(len(own), 1)
        solid = max(rows[i + 1] - rows[i] - space, 1)
        _, repeats = np.unique(own, return_counts=True)
        out[i] = (
            np.log1p(len(own)),
            np.log1p(solid / n),
            upper / max(upper + lower, 1),
            digit / solid,
            np.log1p(10 * stop / n),
            np.log1p(10 * bang / n),
            np.log1p(10 * symbol / n),
            np.log1p(10 * bar / n),
            np.log1p(10 * line / n),
            wide / solid,
            len(repeats) / n,
            repeats.max(initial=0) / n,
            (own[1:] == own[:-1]).sum() / n,
            np.log1p(repeats.max(initial=0)),
        )
    return out


@dataclass
class QualityModel:
    """A fitted scorer; small enough to be sent along with tasks."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        z = np.cos((statistics - self.mean) / self.scale @ self.directions + self.shifts)
        return np.hstack([z * np.sqrt(2 / z.shape[1]), np.ones((len(z), 1))])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        """Ridge score before calibration."""
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Chance of label 1, between 0 and 1."""
        return np.interp(self.raw_score(statistics), self.raw, self.chance)


def isotonic(raw: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing chances for ascending raw scores with ``ones`` of ``rows`` labelled 1.

    Returns the mean raw score and the chance of each pooled block.
    """
    blocks: list[list[float]] = []
    for x, one, n in zip(raw, ones, rows):
        blocks.append([x * n, one, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    done = np.array(blocks)
    return done[:, 0] / done[:, 2], done[:, 1] / done[:, 2]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of every document, written once for fitting and scoring."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "statistics"])

    return materialize(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>"), "statistics")


def fit_quality(statistics: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on ``labels`` (``doc_id``, ``quality``), of which about a third calibrates the scores.

    Null labels and labels without a document are left out. Without any labels
    every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("y")
    )
    rows = materialize(
        statistics.join(known, "doc_id").select(
            "statistics", "y", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")
        ),
        "labelled-statistics",
    )
    width = len(statistics.select("statistics").first()[0]) if statistics.limit(1).count() else 1
    moments = rows.select([F.col("statistics")[i].alias(f"s{i}") for i in range(width)]).agg(
        F.count("*"), *[f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(width)]
    ).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array(moments[1 : width + 1], float),
        np.maximum(np.array(moments[width + 1 :], float), 1e-6),
        rng.normal(size=(width, FEATURES)) / KERNEL_WIDTH,
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if not moments[0]:
        model.mean, model.scale = np.zeros(width), np.ones(width)
        return model
    model.weights = _ridge(model, rows.where("not calibrates"), moments[0])

    def raw_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.raw_score(np.stack(batch["statistics"])), -1, 2)
            yield pd.DataFrame({"bin": ((raw + 1) / 3 * BINS).astype("int64"), "raw": raw, "y": batch["y"]})

    binned = rows.where("calibrates").mapInPandas(raw_bins, "bin long, raw double, y double")
    bins = binned.groupBy("bin").agg(F.avg("raw"), F.sum("y"), F.count("*")).orderBy("bin").collect()  # at most BINS + 1
    if bins:
        model.raw, model.chance = isotonic(*np.array([b[1:] for b in bins], float).T)
    return model


def _ridge(model: QualityModel, rows: DataFrame, total: int) -> np.ndarray:
    """Ridge weights from normal equations summed by partition."""
    tasks = -(-total // ROWS_PER_SUM)
    groups = int(np.ceil(np.sqrt(tasks)))
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            z, y = model.features(np.stack(batch["statistics"])), batch["y"].to_numpy()
            left += z.T @ z
            right += z.T @ y
        packed = np.vstack([left, right]).tobytes()
        yield pd.DataFrame({"part": [int(right[-1]) % groups], "sums": [packed]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [np.sum([np.frombuffer(s) for s in parts["sums"]], axis=0).tobytes()]})

    partial = rows.repartition(tasks).mapInPandas(sums, "part long, sums binary")
    added = partial.groupBy("part").applyInPandas(add, "sums binary").collect()  # a row for each of few groups
    equations = np.sum([np.frombuffer(r[0]) for r in added], axis=0).reshape(size + 1, size)
    penalty = RIDGE * max(equations[size - 1, size - 1], 1) * np.eye(size)
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(equations[:size] + penalty, equations[size])


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``statistics``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(np.stack(batch["statistics"]))})

    return statistics.mapInPandas(run, "doc_id long, score double")


def training_labels(labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``labels`` without the rows of the held-out fold."""
    return labels.where(id_fold(F.col("doc_id"), folds) != held_out)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """``docs`` whose quality score is at least ``least``; all columns and repeated rows kept.

    Null and empty texts are scored like any other text. Without labels every
    document stays.
    """
    model = fit_quality(document_statistics(docs), training_labels(labels))
    if len(model.chance) == 1 and not model.weights.any():
        return docs

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column("text"))) >= least))

    return docs.mapInArrow(good, docs.schema)
