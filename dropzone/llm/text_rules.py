"""Quality rules for documents: plain counts and a learned verdict on word and character n-grams.

The counts (words, symbols, repeated lines and passages) reject texts that are
too short or repeat themselves. The others are judged by a logistic regression
over hashed n-grams: single words, pairs of words and runs of four characters.
A feature is the share of an n-gram among all of the text's n-grams of its
kind, so scoring a text is an average of learned weights, taken in Arrow
batches without a shuffle.

The regression learns from a bounded number of labelled documents. Each of a
few tasks fits a share of them and the weights are averaged, so the fit is one
job that survives lost executors. A separate third of the labelled documents
turns scores into chances with a one-dimensional logistic fit. The model's size
does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize
from dropzone.llm.words import hash_words, mix64, row_runs, string_bytes

# Fixed thresholds.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_CHANCE = 0.5
# Labelled documents that the verdict is learned from, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 9_000
# Documents that one task fits.
TASK_DOCUMENTS = 2_000
WINDOW_WORDS = 8
RUN_CHARACTERS = 4
# Buckets of word n-grams, and as many of character n-grams.
BUCKET_BITS = 14
# Characters of a text whose n-grams are hashed at once.
PIECE_CHARACTERS = 1 << 20
PENALTY = 0.01
STEPS = 120

_SPACE = " \t\n\v\f\r"
_SYMBOLS = [ord(c) for c in "#*$%&|<>"]
_FACTORS = mix64(np.arange(1, WINDOW_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values."""
    count = max(len(values) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for j in range(size):
        total += values[j : j + count] * _FACTORS[j]
    return mix64(total)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of eight which occurs again in the text, its first occurrence included."""
    _, window, count = np.unique(_hash_windows(words, WINDOW_WORDS), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[window] > 1)
    # a window adds the words behind the one before it
    return int(np.minimum(np.diff(starts, append=len(words) + WINDOW_WORDS), WINDOW_WORDS).sum()) if len(starts) else 0


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def rule_counts(column: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of every text, one row each; null counts as empty."""
    return np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(_run_counts, row_runs(column))])


def _run_counts(column: pa.Array) -> np.ndarray:
    data, rows = string_bytes(column)
    words, offsets = hash_words(column, lower=False)
    out = np.zeros((len(column), len(COUNTS)), np.int64)
    for i, text in enumerate(column):
        size = np.bincount(data[rows[i] : rows[i + 1]], minlength=256)
        own = words[offsets[i] : offsets[i + 1]]
        # bytes 128 to 191 go on with a character
        characters = size.sum() - size[128:192].sum() - size[[ord(c) for c in _SPACE]].sum()
        out[i] = len(own), characters, size[_SYMBOLS].sum(), repeated_lines(text.as_py() or ""), repeated_words(own)
    return out


def word_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and pairs of neighbouring words."""
    return (np.concatenate([words, _hash_windows(words, 2)]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def character_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of a text's runs of four characters, piece by piece."""
    for start in range(0, len(text) - RUN_CHARACTERS + 1, PIECE_CHARACTERS):
        piece = text[start : start + PIECE_CHARACTERS + RUN_CHARACTERS - 1]
        points = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        yield (_hash_windows(points, RUN_CHARACTERS) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, str]]:
    """Word hashes and text of every row."""
    for run in row_runs(column):
        words, offsets = hash_words(run, lower=False)
        for i, text in enumerate(run):
            yield words[offsets[i] : offsets[i + 1]], text.as_py() or ""


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(y, task, buckets, shares)`` of labelled texts."""
    for batch in batches:
        buckets, shares = [], []
        for words, text in _texts(batch.column("text")):
            found = [np.bincount(word_buckets(words), minlength=1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS, np.int64)]
            for piece in character_buckets(text):
                found[1] += np.bincount(piece, minlength=1 << BUCKET_BITS)
            whole = np.concatenate([part / max(part.sum(), 1) for part in found])
            buckets.append(np.flatnonzero(whole).astype(np.int32))
            shares.append(whole[buckets[-1]].astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("y"), batch.column("task"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            names=["y", "task", "buckets", "shares"],
        )


def logistic_weights(y: np.ndarray, columns: np.ndarray, values: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Weights of a logistic regression on sparse features (value at row and column), the constant last.

    Features are scaled to the same size first, and large weights are
    penalised. Takes a fixed number of steps of the Adam method over all rows.
    """
    scale = np.sqrt(np.bincount(columns, values.astype(float) ** 2, width) / len(y))
    values = values / scale[columns]
    weights, mean, square = np.zeros((3, width + 1))
    for step in range(1, STEPS + 1):
        scores = np.bincount(rows, weights[columns] * values, len(y)) + weights[-1]
        wrong = (1 / (1 + np.exp(-np.clip(scores, -500, 500))) - y) / len(y)
        slope = np.append(np.bincount(columns, wrong[rows] * values, width) + PENALTY * weights[:-1], wrong.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[:-1] /= np.where(scale > 0, scale, 1)
    return weights


def _fit_share(share: pd.DataFrame) -> pd.DataFrame:
    """Weights from one task's labelled texts, times their number."""
    lengths = share["buckets"].map(len)
    weights = logistic_weights(
        share["y"].to_numpy(),
        np.concatenate(share["buckets"].to_list()).astype(np.int64),
        np.concatenate(share["shares"].to_list()),
        np.repeat(np.arange(len(share)), lengths),
        2 << BUCKET_BITS,
    )
    return pd.DataFrame({"n": [len(share)], "weights": [(weights * len(share)).tobytes()]})


@dataclass
class TextVerdict:
    """Weights of all buckets, words first, and the fit that turns a score into a chance."""

    weights: np.ndarray
    slope: float
    shift: float

    def chances(self, column: pa.Array) -> np.ndarray:
        """Chance of label 1 for every text."""
        words, characters = np.split(self.weights, 2)
        scores = np.zeros(len(column))
        for i, (own, text) in enumerate(_texts(column)):
            found = words[word_buckets(own)]
            scores[i] = found.sum() / max(len(found), 1)
            total = sum(characters[piece].sum() for piece in character_buckets(text))
            scores[i] += total / max(len(text) - RUN_CHARACTERS + 1, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -700, 700)))


def learn_verdict(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> TextVerdict:
    """Learn from the texts of about ``documents`` rows of ``labels`` (``doc_id``, ``quality``).

    Null labels and labels without a document are left out; of several labels
    for one document the largest counts. If a label value is missing, every text
    gets the share of ones as its chance, 1 without any labels.
    """
    known = materialize(
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("y")),
        "known-labels",
    )
    total = known.count()
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < min(1.0, documents / max(total, 1)) * (1 << 20)
    tasks = -(-2 * min(documents, total) // (3 * TASK_DOCUMENTS)) or 1
    # every third document calibrates, the others are dealt to the tasks
    dealt = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(3 * tasks))
    sample = known.where(chosen).withColumn("task", F.when(dealt < tasks, -1).otherwise(dealt % tasks))
    # the sample is bounded, so it may be broadcast
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "y", "task")
    rows = materialize(
        labelled.mapInArrow(_features, "y double, task long, buckets array<int>, shares array<float>"), "text-features"
    )
    calibrates = F.col("task") < 0
    ones = rows.groupBy(calibrates).agg(F.avg("y"), F.count("*")).collect()  # two rows
    if len(ones) < 2 or any(share in (0, 1) for _, share, _ in ones):
        share = np.average([r[1] for r in ones], weights=[r[2] for r in ones]) if ones else 1.0
        share = float(np.clip(share, 1e-9, 1 - 1e-9))
        return TextVerdict(np.zeros(2 << BUCKET_BITS), 0.0, float(np.log(share / (1 - share))))
    fitted = rows.where(~calibrates).groupBy("task").applyInPandas(_fit_share, "n long, weights binary").collect()  # a row for each task
    weights = sum(np.frombuffer(r.weights) for r in fitted)[:-1] / sum(r.n for r in fitted)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("buckets"), batch.column("shares"))
            scores = [weights[b.values.to_numpy()] @ s.values.to_numpy() if len(b) else 0.0 for b, s in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(scores, pa.float64())], names=["y", "score"])

    # at most a third of the bounded sample, two numbers each
    y, scores = rows.where(calibrates).mapInArrow(scored, "y double, score double").toPandas().to_numpy().T
    middle = scores.mean()
    slope, shift = logistic_weights(y, np.zeros(len(y), int), scores - middle, np.arange(len(y)), 1)
    return TextVerdict(weights, float(slope), float(shift - slope * middle))


def base_failed(counts: dict[str, Column]) -> Column:
    """Whether a text breaks a plain rule: too few words, or too many in repeated passages."""
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])


def judge_documents(docs: DataFrame, verdict: TextVerdict) -> DataFrame:
    """Counts and verdict of every document: ``(doc_id, *COUNTS, base_failed, kept, chance)``.

    A text is kept if it breaks no plain rule and its chance of good quality is
    at least ``LEAST_CHANCE``. Null and empty texts have no words and fail.
    Repeated rows are judged one by one, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            counts = [pa.array(c) for c in rule_counts(texts).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(verdict.chances(texts))], names=["doc_id", *COUNTS, "chance"]
            )

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS), "chance double"])
    judged = docs.select("doc_id", "text").mapInArrow(run, schema)
    failed = base_failed({name: F.col(name) for name in COUNTS})
    return judged.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("chance") >= LEAST_CHANCE)).alias("kept"), "chance"
    )
