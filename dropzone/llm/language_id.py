"""Language of a text by its words, backing off to character n-grams for unseen words.

A word known from the training texts adds its log frequency in each language.
An unseen word is scored by its known character n-grams of the longest length
that has any, from four characters down to one. Words are runs of letters in
lower case; n-grams see where a word begins and ends.

The model counts words of a bounded number of training texts per language,
chosen by a hash of their ids, and keeps those that are frequent enough in some
language. A language can have no more of these than the least frequency allows,
so the model grows with the number of languages and not with the corpus, and no
language takes room from another. Scoring is one pass over the texts without a
shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import id_fold, materialize
from dropzone.llm.words import mix64

# Training texts for each language, chosen by hash.
TEXTS_PER_LANGUAGE = 1_500
ORDERS = (4, 3, 2, 1)
# Share of a language's words, or n-grams of one length, from which on one is kept; it must also occur twice.
LEAST_SHARE = 1e-5
# Characters scored at once.
PIECE_CHARS = 1 << 20
UNKNOWN = "und"
# Words that count as full evidence for the score.
EVIDENCE_WORDS = 8
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash value of every character (0 unless a letter) and powers of the base and its inverse."""
    letter = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    values = np.where(letter, mix64(np.arange(1, len(letter) + 1, dtype=np.uint64)), 0).astype(np.uint64)
    powers = np.cumprod(np.full(PIECE_CHARS + 2, _BASE, np.uint64))
    inverse = np.cumprod(np.full(PIECE_CHARS + 2, pow(_BASE, -1, 1 << 64), np.uint64))
    return values, powers, inverse


def split_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Character values, word starts and ends, and word hashes of at most ``PIECE_CHARS`` characters.

    The values have a boundary on either side, so positions count from 1.
    """
    table, powers, inverse = _characters()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    values = np.zeros(len(points) + 2, np.uint64)
    values[1:-1] = table[points]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)])])
    return values, starts, ends, mix64((running[ends] - running[starts]) * inverse[starts])


def word_grams(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' n-grams of one length and the number of the word of each."""
    # from the boundary before a word to the one behind it; single characters without boundaries
    first = starts - (order > 1)
    count = np.maximum(ends + (order > 1) - first - order + 1, 0)
    word = np.repeat(np.arange(len(starts)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + first[word]
    hashes = np.full(len(at), order, np.uint64)
    for j in range(order):
        hashes = hashes * np.uint64(_BASE) + values[at + j]
    return mix64(hashes), word


@dataclass
class GramTable:
    """Log frequencies of the known words or n-grams of one length.

    ``keys`` are sorted; the entries of key ``i`` are ``first[i]`` to
    ``first[i + 1]``, one for each language that has it. ``base`` is what a
    language without an entry adds, ``gain`` what an entry adds to that.
    """

    keys: np.ndarray
    first: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    base: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash among the keys, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def add_up(self, at: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Weighted log frequencies of the keys at ``at``, summed for each language."""
        count = self.first[at + 1] - self.first[at]
        entry = np.repeat(self.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return weight.sum() * self.base + np.bincount(self.language[entry], self.gain[entry] * np.repeat(weight, count), len(self.base))


@dataclass
class LanguageModel:
    """Tables of words (order 0) and of n-grams by their length."""

    languages: list[str]
    tables: dict[int, GramTable]

    def evidence(self, text: str) -> tuple[np.ndarray, int]:
        """Summed log frequencies for each language and the number of scored words."""
        values, starts, ends, hashes = split_words(text)
        at, known = self.tables[0].look_up(hashes)
        total, scored = self.tables[0].add_up(at[known], np.ones(known.sum())), int(known.sum())
        starts, ends = starts[~known], ends[~known]
        for order in ORDERS:
            if not len(starts):
                break
            grams, word = word_grams(values, starts, ends, order)
            at, found = self.tables[order].look_up(grams)
            hits = np.bincount(word[found], minlength=len(starts))
            total += self.tables[order].add_up(at[found], 1 / hits[word[found]])
            scored += int((hits > 0).sum())
            starts, ends = starts[hits == 0], ends[hits == 0]
        return total, scored

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a whole text."""
        lower = (text or "").lower()
        if not self.languages or not any(map(str.isalpha, lower)):
            return UNKNOWN, 0.0
        total, scored, at = np.zeros(len(self.languages)), 0, 0
        while at < len(lower):
            end = at + PIECE_CHARS
            if end < len(lower):  # cut long texts between words
                end = max(lower.rfind(" ", at + 1, end), lower.rfind("\n", at + 1, end)) + 1 or end
            part, n = self.evidence(lower[at:end])
            total, scored, at = total + part, scored + n, end
        mean = total / max(scored, 1) * min(max(scored, 1), EVIDENCE_WORDS)
        chance = np.exp(mean - mean.max())
        best = int(mean.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def fit_languages(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Count words and n-grams of about ``texts`` documents of each non-null ``lang``."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = materialize(labelled.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) / F.lit(float(1 << 53))
    sample = labelled.select("doc_id", "lang", "text").join(sizes, "lang").where(chance * F.col("n") < texts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                found = {order: [np.empty(0, np.uint64)] for order in (0, *ORDERS)}
                for text in own:
                    for at in range(0, len(text), PIECE_CHARS):
                        values, starts, ends, hashes = split_words(text[at : at + PIECE_CHARS].lower()[:PIECE_CHARS])
                        found[0].append(hashes)
                        for order in ORDERS:
                            found[order].append(word_grams(values, starts, ends, order)[0])
                for order, hashes in found.items():
                    unique, n = np.unique(np.concatenate(hashes), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": order, "hash": unique.view(np.int64), "n": n})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram int, hash long, n long")
    seen = counts.groupBy("lang", "gram", "hash").agg(F.sum("n").alias("n"))
    seen = materialize(seen, "language-counts")
    totals = seen.groupBy("lang", "gram").agg(F.sum("n").alias("total"))  # a row for each language and length
    least = F.greatest(F.lit(2), F.col("total") * LEAST_SHARE)
    frequent = seen.join(F.broadcast(totals), ["lang", "gram"]).where(F.col("n") >= least)
    return _language_model(frequent.toPandas(), [r.lang for r in sizes.select("lang").orderBy("lang").collect()])


def _language_model(counts: pd.DataFrame, languages: list[str]) -> LanguageModel:
    numbers = {lang: i for i, lang in enumerate(languages)}
    tables = {}
    for order in (0, *ORDERS):
        own = counts[counts["gram"] == order]
        hashes, language = own["hash"].to_numpy(np.int64).view(np.uint64), own["lang"].map(numbers).to_numpy(np.int64)
        sort = np.argsort(hashes, kind="stable")
        hashes, language, n = hashes[sort], language[sort], own["n"].to_numpy(float)[sort]
        keys, first = np.unique(hashes, return_index=True)
        total = np.bincount(language, n, len(languages)) + 0.5 * max(len(keys), 1)
        tables[order] = GramTable(keys, np.append(first, len(hashes)), language, np.log((n + 0.5) / 0.5), np.log(0.5 / total))
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document.

    ``lang_pred`` is ``und`` with score 0 for texts that are null or have no
    letter. Repeated rows are answered one by one, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), languages, scores], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(folds: int = 5):
    """True for the documents that no language model learns from."""
    return id_fold(F.col("doc_id"), folds) == 0
