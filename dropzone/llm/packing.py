"""Hierarchical packing of tokenized documents into training sequences.

Sequences come in several lengths, the context tiers. A document is routed by
its length: whole longest windows are cut off first, the rest goes to the
shortest tier that holds it. Each tier then opens a window for its longest
piece and fills the gap with the longest pieces of its own and shorter tiers
that fit; when none fits, a piece is cut at the window's end. So windows are
full, and only the last few tokens of a Spark partition can need padding.

Sequences of one tier are dealt into step groups of equal token counts, so
that the attention work (the sum of squared piece lengths) of the groups is
about equal.

Each task packs its own partition in pools of bounded size: no shuffle, no
collected corpus. A partition that is computed again gives the same packing
as long as its rows come in the same order, which holds for scanned files.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dropzone.llm.tokens import TextEncoder

TIERS = (2048, 1024, 512, 256)
# Tokens packed together; bounds a task's memory whatever the partition holds.
POOL_TOKENS = 1 << 20
# Tokens of one training step.
STEP_TOKENS = 64 * 2048
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, window long, step_group long"
)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Specification of a tokenizer file, to be sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoder(specification: str) -> TextEncoder:
    return TextEncoder(specification)


def fill_windows(pieces: list[tuple[int, int, int]], tiers: tuple[int, ...] = TIERS, last: bool = True):
    """Pack pieces ``(length, document, start)`` into full windows; returns ``(windows, rest)``.

    A window is a pair of its size and its pieces in order. With ``last``
    everything is packed, and what does not fill the shortest tier becomes
    one sequence shorter than it; otherwise such pieces are returned as
    ``rest`` for the next pool.
    """
    top = tiers[0]
    windows, pool = [], []
    for length, doc, start in pieces:
        while length >= top:
            windows.append((top, [(top, doc, start)]))
            length, start = length - top, start + top
        if length:
            pool.append((length, doc, start))
    pool.sort()
    left = sum(p[0] for p in pool)
    while pool:
        # the tier of the longest piece, or a shorter one when too little is left
        size = min(t for t in tiers if t >= min(pool[-1][0], top))
        if left < size:
            size = max((t for t in tiers if t <= left), default=0)
            if not last or not size:
                break
        window, gap = [], size
        while gap:
            at = bisect_right(pool, (gap, float("inf"), 0))
            length, doc, start = pool.pop(at - 1 if at else 0)
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
                length = gap
            window.append((length, doc, start))
            gap -= length
        windows.append((size, window))
        left -= size
    if last and pool:
        windows.append((top, pool))
        pool = []
    return windows, pool


def step_groups(windows: list[tuple[int, list]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Step group of each window: one tier per group, equal tokens, attention work dealt back and forth."""
    group, base = [0] * len(windows), 0
    for size in sorted({w[0] for w in windows}, reverse=True):
        own = [i for i, w in enumerate(windows) if w[0] == size]
        own.sort(key=lambda i: -sum(p[0] ** 2 for p in windows[i][1]))
        groups = -(-len(own) * size // step_tokens)
        for rank, i in enumerate(own):
            turn, at = divmod(rank, groups)
            group[i] = base + (groups - 1 - at if turn % 2 else at)
        base += groups
    return group


def pack_documents(docs: DataFrame, specification: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Cut and pack every document of ``docs`` (``doc_id``, ``text``) into sequences.

    One row per piece: the document and the piece's ``start``, ``length`` and
    token ``ids`` (little-endian 32-bit), the document's ``doc_tokens``, and
    the piece's ``offset`` in sequence ``sequence_id`` of tier ``window``,
    with its ``step_group``. Each document ends with ``end_id``; null and
    empty texts are just that id. Repeated rows are packed as often as they
    occur, other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(specification)
        end = end_id.to_bytes(4, "little")
        base = TaskContext.get().partitionId() << 36
        sequences = steps = size = 0
        waiting: list[tuple[int, int, int]] = []
        texts: dict[int, tuple[int | None, bytes]] = {}

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps, waiting, texts, size
            windows, waiting = fill_windows(waiting, tiers, last)
            groups = step_groups(windows)
            rows = []
            for (window, pieces), group in zip(windows, groups):
                offset = 0
                for length, key, start in pieces:
                    doc_id, ids = texts[key]
                    part = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, start, length, part, len(ids) // 4, base + sequences, offset, window, base + steps + group)
                    rows.append(row)
                    offset += length
                sequences += 1
            steps += max(groups, default=-1) + 1
            texts = {key: texts[key] for _, key, _ in waiting}
            size = sum(length for length, _, _ in waiting)
            if rows:
                kinds = [pa.binary() if i == 3 else pa.int64() for i in range(9)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECE_SCHEMA.split(",")])

        key = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                texts[key] = (doc_id, ids)
                waiting.append((len(ids) // 4, key, 0))
                size += len(ids) // 4
                key += 1
                if size >= POOL_TOKENS:
                    yield from flush(last=False)
        yield from flush(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
