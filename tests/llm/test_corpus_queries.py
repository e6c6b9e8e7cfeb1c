"""Corpus queries over whole tables, compared with plain Python versions of what they promise."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dropzone.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def read(spark, root, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").select(*columns).collect()]


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def linked_by_all_pairs(sets):
    """Smallest reachable id of every document, from the overlap of all pairs that share a shingle."""
    holders, label = defaultdict(list), {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for shingle in sets[i] for j in holders[shingle])
        for j, both in shared.items():
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                label[b] = a
        for shingle in sets[i]:
            holders[shingle].append(i)
    return {i: top(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark, root):
    sets = {doc_id: shingles(text) for doc_id, text in read(spark, root, "documents", "doc_id", "text")}
    groups = linked_by_all_pairs(sets)
    found = [tuple(r)[:4] for r in queries.near_duplicate_documents(spark, root).collect()]
    assert sorted(found) == sorted((i, len(sets[i]), groups[i], groups[i] == i) for i in sets)


def test_exact_duplicates_match_a_dictionary(spark, root):
    texts = {doc_id: (text or "").translate(LOWER) for doc_id, text in read(spark, root, "documents", "doc_id", "text")}
    members = defaultdict(list)
    for doc_id, text in texts.items():
        members[text].append(doc_id)
    expected = [
        (i, max(members[t]), len(members[t]), i == max(members[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()
    ]
    assert sorted(tuple(r) for r in queries.exact_duplicate_documents(spark, root).collect()) == sorted(expected)


def test_packed_pieces_hold_every_token_once(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    pieces = queries.packed_documents(spark, root).toPandas()
    texts = dict(read(spark, root, "documents", "doc_id", "text"))
    assert set(pieces.doc_id) == set(texts)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in own.itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    padded = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        total = own.length.sum()
        padded += 0 if total & (total - 1) == 0 else 2048 - total
        assert total <= 2048
    assert padded <= 0.02 * pieces.length.sum()


def test_archived_pages_match_their_html(spark, root):
    bodies = {page_id: (html or "").encode() for page_id, html in read(spark, root, "pages", "page_id", "html")}
    first = {}
    for page_id in sorted(bodies):
        first.setdefault(bodies[page_id], page_id)
    expected = []
    for page_id, body in bodies.items():
        again = len(body) >= 100 and first[body] != page_id
        kind, target = ("revisit", first[body]) if again else ("response", None)
        expected.append((page_id, len(body), hashlib.sha256(body).hexdigest(), kind, target))
    found = [tuple(r) for r in queries.archived_pages(spark, root).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_shards_hold_every_document_once(spark, root):
    texts = {doc_id: (text or "").encode() for doc_id, text in read(spark, root, "documents", "doc_id", "text")}
    placed = queries.document_shards(spark, root).toPandas()
    assert sorted(placed.doc_id) == sorted(texts) and set(placed.law) == {"bytes"} and placed.grown_shard.isna().all()
    for row in placed.itertuples():
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id]) + 16, zlib.crc32(texts[row.doc_id]))
    sizes = placed.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40)) and (abs(sizes - sizes.mean()) <= placed["size"].max()).all()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in placed.groupby("shard"))


def shared_out(sizes):
    """Target of each source: weights 3, 1, 2 in turn, at most twice a source's size, the rest shared again."""
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(sizes.values())
    while len(target) < len(sizes):
        level = left / sum(weight[s] for s in sizes if s not in target)
        full = [s for s in sizes if s not in target and level * weight[s] > 2 * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in sizes if s not in target}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    return target


def test_mixed_sources_reach_their_targets(spark, root):
    docs = {i: (source, len(WORD.findall(text or ""))) for i, source, text in read(spark, root, "documents", "doc_id", "source", "text")}
    sizes, taken = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    targets = shared_out(sizes)
    found = queries.mixed_sources(spark, root).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        source, size = docs[r.doc_id]
        assert (r["size"], r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        assert r.taken in (0, size, 2 * size)
        taken[source] += r.taken
    longest = max(size for _, size in docs.values())
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + longest for s in sizes)
    assert sorted(map(tuple, found)) == sorted(map(tuple, queries.mixed_sources(spark, root).collect()))


def test_every_document_gets_a_language_and_a_quality(spark, root):
    docs = {i: (text or "", lang) for i, text, lang in read(spark, root, "documents", "doc_id", "text", "lang")}
    learned = {lang for _, lang in docs.values()} - {None}
    languages = queries.document_languages(spark, root).collect()
    scored = queries.document_quality(spark, root).collect()
    assert sorted(r.doc_id for r in languages) == sorted(r.doc_id for r in scored) == sorted(docs)
    for r in languages:
        letters = any(map(str.isalpha, docs[r.doc_id][0]))
        assert r.lang_pred in learned if letters else r.lang_pred == "und"
        assert 0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    for r in scored:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)


QUERIES = [
    queries.near_duplicate_documents, queries.packed_documents, queries.document_languages, queries.nearest_embeddings,
    queries.archived_pages, queries.document_licenses, queries.document_shards, queries.document_quality, queries.mixed_sources,
    queries.exact_duplicate_documents, queries.whitened_embeddings, queries.document_rules,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, sf0001):
    """Folders with empty tables, and with tables of one row that holds nothing but an id."""
    folder = tmp_path_factory.mktemp("tables")
    for table in ("documents", "pages", "embeddings", "labels"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.limit(0).write.parquet(f"{folder}/empty/{table}.parquet")
        key, *others = rows.schema.fields
        nulls = [F.lit(None).cast(c.dataType).alias(c.name) for c in others]
        spark.range(20, 21).select(F.col("id").alias(key.name), *nulls).write.parquet(f"{folder}/nulls/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_and_rows_of_nulls(spark, tables, query):
    assert query(spark, f"{tables}/empty").collect() == []
    nothing = {queries.nearest_embeddings, queries.whitened_embeddings, queries.document_licenses}
    assert len(query(spark, f"{tables}/nulls").collect()) == (query not in nothing)
