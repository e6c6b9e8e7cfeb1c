import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropzone.llm import exact_dedup, language_id, license_scan, mixing, near_dedup, packing, quality, queries, sharding, vector_topk, warc
from dropzone.llm.tables import DOCUMENT_SCHEMA

WORDS = [f"w{i}" for i in range(400)]


def text(start, n=60):
    return " ".join(WORDS[start : start + n])


# Made-up documents: exact copies, a near copy, null, empty and short texts, null columns.
ROWS = [
    (1, text(0), "en", "a", 1),
    (2, text(0).upper(), "en", "a", 1),
    (3, text(0) + " more", None, None, None),
    (4, None, "en", "b", 0),
    (5, "", "en", "b", 0),
    (6, "two words", "en", "b", 9),
    (7, text(200, 150), "de", "c", 1),
    (8, "Two Words", "en", None, 9),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).withColumn("digest", F.lit("another column"))


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_groups(docs):
    found = by_id(near_dedup.near_groups(docs), "n_shingles", "component_id", "kept")
    assert found[1] == (56, 1, True) and found[2] == (56, 1, False) and found[3] == (57, 1, False)
    assert found[4] == (0, 4, True) and found[5] == (0, 5, True)
    assert found[6] == (1, 6, True) and found[8] == (1, 6, False) and found[7][1] == 7
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()} == {1, 4, 5, 6, 7}
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def test_near_groups_of_a_family_larger_than_a_block(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 2)
    assert by_id(near_dedup.near_groups(docs), "component_id")[3] == (1,)


def test_the_pipeline_drops_copies_that_are_similar_by_80_per_cent(spark):
    words = text(0, 100).split()
    words[30], words[60] = "other", "words"  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, text(0, 100)), (2, " ".join(words))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert [near_dedup.band_count(percent) for percent in (85, 80)] == [28, 44]
    with pytest.raises(ValueError):
        near_dedup.near_groups(docs, percent=59)


def test_exact_groups(spark, docs, scratch):
    docs.union(docs.where("doc_id = 7")).write.parquet(f"{scratch}/docs")
    found = by_id(exact_dedup.exact_groups(spark, f"{scratch}/docs"), "keep_id", "group_size", "kept", "digest")
    assert found[1][:3] == (2, 2, False) and found[2][:3] == (2, 2, True) and found[3][:3] == (3, 1, True)
    assert found[4][:3] == (5, 2, False) and found[6][0] == 8 and found[7][1] == 2
    assert found[2][3] == hashlib.sha256(text(0).encode()).hexdigest()
    kept = exact_dedup.drop_exact_copies(spark.read.parquet(f"{scratch}/docs"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 7, 8]
    assert kept.columns == docs.columns


def test_texts_that_share_a_digest_are_told_apart(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/docs")
    weak = exact_dedup.exact_groups(spark, f"{scratch}/docs", digest=lambda t: F.lit("same"))
    assert by_id(weak, "keep_id", "group_size") == by_id(
        exact_dedup.exact_groups(spark, f"{scratch}/docs"), "keep_id", "group_size"
    )


def test_the_stream_goes_on_with_files_that_arrive_later(spark, docs, scratch):
    for rows in ("doc_id <= 1", "doc_id > 1"):
        docs.where(rows).write.mode("append").parquet(f"{scratch}/docs")
        groups = exact_dedup.update_groups(spark, f"{scratch}/docs", f"{scratch}/groups", f"{scratch}/progress")
    assert groups.agg(F.sum("copies")).first()[0] == len(ROWS)
    assert groups.where("last.doc_id = 2").first().copies == 2


def test_packing_round_trip(docs):
    specification = packing.read_tokenizer(os.environ["TOKENIZER_DIR"])
    pieces = packing.pack_documents(docs, specification).toPandas()
    encoder = packing._encoder(specification)
    for doc_id, body, *_ in ROWS:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert b"".join(own.ids) == encoder.encode(body or "") + (1).to_bytes(4, "little")
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_shards_are_contiguous_and_even(spark):
    rows = [(i, "x" * (i * 7919 % 300), None, None, None) for i in range(500)] + [(None, None, None, None, None)]
    out = sharding.balanced_shards(spark.createDataFrame(rows, DOCUMENT_SCHEMA), 7).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 316
    ordered = out.sort_values(["shard", "slot"])
    assert ordered.doc_id.dropna().is_monotonic_increasing
    assert all(list(g.slot) == list(range(len(g))) for _, g in ordered.groupby("shard"))
    assert out.set_index("doc_id").text_crc32[3] == zlib.crc32(("x" * (3 * 7919 % 300)).encode())


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), None, [None, "a", "b", "B"][i % 4] if i % 40 else "tiny", None) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    report = mixing.mix_report(docs)
    found = report.join(docs.select("doc_id", "source"), "doc_id").toPandas().groupby("source", dropna=False)
    targets, taken = found.target.first(), found.taken.sum()
    assert abs(targets.sum() / found["size"].sum().sum() - 1.5) < 1e-9
    assert (abs(taken - targets) <= 0.02 * targets + 9).all()
    assert (targets <= 2 * found["size"].sum() + 1e-6).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken.sum()
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 6)) * 0.4
    values[50:60] = values[40]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    # made-up broken vectors
    rows += [(900, None), (920, []), (940, [float("nan")] * 6), (960, [None] + [0.1] * 5), (980, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(values * 64).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-scores[j], j) for j in range(300) if j != q)[:7]
        expected |= {(q, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "long page " * 50
    rows = [(i, f"http://example.com/{i} x\n", f"{page}{i % 20}") for i in range(60)]
    rows += [(100, None, None), (101, "u", "short"), (102, "u", "short"), (103, "u", "é\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    back = {r.page_id: r for r in warc.read_pages(warc.archive_pages(pages, f"{scratch}/archives")).collect()}
    assert len(back) == len(rows)
    for page_id, _, html in rows:
        body, got = (html or "").encode(), back[page_id]
        first = page_id % 20 if page_id < 60 else page_id
        assert got.payload_bytes == len(body) and got.payload_digest == hashlib.sha256(body).hexdigest()
        assert got.refers_to == (None if first == page_id else first)
        assert got.payload == (body if first == page_id else None)


def test_a_few_large_pages_give_a_dictionary():
    # made-up pages
    pages = ["".join(f"<li class='row'>{i * k % 9973} of page {k}</li>" for i in range(12_000)).encode() for k in range(1, 5)]
    assert min(map(len, pages)) > 400_000 and warc.build_dictionary(pages)


def test_licences_are_found_in_long_texts(spark):
    notice = license_scan.LICENSE_NOTICES[2][1]
    changed = notice.replace("sublicense", "lend")
    rows = [(1, text(0) * 400 + "\n" + changed + "."), (2, "released  UNDER the MIT license"), (3, text(9)), (4, None), (5, "")]
    rows += [(10 + i, f"{text(i)} Licensed under CC BY-NC 4.0. {text(i + 7)}") for i in range(50)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.license_templates(spark))
    got = {(r.doc_id, r.license) for r in found.collect()}
    assert got == {(1, "MIT"), (2, "MIT")} | {(10 + i, "CC-BY-NC-4.0") for i in range(50)}


def licenses_of(spark, texts, notices=None):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs, license_scan.license_templates(spark, notices)).collect()
    return [{r.license for r in found if r.doc_id == i} for i in range(len(texts))]


GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} License as\n"
    " * published by the Free Software Foundation; either version {} of the License{}.\n"
)
LATER = ", or\n * (at your option) any later version"


def test_related_licences_are_told_apart(spark):
    expected = {
        "It is licensed under the GNU General Public License, version 2": "GPL-2.0",
        GNU_HEADER.format("program", "General Public", "2", LATER): "GPL-2.0-or-later",
        GNU_HEADER.format("program", "General Public", "3", ""): "GPL-3.0",
        GNU_HEADER.format("library", "Lesser General Public", "3", LATER): "LGPL-3.0-or-later",
        GNU_HEADER.format("library", "Lesser General Public", "2.1", LATER): "LGPL-2.1-or-later",
        GNU_HEADER.format("program", "Affero General Public", "3", LATER): "AGPL-3.0-or-later",
    }
    assert licenses_of(spark, expected) == [{name} for name in expected.values()]
    both = "\n".join(list(expected)[:3])
    assert licenses_of(spark, [both]) == [{"GPL-2.0", "GPL-2.0-or-later", "GPL-3.0"}]


BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
BSD_NAMES = """* Neither the name of Example Ltd. nor the names of its contributors may be used to
  endorse or promote products derived from this software without specific prior written permission.
"""


def test_common_licences_are_found_in_their_usual_wordings(spark):
    # made-up notices
    expected = {
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "To the extent possible under law, Ann has waived all copyright and related or neighboring rights to this map.": {"CC0-1.0"},
        "The photos are available under a Creative Commons Attribution-ShareAlike 4.0 licence.": {"CC-BY-SA-4.0"},
        "Text under CC BY-SA 3.0, see below": {"CC-BY-SA-3.0"},
        "made available under the terms of the Eclipse Public License v. 2.0 which is here": {"EPL-2.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "This tool is distributed under the MIT licence.": {"MIT"},
        BSD_CONDITIONS: {"BSD-2-Clause"},
        BSD_CONDITIONS + BSD_NAMES: {"BSD-3-Clause"},
        "// SPDX-License-Identifier: MIT\nint x;": {"MIT"},
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": {"GPL-2.0", "BSD-3-Clause"},
        "# SPDX-License-Identifier: LGPL-2.1+": {"LGPL-2.1-or-later"},
        "The licence of a driver can be lost; the public has a right to know which version.": set(),
    }
    assert licenses_of(spark, expected) == list(expected.values())


def test_notices_of_one_shingle_are_found_inside_texts(spark):
    notices = [(f"L{i}", f"made up notice number n{i}") for i in range(20)]
    texts = [f"{text(i)} {notices[i % 20][1]} {text(i + 70)}" for i in range(300)]
    assert licenses_of(spark, texts, notices) == [{f"L{i % 20}"} for i in range(300)]


def test_a_long_licence_is_found_across_the_parts_of_a_text(spark):
    licence = " ".join(f"clause{i}" for i in range(2_000))
    texts = ["x " * (license_scan.PART_CHARS // 2 - before) + licence for before in (1, 4_000, 8_000)]
    assert licenses_of(spark, texts, [("Long", licence)]) == [{"Long"}] * 3


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    languages = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").toPandas()
    assert (languages.lang == languages.lang_pred).mean() > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_without_labels_every_document_stays(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good_documents(docs, labels).count() == len(ROWS)
    assert isinstance(quality.score_quality(quality.document_statistics(docs), quality.fit_quality(
        quality.document_statistics(docs), labels)).toPandas(), pd.DataFrame)


def test_languages_learned_from_empty_texts_and_from_many_languages(spark):
    rng = np.random.default_rng(6)
    # made-up languages, each with words of its own over the same letters
    vocabularies = [["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(150)] for _ in range(60)]
    rows = [(0, "", "none"), (1, " ", "none"), (2, None, "la00"), (3, "x", None)]
    rows += [(10 + i, " ".join(rng.choice(vocabularies[i % 60], 120)), f"la{i % 60:02d}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    model = language_id.fit_languages(docs.where("doc_id < 490"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows if i >= 490)
    assert found[0] == found[2] == ("und", 0.0)
    empty = language_id.fit_languages(docs.where("doc_id < 2"))
    assert len(language_id.identify_languages(docs, empty).collect()) == len(rows)
    assert language_id.identify_languages(docs.limit(0), language_id.fit_languages(docs.limit(0))).count() == 0


def test_licences_in_a_very_long_text(spark):
    notice = "Licensed under the MIT License"
    part = license_scan.PART_CHARS
    filler = "word " * (part // 5)
    texts = [filler * 3, filler[:-15] + notice + " " + filler * 2, filler * 250 + notice, ("é " * (part // 2))[:-20] + notice + " " + filler]
    assert licenses_of(spark, texts) == [set(), {"MIT"}, {"MIT"}, {"MIT"}]


def test_repeated_archive_tasks_leave_whole_archives(spark, scratch):
    pages = spark.createDataFrame([(i, None, f"page {i}") for i in range(40)], "page_id long, url string, html string")
    runs = [warc.archive_pages(order, f"{scratch}/same") for order in (pages, pages.orderBy(F.desc("page_id")))]
    for archives in runs:  # the second run writes beside the first, not over it
        assert sorted(r.page_id for r in warc.read_pages(archives).collect()) == list(range(40))
