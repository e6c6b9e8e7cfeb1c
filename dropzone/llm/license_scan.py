"""Licence notices in texts: MinHash over short overlapping windows, then exact shingle containment.

Texts and licence templates are cut into overlapping windows of two five-word
shingles. Each of ``BANDS`` random orders of all shingles picks one of a
window's two; these are its keys. A window retrieves the templates that have a
window with the same key. A copied shingle comes first in at least one of its
two windows with probability 2/3 for each order, so even a notice of one
shingle is retrieved with probability ``1 - 3 ** -BANDS``.

The key also tells where in the text the template would begin. There it is
compared exactly: the share of its shingles that occur must reach the least
containment, and so must the phrases that tell the licence from its relatives.
Where templates overlap, the one with the most shingles found counts alone.
Tags of the form ``SPDX-License-Identifier: MIT`` are read as they stand.

Everything runs in Spark's own expressions. The templates are a small fixed
table, so their keys travel with the plan, and only windows that share a key
are turned into rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.license_notices import LICENSE_NOTICES
from dropzone.llm.tables import materialize

BANDS = 12
SHINGLE_WORDS = 5
# Long texts are cut into parts of this many characters; each also sees the beginning of the next.
PART_CHARS = 60_000
# Characters that a word takes at most on average, with the blanks and comment signs around it.
WORD_CHARS = 20

_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """Words of a text: runs of letters and digits in lower case, with "licence" spelled "license"."""
    return F.filter(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def text_shingles(text: Column) -> Column:
    """Hashes of a text's five-word shingles in order.

    A text with fewer words has one shingle of all its words.
    """
    last = lambda w: F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))
    return _with(
        text_words(text),
        lambda w: F.transform(F.sequence(F.lit(1), last(w)), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))),
    )


def window_keys(shingles: Column, at: Column) -> Column:
    """Keys ``(shingle, at)`` of the window that starts at shingle ``at``, counted from 0; the last window has one shingle."""
    first, second = F.get(shingles, at), F.get(shingles, at + 1)
    own, following = F.struct(first.alias("key"), at.alias("place")), F.struct(second.alias("key"), (at + 1).alias("place"))
    picks = [
        F.when(F.xxhash64(second, F.lit(band)) < F.xxhash64(first, F.lit(band)), following).otherwise(own)
        for band in range(BANDS)
    ]
    return F.array_distinct(F.when(second.isNull(), F.array(own)).otherwise(F.array(*picks)))


def _telling_shingles(wording: str) -> list[list[int]]:
    """Groups of shingles, counted from 0, of each of which one must occur for the phrases in braces to occur."""
    count = lambda text: len(re.findall(r"[^\W_]+", text))
    last, groups = max(count(wording) - SHINGLE_WORDS, 0), []
    for phrase in re.finditer(r"\{[^}]*\}", wording):
        start = count(wording[: phrase.start()])
        end = start + count(phrase.group())
        if end - start > SHINGLE_WORDS:
            groups += [[i] for i in range(start, end - SHINGLE_WORDS + 1)]
        else:
            groups.append(list(range(max(end - SHINGLE_WORDS, 0), min(start, last) + 1)))
    return groups


def license_templates(spark: SparkSession, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Templates ``(template, license, shingles, telling)`` of licence notices given as name and wording.

    Phrases in braces must occur in a text; ``telling`` holds the place and the shingles of each.
    """
    rows = [(i, name, wording, _telling_shingles(wording)) for i, (name, wording) in enumerate(notices or LICENSE_NOTICES)]
    table = spark.createDataFrame(rows, "template int, license string, wording string, places array<array<int>>")
    table = table.select("template", "license", text_shingles(F.col("wording")).alias("shingles"), "places")
    shingles = lambda group: F.transform(group, lambda at: F.get(F.col("shingles"), at))
    telling = F.transform("places", lambda group: F.struct(F.get(group, F.lit(0)).alias("at"), shingles(group).alias("any")))
    return table.select("template", "license", "shingles", telling.alias("telling"))


def _best_at_each_place(found: Column) -> Column:
    """``found`` without the templates that overlap a better one; the first fields order them from worst to best."""
    apart = lambda a, b: (a["begin"] >= b["end"]) | (b["begin"] >= a["end"])
    return F.aggregate(
        F.sort_array(found, asc=False),
        F.slice(found, 1, 0),
        lambda kept, one: F.when(F.forall(kept, lambda k: apart(k, one)), F.array_append(kept, one)).otherwise(kept),
    )


def _tagged_licenses(docs: DataFrame) -> DataFrame:
    """Licences ``(doc_id, license, containment, template)`` named in SPDX tags; exceptions after WITH are left out."""
    tags = F.explode(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1))).alias("tag")
    named = F.regexp_replace("tag", r"[ \t]WITH[ \t]+\S+", "")
    names = docs.select("doc_id", tags).select("doc_id", F.explode(F.split(named, r"[ \t()]+(?:(?:AND|OR)[ \t(]+)?")).alias("name"))
    name = F.regexp_replace(F.regexp_replace(F.regexp_replace("name", r"^\(+|[.:)-]+$", ""), r"\+$", "-or-later"), "-only$", "")
    return names.select("doc_id", name.alias("license"), F.lit(1.0).alias("containment"), F.lit(-1).alias("template")).where(
        "license != ''"
    )


def scan_licenses(docs: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Licences found in the whole texts of ``docs``: ``(doc_id, license, containment, notices)``.

    One row per document and licence of which a template's shingles occur with
    at least the share ``least`` in one place, or which an SPDX tag names;
    ``containment`` is the largest such share and ``notices`` the number of
    templates found, where all tags count as one. At each place only the best
    template counts. Null and empty texts and texts without a notice give no
    row. Repeated rows count as one document; other columns are ignored.
    """
    templates = materialize(templates, "license-templates")
    windows = templates.select("template", "shingles", F.posexplode("shingles").alias("at", "shingle"))
    keyed = windows.select("template", F.explode(window_keys(F.col("shingles"), F.col("at"))).alias("k")).distinct()
    keyed = keyed.select("template", "k.key", F.col("k.place").alias("offset"))
    known = [row.shingle for row in windows.select("shingle").distinct().collect()]  # one for each word of the templates
    longest = templates.agg(F.max(F.size("shingles"))).first()[0] or 1
    reach = longest + longest // 4 + 2  # shingles from any place of a template to its ends, with words put in between

    # cut each text once; a part goes on into those behind it, as far as a notice that begins in it may reach
    beyond = (reach + SHINGLE_WORDS) * WORD_CHARS
    texts = docs.where("text != ''").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0)).alias("cut")
    )
    more = F.size("cut")
    part = lambda i: F.substring(F.array_join(F.slice("cut", i, F.lit(2 + beyond // PART_CHARS)), ""), 1, PART_CHARS + beyond)
    # notices that begin behind a part's own characters belong to the next part
    own = lambda i: F.when(i < more, F.size(text_words(F.element_at("cut", i))))
    parts = texts.select(
        "doc_id", "row", F.inline(F.transform(F.sequence(F.lit(1), more), lambda i: F.struct(i.alias("start"), own(i).alias("own"), part(i).alias("part"))))
    )
    # a generator's column is computed once, where a plain one would be repeated inside the filter
    hashed = parts.select("doc_id", "row", "start", "own", F.explode(F.array(text_shingles(F.col("part")))).alias("shingles"))
    # a key is one of its window's shingles, so only windows with a template's shingle can share one
    places = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda at: F.get(F.col("shingles"), at).isin(known))
    around = F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(F.greatest(at - 1, F.lit(0)), at))))
    windows = hashed.where(F.size(places) > 0).select("doc_id", "row", "start", "own", "shingles", F.explode(around).alias("at"))
    near_from = F.greatest(F.col("at") - reach, F.lit(0))
    retrieved = windows.select(
        "doc_id", "row", "start", "own", near_from.alias("near_from"),
        F.slice("shingles", near_from + 1, F.lit(2 * reach + 2)).alias("near"),
        F.explode(window_keys(F.col("shingles"), F.col("at"))).alias("k"),
    ).withColumn("key", F.col("k.key"))
    template = F.broadcast(keyed.join(templates.withColumnRenamed("shingles", "wanted"), "template"))  # a fixed table
    begin = F.col("k.place") - F.col("offset")
    in_own_part = ((F.col("start") == 1) | (begin >= 0)) & (F.col("own").isNull() | (begin < F.col("own")))
    size = F.size("wanted")
    spare = F.floor(size / 4).cast("int")
    first = F.greatest(begin - spare - F.col("near_from"), F.lit(0))
    text_there = F.slice("near", first + 1, F.greatest(begin + size + spare - F.col("near_from") - first, F.lit(0)))
    compared = retrieved.join(template, "key").where(in_own_part).select(
        "doc_id", "row", "start", "license", "template", "wanted", "telling", begin.alias("begin"),
        (begin - F.col("near_from") - first).alias("shift"), F.explode(F.array(text_there)).alias("there"),
    )
    matched = F.size(F.array_intersect("there", "wanted"))

    def told(phrase: Column) -> Column:
        """Whether a phrase occurs about where the template has it, and not only in a neighbouring notice."""
        start = phrase["at"] + F.col("shift") - spare
        length = F.size(phrase["any"]) + 2 * spare + F.least(start, F.lit(0))
        there = F.slice("there", F.greatest(start, F.lit(0)) + 1, F.greatest(length, F.lit(0)))
        return F.arrays_overlap(phrase["any"], there)

    found = (
        compared.where(F.forall("telling", told))
        .select(
            "doc_id", "row", "start", "license", "template", "begin", (F.col("begin") + size).alias("end"),
            matched.alias("matched"), (matched / F.size(F.array_distinct("wanted"))).alias("containment"),
        )
        .where(F.col("containment") >= least)
        .groupBy("doc_id", "row", "start", "license", "template", "begin", "end", "matched", "containment")
        .agg(F.count("*").alias("keys"))  # a repeated shingle can place a template wrongly, but few keys agree on that
    )
    one = F.struct("matched", "containment", "keys", "license", "template", "begin", "end")
    best = found.groupBy("doc_id", "row", "start").agg(F.collect_list(one).alias("found")).select(
        "doc_id", F.inline(_best_at_each_place(F.col("found")))
    )
    return (
        best.select("doc_id", "license", "containment", "template")
        .union(_tagged_licenses(docs))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.count_distinct("template").alias("notices"))
    )
