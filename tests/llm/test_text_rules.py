import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dropzone.llm import queries, text_rules


def counted(text):
    """The rule counts of one text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if seen[window] > 1 for j in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_of_odd_texts():
    words = " ".join(f"w{i % 11}" for i in range(40))
    texts = [None, "", " \t\n", "a", "A a\nA a\n a a\r\nA a\n\n", words, words + " é ü " + words.upper(), "x" * 3_000_000 + " <b>|# y",
             "\n".join(["same line of text"] * 9), " ".join(["z"] * 30), "one two three four five six seven eight " * 2 + "nine"]
    assert [tuple(row) for row in text_rules.rule_counts(pa.array(texts)).tolist()] == [counted(text) for text in texts]
    assert text_rules.rule_counts(pa.array([], pa.string())).shape == (0, 5)


def test_counts_of_all_documents(spark, sf001, odd):
    for root in (sf001, odd):
        docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
        texts = pa.array([r.text for r in docs], pa.string())
        assert text_rules.rule_counts(texts).tolist() == [list(counted(r.text)) for r in docs]


def test_held_out_verdicts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    judged = queries.document_rules(spark, sf001).join(labels, "doc_id").toPandas()
    judged = judged[[zlib.crc32(str(i).encode()) % 4 == 2 for i in judged.doc_id]]
    assert len(judged) > 50 and ((judged.chance >= text_rules.LEAST_CHANCE) == judged.quality).mean() > 0.93
    assert not judged.kept[judged.base_failed].any() and judged.kept[judged.quality == 0].mean() < 0.1


def test_few_or_no_labels(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "short"), (None, text)], "doc_id long, text string")
    docs = docs.withColumn("n_words", F.lit("another column"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = text_rules.judge_documents(docs, text_rules.learn_verdict(docs, labels))
    assert Counter((r.doc_id, r.n_words, r.kept) for r in judged.collect()) == {(1, 30, True): 2, (2, 0, False): 1, (3, 1, False): 1, (None, 30, True): 1}
    bad = spark.createDataFrame([(1, 0), (1, None), (None, 1), (3, 0), (77, 1)], "doc_id long, quality int")
    assert not text_rules.judge_documents(docs, text_rules.learn_verdict(docs, bad)).where("kept").count()
    assert text_rules.judge_documents(docs.limit(0), text_rules.learn_verdict(docs.limit(0), labels)).count() == 0


def test_features_are_shares_of_whole_texts():
    text = "abcde " * 300_000  # longer than one piece
    pieces = list(text_rules.character_buckets(text))
    assert len(pieces) == 2 and sum(map(len, pieces)) == len(text) - 3
    assert len(np.unique(np.concatenate(pieces))) == 6
