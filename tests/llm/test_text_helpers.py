import os
import re

import numpy as np
import pyarrow as pa

from dropzone.llm import words
from dropzone.llm.language_id import UNKNOWN, LanguageModel
from dropzone.llm.near_dedup import linked_groups
from dropzone.llm.packing import fill_windows, read_tokenizer, step_groups
from dropzone.llm.quality import isotonic, text_statistics
from dropzone.llm.tokens import TextEncoder, _packed

# Made-up texts with odd characters, blanks and repeats.
TEXTS = [None, "", " \t ", "one", "A b\tc  D e f a B c D e", "é É Ünï x a a a a a a a", "x\x1cy z\x85q İs ΑΣ 12ab½", "don't WE'LL go", "日本語 テキスト"]


def plain_sets(texts):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        yield {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_shingle_sets_match_plain_python_whatever_the_piece_size(monkeypatch):
    texts = TEXTS + ["word " * 300 + "End"] * 2 + ["Word " * 300 + "end"]
    texts += ["x" * 64, "a " + "Long" * 100 + " b c d e f", "", "y" * 128 + " z", "y" * 129]
    same = len(TEXTS) + 1
    column = pa.array(["cut off", *texts]).slice(1)
    whole = list(words.shingle_sets(column))
    assert [len(s) for s in whole] == [len(s) for s in plain_sets(texts)]
    assert (whole[same] == whole[same + 1]).all()
    monkeypatch.setattr(words, "PIECE_BYTES", 64)
    words._tables.cache_clear()
    pieces = list(words.shingle_sets(column))
    words._tables.cache_clear()
    assert all((a == b).all() for a, b in zip(whole, pieces))


def test_linked_groups_match_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 120).astype(np.uint64)
    sets = []
    for _ in range(80):  # copies of one set with more and more changes, and unrelated sets
        changed = base.copy()
        at = rng.choice(120, rng.integers(0, 25), replace=False)
        changed[at] = rng.integers(0, 1 << 60, len(at))
        sets.append(np.unique(changed))
    sets += [np.unique(rng.integers(0, 1 << 60, 9).astype(np.uint64)) for _ in range(5)]
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            same = len(np.intersect1d(a, b))
            if 100 * same >= 85 * (len(a) + len(b) - same):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if e == old else e for e in expected]
    assert linked_groups(sets, 85).tolist() == expected


def test_encoder_gives_the_tokenizers_own_ids():
    specification = read_tokenizer(os.environ["TOKENIZER_DIR"])
    encoder = TextEncoder(specification)
    for text in [t or "" for t in TEXTS] + ["<|endoftext|> is a marker"]:
        assert encoder.encode(text) == _packed(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_windows_are_full_and_hold_every_token_once():
    pieces = [(1 + (i * i * 37) % 5000, i, 0) for i in range(300)]
    windows, rest = fill_windows(pieces)
    assert not rest
    assert sum(sum(p[0] for p in w) != size for size, w in windows) <= 1
    spans = sorted((doc, start, length) for _, w in windows for length, doc, start in w)
    total = {i: 0 for i in range(300)}
    for doc, start, length in spans:
        assert start == total[doc] and length > 0
        total[doc] += length
    assert total == {i: n for n, i, _ in pieces}
    assert len(step_groups(windows)) == len(windows)


def test_isotonic_chances_rise_and_keep_the_total():
    raw, ones, rows = np.arange(6.0), np.array([1, 0, 2, 1, 3, 4]), np.full(6, 4)
    _, chance = isotonic(raw, ones, rows)
    assert (np.diff(chance) > 0).all() and chance[0] == 0.125 and chance[-1] == 1.0


def test_statistics_of_odd_texts_are_finite():
    assert np.isfinite(text_statistics(pa.array(TEXTS, pa.string()))).all()
    assert len(text_statistics(pa.array([], pa.string()))) == 0


def test_texts_without_letters_have_no_language():
    model = LanguageModel(["en"], {})
    assert [model.predict(t) for t in (None, "", "12 %")] == [(UNKNOWN, 0.0)] * 3
