"""Token ids of whole texts, with the word pieces a worker has met remembered.

Encoding a corpus text by text spends most of its time on words seen before.
For tokenizers that lower-case, split with a pattern and then encode each
piece by itself, the ids of a piece never depend on its neighbours, so a
worker keeps them and runs the tokenizer's model on new pieces only. Every
other tokenizer encodes each text whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import regex
from tokenizers import Tokenizer, pre_tokenizers

# Pieces remembered by one worker; the memory starts afresh beyond this many.
REMEMBERED_PIECES = 250_000
# Characters that the tokenizers' patterns count as white space.
WHITE_SPACE = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class TextEncoder:
    """Encodes texts to little-endian 32-bit token ids with the tokenizer of a JSON specification."""

    def __init__(self, specification: str):
        self.tokenizer = Tokenizer.from_str(specification)
        self.model = self.tokenizer.model
        self.markers = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pattern, self.ascii_pattern = _piece_patterns(json.loads(specification))
        self.bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as if encoded whole, without added special tokens."""
        if self.ascii_pattern is None or any(marker in text for marker in self.markers):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            pieces = self.pattern.findall(text.lower())
        else:
            pieces = self.ascii_pattern.findall(text.lower())
        new = set(pieces).difference(self.pieces)
        if new:
            if len(self.pieces) > REMEMBERED_PIECES:
                self.pieces.clear()
                new = set(pieces)
            for piece in new:
                spelled = piece if piece.isascii() and piece.isprintable() else self.bytes_as_text.pre_tokenize_str(piece)[0][0]
                self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return b"".join(map(self.pieces.__getitem__, pieces))


def _piece_patterns(specification: dict) -> tuple[regex.Pattern | None, re.Pattern | None]:
    """Patterns of a lower-casing tokenizer's pieces, for any text and for ASCII text; None when it works in another way."""
    normal = specification.get("normalizer") or {}
    steps = [(s["type"], s.get("content")) for s in normal.get("normalizers", [])]
    split = (specification.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != [("NFC", None), ("Replace", " "), ("Lowercase", None)]:
        return None, None
    if [s["type"] for s in split] != ["Split", "ByteLevel"] or split[1]["use_regex"] or split[1]["add_prefix_space"]:
        return None, None
    if split[0]["behavior"] != "Removed" or not split[0]["invert"]:
        return None, None
    pattern = split[0]["pattern"]["Regex"].replace(r"\s", WHITE_SPACE)
    plain = pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
    return regex.compile(pattern), None if "\\p" in plain else re.compile(plain)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
