"""Token ids by byte-pair vocabularies in the file format of the ``tokenizers`` library.

The ids are those of that library without special tokens; the merging itself is done by
``tiktoken``, which takes a third of the time on long texts.  Two kinds of file are read:
byte-level ones, and word-level ones whose tokens mark the end of a word with ``</w>``.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken

BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")
_WORD_LEVEL_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NEEDS_SPLIT = regex.compile(r"[\p{N}'\x1c-\x1f]")
_PUNCTUATION = re.compile(r"(?:[^\w\s]|_)+")
_WORD_END = "</w>"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, to be sent along with the functions that encode."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes whole texts; a special token's string within a text is ordinary text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        special = {token["content"] for token in parsed["added_tokens"]}
        vocabulary = {t: i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self._word_level = any(token.endswith(_WORD_END) for token in vocabulary)
        alphabet = byte_alphabet()
        # White space never reaches a word-level vocabulary, so a blank can mark word ends.
        ranks = {}
        for token, rank in vocabulary.items():
            body = token.removesuffix(_WORD_END) if self._word_level else token
            ranks[bytes(map(alphabet.__getitem__, body)) + b" " * (body != token)] = rank
        self.largest_id = max(ranks.values())
        split = r"\S+ " if self._word_level else BYTE_LEVEL_SPLIT
        self._encoding = tiktoken.Encoding("texts", pat_str=split, mergeable_ranks=ranks,
                                           special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        if text and self._word_level:
            text = self._apart(text)
        return np.array(self._encoding.encode_ordinary(text) if text else [], "<u4")

    @staticmethod
    def _apart(text: str) -> str:
        """The lower-cased parts that a word-level tokenizer encodes, each before a blank."""
        text = unicodedata.normalize("NFC", text)
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        if _NEEDS_SPLIT.search(text):
            return " ".join(_WORD_LEVEL_SPLIT.findall(text)) + " "
        return " ".join(_PUNCTUATION.sub(r" \g<0> ", text).split()) + " "


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this process for a tokenizer definition."""
    return TextEncoder(definition)
