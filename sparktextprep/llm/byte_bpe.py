"""Byte-level BPE by forced boundaries, and its inverse.

A pair of bytes that stands inside no token of the vocabulary can never be
merged, so a text may be cut between them with certainty. The fragments are
encoded one by one, each only once, and their ids are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparktextprep.llm.fragments import Fragments


class ForcedFragments(Fragments):
    """Fragments between forced boundaries; a key stands for the fragment with the blank before it."""

    _WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
    _BLANK_RUN = re.compile(r"\s ")
    _BLANK_AFTER_TEXT = re.compile(r"(?<!\s) ")

    def __init__(self, spec: str):
        super().__init__(spec)
        self.joined = {pair for token in self.ids for pair in zip(token, token[1:])}
        self.cut_at_blanks = not any(re.search(r"\S ", token.decode("utf-8", "replace")) for token in self.ids)

    def encode_new(self, fragment: str) -> list[int]:
        return self._encode(" " + fragment)

    def _encode(self, fragment: str) -> list[int]:
        if self.is_odd(fragment):
            return self.library.encode(fragment, add_special_tokens=False).ids
        return [i for word in self._WORDS.findall(fragment) for part in self.cut(word.encode()) for i in self.merge(part)]

    def cut(self, word: bytes) -> list[bytes]:
        """``word`` cut at its forced boundaries."""
        ends = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *ends], [*ends, len(word)])] if ends else [word]

    def encode(self, text: str) -> bytes:
        if not self.cut_at_blanks:
            return np.array(self._encode(text), "<u4").tobytes()
        pieces = (self._BLANK_AFTER_TEXT.split(text) if self._BLANK_RUN.search(text) else text.split(" "))
        return np.array(self._encode(pieces[0]), "<u4").tobytes() + b"".join(map(self.__getitem__, pieces[1:]))


def encode_bytes(text: Column, spec: str) -> Column:
    """The ids of the whole text as little-endian unsigned 32-bit integers; none for a null or empty text.

    ``spec`` is the content of a byte-level ``tokenizers`` file. The ids equal
    the library's without special tokens around the text.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fragments = ForcedFragments.of_worker(spec)
        for texts in batches:
            yield pd.Series([fragments.encode(t) if t else b"" for t in texts], dtype=object)

    return encode(text)


def decode_bytes(ids: Column, spec: str) -> Column:
    """The text of ``encode_bytes`` ids, special tokens included; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fragments = ForcedFragments(spec)
        token = {i: raw for raw, i in fragments.ids.items()} | {i: t.encode() for t, i in fragments.added.items()}
        table = [token.get(i, b"") for i in range(max(token) + 1)]
        for found in batches:
            yield pd.Series([b"".join(map(table.__getitem__, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace")
                             for x in found], dtype=object)

    return decode(ids)
