"""Byte-pair encoding of single fragments, with the ids that the ``tokenizers`` library gives.

A text repeats most of its fragments, so each is encoded once and remembered.
Fragments of plain Latin text run through a bare merge loop; anything else
goes through the library itself.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

from sparktextprep.llm.worker import keep_only

#: Fragments that a task remembers before it starts anew.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64

#: The end of a word, as a byte that UTF-8 never uses.
_WORD_END = b"\xff"
_ODD = r"[^\t\n\r -~À-ÖØ-öø-ž]|İ"


def read_spec(path: str) -> str:
    """The tokenizer file at ``path``, a local path of the driver; tasks get its content, not the path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@contextmanager
def small_batches(spark, rows: int = 1_000) -> Iterator[None]:
    """Within it, jobs hand texts to Python ``rows`` at a time, so that ids of long texts stay small in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def byte_of_char() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Fragments(dict):
    """Fragment to its ids as little-endian unsigned 32-bit integers; subclasses say how a fragment splits into words."""

    def __init__(self, spec: str):
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        told = json.loads(spec)
        self.added = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.lower_added = [token.lower() for token in self.added]
        self.is_odd = re.compile("|".join([_ODD, *map(re.escape, self.added)])).search
        self.end = told["model"].get("end_of_word_suffix") or ""
        known = byte_of_char()
        self.ids = {self._raw(token, known): i for token, i in told["model"]["vocab"].items() if token not in self.added}
        merged = [told["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in told["model"]["merges"]]
        if merged != sorted(set(merged)) or any(c.isspace() for token in self.added for c in token):
            raise ValueError("the vocabulary's ids must follow its merges, and added tokens hold no blanks")
        ranks = self.ids | ({_WORD_END: len(self.ids) + len(self.added)} if self.end else {})
        core = tiktoken.Encoding("fragments", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.merge = core.encode_single_piece

    @classmethod
    def of_worker(cls, spec: str) -> Fragments:
        """The encoder that this Python worker already has, with what it remembers, or a new one."""
        return keep_only((cls.__name__, spec), lambda: cls(spec))

    def _raw(self, token: str, known: dict[str, int]) -> bytes:
        ends = self.end and token.endswith(self.end)
        return bytes(known[c] for c in (token[:-len(self.end)] if ends else token)) + (_WORD_END if ends else b"")

    def encode_new(self, fragment: str) -> list[int]:
        raise NotImplementedError

    def __missing__(self, fragment: str) -> bytes:
        found = array("I", self.encode_new(fragment)).tobytes()
        if len(fragment) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[fragment] = found
        return found


class WordFragments(Fragments):
    """For vocabularies with word ends, which drop white space and case: what stands between two blanks is a fragment."""

    _WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")

    def encode_new(self, fragment: str) -> list[int]:
        if fragment.isascii() and fragment.isalpha():
            return self.merge(fragment.lower().encode() + _WORD_END)
        if self.is_odd(fragment):
            return self.library.encode(fragment, add_special_tokens=False).ids
        return [i for word in self._WORDS.findall(fragment.lower()) for i in self.merge(word.encode() + _WORD_END)]

    #: A comma or full stop in a run of signs belongs to the run's token.
    _IN_RUN = re.compile(r"[,.](?:(?=[^\w\s]|_)|(?<=[^\w\s].)|(?<=_.))")

    def encode(self, text: str) -> bytes:
        """Case and the signs after words are taken off the whole text where that is safe, so that fragments repeat more."""
        lower = text.lower()
        if "Σ" not in text and not any(token in lower for token in self.lower_added):
            text = lower if self._IN_RUN.search(lower) else lower.replace(",", " ,").replace(".", " .")
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
