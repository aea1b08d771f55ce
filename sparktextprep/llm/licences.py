"""Licence scan: one Aho-Corasick pass for notice phrases and identifier tags, and an evaluator of licence expressions.

A tag such as ``SPDX-License-Identifier: MIT OR GPL-2.0-only WITH Classpath-exception-2.0``
is read by a shunting-yard parser. Its value is the list of choices a user
has, each a licence or several that hold together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notices by label, as words in lower case.
NOTICES = {
    "apache-2": "apache license version 2",
    "bsd": "redistribution and use in source and binary forms",
    "cc-by": "cc by 4 0",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "cc0": "cc0 1 0",
    "gpl-2": "gnu general public license version 2",
    "gpl-3": "gnu general public license version 3",
    "lgpl": "gnu lesser general public license",
    "mit": "under the mit license",
    "mpl-2": "mozilla public license version 2",
}
TAG = "spdx license identifier"

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_TAGGED = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]+)", re.IGNORECASE)
_PIECE = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def words_line(text: str) -> bytes:
    """The text's words, in lower case and UTF-8, each between two blanks."""
    return b" " + b" ".join(text.encode("utf-8", "replace").translate(_WORD_BYTES).split()) + b" "


@dataclass
class Terms:
    """Parts of an expression that ``sign`` joins, each written out once, and the ``names`` of all licences in them."""

    sign: str
    parts: dict[str, None]
    names: dict[str, None]

    def within(self, sign: str) -> dict[str, None]:
        """The parts as those of an expression joined by ``sign``."""
        if len(self.parts) == 1 or self.sign == sign:
            return self.parts
        whole = f" {self.sign} ".join(self.parts)
        return {whole if self.sign == "and" and sign == "or" else f"({whole})": None}


def evaluate(expression: str) -> Terms | None:
    """What a licence expression asks for: ``a or b and c`` leaves the choice of ``a`` and ``b and c``.

    ``with`` binds closest and joins a licence and its exception into one
    name; ``and`` binds closer than ``or``. A choice within an ``and`` stays in
    brackets, so the result is no longer than the expression. Reading stops
    where the expression does, as prose may follow it. Without any licence
    there is no result.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def apply() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            whole = " with ".join([*left.within(sign), *right.within(sign)])
            exception = " with ".join(right.within(sign))
            values.append(Terms(sign, {whole: None}, {f"{name} with {exception}": None for name in left.names}))
        else:
            values.append(Terms(sign, left.within(sign) | right.within(sign), left.names | right.names))

    after_value = False
    for piece in _PIECE.findall(expression):
        name = piece.lower()
        if after_value:
            if name in _BINDS:
                while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[name]:
                    apply()
                waiting.append(name)
                after_value = False
            elif name == ")" and "(" in waiting:
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            else:
                break
        elif name == "(":
            waiting.append(name)
        elif name == ")" or name in _BINDS:
            break
        else:
            values.append(Terms("", {name: None}, {name: None}))
            after_value = True
    while waiting:
        if waiting[-1] == "(" or len(values) < 2 or not after_value:
            waiting.pop()  # an unclosed bracket, or a sign without its right side
            after_value = True
        else:
            apply()
    return values[0] if values else None


def scan_licences(text: Column, phrases: dict[str, str]) -> Column:
    """What the whole text says about licences; a null text is read as an empty one.

    ``phrases`` gives the words of further notices by label. The struct holds
    ``n_words``; ``places``, the start word and the label of each place of
    ``phrases``, in order; ``labels``, sorted: those of ``phrases``, of
    ``NOTICES`` and the licences of tags; ``choices``, what each tag leaves to choose from; and
    ``score``, from 0: each place and each tag halves the doubt that remains.
    """

    @F.pandas_udf("n_words long, places array<struct<word: long, label: string>>, labels array<string>, "
                  "choices array<string>, score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        entries: dict[str, list[tuple[str, bool]]] = {}
        for given, table in ((True, phrases), (False, NOTICES)):
            for label, words in table.items():
                if (label, True) not in entries.setdefault(words, []):
                    entries[words].append((label, given))
        entries.setdefault(TAG, [])
        search = ahocorasick.Automaton()
        for words, found in entries.items():
            key = f" {words} ".encode().decode("latin-1")
            search.add_word(key, (len(key), words, found))
        search.make_automaton()
        for texts in batches:
            yield pd.DataFrame([_scan(t or "", search) for t in texts],
                               columns=["n_words", "places", "labels", "choices", "score"])

    return scan(text)


def _scan(text: str, search) -> tuple:
    line = words_line(text).decode("latin-1")
    hits = sorted((end - length + 1, words, found) for end, (length, words, found) in search.iter(line))
    places, labels, choices, word, read = [], set(), [], -1, 0
    for start, _, found in hits:
        word += line.count(" ", read, start + 1)
        read = start + 1
        labels.update(label for label, _ in found)
        places += [{"word": word, "label": label} for label, given in found if given]
    if any(words == TAG for _, words, _ in hits):
        for tag in _TAGGED.findall(text):
            if found := evaluate(tag):
                labels.update(found.names)
                choices += found.within("or")
    evidence = sum(words != TAG for _, words, _ in hits) + len(choices)
    n_words = line.count(" ") - 1 if line != "  " else 0
    return n_words, places, sorted(labels), choices, 1.0 - 0.5 ** min(evidence, 50)
