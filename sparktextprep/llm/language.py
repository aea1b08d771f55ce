"""Language identification by known words, with back-off to character n-grams.

A word seen in training scores by its log frequency in each language. An
unseen word falls back to its character n-grams: the longest length of which
any n-gram is known decides. The mean over all words of a text gives its
language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.llm.worker import keep_nothing

UNDETERMINED = "und"
LONGEST_GRAM = 5
#: Words that a text's evidence counts as at most, so that the score of a long text still tells how clear it is.
EVIDENCE_WORDS = 20
#: Scores of unseen words that a task remembers, and the bytes of the longest word it remembers.
REMEMBERED_WORDS = 300_000
REMEMBERED_BYTES = 48

_SEPARATORS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words in UTF-8: runs of characters other than ASCII signs and digits."""
    return text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


@dataclass
class LanguageModel:
    """Log frequencies per language of words and n-grams, as rows of ``scores``."""

    languages: list[str]
    words: dict[bytes, int]
    grams: list[dict[str, int]]
    scores: np.ndarray

    def unseen(self, word: bytes) -> np.ndarray:
        """The mean score of the word's longest known n-grams; zeros if not even a letter is known."""
        marked = f"<{word.decode('utf-8', 'replace')}>"
        for n in range(LONGEST_GRAM, 0, -1):
            known = self.grams[n - 1]
            found = [known[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in known]
            if found:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 200,
                       min_count: int = 2, smoothing: float = 0.5) -> LanguageModel:
    """Learn from about ``max_texts`` texts of each language, drawn by a hash of the text.

    That bound keeps the model small on any corpus. Rows without a text or a
    language are left out. Words rarer than ``min_count`` only count in the
    n-grams.
    """
    labelled = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    sizes = dict(labelled.groupBy(lang).count().collect())
    draw = F.pmod(F.xxhash64(text), F.lit(1_000_000))
    shares = [(F.col(lang) == k) & (draw < math.ceil(1_000_000 * max_texts / n)) for k, n in sorted(sizes.items())]
    chosen = labelled.filter(F.coalesce(*[F.when(s, True) for s in shares], F.lit(False))) if shares else labelled
    letters = F.explode(F.split(F.lower(text), r"[\x00-@\[-`{-\x7f]+"))
    words = chosen.distinct().select(lang, letters.alias("word")).filter("word <> ''").groupBy(lang, "word").count()
    languages = sorted(sizes)
    counts = [{k: Counter() for k in languages} for _ in range(LONGEST_GRAM + 1)]  # of words, then of n-grams by length
    for language, word, n in words.collect():
        counts[0][language][word] += n
        marked = f"<{word}>"
        for size in range(1, LONGEST_GRAM + 1):
            of_size = counts[size][language]
            for i in range(len(marked) - size + 1):
                of_size[marked[i:i + size]] += n
    tables: list[dict[str, int]] = []
    scores: list[np.ndarray] = []
    for by_language in counts:
        kept = [k for k, n in sum(by_language.values(), Counter()).items() if n >= min_count]
        table = np.array([[by_language[k][x] for k in languages] for x in kept], float).reshape(len(kept), len(languages))
        tables.append({k: i + sum(map(len, scores)) for i, k in enumerate(kept)})
        scores.append(np.log((table + smoothing) / (table.sum(axis=0) + smoothing * (len(table) + 1))))
    return LanguageModel(languages, {k.encode(): i for k, i in tables[0].items()}, tables[1:], np.concatenate(scores))


class _Scorer(dict):
    """Word to row of ``rows``; unseen words are scored when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.first = model, len(model.scores)
        self.rows = np.concatenate([model.scores, np.zeros((REMEMBERED_WORDS, len(model.languages)))])
        self.next = self.first

    def __missing__(self, word: bytes) -> int:
        row = self.next
        self.rows[row] = self.model.unseen(word)
        self.next += 1
        if len(word) <= REMEMBERED_BYTES:
            self[word] = row
        return row

    def total(self, words: list[bytes]) -> np.ndarray:
        """Sum of the words' scores."""
        sums = np.zeros(len(self.model.languages))
        for start in range(0, len(words), REMEMBERED_WORDS // 2):
            part = words[start:start + REMEMBERED_WORDS // 2]
            if self.next + len(part) > len(self.rows):
                self.clear()
                self.update(self.model.words)
                self.next = self.first
            sums += self.rows[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return sums


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, one of the learned languages, and ``score``, its probability from 0 to 1.

    A null text, and one without any letter, is ``und`` with score 0, as is
    every text if nothing was learned. Equal languages go to the first by name.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keep_nothing()
        scorer = _Scorer(model)
        for texts in batches:
            found = []
            for t in texts:
                words = words_of(t) if t and model.languages and any(map(str.isalpha, t)) else []
                if not words:
                    found.append((UNDETERMINED, 0.0))
                    continue
                mean = scorer.total(words) / len(words)
                chances = np.exp((mean - mean.max()) * min(len(words), EVIDENCE_WORDS))
                best = int(chances.argmax())
                found.append((model.languages[best], float(chances[best] / chances.sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)
