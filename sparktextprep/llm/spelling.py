"""Spelling variants: words one letter apart, each led back to the common form it most likely stands for.

Two words that differ by one letter still share one of any two bigrams that do
not overlap. Each word therefore looks others up by two such pivots only. They
are chosen among its rarest bigrams, so that few other words answer, and both
words must hold the bigram at a place that one changed letter allows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word's form occurs at least this many times as often as the word.
COMMON = 10

#: Bigrams are told apart by as many hashes, which bounds their table for any alphabet.
GRAM_IDS = 1 << 16
#: How a shared bigram can lie in two words one letter apart: difference of lengths, then of places.
_SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]


def words_of(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """All runs of at least ``min_length`` letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case; null for null."""
    found = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}+"), 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(found, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w))
                       .otherwise(F.translate(w, capitals, capitals.lower())))


def pivots(grams: list[tuple[int, int]], wanted: int = 2) -> tuple[tuple[int, int], ...]:
    """The ``wanted`` bigrams of the smallest total rank that do not overlap.

    ``grams`` are pairs of place and rank in order of place. The table holds
    the best choice of each size among the first grams.
    """
    places = [at for at, _ in grams]
    best = [(0, ())] * (len(grams) + 1)
    for _ in range(wanted):
        row: list = [(float("inf"), ())]
        for at, rank in grams:
            total, chosen = best[bisect_right(places, at - 2)]
            row.append(min(row[-1], (total + rank, (*chosen, (at, rank)))))
        best = row
    return best[-1][1]


def _signatures(word: Column, ranks: np.ndarray) -> Column:
    """A struct of a word's ``pivots``, its three rarest bigrams (``rare``, with equal ones) and the ``last`` of their ranks.

    ``letters`` has a bit for each letter of the word, whatever its place.
    """

    @F.pandas_udf("pivots array<struct<at:int,gram:int>>, rare array<struct<at:int,gram:int>>, last int, letters long")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for words in batches:
            rows = []
            for w in words:
                grams = [(i, int(ranks[zlib.crc32(w[i:i + 2].encode()) % GRAM_IDS])) for i in range(len(w) - 1)]
                last = sorted(rank for _, rank in grams)[2]
                rare = [g for g in grams if g[1] <= last]
                rows.append((pivots(rare), rare, last, sum(1 << x for x in {ord(c) % 63 for c in w})))
            yield pd.DataFrame(rows, columns=["pivots", "rare", "last", "letters"])

    return sign(word)


def near_words(words: DataFrame, word: str = "word") -> DataFrame:
    """All pairs ``a`` < ``b`` of different ``words`` that one inserted, deleted or replaced code point turns into each other.

    Words have at least four code points each; shorter ones are an error.
    """
    distinct = words.select(F.col(word).alias("word")).dropna().distinct()
    places = F.sequence(F.lit(1), F.length("word") - 1)
    gram = F.explode(F.transform(places, lambda i: F.pmod(F.crc32(F.substring("word", i, 2)), F.lit(GRAM_IDS)).cast("int")))
    counts = dict(distinct.select(gram.alias("gram")).groupBy("gram").count().collect())  # at most GRAM_IDS rows
    ranks = np.zeros(GRAM_IDS, np.int32)
    ranks[sorted(range(GRAM_IDS), key=lambda g: (counts.get(g, 0), g))] = np.arange(GRAM_IDS)
    checked = F.when(F.length("word") >= 4, F.col("word")).otherwise(F.raise_error(F.lit("a word of fewer than four letters")))
    signed = cut_lineage(distinct.withColumn("s", _signatures(checked, ranks)).select("word", "s.*"))

    # The word whose rarest bigrams reach less far asks: its pivots are then among the other's rare ones.
    shifts = F.array(*[F.struct(F.lit(length).alias("length"), F.lit(at).alias("at")) for length, at in _SHIFTS])
    asking = (signed.select("word", "last", "letters", F.explode("pivots").alias("p")).withColumn("s", F.explode(shifts))
              .select(F.col("word").alias("x"), F.col("last").alias("x_last"), F.col("letters").alias("x_letters"), "p.gram",
                      (F.col("p.at") + F.col("s.at")).alias("at"), (F.length("word") + F.col("s.length")).alias("length")))
    index = (signed.select("word", "last", "letters", F.explode("rare").alias("r"))
             .select(F.col("word").alias("y"), F.col("last").alias("y_last"), F.col("letters").alias("y_letters"), "r.gram", "r.at",
                     F.length("word").alias("length")))
    # One changed letter adds and takes away one letter at most, which is far cheaper to see than the distance.
    alike = F.bit_count(F.col("x_letters").bitwiseXOR(F.col("y_letters"))) <= 2
    one_apart = (F.col("x_last") <= F.col("y_last")) & alike & (F.levenshtein("x", "y", 1) == 1)
    same = [asking[c] == index[c] for c in ("gram", "at", "length")]
    return asking.join(index, [*same, one_apart]).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` from ``word`` and ``form``: where the forms lead in the end. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.filter("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(occurrences: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      common: int = COMMON) -> DataFrame:
    """One row per word of ``occurrences`` that is long and frequent enough, with the form it varies.

    ``n`` is how often the word occurs and ``n_near`` how many of the other
    words are one letter apart. ``form`` is the most frequent of them (the
    first in code-point order of equally frequent ones) if it occurs at least
    ``common`` times as often, else null, and ``form_n`` its count. ``root`` is
    where the forms lead from word to word, the word itself if it has none.

    A null word and an empty table give no rows; every repeated row counts.
    Other columns play no part, whatever their names.
    """
    counted = cut_lineage(occurrences.select(F.col(word).alias("word")).filter(F.length("word") >= min_length)
                          .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))
    pair = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
    near = near_words(counted).select(pair).select(F.col("p.a").alias("word"), F.col("p.b").alias("other"))
    found = (near.join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
             .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("top")))
    varied = F.coalesce(-F.col("top.rank") >= common * F.col("n"), F.lit(False))
    rows = cut_lineage(counted.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(varied, F.col("top.other")).alias("form"),
        F.when(varied, -F.col("top.rank")).alias("form_n")))
    roots = _roots(rows.filter("form is not null").select("word", "form"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
