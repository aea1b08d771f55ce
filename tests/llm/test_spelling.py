"""Spelling variants against plain loops over all pairs of words. All words are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sparktextprep.llm import spelling


def one_apart(a: str, b: str) -> bool:
    cuts = {a[:i] + a[i + 1:] for i in range(len(a))}
    if len(a) == len(b):
        return a != b and any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a)))
    return b in cuts or a in {b[:i] + b[i + 1:] for i in range(len(b))}


def test_words_are_runs_of_letters(spark):
    text = "Überraschung ÀPROPOS-Straßen_seventh7eighth short\nLONGWORD日本 naïveté"
    got = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(spelling.words_of(F.col("text"))).collect()
    assert [r[0] for r in got] == [["Überraschung", "Àpropos", "straßen", "seventh", "longword", "naïveté"], None, []]


def test_pivots_are_the_cheapest_disjoint_grams():
    rnd = random.Random(5)
    for _ in range(300):
        grams = [(at, rnd.randint(0, 20)) for at in sorted(rnd.sample(range(9), rnd.randint(3, 6)))]
        apart = [(a, b) for a, b in combinations(grams, 2) if b[0] - a[0] >= 2]
        assert sum(r for _, r in spelling.pivots(grams)) == min(a[1] + b[1] for a, b in apart)


@pytest.mark.parametrize("letters,length", [("ab", 7), ("abcé", 5), ("a", 9)])
def test_all_near_words_are_found(spark, letters, length):
    """Few letters make most bigrams equal, so that words hold the same one several times."""
    rnd = random.Random(length)
    words = sorted({"".join(rnd.choice(letters) for _ in range(length + rnd.randint(-1, 1))) for _ in range(250)})
    got = spelling.near_words(spark.createDataFrame([(w,) for w in [*words, *words[:5], None]], "word string")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a, b in combinations(words, 2) if one_apart(a, b))


def test_forms_lead_to_a_root(spark):
    counts = {"lantern": 200, "lanterm": 20, "lanterms": 2, "lanterna": 20, "windmill": 3, "windmil": 2, "once": 50, "rarewords": 1}
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, form string, n int"))
    assert {r["word"]: tuple(r)[1:] for r in got.collect()} == {
        "lantern": (None, "lantern", 200, 2, None), "lanterm": ("lantern", "lantern", 20, 2, 200),
        "lanterms": ("lanterm", "lantern", 2, 1, 20), "lanterna": ("lantern", "lantern", 20, 1, 200),
        "windmill": (None, "windmill", 3, 1, None), "windmil": (None, "windmil", 2, 1, None)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
