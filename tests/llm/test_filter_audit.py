"""The filter audit against plain loops over all orders. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from sparktextprep.llm import filter_audit

ROWS = "part string, key long, value string, failed string, bad boolean, mask string, n string"


def plain_audit(rows, letters):
    parts, found = defaultdict(list), {}
    for part, _, _, failed, bad, *_ in rows:
        parts[part].append((failed or "", bad))
    for part, members in parts.items():
        removed_by = defaultdict(int)
        for order in permutations(letters):
            left = members
            for step, letter in enumerate(order, 1):
                removed = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                removed_by[letter] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in m[0] for m in members) - len(removed),
                    sum(m[0] == letter for m in members), sum(bool(m[1]) for m in removed)]
        for order in permutations(letters):
            for step, letter in enumerate(order, 1):
                found[part, "".join(order), step].append(removed_by[letter])
    return found


def test_every_order_and_step(spark):
    """Two thirds of the rows are of one part; parts and failures can be null, and rows repeat."""
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "a", "a", "a", "b", None]), i, "", rnd.choice([None, "", "A", "AB", "BC", "ABC", "C"]),
             rnd.choice([None, True, False]), "clash", "clash") for i in range(300)]
    rows += rows[:40] + [("only", 1, "", "", True, None, None)]
    fails = {x: F.contains("failed", F.lit(x)) for x in "ABC"}
    got = filter_audit.audit_filters(spark.createDataFrame(rows, ROWS), "part", fails, {"lost": F.col("bad")})
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == plain_audit(rows, "ABC")


def test_no_rows_give_no_parts(spark):
    rows = spark.createDataFrame([], ROWS)
    assert filter_audit.audit_filters(rows, "part", {"A": F.lit(True)}, {}).count() == 0


def test_only_the_smallest_key_is_first(spark):
    rows = [(None, k, v, None, None, None, None) for k, v in [(3, "x"), (1, "x"), (1, "y"), (2, "y"), (None, "x"), (None, "z"), (5, None), (4, None)]]
    got = filter_audit.repeats_of_smaller_keys(spark.createDataFrame(rows, ROWS), "key", "value").collect()
    assert {r["key"]: sorted(r["firsts"]) for r in got} == {1: ["x", "y"], 4: []}
