"""Jobs without a single SQL statement, checked by round trips, laws and held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from sparktextprep.constants import FIRST_TOKEN_ID, VOCAB_SIZE
from sparktextprep.plans import corpus_jobs as C
from sparktextprep.plans.corpus_jobs import _DUCK_TOKEN

from .conftest import data_dir, duck


def hashed_id(token: str) -> int:
    """The id the hashing vocabulary gives a token (xxhash64, seed 42, as a signed long)."""
    h = xxhash.xxh64_intdigest(token.encode("utf-8"), seed=42)
    if h >= 1 << 63:
        h -= 1 << 64
    return FIRST_TOKEN_ID + h % (VOCAB_SIZE - FIRST_TOKEN_ID)


def test_length_quantiles_within_rank_error(spark):
    con = duck("sf0.01")
    lengths = {}
    for corpus, n in con.execute(
            f"SELECT corpus, len(regexp_extract_all(strip_accents(lower(text)), '{_DUCK_TOKEN}')) + 2 "
            "FROM corpus_lines WHERE text IS NOT NULL").fetchall():
        lengths.setdefault(corpus, []).append(n)
    for r in C.length_quantiles_approx(spark, data_dir()).collect():
        values = sorted(lengths[r["corpus"]])
        n = len(values)
        # the value's rank range must meet q * n within the sketch's error n / 10000
        lo = sum(v < r["length"] for v in values)
        hi = sum(v <= r["length"] for v in values)
        assert lo - n / 10000 - 1 <= r["q"] * n <= hi + n / 10000 + 1


def test_wordpiece_pieces_rebuild_each_word(spark):
    rows = C.wordpiece_split(spark, data_dir()).collect()
    assert len({r["token"] for r in rows}) == len(rows)
    for r in rows:
        pieces = list(r["pieces"])
        if pieces == ["[UNK]"]:
            continue
        assert not pieces[0].startswith("##")
        assert all(p.startswith("##") for p in pieces[1:])
        assert pieces[0] + "".join(p[2:] for p in pieces[1:]) == r["token"]


def test_only_vectors_with_a_length_are_scaled(spark, tmp_path):
    from sparktextprep.plans.vector_jobs import l2_normalize

    rows = [(1, [3.0, 4.0]), (2, [float("nan"), 1.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/vectors.parquet")
    got = {r["vec_id"]: r["unit"] for r in l2_normalize(spark, str(tmp_path)).collect()}
    assert got == {1: [0.6, 0.8], 2: None, 3: None, 4: None, 5: None}
