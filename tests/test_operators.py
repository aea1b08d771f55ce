"""Operators on small rows built here, checked against brute-force Python.

Cell and block sizes are set far below their defaults so the paths that
spread one large group over many tasks run on a handful of rows.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import argmax, sigmoid, softmax
from sparktextprep.functions.text import basic_tokens, mask_personal_data
from sparktextprep.operators import metrics as M
from sparktextprep.operators.clusters import _in_blocks, kmeans_groups
from sparktextprep.operators.ordering import ordinals, running_totals
from sparktextprep.operators.sequences import cut_blocks, mlm_mask, number_lines, repad
from sparktextprep.operators.splits import hold_out
from sparktextprep.operators.tokens import wordpiece
from sparktextprep.operators.vectors import BLOCK_VALUES, _blocks, _fit_lists, topk_exact


def scored_rows(seed: int = 7):
    """A hot group (most rows), a small one, and one with positives only; many tied scores."""
    rnd = random.Random(seed)
    rows = []
    for i in range(900):
        rows.append(("hot", round(rnd.gauss(0, 1), 1), int(rnd.random() < 0.4)))
    for i in range(40):
        rows.append(("small", float(rnd.randint(-3, 3)) * 1000.0, int(rnd.random() < 0.5)))
    rows += [("one_class", 0.5, 1), ("one_class", 0.7, 1)]
    return rows


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    credit = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def brute_curve(pairs):
    P = sum(y for _, y in pairs)
    N = len(pairs) - P
    out = []
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y == 0)
        pos_here = sum(1 for s, y in pairs if s == t and y == 1)
        out.append((t, tp, fp, pos_here))
    return P, N, out


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(scored_rows(), "g string, score double, label int")


def by_group(rows):
    groups = {}
    for g, s, y in rows:
        groups.setdefault(g, []).append((s, y))
    return groups


@pytest.mark.parametrize("cell", [1, 40])
def test_roc_auc_matches_pair_count(scores, cell):
    got = {r["g"]: r["auc"] for r in M.roc_auc(scores, ["g"], cells=cell).collect()}
    for g, pairs in by_group(scored_rows()).items():
        want = brute_auc(pairs)
        assert got[g] == pytest.approx(0.0 if want is None else want, abs=1e-12)


@pytest.mark.parametrize("cell", [1, 40])
def test_ks_and_average_precision(scores, cell):
    ks = {r["g"]: r["ks"] for r in M.ks_statistic(scores, ["g"], cells=cell).collect()}
    ap = {r["g"]: r["ap"] for r in M.average_precision(scores, ["g"], cells=cell).collect()}
    for g, pairs in by_group(scored_rows()).items():
        P, N, curve = brute_curve(pairs)
        if P and N:
            assert ks[g] == pytest.approx(max(0.0, max(tp / P - fp / N for _, tp, fp, _ in curve)), abs=1e-12)
        else:
            assert g not in ks
        if P:
            assert ap[g] == pytest.approx(sum(ph / P * tp / (tp + fp) for _, tp, fp, ph in curve), abs=1e-12)


def test_binned_auc_is_close_and_falls_back_to_exact(scores):
    exact = {r["g"]: r["auc"] for r in M.roc_auc(scores, ["g"]).collect()}
    coarse = {r["g"]: r["auc"] for r in M.roc_auc_binned(scores, ["g"], bins=4, max_error=0.001).collect()}
    fine = {r["g"]: r["auc"] for r in M.roc_auc_binned(scores, ["g"], max_error=1.0).collect()}
    for g in exact:
        # with four bins the error bound is large, so every group is recomputed exactly
        assert coarse[g] == pytest.approx(exact[g], abs=1e-12)
        assert fine[g] == pytest.approx(exact[g], abs=1e-3)


def test_running_totals_over_many_cells(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.8 else "cold", rnd.randint(0, 30), i, rnd.randint(1, 5)) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, k int, id int, v int")
    got = running_totals(df, ["g"], ["k", "id"], {"v": F.col("v")}, cells=9).collect()
    want = {}
    for g in ("hot", "cold"):
        acc = 0
        for _, k, i, v in sorted(r for r in rows if r[0] == g):
            acc += v
            want[(g, i)] = acc
    assert {(r["g"], r["id"]): r["cum_v"] for r in got} == want
    ords = {(r["g"], r["id"]): r["o"] for r in ordinals(df, ["g"], ["k", "id"], "o", cells=9).collect()}
    for g in ("hot", "cold"):
        for n, (_, k, i, v) in enumerate(sorted(r for r in rows if r[0] == g)):
            assert ords[(g, i)] == n


def brute_topk(queries, docs, k):
    out = {}
    for g, qid, q in queries:
        qv = np.asarray(q, dtype=np.float64) / np.linalg.norm(q)
        cands = []
        for dg, did, d in docs:
            if dg == g:
                dv = np.asarray(d, dtype=np.float64) / np.linalg.norm(d)
                cands.append((-100.0 * float(qv @ dv), did))
        out[qid] = sorted(cands)[:k]
    return out


def test_blocked_topk_matches_brute_force(spark):
    rnd = np.random.default_rng(5)
    docs = [("a" if i % 4 else "b", i, rnd.normal(size=6).tolist()) for i in range(60)]
    queries = [("a" if i % 3 else "b", 1000 + i, rnd.normal(size=6).tolist()) for i in range(15)]
    schema = "collection string, id long, v array<double>"
    unit = lambda df: df.select("collection", "id", (F.transform("v", lambda x: x / F.sqrt(
        F.aggregate("v", F.lit(0.0), lambda a, y: a + y * y)))).alias("unit"))
    q = unit(spark.createDataFrame(queries, schema))
    d = unit(spark.createDataFrame(docs, schema))
    got = {}
    for r in topk_exact(q, d, 5, block_rows=4).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["did"], r["score"]))
    want = brute_topk(queries, docs, 5)
    assert set(got) == set(want)
    for qid, ranked in got.items():
        ranked.sort()
        assert [rk for rk, _, _ in ranked] == list(range(1, len(want[qid]) + 1))
        assert [s for _, _, s in ranked] == pytest.approx([-s for s, _ in want[qid]], abs=1e-9)


def test_topk_ties_go_to_smaller_id(spark):
    schema = "collection string, id long, unit array<double>"
    docs = spark.createDataFrame([("c", 9, [1.0, 0.0]), ("c", 3, [1.0, 0.0]), ("c", 5, [0.0, 1.0])], schema)
    q = spark.createDataFrame([("c", 1, [1.0, 0.0])], schema)
    got = [(r["rank"], r["did"]) for r in topk_exact(q, docs, 2, block_rows=1).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 9)]


def test_block_cutting_matches_concatenation(spark):
    rnd = random.Random(11)
    words = ["alpha", "beta", "gamma", "delta", "rare"]
    lines = []
    for c, L in (("c1", 5), ("c2", 8)):
        for i in range(23):
            toks = [rnd.choice(words) for _ in range(rnd.randint(0, 6))]
            lines.append((c, f"f{i % 3}", i, i + (100 if c == "c2" else 0), toks, L))
    df = spark.createDataFrame(lines, "corpus string, file_name string, line_no long, line_id long, tokens array<string>, max_len int")
    vocab = spark.createDataFrame([(c, w, 200 + j) for c in ("c1", "c2") for j, w in enumerate(words[:-1])],
                                  "corpus string, token string, token_id int")
    numbered = number_lines(df, ["corpus"], ["file_name", "line_no", "line_id"], 4)
    got = {(r["corpus"], r["batch"], r["block"]): list(r["input_ids"]) for r in cut_blocks(numbered, vocab, ["corpus"], "max_len").collect()}
    ids = {w: 200 + j for j, w in enumerate(words[:-1])}
    want = {}
    for c in ("c1", "c2"):
        rows = sorted((r for r in lines if r[0] == c), key=lambda r: (r[1], r[2], r[3]))
        for b in range(0, len(rows), 4):
            flat = []
            for r in rows[b:b + 4]:
                flat += [101] + [ids.get(t, 100) for t in r[4]] + [102]
            L = rows[0][5]
            for j in range(len(flat) // L):
                want[(c, b // 4, j)] = flat[j * L:(j + 1) * L]
    assert got == want


def test_binary_metrics_leave_a_third_label_out(spark):
    # by hand: positives 0.9, 0.4; negatives 0.6, 0.1; of four pairs three are in order
    rows = [("g", 0.9, 1), ("g", 0.6, 0), ("g", 0.4, 1), ("g", 0.1, 0), ("g", 0.95, 2), ("g", 0.05, 2)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    r = M.roc_auc(df, ["g"]).first()
    assert (r["auc"], r["n_pos"], r["n_neg"]) == (0.75, 2, 2)
    assert M.ks_statistic(df, ["g"]).first()["ks"] == pytest.approx(0.5)
    assert M.average_precision(df, ["g"]).first()["ap"] == pytest.approx(0.5 + 0.5 * 2 / 3)
    assert M.roc_auc_binned(df, ["g"]).first()["auc"] == pytest.approx(0.75, abs=1e-3)


def test_random_replacements_are_ids_in_use(spark):
    df = spark.createDataFrame([(i, 5, [104 + j % 5 for j in range(200)]) for i in range(50)], "k long, n int, ids array<int>")
    masked = mlm_mask(df, "ids", ["k"], replace=(0.0, 1.0, 0.0), n_tokens=F.col("n")).collect()
    drawn = {m for r in masked for m, label in zip(r["masked_ids"], r["labels"]) if label != -100}
    assert drawn == {104, 105, 106, 107, 108}


def test_repad_fails_on_a_position_outside_the_grid(spark):
    df = spark.createDataFrame([(1, 0, [1.0]), (1, 4, [2.0])], "s int, p int, v array<float>")
    assert [list(x) for x in repad(df, "s", "p", "v", 5, 1).first()["states"]] == [[1.0], [0.0], [0.0], [0.0], [2.0]]
    with pytest.raises(Exception, match="outside a grid"):
        repad(df, "s", "p", "v", 4, 1).collect()


def test_running_totals_with_thousands_of_cells(spark):
    df = spark.range(20_000).select((F.col("id") % 3).alias("g"), "id")
    got = running_totals(df, ["g"], ["id"], {"n": F.lit(1)}, cells=2_000)
    assert got.filter(F.col("cum_n") != F.floor(F.col("id") / 3) + 1).isEmpty()


def test_mlm_mask_is_repeatable_and_skips_specials(spark):
    rows = [(i, [101] + [1000 + (i * 7 + j) % 500 for j in range(126)] + [102]) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, ids array<int>")
    a = {r["k"]: (list(r["masked_ids"]), list(r["labels"])) for r in mlm_mask(df, "ids", ["k"]).collect()}
    b = {r["k"]: (list(r["masked_ids"]), list(r["labels"])) for r in mlm_mask(df, "ids", ["k"]).collect()}
    assert a == b
    chosen = total = masked = 0
    for k, ids in rows:
        m, lab = a[k]
        assert lab[0] == -100 and lab[-1] == -100
        for x, mx, lx in zip(ids, m, lab):
            total += x not in (101, 102)
            if lx != -100:
                chosen += 1
                assert lx == x
                masked += mx == 103
            else:
                assert mx == x
    assert 0.13 < chosen / total < 0.17
    assert 0.75 < masked / chosen < 0.85


def test_hold_out_exact_and_approximate(spark):
    rows = [("big", i) for i in range(997)] + [("small", 10_000 + i) for i in range(13)] + [("single", 99_999)]
    df = spark.createDataFrame(rows, "corpus string, line_id long")
    exact = hold_out(df, "corpus", "line_id", 10, 42, exact=True).collect()
    counts = {}
    for r in exact:
        counts.setdefault(r["corpus"], [0, 0])[r["split"] == "validation"] += 1
    for g, n in (("big", 997), ("small", 13), ("single", 1)):
        assert counts[g][1] == math.ceil(n * 10 / 100)
        assert sum(counts[g]) == n
    again = {r["line_id"]: r["split"] for r in hold_out(df, "corpus", "line_id", 10, 42, exact=True).collect()}
    assert again == {r["line_id"]: r["split"] for r in exact}
    approx = hold_out(df, "corpus", "line_id", 10, 42, exact=False).filter(F.col("corpus") == "big")
    share = approx.filter(F.col("split") == "validation").count() / 997
    assert 0.07 < share < 0.13


def test_kmeans_groups_finds_separated_blobs(spark):
    rnd = np.random.default_rng(2)
    centres = {"wide": [(5, 0), (-5, 0), (0, 5)], "dup": [(1, 1)]}
    rows, truth = [], {}
    i = 0
    for g, cs in centres.items():
        for c_i, c in enumerate(cs):
            for _ in range(60 if g == "wide" else 4):
                rows.append((g, i, (np.asarray(c) + rnd.normal(scale=0.3 if g == "wide" else 0.0, size=2)).tolist()))
                truth[i] = (g, c_i)
                i += 1
    rows.append(("dup", i, [2.0, 2.0]))
    truth[i] = ("dup", 1)
    df = spark.createDataFrame(rows, "g string, id long, v array<double>")
    assigned, cent = kmeans_groups(df, "g", "id", "v", k=3, seed=1)
    got = {r["id"]: (r["g"], r["cluster"], r["distance"]) for r in assigned.collect()}
    pairs = {(truth[i][0], truth[i][1], got[i][1]) for i in got}
    wide = {(t, c) for g, t, c in pairs if g == "wide"}
    assert len(wide) == 3 and len({t for t, _ in wide}) == 3 and len({c for _, c in wide}) == 3
    # two distinct points in "dup": at most two clusters, each point on its centre
    assert len({c for g, _, c in pairs if g == "dup"}) == 2
    assert all(d == pytest.approx(0.0, abs=1e-12) for g, _, d in got.values() if g == "dup")
    # laws: nearest final centre, centre is the mean of its members
    cs = {(r["g"], r["cluster"]): np.asarray(r["centre"]) for r in cent.collect()}
    vec = {r[1]: np.asarray(r[2]) for r in rows}
    for vid, (g, c, d) in got.items():
        dists = {cc: float(np.sum((vec[vid] - m) ** 2)) for (gg, cc), m in cs.items() if gg == g}
        assert d == pytest.approx(dists[c], abs=1e-9)
        assert dists[c] <= min(dists.values()) + 1e-12
    for (g, c), m in cs.items():
        members = [vec[v] for v, (gg, cc, _) in got.items() if gg == g and cc == c]
        if members:
            np.testing.assert_allclose(m, np.mean(members, axis=0), atol=1e-4)


def test_softmax_sigmoid_argmax_with_extreme_logits(spark):
    rows = [([1000.0, -1000.0, 999.0],), ([0.0, 0.0],), ([-745.0, 3.0, 3.0],), ([2.5],)]
    df = spark.createDataFrame(rows, "l array<double>")
    got = df.select(softmax(F.col("l")).alias("s"), sigmoid(F.col("l")).alias("g"), argmax(F.col("l")).alias("a")).collect()
    for (l,), r in zip(rows, got):
        x = np.asarray(l)
        e = np.exp(x - x.max())
        np.testing.assert_allclose(r["s"], e / e.sum(), rtol=1e-12, atol=1e-300)
        np.testing.assert_allclose(r["g"], 0.5 * (1 + np.tanh(x / 2)), rtol=1e-12, atol=1e-300)
        assert r["a"] == int(np.argmax(x))


def test_basic_tokens_rules(spark):
    rows = [("Héllo, WORLD!  naïve 你好 a.b",), ("　\t",), (None,), ("e-mail: x@y $5",)]
    got = [r["t"] for r in spark.createDataFrame(rows, "s string").select(basic_tokens(F.col("s")).alias("t")).collect()]
    assert got[0] == ["hello", ",", "world", "!", "naive", "你", "好", "a", ".", "b"]
    assert got[1] == []
    assert got[2] is None
    assert got[3] == ["e", "-", "mail", ":", "x", "@", "y", "$", "5"]


def test_mask_personal_data(spark):
    # made-up contact strings for the test
    rows = [("write to ann.lee@example.org or call +1 555 123 4567 from 10.0.0.254",), ("version 1.2.3 costs 12",), (None,)]
    text, n = mask_personal_data(F.col("s"))
    got = spark.createDataFrame(rows, "s string").select(text.alias("t"), n.alias("n")).collect()
    assert got[0]["t"] == "write to |||EMAIL_ADDRESS||| or call |||PHONE_NUMBER||| from |||IP_ADDRESS|||"
    assert got[0]["n"] == 3
    assert got[1]["t"] == "version 1.2.3 costs 12" and got[1]["n"] == 0
    assert got[2]["t"] is None and got[2]["n"] == 0


def test_wordpiece_greedy_longest_match():
    pieces = {"un", "##aff", "##able", "a", "##ff", "##a", "##b", "##l", "##e"}
    assert wordpiece("unaffable", pieces) == ["un", "##aff", "##able"]
    assert wordpiece("xyz", pieces) == ["[UNK]"]
    assert wordpiece("a" * 101, pieces) == ["[UNK]"]
    assert wordpiece("affable", pieces) == ["a", "##ff", "##able"]


def test_build_vocab_cuts_through_ties(spark):
    from sparktextprep.operators.tokens import build_vocab

    rnd = random.Random(4)
    rows = [("big", f"t{i:03d}", rnd.choice([1, 2, 2, 3, 5, 5, 5, 9])) for i in range(300)]
    rows += [("tiny", "z", 4), ("tiny", "a", 4), ("tiny", "m", 7)]
    counts = spark.createDataFrame(rows, "corpus string, token string, n long")
    got = {(r["corpus"], r["token"]): r["token_id"] for r in build_vocab(counts, ["corpus"], size=104 + 50).collect()}
    want = {}
    for g in ("big", "tiny"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:50]
        want.update({(g, t): 104 + i for i, (_, t, _) in enumerate(ranked)})
    assert got == want


def test_mask_personal_columns_equal_expression_form(spark):
    from sparktextprep.functions.text import mask_personal_columns

    # made-up contact strings for the test
    rows = [("mail a@b.io, 10.1.2.3 and +44 20 7946 0958",), ("12345678901@x.com",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    text, n = mask_personal_data(F.col("s"))
    want = [tuple(r) for r in df.select(text.alias("s"), n.alias("n")).collect()]
    got = [tuple(r) for r in mask_personal_columns(df, "s", "n").select("s", "n").collect()]
    assert got == want


def test_pool_mean_with_a_sequence_without_real_tokens(spark):
    from sparktextprep.operators.vectors import pool_mean

    rows = [(1, 0, 0, [1.0, 2.0]), (1, 1, 0, [3.0, 4.0]), (2, 0, 1, [1.0, 1.0]), (2, 1, 1, [5.0, 3.0]), (2, 2, 0, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "seq long, pos int, m int, st array<float>")
    got = {r["seq"]: (list(r["pooled"]), r["n_valid"]) for r in pool_mean(df, "seq", "pos", "m", "st").collect()}
    assert got == {1: ([0.0, 0.0], 0), 2: ([3.0, 2.0], 2)}


def test_kmeans_steps_read_blocks_of_points(spark):
    points = spark.range(3000).select(F.lit("a").alias("g"), "id", F.array(F.col("id") * 1.0, F.lit(2.0)).alias("_x"))
    blocks = _in_blocks(points, "g", "id").collect()
    assert len(blocks) == 3
    assert {i: x for b in blocks for i, x in zip(b["_ids"], b["_xs"][::2])} == {i: float(i) for i in range(3000)}


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(60, 16))
    x = np.repeat(middles, 40, axis=0) + rng.normal(scale=0.05, size=(2400, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    docs = pd.DataFrame({"_g": "a", "id": range(2400), "unit": list(x), "u": rng.random(2400), "n": 2400, "lists": 49})
    fitted = _fit_lists(10, 0.97)(docs, docs[::10]).iloc[0]
    assert fitted["probes"] <= 5
    assert len(fitted["centres"]) == 49 * 16


def test_search_blocks_are_as_large_as_a_task_can_hold(spark):
    docs = spark.range(10_000).select(F.lit("a").alias("g"), "id", F.array(F.lit(1.0)).alias("unit"))
    assert _blocks(docs, "g", "id", 65_536).first()["_nb"] == 1
    long = spark.range(8).select(F.lit("a").alias("g"), "id", F.array_repeat(F.lit(1.0), BLOCK_VALUES // 4).alias("unit"))
    assert _blocks(long, "g", "id", 65_536).select("_nb").first()["_nb"] == 2
