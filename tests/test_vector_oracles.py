"""Vector jobs compared with DuckDB statements and brute-force checks on sf0.01."""

from __future__ import annotations

import numpy as np
import pytest

from sparktextprep.plans import vector_jobs as V

from .compare import assert_same, sql_rows
from .conftest import data_dir, duck

CASES = [
    (V.cosine_pairs, V.COSINE_PAIRS_SQL),
    (V.topk_search, V.TOPK_SEARCH_SQL),
    (V.pool_first_job, V.POOL_FIRST_SQL),
    (V.l2_normalize, V.L2_NORMALIZE_SQL),
    (V.unpad_tokens, V.UNPAD_TOKENS_SQL),
    (V.matryoshka_similarity, V.MATRYOSHKA_SIMILARITY_SQL),
    (V.retrieval_evaluate, V.RETRIEVAL_EVALUATE_SQL),
    (V.rerank_evaluate, V.RERANK_EVALUATE_SQL),
    (V.sts_evaluate, V.STS_EVALUATE_SQL),
    (V.pair_classify_evaluate, V.PAIR_CLASSIFY_EVALUATE_SQL),
    (V.choice_accuracy, V.CHOICE_ACCURACY_SQL),
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_vector_job_matches_sql(spark, con, job, sql):
    df = job(spark, data_dir("sf0.01"))
    assert_same(df, sql_rows(con, sql, df.columns), digits=5)


def test_pool_mean_brute_force(spark, con):
    got = {r["seq_id"]: (r["pooled"], r["n_valid"]) for r in V.pool_mean_job(spark, data_dir()).collect()}
    rows = con.execute("SELECT seq_id, attention_mask, state FROM token_vectors").fetchall()
    acc = {}
    for seq, m, st in rows:
        s, n = acc.get(seq, (np.zeros(len(st)), 0))
        acc[seq] = (s + m * np.asarray(st, dtype=np.float64), n + m)
    assert set(acc) == set(got)
    for seq, (s, n) in acc.items():
        np.testing.assert_allclose(got[seq][0], s / max(n, 1e-9), atol=1e-9)
        assert got[seq][1] == n


def test_repad_restores_kept_states(spark, con):
    grids = {r["seq_id"]: r["states"] for r in V.repad_tokens(spark, data_dir()).collect()}
    rows = con.execute("SELECT seq_id, pos, attention_mask, state FROM token_vectors").fetchall()
    for seq, pos, m, st in rows:
        if m == 1:
            assert list(grids[seq][pos]) == pytest.approx(list(st))
    for grid in grids.values():
        assert len(grid) == 16


def test_approximate_search_recall(spark):
    exact = V.topk_search(spark, data_dir("sf0.1")).collect()
    approx = V.topk_search_approx(spark, data_dir("sf0.1")).collect()
    want, have = {}, {}
    for r in exact:
        want.setdefault(r["query_vec_id"], set()).add(r["doc_vec_id"])
    for r in approx:
        have.setdefault(r["query_vec_id"], set()).add(r["doc_vec_id"])
    recall = np.mean([len(want[q] & have.get(q, set())) / len(want[q]) for q in want])
    assert recall >= 0.9
