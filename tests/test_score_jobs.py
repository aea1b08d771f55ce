"""Jobs on the scores of runs, against SQL, brute force and rows made up for the test."""

from __future__ import annotations

import math
import os
import uuid
from fractions import Fraction

import numpy as np
import pytest

from sparktextprep.functions.chance import at_most
from sparktextprep.operators.calibration import apply_calibration, fit_calibration
from sparktextprep.operators.metrics import ks_cutoff
from sparktextprep.plans import score_jobs as S
from sparktextprep.plans.sql_parts import LABELLED_CTE

from .compare import assert_same, sql_rows
from .conftest import data_dir, duck

CASES = [
    (S.cutoff_apply, S.CUTOFF_APPLY_SQL),
    (S.score_drift, S.SCORE_DRIFT_SQL),
    (S.score_bands, S.SCORE_BANDS_SQL),
    (S.auc_change_test, S.AUC_CHANGE_TEST_SQL),
    (S.confusion_report, S.CONFUSION_REPORT_SQL),
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    df = job(spark, data_dir("sf0.1"))
    assert df.count() > 0
    assert_same(df, sql_rows(duck("sf0.1"), sql, df.columns))


def test_tied_gaps_give_the_higher_cutoff(spark):
    # shares of thirds: 1/3 - 0 at 0.9 equals 1 - 2/3 at 0.3
    rows = [("r", s, y) for s, y in [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1), (0.3, 1), (0.1, 0)]] + [("one class", 0.5, 1)]
    df = spark.createDataFrame(rows, "run string, score double, label int")
    assert [tuple(r) for r in ks_cutoff(df, ["run"], cells=3).collect()] == [("r", 0.9)]


def test_tail_of_a_fair_coin():
    for k, n in [(0, 0), (0, 5), (3, 7), (480, 1001), (900, 2001), (1000, 2000), (4900, 10_000)]:
        exact = Fraction(sum(math.comb(n, i) for i in range(k + 1)), 2 ** n)
        assert at_most(k, n) == pytest.approx(float(exact), rel=1e-12)
    assert at_most(5 * 10 ** 11 - 10 ** 6, 10 ** 12) == pytest.approx(0.5 * math.erfc(2 / math.sqrt(2)), rel=1e-5)


def test_runs_are_compared_on_shared_examples(spark, con):
    rows = con.execute("WITH " + LABELLED_CTE + """ SELECT s.run_name, s.dataset, r.example_id, r.scored_at, s.score_id, s.logits, s.label_id
        FROM scored s JOIN (SELECT DISTINCT * FROM score_rows) r USING (score_id)
        WHERE s.valid AND (s.split LIKE '%validation%' OR s.split = 'dev')""").fetchall()
    right = {}
    for run, dataset, example, _, _, logits, label in sorted(rows, key=lambda r: (r[3], r[4])):
        right.setdefault((run, dataset), {})[example] = logits.index(max(logits)) == label
    runs = sorted({run for run, _ in right})

    def expected(base):
        for (run, dataset), own in right.items():
            other = right.get((base, dataset), {})
            shared = own.keys() & other.keys()
            if run != base and shared:
                a, b = sum(own[e] and not other[e] for e in shared), sum(other[e] and not own[e] for e in shared)
                tail = sum(math.comb(a + b, i) for i in range(min(a, b) + 1)) / 2 ** (a + b)
                yield run, dataset, len(shared), a, b, (a - b) / len(shared), min(1.0, 2 * tail)

    found = S.runs_compare(spark, data_dir())
    assert found.count() > 0
    assert_same(found, list(expected("bs1024_lr1e-5")))
    assert_same(S.runs_compare(spark, data_dir(), runs[-1]), list(expected(runs[-1])))


def least_squares(points):
    """The never-decreasing fit at every score, as the largest over starts of the smallest over ends of a mean."""
    scores = sorted({s for s, _ in points})
    at = {s: [y for x, y in points if x == s] for s in scores}
    def mean(i, j):
        ys = [y for s in scores[i:j + 1] for y in at[s]]
        return sum(ys) / len(ys)
    return {s: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_is_the_least_squares_fit(spark):
    rnd = np.random.default_rng(5)
    points = [(float(s), int(rnd.random() < s / 30)) for s in rnd.integers(0, 30, 150)]
    rows = [("a", *p) for p in points] + [("b", 1.0, 1), ("b", 2.0, 0), ("c", 1.0, None)]
    df = spark.createDataFrame(rows, "run string, score double, label int").repartition(6)
    steps = fit_calibration(df, ["run"])
    asked = [("a", s) for s in [-5.0, *np.arange(0, 31, 0.5).tolist()]] + [("a", None), ("b", 0.0), ("b", 9.0), ("c", 1.0)]
    got = {(r["run"], r["score"]): r["probability"] for r in
           apply_calibration(spark.createDataFrame(asked, "run string, score double"), steps, ["run"]).collect()}
    fit = least_squares(points)
    for run, score in asked[:-4]:
        below = [s for s in fit if s <= score]
        assert got[run, score] == pytest.approx(fit[max(below) if below else min(fit)])
    assert [got[k] for k in asked[-4:]] == [None, 0.5, 0.5, None]


def test_saved_calibration_serves_later_test_sets(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"calibration-{uuid.uuid4().hex[:8]}")
    S.write_calibration(spark, data_dir(), out)
    saved = S.calibrate_scores(spark, data_dir(), spark.read.parquet(out)).collect()
    fresh = {r["score_id"]: r for r in S.calibrate_scores(spark, data_dir()).collect()}
    assert len(saved) == len(fresh) > 0 and all(fresh[r["score_id"]] == r for r in saved)
    rising = sorted((r["run_name"], r["dataset"], r["score"], r["probability"]) for r in saved if r["probability"] is not None)
    assert rising and all(a[3] <= b[3] for a, b in zip(rising, rising[1:]) if a[:2] == b[:2])
