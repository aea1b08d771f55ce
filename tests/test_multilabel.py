"""Multi-label metrics and predictions with values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparktextprep.operators import multilabel
from sparktextprep.plans.predict_jobs import numbered_lines

GROUP = ["run_name", "dataset", "split"]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, [1.0, -1.0], [1, 0]), (2, [1.0, 1.0], [0, 1]), (3, [-1.0, -1.0], [1, 0])]
    df = spark.createDataFrame(rows, "example_id long, logits array<double>, hot array<int>")
    return df.select("*", F.lit("r").alias("run_name"), F.lit("d").alias("dataset"), F.lit("validation").alias("split"),
                     F.array(F.lit("a"), F.lit("b")).alias("labels"))


def test_metrics_per_tag(scored):
    got = {r["metric"]: r["value"] for r in multilabel.tag_metrics(scored, GROUP).collect()}
    assert set(got) == {"f1", "auc_a", "auc_b", "ks_a", "ks_b"}
    assert got["f1"] == pytest.approx(4 / 6)
    assert (got["auc_a"], got["auc_b"], got["ks_b"]) == (0.25, 1.0, 1.0)


def test_a_tag_with_one_class_has_no_curve(scored):
    got = {r["metric"]: r["value"] for r in multilabel.tag_metrics(scored.filter("example_id <> 2"), GROUP).collect()}
    assert got["auc_b"] == 0.0 and math.isnan(got["ks_b"])


def test_probabilities_long_and_wide(scored):
    high, low = 1 / (1 + math.exp(-1)), 1 / (1 + math.exp(1))
    long = {(r["example_id"], r["tag"]): r["prob"] for r in multilabel.tag_probabilities(scored, ["example_id"]).collect()}
    assert long == pytest.approx({(1, "a"): high, (1, "b"): low, (2, "a"): high, (2, "b"): high, (3, "a"): low, (3, "b"): low})
    wide = multilabel.probability_columns(scored, ["b", "a", "other"], ["example_id"])
    assert wide.columns == ["example_id", "b_prob", "a_prob", "other_prob"]
    for row in wide.collect():
        assert (row["a_prob"], row["b_prob"]) == pytest.approx((long[row["example_id"], "a"], long[row["example_id"], "b"]))
        assert row["other_prob"] is None


def test_prediction_text_names_the_tags(scored):
    value = multilabel.predicted_tags(F.col("labels"), F.col("logits"))
    lines = numbered_lines(scored.select(*GROUP, "example_id", value.alias("value")), ["example_id"])
    assert sorted(r["line"] for r in lines.collect()) == ["0\t['a']", "1\t['a', 'b']", "2\t[]"]
