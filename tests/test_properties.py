"""Properties that hold whatever the data: symmetry, round trips, permutations, partition counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktextprep.operators import metrics as M


def test_auc_of_negated_scores_is_the_complement(spark):
    rows = [(g, float((i * 37) % 11), int((i * 7) % 3 == 0)) for g in ("a", "b") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    up = {r["g"]: r["auc"] for r in M.roc_auc(df, ["g"], cells=5).collect()}
    down = {r["g"]: r["auc"] for r in M.roc_auc(df.withColumn("score", -F.col("score")), ["g"]).collect()}
    for g in up:
        assert up[g] + down[g] == pytest.approx(1.0, abs=1e-12)
