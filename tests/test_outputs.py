"""Stored results: snapshots, upserts, quarantines, metric tables and prepared outputs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from sparktextprep.plans import corpus_jobs as C
from sparktextprep.plans import metric_jobs as M
from sparktextprep.plans import outputs as O
from sparktextprep.sources.tables import read_latest, read_table, snapshots

from .conftest import data_dir, duck


def fresh(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex[:8]}")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_metric_table_replaces_rows_of_the_same_key(spark, scratch_dir):
    d = data_dir()
    path = fresh(scratch_dir, "metrics")
    first = rows(O.write_metrics(spark, d, path))
    assert rows(O.write_metrics(spark, d, path)) == first and len(snapshots(spark, path)) == 2
    O.record_mlm_metrics(spark, d, path)
    O.record_mlm_metrics(spark, d, path)
    stored = read_latest(spark, path)
    assert rows(stored.filter("dataset <> 'mlm_outputs'")) == first
    losses = {r["run_name"]: (r["masked_accuracy"], r["perplexity"]) for r in M.mlm_evaluate(spark, d).collect()}
    read = {(r["run_name"], r["metric"]): r["value"] for r in stored.filter("dataset = 'mlm_outputs'").collect()}
    assert read == {(run, m): v for run, values in losses.items() for m, v in zip(("masked_accuracy", "perplexity"), values)}
    changed = stored.filter("metric = 'auc'").limit(1).withColumn("value", F.lit(9.5))
    O.record_metrics(changed, path)
    assert read_latest(spark, path).filter("value = 9.5").count() == 1 and read_latest(spark, path).count() == stored.count()


def test_run_metrics_cover_every_stage(spark):
    d = data_dir()
    got = {tuple(r)[:5]: (r["value"], r["n_rows"]) for r in O.run_metrics(spark, d).collect()}
    assert {k[1] for k in got} == {"train", "eval", "predict"}
    for r in M.classification_evaluate(spark, d).collect():
        assert got[r["run_name"], "eval", r["dataset"], r["split"], r["metric"]] == (pytest.approx(r["value"]), r["n_rows"])
    wanted = duck().execute(f"""
        with s as (select distinct * from '{d}/tagged_scores.parquet'), e as (select distinct * from tagged_examples),
        j as (select run_name, dataset, split, logits, coalesce(e.tags, []) as own, list_sort(list_distinct(l.tags)) as names
              from s join e using (example_id) join '{d}/tag_lists.parquet' l using (dataset)),
        u as (select * from j where len(logits) = len(names) and len(list_filter(logits, lambda x: x is null or isnan(x))) = 0),
        c as (select run_name, dataset, split, unnest(logits) > 0 as said, list_contains(own, unnest(names)) as is_so from u)
        select run_name, dataset, split, coalesce(2.0 * sum((said and is_so)::int) / nullif(sum(said::int + is_so::int), 0), 0) from c group by all""").fetchall()
    found = {(k[0], k[2], k[3]): v[0] for k, v in got.items() if k[4] == "f1"}
    assert wanted and found == {tuple(r[:3]): pytest.approx(r[3]) for r in wanted}


def test_regression_labels_fail_or_quarantine(spark, scratch_dir):
    d = data_dir()
    n_bad = O.label_jobs.regression_label_cast(spark, d).filter(~F.col("ok")).count()
    assert n_bad > 0
    with pytest.raises(ValueError):
        O.checked_regression_labels(spark, d, "fail")
    path = fresh(scratch_dir, "labels")
    good = O.checked_regression_labels(spark, d, "quarantine", path)
    assert spark.read.parquet(path).count() == n_bad
    assert good.filter(~F.col("ok")).count() == 0


def test_written_preparations_read_back(spark, scratch_dir):
    d = data_dir()
    out = fresh(scratch_dir, "prepared")
    O.write_classification(spark, d, out)
    assert spark.read.parquet(f"{out}/rows").count() == O.prepare_jobs.classification_prepare(spark, d).count()
    assert spark.read.parquet(f"{out}/label_vocabulary").count() == O.label_jobs.label_vocabulary(spark, d).count()
    blocks = fresh(scratch_dir, "blocks")
    O.write_mlm_blocks(spark, d, blocks)
    assert rows(spark.read.parquet(f"{blocks}/blocks").select(*C.mlm_blocks(spark, d).columns)) == rows(C.mlm_blocks(spark, d))


def test_prediction_files_one_per_test_set(spark, scratch_dir):
    from sparktextprep.plans import predict_jobs as P

    d = data_dir()
    csv_root, text_root = fresh(scratch_dir, "pred-csv"), fresh(scratch_dir, "pred-text")
    pred = P.predict_only(spark, d)
    P.write_predictions(pred, csv_root)
    lines = P.prediction_lines(spark, d)
    P.write_prediction_files(lines, text_root)
    groups = {tuple(r) for r in pred.select("run_name", "dataset", "split").distinct().collect()}
    for root, ext in ((csv_root, ".csv"), (text_root, ".csv")):
        for run, ds, split in groups:
            folder = os.path.join(root, f"run_name={run}", f"dataset={ds}", f"split={split}")
            files = [f for f in os.listdir(folder) if f.endswith(ext)]
            assert len(files) == 1
    want = {}
    for r in lines.collect():
        want.setdefault((r["run_name"], r["dataset"], r["split"]), []).append((r["index"], r["line"]))
    for (run, ds, split), got_lines in want.items():
        folder = os.path.join(text_root, f"run_name={run}", f"dataset={ds}", f"split={split}")
        (name,) = [f for f in os.listdir(folder) if f.endswith(".csv")]
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            text = fh.read().splitlines()
        assert text[0] == "index\tprediction"
        assert text[1:] == [line for _, line in sorted(got_lines)]
    back = spark.read.option("header", True).csv(csv_root)
    assert back.count() == pred.count()
    assert "content" not in back.columns and "label" not in back.columns
