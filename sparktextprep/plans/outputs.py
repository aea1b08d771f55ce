"""Jobs that store their results: the current-examples table, quarantines,
metric tables, prepared rows and the vocabularies they were built with.

Each takes the data folder and the output locations as arguments; nothing
is overwritten or deleted (see :mod:`sparktextprep.sources.tables`).
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.operators.examples import add_rejection, latest_versions, with_definitions
from sparktextprep.operators.labels import label_vocab, tag_vocab
from sparktextprep.plans import corpus_jobs, label_jobs, metric_jobs, prepare_jobs, tag_jobs
from sparktextprep.plans.inputs import (
    TEXT_SOURCE_COLUMNS,
    classification_examples,
    datasets,
    defined_examples,
    labelled_scores,
    scored_examples,
)
from sparktextprep.session import checkpoint_dir, cut_lineage
from sparktextprep.sources.tables import append_stage, read_latest, read_table, replace_rows, upsert_latest, write_table


def update_current_examples(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Upsert the examples change log into the current-examples table at ``table_root``.

    The newest snapshot and the log are merged by example_id (latest
    ingested version wins) and written as the next snapshot; returns its
    folder. Running it again after a stop gives the same rows.
    """
    return upsert_latest(read_table(spark, data_dir, "examples"), table_root, latest_versions)


def quarantine_examples(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Append rejected examples rows with their first failing check to the quarantine; return the valid rows.

    Valid rows come back unchanged (exact repeats removed); the quarantine
    holds example_id, ingested_at, dataset and reason under stage 'validate'.
    """
    rows = read_table(spark, data_dir, "examples").dropDuplicates()
    checked = add_rejection(with_definitions(rows, datasets(spark, data_dir)), TEXT_SOURCE_COLUMNS)
    rejected = checked.filter(F.col("_reason").isNotNull()).select(
        "example_id", "ingested_at", "dataset", F.col("_reason").alias("reason"))
    append_stage(rejected, quarantine_path, "validate")
    return checked.filter(F.col("_reason").isNull()).select(*rows.columns)


METRIC_KEY = ("run_name", "stage", "dataset", "split", "metric")


def record_metrics(metrics: DataFrame, table_root: str) -> None:
    """Put ``metrics`` into the metric table at ``table_root``; rows of the same run, stage, dataset, split and metric are replaced."""
    replace_rows(cut_lineage(metrics.select(*METRIC_KEY, "value", "n_rows")), table_root, METRIC_KEY)


def record_mlm_metrics(spark: SparkSession, data_dir: str, table_root: str, stage: str = "eval") -> None:
    """Masked-LM accuracy and perplexity per run into the metric table."""
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("masked_accuracy", "perplexity")]))
    record_metrics(metric_jobs.mlm_evaluate(spark, data_dir).select(
        "run_name", F.lit(stage).alias("stage"), F.lit("mlm_outputs").alias("dataset"), F.lit("validation").alias("split"),
        each.alias("_m"), F.col("n_masked").alias("n_rows")).select("*", "_m.*"), table_root)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every scoring run reports: ``samples`` (all its score rows) and its datasets' metrics, over every split.

    The ``stage`` is train, predict (test splits) or eval. Groups without
    usable labels have ``samples`` only.
    """
    group = metric_jobs.GROUP
    valid = defined_examples(spark, data_dir).filter("_reason is null").select("example_id", "dataset", "split")
    scored = scored_examples(spark, data_dir, valid).select(*group).unionByName(tag_jobs.scored_tags(spark, data_dir).select(*group))
    samples = scored.groupBy(*group).agg(F.count("*").alias("n_rows")).withColumn("value", F.col("n_rows").cast("double"))
    mse, f1 = metric_jobs.regression_evaluate(spark, data_dir), tag_jobs.tag_f1(spark, data_dir)
    rows = [samples.withColumn("metric", F.lit("samples")), metric_jobs.configured_metrics(labelled_scores(spark, data_dir, valid_only=True)),
            *[df.withColumnRenamed(name, "value").withColumn("metric", F.lit(name)) for df, name in ((mse, "mse"), (f1, "f1"))]]
    stage = (F.when(F.col("split") == "train", "train").when(F.col("split").rlike("^test(_[0-9]+)?$"), "predict").otherwise("eval"))
    return reduce(DataFrame.unionByName, rows).select("run_name", stage.alias("stage"), "dataset", "split", "metric", "value", "n_rows")


def write_metrics(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """All runs' metrics in one keyed table at ``table_root``, which later jobs read without the logits; returns the table.

    By default the table lies below the session's shared checkpoint folder,
    one for each data folder.
    """
    if table_root is None:
        base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        table_root = f"{base.rstrip('/')}/metrics/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    record_metrics(run_metrics(spark, data_dir), table_root)
    return read_latest(spark, table_root)


def checked_regression_labels(spark: SparkSession, data_dir: str, on_bad: str = "fail",
                              quarantine_path: str | None = None) -> DataFrame:
    """Regression targets whose labels read as numbers.

    Unreadable labels fail the job (``on_bad='fail'``) or are appended to
    ``quarantine_path`` under stage 'regression_label' (``on_bad='quarantine'``).
    """
    cast = label_jobs.regression_label_cast(spark, data_dir)
    bad = cast.filter(~F.col("ok"))
    if on_bad == "fail":
        if bad.limit(1).count():
            raise ValueError("regression labels that are not numbers")
    elif on_bad == "quarantine":
        if quarantine_path is None:
            raise ValueError("a quarantine path is needed")
        append_stage(bad.select("example_id", "dataset"), quarantine_path, "regression_label")
    else:
        raise ValueError(f"unknown on_bad: {on_bad}")
    return cast.filter(F.col("ok"))


def write_classification(spark: SparkSession, data_dir: str, out: str) -> None:
    """Label lists per dataset to ``<out>/label_vocabulary``, prepared rows to ``<out>/rows`` by dataset and split."""
    write_table(label_vocab(classification_examples(spark, data_dir)), f"{out}/label_vocabulary", ("dataset",))
    write_table(prepare_jobs.classification_prepare(spark, data_dir), f"{out}/rows", ("dataset", "split"))


def write_multilabel(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tag lists per dataset to ``<out>/tag_vocabulary``, prepared rows to ``<out>/rows`` by dataset and split."""
    lists = tag_vocab(label_jobs.current_tagged(spark, data_dir))
    write_table(lists, f"{out}/tag_vocabulary", ("dataset",))
    write_table(prepare_jobs.multilabel_prepare(spark, data_dir), f"{out}/rows", ("dataset", "split"))


def write_regression(spark: SparkSession, data_dir: str, out: str, quarantine_path: str) -> None:
    """Rows with non-number labels to the quarantine, prepared rows to ``<out>/rows`` by split."""
    checked_regression_labels(spark, data_dir, "quarantine", quarantine_path)
    write_table(prepare_jobs.regression_prepare(spark, data_dir), f"{out}/rows", ("split",))


def write_mlm_blocks(spark: SparkSession, data_dir: str, out: str) -> None:
    """Vocabulary per corpus to ``<out>/vocabulary``, blocks to ``<out>/blocks``, both by corpus.

    Fails before writing blocks when a corpus has more than 10 % unknown ids.
    """
    corpus_jobs.require_known_share(corpus_jobs.unknown_ratio_check(spark, data_dir))
    write_table(corpus_jobs.corpus_vocabularies(spark, data_dir), f"{out}/vocabulary", ("corpus",))
    write_table(corpus_jobs.mlm_blocks(spark, data_dir), f"{out}/blocks", ("corpus",))
