"""Shared inputs of the jobs: current examples, label lists, labelled scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import has_nan
from sparktextprep.operators.examples import (
    CLASSIFICATION_TASKS,
    VERSION_ORDER,
    add_rejection,
    is_unlabelled,
    latest_versions,
    normalized_label,
    with_definitions,
)
from sparktextprep.operators.labels import encode_labels, label_vocab
from sparktextprep.session import cut_lineage
from sparktextprep.sources.cache import input_signature
from sparktextprep.sources.tables import read_table

_MATERIALIZED: dict = {}


def materialized(spark: SparkSession, name: str, data_dir: str, tables: tuple[str, ...], build) -> DataFrame:
    """``build()`` computed once per session and input state, then reused.

    Several jobs start from the same derived tables (the merged current
    examples, label lists, labelled scores). They are materialised once -
    a reliable checkpoint in the shared checkpoint folder when the session
    names one - and keyed by the tables' paths, sizes and modification
    times, so a changed input is merged again.
    """
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]
    key = (spark.sparkContext.applicationId, spark._jsparkSession.hashCode(), name,
           repr(input_signature(spark, paths)))
    if key not in _MATERIALIZED:
        _MATERIALIZED[key] = cut_lineage(build())
    return _MATERIALIZED[key]

EXAMPLE_COLUMNS = ("example_id", "dataset", "split", "title", "content", "label",
                   "source_file", "line_no", "created_at", "ingested_at")
TEXT_SOURCE_COLUMNS = ("title", "content")


def current_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per example_id: its latest ingested version (materialised once)."""
    return materialized(spark, "current_examples", data_dir, ("examples",),
                        lambda: latest_versions(read_table(spark, data_dir, "examples")))


def current_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``example_id``, ``dataset`` and ``split`` of the current examples, merged without reading any text or storing a table."""
    order = [c for c in VERSION_ORDER if c not in TEXT_SOURCE_COLUMNS]
    log = read_table(spark, data_dir, "examples").select("example_id", "dataset", "split", *order)
    return latest_versions(log, order=order).select("example_id", "dataset", "split")


def datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "datasets")


def defined_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current examples with dataset definitions, normalised label and rejection reason."""
    return define(current_examples(spark, data_dir), datasets(spark, data_dir))


def define(current: DataFrame, definitions: DataFrame) -> DataFrame:
    """``current`` examples with their dataset's definition, normalised label and rejection reason."""
    with_defs = with_definitions(current, definitions)
    out = add_rejection(with_defs, TEXT_SOURCE_COLUMNS)
    norm = normalized_label(F.col("label"))
    return out.withColumn("norm_label", F.when(is_unlabelled(norm), F.lit(None)).otherwise(norm))


def classification_examples(spark: SparkSession, data_dir: str, valid_only: bool = False) -> DataFrame:
    df = defined_examples(spark, data_dir).filter(F.col("_task").isin(*CLASSIFICATION_TASKS))
    if valid_only:
        df = df.filter(F.col("_reason").isNull())
    return df


def label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, label, label_id) of the binary and multiclass datasets."""
    return materialized(spark, "label_lists", data_dir, ("examples", "datasets"),
                        lambda: label_vocab(classification_examples(spark, data_dir)))


def encoded_examples(spark: SparkSession, data_dir: str, valid_only: bool = False) -> DataFrame:
    """Classification examples with label_id, unknown_label and the list size n_classes."""
    ex = classification_examples(spark, data_dir, valid_only)
    vocab = label_lists(spark, data_dir)
    sizes = vocab.groupBy("dataset").agg(F.count(F.lit(1)).cast("int").alias("n_classes"))
    return encode_labels(ex, vocab).join(sizes, "dataset", "left")


def scored_examples(spark: SparkSession, data_dir: str, examples: DataFrame) -> DataFrame:
    """Distinct score rows joined to the given current examples on example_id.

    Repeated writes of a score row (equal score_id) are removed first: the
    de-duplication is a partial aggregation, so even a group of copies
    holding a large share of the rows collapses map-side before anything
    is shuffled, and the join then moves one row per score.
    """
    scores = read_table(spark, data_dir, "score_rows").dropDuplicates(["score_id"])
    return scores.join(examples, "example_id")


def labelled_scores(spark: SparkSession, data_dir: str, valid_only: bool = False,
                    tasks: tuple[str, ...] = CLASSIFICATION_TASKS) -> DataFrame:
    """Distinct score rows of examples with a known label id; NaN logits left out."""
    def build() -> DataFrame:
        ex = encoded_examples(spark, data_dir, valid_only).filter(
            F.col("_task").isin(*tasks) & (F.col("label_id") >= 0) & ~F.col("unknown_label")
        ).select("example_id", "dataset", "split", "label_id", "n_classes", "_task", "_metric")
        return scored_examples(spark, data_dir, ex).filter(~has_nan(F.col("logits")))

    return materialized(spark, f"labelled_scores:{valid_only}:{','.join(tasks)}", data_dir,
                        ("examples", "datasets", "score_rows"), build)
