"""Bring prepared classification rows up to date after new deliveries, by the rows to add, replace or remove."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.operators.examples import CLASSIFICATION_TASKS, join_text, latest_versions
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.labels import encode_labels, label_vocab
from sparktextprep.plans.inputs import TEXT_SOURCE_COLUMNS, current_examples, datasets, define
from sparktextprep.session import cut_lineage
from sparktextprep.sources.tables import read_latest, read_table, write_version

#: What a prepared row says about its example; token columns follow from these.
CONTENT = ("dataset", "split", "sentence", "label_id", "unknown_label")
CUT_OFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def labelled_rows(current: DataFrame, definitions: DataFrame) -> DataFrame:
    """``example_id`` and ``CONTENT`` of the valid classification examples among ``current``, a stored table."""
    examples = define(current, definitions).filter(F.col("_task").isin(*CLASSIFICATION_TASKS))
    encoded = encode_labels(examples.filter("_reason is null"), lookup_side(label_vocab(examples)))
    sentence = join_text(F.col("_text_columns"), F.col("_delimiter"), TEXT_SOURCE_COLUMNS, "empty")
    return encoded.withColumn("sentence", sentence).select("example_id", *CONTENT)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per example that differs: its ``action`` ('add', 'replace' or 'remove') and the new row.

    A removed example keeps its old dataset and split; the rest is null.
    """
    was, now = (rows.select("example_id", F.struct(*CONTENT).alias(name)) for rows, name in ((old, "was"), (new, "now")))
    both = was.join(now, "example_id", "full").filter(~F.col("was").eqNullSafe(F.col("now")))
    action = F.when(F.col("was").isNull(), "add").when(F.col("now").isNull(), "remove").otherwise("replace")
    place = [F.coalesce(f"now.{c}", f"was.{c}").alias(c) for c in ("dataset", "split")]
    return both.select("example_id", action.alias("action"), *place, "now.sentence", "now.label_id", "now.unknown_label")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` rows after ``changes``; applying them again gives the same rows."""
    kept = old.select("example_id", *CONTENT).join(changes.select("example_id"), "example_id", "left_anti")
    return kept.unionByName(changes.filter("action <> 'remove'").drop("action"))


def refresh_prepared(spark: SparkSession, data_dir: str, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """What deliveries since ``cut_off`` change in the prepared rows."""
    definitions = datasets(spark, data_dir)
    before = cut_lineage(latest_versions(read_table(spark, data_dir, "examples").filter(F.col("ingested_at") < F.lit(cut_off))))
    return row_changes(labelled_rows(before, definitions), labelled_rows(current_examples(spark, data_dir), definitions))


def refresh_table(spark: SparkSession, data_dir: str, root: str) -> dict[str, int]:
    """Bring the prepared table at ``root`` up to date and count the changes by action.

    Each refresh writes a new snapshot, so readers keep a whole table. Without
    changes nothing is written.
    """
    new = labelled_rows(current_examples(spark, data_dir), datasets(spark, data_dir))
    old = read_latest(spark, root)
    changes = cut_lineage(row_changes(new.limit(0) if old is None else old, new))
    counts = {r["action"]: r["count"] for r in changes.groupBy("action").count().collect()}
    if counts or old is None:
        write_version(apply_changes(new.limit(0) if old is None else old, changes), root)
    return counts
