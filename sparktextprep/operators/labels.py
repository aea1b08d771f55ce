"""Label vocabularies, encoding, multi-hot vectors and decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.constants import UNLABELLED_ID


def vocabulary_splits(split: Column) -> Column:
    """Splits whose labels make up the vocabulary: train, *validation*, test."""
    return (split == "train") | split.contains("validation") | (split == "test")


def label_vocab(df: DataFrame, group: str = "dataset", label: str = "norm_label", min_labels: int = 2) -> DataFrame:
    """(group, label, label_id): distinct labels in code-point order, ids from 0.

    ``df`` holds normalised labels with null for unlabelled rows. The
    distinct step is a partial aggregation; the numbering window runs over
    the distinct labels of one group only. A group with fewer than
    ``min_labels`` labels fails the job.
    """
    distinct = (
        df.filter(vocabulary_splits(F.col("split")) & F.col(label).isNotNull())
        .select(group, F.col(label).alias("label"))
        .distinct()
    )
    w = Window.partitionBy(group).orderBy("label")
    numbered = distinct.select(
        group, "label",
        (F.row_number().over(w) - 1).cast("int").alias("label_id"),
        F.count(F.lit(1)).over(Window.partitionBy(group)).alias("_n"),
    )
    return numbered.select(
        group, "label",
        F.when(F.col("_n") < min_labels, F.raise_error(F.concat(F.lit("fewer than two labels in "), F.col(group))))
        .otherwise(F.col("label_id")).cast("int").alias("label_id"),
    )


def encode_labels(df: DataFrame, vocab: DataFrame, group: str = "dataset", label: str = "norm_label") -> DataFrame:
    """Add label_id and unknown_label: -1 when unlabelled, 0 and flagged when not listed."""
    v = vocab.select(F.col(group).alias("_vgroup"), F.col("label").alias("_vlabel"), F.col("label_id").alias("_vid"))
    joined = df.join(v, (F.col(group) == F.col("_vgroup")) & (F.col(label) == F.col("_vlabel")), "left").drop("_vgroup")
    unlabelled = F.col(label).isNull()
    return joined.withColumn(
        "label_id",
        F.when(unlabelled, F.lit(UNLABELLED_ID)).when(F.col("_vid").isNotNull(), F.col("_vid")).otherwise(F.lit(0)).cast("int"),
    ).withColumn("unknown_label", ~unlabelled & F.col("_vid").isNull()).drop("_vlabel", "_vid")


def vocab_arrays(vocab: DataFrame, group: str = "dataset") -> DataFrame:
    """(group, labels array<string>) in id order; one small row per group."""
    return vocab.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("label_id", "label"))), lambda s: s["label"]).alias("labels")
    )


def tag_vocab(df: DataFrame, group: str = "dataset", tags: str = "tags") -> DataFrame:
    """(group, labels array<string>): distinct tags of train, validation* and test splits.

    Case-sensitive, not trimmed, code-point order.
    """
    distinct = (
        df.filter(vocabulary_splits(F.col("split")))
        .select(group, F.explode(tags).alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
    )
    return distinct.groupBy(group).agg(F.array_sort(F.collect_list("label")).alias("labels"))


def multi_hot(tags: Column, labels: Column) -> Column:
    """1.0 where the row carries the listed tag (repeats count once), else 0.0."""
    safe = F.coalesce(tags, F.array().cast("array<string>"))
    return F.transform(labels, lambda t: F.when(F.array_contains(safe, t), F.lit(1.0)).otherwise(F.lit(0.0)))


def unknown_tags(tags: Column, labels: Column) -> Column:
    """Distinct, sorted tags of the row that are not in the list."""
    safe = F.coalesce(tags, F.array().cast("array<string>"))
    return F.array_sort(F.array_except(F.filter(safe, lambda t: t.isNotNull()), labels))


def decode_id(labels: Column, label_id: Column) -> Column:
    """Name of a class id (0-based); null when out of range."""
    return F.when((label_id >= 0) & (label_id < F.size(labels)), F.element_at(labels, label_id + 1))


def decode_hot(labels: Column, hot: Column) -> Column:
    """Names at the positions holding 1, in list order."""
    return F.filter(labels, lambda _l, i: F.element_at(hot, i + 1) == 1)


def merge_probability(probs: Column, negative: int = 0) -> Column:
    """Sum of the probabilities of every class but ``negative``."""
    return F.aggregate(
        F.filter(probs, lambda _p, i: i != negative), F.lit(0.0).cast("double"), lambda acc, x: acc + x
    )
