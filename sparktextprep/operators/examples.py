"""The examples change log: current versions, validation and sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.constants import MISSING_LABEL
from sparktextprep.functions.text import is_blank, strip_blanks

# Winner of a version conflict: latest ingested_at, then the greatest
# source_file, line_no and content (a null content is the lowest).
VERSION_ORDER = ("ingested_at", "source_file", "line_no", "content")

SPLIT_NAME_PATTERN = r"^(train|dev|validation|validation_[0-9]+|test|test_[0-9]+)$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
ZERO_FRACTION_PATTERN = r"^[+-]?[0-9]+\.0+$"

CLASSIFICATION_TASKS = ("binary", "multiclass")


def latest_versions(log: DataFrame, key: str = "example_id", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the version that is greatest in ``order``.

    The remaining columns join the comparison after ``order``, so exact
    repeats collapse and the result does not depend on row order. Runs as
    one hash-partitioned aggregation with a map-side partial step; running
    it again on its own output returns the same table.
    """
    rest = [c for c in log.columns if c != key and c not in order]
    fields = [*order, *rest]
    winner = F.max(F.struct(*[F.col(c) for c in fields])).alias("_w")
    merged = log.groupBy(key).agg(winner)
    return merged.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in log.columns])


def normalized_label(label: Column) -> Column:
    """Trimmed label; whole numbers written with a zero fraction lose it ('1.0' -> '1')."""
    t = strip_blanks(label)
    return F.when(t.rlike(ZERO_FRACTION_PATTERN), F.regexp_replace(t, r"\.0+$", "")).otherwise(t)


def is_unlabelled(norm_label: Column) -> Column:
    return norm_label.isNull() | (norm_label == F.lit(MISSING_LABEL))


def text_parts(text_columns: Column, available: Sequence[str]) -> Column:
    """array of the values of the columns named in ``text_columns``, in order.

    A name that is not a column of the frame gives null.
    """
    def pick(name: Column) -> Column:
        expr = F.lit(None).cast("string")
        for c in available:
            expr = F.when(name == F.lit(c), F.col(c).cast("string")).otherwise(expr)
        return expr

    return F.transform(text_columns, pick)


def join_text(text_columns: Column, delimiter: Column, available: Sequence[str], nulls: str = "empty") -> Column:
    """Join the named text columns with the delimiter.

    ``nulls='empty'`` takes a null part as the empty string so delimiters stay;
    ``nulls='error'`` fails the job on a row with a null part.
    """
    parts = text_parts(text_columns, available)
    if nulls == "empty":
        return F.call_function("array_join", F.transform(parts, lambda p: F.coalesce(p, F.lit(""))), delimiter)
    if nulls == "error":
        return F.when(
            F.exists(parts, lambda p: p.isNull()),
            F.raise_error(F.lit("a text column holds null")),
        ).otherwise(F.call_function("array_join", parts, delimiter))
    raise ValueError(f"nulls must be 'empty' or 'error', not {nulls!r}")


def rejection_reason(task: Column, known_dataset: Column, text_columns: Column, available: Sequence[str]) -> Column:
    """First failing check of an examples row, or null when the row is valid.

    Order: unknown_dataset, bad_split, blank_text, bad_label.
    """
    parts = text_parts(F.coalesce(text_columns, F.array().cast("array<string>")), available)
    all_blank = F.forall(parts, lambda p: is_blank(p))
    lab = strip_blanks(F.col("label"))
    labelled = lab.isNotNull() & (lab != F.lit(MISSING_LABEL))
    numeric = lab.rlike(DECIMAL_PATTERN)
    value = lab.try_cast("double")
    bad_regression = (task == "regression") & labelled & ~numeric
    bad_class = task.isin(*CLASSIFICATION_TASKS) & labelled & numeric & (value != F.floor(value))
    return (
        F.when(~known_dataset, F.lit("unknown_dataset"))
        .when(~F.col("split").rlike(SPLIT_NAME_PATTERN), F.lit("bad_split"))
        .when(all_blank, F.lit("blank_text"))
        .when(bad_regression | bad_class, F.lit("bad_label"))
    )


def with_definitions(examples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attach dataset definitions (task, text columns, delimiter, length, metric).

    ``datasets`` is a dimension table of one row per dataset; Spark
    broadcasts it when its size allows.
    """
    defs = datasets.select(
        "dataset",
        F.col("task").alias("_task"),
        F.col("text_columns").alias("_text_columns"),
        F.col("text_delimiter").alias("_delimiter"),
        F.col("label_names").alias("_label_names"),
        F.col("max_seq_length").alias("_max_len"),
        F.col("metric_name").alias("_metric"),
        F.lit(True).alias("_known"),
    )
    return examples.join(defs, "dataset", "left")


def add_rejection(examples_with_defs: DataFrame, available: Sequence[str]) -> DataFrame:
    return examples_with_defs.withColumn(
        "_reason",
        rejection_reason(F.col("_task"), F.coalesce(F.col("_known"), F.lit(False)), F.col("_text_columns"), available),
    )
