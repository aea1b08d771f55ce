"""Rows with several labels: metrics per tag, probability columns and prediction text of their logits.

All functions take rows with ``labels`` (the dataset's tag names) and
``logits``, one for each tag in the same order. A tag is predicted where its
logit is above 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import sigmoid
from sparktextprep.operators.metrics import hot_cells, ks_statistic, micro_f1, roc_auc


def tag_metrics(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """``metric`` and ``value`` per group: ``f1`` over all cells, ``auc_{tag}`` and ``ks_{tag}`` of the 0/1 predictions.

    ``hot`` holds the true 0/1 labels. A tag with a single class has an AUC of
    0 and a KS of NaN.
    """
    tp, fp, fn = (F.sum(n).cast("double") for n in hot_cells(F.col("logits"), F.col("hot")))
    f1 = scored.groupBy(*group).agg(micro_f1(tp, fp, fn).alias("value")).select(*group, F.lit("f1").alias("metric"), "value")
    cells = scored.select(*group, F.explode(F.arrays_zip("labels", "logits", "hot")).alias("c")).select(
        *group, F.col("c.labels").alias("tag"), (F.col("c.logits") > 0).cast("double").alias("score"),
        F.col("c.hot").cast("int").alias("label"))
    auc = roc_auc(cells, [*group, "tag"], single_class=0.0).select(
        *group, F.concat(F.lit("auc_"), F.col("tag")).alias("metric"), F.col("auc").alias("value"))
    tags = cells.select(*group, "tag").distinct()
    ks = tags.join(ks_statistic(cells, [*group, "tag"]), [*group, "tag"], "left").select(
        *group, F.concat(F.lit("ks_"), F.col("tag")).alias("metric"), F.coalesce("ks", F.lit(float("nan"))).alias("value"))
    return f1.unionByName(auc).unionByName(ks)


def tag_probabilities(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per row and tag: the ``keep`` columns, ``tag`` and ``prob``."""
    cells = F.arrays_zip("labels", sigmoid(F.col("logits")).alias("p"))
    return scored.select(*keep, F.explode(cells).alias("c")).select(*keep, F.col("c.labels").alias("tag"), F.col("c.p").alias("prob"))


def probability_columns(scored: DataFrame, tags: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and one ``{tag}_prob`` for each of ``tags``, null where a row's dataset lacks the tag."""
    probs = sigmoid(F.col("logits"))
    return scored.select(*keep, *[F.get(probs, F.array_position("labels", F.lit(t)).cast("int") - 1).alias(f"{t}_prob") for t in tags])


def predicted_tags(labels: Column, logits: Column) -> Column:
    """The predicted tags as text for prediction files, such as ``['billing', 'urgent']``."""
    cells = F.filter(F.arrays_zip(labels.alias("name"), logits.alias("x")), lambda c: c["x"] > 0)
    quoted = F.transform(cells, lambda c: F.concat(F.lit("'"), c["name"], F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
