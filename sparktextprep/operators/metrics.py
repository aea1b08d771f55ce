"""Evaluation metrics as grouped aggregations.

Ranking metrics (ROC AUC, KS, ROC points, average precision) first collapse
the rows to one per (group, distinct score) with positive and negative
counts - a partial aggregation, so hot scores and hot groups are combined
map-side - and then take running totals over the distinct scores with
:func:`sparktextprep.operators.ordering.running_totals`, which spreads a
large group over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import argmax, array_sum, logsumexp
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.ordering import running_totals
from sparktextprep.session import cut_lineage


def score_counts(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(group, score, pos, neg): rows with label 1 and with label 0; rows with another label are left out."""
    return df.filter(F.col(label).isin(0, 1)).groupBy(*group, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("neg"),
    )


def _curve(counts: DataFrame, group: Sequence[str], score: str, cells: int | None) -> DataFrame:
    """Per distinct score, counts at or above it (descending thresholds)."""
    ordered = counts.withColumn("_neg_score", -F.col(score))
    cum = running_totals(
        ordered, group, ["_neg_score"], {"pos": F.col("pos"), "neg": F.col("neg"), "d": F.lit(1)},
        cells=cells,
    )
    totals = cum.groupBy(*group).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("D")
    )
    return cum.join(lookup_side(totals), list(group)).drop("_neg_score")


def roc_auc(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
            single_class: float | None = 0.0, cells: int | None = None) -> DataFrame:
    """Tie-aware ROC AUC per group: (group..., auc, n_pos, n_neg).

    Each positive gets credit for the negatives strictly below it and half
    credit for the tied ones. A group with one class gives ``single_class``.
    """
    curve = _curve(score_counts(df, group, score, label), group, score, cells)
    # negatives strictly below the score = N - negatives at or above it
    below = F.col("N") - F.col("cum_neg")
    part = F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2.0)
    agg = curve.groupBy(*group).agg(
        F.sum(part).alias("_s"), F.first("P").alias("n_pos"), F.first("N").alias("n_neg")
    )
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(single_class).cast("double")).otherwise(
        F.col("_s") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    )
    return agg.select(*group, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def ks_statistic(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
                 cells: int | None = None) -> DataFrame:
    """max(TPR - FPR) over thresholds, at least 0; groups with one class are left out."""
    curve = _curve(score_counts(df, group, score, label), group, score, cells)
    gap = F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N")
    return (
        curve.filter((F.col("P") > 0) & (F.col("N") > 0))
        .groupBy(*group)
        .agg(F.greatest(F.max(gap), F.lit(0.0)).alias("ks"))
    )


def ks_cutoff(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
              cells: int | None = None) -> DataFrame:
    """(group, cutoff): the score whose 'score >= cutoff' has the largest TPR - FPR, the higher one of equals.

    Gaps are compared as whole numbers, so equal ones count as equal. Groups
    with one class are left out.
    """
    curve = _curve(score_counts(df, group, score, label), group, score, cells).filter((F.col("P") > 0) & (F.col("N") > 0))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("cum_pos", "cum_neg", "P", "N")}
    gap = exact["cum_pos"] * exact["N"] - exact["cum_neg"] * exact["P"]
    return curve.groupBy(*group).agg(F.max(F.struct(gap, F.col(score).alias("score"))).getField("score").alias("cutoff"))


def auc_with_error(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
                   cells: int | None = None) -> DataFrame:
    """(group, auc, variance): tie-aware ROC AUC and the variance of that estimate; groups with under two rows of a class are left out.

    The variance is the sum, over both classes, of the variance of its rows'
    standings divided by their number.
    """
    curve = _curve(score_counts(df, group, score, label), group, score, cells).filter((F.col("P") > 1) & (F.col("N") > 1))
    standing = {"pos": (F.col("N") - F.col("cum_neg") + F.col("neg") / 2) / F.col("N"), "neg": (F.col("cum_pos") - F.col("pos") / 2) / F.col("P")}
    sums = curve.groupBy(*group, "P", "N").agg(
        *[F.sum(F.col(c) * s).alias(c) for c, s in standing.items()], *[F.sum(F.col(c) * s * s).alias(f"{c}_squares") for c, s in standing.items()])

    def error(c: str, n: str) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"{c}_squares") - F.col(c) * F.col(c) / F.col(n)) / (F.col(n) - 1) / F.col(n)

    return sums.select(*group, (F.col("pos") / F.col("P")).alias("auc"), (error("pos", "P") + error("neg", "N")).alias("variance"))


def roc_points(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
               cells: int | None = None) -> DataFrame:
    """(group, point, threshold, tpr, fpr): +inf first, then distinct scores descending."""
    curve = _curve(score_counts(df, group, score, label), group, score, cells).filter(
        (F.col("P") > 0) & (F.col("N") > 0)
    )
    points = curve.select(
        *group,
        F.col("cum_d").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
    )
    origin = curve.select(*group).distinct().select(
        *group, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"),
    )
    return origin.unionByName(points)


def average_precision(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
                      cells: int | None = None) -> DataFrame:
    """Sum over distinct scores (descending) of recall gain x precision; no row without positives."""
    curve = _curve(score_counts(df, group, score, label), group, score, cells).filter(F.col("P") > 0)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    return curve.groupBy(*group).agg(F.sum(term).alias("ap"))


def best_threshold(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
                   cells: int | None = None) -> DataFrame:
    """Best accuracy and F1 over thresholds 'score >= t', with precision and recall at that F1.

    Among thresholds reaching the best F1 the smallest score is taken.
    """
    curve = _curve(score_counts(df, group, score, label), group, score, cells)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("P") - tp
    tn = F.col("N") - fp
    acc = (tp + tn) / (F.col("P") + F.col("N"))
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(F.col("P") > 0, tp / F.col("P")).otherwise(F.lit(0.0))
    scored = curve.select(*group, F.col(score).alias("_t"), acc.alias("_acc"), f1.alias("_f1"),
                          prec.alias("_p"), rec.alias("_r"), "P", "N")
    best = F.max(F.struct(F.col("_f1"), (-F.col("_t")).alias("_nt"), F.col("_p"), F.col("_r")))
    return scored.groupBy(*group).agg(
        F.max("_acc").alias("accuracy"), best.alias("_b"), (F.first("P") + F.first("N")).alias("n_pairs")
    ).select(*group, "accuracy", F.col("_b._f1").alias("f1"), F.col("_b._p").alias("precision"),
             F.col("_b._r").alias("recall"), "n_pairs")


def roc_auc_binned(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
                   bins: int = 1 << 20, max_error: float = 0.001, single_class: float = 0.0,
                   cells: int | None = None) -> DataFrame:
    """Approximate tie-aware ROC AUC from equal-width bins, no sort over rows.

    Scores are squashed with asinh (so extreme logits do not crowd the rest
    into a few bins), cut into ``bins`` equal-width bins per group and
    counted - two aggregations with map-side partial steps. Pairs in the
    same bin get half credit, so the error of a group is at most
    sum(pos_b * neg_b) / (2 P N); that bound is computed too, and the few
    groups whose bound exceeds ``max_error`` are recomputed exactly.
    """
    t = F.asinh(F.col(score).cast("double"))
    ranged = df.groupBy(*group).agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = df.join(lookup_side(ranged), list(group)).withColumn(
        "_bin",
        F.when(width > 0, F.least(F.floor((t - F.col("_lo")) / width), F.lit(bins - 1))).otherwise(F.lit(0)).cast("long"),
    )
    counts = score_counts(binned, group, "_bin", label)
    w = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    per_bin = counts.select(*group, "pos", "neg", below.alias("_below"))
    agg = per_bin.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)).alias("_s"),
        F.sum(F.col("pos") * F.col("neg") / 2.0).alias("_tie"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
    )
    pn = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    approx = agg.select(
        *group,
        F.when(pn == 0, F.lit(single_class)).otherwise(F.col("_s") / pn).alias("auc"),
        F.when(pn == 0, F.lit(0.0)).otherwise(F.col("_tie") / pn).alias("_bound"),
        F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
    )
    approx = cut_lineage(approx)
    loose = lookup_side(approx.filter(F.col("_bound") > max_error).select(*group))
    exact = roc_auc(df.join(loose, list(group), "left_semi"), group, score, label, single_class, cells)
    return approx.filter(F.col("_bound") <= max_error).drop("_bound").unionByName(exact)


def argmax_accuracy(df: DataFrame, group: Sequence[str], logits: str = "logits", label: str = "label_id") -> DataFrame:
    return df.groupBy(*group).agg(
        F.avg((argmax(F.col(logits)) == F.col(label)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def one_hot_cells(logits: Column, label_id: Column) -> tuple[Column, Column, Column]:
    """(tp, fp, fn) of 'logit > 0' against a one-hot label, summed over the cells of a row."""
    cells = F.transform(logits, lambda x, j: F.struct((x > 0).alias("p"), (j == label_id).alias("y")))
    def count(cond):
        return F.size(F.filter(cells, cond))
    return (count(lambda c: c["p"] & c["y"]), count(lambda c: c["p"] & ~c["y"]), count(lambda c: ~c["p"] & c["y"]))


def hot_cells(logits: Column, labels: Column) -> tuple[Column, Column, Column]:
    """(tp, fp, fn) of 'logit > 0' against a 0/1 label vector."""
    cells = F.arrays_zip(logits.alias("x"), labels.alias("y"))
    def count(cond):
        return F.size(F.filter(cells, cond))
    return (count(lambda c: (c["x"] > 0) & (c["y"] == 1)), count(lambda c: (c["x"] > 0) & (c["y"] != 1)),
            count(lambda c: ~(c["x"] > 0) & (c["y"] == 1)))


def micro_f1(tp: Column, fp: Column, fn: Column) -> Column:
    d = 2 * tp + fp + fn
    return F.when(d > 0, 2 * tp / d).otherwise(F.lit(0.0))


def macro_f1(df: DataFrame, group: Sequence[str], n_classes: str = "n_classes",
             logits: str = "logits", label: str = "label_id") -> DataFrame:
    """Mean over listed classes of per-class F1 of the argmax prediction (0 when undefined).

    Rows are first counted per (prediction, label) - a confusion matrix of
    at most classes x classes cells per group, combined map-side - and only
    those cells are spread over the classes.
    """
    pred = df.select(*group, argmax(F.col(logits)).alias("_pred"), F.col(label).alias("_y"), F.col(n_classes).alias("_c"))
    cells = pred.groupBy(*group, "_c", "_pred", "_y").agg(F.count(F.lit(1)).alias("_n"))
    per_class = cells.select(*group, "_pred", "_y", "_n", F.explode(F.sequence(F.lit(0), F.col("_c") - 1)).alias("_k"))
    n = F.col("_n")
    stats = per_class.groupBy(*group, "_k").agg(
        F.sum(F.when((F.col("_pred") == F.col("_k")) & (F.col("_y") == F.col("_k")), n).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("_pred") == F.col("_k")) & (F.col("_y") != F.col("_k")), n).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("_pred") != F.col("_k")) & (F.col("_y") == F.col("_k")), n).otherwise(0)).alias("fn"),
    )
    f1 = micro_f1(F.col("tp"), F.col("fp"), F.col("fn"))
    return stats.groupBy(*group).agg(F.avg(f1).alias("macro_f1"))


def cross_entropy(logits: Column, label_id: Column) -> Column:
    """log(sum exp x) - x[label], shifted by the largest logit."""
    return logsumexp(logits) - F.element_at(logits, label_id + 1)


def binary_cross_entropy(logits: Column, label_id: Column) -> Column:
    """Sum over cells of max(x,0) - x*y + log(1 + exp(-|x|)) with one-hot y."""
    terms = F.transform(
        logits,
        lambda x, j: F.greatest(x, F.lit(0.0)) - x * F.when(j == label_id, 1.0).otherwise(0.0) + F.log1p(F.exp(-F.abs(x))),
    )
    return array_sum(terms)


def spearman_ranks(df: DataFrame, group: Sequence[str], value: str = "value",
                   cells: int | None = None) -> DataFrame:
    """(group, value, rank): average 1-based rank of each distinct value (ties share the mean)."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, group, [value], {"c": F.col("_c")}, cells=cells)
    return cum.select(*group, value, (F.col("cum_c") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias("rank"))


def entropy_terms(count: Column, total: Column) -> Column:
    p = count / total
    return -p * F.log(p)
