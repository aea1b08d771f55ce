"""Jobs that put the scores of runs to use: cutoffs, score bands, calibration, drift, and runs or test sets compared.

A run's validation rows are those of all splits whose name contains
'validation' or equals 'dev'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import argmax, has_null_or_nan
from sparktextprep.functions.chance import sign_test
from sparktextprep.operators import metrics as M
from sparktextprep.operators.calibration import apply_calibration, fit_calibration
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.ordering import running_totals
from sparktextprep.plans.inputs import datasets, defined_examples, encoded_examples, labelled_scores, scored_examples
from sparktextprep.plans.sql_parts import CURRENT_EXAMPLES_CTE, LABELLED_CTE, VALID_ROW
from sparktextprep.session import cut_lineage
from sparktextprep.sources.tables import write_table

RUN = ["run_name", "dataset"]
GROUP = [*RUN, "split"]
BANDS = 10
#: Normal quantile of a two-sided 95 percent interval.
BEYOND_CHANCE = 1.96


def is_validation() -> Column:
    return F.col("split").contains("validation") | (F.col("split") == "dev")


def is_test() -> Column:
    return F.col("split").rlike("^test(_[0-9]+)?$")


def binary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row of a valid example of a binary dataset once, with ``label`` 0, 1 or null; ``logits`` as given."""
    known = F.when(F.col("label_id").isin(0, 1) & ~F.col("unknown_label"), F.col("label_id"))
    examples = encoded_examples(spark, data_dir, valid_only=True).filter("_task = 'binary'")
    return scored_examples(spark, data_dir, examples.select("example_id", "dataset", "split", known.alias("label")))


def binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``binary_rows`` with two usable logits; ``score`` is that of class 1."""
    usable = (F.size("logits") == 2) & ~has_null_or_nan(F.col("logits"))
    return binary_rows(spark, data_dir).filter(usable).withColumn("score", F.element_at("logits", 2).cast("double"))


BINARY_CTE = LABELLED_CTE + """,
b AS (SELECT s.score_id, s.run_name, s.example_id, s.scored_at, e.dataset, e.split, s.logits[2] AS score,
        CASE WHEN e.label_id IN (0, 1) AND NOT e.unknown_label THEN e.label_id END AS label,
        e.split LIKE '%validation%' OR e.split = 'dev' AS val
      FROM (SELECT DISTINCT * FROM score_rows) s JOIN encoded e USING (example_id)
      WHERE e.valid AND e.task = 'binary' AND len(s.logits) = 2
        AND NOT list_bool_or(list_transform(s.logits, lambda x: x IS NULL OR isnan(x))))"""


def cutoff_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run's cutoff, chosen on its validation rows, flags in every test set."""
    rows = cut_lineage(binary_scores(spark, data_dir).select(*GROUP, "score", "label"))
    cutoffs = M.ks_cutoff(rows.filter(is_validation()), RUN)
    flagged = F.col("score") >= F.col("cutoff")
    hits = F.count_if(flagged & (F.col("label") == 1))
    return rows.filter(is_test()).join(lookup_side(cutoffs), RUN).groupBy(*GROUP, "cutoff").agg(
        F.count("*").alias("n_rows"), F.count_if(flagged).alias("n_flagged"),
        F.try_divide(hits, F.count_if(flagged & F.col("label").isNotNull())).alias("precision"),
        F.try_divide(hits, F.count_if(F.col("label") == 1)).alias("recall"),
    ).select(*GROUP, "cutoff", "n_rows", "n_flagged", "precision", "recall")


# Every validation score is tried as the cutoff; gaps are compared as whole numbers.
CUTOFF_APPLY_SQL = "WITH " + BINARY_CTE + """,
v AS (SELECT run_name, dataset, score, sum(label) AS pos, sum(1 - label) AS neg FROM b WHERE val AND label IS NOT NULL GROUP BY ALL),
t AS (SELECT a.run_name, a.dataset, a.score, sum(o.pos) AS P, sum(o.neg) AS N,
        sum(o.pos) FILTER (o.score >= a.score) AS tp, sum(o.neg) FILTER (o.score >= a.score) AS fp
      FROM v a JOIN v o USING (run_name, dataset) GROUP BY ALL),
c AS (SELECT run_name, dataset, score AS cutoff FROM t WHERE P > 0 AND N > 0
      QUALIFY row_number() OVER (PARTITION BY run_name, dataset ORDER BY tp * N - fp * P DESC, score DESC) = 1)
SELECT b.run_name, b.dataset, b.split, c.cutoff, count(*) AS n_rows, count(*) FILTER (score >= cutoff) AS n_flagged,
  count(*) FILTER (score >= cutoff AND label = 1) / nullif(count(label) FILTER (score >= cutoff), 0) AS precision,
  count(*) FILTER (score >= cutoff AND label = 1) / nullif(count(*) FILTER (label = 1), 0) AS recall
FROM b JOIN c USING (run_name, dataset) WHERE regexp_full_match(b.split, 'test(_[0-9]+)?') GROUP BY ALL"""


def latest_scores(rows: DataFrame, value: Column, by: list[str]) -> DataFrame:
    """``value`` of the latest score of every run and example (then of the largest score_id), with the columns ``by``."""
    return rows.groupBy("run_name", "example_id", *by).agg(F.max_by(value, F.struct("scored_at", "score_id")).alias("value"))


def runs_compare(spark: SparkSession, data_dir: str, baseline: str = "bs1024_lr1e-5") -> DataFrame:
    """Every run against ``baseline`` on the validation examples both scored: accuracy gained, and how likely chance is.

    Under chance alone, examples that only one of the two got right fall to
    either with equal probability.
    """
    rows = labelled_scores(spark, data_dir, valid_only=True).filter(is_validation())
    right = cut_lineage(latest_scores(rows, argmax(F.col("logits")) == F.col("label_id"), ["dataset"]))
    base = right.filter(F.col("run_name") == baseline).select("example_id", F.col("value").alias("base"))
    counts = right.filter(F.col("run_name") != baseline).join(base, "example_id").groupBy(*RUN).agg(
        F.count("*").alias("n_shared"), F.count_if(F.col("value") & ~F.col("base")).alias("run_only"),
        F.count_if(~F.col("value") & F.col("base")).alias("baseline_only"))
    return counts.select("*", ((F.col("run_only") - F.col("baseline_only")) / F.col("n_shared")).alias("accuracy_gain"),
                         sign_test(F.col("run_only"), F.col("baseline_only")).alias("p_value"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest gap between the cumulative score distributions of each split and of the run's train split."""
    examples = defined_examples(spark, data_dir).filter(F.col("_reason").isNull() & F.col("_task").isin("binary", "regression"))
    rows = scored_examples(spark, data_dir, examples.select("example_id", "dataset", "split", F.when(F.col("_task") == "binary", 2).otherwise(1).alias("width")))
    rows = rows.filter((F.size("logits") == F.col("width")) & ~has_null_or_nan(F.col("logits")))
    counts = cut_lineage(rows.groupBy(*GROUP, F.element_at("logits", -1).alias("score")).agg(F.count("*").alias("n")))
    own = counts.filter("split <> 'train'").select(*GROUP, "score", "n", F.lit(0).cast("long").alias("n_train"))
    splits = own.select(*GROUP).distinct()
    train = counts.filter("split = 'train'").select(*RUN, "score", F.col("n").alias("n_train"))
    beside = train.join(lookup_side(splits), RUN).select(*GROUP, "score", F.lit(0).cast("long").alias("n"), "n_train")
    both = own.union(beside).groupBy(*GROUP, "score").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))
    merged = running_totals(both, GROUP, ["score"], {"n": F.col("n"), "train": F.col("n_train")})
    sizes = merged.groupBy(*GROUP).agg(F.sum("n").alias("n_rows"), F.sum("n_train").alias("total"))
    gap = F.abs(F.col("cum_n") / F.col("n_rows") - F.try_divide("cum_train", "total"))
    return merged.join(lookup_side(sizes), GROUP).groupBy(*GROUP, "n_rows", "total").agg(F.max(gap).alias("drift")).select(
        *GROUP, "drift", "n_rows", F.col("total").alias("n_train"))


# The share of rows at or below each distinct score, counted pair by pair.
SCORE_DRIFT_SQL = "WITH " + CURRENT_EXAMPLES_CTE + """,
x AS (SELECT s.run_name, c.dataset, c.split, s.logits[-1] AS score
      FROM (SELECT DISTINCT * FROM score_rows) s JOIN current c USING (example_id) JOIN datasets d USING (dataset)
      WHERE """ + VALID_ROW + """ AND len(s.logits) = CASE d.task WHEN 'binary' THEN 2 WHEN 'regression' THEN 1 END
        AND NOT list_bool_or(list_transform(s.logits, lambda x: x IS NULL OR isnan(x)))),
g AS (SELECT run_name, dataset, split, list(score) AS own FROM x GROUP BY ALL),
p AS (SELECT g.run_name, g.dataset, g.split, g.own, t.own AS train FROM g
      LEFT JOIN g t ON g.run_name = t.run_name AND g.dataset = t.dataset AND t.split = 'train' WHERE g.split <> 'train')
SELECT run_name, dataset, split, len(own) AS n_rows, coalesce(len(train), 0) AS n_train,
  list_max(list_transform(list_distinct(list_concat(own, train)), lambda t: abs(
    len(list_filter(own, lambda v: v <= t)) / len(own) - len(list_filter(train, lambda v: v <= t)) / len(train)))) AS drift FROM p"""


def score_bands(spark: SparkSession, data_dir: str, bands: int = BANDS) -> DataFrame:
    """How many rows and positives of each split fall in every band; a run's validation scores fill the bands equally."""
    rows = binary_scores(spark, data_dir).filter("split <> 'train'")
    split = F.struct("split", "n_rows", "n_labelled", "n_positive")
    counts = (rows.groupBy(*GROUP, "score").agg(F.count("*").alias("n_rows"), F.count("label").alias("n_labelled"), F.count_if(F.col("label") == 1).alias("n_positive"))
              .groupBy(*RUN, (-F.col("score")).alias("down"))
              .agg(F.sum(F.when(is_validation(), F.col("n_rows")).otherwise(0)).alias("base"), F.collect_list(split).alias("splits")))
    ranked = running_totals(counts, RUN, ["down"], {"base": F.col("base")})
    sizes = ranked.groupBy(*RUN).agg(F.sum("base").alias("size")).filter("size > 0")
    band = F.least(F.lit(bands), F.floor(F.lit(bands) * (F.col("cum_base") - F.col("base")) / F.col("size")) + 1).cast("int")
    filled = cut_lineage(ranked.join(lookup_side(sizes), RUN).select(*RUN, band.alias("band"), F.inline("splits"))
                         .groupBy(*GROUP, "band").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_labelled", "n_positive")]))
    every = filled.select(*GROUP).distinct().select(*GROUP, F.explode(F.sequence(F.lit(1), F.lit(bands))).alias("band"))
    whole = Window.partitionBy(*GROUP)
    caught = F.sum("n_positive").over(whole.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return every.join(filled, [*GROUP, "band"], "left").fillna(0).select(
        *GROUP, "band", "n_rows", "n_labelled", "n_positive", F.try_divide("n_positive", "n_labelled").alias("positive_rate"),
        F.try_divide(caught, F.sum("n_positive").over(whole)).alias("captured"))


SCORE_BANDS_SQL = "WITH " + BINARY_CTE + """,
v AS (SELECT run_name, dataset, list(score) AS base FROM b WHERE val GROUP BY ALL),
p AS (SELECT b.*, 1 + least(9, 10 * len(list_filter(v.base, lambda s: s > b.score)) // len(v.base)) AS band
      FROM b JOIN v USING (run_name, dataset) WHERE b.split <> 'train'),
e AS (SELECT DISTINCT run_name, dataset, split, unnest(range(1, 11)) AS band FROM p),
c AS (SELECT e.run_name, e.dataset, e.split, e.band, count(p.score_id) AS n_rows, count(p.label) AS n_labelled,
        count(*) FILTER (p.label = 1) AS n_positive
      FROM e LEFT JOIN p USING (run_name, dataset, split, band) GROUP BY ALL)
SELECT *, n_positive / nullif(n_labelled, 0) AS positive_rate, sum(n_positive) OVER (PARTITION BY run_name, dataset, split ORDER BY band)
  / nullif(sum(n_positive) OVER (PARTITION BY run_name, dataset, split), 0) AS captured FROM c"""


def _margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """``binary_rows`` with ``score``, the lead of class 1 over class 0; null unless both logits are finite."""
    finite = (F.size("logits") == 2) & ~F.exists("logits", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    lead = F.get("logits", F.lit(1)) - F.get("logits", F.lit(0))
    return binary_rows(spark, data_dir).withColumn("score", F.when(finite, lead.cast("double")))


def calibration_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and dataset, the probability of a positive as steps over the score, fitted to its validation rows."""
    return fit_calibration(_margins(spark, data_dir).filter(is_validation() & F.col("score").isNotNull()), RUN)


def calibrate_scores(spark: SparkSession, data_dir: str, steps: DataFrame | None = None) -> DataFrame:
    """Every score row of a test set with its calibrated probability, by the given ``steps`` or newly fitted ones."""
    fitted = cut_lineage(calibration_steps(spark, data_dir) if steps is None else steps)
    scores = _margins(spark, data_dir).filter(is_test()).select("score_id", "run_name", "example_id", "dataset", "split", "score")
    return apply_calibration(scores, fitted, RUN).select(*scores.columns, "probability")


def write_calibration(spark: SparkSession, data_dir: str, out: str) -> None:
    """Save the fit of every run and dataset at ``out``; later test sets are read with it by ``calibrate_scores``."""
    write_table(calibration_steps(spark, data_dir), out)


def auc_change_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split's AUC against that of the run's first validation set, and whether the change is beyond chance.

    A row's standing is the share of the other class that it is ranked
    correctly against; the spread of standings gives the error of an AUC.
    """
    rows = binary_scores(spark, data_dir).filter((F.col("split") != "train") & F.col("label").isNotNull())
    latest = latest_scores(rows, F.struct("score", "label"), ["dataset", "split"]).select(*GROUP, "value.*")
    spread = cut_lineage(M.auc_with_error(latest, GROUP))
    first = F.when(F.col("split") == "validation_0", 0).when(F.col("split") == "validation", 1)
    base = spread.filter(first.isNotNull()).groupBy(*RUN).agg(F.min_by(F.struct("split", "auc", "variance"), first).alias("base"))
    change = F.col("auc") - F.col("base.auc")
    error = F.sqrt(F.col("variance") + F.col("base.variance"))
    return spread.join(lookup_side(base), RUN).filter((F.col("split") != F.col("base.split")) & error.isNotNull()).select(
        *GROUP, "auc", F.col("base.auc").alias("base_auc"), change.alias("auc_change"), error.alias("std_error"),
        (F.abs(change) > BEYOND_CHANCE * error).alias("beyond_chance"))


# Standings by comparing every row with all rows of the other class.
AUC_CHANGE_TEST_SQL = "WITH " + BINARY_CTE + """,
l AS (SELECT * FROM b WHERE label IS NOT NULL AND split <> 'train'
      QUALIFY row_number() OVER (PARTITION BY run_name, example_id ORDER BY scored_at DESC, score_id DESC) = 1),
s AS (SELECT a.run_name, a.dataset, a.split, a.score_id, a.label, avg(CASE WHEN a.score = o.score THEN 0.5
        WHEN (a.score > o.score) = (a.label = 1) THEN 1.0 ELSE 0.0 END) AS standing
      FROM l a JOIN l o ON a.run_name = o.run_name AND a.dataset = o.dataset AND a.split = o.split AND a.label <> o.label GROUP BY ALL),
u AS (SELECT run_name, dataset, split, avg(standing) FILTER (label = 1) AS auc, count(*) FILTER (label = 1) AS P, count(*) FILTER (label = 0) AS N,
        var_samp(standing) FILTER (label = 1) / count(*) FILTER (label = 1) + var_samp(standing) FILTER (label = 0) / count(*) FILTER (label = 0) AS v
      FROM s GROUP BY ALL),
f AS (SELECT run_name, dataset, CASE WHEN bool_or(split = 'validation_0') THEN 'validation_0' ELSE 'validation' END AS first FROM l GROUP BY ALL)
SELECT u.run_name, u.dataset, u.split, u.auc, o.auc AS base_auc, u.auc - o.auc AS auc_change, sqrt(u.v + o.v) AS std_error,
  abs(u.auc - o.auc) > 1.96 * sqrt(u.v + o.v) AS beyond_chance
FROM u JOIN f USING (run_name, dataset) JOIN u o ON o.run_name = u.run_name AND o.dataset = u.dataset AND o.split = f.first
WHERE u.split <> f.first AND least(u.P, u.N, o.P, o.N) >= 2"""


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes each run takes for which on its validation sets, with the share of the label and of the prediction."""
    names = datasets(spark, data_dir).filter("label_names is not null").select(
        "dataset", F.array_sort(F.array_distinct("label_names")).alias("names"))
    examples = defined_examples(spark, data_dir).filter(
        F.col("_reason").isNull() & F.col("_task").isin("binary", "multiclass") & F.col("norm_label").isNotNull() & is_validation())
    named = examples.select("example_id", "dataset", "split", F.col("norm_label").alias("label")).join(lookup_side(names), "dataset")
    rows = scored_examples(spark, data_dir, named).filter((F.size("logits") == F.size("names")) & ~has_null_or_nan(F.col("logits")))
    cells = rows.groupBy(*GROUP, "label", F.get("names", argmax(F.col("logits"))).alias("predicted")).agg(F.count("*").alias("n_rows"))
    return cells.select("*", *[(F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*GROUP, c))).alias(f"{c}_share") for c in ("label", "predicted")])


CONFUSION_REPORT_SQL = "WITH " + LABELLED_CTE + """,
c AS (SELECT s.run_name, e.dataset, e.split, e.norm_label AS label,
        list_sort(list_distinct(d.label_names))[list_position(s.logits, list_max(s.logits))] AS predicted, count(*) AS n_rows
      FROM (SELECT DISTINCT * FROM score_rows) s JOIN encoded e USING (example_id) JOIN datasets d USING (dataset)
      WHERE e.valid AND e.norm_label IS NOT NULL AND (e.split LIKE '%validation%' OR e.split = 'dev')
        AND len(s.logits) = len(list_distinct(d.label_names)) AND NOT list_bool_or(list_transform(s.logits, lambda x: x IS NULL OR isnan(x)))
      GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY run_name, dataset, split, label) AS label_share,
  n_rows / sum(n_rows) OVER (PARTITION BY run_name, dataset, split, predicted) AS predicted_share FROM c"""
