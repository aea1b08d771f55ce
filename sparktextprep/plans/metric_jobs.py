"""Evaluation jobs over scored examples: per (run_name, dataset, split)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import argmax, has_nan, sigmoid, softmax, threshold_hot
from sparktextprep.operators import metrics as M
from sparktextprep.plans.inputs import labelled_scores, scored_examples
from sparktextprep.plans.sql_parts import CURRENT_EXAMPLES_CTE, DUCK_BLANK, LABELLED_CTE, NUMBER, VALID_ROW
from sparktextprep.sources.tables import read_table

GROUP = ["run_name", "dataset", "split"]


def _binary_scores(spark: SparkSession, data_dir: str, valid_only: bool = False) -> DataFrame:
    """Class-1 logits of binary datasets; a third label that an evaluation split may hold takes no part."""
    rows = labelled_scores(spark, data_dir, valid_only, tasks=("binary",)).filter(F.col("label_id").isin(0, 1))
    return rows.select(*GROUP, F.element_at("logits", 2).alias("score"), F.col("label_id").alias("label"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose first largest logit is the label id."""
    return M.argmax_accuracy(labelled_scores(spark, data_dir), GROUP)


ACCURACY_SQL = "WITH " + LABELLED_CTE + """
SELECT run_name, dataset, split,
  avg(CASE WHEN list_position(logits, list_max(logits)) - 1 = label_id THEN 1.0 ELSE 0.0 END) AS accuracy,
  count(*) AS n_rows
FROM scored GROUP BY ALL"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-aware ROC AUC of the class-1 logit for binary datasets."""
    return M.roc_auc(_binary_scores(spark, data_dir), GROUP)


# Tie-aware AUC as positive-negative pair counting per distinct score.
ROC_AUC_SQL = "WITH " + LABELLED_CTE + """,
b AS (SELECT run_name, dataset, split, logits[2] AS score, label_id AS label FROM scored WHERE task = 'binary' AND label_id IN (0, 1)),
c AS (SELECT run_name, dataset, split, score, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, dataset, split ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT run_name, dataset, split,
  CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.0
       ELSE sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
  CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM r GROUP BY ALL"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned ROC AUC within 0.001 of the exact value, no sort over rows."""
    return M.roc_auc_binned(_binary_scores(spark, data_dir), GROUP)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ks_statistic(_binary_scores(spark, data_dir), GROUP)


KS_STATISTIC_SQL = "WITH " + LABELLED_CTE + """,
b AS (SELECT run_name, dataset, split, logits[2] AS score, label_id AS label FROM scored WHERE task = 'binary' AND label_id IN (0, 1)),
c AS (SELECT run_name, dataset, split, score, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
        sum(pos) OVER (PARTITION BY run_name, dataset, split) AS P, sum(neg) OVER (PARTITION BY run_name, dataset, split) AS N
      FROM c WINDOW w AS (PARTITION BY run_name, dataset, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_name, dataset, split, greatest(max(cp / P - cn / N), 0.0) AS ks
FROM r WHERE P > 0 AND N > 0 GROUP BY ALL"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_points(_binary_scores(spark, data_dir), GROUP)


ROC_CURVE_POINTS_SQL = "WITH " + LABELLED_CTE + """,
b AS (SELECT run_name, dataset, split, logits[2] AS score, label_id AS label FROM scored WHERE task = 'binary' AND label_id IN (0, 1)),
c AS (SELECT run_name, dataset, split, score, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, row_number() OVER w AS pt,
        sum(pos) OVER (PARTITION BY run_name, dataset, split) AS P, sum(neg) OVER (PARTITION BY run_name, dataset, split) AS N
      FROM c WINDOW w AS (PARTITION BY run_name, dataset, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_name, dataset, split, CAST(pt AS INTEGER) AS point, CAST(score AS DOUBLE) AS threshold, cp / P AS tpr, cn / N AS fpr
FROM r WHERE P > 0 AND N > 0
UNION ALL
SELECT DISTINCT run_name, dataset, split, 0, CAST('inf' AS DOUBLE), 0.0, 0.0 FROM r WHERE P > 0 AND N > 0"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_precision(_binary_scores(spark, data_dir), GROUP)


AVERAGE_PRECISION_SQL = "WITH " + LABELLED_CTE + """,
b AS (SELECT run_name, dataset, split, logits[2] AS score, label_id AS label FROM scored WHERE task = 'binary' AND label_id IN (0, 1)),
c AS (SELECT run_name, dataset, split, score, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, sum(pos) OVER (PARTITION BY run_name, dataset, split) AS P
      FROM c WINDOW w AS (PARTITION BY run_name, dataset, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_name, dataset, split, sum(pos / P * cp / (cp + cn)) AS ap FROM r WHERE P > 0 GROUP BY ALL"""


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro one-vs-rest AUC of softmax probabilities for datasets with more than two classes."""
    rows = labelled_scores(spark, data_dir, tasks=("multiclass",)).filter(
        (F.col("n_classes") > 2) & (F.size("logits") == F.col("n_classes"))
    )
    probs = rows.select(*GROUP, "label_id", softmax(F.col("logits")).alias("p"))
    per_class = probs.select(*GROUP, F.posexplode("p").alias("cls", "score"), "label_id").select(
        *GROUP, "cls", "score", (F.col("label_id") == F.col("cls")).cast("int").alias("label")
    )
    aucs = M.roc_auc(per_class, [*GROUP, "cls"], single_class=None)
    return aucs.groupBy(*GROUP).agg(
        F.avg("auc").alias("auc"),
        F.count("auc").cast("int").alias("n_classes_used"),
    )


# Per class, tie-aware AUC of its softmax probability; mean over classes with both outcomes.
ROC_AUC_OVR_SQL = "WITH " + LABELLED_CTE + """,
m AS (SELECT run_name, dataset, split, label_id, list_transform(logits, lambda x: exp(x - list_max(logits))) AS e
      FROM scored WHERE task = 'multiclass' AND n_classes > 2 AND len(logits) = n_classes),
cells AS (SELECT run_name, dataset, split, label_id, unnest(e) / list_sum(e) AS score,
          generate_subscripts(e, 1) - 1 AS cls FROM m),
c AS (SELECT run_name, dataset, split, cls, score, sum(CASE WHEN label_id = cls THEN 1 ELSE 0 END) AS pos,
        sum(CASE WHEN label_id = cls THEN 0 ELSE 1 END) AS neg FROM cells GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, dataset, split, cls ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c),
a AS (SELECT run_name, dataset, split, cls,
        CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
             ELSE sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM r GROUP BY ALL)
SELECT run_name, dataset, split, avg(auc) AS auc, CAST(count(auc) AS INTEGER) AS n_classes_used FROM a GROUP BY ALL"""


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro F1 of 'logit > 0' against one-hot labels and macro F1 of argmax predictions."""
    rows = labelled_scores(spark, data_dir)
    tp, fp, fn = M.one_hot_cells(F.col("logits"), F.col("label_id"))
    micro = rows.groupBy(*GROUP).agg(
        M.micro_f1(F.sum(tp).cast("double"), F.sum(fp).cast("double"), F.sum(fn).cast("double")).alias("micro_f1")
    )
    macro = M.macro_f1(rows, GROUP)
    return micro.join(macro, GROUP)


F1_SCORES_SQL = "WITH " + LABELLED_CTE + """,
cells AS (SELECT run_name, dataset, split, unnest(logits) AS x, generate_subscripts(logits, 1) - 1 AS j, label_id FROM scored),
micro AS (SELECT run_name, dataset, split,
  sum(CASE WHEN x > 0 AND j = label_id THEN 1 ELSE 0 END) AS tp,
  sum(CASE WHEN x > 0 AND j <> label_id THEN 1 ELSE 0 END) AS fp,
  sum(CASE WHEN NOT (x > 0) AND j = label_id THEN 1 ELSE 0 END) AS fn FROM cells GROUP BY ALL),
pred AS (SELECT run_name, dataset, split, list_position(logits, list_max(logits)) - 1 AS p, label_id AS y, n_classes FROM scored),
cls AS (SELECT run_name, dataset, split, p, y, unnest(range(n_classes)) AS k FROM pred),
pc AS (SELECT run_name, dataset, split, k,
  sum(CASE WHEN p = k AND y = k THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN p = k AND y <> k THEN 1 ELSE 0 END) AS fp,
  sum(CASE WHEN p <> k AND y = k THEN 1 ELSE 0 END) AS fn FROM cls GROUP BY ALL),
macro AS (SELECT run_name, dataset, split,
  avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END) AS macro_f1 FROM pc GROUP BY ALL)
SELECT m.run_name, m.dataset, m.split,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS micro_f1, a.macro_f1
FROM micro m JOIN macro a USING (run_name, dataset, split)"""


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax cross-entropy and mean per-cell binary cross-entropy."""
    rows = labelled_scores(spark, data_dir).filter(F.size("logits") == F.col("n_classes"))
    return rows.groupBy(*GROUP).agg(
        F.avg(M.cross_entropy(F.col("logits"), F.col("label_id"))).alias("ce"),
        (F.sum(M.binary_cross_entropy(F.col("logits"), F.col("label_id"))) / F.sum(F.size("logits"))).alias("bce"),
        F.count(F.lit(1)).alias("n_rows"),
    )


CROSS_ENTROPY_LOSS_SQL = "WITH " + LABELLED_CTE + """,
s AS (SELECT * FROM scored WHERE len(logits) = n_classes),
cells AS (SELECT run_name, dataset, split, score_id, unnest(logits) AS x, generate_subscripts(logits, 1) - 1 AS j,
          label_id, list_max(logits) AS m FROM s),
per AS (SELECT run_name, dataset, split, score_id,
  max(m) + ln(sum(exp(x - m))) - max(CASE WHEN j = label_id THEN x END) AS ce,
  sum(greatest(x, 0) - x * CASE WHEN j = label_id THEN 1.0 ELSE 0.0 END + ln(1 + exp(-abs(x)))) AS b, count(*) AS c
  FROM cells GROUP BY ALL)
SELECT run_name, dataset, split, avg(ce) AS ce, sum(b) / sum(c) AS bce, count(*) AS n_rows FROM per GROUP BY ALL"""


def classification_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's configured metric per run and evaluation split, as a long table."""
    return configured_metrics(labelled_scores(spark, data_dir, valid_only=True).filter(
        F.col("split").contains("validation") | (F.col("split") == "dev")))


def configured_metrics(rows: DataFrame) -> DataFrame:
    """The metrics that the datasets of labelled score ``rows`` ask for, per run, dataset and split.

    accuracy; auc (binary: class-1 logit, plus ks; multiclass: macro
    one-vs-rest on softmax); ks (binary only). One-class groups: auc 0.0
    and no ks.
    """
    sizes = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows"))
    acc = M.argmax_accuracy(rows.filter(F.col("_metric") == "accuracy"), GROUP).select(
        *GROUP, F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")
    )
    binary = rows.filter(F.col("_metric").isin("auc", "ks") & (F.col("_task") == "binary") & F.col("label_id").isin(0, 1)).select(
        *GROUP, "_metric", F.element_at("logits", 2).alias("score"), F.col("label_id").alias("label")
    )
    auc_b = M.roc_auc(binary.filter(F.col("_metric") == "auc"), GROUP).select(
        *GROUP, F.lit("auc").alias("metric"), F.col("auc").alias("value")
    )
    ks_b = M.ks_statistic(binary, GROUP).select(*GROUP, F.lit("ks").alias("metric"), F.col("ks").alias("value"))
    multi = rows.filter((F.col("_metric") == "auc") & (F.col("_task") == "multiclass"))
    per_class = multi.select(*GROUP, "label_id", "n_classes", F.posexplode_outer(softmax(F.col("logits"))).alias("cls", "score"))
    per_class = per_class.filter(F.col("cls").isNotNull() & (F.col("cls") < F.col("n_classes"))).select(
        *GROUP, "cls", "score", (F.col("label_id") == F.col("cls")).cast("int").alias("label")
    )
    ovr = M.roc_auc(per_class, [*GROUP, "cls"], single_class=None).groupBy(*GROUP).agg(
        F.coalesce(F.avg("auc"), F.lit(0.0)).alias("value")
    ).select(*GROUP, F.lit("auc").alias("metric"), "value")
    long = acc.unionByName(auc_b).unionByName(ks_b).unionByName(ovr)
    return long.join(sizes, GROUP).select(*GROUP, "metric", "value", "n_rows")


# Valid evaluation rows; accuracy, binary AUC (0.0 for one class), binary KS
# (absent for one class) and macro one-vs-rest AUC by each dataset's metric.
CLASSIFICATION_EVALUATE_SQL = "WITH " + LABELLED_CTE + """,
ev AS (SELECT * FROM scored WHERE valid AND (split LIKE '%validation%' OR split = 'dev')),
group_sizes AS (SELECT run_name, dataset, split, count(*) AS n_rows FROM ev GROUP BY ALL),
acc AS (SELECT run_name, dataset, split, 'accuracy' AS metric,
          avg(CASE WHEN list_position(logits, list_max(logits)) - 1 = label_id THEN 1.0 ELSE 0.0 END) AS value
        FROM ev WHERE metric_name = 'accuracy' GROUP BY ALL),
b AS (SELECT run_name, dataset, split, metric_name, logits[2] AS score, label_id AS label
      FROM ev WHERE metric_name IN ('auc', 'ks') AND task = 'binary' AND label_id IN (0, 1)),
bc AS (SELECT run_name, dataset, split, metric_name, score, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL),
ba AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, dataset, split ORDER BY score
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM bc WHERE metric_name = 'auc'),
auc_b AS (SELECT run_name, dataset, split, 'auc' AS metric,
            CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.0
                 ELSE sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS value FROM ba GROUP BY ALL),
kc AS (SELECT run_name, dataset, split, score, sum(pos) AS pos, sum(neg) AS neg FROM bc GROUP BY ALL),
kr AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY run_name, dataset, split) AS P, sum(neg) OVER (PARTITION BY run_name, dataset, split) AS N
       FROM kc WINDOW w AS (PARTITION BY run_name, dataset, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks_b AS (SELECT run_name, dataset, split, 'ks' AS metric, greatest(max(cp / P - cn / N), 0.0) AS value
         FROM kr WHERE P > 0 AND N > 0 GROUP BY ALL),
mm AS (SELECT run_name, dataset, split, label_id, n_classes, list_transform(logits, lambda x: exp(x - list_max(logits))) AS e
       FROM ev WHERE metric_name = 'auc' AND task = 'multiclass'),
mcells AS (SELECT run_name, dataset, split, label_id, n_classes, unnest(e) / list_sum(e) AS score,
           generate_subscripts(e, 1) - 1 AS cls FROM mm),
mc AS (SELECT run_name, dataset, split, cls, score, sum(CASE WHEN label_id = cls THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label_id = cls THEN 0 ELSE 1 END) AS neg FROM mcells WHERE cls < n_classes GROUP BY ALL),
mr AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, dataset, split, cls ORDER BY score
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM mc),
ma AS (SELECT run_name, dataset, split, cls,
         CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
              ELSE sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM mr GROUP BY ALL),
ovr AS (SELECT run_name, dataset, split, 'auc' AS metric, coalesce(avg(auc), 0.0) AS value FROM ma GROUP BY ALL),
long AS (SELECT * FROM acc UNION ALL SELECT * FROM auc_b UNION ALL SELECT * FROM ks_b UNION ALL SELECT * FROM ovr)
SELECT l.run_name, l.dataset, l.split, l.metric, l.value, s.n_rows FROM long l JOIN group_sizes s USING (run_name, dataset, split)"""


def merged_class_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-class datasets scored as class 0 against classes 1 to 3."""
    rows = labelled_scores(spark, data_dir, valid_only=True, tasks=("multiclass",)).filter(
        (F.col("n_classes") == 4) & (F.col("split").contains("validation") | (F.col("split") == "dev"))
    )
    probs = softmax(F.col("logits"))
    binary = rows.select(*GROUP, "logits", "label_id",
                         F.aggregate(F.slice(probs, 2, 3), F.lit(0.0).cast("double"), lambda a, x: a + x).alias("score"),
                         (F.col("label_id") != 0).cast("int").alias("label"))
    auc = M.roc_auc(binary, GROUP).select(*GROUP, F.col("auc").alias("auc_merged"))
    acc = M.argmax_accuracy(binary, GROUP)
    return auc.join(acc, GROUP).select(*GROUP, "auc_merged", "accuracy", "n_rows")


MERGED_CLASS_EVALUATE_SQL = "WITH " + LABELLED_CTE + """,
ev AS (SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS e FROM scored
       WHERE valid AND task = 'multiclass' AND n_classes = 4 AND (split LIKE '%validation%' OR split = 'dev')),
b AS (SELECT run_name, dataset, split, logits, label_id, list_sum(e[2:4]) / list_sum(e) AS score,
        CASE WHEN label_id <> 0 THEN 1 ELSE 0 END AS label FROM ev),
c AS (SELECT run_name, dataset, split, score, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, dataset, split ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c),
auc AS (SELECT run_name, dataset, split, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.0
          ELSE sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc_merged FROM r GROUP BY ALL),
acc AS (SELECT run_name, dataset, split, count(*) AS n_rows,
          avg(CASE WHEN list_position(logits, list_max(logits)) - 1 = label_id THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM b GROUP BY ALL)
SELECT run_name, dataset, split, auc_merged, accuracy, n_rows FROM auc JOIN acc USING (run_name, dataset, split)"""


def regression_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of logits[0] against the numeric target per run and split."""
    from sparktextprep.plans.prepare_jobs import regression_targets

    ex = regression_targets(spark, data_dir).filter(F.col("target").isNotNull()).select("example_id", "dataset", "split", "target")
    rows = scored_examples(spark, data_dir, ex).filter(~has_nan(F.col("logits")))
    pred = F.element_at("logits", 1)
    return rows.groupBy(*GROUP).agg(
        F.avg(F.pow(pred - F.col("target"), 2)).alias("mse"), F.count(F.lit(1)).alias("n_rows")
    )


REGRESSION_EVALUATE_SQL = "WITH " + CURRENT_EXAMPLES_CTE + """,
r AS (SELECT c.example_id, c.dataset, c.split, regexp_replace(c.label, '^{b}+|{b}+$', '', 'g') AS lab
      FROM current c JOIN datasets d USING (dataset) WHERE d.task = 'regression' AND """ + VALID_ROW + """),
t AS (SELECT example_id, dataset, split, CAST(lab AS DOUBLE) AS target FROM r
      WHERE lab <> '-1' AND regexp_full_match(lab, '""" + NUMBER + """')),
s AS (SELECT DISTINCT * FROM score_rows)
SELECT s.run_name, t.dataset, t.split, avg((s.logits[1] - t.target) ^ 2) AS mse, count(*) AS n_rows
FROM s JOIN t USING (example_id)
WHERE NOT list_bool_or(list_transform(s.logits, lambda x: isnan(x)))
GROUP BY ALL""".replace("{b}", DUCK_BLANK)


def softmax_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax, sigmoid and first arg-max of every distinct score row."""
    scores = read_table(spark, data_dir, "score_rows").dropDuplicates(["score_id"])
    nan = has_nan(F.col("logits"))
    return scores.select(
        "score_id",
        softmax(F.col("logits")).alias("probs"),
        F.when(~nan, sigmoid(F.col("logits"))).alias("sigmoid"),
        argmax(F.col("logits")).alias("argmax"),
    )


SOFTMAX_PROBS_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id) AS rn FROM score_rows) WHERE rn = 1),
f AS (SELECT score_id, logits, list_bool_or(list_transform(logits, lambda x: isnan(x))) AS nan,
        list_transform(logits, lambda x: exp(x - list_max(logits))) AS e FROM s)
SELECT score_id,
  CASE WHEN nan THEN NULL ELSE list_transform(e, lambda v: v / list_sum(e)) END AS probs,
  CASE WHEN nan THEN NULL ELSE list_transform(logits, lambda x: CASE WHEN x >= 0 THEN 1.0 / (1.0 + exp(-x))
                                                                 ELSE exp(x) / (1.0 + exp(x)) END) END AS sigmoid,
  CASE WHEN nan THEN NULL ELSE CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS argmax
FROM f"""


def threshold_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 prediction per logit (above zero) and the number of ones."""
    scores = read_table(spark, data_dir, "score_rows").dropDuplicates(["score_id"])
    hot = threshold_hot(F.col("logits"))
    return scores.select("score_id", hot.alias("hot"),
                         F.aggregate(hot, F.lit(0), lambda a, x: a + x).cast("int").alias("n_on"))


THRESHOLD_HOT_SQL = """
SELECT score_id, list_transform(logits, lambda x: CASE WHEN x > 0 THEN 1 ELSE 0 END) AS hot,
  CAST(list_sum(list_transform(logits, lambda x: CASE WHEN x > 0 THEN 1 ELSE 0 END)) AS INTEGER) AS n_on
FROM (SELECT DISTINCT * FROM score_rows)"""


def mlm_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked-token accuracy and perplexity per run over positions with a label."""
    out = read_table(spark, data_dir, "mlm_outputs").filter(F.col("label_id") != -100)
    return out.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_masked"),
        F.avg((F.col("predicted_id") == F.col("label_id")).cast("double")).alias("masked_accuracy"),
        F.exp(F.avg("token_loss")).alias("perplexity"),
    )


MLM_EVALUATE_SQL = """
SELECT run_name, count(*) AS n_masked, avg(CASE WHEN predicted_id = label_id THEN 1.0 ELSE 0.0 END) AS masked_accuracy,
  exp(avg(token_loss)) AS perplexity
FROM mlm_outputs WHERE label_id <> -100 GROUP BY run_name"""


def ignore_index_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean token loss per run and sequence over the positions with a label; null where a sequence has none."""
    counted = F.when(F.col("label_id") != -100, F.col("token_loss"))
    return read_table(spark, data_dir, "mlm_outputs").groupBy("run_name", "seq_id").agg(
        F.count(counted).alias("n_tokens"), F.avg(counted).alias("loss"))


IGNORE_INDEX_LOSS_SQL = """
SELECT run_name, seq_id, count(token_loss) FILTER (label_id <> -100) AS n_tokens, avg(token_loss) FILTER (label_id <> -100) AS loss
FROM mlm_outputs GROUP BY run_name, seq_id"""
