"""Prediction jobs: logits of test splits turned into prediction columns and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import argmax, has_nan, softmax
from sparktextprep.operators.ordering import ordinals
from sparktextprep.plans.inputs import current_examples, datasets, scored_examples
from sparktextprep.plans.sql_parts import CURRENT_EXAMPLES_CTE

GROUP = ["run_name", "dataset", "split"]


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct score rows of current test examples with the task and the sorted saved label list."""
    cur = current_examples(spark, data_dir).filter((F.col("split") == "test") | F.col("split").startswith("test_"))
    defs = datasets(spark, data_dir).select("dataset", F.col("task").alias("_task"),
                                            F.array_sort("label_names").alias("_names"))
    ex = cur.select("example_id", "dataset", "split").join(defs, "dataset")
    return scored_examples(spark, data_dir, ex)


def predictions(scored: DataFrame) -> DataFrame:
    """prediction / prediction_label / prediction_prob by task; null for NaN or wrongly sized logits."""
    x = F.col("logits")
    n = F.when(F.col("_task") == "regression", F.lit(1)).otherwise(F.size("_names"))
    ok = ~has_nan(x) & (F.size(x) == n)
    probs = softmax(x)
    binary = F.col("_task") == "binary"
    multi = F.col("_task") == "multiclass"
    regression = F.col("_task") == "regression"
    pred = (F.when(ok & binary, F.element_at(probs, 2))
            .when(ok & regression, F.element_at(x, 1).cast("double")))
    label = F.when(ok & multi, F.element_at("_names", argmax(x) + 1))
    prob = F.when(ok & multi, F.array_max(probs))
    name = F.when(ok & (binary | multi), F.element_at("_names", argmax(x) + 1))
    return scored.select("score_id", "run_name", "example_id", "dataset", "split", "_task",
                         pred.alias("prediction"), label.alias("prediction_label"), prob.alias("prediction_prob"),
                         name.alias("_class_name"))


def predict_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction columns of every distinct score row of a test split; labels are not output."""
    return predictions(test_scores(spark, data_dir)).select(
        "score_id", "run_name", "example_id", "dataset", "split", "prediction", "prediction_label", "prediction_prob")


def write_predictions(df: DataFrame, path: str) -> None:
    """One CSV file with header per run, dataset and test split (one folder each).

    Rows are shuffled by (run, dataset, split) first, so each test set is
    written by one task into one file.
    """
    (df.repartition(*GROUP).write.mode("errorifexists").partitionBy(*GROUP)
     .option("header", True).csv(path))


def numbered_lines(values: DataFrame, order: list[str]) -> DataFrame:
    """'index<TAB>value' lines per run, dataset and split, index from 0 in ``order``; a null ``value`` is written as null."""
    text = F.coalesce(F.col("value").cast("string"), F.lit("null"))
    numbered = ordinals(values.select(*GROUP, *order, text.alias("_v")), GROUP, order, "index")
    return numbered.select(*GROUP, F.col("index").cast("long"),
                           F.concat_ws("\t", F.col("index").cast("string"), F.col("_v")).alias("line"))


def prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every run, dataset and test split, in (example_id, score_id) order.

    Rows with several labels are written by ``numbered_lines`` over ``multilabel.predicted_tags``.
    """
    pred = predictions(test_scores(spark, data_dir))
    value = (F.when(F.col("_task") == "regression", F.format_string("%.3f", F.col("prediction")))
             .otherwise(F.col("_class_name")))
    return numbered_lines(pred.withColumn("value", value), ["example_id", "score_id"])


def write_prediction_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction text lines of every run, dataset and test split."""
    return prediction_lines(spark, data_dir)


def write_prediction_files(lines: DataFrame, path: str) -> None:
    """One text file with the header 'index<TAB>prediction' per run, dataset and split, lines in index order."""
    body = lines.select(*GROUP, F.col("index"), F.regexp_extract("line", r"^[^\t]*\t(.*)$", 1).alias("prediction"))
    (body.repartition(*GROUP).sortWithinPartitions(*GROUP, "index").write.mode("errorifexists").partitionBy(*GROUP)
     .option("header", True).option("sep", "\t").option("quote", "").option("escapeQuotes", False).csv(path))


# Distinct score rows of test splits with their task's prediction columns.
_PREDICTED_CTE = CURRENT_EXAMPLES_CTE + """,
t AS (SELECT c.example_id, c.dataset, c.split, d.task, list_sort(d.label_names) AS names
      FROM current c JOIN datasets d USING (dataset) WHERE c.split = 'test' OR starts_with(c.split, 'test_')),
j AS (SELECT s.score_id, s.run_name, s.example_id, t.dataset, t.split, t.task, t.names, s.logits,
        list_bool_or(list_transform(s.logits, lambda x: isnan(x))) AS nan
      FROM (SELECT DISTINCT * FROM score_rows) s JOIN t USING (example_id)),
k AS (SELECT *, NOT nan AND len(logits) = CASE WHEN task = 'regression' THEN 1 ELSE len(names) END AS ok,
        list_transform(logits, lambda x: exp(x - list_max(logits))) AS e FROM j),
p AS (SELECT score_id, run_name, example_id, dataset, split, task,
        CASE WHEN ok AND task = 'binary' THEN e[2] / list_sum(e)
             WHEN ok AND task = 'regression' THEN CAST(logits[1] AS DOUBLE) END AS prediction,
        CASE WHEN ok AND task = 'multiclass' THEN names[list_position(logits, list_max(logits))] END AS prediction_label,
        CASE WHEN ok AND task = 'multiclass' THEN list_max(e) / list_sum(e) END AS prediction_prob,
        CASE WHEN ok AND task IN ('binary', 'multiclass') THEN names[list_position(logits, list_max(logits))] END AS class_name
      FROM k)"""

PREDICT_ONLY_SQL = "WITH " + _PREDICTED_CTE + """
SELECT score_id, run_name, example_id, dataset, split, prediction, prediction_label, prediction_prob FROM p"""

WRITE_PREDICTION_TEXT_SQL = "WITH " + _PREDICTED_CTE + """,
v AS (SELECT run_name, dataset, split, example_id, score_id,
        coalesce(CASE WHEN task = 'regression' THEN printf('%.3f', prediction) ELSE class_name END, 'null') AS v FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY run_name, dataset, split ORDER BY example_id, score_id) - 1 AS i FROM v)
SELECT run_name, dataset, split, CAST(i AS BIGINT) AS index, CAST(i AS VARCHAR) || chr(9) || v AS line FROM n"""
