"""Model scoring hooks and answer-level losses."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktextprep.functions.arrays import logsumexp


def batch_score(df: DataFrame, model, columns: list[str], keep: list[str],
                schema: str = "logits array<double>") -> DataFrame:
    """Run ``model`` over Arrow batches of ``columns`` and append its output columns.

    ``model`` is any picklable object with ``predict(pandas.DataFrame) ->
    pandas.DataFrame``; it is shipped once per executor as a broadcast and
    called once per batch (``mapInPandas``), never per row. The label
    column is not passed to the model.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)
    out_fields = T._parse_datatype_string(schema)
    in_schema = df.select(*keep, *columns).schema
    full = T.StructType([f for f in in_schema.fields if f.name in keep] + list(out_fields.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for pdf in batches:
            scored = m.predict(pdf[columns])
            yield pd.concat([pdf[keep].reset_index(drop=True), scored.reset_index(drop=True)], axis=1)

    return df.select(*keep, *columns).mapInPandas(run, full)


def span_loss(start_logits: Column, end_logits: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """(loss, used) for extractive spans: mean of start and end cross-entropy.

    Positions are clamped to [0, n]; position n (outside the sequence) is
    ignored. A row counts when at least one of its positions is used; its
    loss averages the used ends' cross-entropy over two, as the usual span
    objective does with ignored positions.
    """
    n = F.size(start_logits)
    s = F.least(F.greatest(start, F.lit(0)), n)
    e = F.least(F.greatest(end, F.lit(0)), n)
    ce_s = F.when(s < n, logsumexp(start_logits) - F.element_at(start_logits, s + 1))
    ce_e = F.when(e < n, logsumexp(end_logits) - F.element_at(end_logits, e + 1))
    return ce_s, ce_e


def choice_pick(df: DataFrame, question: str, choice: str, score: str) -> DataFrame:
    """The highest-scoring choice per question (ties to the smaller choice)."""
    return df.groupBy(question).agg(F.min(F.struct((-F.col(score)).alias("_s"), F.col(choice).alias("_c"))).alias("_b")).select(
        question, F.col("_b._c").alias("picked"))

