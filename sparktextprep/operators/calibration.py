"""Calibration of scores: the never-decreasing step function that fits 0/1 labels with the least squares.

Neighbouring scores are pooled while a lower one has the larger share of
positives. Pooling may start anywhere, so every range partition pools its own
scores first. What is left of n rows are at most about n^(2/3) blocks, few
enough for one task per group to finish.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktextprep.operators.metrics import score_counts
from sparktextprep.operators.ordering import running_totals
from sparktextprep.session import cut_lineage

Block = tuple[float, int, int]


def pool(blocks: list[Block], further: Iterable[Block]) -> None:
    """Append ``further`` blocks (lowest score, positives, rows) of rising score, so that shares of positives rise too."""
    for low, positive, n in further:
        while blocks and blocks[-1][1] * n >= positive * blocks[-1][2]:
            low, p, m = blocks.pop()
            positive, n = positive + p, n + m
        blocks.append((low, positive, n))


def fit_calibration(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """The fit of every group as steps: (group..., step, low, probability).

    ``step`` counts from 1; a step holds from the score ``low`` up to the next
    one. Rows whose label is not 0 or 1 take no part, and a group without
    others has no steps.
    """
    group = list(group)
    counts = score_counts(df, group, score, label).select(
        *group, F.col(score).cast("double").alias("low"), F.col("pos").alias("positive"), (F.col("pos") + F.col("neg")).alias("n"))
    block = ["low", "positive", "n"]

    def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, list[Block]] = {}
        for batch in batches:
            for key, own in batch.groupby(group, sort=False):
                pool(found.setdefault(key, []), zip(*(own[c].tolist() for c in block)))
        for key, blocks in found.items():
            yield pd.DataFrame(blocks, columns=block).assign(**dict(zip(group, key)))[[*group, *block]]

    def finish(key: tuple, ranges: pd.DataFrame) -> pd.DataFrame:
        blocks: list[Block] = []
        pool(blocks, zip(*(ranges.sort_values("low")[c].tolist() for c in block)))
        steps = pd.DataFrame({"step": range(1, len(blocks) + 1), "low": [b[0] for b in blocks], "probability": [b[1] / b[2] for b in blocks]})
        return steps.assign(**dict(zip(group, key)))[[*group, "step", "low", "probability"]]

    types = dict(counts.dtypes)
    keys = ", ".join(f"`{c}` {types[c]}" for c in group)
    ranges = cut_lineage(counts).repartitionByRange(*group, "low").sortWithinPartitions(*group, "low")
    pooled = ranges.mapInPandas(pool_ranges, f"{keys}, low double, positive long, n long")
    return pooled.groupBy(*group).applyInPandas(finish, f"{keys}, step long, low double, probability double")


def apply_calibration(scores: DataFrame, steps: DataFrame, group: Sequence[str], score: str = "score") -> DataFrame:
    """``scores`` with ``probability``: that of the step its score falls in; the first step also takes all lower scores.

    It is null for a null score and for a group without ``steps``.
    """
    group = list(group)
    starts = steps.select(*group, F.col("low").alias("_at"), F.lit(0).alias("_asked"), F.lit(1).alias("_start"))
    asked = scores.filter(F.col(score).isNotNull()).select(*group, F.col(score).alias("_at"), F.lit(1), F.lit(0)).distinct()
    passed = running_totals(starts.union(asked), group, ["_at", "_asked"], {"start": F.col("_start")}).filter("_asked = 1")
    found = passed.select(*group, F.col("_at").alias(score), F.greatest("cum_start", F.lit(1)).alias("step"))
    return scores.join(found.join(steps.drop("low"), [*group, "step"]).drop("step"), [*group, score], "left")
