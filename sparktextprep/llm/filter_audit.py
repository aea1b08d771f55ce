"""What each filter of a cleaning chain removes, in every order the filters can run in.

Rows are counted once into cells: how many fail exactly which filters. A
recursive query then extends chains of filters by one unused filter at a time.
Each level joins the cells again and tells from the filters applied so far what
the new one still removes. The work after counting depends on the number of
filters and parts, not on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: ``applied`` holds a bit for each filter that ran before, ``bit`` is the new one's; a cell's ``mask`` has a bit for each filter it fails.
_CHAINS = """
WITH RECURSIVE chain(part, filters, applied, step, {names}) AS (
    SELECT part, '', 0, 0, {zeros} FROM {{cells}}
    UNION ALL
    SELECT c.part, concat(w.filters, w.f.letter), w.applied | w.f.bit, w.step + 1, {counts}
    FROM (SELECT *, explode(filter({letters}, x -> (applied & x.bit) = 0)) AS f FROM chain) w
    JOIN {{cells}} c ON c.part = w.part
)
SELECT part, filters, step, {names} FROM chain WHERE step > 0
"""


def repeats_of_smaller_keys(rows: DataFrame, key: str, content: str) -> DataFrame:
    """``key`` and ``firsts`` for keys that are the smallest of some value of ``content``: the values they are the smallest of.

    Joined back by ``key``, which is spread evenly, so a value that very many
    rows share costs no task more than others.
    """
    return (rows.groupBy(content).agg(F.min(key).alias(key)).dropna(subset=[key])
            .groupBy(key).agg(F.collect_set(content).alias("firsts")))


def _counted(name: str, condition: str) -> str:
    return f"aggregate(c.cells, 0L, (total, x) -> total + if({condition}, x.{name}, 0L))"


def audit_filters(rows: DataFrame, part: str, fails: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """One row per value of ``part``, order of all filters (``filter_order``) and ``step`` from 1.

    ``fails`` has a condition for each filter, named by one letter; null
    counts as passed. Per row of the result: ``kept`` after this step,
    ``removed`` by it, ``redundant`` (fail this filter, but went before),
    ``unique_fails`` (fail this filter only), one column for each of
    ``losses`` (removed rows that meet its condition), and ``shapley``: what
    the step's filter removes, summed over all orders.

    Repeated rows count each; a null part is a part of its own; an empty table
    gives no rows. Other columns of ``rows`` play no part, whatever their
    names. The result has n! * n rows a part for n filters.
    """
    spark = rows.sparkSession
    mask = reduce(lambda a, b: a.bitwiseOR(b), [F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(fails.values())])
    flagged = rows.select(F.col(part).alias("part"), mask.alias("mask"), *[c.alias(f"loss{i}") for i, c in enumerate(losses.values())])
    kinds = [f"loss{i}" for i in range(len(losses))]
    cells = flagged.groupBy("part", "mask").agg(F.count("*").alias("n"), *[F.count_if(k).alias(k) for k in kinds])
    # Parts are told by number in the recursion, so that a null part joins like any other.
    parts = cut_lineage(cells.groupBy(F.col("part").alias("value")).agg(F.collect_list(F.struct("mask", "n", *kinds)).alias("cells"))
                        .withColumn("part", F.monotonically_increasing_id()))
    letters = ", ".join(f"struct('{letter}' AS letter, {1 << i} AS bit)" for i, letter in enumerate(fails))

    new, before = "(x.mask & w.f.bit) <> 0", "(x.mask & w.applied) <> 0"
    counts = {"kept": _counted("n", f"not ({new} or {before})"), "removed": _counted("n", f"{new} and not {before}"),
              "redundant": _counted("n", f"{new} and {before}"), "unique_fails": _counted("n", "x.mask = w.f.bit"),
              **{k: _counted(k, f"{new} and not {before}") for k in kinds}}
    query = _CHAINS.format(letters=f"array({letters})", names=", ".join(counts), zeros=", ".join(["0L"] * len(counts)), counts=", ".join(counts.values()))
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the levels grow with the number of parts
    try:
        steps = cut_lineage(spark.sql(query, cells=parts.select("part", "cells")))
    finally:
        spark.conf.set(_ROW_LIMIT, limit)

    # A chain is the start of every whole order that goes on from it.
    orders = steps.filter(F.col("step") == len(fails)).select("part", F.col("filters").alias("filter_order"))
    starts = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(fails))))).withColumn(
        "filters", F.expr("left(filter_order, step)"))
    whole = starts.join(steps, ["part", "step", "filters"])
    shapley = (whole.groupBy("part", F.expr("right(filters, 1)").alias("letter")).agg(F.sum("removed").alias("shapley")))
    return (whole.withColumn("letter", F.expr("right(filters, 1)")).join(shapley, ["part", "letter"])
            .join(parts.select("part", "value"), "part")
            .select(F.col("value").alias(part), "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    *[F.col(k).alias(name) for k, name in zip(kinds, losses)], "shapley"))
