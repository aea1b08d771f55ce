"""Ordered work without one-task windows: running totals and ordinals.

A window ``partitionBy(group).orderBy(key)`` sends each group to a single
task. :func:`running_totals` instead lets Spark range-partition the (group,
key) order, so that a large group spreads over many partitions, and stores the
result once. Each partition takes its own running sums and adds the totals of
the earlier partitions of the group, from a table of one row per group and
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage


def assign_cells(df: DataFrame, keys: Sequence[str], cells: int | None = None) -> DataFrame:
    """``df``, stored, with ``_cell``: contiguous ranges of the ascending order of ``keys``; equal keys share a cell.

    Spark sets the number of cells unless ``cells`` does. Negate a numeric
    column to order it descending.
    """
    ranged = df.repartitionByRange(cells, *keys) if cells else df.repartitionByRange(*keys)
    return cut_lineage(ranged.withColumn("_cell", F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column],
    *,
    cells: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``cum_<name>`` of ``sums`` in ``order`` per ``group``.

    ``order`` must identify a row within its group when ties would matter
    (ties are then summed in an unspecified but fixed order).
    """
    valued = df.select("*", *[c.alias(f"_v_{k}") for k, c in sums.items()])
    stored = assign_cells(valued, [*group, *order], cells)
    cell = [*group, "_cell"]
    so_far = Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored.select("*", *[F.sum(f"_v_{k}").over(so_far).alias(f"_loc_{k}") for k in sums])
    totals = stored.groupBy(*cell).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*cell, *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums])
    return local.join(offsets, cell).select(*df.columns, *[(F.col(f"_o_{k}") + F.col(f"_loc_{k}")).alias(f"cum_{k}") for k in sums])


def ordinals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "ordinal",
    *,
    cells: int | None = None,
) -> DataFrame:
    """Add a 0-based position ``name`` of each row in ``order`` within ``group``."""
    out = running_totals(df, group, order, {"_n": F.lit(1)}, cells=cells)
    return out.withColumn(name, (F.col("cum__n") - 1).cast("long")).drop("cum__n")
