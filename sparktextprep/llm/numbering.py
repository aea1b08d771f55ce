"""Gapless row numbers per group, however many rows one group holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 200_000


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """``rows`` with column ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt by a hash of the ``order`` columns over cells of about
    ``rows_per_cell`` rows. Each cell numbers its own rows and starts where
    the cells before it end, so no task orders a whole group. Rows that are
    equal in ``order`` take neighbouring numbers in any order. ``rows`` is read
    twice and should be a stored table.
    """
    cells = -(-max(rows.count(), 1) // rows_per_cell)
    dealt = rows.withColumn("_cell", _cell(order, cells))
    sizes = dealt.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_cell").alias("_at"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_cell", "_place", "_group", "_at", "_start"))


def _cell(order: list[str], cells: int) -> Column:
    return F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")
