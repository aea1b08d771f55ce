"""Join sides that are broadcast only under a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage

# Stored bytes up to which a lookup table (vocabulary, label lists, totals per
# group) is broadcast; beyond that the join shuffles both sides, and adaptive
# execution splits skewed keys.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def scanned_bytes(df: DataFrame) -> int:
    """Total size of the tables the plan reads (from Catalyst statistics, no job)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def lookup_side(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is within ``max_bytes``, else unchanged.

    If the tables that its plan reads are within the bound, so is ``df``.
    Otherwise ``df`` is stored and its own size decides: a few totals of a
    large table are still broadcast.
    """
    if scanned_bytes(df) > max_bytes:
        df = cut_lineage(df)
    return F.broadcast(df) if scanned_bytes(df) <= max_bytes else df
