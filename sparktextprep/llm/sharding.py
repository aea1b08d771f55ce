"""Shards of nearly equal bytes, by histogram sort.

Rows have a 60-bit sort key. The bytes below candidate key boundaries are
counted exactly over all partitions; a boundary that is still too coarse is
refined between the two candidates around it, until every splitter is within
the tolerance. Only then do rows move, once, to their shard.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.llm.numbering import number_rows
from sparktextprep.session import cut_lineage

KEY_BITS = 60
PROBE_BITS = 10
TIE_BITS = 22


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text``, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def sort_key(text: Column, *ids: Column) -> Column:
    """Equal texts lie side by side; the low bits tell copies of one text apart, so that a large group can be cut."""
    group = F.xxhash64(text).bitwiseAND(F.lit((1 << (KEY_BITS - TIE_BITS)) - 1))
    tie = F.xxhash64(*ids, text).bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    return F.shiftleft(group, TIE_BITS).bitwiseOR(tie)


def find_splitters(rows: DataFrame, shards: int, key: str, size: str, tolerance: float = 0.001) -> list[int]:
    """The ``shards - 1`` keys at which ``rows``, in key order, is cut into shards of equal ``size``.

    A splitter is off by at most ``tolerance`` of a shard, or by the rows of
    one key where they are larger. ``rows`` is read once a round, at most
    ``KEY_BITS / PROBE_BITS`` times, and a round brings at most
    ``shards * 2 ** PROBE_BITS`` sums to the driver, whatever the input.
    """
    unsettled = {i: (0, 0) for i in range(1, shards)}  # splitter: its interval so far, and the bytes below that
    splitters: dict[int, int] = {}
    total = None
    for shift in range(KEY_BITS - PROBE_BITS, -1, -PROBE_BITS):
        if not unsettled:
            break
        parents = sorted({interval for interval, _ in unsettled.values()})
        near = rows.filter(F.shiftright(key, shift + PROBE_BITS).isin(parents)) if total is not None else rows
        sums = dict(near.groupBy(F.shiftright(key, shift)).agg(F.sum(size)).collect())
        total = sum(sums.values()) if total is None else total
        for i, (parent, below) in list(unsettled.items()):
            want, inside = total * i / shards, 0
            for interval in range(parent << PROBE_BITS, (parent + 1) << PROBE_BITS):
                inside = sums.get(interval, 0)
                if below + inside >= want:
                    break
                below += inside
            if inside <= tolerance * total / shards or shift == 0:
                splitters[i] = (interval if want - below <= below + inside - want else interval + 1) << shift
                del unsettled[i]
            else:
                unsettled[i] = (interval, below)
    return [splitters[i] for i in range(1, shards)]


def shard_rows(rows: DataFrame, shards: int, key: str = "key", size: str = "size", tolerance: float = 0.001) -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2, ... within the shard).

    ``key`` is a ``sort_key`` and ``size`` a number of bytes, neither null.
    Shards hold nearly equal bytes and follow the key order. An empty table
    gives an empty result; repeated rows each take a slot. ``rows`` is stored
    once, as the counting rounds and the exchange read it again.
    """
    stored = cut_lineage(rows)
    splitters = find_splitters(stored, shards, key, size, tolerance)
    shard = reduce(add, [(F.col(key) >= s).cast("int") for s in splitters], F.lit(0))
    return number_rows(stored.withColumn("shard", shard), "shard", [key, size], "slot")
