"""Ids of an existing model's word-piece vocabulary, and blocks cut from such ids.

Unlike a counted vocabulary, one token can give several ids here. Tokens are
split inside Arrow batches, where every Python worker remembers the tokens it
has seen, so no token is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.constants import UNK_ID

#: A given vocabulary is sent to every worker; one with more pieces than this is refused.
MAX_PIECES = 2_000_000
MAX_TOKEN_CHARS = 100
CONTINUES = "##"
REMEMBERED_TOKENS = 500_000


def load_pieces(vocabulary: DataFrame, piece: str = "piece", token_id: str = "token_id") -> dict[str, int]:
    """Piece to id; a piece that is listed twice keeps its smallest id."""
    listed = vocabulary.filter(F.col(piece).isNotNull()).groupBy(piece).agg(F.min(token_id).alias("id"))
    found = listed.limit(MAX_PIECES + 1).collect()
    if len(found) > MAX_PIECES:
        raise ValueError(f"the vocabulary has more than {MAX_PIECES} pieces")
    return {r[piece]: r["id"] for r in found}


class PieceSplitter(dict):
    """A token to the ids of its pieces: the longest that fits at each place, or a single unknown id if one place has none."""

    def __init__(self, pieces: dict[str, int]):
        super().__init__()
        self.starts = {p: i for p, i in pieces.items() if not p.startswith(CONTINUES)}
        self.inner = {p[len(CONTINUES):]: i for p, i in pieces.items() if p.startswith(CONTINUES)}
        self.longest = max(map(len, pieces), default=0)

    def split(self, token: str) -> list[int]:
        if len(token) > MAX_TOKEN_CHARS:
            return [UNK_ID]
        ids, at, known = [], 0, self.starts
        while at < len(token):
            end = next((e for e in range(min(len(token), at + self.longest), at, -1) if token[at:e] in known), None)
            if end is None:
                return [UNK_ID]
            ids.append(known[token[at:end]])
            at, known = end, self.inner
        return ids

    def __missing__(self, token: str) -> list[int]:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        self[token] = found = self.split(token)
        return found


def piece_ids(tokens: Column, pieces: dict[str, int], most: Column | None = None) -> Column:
    """The ids of an array of tokens in order, at most ``most`` of them; null for null.

    Every token gives an id at least, so a long text hands over no more tokens
    than it can keep ids.
    """
    limit = F.greatest(most, F.lit(0)).cast("int") if most is not None else F.lit(None).cast("int")
    handed = F.slice(tokens, F.lit(1), limit) if most is not None else tokens

    @F.pandas_udf("array<long>")
    def split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = PieceSplitter(pieces)
        for rows, limits in batches:
            out = []
            for row, n in zip(rows, limits):
                ids = None if row is None else [i for token in row for i in known[token]]
                out.append(ids if ids is None or pd.isna(n) else ids[:int(n)])
            yield pd.Series(out, dtype=object)

    return split(handed, limit)


def cut_id_blocks(lines: DataFrame, places: DataFrame, group: Sequence[str], key: str, length: str, ids: str = "ids") -> DataFrame:
    """Blocks of ``length`` ids per ``group`` and batch, each batch's last partial block dropped.

    ``places`` has for every ``key`` its group, ``batch``, order ``_ord`` in
    it, ``length`` and its number of ids, ``n_ids``; ``lines`` has ``key`` and
    ``ids``. Offsets come from these narrow rows. A line is then cut at the
    edges of the blocks it lies in, so whole slices are moved, not single ids.
    """
    batch = Window.partitionBy(*group, "batch")
    before = batch.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    offsets = places.select(*group, "batch", key, F.col(length).cast("long").alias("_L"), F.col("n_ids").cast("long").alias("_n"),
                            F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_off"), F.sum("n_ids").over(batch).alias("_total"))
    touched = F.sequence(F.expr("_off div _L"), F.expr("(_off + _n - 1) div _L"))
    pieces = (lines.select(key, ids).join(offsets.filter("_n > 0"), key).withColumn("block", F.explode(touched))
              .filter("block < _total div _L").withColumn("_from", F.greatest(F.expr("block * _L - _off"), F.lit(0)))
              .withColumn("_to", F.expr("least((block + 1) * _L - _off, _n)")))
    part = F.struct(F.col("_off") + F.col("_from"), F.slice(ids, (F.col("_from") + 1).cast("int"), (F.col("_to") - F.col("_from")).cast("int")).alias("ids"))
    return (pieces.groupBy(*group, "batch", "block").agg(F.array_sort(F.collect_list(part)).alias("_parts"))
            .select(*group, "batch", F.col("block").cast("int"), F.flatten("_parts.ids").alias("input_ids")))
