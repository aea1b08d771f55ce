"""Packing of token pieces into as few sequences as possible.

Only the histogram of piece lengths matters for how sequences are filled. Its
configuration linear program - how often to use each way of filling one
sequence - is solved by multiplicative weights: a knapsack over the lengths'
prices gives the best fillings, and prices fall for the lengths they cover. The
fractional plan is rounded and the rest filled by best fit.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.llm.fragments import WordFragments
from sparktextprep.llm.numbering import number_rows

#: Most rounds of the linear program, how far a length's price falls until it is covered, and how near the dearest
#: filling another one must come to be used in the same round.
ROUNDS = 200
FALL = 1.0
NEAR = 0.98
#: Share of a length's pieces, or of all tokens, that may stay without a place in the fractional plan.
OPEN = 0.001
UNPLANNED = 0.05


def encode_words(text: Column, spec: str, end_id: int) -> Column:
    """The ids of the whole text, then ``end_id``, as little-endian unsigned 32-bit integers; a null text is empty.

    ``spec`` is the content of a ``tokenizers`` file with word ends.
    """
    last = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fragments = WordFragments.of_worker(spec)
        for texts in batches:
            yield pd.Series([(fragments.encode(t) if t else b"") + last for t in texts], dtype=object)

    return encode(text)


def cut_pieces(encoded: DataFrame, ids: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``piece``, ``start``, ``length`` and the piece's own ``ids``.

    Only a longer row is cut; its last piece may be shorter. A row without ids
    (null or empty) gives no piece.
    """
    total = F.octet_length(ids) / 4
    # No filter on the ids: it would be made ahead of the explode and encode all texts twice.
    pieces = F.explode(F.when(total > 0, F.sequence(F.lit(0), F.ceil(total / capacity).cast("int") - 1)))
    start = F.col("piece").cast("long") * capacity
    others = [c for c in encoded.columns if c not in (ids, "piece", "start", "length")]
    return (encoded.select(*others, ids, pieces.alias("piece"))
            .withColumn("start", start)
            .withColumn(ids, F.expr(f"substring({ids}, cast(start * 4 + 1 as int), {capacity * 4})"))
            .withColumn("length", (F.octet_length(ids) / 4).cast("long")))


@dataclass
class Plan:
    """``times[i]`` sequences are filled as ``fillings[i]``: how many pieces of each length.

    The first ``programmed`` fillings come from the linear program, the others fill up the rest.
    """

    times: list[int]
    fillings: list[dict[int, int]]
    programmed: int = 0


def _dearest(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Knapsack: for all room up to ``capacity`` the highest total price of pieces in it, and the piece to put there first (or -1)."""
    best, first = np.zeros(capacity + 1), [-1] * (capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    for room in range(int(lengths[0]), capacity + 1):
        values = best[room - lengths[:fitting[room]]] + price[:fitting[room]]
        first[room] = len(values) - 1 - int(values[::-1].argmax())
        best[room] = values[first[room]]
    return best, first


def fractional_plan(lengths: np.ndarray, want: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """How often to use each filling (lengths, longest first) so that hardly a token is left; none is covered twice.

    A length is worth its share of a sequence, and exponentially less the more
    of it is covered. Each round prices all fillings at once and spreads over
    the dearest one for every length, so far as the scarcest piece in it lasts.
    """
    left = want.astype(float)
    plan: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        open_ = np.flatnonzero(left > OPEN * want)
        if not len(open_) or (left * lengths).sum() <= UNPLANNED * (want * lengths).sum():
            break
        size, rest = lengths[open_], left[open_]
        price = size / capacity * np.exp(-FALL * (1 - rest / want[open_]))
        best, first = _dearest(price, size, capacity)
        sizes, fillings = size.tolist(), []
        for i in np.flatnonzero(price + best[capacity - size] >= NEAR * best[capacity]).tolist():
            filling, room = [i], capacity - sizes[i]
            while first[room] >= 0:
                filling.append(first[room])
                room -= sizes[first[room]]
            fillings.append(filling)
        piece = np.concatenate([np.array(f) for f in fillings])
        owner = np.repeat(np.arange(len(fillings)), [len(f) for f in fillings])
        amount = rest[[f[0] for f in fillings]]
        lasts = np.minimum(1, rest / np.maximum(np.bincount(piece, amount[owner], len(size)), 1e-300))
        scarcest = np.ones(len(fillings))
        np.minimum.at(scarcest, owner, lasts[piece])
        amount = amount * scarcest
        left[open_] = rest - np.bincount(piece, amount[owner], len(size))
        for filling, times in zip(fillings, amount.tolist()):
            key = tuple(sorted((sizes[i] for i in filling), reverse=True))
            plan[key] = plan.get(key, 0.0) + times
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Plan:
    """How to fill sequences of ``capacity`` with ``histogram[length]`` pieces of each length.

    The work depends on the number of lengths, not of pieces. Every piece has
    its place exactly once. Fillings are rounded in the order of their longest
    pieces, each handing its fraction on to the next; what stays over is
    packed longest first.
    """
    plan = Plan([], [])
    left = dict(histogram)

    def use(filling: dict[int, int], times: int) -> None:
        for length, n in filling.items():
            left[length] -= n * times
        plan.times.append(times)
        plan.fillings.append(filling)

    if left.get(capacity):
        use({capacity: 1}, left[capacity])
    lengths = np.array(sorted(k for k, n in left.items() if n), np.int64)
    if len(lengths):
        fractions = fractional_plan(lengths, np.array([left[k] for k in lengths.tolist()], float), capacity, rounds)
        carried = 0.0
        for pieces, amount in sorted(fractions.items(), reverse=True):
            carried += amount
            if carried >= 1:
                filling = dict(Counter(pieces))
                times = min(int(carried), *(left[k] // n for k, n in filling.items()))
                carried %= 1
                if times:
                    use(filling, times)
    plan.programmed = len(plan.times)
    open_ = sorted(k for k, n in left.items() if n)
    while open_:
        filling, room = {}, capacity
        at = len(open_)
        while at := bisect_right(open_, room, 0, at):
            at -= 1
            length = open_[at]
            filling[length] = min(left[length], room // length)
            room -= filling[length] * length
        use(filling, min(left[k] // n for k, n in filling.items()))
        open_ = [k for k in open_ if left[k]]
    return plan


def _places(plan: Plan) -> dict[int, tuple[np.ndarray, ...]]:
    """By length, in the order of its pieces' numbers: first number, pieces a sequence, first sequence, first offset."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, filling in zip(plan.times, plan.fillings):
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            rows.setdefault(length, []).append((taken.get(length, 0), n, sequence, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {k: tuple(np.array(x, np.int64) for x in zip(*v)) for k, v in rows.items()}


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity``, filled without gaps from 0.

    Lengths are whole numbers from 1 to ``capacity``. The pieces of one length
    are numbered in ``order`` and take the places of that length in turn.
    Repeated rows are packed each on its own; an empty table gives an empty
    result. ``pieces`` is read three times and should be a stored table.
    """
    places = _places(plan_sequences(dict(pieces.groupBy(length).count().collect()), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        numbers = numbers.to_numpy()
        for size, at in lengths.groupby(lengths).indices.items():
            first, each, sequence, offset = places[int(size)]
            row = np.searchsorted(first, numbers[at], side="right") - 1
            nth, slot = np.divmod(numbers[at] - first[row], each[row])
            out[at, 0], out[at, 1] = sequence[row] + nth, offset[row] + slot * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = number_rows(pieces, length, order, "_number")
    return (numbered.withColumn("_place", place(F.col(length), F.col("_number")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
