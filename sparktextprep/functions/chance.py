"""How likely chance alone explains a difference."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fair coins up to this number are counted with whole numbers.
EXACT = 1000
#: Terms of a tail that are added up at once.
TERMS = 1 << 16


def _beyond_stirling(n: int) -> float:
    """log(n!) less Stirling's formula for it."""
    return 1 / (12 * n) - 1 / (360 * n ** 3) if n > 100 else math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)


def at_most(k: int, n: int) -> float:
    """The probability of ``k`` or fewer heads in ``n`` throws of a fair coin, for k <= n / 2.

    Long tails start from the probability of exactly ``k``, taken from its
    distance to the middle, so that no large logarithms cancel out.
    """
    if n <= EXACT:
        return sum(math.comb(n, i) for i in range(k + 1)) / 2 ** n
    if k == 0:
        return 2.0 ** -n if n < 1074 else 0.0
    off = (n - 2 * k) / n
    log_first = (-n / 2 * ((1 - off) * math.log1p(-off) + (1 + off) * math.log1p(off)) - 0.5 * math.log(2 * math.pi * k * ((n - k) / n))
                 + _beyond_stirling(n) - _beyond_stirling(k) - _beyond_stirling(n - k))
    total, last, start = 1.0, 1.0, 0
    while start < k and last > total * 1e-18:
        i = np.arange(start, min(start + TERMS, k), dtype=float)
        terms = last * np.cumprod((k - i) / (n - k + 1 + i))
        total, last, start = total + float(terms.sum()), float(terms[-1]), start + TERMS
    return math.exp(log_first) * total


def sign_test(wins: Column, losses: Column) -> Column:
    """Two-sided probability that a fair coin splits ``wins + losses`` throws at least as unevenly; 1 without throws."""

    @F.pandas_udf("double")
    def test(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([min(1.0, 2 * at_most(int(min(x, y)), int(x + y))) for x, y in zip(a, b)], dtype=float)

    return test(wins, losses)
