"""Array arithmetic on logit and vector columns (higher-order functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_nan(a: Column) -> Column:
    return F.exists(a, lambda x: F.isnan(x))


def has_null_or_nan(a: Column) -> Column:
    return F.exists(a, lambda x: x.isNull() | F.isnan(x))


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def softmax(a: Column) -> Column:
    """exp(x - max) / sum exp(x - max); null when any logit is NaN."""
    m = F.array_max(a)
    exps = F.transform(a, lambda x: F.exp(x - m))
    total = array_sum(exps)
    return F.when(has_nan(a) | a.isNull(), F.lit(None)).otherwise(F.transform(exps, lambda e: e / total))


def logsumexp(a: Column) -> Column:
    m = F.array_max(a)
    return m + F.log(array_sum(F.transform(a, lambda x: F.exp(x - m))))


def sigmoid(a: Column) -> Column:
    """Element-wise logistic function, stable at both ends."""
    return F.transform(
        a,
        lambda x: F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x))),
    )


def argmax(a: Column) -> Column:
    """0-based index of the first largest value; null when a value is NaN."""
    return F.when(has_nan(a) | a.isNull(), F.lit(None)).otherwise(
        (F.array_position(a, F.array_max(a)) - 1).cast("int")
    )


def threshold_hot(a: Column) -> Column:
    """1 where the value is strictly above zero, else 0 (NaN gives 0)."""
    return F.transform(a, lambda x: F.when(x > 0, 1).otherwise(0))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def valid_vector(a: Column) -> Column:
    """Non-null, no null or NaN element, and not all zero."""
    return a.isNotNull() & ~has_null_or_nan(a) & (norm(a) > 0)


def unit(a: Column) -> Column:
    """a / |a| in double precision; null for null, NaN-holding or zero vectors."""
    n = norm(a)
    return F.when(valid_vector(a), F.transform(a, lambda x: x.cast("double") / n))


def cosine(a: Column, b: Column) -> Column:
    return F.when(valid_vector(a) & valid_vector(b), dot(a, b) / (norm(a) * norm(b)))


def manhattan(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x.cast("double") - y.cast("double"))),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2)),
                              F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def prefix_keep(a: Column, d: Column | int, total: int) -> Column:
    """First d values kept, the rest set to zero (same length)."""
    dcol = F.lit(d) if isinstance(d, int) else d
    return F.transform(a, lambda x, i: F.when(i < dcol, x.cast("double")).otherwise(F.lit(0.0)))
