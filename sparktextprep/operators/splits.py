"""Split and column shaping, caps and seeded choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.functions.keys import md5_uniform, seeded_md5
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.ordering import ordinals

TOKEN_COLUMNS = ("input_ids", "attention_mask", "token_type_ids")


def drop_splits(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose split is not one of ``names`` (exact, case-sensitive)."""
    if not names:
        return df
    return df.filter(~F.col("split").isin(*names))


def rename_split(df: DataFrame, source: str, target: str, group: str = "dataset") -> DataFrame:
    """In groups holding ``source``: drop ``target`` rows, rename ``source`` to ``target``.

    The groups holding the source split come from a distinct step (partial
    aggregation) joined back, not from a window over whole groups.
    """
    having = df.filter(F.col("split") == source).select(group).distinct().withColumn("_has", F.lit(True))
    flagged = df.join(lookup_side(having), group, "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    kept = flagged.filter(~(has & (F.col("split") == target)))
    return kept.withColumn(
        "split", F.when(has & (F.col("split") == source), F.lit(target)).otherwise(F.col("split"))
    ).select(*df.columns)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by trimmed name; an unknown name is an error."""
    wanted = [n.strip() for n in names if n.strip()]
    missing = [n for n in wanted if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    return df.drop(*wanted)


def rename_label(df: DataFrame, label_column: str | None) -> DataFrame:
    """Rename ``label_column`` to 'label'; frames without it are returned as they are."""
    if not label_column or label_column == "label" or label_column not in df.columns:
        return df
    return df.withColumnRenamed(label_column, "label")


def id_columns(columns: Sequence[str], text_columns: Sequence[str], extra: Sequence[str] = ()) -> list[str]:
    """Columns kept for prediction output: all but text, sentence, label, token and extra columns."""
    drop = {c.strip() for c in [*text_columns, "sentence", "label", *TOKEN_COLUMNS, *extra]}
    seen: list[str] = []
    for c in columns:
        if c not in drop and c not in seen:
            seen.append(c)
    return seen


def pick_text_column(columns: Sequence[str], preferred: str = "text") -> str:
    """``preferred`` when it is a column (case-sensitive), else the first column."""
    return preferred if preferred in columns else columns[0]


def choose_eval_splits(pairs: DataFrame, group: str = "dataset") -> DataFrame:
    """(group, split, fallback) from distinct (group, split) pairs.

    Validation splits when there are any; else 'test', or every 'test_N'.
    """
    is_val = F.col("split").rlike(r"^validation(_[0-9]+)?$")
    is_test = F.col("split") == "test"
    is_test_n = F.col("split").rlike(r"^test_[0-9]+$")
    flags = pairs.groupBy(group).agg(
        F.max(is_val.cast("int")).alias("_v"), F.max(is_test.cast("int")).alias("_t")
    )
    j = pairs.join(flags, group)
    keep = ((F.col("_v") == 1) & is_val) | ((F.col("_v") == 0) & (F.col("_t") == 1) & is_test) | (
        (F.col("_v") == 0) & (F.col("_t") == 0) & is_test_n
    )
    return j.filter(keep).select(group, "split", (F.col("_v") == 0).alias("fallback"))


def cap_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int, name: str = "position") -> DataFrame:
    """First n rows of each group in ``order`` with their 1-based position.

    ``row_number() <= n`` lets Spark put a partial per-group limit before
    the shuffle, so at most n rows per group and map task are moved.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= n)


def hold_out(df: DataFrame, group: str, key: str, percent: int = 10, seed: int = 42, exact: bool = True) -> DataFrame:
    """Add ``split``: 'validation' for a seeded ``percent`` of each group, else 'train'.

    exact: the first ceil(percent * n / 100) rows by seeded md5 (ties by key) per
    group; ranks come from range cells, not one window per group.
    approximate: each row on its own by a seeded uniform value; no ranking,
    stable when rows are added.
    """
    if not exact:
        u = md5_uniform(F.col(key), seed)
        return df.withColumn("split", F.when(u < percent / 100.0, F.lit("validation")).otherwise(F.lit("train")))
    keyed = df.withColumn("_h", seeded_md5(F.col(key), seed))
    ranked = ordinals(keyed, [group], ["_h", key], "_rank")
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    quota = F.expr(f"(_n * {int(percent)} + 99) div 100")
    out = ranked.join(lookup_side(sizes), group).withColumn(
        "split", F.when(F.col("_rank") < quota, F.lit("validation")).otherwise(F.lit("train"))
    )
    return out.drop("_h", "_rank", "_n")

