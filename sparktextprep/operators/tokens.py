"""Token operators: vocabularies, id encoding, truncation and padding.

Tokenizing is a column expression (:func:`basic_tokens`). Vocabulary work
runs on distinct tokens; encoding against a vocabulary explodes the token
arrays, joins the bounded vocabulary by broadcast and regroups per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.constants import (
    CLS_ID,
    FIRST_TOKEN_ID,
    PAD_ID,
    SEP_ID,
    SPECIAL_IDS,
    SPECIAL_TOKENS,
    UNK_ID,
    VOCAB_SIZE,
)
from sparktextprep.functions.text import basic_tokens
from sparktextprep.operators.joins import lookup_side

def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    return df.withColumn(out, basic_tokens(F.col(col)))


def hashed_ids(tokens: Column, size: int = VOCAB_SIZE) -> Column:
    """Ids from a fixed hashing vocabulary: 104 + xxhash64(token) mod (size - 104).

    Needs no vocabulary table, so encoding stays a narrow, JVM-side step.
    """
    span = size - FIRST_TOKEN_ID
    return F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(span)) + FIRST_TOKEN_ID).cast("int"))


def frame_ids(ids: Column, max_len: Column | int | None = None) -> Column:
    """[101] + ids + [102], keeping at most max_len - 2 inner ids."""
    inner = ids
    if max_len is not None:
        m = F.lit(max_len) if isinstance(max_len, int) else max_len
        inner = F.slice(ids, 1, F.greatest(m - 2, F.lit(0)))
    return F.concat(F.array(F.lit(CLS_ID)), inner, F.array(F.lit(SEP_ID)))


def truncate_framed(ids: Column, max_len: Column) -> Column:
    """Framed ids cut on the right to max_len, the end id kept last."""
    return F.when(F.size(ids) > max_len, F.concat(F.slice(ids, 1, max_len - 1), F.array(F.lit(SEP_ID)))).otherwise(ids)


def pad_to(ids: Column, length: Column | int) -> tuple[Column, Column]:
    """(ids right-padded with 0 to ``length``, attention mask)."""
    n = F.lit(length) if isinstance(length, int) else length
    pad = F.greatest(n - F.size(ids), F.lit(0))
    padded = F.concat(ids, F.array_repeat(F.lit(PAD_ID), pad))
    mask = F.concat(F.array_repeat(F.lit(1), F.size(ids)), F.array_repeat(F.lit(0), pad))
    return padded, mask


def special_mask(ids: Column, specials: Sequence[int] = SPECIAL_IDS) -> Column:
    return F.transform(ids, lambda x: F.when(x.isin(*specials), 1).otherwise(0))


def token_counts(df: DataFrame, group: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """(group, token, n): token frequencies; a partial aggregation, so hot tokens combine map-side.

    The outer explode (then dropping the null it gives for an empty list)
    keeps the optimizer from inferring a ``size(tokens) > 0`` filter below
    the explode, which would tokenize every text a second time before the
    scan's rows are spread.
    """
    exploded = df.select(*group, F.explode_outer(tokens).alias("token")).filter(F.col("token").isNotNull())
    return exploded.groupBy(*group, "token").agg(F.count(F.lit(1)).alias("n"))


def build_vocab(counts: DataFrame, group: Sequence[str], size: int = VOCAB_SIZE) -> DataFrame:
    """(group, token, token_id, n): the size - 104 most frequent tokens, ties by code point.

    Ids start at 104 in rank order. No task ranks a whole group's distinct
    tokens: a histogram of the counts (one row per group and count value,
    small) gives every count value the number of tokens counted more often;
    only count values that still fit are joined back, and tokens are
    ranked within their own count value (by token), so the ranking work is
    spread over the count values and limited to the tokens that can enter.
    """
    keep = size - FIRST_TOKEN_ID
    hist = counts.groupBy(*group, "n").agg(F.count(F.lit(1)).alias("_k"))
    higher = Window.partitionBy(*group).orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    fits = hist.select(*group, "n", F.coalesce(F.sum("_k").over(higher), F.lit(0)).alias("_above")).filter(
        F.col("_above") < keep)
    candidates = counts.join(lookup_side(fits), [*group, "n"])
    within = Window.partitionBy(*group, "n").orderBy("token")
    ranked = candidates.withColumn("_r", F.col("_above") + F.row_number().over(within)).filter(F.col("_r") <= keep)
    return ranked.select(*group, "token", (F.col("_r") + FIRST_TOKEN_ID - 1).cast("int").alias("token_id"), "n")


def special_rows(group_values: DataFrame) -> DataFrame:
    """The reserved ids as vocabulary rows with count 0, for every group value."""
    specials = F.array(*[F.struct(F.lit(i).cast("int").alias("token_id"), F.lit(t).alias("token"))
                         for i, t in sorted(SPECIAL_TOKENS.items())])
    return group_values.select("*", F.explode(specials).alias("_s")).select(
        *group_values.columns, "_s.token_id", "_s.token", F.lit(0).cast("long").alias("n"))


def encode_with_vocab(
    df: DataFrame,
    vocab: DataFrame,
    key: str,
    group: Sequence[str],
    tokens: str = "tokens",
    out: str = "ids",
    max_inner: Column | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: vocabulary ids of ``tokens`` in order, unknown tokens 100.

    Tokens are exploded with their position, looked up in the vocabulary
    (broadcast while its size is within the bound of :func:`lookup_side`)
    and collected back per ``key`` in position order. ``max_inner`` cuts the
    token list before exploding, so long texts are not exploded past the
    length that is kept. With ``carry`` the result holds ``key``, ``group``,
    the ``carry`` columns (all fixed per key) and ``out``, taken through the
    regrouping, so the rows are not joined back to ``df``; without it every
    column of ``df`` is kept by a join on ``key``.
    """
    extra = [c for c in (carry or ()) if c not in (key, *group)]
    toks = F.col(tokens) if max_inner is None else F.slice(F.col(tokens), 1, F.greatest(max_inner, F.lit(0)))
    exploded = df.select(key, *group, *extra, F.posexplode_outer(toks).alias("_pos", "token"))
    v = vocab.select(*group, "token", "token_id")
    looked = exploded.join(lookup_side(v), [*group, "token"], "left")
    pair = F.when(F.col("_pos").isNotNull(), F.struct("_pos", F.coalesce("token_id", F.lit(UNK_ID)).alias("id")))
    kept = [key, *group, *extra] if carry is not None else [key]
    regrouped = looked.groupBy(*kept).agg(F.array_sort(F.collect_list(pair)).alias("_pairs"))
    ids = regrouped.select(*kept, F.transform("_pairs", lambda p: p["id"]).cast("array<int>").alias(out))
    if carry is not None:
        return ids
    return df.join(ids, key, "left")


def unk_share(ids: Column) -> Column:
    return F.size(F.filter(ids, lambda x: x == UNK_ID))


def wordpiece(token: str, pieces: set[str], unk: str = "[UNK]", max_chars: int = 100) -> list[str]:
    """Greedy longest-match split of one word into pieces ('##' marks a continuation)."""
    if len(token) > max_chars:
        return [unk]
    out, start = [], 0
    while start < len(token):
        end = len(token)
        found = None
        while end > start:
            piece = token[start:end] if start == 0 else "##" + token[start:end]
            if piece in pieces:
                found = piece
                break
            end -= 1
        if found is None:
            return [unk]
        out.append(found)
        start = end
    return out
