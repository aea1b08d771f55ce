"""Sequence re-shaping: fixed-length blocks, masking, packing, unpadding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.constants import CLS_ID, FIRST_TOKEN_ID, IGNORE_INDEX, MASK_ID, SEP_ID, SPECIAL_IDS, UNK_ID, VOCAB_SIZE
from sparktextprep.functions.keys import hash_uniform
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.ordering import ordinals


def number_lines(df: DataFrame, group: Sequence[str], order: Sequence[str], batch_rows: int) -> DataFrame:
    """Add ``_ord`` (0-based per group in ``order``) and ``batch`` = _ord div batch_rows."""
    numbered = ordinals(df, group, order, "_ord")
    return numbered.withColumn("batch", F.floor(F.col("_ord") / batch_rows).cast("long"))


def cut_blocks(
    lines: DataFrame,
    vocab: DataFrame,
    group: Sequence[str],
    length: str,
    tokens: str = "tokens",
) -> DataFrame:
    """Blocks of ``length`` ids per (group, batch); each batch's last partial block dropped.

    ``lines`` holds one row per line with ``batch``, ``_ord`` and the token
    array. Each line is framed as [101] + ids + [102]. The offset of a line
    in its batch comes from a window over the batch (bounded by the batch
    size); tokens are then exploded once, looked up in the (size-checked,
    broadcast) vocabulary and grouped by their block, which is the only token-level
    shuffle.
    """
    n = F.size(F.col(tokens)) + 2
    w = Window.partitionBy(*group, "batch").orderBy("_ord")
    offs = lines.select(
        *group, "batch", "_ord", tokens, F.col(length).alias("_L"),
        (F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_off"),
        F.sum(n).over(Window.partitionBy(*group, "batch")).alias("_total"),
    )
    edge = F.array(F.lit(None).cast("string"))
    framed = F.concat(edge, F.col(tokens), edge)
    exploded = offs.select(*group, "batch", "_L", "_off", "_total", (F.size(tokens) + 1).alias("_last"),
                           F.posexplode_outer(framed).alias("_p", "token"))
    # framed lists are never empty; the outer explode only stops the optimizer from
    # re-evaluating the token lists in an inferred filter below this step
    gpos = F.col("_off") + F.col("_p")
    kept = exploded.filter(F.floor(gpos / F.col("_L")) < F.floor(F.col("_total") / F.col("_L")))
    v = vocab.select(*group, "token", "token_id")
    looked = kept.join(lookup_side(v), [*group, "token"], "left")
    tid = (F.when(F.col("_p") == 0, F.lit(CLS_ID)).when(F.col("_p") == F.col("_last"), F.lit(SEP_ID))
           .otherwise(F.coalesce(F.col("token_id"), F.lit(UNK_ID))))
    staged = looked.select(*group, "batch", (F.floor(gpos / F.col("_L"))).cast("int").alias("block"),
                           gpos.alias("_g"), tid.alias("_id"))
    blocks = staged.groupBy(*group, "batch", "block").agg(F.array_sort(F.collect_list(F.struct("_g", "_id"))).alias("_s"))
    ids = F.transform(F.col("_s"), lambda s: s["_id"]).cast("array<int>")
    return blocks.select(*group, "batch", "block", ids.alias("input_ids"))


def mlm_mask(
    df: DataFrame,
    ids: str,
    key: Sequence[str],
    p: float = 0.15,
    replace: tuple[float, float, float] = (0.8, 0.1, 0.1),
    seed: int = 42,
    n_tokens: Column | int = VOCAB_SIZE - FIRST_TOKEN_ID,
) -> DataFrame:
    """Add ``masked_ids`` and ``labels`` chosen by seeded hashes of (seed, key, position).

    Non-special positions are chosen with probability ``p``; labels hold the
    original id there and -100 elsewhere. A chosen position becomes 103,
    a random id of the vocabulary's ``n_tokens`` tokens, or stays, with the
    ``replace`` shares.
    The same seed and key always give the same choice, also on retries.
    """
    mask_share, random_share, _ = replace
    keys = [F.col(k) for k in key]
    size = n_tokens if isinstance(n_tokens, Column) else F.lit(n_tokens)

    def draw(x, i):
        return F.struct(
            x.alias("id"),
            (~x.isin(*SPECIAL_IDS) & (hash_uniform(F.lit(seed), F.lit(1), *keys, i) < p)).alias("c"),
            hash_uniform(F.lit(seed), F.lit(2), *keys, i).alias("r"),
            (F.pmod(F.xxhash64(F.lit(seed), F.lit(3), *keys, i), size) + FIRST_TOKEN_ID).cast("int").alias("rnd"),
        )

    drawn = df.withColumn("_draws", F.transform(F.col(ids), draw))
    labels = F.transform("_draws", lambda d: F.when(d["c"], d["id"]).otherwise(F.lit(IGNORE_INDEX)))
    masked = F.transform("_draws", lambda d: F.when(
        d["c"], F.when(d["r"] < mask_share, F.lit(MASK_ID)).when(d["r"] < mask_share + random_share, d["rnd"])
        .otherwise(d["id"])).otherwise(d["id"]))
    return drawn.withColumn("masked_ids", masked).withColumn("labels", labels).drop("_draws")


def pack(df: DataFrame, batch: str, order: str, ids: str) -> DataFrame:
    """One row per batch: concatenated ids, per-sequence positions, cumulative offsets, longest length."""
    grouped = df.groupBy(batch).agg(F.array_sort(F.collect_list(F.struct(order, ids))).alias("_s"))
    seqs = F.transform("_s", lambda s: s[ids])
    sizes = F.transform(seqs, lambda s: F.size(s))
    cum = F.transform(sizes, lambda _s, i: F.aggregate(F.slice(sizes, 1, i + 1), F.lit(0), lambda a, x: a + x))
    return grouped.select(
        batch,
        F.flatten(seqs).alias("ids"),
        F.flatten(F.transform(seqs, lambda s: F.transform(s, lambda _x, j: j))).alias("position_ids"),
        F.concat(F.array(F.lit(0)), cum).alias("cu_seqlens"),
        F.coalesce(F.array_max(sizes), F.lit(0)).alias("max_seqlen"),
    )


def repad(df: DataFrame, key: str, pos: str, state: str, length: int, width: int) -> DataFrame:
    """Per key, an array of ``length`` vectors: the kept state at its position, zeros elsewhere.

    A state at a position outside 0..length-1 fails the job.
    """
    inside = F.when(F.col(pos).between(0, length - 1), F.col(pos)).otherwise(
        F.raise_error(F.concat(F.lit(f"a position is outside a grid of length {length}: "), F.col(pos).cast("string"))))
    grouped = df.withColumn(pos, inside).groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(pos, state))).alias("_m"))
    zero = F.array_repeat(F.lit(0.0).cast("float"), width)
    return grouped.select(key, F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                                           lambda i: F.coalesce(F.element_at("_m", i), zero)).alias("states"))
