"""Embedding operators: pooling, normalisation, pair scores and blocked top-k search.

Exact top-k search compares every query with every document of its group,
but never as one row per pair: both sides are cut into blocks of at most
``block_rows`` vectors (by a hash of the id), each (query block, document
block) pair is scored in one vectorised numpy product inside a cogrouped
pandas function, and only the best k documents per query and block pair
leave it. A final ``row_number() <= k`` keeps the best k per query. The
work is spread over block pairs, so no task holds more than two blocks.
Every query meets every document block and leaves k rows there, so the
blocks are as large as a task can well hold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktextprep.functions.arrays import unit, valid_vector
from sparktextprep.functions.keys import md5_uniform
from sparktextprep.operators.joins import lookup_side
from sparktextprep.session import cut_lineage

DEFAULT_BLOCK_ROWS = 65_536
#: Numbers in the vectors of one block, at most about (32 MB): long vectors get smaller blocks.
BLOCK_VALUES = 4 * 1024 * 1024
#: Document blocks hold this many times the rows of a query block.
QUERY_SHARE = 4


def pool_mean(df: DataFrame, key: str, pos: str, mask: str, state: str) -> DataFrame:
    """Masked mean per key in double precision; divisor at least 1e-9. Adds n_valid.

    The sum of mask-scaled vectors (Spark ML's ``Summarizer``) and a mask
    count per key: a partial aggregation, so a key with very many positions
    is summed map-side instead of being collected into one row. A key with
    no real token pools to zeros.
    """
    weight = F.col(mask).cast("double")
    vec = array_to_vector(F.transform(F.col(state).cast("array<double>"), lambda x: x * weight))
    sums = df.select(key, vec.alias("_v"), weight.alias("_w")).groupBy(key).agg(
        Summarizer.sum(F.col("_v")).alias("_s"), F.sum("_w").alias("_n"))
    divisor = F.greatest(F.col("_n"), F.lit(1e-9))
    return sums.select(key, F.transform(vector_to_array(F.col("_s")), lambda x: x / divisor).alias("pooled"),
                       F.col("_n").cast("int").alias("n_valid"))


def pool_first(df: DataFrame, key: str, pos: str, state: str) -> DataFrame:
    """State at the smallest position of each key (a partial aggregation)."""
    return df.groupBy(key).agg(F.min_by(state, pos).alias("pooled"))


def unit_vectors(df: DataFrame, id_col: str, vec: str, keep: Sequence[str] = ()) -> DataFrame:
    """Valid vectors divided by their norm, as array<double> ``unit``."""
    return df.filter(valid_vector(F.col(vec))).select(*keep, id_col, unit(F.col(vec)).alias("unit"))


def _blocks(df: DataFrame, group: str, id_col: str, block_rows: int) -> DataFrame:
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.max(F.size("unit")).alias("_width"))
    rows = F.greatest(F.lit(1), F.least(F.lit(block_rows), F.floor(BLOCK_VALUES / F.col("_width"))))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / rows)).cast("int")
    return df.join(lookup_side(sizes.select(group, n_blocks.alias("_nb"))), group).withColumn(
        "_b", F.pmod(F.xxhash64(F.col(id_col)), F.col("_nb")).cast("int")
    )


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _topk_block(k: int):
    def score(qpdf: pd.DataFrame, dpdf: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(qpdf) and len(dpdf):
            q, d = _rows(qpdf["unit"]), _rows(dpdf["unit"])
            qids, dids = qpdf["id"].to_numpy(dtype=np.int64), dpdf["id"].to_numpy(dtype=np.int64)
            step = max(1, BLOCK_VALUES // len(d))
            for start in range(0, len(q), step):
                row, doc = _near_best(q[start:start + step] @ d.T, k)
                row = row + start
                # summed pair by pair, equal vectors have equal scores wherever they stand in a block
                s = 100.0 * (q[row] * d[doc]).sum(axis=1)
                order = np.lexsort((dids[doc], -s, row))
                own = row[order]
                best = order[np.arange(len(order)) - np.searchsorted(own, own) < k]
                found.append((qids[row[best]], dids[doc[best]], s[best]))
        return pd.DataFrame(dict(zip(("qid", "did", "score"), map(np.concatenate, zip(*found)))))

    return score


def _near_best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest ``scores`` and of all that equal the last of them but for rounding."""
    last = max(scores.shape[1] - k, 0)
    return np.nonzero(scores >= np.partition(scores, last, axis=1)[:, last, None] - 1e-12)


def topk_exact(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    group: str = "collection",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """(qid, rank, did, score): the k best documents per query by 100 * cosine.

    ``queries`` and ``docs`` hold (group, id, unit) with unit-length vectors.
    Ties go to the smaller document id.
    """
    # fresh group columns on each side, so the two sides never share a column
    qb = _blocks(queries.select(F.col(group).alias("_qg"), "id", "unit"), "_qg", "id", max(1, block_rows // QUERY_SHARE))
    db = _blocks(docs.select(F.col(group).alias("_dg"), "id", "unit"), "_dg", "id", block_rows)
    q_nb = qb.select(F.col("_qg").alias("_dg"), F.col("_nb").alias("_qnb")).distinct()
    d_nb = db.select(F.col("_dg").alias("_qg"), F.col("_nb").alias("_dnb")).distinct()
    # every query block meets every document block of its group
    q_rep = qb.join(lookup_side(d_nb), "_qg").select(F.col("_qg").alias("_grp"), F.col("_b").alias("_qb"),
                                        F.explode(F.sequence(F.lit(0), F.col("_dnb") - 1)).alias("_db"), "id", "unit")
    d_rep = db.join(lookup_side(q_nb), "_dg").select(F.col("_dg").alias("_grp"), F.explode(F.sequence(F.lit(0), F.col("_qnb") - 1)).alias("_qb"),
                                        F.col("_b").alias("_db"), "id", "unit")
    schema = T.StructType([T.StructField("qid", T.LongType()), T.StructField("did", T.LongType()),
                           T.StructField("score", T.DoubleType())])
    partial = (
        q_rep.groupBy("_grp", "_qb", "_db")
        .cogroup(d_rep.groupBy("_grp", "_qb", "_db"))
        .applyInPandas(lambda a, b: _topk_block(k)(a, b), schema)
    )
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("did"))
    best = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return best.select("qid", F.col("rank").cast("int"), "did", "score")


def pair_scores(pairs: DataFrame, vectors: DataFrame, left: str, right: str, id_col: str, vec: str) -> DataFrame:
    """``pairs`` with the two vectors attached as ``_l`` and ``_r`` (null when missing)."""
    v = vectors.select(F.col(id_col).alias("_id"), F.col(vec).alias("_v"))
    lv = v.withColumnRenamed("_id", "_lid").withColumnRenamed("_v", "_l")
    rv = v.withColumnRenamed("_id", "_rid").withColumnRenamed("_v", "_r")
    return (pairs.join(lv, pairs[left] == lv["_lid"], "left")
            .join(rv, pairs[right] == rv["_rid"], "left").drop("_lid", "_rid"))


MAX_LISTS = 4096
#: Documents per list, and queries in all, of the bounded sample that a group's lists are fitted on.
SAMPLE_PER_LIST, SAMPLE_QUERIES = 8, 400


def _fit_lists(k: int, coverage: float):
    """List centres of a group and how many lists a query must probe, from samples of its documents and queries."""
    def fit(docs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame({"_g": docs["_g"], "probes": [], "centres": []})
        docs = docs.sort_values(["u", "id"])
        x = _rows(docs["unit"])
        asked = _rows(queries["unit"]) if len(queries) else x[:SAMPLE_QUERIES]
        centres = x[:docs["lists"].iloc[0]]
        for _ in range(5):
            own = (x @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, x)
            lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
            centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
        own = (x @ centres.T).argmax(axis=1)
        # the sample holds about this many of a query's k nearest documents
        nearest = min(len(x), max(1, round(k * len(x) / docs["n"].iloc[0])))
        best = own[np.argsort(-(asked @ x.T), axis=1, kind="stable")[:, :nearest]]
        places = np.argsort(np.argsort(-(asked @ centres.T), axis=1, kind="stable"), axis=1)
        needed = np.sort(np.take_along_axis(places, best, axis=1).ravel()) + 1
        return pd.DataFrame({"_g": docs["_g"].iloc[:1].to_numpy(), "probes": [int(needed[int(np.ceil(coverage * len(needed))) - 1])],
                             "centres": [centres.ravel()]})

    return fit


def _nearest_lists(most: int | None):
    """Add ``lists``, the numbers of each vector's nearest centres: ``most`` of them, or as many as the group probes."""
    def near(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or fitted.empty:
            return rows.iloc[:0].assign(lists=[])[["_g", "id", "unit", "lists"]]
        x = _rows(rows["unit"])
        centres = fitted["centres"].iloc[0].reshape(-1, x.shape[1])
        n = most or int(fitted["probes"].iloc[0])
        step = max(1, BLOCK_VALUES // len(centres))
        lists = [np.argsort(-(x[i:i + step] @ centres.T), axis=1, kind="stable")[:, :n] if n > 1
                 else (x[i:i + step] @ centres.T).argmax(axis=1)[:, None] for i in range(0, len(x), step)]
        return rows.assign(lists=list(np.concatenate(lists)))[["_g", "id", "unit", "lists"]]

    return near


def topk_ivf(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    group: str = "collection",
    coverage: float = 0.97,
    seed: int = 42,
    max_lists: int = MAX_LISTS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """(qid, rank, did, score): approximate k best documents per query by an inverted file.

    A group of n documents gets about sqrt(n) lists (at most ``max_lists``).
    Their centres are fitted on a sample drawn by a seeded hash, of a few
    documents per list, and so is the number of lists to probe: as many as
    hold ``coverage`` of the sampled queries' nearest documents, few for
    clustered vectors and most for shapeless ones. Each document joins the
    list of its nearest centre; each query searches its nearest lists with
    the exact blocked search, so the returned scores are exact. ``queries``
    and ``docs`` hold (group, id, unit) with unit-length vectors.
    """
    q, d = (cut_lineage(x.select(F.col(group).alias("_g"), "id", "unit")) for x in (queries, docs))
    u = md5_uniform(F.col("id"), seed)
    n_lists = F.least(F.lit(max_lists), F.ceil(F.sqrt("n"))).cast("int")
    sizes = d.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).withColumn("lists", n_lists)
    asked = q.groupBy("_g").agg(F.count(F.lit(1)).alias("n"))
    some_docs = d.join(lookup_side(sizes), "_g").withColumn("u", u).filter(F.col("u") <= SAMPLE_PER_LIST * F.col("lists") / F.col("n"))
    some_queries = q.join(lookup_side(asked), "_g").filter(u <= SAMPLE_QUERIES / F.col("n"))
    of_group = T.StructField("_g", d.schema["_g"].dataType)
    fitted = cut_lineage(some_docs.groupBy("_g").cogroup(some_queries.groupBy("_g")).applyInPandas(
        _fit_lists(k, coverage), T.StructType([of_group, T.StructField("probes", T.IntegerType()),
                                               T.StructField("centres", T.ArrayType(T.DoubleType()))])))

    def listed(rows: DataFrame, most: int | None) -> DataFrame:
        dealt = _blocks(rows, "_g", "id", DEFAULT_BLOCK_ROWS // QUERY_SHARE)
        blocks = dealt.groupBy("_g").agg(F.max("_nb").alias("_nb"))
        centres = fitted.join(lookup_side(blocks), "_g").withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
        near = dealt.select("_g", "_b", "id", "unit").groupBy("_g", "_b").cogroup(centres.groupBy("_g", "_b")).applyInPandas(
            _nearest_lists(most), T.StructType([of_group, *d.schema.fields[1:], T.StructField("lists", T.ArrayType(T.IntegerType()))]))
        cell = F.concat_ws("#", F.col("_g").cast("string"), F.col("list").cast("string")).alias("_cell")
        return cut_lineage(near).select("_g", "id", "unit", F.explode("lists").alias("list")).select(cell, "id", "unit")

    return topk_exact(listed(q, None), listed(d, 1), k, group="_cell", block_rows=block_rows)
