"""k-means of every group at once, as DataFrame passes.

All groups (collections) are clustered in the same jobs, so the number of
groups does not turn into a loop of separate fits, and a group holding a
large share of the points is still spread over many tasks:

* seeding is k-means++: each further centre is drawn per group with
  probability proportional to the squared distance to the nearest chosen
  centre, by the exponential-key rule (the point with the smallest
  ``-ln(u) / d2`` wins). That is a ``min`` aggregate, combined map-side;
* each Lloyd step assigns every point to its nearest centre and averages the
  points per (group, cluster). A cluster left without points keeps its centre.

The points are stored once, in blocks of a group. A step joins the k centres
of a group to its blocks (size-checked before broadcast), works on a whole
block with numpy, and only the block's sums per cluster leave it.

The centres of every step are written to the shared checkpoint folder, so
the lineage stays one step long. The random numbers are hashes of (seed,
step, id), so a retried task draws the same points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.functions.keys import hash_uniform
from sparktextprep.operators.joins import lookup_side
from sparktextprep.session import cut_lineage

BLOCK_POINTS = 1024


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _in_blocks(points: DataFrame, group: str, id_col: str) -> DataFrame:
    """One row per block of a group: ``_ids`` in ascending order and ``_xs``, their vectors end to end."""
    sizes = points.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_POINTS).alias("_nb"))
    dealt = points.join(lookup_side(sizes), group).withColumn("_b", F.pmod(F.xxhash64(id_col), F.col("_nb")))
    rows = dealt.groupBy(group, "_b").agg(F.array_sort(F.collect_list(F.struct(F.col(id_col).alias("id"), F.col("_x").alias("x")))).alias("_rows"))
    return rows.select(group, F.col("_rows.id").alias("_ids"), F.flatten("_rows.x").alias("_xs"))


def _distances(xs: np.ndarray, n: int, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` points of a block and their squared distances to all centres."""
    x = xs.reshape(n, -1)
    total = np.zeros((n, len(centres) // x.shape[1]))
    for a, b in zip(np.ascontiguousarray(x.T), centres.reshape(-1, x.shape[1]).T):
        apart = a[:, None] - b
        total += apart * apart
    return x, total


def _nearest_centres() -> Column:
    """For each point of a block, the place of its nearest centre (the first on ties) and the squared distance to it."""
    @F.pandas_udf("near array<int>, d2 array<double>")
    def nearest(xs: pd.Series, n: pd.Series, centres: pd.Series) -> pd.DataFrame:
        out = []
        for block in zip(xs, n, centres):
            _, d2 = _distances(*block)
            near = d2.argmin(axis=1)
            out.append((near, d2[np.arange(len(near)), near]))
        return pd.DataFrame(out, columns=["near", "d2"])

    return nearest("_xs", F.size("_ids"), "_centres")


def _cluster_sums() -> Column:
    """Number and sum of a block's points nearest to each centre that has any."""
    @F.pandas_udf("array<struct<place: int, n: long, sum: array<double>>>")
    def sums(xs: pd.Series, n: pd.Series, centres: pd.Series) -> pd.Series:
        out = []
        for block in zip(xs, n, centres):
            x, d2 = _distances(*block)
            near = d2.argmin(axis=1)
            out.append([{"place": int(c), "n": int((near == c).sum()), "sum": x[near == c].sum(axis=0)} for c in np.unique(near)])
        return pd.Series(out, dtype=object)

    return sums("_xs", F.size("_ids"), "_centres")


def _with_centres(blocks: DataFrame, centres: DataFrame, group: str) -> DataFrame:
    """``blocks`` with their group's ``_clusters``, in ascending order, and ``_centres`` end to end."""
    per_group = centres.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("cluster", "centre"))).alias("_cs"))
    per_group = per_group.select(group, F.col("_cs.cluster").alias("_clusters"), F.flatten("_cs.centre").alias("_centres"))
    return blocks.join(lookup_side(per_group), group)


def _least(blocks: DataFrame, group: str, keys: Column, cluster: int) -> DataFrame:
    """(group, cluster, centre): the point with the smallest of ``keys``, one per point of a block; null keys don't count."""
    lowest = blocks.withColumn("_keys", keys).withColumn("_key", F.array_min("_keys")).filter("_key is not null")
    at, width = F.array_position("_keys", F.col("_key")).cast("int"), (F.size("_xs") / F.size("_ids")).cast("int")
    point = F.struct("_key", F.element_at("_ids", at).alias("id"), F.slice("_xs", (at - 1) * width + 1, width).alias("x"))
    return lowest.groupBy(group).agg(F.min(point).alias("_pick")).select(
        group, F.lit(cluster).alias("cluster"), F.col("_pick.x").alias("centre"))


def _seed_centres(blocks: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """(group, cluster, centre) chosen by k-means++; fewer than k where a group has fewer distinct points."""
    def draws(step: int) -> Column:
        return F.transform("_ids", lambda i: hash_uniform(F.lit(seed), F.lit(step), i))

    centres = cut_lineage(_least(blocks, group, draws(0), 0))
    for step in range(1, k):
        near = _with_centres(blocks, centres, group).withColumn("_near", _nearest_centres())
        keys = F.zip_with(draws(step), "_near.d2", lambda u, d2: F.when(d2 > 0, -F.log(F.greatest(u, F.lit(1e-300))) / d2))
        centres = cut_lineage(centres.unionByName(_least(near, group, keys, step)))
    return centres


def kmeans_groups(
    points: DataFrame,
    group: str,
    id_col: str,
    vec: str,
    k: int = 10,
    max_iter: int = 30,
    tol: float = 1e-4,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """k-means per ``group`` of the vectors ``vec`` (array of numbers, no nulls).

    Returns (assignments, centres): assignments hold (group, id, cluster,
    distance) with the squared distance to the final centre; centres hold
    (group, cluster, centre). Stops when no centre of any group moves more
    than ``tol`` or after ``max_iter`` steps.
    """
    pts = cut_lineage(points.select(group, id_col, F.col(vec).cast("array<double>").alias("_x")))
    blocks = cut_lineage(_in_blocks(pts, group, id_col))
    centres = _seed_centres(blocks, group, k, seed)
    for _ in range(max_iter):
        sums = _with_centres(blocks, centres, group).select(
            group, "_clusters", F.explode(_cluster_sums()).alias("_s"))
        means = sums.groupBy(group, F.col("_clusters")[F.col("_s.place")].alias("cluster")).agg(
            Summarizer.sum(array_to_vector(F.col("_s.sum"))).alias("_sum"), F.sum("_s.n").alias("_n"))
        mean = F.transform(vector_to_array(F.col("_sum")), lambda x: x / F.col("_n"))
        moved = centres.join(means, [group, "cluster"], "left").select(
            group, "cluster", F.col("centre").alias("_old"), F.coalesce(mean, F.col("centre")).alias("centre"))
        moved = cut_lineage(moved)
        shift = moved.agg(F.max(squared_distance(F.col("_old"), F.col("centre")))).first()[0]
        centres = moved.drop("_old")
        if shift is None or shift <= tol * tol:
            break
    final = _with_centres(blocks, centres, group).withColumn("_near", _nearest_centres())
    each = final.select(group, "_clusters", F.explode(F.arrays_zip("_ids", F.col("_near.near").alias("near"), F.col("_near.d2").alias("d2"))).alias("_p"))
    assigned = each.select(group, F.col("_p._ids").alias(id_col), F.col("_clusters")[F.col("_p.near")].cast("int").alias("cluster"),
                           F.col("_p.d2").alias("distance"))
    return assigned, centres
