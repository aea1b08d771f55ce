"""Approximate nearest neighbours by cosine, with an adaptive scan of the dimensions.

Vectors are scaled to length 1 and rotated at random, so that any first few
dimensions tell about the whole distance. Each is filed in the list of its
nearest centre, and a query probes the lists nearest to it. There it reads
one block of columns at a time; after each, a hypothesis test on the partial
distance drops the candidates that are too far to matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage

#: Vectors that the index is fitted on, at most about; every vector is filed.
SAMPLE = 10_000
#: Vectors that give each query its first bound.
SEEDS = 1_000
#: Vectors of a list, on average, up to MOST_LISTS lists.
LIST_ROWS, MOST_LISTS = 2_000, 1_024
#: Vectors and queries that one task compares at a time; larger lists take more tasks.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 2_048
COLUMNS = 16
#: Strictness of the test: a true neighbour is dropped about once in a thousand tests.
DOUBT = 1.5
#: Share of the sample's true neighbours that the probed lists must hold.
COVERAGE = 0.97


def is_usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``x`` with the same row of ``y``."""
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


@dataclass
class Index:
    """What a task needs to file vectors and to start queries; its size doesn't depend on the table's."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    seed_ids: np.ndarray
    seeds: np.ndarray
    k: int

    def lists(self, unit: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each row, nearest first."""
        return np.argsort(-(unit @ self.centres.T), axis=1, kind="stable")[:, :n]


def fit_index(vectors: DataFrame, k: int, seed: int = 7) -> Index:
    """Centres, rotation and the number of lists to probe, from a sample of ``vectors`` (``vec_id``, ``embedding``).

    The sample is drawn by a hash of the id. Probes are as many as hold
    ``COVERAGE`` of the true neighbours within the sample: few for clustered
    vectors, most lists for shapeless ones.
    """
    n = vectors.count()
    drawn = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / max(n, 1))
    sample = vectors.filter(drawn).toPandas().sort_values("vec_id", kind="stable")
    if not len(sample):
        return Index(np.eye(1), np.zeros((1, 1)), 1, np.zeros(0, np.int64), np.zeros((0, 1)), k)
    raw = _rows(sample["embedding"])
    unit, rng = _unit(raw), np.random.default_rng(seed)
    count = min(MOST_LISTS, max(1, n // LIST_ROWS), len(unit))
    centres = unit[rng.choice(len(unit), count, replace=False)]
    for _ in range(8):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    own = (unit @ centres.T).argmax(axis=1)
    asked = rng.choice(len(unit), min(300, len(unit)), replace=False)
    near = unit[asked] @ unit.T
    near[np.arange(len(asked)), asked] = -np.inf
    best = own[np.argsort(-near, axis=1)[:, :k]]
    places = np.argsort(np.argsort(-(unit[asked] @ centres.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(places, best, axis=1).ravel()) + 1
    seeds = rng.permutation(len(unit))[:SEEDS]
    rotation = np.linalg.qr(rng.standard_normal((unit.shape[1],) * 2))[0]
    return Index(rotation, centres, int(needed[int(np.ceil(COVERAGE * len(needed))) - 1]), sample["vec_id"].to_numpy()[seeds], raw[seeds], k)


def scan(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector rows whose squared distance may be within the query's bound; all rows are rotated.

    A pair is dropped as soon as its partial distance, scaled to all
    dimensions, is above the bound by more than chance explains.
    """
    width = queries.shape[1]
    pairs = []
    for start in range(0, len(queries), 128):
        some = queries[start:start + 128]
        done = min(COLUMNS, width)
        a, b = some[:, :done], vectors[:, :done]
        partial = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
        limit = bounds[start:start + 128]
        q, v = np.nonzero(partial <= _limit(limit, done, width)[:, None])
        partial = partial[q, v]
        while done < width:
            more = slice(done, done + COLUMNS)
            partial = partial + ((some[q, more] - vectors[v, more]) ** 2).sum(axis=1)
            done = min(done + COLUMNS, width)
            near = partial <= _limit(limit, done, width)[q]
            q, v, partial = q[near], v[near], partial[near]
        pairs.append((q + start, v))
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2


def _limit(bounds: np.ndarray, done: int, width: int) -> np.ndarray:
    doubt = (1 + DOUBT / np.sqrt(done)) ** 2 if done < width else 1.0
    return bounds * doubt * done / width + 1e-9


def _nearest(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best scores, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    own = query[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(order)) - first < k]


def search(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by cosine: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; rows for
    which ``asks`` holds are the queries. Unusable vectors take no part. Ties go
    to the smaller id. A row that repeats an id never finds itself. With fewer
    than ``k`` candidates all are found; an empty table gives no rows.
    """
    usable = vectors.filter(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    index = fit_index(usable, k)

    @F.pandas_udf("int")
    def file(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(index.lists(_unit(_rows(batch)), 1)[:, 0] if len(batch) else [], dtype="int32")

    @F.pandas_udf("lists array<int>, bound double, found array<struct<vec_id: long, score: double>>")
    def start(ids: pd.Series, batch: pd.Series) -> pd.DataFrame:
        raw = _rows(batch)
        unit, near = _unit(raw), _unit(raw) @ _unit(index.seeds).T
        near[ids.to_numpy()[:, None] == index.seed_ids] = -np.inf
        out = []
        for i, lists in enumerate(index.lists(unit, index.probes)):
            best = np.argsort(-near[i], kind="stable")[:k]
            best = best[near[i][best] > -np.inf]
            scores = cosines(np.broadcast_to(raw[i], (len(best), raw.shape[1])), index.seeds[best])
            bound = 2 - 2 * near[i][best[-1]] if len(best) == k else np.inf
            out.append((lists, bound, [{"vec_id": int(v), "score": float(s)} for v, s in zip(index.seed_ids[best], scores)]))
        return pd.DataFrame(out, columns=["lists", "bound", "found"])

    filed = cut_lineage(usable.withColumn("list", file("embedding")))
    queries = cut_lineage(usable.filter(asks).withColumn("s", start("vec_id", "embedding")).select("vec_id", "embedding", "s.*"))
    probing = queries.select("vec_id", "embedding", "bound", F.explode("lists").alias("list"))
    blocks = filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    parts = probing.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("parts"))
    grid = F.broadcast(blocks.join(parts, "list"))  # one row per list, of MOST_LISTS at most

    def dealt(rows: DataFrame, own: str, other: str, bound: Column) -> DataFrame:
        return (rows.join(grid, "list").withColumn(own[:-1], F.pmod(F.xxhash64("vec_id"), F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("list", F.col("block").cast("long"), F.col("part").cast("long"), "vec_id", "embedding", bound.alias("bound")))

    def compare(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        x, y = _rows(asked["embedding"]), _rows(filed["embedding"])
        found = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not len(x) or not len(y):
            return found
        q, v = scan(_unit(x) @ index.rotation, asked["bound"].to_numpy(), _unit(y) @ index.rotation)
        query, vector = asked["vec_id"].to_numpy()[q], filed["vec_id"].to_numpy()[v]
        other = query != vector
        q, v, query, vector = q[other], v[other], query[other], vector[other]
        score = np.concatenate([cosines(x[q[i:i + 100_000]], y[v[i:i + 100_000]]) for i in range(0, len(q), 100_000)] or [np.zeros(0)])
        best = _nearest(query, vector, score, k)
        return pd.DataFrame({"query_id": query[best], "vec_id": vector[best], "score": score[best]})

    cell = ["list", "block", "part"]
    compared = (dealt(probing, "parts", "blocks", F.col("bound")).groupBy(*cell)
                .cogroup(dealt(filed, "blocks", "parts", F.lit(None).cast("double")).groupBy(*cell))
                .applyInPandas(compare, "query_id long, vec_id long, score double"))
    seeded = queries.select(F.col("vec_id").alias("query_id"), F.inline("found"))
    found = compared.unionByName(seeded).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
