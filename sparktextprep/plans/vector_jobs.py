"""Vector jobs: pooling, normalisation, pair scores, search and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktextprep.functions.arrays import cosine, dot, euclidean, manhattan, prefix_keep, unit
from sparktextprep.operators import metrics as M
from sparktextprep.operators.ordering import running_totals
from sparktextprep.operators.vectors import pair_scores, pool_first, pool_mean, topk_exact, topk_ivf, unit_vectors
from sparktextprep.sources.tables import read_table

MATRYOSHKA_DIMS = (8, 16, 32, 64)
RETRIEVAL_KS = (1, 3, 5, 10, 100)


def pool_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tv = read_table(spark, data_dir, "token_vectors")
    return pool_mean(tv, "seq_id", "pos", "attention_mask", "state")


def pool_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tv = read_table(spark, data_dir, "token_vectors")
    return pool_first(tv, "seq_id", "pos", "state")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding scaled to unit length; null and zero vectors and those holding null or NaN give null."""
    return read_table(spark, data_dir, "vectors").select("vec_id", unit(F.col("embedding")).alias("unit"))


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = pair_scores(read_table(spark, data_dir, "text_pairs"), read_table(spark, data_dir, "vectors"),
                        "left_vec_id", "right_vec_id", "vec_id", "embedding")
    return pairs.select("pair_id", cosine(F.col("_l"), F.col("_r")).alias("cosine"))


def matryoshka_similarity(spark: SparkSession, data_dir: str, dims: tuple[int, ...] = MATRYOSHKA_DIMS) -> DataFrame:
    """Cosine of each pair when both vectors keep only their first d values, for each d."""
    pairs = pair_scores(read_table(spark, data_dir, "text_pairs"), read_table(spark, data_dir, "vectors"),
                        "left_vec_id", "right_vec_id", "vec_id", "embedding")
    per_d = pairs.select("pair_id", "_l", "_r", F.explode(F.array(*[F.lit(d) for d in dims])).alias("d"))
    cut_l = F.when(F.col("_l").isNotNull(), prefix_keep(F.col("_l"), F.col("d"), 0))
    cut_r = F.when(F.col("_r").isNotNull(), prefix_keep(F.col("_r"), F.col("d"), 0))
    return per_d.select("pair_id", F.col("d").cast("int"), cosine(cut_l, cut_r).alias("cosine"))


def search_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(queries, passages) as (collection, id, unit) with invalid vectors left out."""
    v = read_table(spark, data_dir, "vectors")
    q = unit_vectors(v.filter(F.col("kind") == "query"), "vec_id", "embedding", ["collection"]).withColumnRenamed("vec_id", "id")
    d = unit_vectors(v.filter(F.col("kind") == "passage"), "vec_id", "embedding", ["collection"]).withColumnRenamed("vec_id", "id")
    return q, d


def topk_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most similar passages of the same collection per query (100 * cosine)."""
    q, d = search_sides(spark, data_dir)
    return topk_exact(q, d, k).select(F.col("qid").alias("query_vec_id"), "rank",
                                      F.col("did").alias("doc_vec_id"), "score")


def topk_search_approx(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Approximate top-k by an inverted file (:func:`topk_ivf`): exact search inside the nearest lists only."""
    q, d = search_sides(spark, data_dir)
    return topk_ivf(q, d, k, seed=seed).select(
        F.col("qid").alias("query_vec_id"), "rank", F.col("did").alias("doc_vec_id"), "score")


def latest_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grade per (query, doc): the latest judged_at, ties to the larger judgment_id."""
    j = read_table(spark, data_dir, "judgments")
    return j.groupBy("query_vec_id", "doc_vec_id").agg(
        F.max_by("grade", F.struct("judged_at", "judgment_id")).alias("grade")
    )


def retrieval_evaluate(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = RETRIEVAL_KS) -> DataFrame:
    """Mean nDCG, MAP, MRR, recall and precision at each cut-off of exact top-100 search."""
    top = max(ks)
    run = topk_search(spark, data_dir, k=top)
    judged = latest_judgments(spark, data_dir)
    rel_q = judged.groupBy("query_vec_id").agg(F.sum((F.col("grade") >= 1).cast("long")).alias("R"))
    rel_q = rel_q.filter(F.col("R") > 0)
    ideal = judged.join(rel_q.select("query_vec_id"), "query_vec_id").withColumn(
        "_i", F.row_number().over(Window.partitionBy("query_vec_id").orderBy(F.col("grade").desc(), F.col("doc_vec_id")))
    ).filter(F.col("_i") <= top)
    hits = run.join(judged, ["query_vec_id", "doc_vec_id"], "left").withColumn("grade", F.coalesce("grade", F.lit(0)))
    hits = hits.join(rel_q, "query_vec_id")
    cum_rel = F.sum((F.col("grade") >= 1).cast("long")).over(
        Window.partitionBy("query_vec_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = hits.withColumn("_found", cum_rel)
    kk = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    per_k = hits.select("*", kk).filter(F.col("rank") <= F.col("k"))
    rel = (F.col("grade") >= 1).cast("double")
    q_k = per_k.groupBy("query_vec_id", "k").agg(
        F.sum(F.col("grade") / F.log2(F.col("rank") + 1)).alias("dcg"),
        F.sum(rel).alias("found"),
        F.min(F.when(F.col("grade") >= 1, F.col("rank"))).alias("first"),
        F.sum(rel * F.col("_found") / F.col("rank")).alias("ap_sum"),
    )
    idcg = ideal.select("query_vec_id", "grade", "_i", kk).filter(F.col("_i") <= F.col("k")).groupBy(
        "query_vec_id", "k").agg(F.sum(F.col("grade") / F.log2(F.col("_i") + 1)).alias("idcg"))
    base = rel_q.select("query_vec_id", "R", kk)
    full = base.join(q_k, ["query_vec_id", "k"], "left").join(idcg, ["query_vec_id", "k"], "left").fillna(
        0.0, ["dcg", "found", "ap_sum"])
    metrics = full.select(
        "k",
        F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")).otherwise(0.0).alias("ndcg"),
        (F.col("ap_sum") / F.least(F.col("k"), F.col("R"))).alias("map"),
        F.coalesce(1.0 / F.col("first"), F.lit(0.0)).alias("mrr"),
        (F.col("found") / F.col("R")).alias("recall"),
        (F.col("found") / F.col("k")).alias("precision"),
    )
    long = metrics.select("k", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in ("ndcg", "map", "mrr", "recall", "precision")
    ])).alias("_m"))
    return long.groupBy(F.col("_m.metric").alias("metric"), F.col("k").cast("int")).agg(
        F.avg("_m.v").alias("value"), F.count(F.lit(1)).alias("n_queries")
    )


# Valid vectors as double arrays with their norm; scores are 100 * cosine.
_VALID_VECTORS = """
vv AS (SELECT vec_id, collection, kind, CAST(embedding AS DOUBLE[]) AS e,
         sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS nrm
       FROM vectors
       WHERE embedding IS NOT NULL AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
         AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) > 0),
lj AS (SELECT query_vec_id, doc_vec_id, grade FROM (
         SELECT *, row_number() OVER (PARTITION BY query_vec_id, doc_vec_id ORDER BY judged_at DESC, judgment_id DESC) AS rn
         FROM judgments) WHERE rn = 1)"""

RETRIEVAL_EVALUATE_SQL = "WITH " + _VALID_VECTORS + """,
s AS (SELECT q.vec_id AS qid, d.vec_id AS did, 100 * list_inner_product(q.e, d.e) / (q.nrm * d.nrm) AS score
      FROM vv q JOIN vv d ON q.collection = d.collection AND q.kind = 'query' AND d.kind = 'passage'),
run AS (SELECT qid, did, row_number() OVER (PARTITION BY qid ORDER BY score DESC, did) AS rank FROM s QUALIFY rank <= 100),
rel AS (SELECT query_vec_id AS qid, sum(CASE WHEN grade >= 1 THEN 1 ELSE 0 END) AS R FROM lj GROUP BY ALL HAVING R > 0),
ks AS (SELECT unnest([1, 3, 5, 10, 100]) AS k),
hits AS (SELECT r.qid, r.rank, coalesce(j.grade, 0) AS grade,
           sum(CASE WHEN coalesce(j.grade, 0) >= 1 THEN 1 ELSE 0 END) OVER (PARTITION BY r.qid ORDER BY r.rank) AS found_so_far
         FROM run r LEFT JOIN lj j ON j.query_vec_id = r.qid AND j.doc_vec_id = r.did),
ideal AS (SELECT query_vec_id AS qid, grade,
            row_number() OVER (PARTITION BY query_vec_id ORDER BY grade DESC, doc_vec_id) AS i FROM lj),
per AS (SELECT rel.qid, ks.k, rel.R,
    (SELECT coalesce(sum(h.grade / log2(h.rank + 1)), 0) FROM hits h WHERE h.qid = rel.qid AND h.rank <= ks.k) AS dcg,
    (SELECT sum(i.grade / log2(i.i + 1)) FROM ideal i WHERE i.qid = rel.qid AND i.i <= ks.k) AS idcg,
    (SELECT count(*) FROM hits h WHERE h.qid = rel.qid AND h.rank <= ks.k AND h.grade >= 1) AS found,
    (SELECT min(h.rank) FROM hits h WHERE h.qid = rel.qid AND h.rank <= ks.k AND h.grade >= 1) AS first,
    (SELECT coalesce(sum(h.found_so_far / h.rank), 0) FROM hits h WHERE h.qid = rel.qid AND h.rank <= ks.k AND h.grade >= 1) AS ap
  FROM rel, ks),
m AS (SELECT k, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0.0 END AS ndcg, ap / least(k, R) AS map,
        coalesce(1.0 / first, 0.0) AS mrr, found / R AS recall, found / k AS precision FROM per)
SELECT metric, CAST(k AS INTEGER) AS k, avg(v) AS value, count(*) AS n_queries FROM (
  UNPIVOT m ON ndcg, map, mrr, recall, precision INTO NAME metric VALUE v) GROUP BY ALL"""


def rerank_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP and MRR of each query's judged candidates ordered by similarity, per collection and overall."""
    judged = latest_judgments(spark, data_dir)
    v = read_table(spark, data_dir, "vectors")
    qv = v.select(F.col("vec_id").alias("query_vec_id"), "collection", unit(F.col("embedding")).alias("_q"))
    dv = v.select(F.col("vec_id").alias("doc_vec_id"), unit(F.col("embedding")).alias("_d"))
    cands = judged.join(qv, "query_vec_id").join(dv, "doc_vec_id").filter(F.col("_q").isNotNull() & F.col("_d").isNotNull())
    scored = cands.select("collection", "query_vec_id", "doc_vec_id", (F.col("grade") >= 1).cast("long").alias("rel"),
                          (-100.0 * dot(F.col("_q"), F.col("_d"))).alias("_neg"))
    cum = running_totals(scored, ["query_vec_id"], ["_neg", "doc_vec_id"], {"rel": F.col("rel"), "n": F.lit(1)})
    per_q = cum.groupBy("collection", "query_vec_id").agg(
        F.sum("rel").alias("R"), F.count(F.lit(1)).alias("N"),
        F.sum(F.when(F.col("rel") == 1, F.col("cum_rel") / F.col("cum_n"))).alias("_ap"),
        F.min(F.when(F.col("rel") == 1, F.col("cum_n"))).alias("_first"),
    ).filter((F.col("R") >= 1) & (F.col("N") > F.col("R")))
    per_q = per_q.select("collection", (F.col("_ap") / F.col("R")).alias("ap"), (1.0 / F.col("_first")).alias("rr"))
    by_c = per_q.groupBy("collection").agg(F.avg("ap").alias("map"), F.avg("rr").alias("mrr"), F.count(F.lit(1)).alias("n_queries"))
    total = per_q.agg(F.avg("ap").alias("map"), F.avg("rr").alias("mrr"), F.count(F.lit(1)).alias("n_queries")).select(
        F.lit("all").alias("collection"), "map", "mrr", "n_queries")
    return by_c.unionByName(total)


RERANK_EVALUATE_SQL = "WITH " + _VALID_VECTORS + """,
c AS (SELECT q.collection, j.query_vec_id, j.doc_vec_id, CASE WHEN j.grade >= 1 THEN 1 ELSE 0 END AS rel,
        100 * list_inner_product(q.e, d.e) / (q.nrm * d.nrm) AS score
      FROM lj j JOIN vv q ON q.vec_id = j.query_vec_id JOIN vv d ON d.vec_id = j.doc_vec_id),
r AS (SELECT *, row_number() OVER w AS rank, sum(rel) OVER w AS found FROM c
      WINDOW w AS (PARTITION BY query_vec_id ORDER BY score DESC, doc_vec_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT collection, query_vec_id, sum(rel) AS R, count(*) AS N,
        sum(CASE WHEN rel = 1 THEN found / rank END) / sum(rel) AS ap, 1.0 / min(CASE WHEN rel = 1 THEN rank END) AS rr
      FROM r GROUP BY ALL HAVING R >= 1 AND N > R)
SELECT collection, avg(ap) AS map, avg(rr) AS mrr, count(*) AS n_queries FROM q GROUP BY collection
UNION ALL SELECT 'all', avg(ap), avg(rr), count(*) FROM q"""


def _valid_pairs(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    pairs = pair_scores(read_table(spark, data_dir, "text_pairs").filter(F.col("task") == task),
                        read_table(spark, data_dir, "vectors"), "left_vec_id", "right_vec_id", "vec_id", "embedding")
    c = cosine(F.col("_l"), F.col("_r"))
    return pairs.withColumn("_cos", c).filter(F.col("_cos").isNotNull())


def sts_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of gold similarity with cosine, -Manhattan and -Euclidean."""
    pairs = _valid_pairs(spark, data_dir, "sts").filter(F.col("gold").isNotNull())
    scores = pairs.select(
        "pair_id", "gold",
        F.col("_cos").alias("cosine"),
        (-manhattan(F.col("_l"), F.col("_r"))).alias("manhattan"),
        (-euclidean(F.col("_l"), F.col("_r"))).alias("euclidean"),
    )
    kinds = ("cosine", "manhattan", "euclidean")
    long = scores.select("pair_id", F.explode(F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(k).cast("double").alias("value")) for k in (*kinds, "gold")]
    )).alias("_k")).select("pair_id", "_k.kind", "_k.value")
    ranks = M.spearman_ranks(long, ["kind"], "value")
    ranked = long.join(ranks, ["kind", "value"])
    wide = ranked.groupBy("pair_id").pivot("kind", [*kinds, "gold"]).agg(F.first("rank"))
    spear = wide.agg(*[F.corr(k, "gold").alias(k) for k in kinds], F.count(F.lit(1)).alias("n"))
    pear = scores.agg(*[F.corr(k, "gold").alias(k) for k in kinds], F.count(F.lit(1)).alias("n"))
    out_p = pear.select(F.explode(F.array(*[F.struct(F.lit(f"{k}_pearson").alias("metric"), F.col(k).alias("value"))
                                            for k in kinds])).alias("_m"), "n")
    out_s = spear.select(F.explode(F.array(
        *[F.struct(F.lit(f"{k}_spearman").alias("metric"), F.col(k).alias("value")) for k in kinds])).alias("_m"), "n")
    return out_p.unionByName(out_s).select("_m.metric", "_m.value", F.col("n").alias("n_pairs"))


# Average ranks (ties share the mean rank) and Pearson correlations with gold.
STS_EVALUATE_SQL = "WITH " + _VALID_VECTORS + """,
p AS (SELECT t.pair_id, t.gold,
        list_inner_product(l.e, r.e) / (l.nrm * r.nrm) AS cosine,
        -list_sum(list_transform(list_zip(l.e, r.e), lambda z: abs(z[1] - z[2]))) AS manhattan,
        -sqrt(list_sum(list_transform(list_zip(l.e, r.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS euclidean
      FROM text_pairs t JOIN vv l ON l.vec_id = t.left_vec_id JOIN vv r ON r.vec_id = t.right_vec_id
      WHERE t.task = 'sts' AND t.gold IS NOT NULL),
rk AS (SELECT *, rank() OVER (ORDER BY cosine) + (count(*) OVER (PARTITION BY cosine) - 1) / 2.0 AS rc,
         rank() OVER (ORDER BY manhattan) + (count(*) OVER (PARTITION BY manhattan) - 1) / 2.0 AS rm,
         rank() OVER (ORDER BY euclidean) + (count(*) OVER (PARTITION BY euclidean) - 1) / 2.0 AS re,
         rank() OVER (ORDER BY gold) + (count(*) OVER (PARTITION BY gold) - 1) / 2.0 AS rg FROM p)
SELECT 'cosine_pearson' AS metric, corr(cosine, gold) AS value, count(*) AS n_pairs FROM rk
UNION ALL SELECT 'manhattan_pearson', corr(manhattan, gold), count(*) FROM rk
UNION ALL SELECT 'euclidean_pearson', corr(euclidean, gold), count(*) FROM rk
UNION ALL SELECT 'cosine_spearman', corr(rc, rg), count(*) FROM rk
UNION ALL SELECT 'manhattan_spearman', corr(rm, rg), count(*) FROM rk
UNION ALL SELECT 'euclidean_spearman', corr(re, rg), count(*) FROM rk"""


def pair_classify_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-threshold accuracy and F1 (with its precision and recall) and average precision of cosine."""
    pairs = _valid_pairs(spark, data_dir, "duplicate").select(
        F.lit(1).alias("_g"), F.col("_cos").alias("score"), F.col("gold").cast("int").alias("label"))
    best = M.best_threshold(pairs, ["_g"])
    ap = M.average_precision(pairs, ["_g"])
    j = best.join(ap, "_g", "left")
    return j.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                        for m in ("accuracy", "f1", "precision", "recall", "ap")])).alias("_m"),
                    "n_pairs").select("_m.metric", "_m.value", F.col("n_pairs").cast("long"))


PAIR_CLASSIFY_EVALUATE_SQL = "WITH " + _VALID_VECTORS + """,
p AS (SELECT list_inner_product(l.e, r.e) / (l.nrm * r.nrm) AS score, CAST(t.gold AS INTEGER) AS label
      FROM text_pairs t JOIN vv l ON l.vec_id = t.left_vec_id JOIN vv r ON r.vec_id = t.right_vec_id
      WHERE t.task = 'duplicate'),
c AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM p GROUP BY score),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c
      WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT score, pos, tp, fp, P, N, (tp + N - fp) / (P + N) AS acc,
        CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2.0 * tp / (2 * tp + fp + (P - tp)) ELSE 0.0 END AS f1,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
        CASE WHEN P > 0 THEN tp / P ELSE 0.0 END AS rec FROM r),
best AS (SELECT * FROM m ORDER BY f1 DESC, score ASC LIMIT 1),
cnt AS (SELECT count(*) AS n_pairs FROM p)
SELECT 'accuracy' AS metric, (SELECT max(acc) FROM m) AS value, n_pairs FROM cnt
UNION ALL SELECT 'f1', f1, n_pairs FROM best, cnt
UNION ALL SELECT 'precision', prec, n_pairs FROM best, cnt
UNION ALL SELECT 'recall', rec, n_pairs FROM best, cnt
UNION ALL SELECT 'ap', (SELECT sum(pos / P * tp / (tp + fp)) FROM m WHERE P > 0), n_pairs FROM cnt"""


def unpad_tokens(spark: SparkSession, data_dir: str, length: int = 16) -> DataFrame:
    """Kept (mask 1) positions with flat index row*L+pos, gap-free offsets and sequence lengths."""
    tv = read_table(spark, data_dir, "token_vectors")
    seqs = tv.groupBy("seq_id").agg(F.sum("attention_mask").cast("long").alias("seq_len"))
    placed = running_totals(seqs, [], ["seq_id"], {"n": F.col("seq_len"), "r": F.lit(1)})
    starts = placed.select("seq_id", "seq_len", (F.col("cum_r") - 1).alias("_row"), (F.col("cum_n") - F.col("seq_len")).alias("_start"))
    kept = tv.filter(F.col("attention_mask") == 1)
    ranked = kept.withColumn("_k", F.row_number().over(Window.partitionBy("seq_id").orderBy("pos")) - 1)
    j = ranked.join(starts, "seq_id")
    return j.select("seq_id", "pos", (F.col("_row") * length + F.col("pos")).cast("long").alias("flat_index"),
                    (F.col("_start") + F.col("_k")).cast("long").alias("offset"), F.col("seq_len").cast("int"), "state")


def repad_tokens(spark: SparkSession, data_dir: str, length: int = 16, width: int = 32) -> DataFrame:
    """Padded grids rebuilt from the kept positions, zero vectors elsewhere."""
    from sparktextprep.operators.sequences import repad

    kept = read_table(spark, data_dir, "token_vectors").filter(F.col("attention_mask") == 1)
    return repad(kept, "seq_id", "pos", "state", length, width)




# Reference SQL (DuckDB).
_VALID = "({v} IS NOT NULL AND NOT list_bool_or(list_transform({v}, lambda x: x IS NULL OR isnan(x))) AND list_sum(list_transform({v}, lambda x: x::DOUBLE * x::DOUBLE)) > 0)"
_NORM = "sqrt(list_sum(list_transform({v}, lambda x: x::DOUBLE * x::DOUBLE)))"
_DOT = "list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1]::DOUBLE * p[2]::DOUBLE))"

COSINE_PAIRS_SQL = f"""
SELECT p.pair_id, CASE WHEN {_VALID.format(v='l.embedding')} AND {_VALID.format(v='r.embedding')}
  THEN {_DOT.format(a='l.embedding', b='r.embedding')} / ({_NORM.format(v='l.embedding')} * {_NORM.format(v='r.embedding')}) END AS cosine
FROM text_pairs p LEFT JOIN vectors l ON l.vec_id = p.left_vec_id LEFT JOIN vectors r ON r.vec_id = p.right_vec_id"""

TOPK_SEARCH_SQL = f"""
WITH q AS (SELECT vec_id, collection, embedding AS e FROM vectors WHERE kind = 'query' AND {_VALID.format(v='embedding')}),
d AS (SELECT vec_id, collection, embedding AS e FROM vectors WHERE kind = 'passage' AND {_VALID.format(v='embedding')}),
s AS (SELECT q.vec_id AS query_vec_id, d.vec_id AS doc_vec_id,
        100.0 * {_DOT.format(a='q.e', b='d.e')} / ({_NORM.format(v='q.e')} * {_NORM.format(v='d.e')}) AS score
      FROM q JOIN d USING (collection))
SELECT query_vec_id, CAST(rank AS INTEGER) AS rank, doc_vec_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_vec_id ORDER BY score DESC, doc_vec_id) AS rank FROM s)
WHERE rank <= 10"""

POOL_FIRST_SQL = "SELECT seq_id, arg_min(state, pos) AS pooled FROM token_vectors GROUP BY seq_id"

L2_NORMALIZE_SQL = f"""
SELECT vec_id, CASE WHEN {_NORM.format(v='embedding')} > 0
  THEN list_transform(embedding, lambda x: x::DOUBLE / {_NORM.format(v='embedding')}) END AS unit FROM vectors"""

UNPAD_TOKENS_SQL = """
WITH s AS (SELECT seq_id, sum(attention_mask) AS n FROM token_vectors GROUP BY seq_id),
o AS (SELECT seq_id, n, row_number() OVER (ORDER BY seq_id) - 1 AS r,
        coalesce(sum(n) OVER (ORDER BY seq_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM s)
SELECT t.seq_id, t.pos, CAST(o.r * 16 + t.pos AS BIGINT) AS flat_index,
  CAST(o.start + row_number() OVER (PARTITION BY t.seq_id ORDER BY t.pos) - 1 AS BIGINT) AS "offset",
  CAST(o.n AS INTEGER) AS seq_len, t.state
FROM token_vectors t JOIN o USING (seq_id) WHERE t.attention_mask = 1"""

MATRYOSHKA_SIMILARITY_SQL = f"""
WITH p AS (SELECT p.pair_id, l.embedding AS a, r.embedding AS b, d
           FROM text_pairs p LEFT JOIN vectors l ON l.vec_id = p.left_vec_id LEFT JOIN vectors r ON r.vec_id = p.right_vec_id,
           (SELECT unnest([8, 16, 32, 64]) AS d)),
c AS (SELECT pair_id, d, a[1:d] AS a, b[1:d] AS b FROM p)
SELECT pair_id, CAST(d AS INTEGER) AS d, CASE WHEN {_VALID.format(v='a')} AND {_VALID.format(v='b')}
  THEN {_DOT.format(a='a', b='b')} / ({_NORM.format(v='a')} * {_NORM.format(v='b')}) END AS cosine FROM c"""


def choice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of questions whose highest-scoring candidate is a right answer.

    Questions are query vectors, candidates their judged passages (latest
    grade), scored by cosine similarity; the right answers of a question are
    its candidates with the top grade. Questions whose candidates all share
    one grade are left out. One row per collection and one for 'all'.
    """
    from sparktextprep.operators.scoring import choice_pick

    judged = latest_judgments(spark, data_dir)
    v = read_table(spark, data_dir, "vectors")
    qv = v.select(F.col("vec_id").alias("query_vec_id"), "collection", unit(F.col("embedding")).alias("_q"))
    dv = v.select(F.col("vec_id").alias("doc_vec_id"), unit(F.col("embedding")).alias("_d"))
    cands = judged.join(qv, "query_vec_id").join(dv, "doc_vec_id").filter(F.col("_q").isNotNull() & F.col("_d").isNotNull())
    scored = cands.select("collection", "query_vec_id", "doc_vec_id", "grade", dot(F.col("_q"), F.col("_d")).alias("score"))
    spread = scored.groupBy("query_vec_id").agg(F.max("grade").alias("_top"), F.min("grade").alias("_low"))
    picked = choice_pick(scored, "query_vec_id", "doc_vec_id", "score")
    j = (picked.join(spread.filter(F.col("_top") > F.col("_low")), "query_vec_id")
         .join(scored.select("query_vec_id", F.col("doc_vec_id").alias("picked"), "grade", "collection"), ["query_vec_id", "picked"]))
    hit = (F.col("grade") == F.col("_top")).cast("double")
    by_c = j.groupBy("collection").agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n_questions"))
    total = j.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n_questions")).select(
        F.lit("all").alias("collection"), "accuracy", "n_questions")
    return by_c.unionByName(total)


CHOICE_ACCURACY_SQL = "WITH " + _VALID_VECTORS + """,
c AS (SELECT q.collection, j.query_vec_id, j.doc_vec_id, j.grade,
        list_inner_product(q.e, d.e) / (q.nrm * d.nrm) AS score
      FROM lj j JOIN vv q ON q.vec_id = j.query_vec_id JOIN vv d ON d.vec_id = j.doc_vec_id),
spread AS (SELECT query_vec_id, max(grade) AS top FROM c GROUP BY query_vec_id HAVING max(grade) > min(grade)),
picked AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY query_vec_id ORDER BY score DESC, doc_vec_id) = 1),
h AS (SELECT p.collection, CASE WHEN p.grade = s.top THEN 1.0 ELSE 0.0 END AS hit FROM picked p JOIN spread s USING (query_vec_id))
SELECT collection, avg(hit) AS accuracy, count(*) AS n_questions FROM h GROUP BY collection
UNION ALL SELECT 'all', avg(hit), count(*) FROM h"""