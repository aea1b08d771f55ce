"""Corpus jobs for masked-LM data: tokens, vocabularies, ids, blocks and masks.

The vocabulary of a corpus is its most frequent basic tokens after the
reserved ids; it is computed once per session and input state, written as a
table, and joined by broadcast while its written size is within the bound of
:func:`sparktextprep.operators.joins.lookup_side` (else by a shuffle join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktextprep.constants import BLOCK_BATCH_ROWS, FIRST_TOKEN_ID, VOCAB_SIZE
from sparktextprep.functions.text import basic_tokens, is_blank
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.sequences import cut_blocks, mlm_mask, number_lines
from sparktextprep.operators.splits import hold_out
from sparktextprep.operators.tokens import (
    build_vocab,
    encode_with_vocab,
    frame_ids,
    pad_to,
    special_mask,
    special_rows,
    token_counts,
    truncate_framed,
    unk_share,
    wordpiece,
)
from sparktextprep.plans.inputs import datasets, materialized
from sparktextprep.session import spread
from sparktextprep.sources.tables import read_table

TRUNCATE_CAP = 512
PAD_LENGTH = 128
PAD_BATCH_ROWS = 32


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """corpus_lines with the corpus's max_seq_length as ``max_len`` (spread for tokenizing)."""
    lines = spread(read_table(spark, data_dir, "corpus_lines"))
    lengths = datasets(spark, data_dir).select(F.col("dataset").alias("corpus"), F.col("max_seq_length").alias("max_len"))
    return lines.join(lengths, "corpus", "left")


def corpus_vocabularies(spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE) -> DataFrame:
    """(corpus, token, token_id, n) of every corpus, materialised once."""
    def build() -> DataFrame:
        lines = spread(read_table(spark, data_dir, "corpus_lines"))
        tokens = lines.select("corpus", basic_tokens(F.col("text")).alias("tokens"))
        return build_vocab(token_counts(tokens, ["corpus"]), ["corpus"], size)

    return materialized(spark, f"corpus_vocab:{size}", data_dir, ("corpus_lines", "datasets"), build)


def blank_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding some non-blank character, unchanged."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return lines.filter(~is_blank(F.col("text"))).select("line_id", "text")


def basic_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basic token of every line, with its position in the line."""
    lines = spread(read_table(spark, data_dir, "corpus_lines"))
    # outer explode: no inferred size filter that would tokenize each text twice
    exploded = lines.select("line_id", F.posexplode_outer(basic_tokens(F.col("text"))).alias("pos", "token"))
    return exploded.filter(F.col("pos").isNotNull()).select("line_id", F.col("pos").cast("int"), "token")


def build_vocabulary(spark: SparkSession, data_dir: str, corpus: str = "web_corpus", size: int = VOCAB_SIZE) -> DataFrame:
    """Reserved ids plus the most frequent basic tokens of one corpus, with their counts."""
    lines = spread(read_table(spark, data_dir, "corpus_lines").filter(F.col("corpus") == corpus))
    tokens = lines.select(F.lit(corpus).alias("corpus"), basic_tokens(F.col("text")).alias("tokens"))
    kept = build_vocab(token_counts(tokens, ["corpus"]), ["corpus"], size)
    specials = special_rows(spark.range(1).select(F.lit(corpus).alias("corpus")))
    return kept.unionByName(specials.select("corpus", "token", "token_id", "n")).select(
        "token_id", "token", F.col("n").cast("long")
    )


def encoded_lines(spark: SparkSession, data_dir: str, max_inner: int | None = None) -> DataFrame:
    """Lines with non-null text and their vocabulary ids (unknown 100), not framed."""
    lines = corpus_lines(spark, data_dir).filter(F.col("text").isNotNull())
    tok = lines.withColumn("tokens", basic_tokens(F.col("text")))
    vocab = corpus_vocabularies(spark, data_dir)
    cap = None if max_inner is None else F.lit(max_inner)
    return encode_with_vocab(tok, vocab, "line_id", ["corpus"], "tokens", "ids", max_inner=cap, carry=["max_len"])


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed ids [101] + token ids + [102] of every non-null line and its unknown count."""
    enc = encoded_lines(spark, data_dir)
    ids = frame_ids(F.col("ids"))
    return enc.select("line_id", ids.alias("ids"), unk_share(ids).cast("int").alias("n_unknown"))


def _truncated(spark: SparkSession, data_dir: str, cap: int) -> DataFrame:
    """Framed ids cut to min(max_len, cap); only the kept tokens are looked up."""
    enc = encoded_lines(spark, data_dir, max_inner=None)
    limit = F.least(F.col("max_len"), F.lit(cap))
    framed = frame_ids(F.col("ids"))
    return enc.select("line_id", "corpus", truncate_framed(framed, limit).alias("ids"),
                      (F.size(framed) > limit).alias("truncated"))


def truncate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed ids cut to the corpus length (at most 512), end id kept last."""
    return _truncated(spark, data_dir, TRUNCATE_CAP).select("line_id", "ids", "truncated")


def pad_fixed(spark: SparkSession, data_dir: str, length: int = PAD_LENGTH) -> DataFrame:
    """Framed ids cut to ``length`` and right-padded to exactly ``length``, with the mask."""
    enc = encoded_lines(spark, data_dir)
    ids = truncate_framed(frame_ids(F.col("ids")), F.lit(length))
    padded, mask = pad_to(ids, length)
    return enc.select("line_id", padded.alias("input_ids"), mask.alias("attention_mask"))


def pad_dynamic(spark: SparkSession, data_dir: str, batch_rows: int = PAD_BATCH_ROWS, multiple: int = 8) -> DataFrame:
    """Pad to the longest row of each batch of ``batch_rows`` lines (line_id order), rounded up to ``multiple``."""
    trunc = _truncated(spark, data_dir, TRUNCATE_CAP).select("line_id", "ids")
    numbered = number_lines(trunc.withColumn("_all", F.lit(0)), ["_all"], ["line_id"], batch_rows)
    w = Window.partitionBy("batch")
    longest = F.max(F.size("ids")).over(w)
    target = (F.ceil(longest / multiple) * multiple).cast("int")
    staged = numbered.select("line_id", "batch", "ids", target.alias("_len"))
    padded, mask = pad_to(F.col("ids"), F.col("_len"))
    return staged.select("line_id", "batch", padded.alias("input_ids"), mask.alias("attention_mask"))


def unknown_ratio_check(spark: SparkSession, data_dir: str, limit: float = 0.10) -> DataFrame:
    """Share of id 100 among all framed ids (truncated to 512) of non-blank lines, per corpus."""
    lines = corpus_lines(spark, data_dir).filter(~is_blank(F.col("text")))
    tok = lines.withColumn("tokens", basic_tokens(F.col("text")))
    enc = encode_with_vocab(tok, corpus_vocabularies(spark, data_dir), "line_id", ["corpus"],
                            max_inner=F.lit(TRUNCATE_CAP - 2), carry=[])
    ids = frame_ids(F.col("ids"), TRUNCATE_CAP)
    agg = enc.groupBy("corpus").agg(
        F.sum(F.size(ids)).cast("long").alias("n_ids"), F.sum(unk_share(ids)).cast("long").alias("n_unknown")
    )
    ratio = F.col("n_unknown") / F.col("n_ids")
    return agg.select("corpus", "n_ids", "n_unknown", ratio.alias("ratio"), (ratio <= limit).alias("passes"))


def require_known_share(report: DataFrame) -> None:
    """Fail a preparation when any corpus has too many unknown ids."""
    failing = [r["corpus"] for r in report.filter(~F.col("passes")).select("corpus").collect()]
    if failing:
        raise ValueError(f"unknown-token share above the limit in {failing}")


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: lines, total, longest, mean and lower-median framed length, lines over the limit."""
    lines = corpus_lines(spark, data_dir).filter(F.col("text").isNotNull())
    n = (F.size(basic_tokens(F.col("text"))) + 2).cast("int")
    per_line = lines.select("corpus", "max_len", n.alias("length"))
    hist = per_line.groupBy("corpus", "length").agg(F.count(F.lit(1)).alias("c"), F.first("max_len").alias("max_len"))
    w = Window.partitionBy("corpus").orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("*", F.sum("c").over(w).alias("cum"), F.sum("c").over(Window.partitionBy("corpus")).alias("tot"))
    return cum.groupBy("corpus").agg(
        F.first("tot").cast("long").alias("n_lines"),
        F.sum(F.col("length") * F.col("c")).cast("long").alias("total_tokens"),
        F.max("length").cast("int").alias("max_length"),
        (F.sum(F.col("length") * F.col("c")) / F.first("tot")).alias("mean_length"),
        F.min(F.when(F.col("cum") * 2 >= F.col("tot"), F.col("length"))).cast("int").alias("median_length"),
        F.sum(F.when(F.col("length") > F.col("max_len"), F.col("c")).otherwise(0)).cast("long").alias("n_truncated"),
    )


def length_quantiles_approx(spark: SparkSession, data_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate framed-length quantiles per corpus from a mergeable sketch (no sort)."""
    lines = spread(read_table(spark, data_dir, "corpus_lines").filter(F.col("text").isNotNull()))
    n = F.size(basic_tokens(F.col("text"))) + 2
    agg = lines.groupBy("corpus").agg(F.percentile_approx(n, list(qs), 10000).alias("_q"))
    return agg.select("corpus", F.posexplode("_q").alias("_i", "length")).select(
        "corpus", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), F.col("length").cast("int")
    )


def mlm_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank line as [101] + first L-2 ids + [102], L = the corpus max_seq_length."""
    lines = corpus_lines(spark, data_dir).filter(~is_blank(F.col("text")))
    return line_rows(lines, corpus_vocabularies(spark, data_dir))


def line_rows(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Line-by-line rows from non-blank lines with ``max_len``; shared by the batch and stream jobs."""
    tok = lines.withColumn("tokens", basic_tokens(F.col("text")))
    enc = encode_with_vocab(tok, vocab, "line_id", ["corpus"], max_inner=F.col("max_len") - 2, carry=["max_len"])
    ids = frame_ids(F.col("ids"), F.col("max_len"))
    return enc.select("line_id", "corpus", ids.alias("input_ids"), special_mask(ids).alias("special_tokens_mask"),
                      F.size(ids).cast("int").alias("n_tokens"))


def mlm_blocks(spark: SparkSession, data_dir: str, batch_rows: int = BLOCK_BATCH_ROWS) -> DataFrame:
    """Blocks of L ids per corpus batch of ``batch_rows`` lines in file order; remainders dropped."""
    lines = corpus_lines(spark, data_dir).withColumn("tokens", F.coalesce(basic_tokens(F.col("text")),
                                                                         F.array().cast("array<string>")))
    staged = lines.select("corpus", "file_name", "line_no", "line_id", "tokens", "max_len")
    numbered = number_lines(staged, ["corpus"], ["file_name", "line_no", "line_id"], batch_rows)
    blocks = cut_blocks(numbered, corpus_vocabularies(spark, data_dir), ["corpus"], "max_len")
    return blocks.select("corpus", "batch", "block", "input_ids",
                         special_mask(F.col("input_ids"), (101, 102)).alias("special_tokens_mask"))


def mlm_masking(spark: SparkSession, data_dir: str, p: float = 0.15, seed: int = 42) -> DataFrame:
    """Masked-LM inputs and labels of every block, seeded and repeatable."""
    in_use = corpus_vocabularies(spark, data_dir).filter(F.col("token_id") >= FIRST_TOKEN_ID).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("_tokens"))
    blocks = mlm_blocks(spark, data_dir).join(lookup_side(in_use), "corpus", "left")
    size = F.greatest(F.coalesce("_tokens", F.lit(1)), F.lit(1))
    masked = mlm_mask(blocks, "input_ids", ["corpus", "batch", "block"], p=p, seed=seed, n_tokens=size)
    return masked.select("corpus", "batch", "block", F.col("masked_ids").alias("input_ids"), "labels")


def hold_out_split(spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 42) -> DataFrame:
    lines = read_table(spark, data_dir, "corpus_lines").select("line_id", "corpus")
    return hold_out(lines, "corpus", "line_id", percent, seed, exact=True).select("line_id", "corpus", "split")


def hold_out_split_approx(spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 42) -> DataFrame:
    lines = read_table(spark, data_dir, "corpus_lines").select("line_id", "corpus")
    return hold_out(lines, "corpus", "line_id", percent, seed, exact=False).select("line_id", "corpus", "split")


def wordpiece_split(spark: SparkSession, data_dir: str, top: int = 2000) -> DataFrame:
    """Greedy longest-match pieces of every distinct basic token.

    The piece vocabulary comes from the ``top`` most frequent tokens
    (collected: bounded by ``top``); splitting runs as a vectorised pandas
    UDF over the distinct-token table, not over rows.
    """
    lines = spread(read_table(spark, data_dir, "corpus_lines"))
    counts = token_counts(lines.select(basic_tokens(F.col("text")).alias("tokens")), [])
    best = [r["token"] for r in counts.orderBy(F.col("n").desc(), F.col("token")).limit(top).collect()]
    pieces = set()
    for t in best:
        for k in (1, 2, 3):
            if len(t) >= k:
                pieces.add(t[:k])
        for i in range(len(t)):
            for k in (1, 2):
                if i + k <= len(t):
                    pieces.add("##" + t[i:i + k])
    shared = spark.sparkContext.broadcast(frozenset(pieces))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(tokens):
        vocab = shared.value
        return tokens.map(lambda t: wordpiece(t, vocab))

    return counts.select("token").select("token", split(F.col("token")).alias("pieces"))




# Reference SQL. DuckDB tokens: lower, strip_accents, then the same token
# pattern written for RE2.
_DUCK_CJK = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2FA1F}"
_DUCK_BLANKS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_DUCK_TOKEN = (
    "[" + _DUCK_CJK + "]|[\\pP$+<=>^`|~]|[^" + _DUCK_BLANKS + "\\pP$+<=>^`|~" + _DUCK_CJK + "]+"
)
_DUCK_TOKENS = f"regexp_extract_all(strip_accents(lower(text)), '{_DUCK_TOKEN}')"

TOKENS_CTE = f"""
lines AS (SELECT l.*, d.max_seq_length AS max_len FROM corpus_lines l LEFT JOIN datasets d ON d.dataset = l.corpus),
toks AS (SELECT line_id, corpus, max_len, text, {_DUCK_TOKENS} AS tokens FROM lines WHERE text IS NOT NULL),
counts AS (SELECT corpus, token, count(*) AS n FROM (SELECT corpus, unnest(tokens) AS token FROM toks) GROUP BY ALL),
vocab AS (SELECT corpus, token, n, CAST(r + 103 AS INTEGER) AS token_id FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY n DESC, token) AS r FROM counts) WHERE r <= 30424),
encoded AS (
  SELECT t.line_id, t.corpus, t.max_len, t.text,
    coalesce(list(coalesce(v.token_id, 100) ORDER BY u.pos) FILTER (WHERE u.pos IS NOT NULL), []) AS ids
  FROM toks t
  LEFT JOIN (SELECT line_id, corpus, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks) u
    ON u.line_id = t.line_id
  LEFT JOIN vocab v ON v.corpus = u.corpus AND v.token = u.token
  GROUP BY t.line_id, t.corpus, t.max_len, t.text
)"""

BUILD_VOCABULARY_SQL = "WITH " + TOKENS_CTE + """
SELECT token_id, token, n FROM vocab WHERE corpus = 'web_corpus'
UNION ALL SELECT * FROM (VALUES (0, '[PAD]', 0), (100, '[UNK]', 0), (101, '[CLS]', 0), (102, '[SEP]', 0), (103, '[MASK]', 0))"""

ENCODE_TOKENS_SQL = "WITH " + TOKENS_CTE + """
SELECT line_id, CAST([101] || ids || [102] AS INTEGER[]) AS ids,
  CAST(len(list_filter(ids, lambda x: x = 100)) AS INTEGER) AS n_unknown FROM encoded"""

TRUNCATE_IDS_SQL = "WITH " + TOKENS_CTE + """
SELECT line_id,
  CAST(CASE WHEN len(ids) + 2 > least(max_len, 512) THEN [101] || ids[1:least(max_len, 512) - 2] || [102]
       ELSE [101] || ids || [102] END AS INTEGER[]) AS ids,
  len(ids) + 2 > least(max_len, 512) AS truncated
FROM encoded"""

PAD_FIXED_SQL = "WITH " + TOKENS_CTE + """,
t AS (SELECT line_id, CASE WHEN len(ids) + 2 > 128 THEN [101] || ids[1:126] || [102] ELSE [101] || ids || [102] END AS f
      FROM encoded)
SELECT line_id, CAST(f || list_transform(range(128 - len(f)), lambda i: 0) AS INTEGER[]) AS input_ids,
  CAST(list_transform(range(128), lambda i: CASE WHEN i < len(f) THEN 1 ELSE 0 END) AS INTEGER[]) AS attention_mask
FROM t"""

# Batches of 32 lines in line_id order, padded to their longest row rounded up to 8.
PAD_DYNAMIC_SQL = "WITH " + TOKENS_CTE + """,
t AS (SELECT line_id, CASE WHEN len(ids) + 2 > least(max_len, 512) THEN [101] || ids[1:least(max_len, 512) - 2] || [102]
                           ELSE [101] || ids || [102] END AS f FROM encoded),
n AS (SELECT *, (row_number() OVER (ORDER BY line_id) - 1) // 32 AS batch FROM t),
b AS (SELECT *, CAST(ceil(max(len(f)) OVER (PARTITION BY batch) / 8.0) * 8 AS INTEGER) AS width FROM n)
SELECT line_id, CAST(batch AS BIGINT) AS batch,
  CAST(f || list_transform(range(width - len(f)), lambda i: 0) AS INTEGER[]) AS input_ids,
  CAST(list_transform(range(width), lambda i: CASE WHEN i < len(f) THEN 1 ELSE 0 END) AS INTEGER[]) AS attention_mask
FROM b"""

MLM_LINE_ROWS_SQL = "WITH " + TOKENS_CTE + f""",
f AS (SELECT line_id, corpus, [101] || ids[1:max_len - 2] || [102] AS ids FROM encoded
      WHERE NOT regexp_full_match(text, '[{_DUCK_BLANKS}]*'))
SELECT line_id, corpus, CAST(ids AS INTEGER[]) AS input_ids,
  CAST(list_transform(ids, lambda x: CASE WHEN x IN (0, 101, 102) THEN 1 ELSE 0 END) AS INTEGER[]) AS special_tokens_mask,
  CAST(len(ids) AS INTEGER) AS n_tokens FROM f"""

UNKNOWN_RATIO_CHECK_SQL = "WITH " + TOKENS_CTE + f""",
f AS (SELECT corpus, [101] || ids[1:510] || [102] AS ids FROM encoded
      WHERE NOT regexp_full_match(text, '[{_DUCK_BLANKS}]*'))
SELECT corpus, CAST(sum(len(ids)) AS BIGINT) AS n_ids,
  CAST(sum(len(list_filter(ids, lambda x: x = 100))) AS BIGINT) AS n_unknown,
  sum(len(list_filter(ids, lambda x: x = 100))) / sum(len(ids)) AS ratio,
  sum(len(list_filter(ids, lambda x: x = 100))) / sum(len(ids)) <= 0.10 AS passes
FROM f GROUP BY corpus"""

LENGTH_PROFILE_SQL = "WITH " + TOKENS_CTE + """,
l AS (SELECT corpus, max_len, len(tokens) + 2 AS length FROM toks)
SELECT corpus, count(*) AS n_lines, CAST(sum(length) AS BIGINT) AS total_tokens, CAST(max(length) AS INTEGER) AS max_length,
  avg(length) AS mean_length, CAST(quantile_disc(length, 0.5) AS INTEGER) AS median_length,
  CAST(sum(CASE WHEN length > max_len THEN 1 ELSE 0 END) AS BIGINT) AS n_truncated
FROM l GROUP BY corpus"""

BLANK_FILTER_SQL = f"""
SELECT line_id, text FROM corpus_lines WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[{_DUCK_BLANKS}]*')"""

BASIC_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {_DUCK_TOKENS} AS t FROM corpus_lines WHERE text IS NOT NULL)"""

HOLD_OUT_SPLIT_SQL = """
SELECT line_id, corpus, CASE WHEN r <= (n * 10 + 99) // 100 THEN 'validation' ELSE 'train' END AS split FROM (
  SELECT line_id, corpus, row_number() OVER (PARTITION BY corpus ORDER BY md5('42:' || CAST(line_id AS VARCHAR)), line_id) AS r,
    count(*) OVER (PARTITION BY corpus) AS n FROM corpus_lines)"""

MLM_BLOCKS_SQL = "WITH " + TOKENS_CTE + """,
all_lines AS (
  SELECT l.corpus, l.line_id, l.file_name, l.line_no, l.max_len,
    [101] || coalesce(e.ids, []) || [102] AS f
  FROM lines l LEFT JOIN encoded e USING (line_id)
),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY corpus ORDER BY file_name, line_no, line_id) - 1) // 1000 AS batch,
    row_number() OVER (PARTITION BY corpus ORDER BY file_name, line_no, line_id) AS o
  FROM all_lines
),
offs AS (
  SELECT *, coalesce(sum(len(f)) OVER (PARTITION BY corpus, batch ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
    sum(len(f)) OVER (PARTITION BY corpus, batch) AS total
  FROM numbered
),
flat AS (
  SELECT corpus, batch, max_len, total, off + generate_subscripts(f, 1) - 1 AS g, unnest(f) AS id FROM offs
)
SELECT corpus, CAST(batch AS BIGINT) AS batch, CAST(g // max_len AS INTEGER) AS block,
  CAST(list(id ORDER BY g) AS INTEGER[]) AS input_ids,
  CAST(list(CASE WHEN id IN (101, 102) THEN 1 ELSE 0 END ORDER BY g) AS INTEGER[]) AS special_tokens_mask
FROM flat WHERE g // max_len < total // max_len
GROUP BY corpus, batch, g // max_len"""


def arrival_blocks(spark: SparkSession, data_dir: str, batch_rows: int = BLOCK_BATCH_ROWS) -> DataFrame:
    """Blocks with lines numbered in arrival order (ingested_at, line_id): the batch form of the block stream."""
    lines = corpus_lines(spark, data_dir).withColumn("tokens", F.coalesce(basic_tokens(F.col("text")),
                                                                         F.array().cast("array<string>")))
    staged = lines.select("corpus", "ingested_at", "line_id", "tokens", "max_len")
    numbered = number_lines(staged, ["corpus"], ["ingested_at", "line_id"], batch_rows)
    blocks = cut_blocks(numbered, corpus_vocabularies(spark, data_dir), ["corpus"], "max_len")
    return blocks.select("corpus", "batch", "block", "input_ids",
                         special_mask(F.col("input_ids"), (101, 102)).alias("special_tokens_mask"))
