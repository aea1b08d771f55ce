"""Inputs for an existing model, in that model's own word-piece vocabulary.

The vocabulary is the table ``vocab_pieces``. Ids of hashed or counted
vocabularies suit a model that is trained from scratch; one that is trained
on further needs these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.constants import BLOCK_BATCH_ROWS, CLS_ID, PAD_ID, SEP_ID, UNK_ID
from sparktextprep.functions.arrays import argmax
from sparktextprep.functions.text import basic_tokens
from sparktextprep.operators.pieces import cut_id_blocks, load_pieces, piece_ids
from sparktextprep.operators.sequences import number_lines
from sparktextprep.operators.splits import hold_out
from sparktextprep.operators.tokens import frame_ids, pad_to, special_mask, unk_share
from sparktextprep.plans.corpus_jobs import corpus_lines, require_known_share
from sparktextprep.plans.inputs import labelled_scores
from sparktextprep.plans.prepare_jobs import labelled_sentences
from sparktextprep.plans.score_jobs import is_validation
from sparktextprep.session import cut_lineage
from sparktextprep.sources.tables import read_table, write_table


def prepare_given_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded rows of all valid single-label examples, in the given vocabulary; long texts are cut after their last whole piece."""
    pieces = load_pieces(read_table(spark, data_dir, "vocab_pieces"))
    inner = F.col("_max_len") - 2
    ids = piece_ids(basic_tokens(F.col("sentence")), pieces, inner)
    rows = labelled_sentences(spark, data_dir).select("dataset", "example_id", "split", "label_id", "_max_len", ids.alias("_ids"))
    framed = frame_ids(F.col("_ids")).cast("array<long>")
    padded, mask = pad_to(F.col("_framed"), F.col("_max_len"))
    return rows.withColumn("_framed", framed).select(
        "dataset", "example_id", "split", "label_id", padded.cast("array<long>").alias("input_ids"), mask.alias("attention_mask"),
        unk_share(F.col("_framed")).cast("int").alias("n_unknown"))


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's accuracy on validation texts that the maximum length cuts, beside that on whole ones."""
    pieces = load_pieces(read_table(spark, data_dir, "vocab_pieces"))
    length = F.coalesce(F.size(piece_ids(basic_tokens(F.col("sentence")), pieces)), F.lit(0)) + 2  # with both frame ids
    texts = labelled_sentences(spark, data_dir).filter(is_validation()).select("example_id", "_max_len", length.alias("length"))
    scored = labelled_scores(spark, data_dir, valid_only=True).filter(is_validation())
    right = argmax(F.col("logits")) == F.col("label_id")
    return scored.join(texts, "example_id").groupBy("run_name", "dataset", "split", (F.col("length") > F.col("_max_len")).alias("truncated")).agg(
        F.count("*").alias("n_rows"), F.avg("length").alias("mean_length"), F.avg(right.cast("double")).alias("accuracy"))


def pretrain_prepare(spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 42, batch_rows: int = BLOCK_BATCH_ROWS) -> DataFrame:
    """Blocks of ids for continued training on each corpus, with ``percent`` of its lines held out for validation.

    Lines are held out before blocks are cut, so no line is in both splits.
    Blank lines give their two frame ids.
    """
    pieces = load_pieces(read_table(spark, data_dir, "vocab_pieces"))
    ids = frame_ids(F.coalesce(piece_ids(basic_tokens(F.col("text")), pieces), F.array().cast("array<long>"))).cast("array<long>")
    lines = cut_lineage(corpus_lines(spark, data_dir).select("corpus", "line_id", "file_name", "line_no", "max_len", ids.alias("ids")))
    narrow = lines.select("corpus", "line_id", "file_name", "line_no", "max_len", F.size("ids").alias("n_ids"))
    dealt = number_lines(hold_out(narrow, "corpus", "line_id", percent, seed), ["corpus", "split"],
                         ["file_name", "line_no", "line_id"], batch_rows)
    blocks = cut_id_blocks(lines, dealt, ["corpus", "split"], "line_id", "max_len")
    return blocks.select("corpus", "split", "batch", "block", "input_ids",
                         special_mask(F.col("input_ids"), (CLS_ID, SEP_ID)).alias("special_tokens_mask"))


def unknown_share(rows: DataFrame, group: str, limit: float = 0.10) -> DataFrame:
    """Per ``group``: ``n_ids`` without padding, ``n_unknown``, their ``ratio`` and whether it is within ``limit``."""
    inside = F.filter("input_ids", lambda x: x != PAD_ID)
    counted = rows.groupBy(group).agg(F.sum(F.size(inside)).alias("n_ids"),
                                      F.sum(F.size(F.filter("input_ids", lambda x: x == UNK_ID))).alias("n_unknown"))
    return counted.withColumn("ratio", F.col("n_unknown") / F.col("n_ids")).withColumn("passes", F.col("ratio") <= limit)


def write_given_vocabulary(spark: SparkSession, data_dir: str, out: str) -> None:
    """Prepared rows to the new table ``<out>/rows`` by dataset and split, corpus blocks to ``<out>/blocks`` by corpus and split.

    Fails before writing if a dataset or corpus has more unknown ids than the
    limit: its text then does not suit the model's vocabulary.
    """
    for job, group, name in ((prepare_given_vocabulary, "dataset", "rows"), (pretrain_prepare, "corpus", "blocks")):
        rows = cut_lineage(job(spark, data_dir))
        require_known_share(unknown_share(rows, group).withColumnRenamed(group, "corpus"))
        write_table(rows, f"{out}/{name}", (group, "split"))
