"""A training corpus from raw documents: known languages, no repeated runs of lines, no near copies, packed sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``; the last returns the place of every token piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.llm import jobs, language, line_runs, near_duplicates
from sparktextprep.llm.fragments import small_batches
from sparktextprep.session import cut_lineage

#: Documents whose most likely language is less sure than this are left out.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages; those without text or letters go."""
    model = language.fit_language_model(docs)
    found = docs.withColumn("_found", language.predict_language(F.col("text"), model))
    sure = (F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    with small_batches(spark):  # whole documents wait in memory while Python reads their texts
        return cut_lineage(found.filter(sure).drop("_found"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of long line runs; a document that was nothing but copies goes."""
    cut = line_runs.deduplicate_lines(docs).filter("removed_lines = 0 or text <> ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class; a document whose id is null stays, as nothing names it."""
    gone = near_duplicates.near_duplicate_classes(docs).filter("not keep").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces in sequences of 2,048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("line runs", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each stored before the next reads it."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
