"""The corpus operators applied to the tables of a data folder; each job returns one result for every row it reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.llm import byte_bpe, filter_audit, language, licences, line_runs, near_duplicates, nearest, packing, set_sketches, sharding, toxicity
from sparktextprep.llm.fragments import read_spec, small_batches
from sparktextprep.session import cut_lineage

SHARDS = 40
SEQUENCE_LENGTH = 2048
END_ID = 0

#: Labelled documents of each class that the toxicity model learns from at most.
TOXICITY_TEXTS = 8_000
#: Documents of this score and above count as toxic.
TOXIC = 0.3

#: Notices whose places the licence report counts, as words by label.
REPORTED_NOTICES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_spec(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; a document counts 16 bytes besides its text."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", (sharding.text_bytes(F.col("text")) + 16).alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                        sharding.sort_key(F.col("text"), F.col("doc_id")).alias("key"))
    return (sharding.shard_rows(sized, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the others are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of line runs of 50 words or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.deduplicate_lines(docs)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-edited versions, and how alike they are."""
    return set_sketches.fingerprint_edits(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors by cosine for every fiftieth embedding, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document says about licences: places of the reported notices, and all labels found."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", licences.scan_licences(F.col("text"), REPORTED_NOTICES).alias("f"))
    return found.select(
        "doc_id", "f.n_words", F.size("f.places").cast("long").alias("n_base"),
        F.array_min("f.places.word").alias("first_word"), F.array_max("f.places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("f.places.label")), ",").alias("base_labels"),
        F.array_join("f.labels", ",").alias("labels"), F.array_join("f.choices", " | ").alias("choices"), "f.score")


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level ids and the text decoded from them, as lengths and digests."""
    spec = tokenizer_spec("byte_bpe_50k.json")
    ids = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode_bytes(F.col("text"), spec).alias("ids"))
    digests = ids.withColumn("decoded", byte_bpe.decode_bytes(F.col("ids"), spec)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
    with small_batches(spark):
        return cut_lineage(digests)


def pack_documents(documents: DataFrame) -> DataFrame:
    """The token pieces of ``documents`` (``doc_id``, ``text``) with their place in sequences of 2,048 tokens."""
    encoded = documents.select("doc_id", packing.encode_words(F.col("text"), tokenizer_spec("word_bpe_49k.json"), END_ID).alias("ids"))
    pieces = (packing.cut_pieces(encoded, "ids", SEQUENCE_LENGTH)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    with small_batches(documents.sparkSession):
        stored = cut_lineage(pieces)
    return packing.pack_pieces(stored, ["doc_id", "piece", "ids_crc32"], SEQUENCE_LENGTH)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common text filters remove from each source, in every order they can run in.

    A: fewer than 50 words. B: fewer than 65 % distinct words. C: more than
    5 % capital letters A-Z. D: a sign of ``#$%&*|``. E: the same text as a
    document of smaller id. A null text is empty, a null source is ''.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    checked = cut_lineage(read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct_words"), F.length(text).alias("chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).alias("capitals"), text.rlike(r"[#$%&*|]").alias("signs")))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = (checked.join(labels, "doc_id", "left")
            .join(filter_audit.repeats_of_smaller_keys(checked, "doc_id", "content"), "doc_id", "left"))
    is_first = F.coalesce(F.array_contains("firsts", F.col("content")), F.col("doc_id").isNull())
    fails = {"A": F.col("words") < 50, "B": 100 * F.col("distinct_words") < 65 * F.col("words"),
             "C": 100 * F.col("capitals") > 5 * F.col("chars"), "D": F.col("signs"), "E": ~is_first}
    return filter_audit.audit_filters(rows, "part", fails, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels; the other documents are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out & F.col("toxic").isin(0, 1))
    chosen = toxicity.sample_labels(labels, "doc_id", "toxic", TOXICITY_TEXTS)  # its size is bounded
    model = toxicity.fit_toxicity_model(docs.join(F.broadcast(chosen), "doc_id"), label="toxic", weight="weight")
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC).cast("int").alias("predicted"), "t.clauses")
