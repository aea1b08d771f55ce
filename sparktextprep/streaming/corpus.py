"""Streaming corpus jobs: line rows and fixed-length blocks as lines arrive.

* :func:`start_line_rows` runs the batch line-row code on every micro-batch
  (``foreachBatch``) and commits each batch's output once: a batch already
  committed is skipped on replay, and readers only see committed output, so
  a restart neither repeats nor loses lines.
* :func:`start_blocks` carries, per corpus, the lines of the open batch from
  one micro-batch to the next (1,000 at most), so blocks that span
  micro-batches come out exactly as in one pass. Numbering and cutting are
  those of the batch job, spread over all tasks. Lines to carry and new blocks
  are committed once per micro-batch, and the blocks then moved to the sink
  under fixed names, so a restart neither repeats nor drops any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktextprep.constants import BLOCK_BATCH_ROWS, CLS_ID, SEP_ID
from sparktextprep.functions.text import basic_tokens, is_blank
from sparktextprep.operators.joins import lookup_side
from sparktextprep.operators.ordering import ordinals
from sparktextprep.operators.sequences import cut_blocks
from sparktextprep.operators.tokens import special_mask
from sparktextprep.session import cut_lineage, spread
from sparktextprep.sources.cache import list_dirs, path_exists

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("corpus", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
])

BLOCK_SCHEMA = T.StructType([
    T.StructField("corpus", T.StringType()), T.StructField("batch", T.LongType()),
    T.StructField("block", T.IntegerType()), T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("special_tokens_mask", T.ArrayType(T.IntegerType())),
])

#: A line with its place in its corpus, in arrival order.
CARRIED_SCHEMA = T.StructType([*(f for f in LINE_SCHEMA.fields if f.name in ("line_id", "corpus", "text", "ingested_at")),
                               T.StructField("_ord", T.LongType())])


def read_lines(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """Corpus lines arriving as Parquet files, oldest file first, with a fixed schema."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)


def committed_batches(spark: SparkSession, sink: str) -> list[str]:
    """Committed output folders of a foreachBatch sink, one per batch id."""
    done = []
    for batch_dir in list_dirs(spark, sink):
        attempts = [a for a in list_dirs(spark, batch_dir) if path_exists(spark, f"{a}/_SUCCESS")]
        if attempts:
            done.append(attempts[0])
    return done


def read_committed(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    paths = committed_batches(spark, sink)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def commit_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's output unless that batch is already committed.

    Each attempt writes to its own folder; the folder counts once its
    ``_SUCCESS`` marker exists, so a failed attempt is never read and a
    replayed batch is not written twice.
    """
    spark = df.sparkSession
    batch_dir = f"{sink.rstrip('/')}/batch_id={batch_id:012d}"
    for attempt in list_dirs(spark, batch_dir):
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex[:12]}")


def start_line_rows(spark: SparkSession, source: str, vocab: DataFrame, lengths: DataFrame,
                    sink: str, checkpoint: str, max_files: int = 1):
    """Start the line-row stream; returns the StreamingQuery (runs until the source is drained)."""
    from sparktextprep.plans.corpus_jobs import line_rows

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter(~is_blank(F.col("text"))).join(lengths, "corpus", "left")
        commit_batch(line_rows(lines, vocab), sink, batch_id)

    return (read_lines(spark, source, max_files).writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _committed(spark: SparkSession, sink: str, batch_id: int) -> str | None:
    """Folder of the committed output of one micro-batch, if there is any."""
    done = [a for a in list_dirs(spark, f"{sink}/batch_id={batch_id:012d}") if path_exists(spark, f"{a}/_SUCCESS")]
    return done[0] if done else None


def _publish(spark: SparkSession, folder: str, sink: str, batch_id: int) -> None:
    """Move the files that a micro-batch has written to ``folder`` into ``sink``; those of an earlier attempt are there already."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(sink).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(sink))
    for status in fs.listStatus(path(folder)):
        name = status.getPath().getName()
        if name.startswith("part-") and not fs.rename(status.getPath(), path(f"{sink}/batch-{batch_id:012d}-{name}")):
            raise OSError(f"could not move {name} to {sink}")


def _new_blocks(lines: DataFrame, carried: DataFrame, vocab: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Blocks of ``lines`` (with ``_ord`` and ``batch``) but for those that the ``carried`` lines among them filled before."""
    known = F.create_map(*[F.lit(x) for item in lengths.items() for x in item])[F.col("corpus")] if lengths else F.lit(None)
    length = F.when(known.isNotNull(), known).otherwise(F.raise_error(F.concat(F.lit("no block length for corpus "), F.col("corpus")))).cast("int")
    tokens = F.coalesce(basic_tokens(F.col("text")), F.array().cast("array<string>"))
    blocks = cut_blocks(lines.select("corpus", "batch", "_ord", tokens.alias("tokens"), length.alias("_length")), vocab, ["corpus"], "_length")
    filled = carried.groupBy("corpus", "batch").agg(F.floor(F.sum(F.size(tokens) + 2) / F.first(length)).alias("_filled"))
    return (blocks.join(lookup_side(filled), ["corpus", "batch"], "left").filter(F.col("block") >= F.coalesce("_filled", F.lit(0)))
            .select("corpus", "batch", "block", "input_ids", special_mask(F.col("input_ids"), (CLS_ID, SEP_ID)).alias("special_tokens_mask")))


def start_blocks(spark: SparkSession, source: str, vocab: DataFrame, lengths: dict[str, int],
                 sink: str, checkpoint: str, batch_rows: int = BLOCK_BATCH_ROWS, max_files: int = 1):
    """Start the block stream into a folder of Parquet files; returns the StreamingQuery.

    Each micro-batch joins its lines to those carried over, cuts them with
    the fixed vocabulary, and leaves out the blocks written before.
    """
    carry, written = (f"{checkpoint.rstrip('/')}/{name}" for name in ("carried", "blocks"))
    batch = F.floor(F.col("_ord") / batch_rows).cast("long")

    def each(arrived: DataFrame, batch_id: int) -> None:
        session = arrived.sparkSession
        before = _committed(session, carry, batch_id - 1)
        carried = (session.read.schema(CARRIED_SCHEMA).parquet(before) if before else session.createDataFrame([], CARRIED_SCHEMA)).withColumn("batch", batch)
        if not _committed(session, written, batch_id):
            seen = carried.groupBy("corpus").agg((F.max("_ord") + 1).alias("_seen"))
            fresh = ordinals(arrived.select("line_id", "corpus", "text", "ingested_at"), ["corpus"], ["ingested_at", "line_id"], "_ord")
            placed = fresh.join(lookup_side(seen), "corpus", "left").withColumn("_ord", F.col("_ord") + F.coalesce("_seen", F.lit(0)))
            lines = spread(cut_lineage(carried.unionByName(placed.drop("_seen").withColumn("batch", batch))))
            last = lines.groupBy("corpus").agg(F.max("batch").alias("batch"))
            commit_batch(lines.join(lookup_side(last), ["corpus", "batch"]).select(*CARRIED_SCHEMA.names), carry, batch_id)
            commit_batch(_new_blocks(lines, carried, vocab, lengths), written, batch_id)
        _publish(session, _committed(session, written, batch_id), sink, batch_id)

    return (read_lines(spark, source, max_files).writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
