"""The block stream carries only the lines of an open batch between micro-batches."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sparktextprep.constants import CLS_ID, SEP_ID
from sparktextprep.streaming.corpus import BLOCK_SCHEMA, CARRIED_SCHEMA, LINE_SCHEMA, start_blocks


def test_blocks_span_micro_batches_with_few_lines_carried(spark, scratch_dir):
    root = f"{scratch_dir}/block-stream"
    vocab = spark.createDataFrame([("c", f"w{i}", 200 + i) for i in range(25)], "corpus string, token string, token_id int")
    lines = [(i, "c", "f", i, f"w{i} w{i}", datetime(2024, 1, 1) + timedelta(seconds=i)) for i in range(25)]
    for first, end in ((0, 7), (7, 25)):
        spark.createDataFrame(lines[first:end], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
        query = start_blocks(spark, f"{root}/source", vocab, {"c": 8}, f"{root}/sink", f"{root}/ckpt", batch_rows=10)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    want = []
    for batch in range(3):
        ids = [x for i in range(batch * 10, min(batch * 10 + 10, 25)) for x in (CLS_ID, 200 + i, 200 + i, SEP_ID)]
        want += [(batch, b, ids[b * 8:b * 8 + 8]) for b in range(len(ids) // 8)]
    got = spark.read.schema(BLOCK_SCHEMA).parquet(f"{root}/sink")
    assert sorted((r["batch"], r["block"], r["input_ids"]) for r in got.collect()) == want
    carried = spark.read.schema(CARRIED_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/ckpt/carried")
    assert carried.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 10
