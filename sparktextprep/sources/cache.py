"""Prepared-data cache keyed by a fingerprint of inputs and parameters.

A preparation is written once under ``<root>/<name>-<fingerprint>`` and read
back while the inputs (paths, sizes, modification times) and parameters
stay the same. A changed input or parameter gives a new fingerprint and so
a new folder; ``overwrite=True`` writes a fresh copy under a new run folder.
A copy counts only once its ``_SUCCESS`` marker exists, so an interrupted
write is never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path``, oldest first by modification time."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    found = [(s.getModificationTime(), str(s.getPath().toString())) for s in fs.listStatus(p) if s.isDirectory()]
    return [d for _, d in sorted(found)]


def input_signature(spark: SparkSession, paths: Sequence[str]) -> list:
    """(path, total size, latest modification time) of every input path."""
    sig = []
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        if not fs.exists(p):
            sig.append((path, None, None))
            continue
        files = fs.listFiles(p, True)
        size, mtime = 0, 0
        while files.hasNext():
            st = files.next()
            size += st.getLen()
            mtime = max(mtime, st.getModificationTime())
        sig.append((path, size, mtime))
    return sig


def fingerprint(params: dict, signature: list) -> str:
    blob = json.dumps({"params": params, "inputs": signature}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:20]


def prepared(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    root: str,
    name: str,
    params: dict,
    inputs: Sequence[str],
    *,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """The prepared frame: read from the cache, or built, written and read back."""
    key = fingerprint(params, input_signature(spark, inputs))
    base = f"{root.rstrip('/')}/{name}-{key}"
    done = [d for d in list_dirs(spark, base) if path_exists(spark, f"{d}/_SUCCESS")]
    if done and not overwrite:
        return spark.read.parquet(done[-1])
    target = f"{base}/run-{uuid.uuid4().hex[:12]}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
