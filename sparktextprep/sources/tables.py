"""Reading the Parquet tables of a data folder, and the tables the jobs write.

Writers never replace or delete what is there:

* :func:`write_table` writes a new table (the path must not exist);
* :func:`append_stage` appends rows under a ``stage`` partition
  (quarantines), so every stage adds to the same table;
* :func:`write_version` / :func:`read_latest` keep a table as numbered
  snapshots: a snapshot counts once its ``_SUCCESS`` marker exists, and
  readers take the newest complete one, so a writer stopped half-way leaves
  the previous snapshot in force;
* :func:`upsert_latest` merges updates into the newest snapshot by key and
  writes the result as the next one. The merge keeps, per key, the greatest
  version (exact repeats collapse), so running it again with the same
  updates gives the same rows: a rerun after a stop neither duplicates nor
  loses rows;
* :func:`replace_rows` keeps a keyed table the same way, where the latest
  writer's rows count (metric tables).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktextprep.sources.cache import list_dirs, path_exists

_SNAPSHOT = re.compile(r"/v-(\d{8})-[0-9a-f]+$")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new Parquet table (an existing path is an error, never replaced)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_stage(df: DataFrame, path: str, stage: str) -> None:
    """Append ``df`` with ``stage`` to the table at ``path``, partitioned by stage."""
    df.withColumn("stage", F.lit(stage)).write.mode("append").partitionBy("stage").parquet(path)


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Complete snapshots of the versioned table at ``root``, oldest first."""
    found = []
    for folder in list_dirs(spark, root):
        m = _SNAPSHOT.search(folder.rstrip("/"))
        if m and path_exists(spark, f"{folder}/_SUCCESS"):
            found.append((int(m.group(1)), folder))
    return [f for _, f in sorted(found)]


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot at ``root``, or None when there is none."""
    done = snapshots(spark, root)
    return spark.read.parquet(done[-1]) if done else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot at ``root``; returns its folder."""
    spark = df.sparkSession
    done = snapshots(spark, root)
    seq = int(_SNAPSHOT.search(done[-1].rstrip("/")).group(1)) + 1 if done else 1
    folder = f"{root.rstrip('/')}/v-{seq:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def upsert_latest(updates: DataFrame, root: str, merge) -> str:
    """Merge ``updates`` into the newest snapshot with ``merge`` (DataFrame -> DataFrame) and write the next one.

    ``merge`` must keep one row per key and be idempotent, such as
    :func:`sparktextprep.operators.examples.latest_versions`.
    """
    base = read_latest(updates.sparkSession, root)
    combined = updates if base is None else base.unionByName(updates.select(*base.columns))
    return write_version(merge(combined), root)


def replace_rows(updates: DataFrame, root: str, key: Sequence[str]) -> str:
    """Write the next snapshot at ``root``: ``updates``, and the newest snapshot's rows whose ``key`` they lack.

    ``updates`` is read twice and should be a stored table. Writing the same
    rows again changes nothing.
    """
    base = read_latest(updates.sparkSession, root)
    if base is None:
        return write_version(updates, root)
    return write_version(base.join(updates.select(*key), list(key), "left_anti").select(*updates.columns).unionByName(updates), root)
