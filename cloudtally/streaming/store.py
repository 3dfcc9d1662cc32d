"""Committed output folders of streaming jobs.

``foreachBatch`` runs at least once per micro-batch: after a failure Spark
replays the batch with the same id and the same input.  Batch ids start at 0
again when a stream gets a new checkpoint, so a stored batch is named by the
stream it came from and its id there.  Each batch writes into a new folder
named ``b<number>-<stream>-<batch id>-<attempt>``; a folder counts only once
Spark has committed it (its ``_SUCCESS`` marker exists), and a batch that
already has a committed folder is skipped.  Folders are listed on the driver
through the Hadoop file system API, so this works on any storage Spark can
write.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^b(\d{12})-([0-9a-f]{32}-\d+)-[0-9a-f]{32}$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether the path is a folder; None when there is nothing."""
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory() if fs.exists(hpath) else None


def batch_key(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """The name of a micro-batch, unlike that of any batch of a stream with another checkpoint."""
    stream = spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0]
    return f"{hashlib.md5(stream.encode()).hexdigest()}-{batch_id}"


def new_batch_dir(root: str, number: int, key: str) -> str:
    return f"{root.rstrip('/')}/b{number:012d}-{key}-{uuid.uuid4().hex}"


def committed_batches(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> dict[str, tuple[int, str]]:
    """Number and folder of every committed batch under ``root`` by its key, in the order of their numbers.

    ``marker`` is the path, relative to a batch folder, whose presence
    marks the folder as complete.
    """
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return {}
    found: dict[str, tuple[int, str]] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(hroot)):
        m = _NAME.match(name)
        folder = f"{root.rstrip('/')}/{name}"
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{marker}")):
            found.setdefault(m.group(2), (int(m.group(1)), folder))
    return found


def append_batch(spark: SparkSession, root: str, key: str, rows: DataFrame) -> None:
    """Store the rows as the next committed batch, unless this batch is stored already."""
    stored = committed_batches(spark, root)
    if key not in stored:
        number = 1 + max((n for n, _ in stored.values()), default=-1)
        rows.write.mode("errorifexists").parquet(new_batch_dir(root, number, key), compression="zstd")
