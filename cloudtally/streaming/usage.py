"""Keep daily usage current from instance extracts read as a stream.

Each micro-batch first goes into a keyed instance table, where the newest row of an
instance wins, however late it lands.  What the batch changes about its instances
then changes usage: the earlier version of each is taken off its days and the new
one added.  So a batch costs as much as its own instances and the days of the usage
table, not as much as all instances.  Repeated rows, replayed batches and streams
that start over with a new checkpoint change no instance, and therefore nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cloudtally.plans.usage import merge_changes, usage_changes, usage_from_changes
from cloudtally.streaming.instances import COMPACT_EVERY, append_instances, changed_instances, compact_if_due
from cloudtally.streaming.store import append_batch, batch_key, committed_batches

CHANGES = "day date, started long, vcpus long, memory long, local_storage long"


def _changes(spark: SparkSession, usage_dir: str) -> DataFrame:
    """All changes of daily totals so far, at most one row for each day."""
    stored = list(committed_batches(spark, f"{usage_dir}/changes").values())
    return spark.read.schema(CHANGES).parquet(stored[-1][1]) if stored else spark.createDataFrame([], CHANGES)


def start_usage(extracts: DataFrame, usage_dir: str, checkpoint_dir: str, as_of: dt.datetime,
                trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream that restates daily usage up to the day before ``as_of`` after each batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, instances = batch.sparkSession, f"{usage_dir}/instances"
        key = batch_key(spark, checkpoint_dir, batch_id)
        if key not in committed_batches(spark, f"{usage_dir}/changes"):
            append_instances(batch, instances, key)
            new = usage_changes(*changed_instances(spark, instances, key))
            merged = merge_changes(_changes(spark, usage_dir).unionByName(new))
            append_batch(spark, f"{usage_dir}/changes", key, merged.coalesce(1))
        append_batch(spark, f"{usage_dir}/days", key, usage_from_changes(_changes(spark, usage_dir), as_of))
        compact_if_due(spark, instances, compact_every)

    return (
        extracts.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_usage(spark: SparkSession, usage_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The daily usage table, one row per day: as last stored, or restated up to the day before ``as_of``."""
    if as_of is not None:
        return usage_from_changes(_changes(spark, usage_dir), as_of)
    stored = list(committed_batches(spark, f"{usage_dir}/days").values())
    if not stored:
        return spark.createDataFrame([], "day date, vcpus long, memory long, local_storage long")
    return spark.read.parquet(stored[-1][1])
