"""Track hosts and memberships as compute listing records arrive as a stream.

Every landed record is kept, and after each micro-batch the aggregate,
aggregate-host and hypervisor tables are written anew from all of them.  So the
order in which polls land does not matter, and repeated records and batches
change nothing.  There is one small record for each poll of the compute API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cloudtally.plans import topology
from cloudtally.sources.tables import SOURCE_SCHEMAS
from cloudtally.streaming.store import append_batch, batch_key, committed_batches, new_batch_dir

TABLES = {
    "aggregate": topology.aggregate_table,
    "aggregate_host": topology.aggregate_host_presence,
    "hypervisor": topology.hypervisor_presence,
}
_LAST = f"{list(TABLES)[-1]}/_SUCCESS"


def start_presence(listings: DataFrame, state_dir: str, checkpoint_dir: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps the topology tables in line with all landed listing records."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = batch_key(spark, checkpoint_dir, batch_id)
        versions = committed_batches(spark, f"{state_dir}/tables", _LAST)
        if key in versions:
            return
        append_batch(spark, f"{state_dir}/polls", key, batch)
        folders = [f for _, f in committed_batches(spark, f"{state_dir}/polls").values()]
        polls = spark.read.schema(SOURCE_SCHEMAS["compute_listings"]).parquet(*folders)
        number = 1 + max((n for n, _ in versions.values()), default=-1)
        folder = new_batch_dir(f"{state_dir}/tables", number, key)
        for name, build in TABLES.items():
            build(polls).write.mode("errorifexists").parquet(f"{folder}/{name}")

    return (
        listings.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_presence(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """One table (aggregate, aggregate_host or hypervisor) of the newest committed state."""
    versions = list(committed_batches(spark, f"{state_dir}/tables", _LAST).values())
    if not versions:
        raise FileNotFoundError(f"no committed topology state under {state_dir}")
    return spark.read.parquet(f"{versions[-1][1]}/{table}")
