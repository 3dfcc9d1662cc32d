"""Keep a keyed instance table current from landed extracts read as a stream.

Each micro-batch reduces its rows to the newest per ``uuid`` and appends
them, as a committed batch folder, to the table's change log.  The table
is the newest row per ``uuid`` across the log, so a row read twice, a
replayed batch or a late row older than the stored one changes nothing,
and rows are never removed.  Every batch costs time in proportion to the
batch, not to the table.  ``compact_instance_table`` folds the log into base
snapshots so reads stay proportional to the table; the stream does so itself
whenever ``COMPACT_EVERY`` batches have gathered since the last time.

A snapshot is kept in buckets by uuid.  Compaction writes only those buckets anew
that the log has touched, and a reader takes each bucket from its newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudtally.operators.keyed import latest_per_key, merge_newest
from cloudtally.sources.tables import SOURCE_SCHEMAS
from cloudtally.streaming.store import append_batch, batch_key, committed_batches, is_folder, new_batch_dir

INSTANCE_SCHEMA = SOURCE_SCHEMAS["vm_instances"]
COMPACT_EVERY = 50
BUCKETS = 64
_BUCKET = f"CAST(pmod(xxhash64(uuid), {BUCKETS}) AS INT)"
# A hash skips NULLs, so each column's NULL flag is hashed beside it.
_DIGEST = f"xxhash64({', '.join(f'{c}, isnull({c})' for c in INSTANCE_SCHEMA.names)})"


def source_stream(spark: SparkSession, landing_dir: str, table: str,
                  files: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over one source table, landed in ``landing_dir`` as the file or folder ``<table>.parquet``.

    ``files`` is a glob of file names instead, for a table that lands as
    several files beside those of others.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files is None:
        path = f"{landing_dir.rstrip('/')}/{table}.parquet"
        folder = is_folder(spark, path)
        if folder is None:
            raise FileNotFoundError(f"no table at {path}")
        if folder:
            return reader.parquet(path)
    return reader.option("pathGlobFilter", files or f"{table}.parquet").parquet(landing_dir)


def append_instances(batch: DataFrame, table_dir: str, key: str) -> None:
    """Add the batch's newest row per uuid to the table's change log, once for each key."""
    append_batch(batch.sparkSession, f"{table_dir}/changes", key, latest_per_key(batch, "uuid", "extracted_at"))


def start_instance_upsert(extracts: DataFrame, table_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream that appends each batch's newest rows per uuid to the change log.

    Once ``compact_every`` batches lie beside the base snapshot, they are folded into a new one.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_instances(batch, table_dir, batch_key(spark, checkpoint_dir, batch_id))
        compact_if_due(spark, table_dir, compact_every)

    return (
        extracts.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _current_folders(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], list[str]]:
    """The newest base folder of each bucket, and the change folders after the last compaction."""
    changes = committed_batches(spark, f"{table_dir}/changes").values()
    bases = sorted(committed_batches(spark, f"{table_dir}/base").values())
    buckets: dict[int, str] = {}
    for _, folder in bases:
        for file in spark.read.schema(INSTANCE_SCHEMA).parquet(folder).inputFiles():
            bucket = int(file.rsplit("/bucket=", 1)[1].split("/")[0])
            buckets[bucket] = f"{folder}/bucket={bucket}"
    upto = bases[-1][0] if bases else -1
    return buckets, [folder for number, folder in changes if number > upto]


def _rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    """All versions stored in some folders."""
    return spark.read.schema(INSTANCE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], INSTANCE_SCHEMA)


def _touched(base: dict[int, str], rows: DataFrame) -> list[str]:
    """The base folders of the buckets that some rows lie in; without a base the rows aren't read.

    At most one number for each bucket comes to the driver.
    """
    if not base:
        return []
    buckets = [row[0] for row in rows.selectExpr(f"{_BUCKET} AS bucket").distinct().collect()]
    return [base[b] for b in buckets if b in base]


def read_instance_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed instance table: the newest row per uuid over base and change log."""
    base, changes = _current_folders(spark, table_dir)
    if not base:
        return latest_per_key(_rows(spark, changes), "uuid", "extracted_at")
    stored = _rows(spark, list(base.values()))
    return merge_newest(stored, _rows(spark, changes), "uuid", "extracted_at") if changes else stored


def changed_instances(spark: SparkSession, table_dir: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The current rows of a stored batch's instances before that batch, and with it.

    ``key`` names a batch that isn't in the base yet.  Earlier versions are found by a
    semi-join with the batch's ids, which leaves the table where it is.
    """
    own = committed_batches(spark, f"{table_dir}/changes")[key][1]
    batch = _rows(spark, [own])
    base, changes = _current_folders(spark, table_dir)
    known = _rows(spark, [*_touched(base, batch), *(folder for folder in changes if folder != own)])
    before = latest_per_key(known.join(batch.select("uuid"), "uuid", "left_semi"), "uuid", "extracted_at")
    return before, latest_per_key(before.unionByName(batch), "uuid", "extracted_at")


def _doubtful(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hashes of the ids whose current row may differ between the full change log and base plus later changes.

    Rows are compared by time and digest, so whole rows stay where they are.  An id with
    several versions of one time is doubtful too, as digests don't tell which of them counts.
    """
    base, later = _current_folders(spark, table_dir)
    log = [folder for _, folder in committed_batches(spark, f"{table_dir}/changes").values()]
    parts = [_rows(spark, folders).selectExpr(
        "xxhash64(uuid) AS id", "extracted_at", f"{_DIGEST} AS digest", f"{logged} AS logged", f"{stored} AS stored")
        for folders, logged, stored in (([f for f in log if f not in later], True, False),
                                        (list(base.values()), False, True), (later, True, True))]
    newest = "max(struct(extracted_at, digest))"
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).groupBy("id").agg(
        F.expr(f"{newest} FILTER (WHERE logged) AS full"),
        F.expr("max(struct(extracted_at, ~digest AS digest)) FILTER (WHERE logged) AS other"),
        F.expr(f"{newest} FILTER (WHERE stored) AS compacted"),
        F.expr("count_if(stored AND NOT logged) AS copies"),
    ).filter("NOT full <=> compacted OR full.digest != ~other.digest OR copies > 1").select("id")


def check_compaction(spark: SparkSession, table_dir: str) -> None:
    """Fail unless the base and the changes after it give the same table as the full change log.

    Whole rows are compared only for doubtful ids.  Each side has a row once, so equal
    tables hold every row twice between them.
    """
    doubtful = _doubtful(spark, table_dir)
    if doubtful.isEmpty():
        return
    log = _rows(spark, [folder for _, folder in committed_batches(spark, f"{table_dir}/changes").values()])
    both = latest_per_key(log, "uuid", "extracted_at").unionByName(read_instance_table(spark, table_dir))
    wrong = both.join(doubtful, F.expr("xxhash64(uuid) = id"), "left_semi") \
        .groupBy(*both.columns).count().filter("count != 2").limit(5).collect()
    if wrong:
        raise RuntimeError(f"the compacted table differs from its change log, for example in {wrong[0]['uuid']}")


def compact_if_due(spark: SparkSession, table_dir: str, every: int = COMPACT_EVERY) -> None:
    """Fold the change log into a new base once ``every`` batches lie beside the last one."""
    if len(_current_folders(spark, table_dir)[1]) >= every:
        compact_instance_table(spark, table_dir)


def _by_bucket(rows: DataFrame) -> DataFrame:
    """The newest row per uuid with its bucket, each bucket in a partition of its own.

    Rows move once, by bucket.  No batch or base has an id twice, so there is little to
    combine before.
    """
    placed = rows.withColumn("bucket", F.expr(_BUCKET)).repartitionById(BUCKETS, "bucket")
    return latest_per_key(placed, ["bucket", "uuid"], "extracted_at")


def compact_instance_table(spark: SparkSession, table_dir: str) -> str | None:
    """Fold the changes since the last compaction into new base buckets and return their folder.

    Buckets that no change touches stay where they are.  The folder has the number and
    key of the newest change batch it covers.  A table without changes has nothing to
    compact and stays as it is.
    """
    log = committed_batches(spark, f"{table_dir}/changes")
    if not log:
        return None
    key, (upto, _) = list(log.items())[-1]
    stored = committed_batches(spark, f"{table_dir}/base")
    if key in stored:
        return stored[key][1]
    folder = new_batch_dir(f"{table_dir}/base", upto, key)
    base, changes = _current_folders(spark, table_dir)
    _by_bucket(_rows(spark, [*_touched(base, _rows(spark, changes)), *changes])) \
        .write.mode("errorifexists").partitionBy("bucket").parquet(folder, compression="zstd")
    return folder
