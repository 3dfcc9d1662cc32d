"""Streaming jobs equal their batch counterparts, across restarts and replayed files."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.plans import usage
from cloudtally.streaming import instances as instance_stream
from cloudtally.streaming import presence as presence_stream
from cloudtally.streaming import usage as usage_stream
from tests.compare import spark_rows


def _land(source, landing, table, column, parts):
    """Split a source table into ``parts`` files by ``column`` and land them, plus one repeat."""
    data = pq.read_table(source)
    stamps = sorted(set(data.column(column).to_pylist()))
    bounds = [stamps[len(stamps) * i // parts] for i in range(parts)] + [None]
    files = []
    for i in range(parts):
        mask = pc.greater_equal(data[column], bounds[i])
        if bounds[i + 1] is not None:
            mask = pc.and_(mask, pc.less(data[column], bounds[i + 1]))
        path = os.path.join(landing, f"{table}-{i:02d}.parquet")
        pq.write_table(data.filter(mask), path)
        files.append(path)
    return files


def _run(start, stream, *dirs):
    query = start(stream, *dirs)
    query.awaitTermination()


def test_instance_stream_survives_restart_and_replay(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "vm_instances.parquet")
    early, late = os.path.join(scratch, "early"), os.path.join(scratch, "land")
    os.makedirs(early)
    os.makedirs(late)
    files = _land(source, early, "vm_instances", "extracted_at", 4)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # First run sees the two later files only; the restart then sees the older ones late.
    for f in files[2:]:
        os.link(f, os.path.join(late, os.path.basename(f)))
    stream = instance_stream.source_stream(spark, late, "vm_instances", "vm_instances-*.parquet", 1)
    _run(instance_stream.start_instance_upsert, stream, table, ckpt)
    for f in files[:2]:
        os.link(f, os.path.join(late, os.path.basename(f)))
    # A repeated landing of an already consumed file.
    os.link(files[3], os.path.join(late, "vm_instances-again.parquet"))
    stream = instance_stream.source_stream(spark, late, "vm_instances", "vm_instances-*.parquet", 2)
    _run(instance_stream.start_instance_upsert, stream, table, ckpt)
    got = instance_stream.read_instance_table(spark, table)
    want = jobs.current_instances(spark, os.path.join(data_root, "odd"))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    instance_stream.compact_instance_table(spark, table)
    assert spark_rows(instance_stream.read_instance_table(spark, table)) == spark_rows(got)


def test_usage_stream_absorbs_late_rows(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "vm_instances.parquet")
    files_dir, land = os.path.join(scratch, "files"), os.path.join(scratch, "land")
    os.makedirs(files_dir)
    os.makedirs(land)
    files = _land(source, files_dir, "vm_instances", "extracted_at", 3)
    usage_dir, ckpt = os.path.join(scratch, "usage"), os.path.join(scratch, "ckpt")
    # Newest extracts first, the oldest arrive late after a restart, one file twice.
    for order, batch in enumerate(([files[2], files[1]], [files[0], files[2]])):
        for f in batch:
            name = os.path.basename(f).replace(".parquet", f"-{order}.parquet")
            os.link(f, os.path.join(land, name))
        stream = instance_stream.source_stream(spark, land, "vm_instances", "vm_instances-*.parquet", 1)
        start = lambda *args: usage_stream.start_usage(*args, jobs.RUN_CLOCK, compact_every=3)
        _run(start, stream, usage_dir, f"{ckpt}{order}")  # the second stream starts over
    got = usage_stream.read_usage(spark, usage_dir)
    odd = os.path.join(data_root, "odd")
    assert len(instance_stream.committed_batches(spark, f"{usage_dir}/instances/base")) == 2
    assert spark_rows(got) == spark_rows(jobs.daily_usage(spark, odd))
    earlier = jobs.WATERMARK  # deletions after it are known, but count only from their day on
    assert spark_rows(usage_stream.read_usage(spark, usage_dir, earlier)) == spark_rows(jobs.daily_usage(spark, odd, earlier))


def test_changed_versions_replace_each_other_in_usage(spark):
    """Corrections of a creation day, a deletion undone and rows that vanish from all days."""
    cols = "created_at timestamp_ntz, deleted_at timestamp_ntz, vcpus int, memory_mb int, root_gb int, ephemeral_gb int"
    d = dt.datetime
    before = [(d(2020, 1, 1, 5), d(2020, 1, 4), 1, 1, 1, 1), (d(2020, 1, 2), d(2020, 1, 2, 9), 5, 5, 5, 5), (None, None, 9, 9, 9, 9)]
    after = [(d(2020, 1, 3, 5), None, 2, 1, 1, 1), (d(2020, 1, 2), d(2020, 1, 6), 5, None, 5, 5), (d(2020, 1, 5), None, 1, 1, 1, 1)]
    old, new = (spark.createDataFrame(rows, cols) for rows in (before, after))
    first = usage.usage_changes(old.limit(0), old)
    both = usage.merge_changes(first.unionByName(usage.usage_changes(old, new)))
    for changes, rows in ((first, old), (both, new)):
        want = usage.daily_usage(rows, d(2020, 1, 8))
        assert spark_rows(usage.usage_from_changes(changes, d(2020, 1, 8))) == spark_rows(want)


def test_presence_stream_equals_batch(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "compute_listings.parquet")
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    files = _land(source, land, "compute_listings", "snapshot_at", 3)
    for age, f in enumerate(files):  # the newest polls land first
        os.utime(f, (1_700_000_000 - 1000 * age,) * 2)
    os.link(files[1], os.path.join(land, "compute_listings-again.parquet"))
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    stream = instance_stream.source_stream(spark, land, "compute_listings", "compute_listings-*.parquet", 1)
    _run(presence_stream.start_presence, stream, state, ckpt)
    odd = os.path.join(data_root, "odd")
    for table, job in (("hypervisor", jobs.hypervisor_presence),
                       ("aggregate_host", jobs.aggregate_host_presence),
                       ("aggregate", jobs.aggregate_table)):
        got = presence_stream.read_presence(spark, state, table)
        assert spark_rows(got) == spark_rows(job(spark, odd).select(*got.columns))


def test_folder_tables_new_checkpoints_and_early_compaction_lose_nothing(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    land, table = os.path.join(scratch, "land"), os.path.join(scratch, "table")
    extracts = spark.read.parquet(os.path.join(odd, "vm_instances.parquet"))
    extracts.repartition(3).write.parquet(os.path.join(land, "vm_instances.parquet"))
    assert instance_stream.compact_instance_table(spark, table) is None
    for source, checkpoint in ((odd, "one"), (land, "two")):
        stream = instance_stream.source_stream(spark, source, "vm_instances")
        _run(instance_stream.start_instance_upsert, stream, table, os.path.join(scratch, checkpoint))
    got = instance_stream.read_instance_table(spark, table)
    assert len(instance_stream.committed_batches(spark, f"{table}/changes")) == 2
    assert spark_rows(got) == spark_rows(jobs.current_instances(spark, odd).select(*got.columns))
    with pytest.raises(FileNotFoundError):
        instance_stream.source_stream(spark, scratch, "vm_instances")


@pytest.mark.parametrize("every", [1, 2, 50])
def test_compaction_at_any_time_gives_the_same_table(spark, data_root, scratch, every):
    odd = os.path.join(data_root, "odd")
    land, table = os.path.join(scratch, "land"), os.path.join(scratch, "table")
    os.makedirs(land)
    files = _land(os.path.join(odd, "vm_instances.parquet"), land, "vm_instances", "extracted_at", 5)
    for age, f in enumerate(files):  # the newest extracts land first
        os.utime(f, (1_700_000_000 - 1000 * age,) * 2)
    stream = instance_stream.source_stream(spark, land, "vm_instances", "vm_instances-*.parquet", 1)
    start = lambda *args: instance_stream.start_instance_upsert(*args, compact_every=every)
    _run(start, stream, table, os.path.join(scratch, "ckpt"))
    bases = instance_stream.committed_batches(spark, f"{table}/base")
    assert len(bases) == 5 // every
    instance_stream.check_compaction(spark, table)
    got = instance_stream.read_instance_table(spark, table)
    assert spark_rows(got) == spark_rows(jobs.current_instances(spark, odd).select(*got.columns))


def test_a_wrong_base_is_noticed(spark, data_root, scratch):
    odd, table = os.path.join(data_root, "odd"), os.path.join(scratch, "run", "table")
    got = jobs.compact_instance_table(spark, odd, os.path.join(scratch, "run"))
    assert spark_rows(got) == spark_rows(jobs.current_instances(spark, odd).select(*got.columns))
    bucket = got.withColumn("bucket", F.expr(instance_stream._BUCKET)).filter("bucket = 5")
    bucket.limit(bucket.count() - 1).write.partitionBy("bucket").parquet(
        instance_stream.new_batch_dir(f"{table}/base", 99, "0" * 32 + "-0"))
    with pytest.raises(RuntimeError, match="differs"):
        instance_stream.check_compaction(spark, table)


def test_a_small_batch_leaves_most_buckets_alone(spark, data_root, scratch):
    odd, table = os.path.join(data_root, "odd"), os.path.join(scratch, "table")
    extracts = spark.read.parquet(os.path.join(odd, "vm_instances.parquet"))
    few = [r[0] for r in extracts.select("uuid").distinct().orderBy("uuid").limit(3).collect()]
    later = extracts.filter(F.col("uuid").isin(few)).withColumns(
        {"extracted_at": F.expr("TIMESTAMP_NTZ'2030-01-01'"), "vcpus": F.lit(77)}).dropDuplicates(["uuid"])
    written = []
    for number, rows in enumerate((extracts, later)):
        instance_stream.append_instances(rows, table, f"{number:032d}-0")
        folder = instance_stream.compact_instance_table(spark, table)
        written.append({f.split("bucket=")[1].split("/")[0] for f in spark.read.parquet(folder).inputFiles()})
    assert 1 <= len(written[1]) <= 3 < len(written[0]) <= instance_stream.BUCKETS
    instance_stream.check_compaction(spark, table)
    got = instance_stream.read_instance_table(spark, table)
    assert got.count() == extracts.select("uuid").distinct().count()
    assert {r["uuid"] for r in got.filter("vcpus = 77 AND extracted_at = TIMESTAMP_NTZ'2030-01-01'").collect()} == set(few)


def test_changes_are_read_for_their_buckets_only_beside_a_base(spark):
    unreadable = spark.range(1).selectExpr("CAST(raise_error('read') AS STRING) AS uuid")
    assert instance_stream._touched({}, unreadable) == []
    ids = spark.sql("SELECT uuid FROM VALUES ('a'), ('a'), (NULL) AS t(uuid)")
    buckets = {row[0] for row in ids.selectExpr(instance_stream._BUCKET).collect()}
    base = {b: f"base/bucket={b}" for b in range(instance_stream.BUCKETS)}
    assert sorted(instance_stream._touched(base, ids)) == sorted(base[b] for b in buckets)


def test_compaction_and_reading_move_the_table_as_little_as_they_can(spark, scratch):
    table = os.path.join(scratch, "table")
    extracts = instance_stream._rows(spark, []).unionByName(spark.range(500).selectExpr(
        "CAST(id AS STRING) AS uuid", "TIMESTAMP_NTZ'2026-01-01' AS extracted_at"), allowMissingColumns=True)
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    assert plan(instance_stream._by_bucket(extracts)).count("Exchange") == 1
    instance_stream.append_instances(extracts, table, "0" * 32 + "-0")
    instance_stream.compact_instance_table(spark, table)
    assert "Exchange" not in plan(instance_stream.read_instance_table(spark, table))
    instance_stream.append_instances(extracts.limit(3), table, "0" * 32 + "-1")
    read = plan(instance_stream.read_instance_table(spark, table))
    assert "Exchange hashpartitioning" not in read[read.index("LeftAnti"):read.index("Aggregate")]


@pytest.mark.parametrize("change", [
    {"vcpus": 2},  # the other version of the same time, which doesn't count
    {"project_id": None, "display_name": "p"},  # the same values, in other columns
])
def test_the_check_tells_like_rows_apart(spark, scratch, change):
    row = dict.fromkeys(instance_stream.INSTANCE_SCHEMA.names) | {
        "uuid": "a", "project_id": "p", "vcpus": 3, "extracted_at": dt.datetime(2026, 1, 1)}
    rows = lambda *versions: spark.createDataFrame(
        [tuple((row | v).values()) for v in versions], instance_stream.INSTANCE_SCHEMA)
    for number, version in enumerate(({"vcpus": 2}, {})):
        instance_stream.append_instances(rows(version), scratch, f"{number:032d}-0")
    instance_stream.compact_instance_table(spark, scratch)
    instance_stream.check_compaction(spark, scratch)
    assert [r["vcpus"] for r in instance_stream.read_instance_table(spark, scratch).collect()] == [3]
    for number, versions in ((98, [change]), (99, [{}, {}])):  # a wrong row, then a row that is there twice
        instance_stream._rows(spark, []).unionByName(rows(*versions)) \
            .withColumn("bucket", F.expr(instance_stream._BUCKET)).write.partitionBy("bucket").parquet(
                instance_stream.new_batch_dir(f"{scratch}/base", number, f"{number:032d}-0"))
        with pytest.raises(RuntimeError, match="differs"):
            instance_stream.check_compaction(spark, scratch)
