"""A full run followed by an incremental one equals a full rebuild at the later clock."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.plans import refresh
from cloudtally.plans.schemas import conform
from cloudtally.sources.tables import SOURCE_SCHEMAS, Sources
from tests.compare import spark_rows


def test_concurrent_writes_write_every_table_and_raise_on_failure(spark, scratch):
    tables = {f"t{i}": spark.range(i * 10) for i in range(4)}
    written = refresh._write_all(tables, scratch)
    assert {n: df.count() for n, df in written.items()} == {f"t{i}": i * 10 for i in range(4)}
    # Writing into folders that now exist must fail, and the failure must surface.
    with pytest.raises(Exception):
        refresh._write_all({"t1": spark.range(3), "fresh": spark.range(5)}, scratch)
    assert spark.read.parquet(os.path.join(scratch, "fresh")).count() == 5
    assert spark.read.parquet(os.path.join(scratch, "t1")).count() == 10


def test_a_written_table_is_read_back_without_a_job(spark, scratch):
    table = spark.sql("SELECT 1 AS `a b`, TIMESTAMP_NTZ'2026-01-01' AS t, array(struct('x' AS y)) AS z, CAST(NULL AS STRING) AS n")
    spark.sparkContext.setJobGroup("read back", "")
    back = refresh._write(table, os.path.join(scratch, "table"))
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("read back")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs_run) == 1  # the write
    assert back.dtypes == table.dtypes == spark.read.parquet(os.path.join(scratch, "table")).dtypes
    assert back.collect() == table.collect()


def test_watermark_precedence(spark):
    as_of = dt.datetime(2026, 7, 1)
    meta = spark.createDataFrame([("instance", as_of, 3)], refresh.METADATA_SCHEMA)
    tables = ["instance", "image"]

    def resolve(**options):
        got = refresh.resolve_watermarks(meta, tables, as_of, refresh.RefreshOptions(**options))
        return refresh.collect_watermarks(got)

    assert resolve() == {"instance": as_of - dt.timedelta(days=1), "image": None}
    assert resolve(force=True, last_day=True) == {"instance": None, "image": None}
    assert resolve(last_month=True, last_week=True)["image"] == as_of - dt.timedelta(days=30)
    assert resolve(last_week=True, since_date="20260101")["image"] == as_of - dt.timedelta(days=7)
    assert resolve(since_date="20260101")["instance"] == dt.datetime(2026, 1, 1)
    assert resolve(overlap=dt.timedelta(hours=2))["instance"] == as_of - dt.timedelta(hours=2)


def test_new_extracts_are_merged_into_the_stored_instances(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    everything, early = Sources(spark, source), Sources(spark, source)
    times = sorted(r[0] for r in everything.vm_instances.select("extracted_at").distinct().collect() if r[0])
    middle = times[len(times) // 2]
    early.vm_instances = everything.vm_instances.filter(F.col("extracted_at") <= F.lit(middle))
    first, second, rebuilt = (os.path.join(scratch, n) for n in ("first", "second", "rebuilt"))
    refresh.full_refresh(spark, early, first, middle)
    # A bound later than the last update must not leave a gap between the two.
    refresh.incremental_refresh(spark, everything, first, second, jobs.RUN_CLOCK, refresh.RefreshOptions(last_day=True))
    refresh.full_refresh(spark, everything, rebuilt, jobs.RUN_CLOCK)
    for table in (refresh.CURRENT_INSTANCES, "project"):
        got, want = (spark.read.parquet(f"{state}/{table}") for state in (second, rebuilt))
        assert spark_rows(got) == spark_rows(want.select(*got.columns)), table
    plan = refresh.newer_extracts(everything.vm_instances, middle)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(extracted_at" in plan


def test_a_poll_cycle_leaves_the_stored_instances_unshuffled(spark, scratch, monkeypatch):
    src = Sources(spark, scratch)
    for name, schema in SOURCE_SCHEMAS.items():
        setattr(src, name, spark.createDataFrame([], schema))
    versions = [("a", 1, dt.datetime(2026, 1, 1)), ("b", 1, dt.datetime(2026, 1, 1)), ("b", 2, jobs.RUN_CLOCK)]
    extracts = spark.createDataFrame(versions, "uuid string, vcpus int, extracted_at timestamp_ntz")
    src.vm_instances = src.vm_instances.unionByName(extracts, allowMissingColumns=True)
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    refresh.full_refresh(spark, src, first, jobs.RUN_CLOCK - jobs.OVERLAP)
    plans, write = {}, refresh._write

    def noted(df, path):
        plans[os.path.relpath(path, scratch)] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path)

    monkeypatch.setattr(refresh, "_write", noted)
    refresh.incremental_refresh(spark, src, first, second, jobs.RUN_CLOCK)
    plan = plans[f"second/{refresh.CURRENT_INSTANCES}"]
    assert "Exchange hashpartitioning" not in plan[plan.index("LeftAnti"):plan.index("Aggregate")]
    current = spark.read.parquet(f"{second}/{refresh.CURRENT_INSTANCES}").select("uuid", "vcpus")
    assert spark_rows(current) == [("a", 1), ("b", 2)]


def test_stored_tables_keep_their_declared_types(spark):
    narrow = spark.createDataFrame([(1, "2026-06-01", 2, 3)], "vcpus int, day string, memory int, local_storage int")
    assert conform(narrow, "historical_usage").dtypes == [
        ("day", "date"), ("vcpus", "bigint"), ("memory", "bigint"), ("local_storage", "bigint")]


def test_watermarks_come_from_the_stored_bookkeeping(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    written = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, source, scratch + "/state").collect()}
    assert written == {t: spark.read.parquet(f"{scratch}/state/{t}").count() for t in refresh.REPORTING_TABLES}
    marks = jobs.resolve_watermarks(spark, source, state_dir=scratch + "/state").collect()
    assert {tuple(r) for r in marks} == {(t, jobs.RUN_CLOCK - jobs.OVERLAP) for t in refresh.INCREMENTAL_TABLES}


def test_incremental_after_full_equals_rebuild(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "odd"))
    later = jobs.RUN_CLOCK
    earlier = later - dt.timedelta(days=3)
    first, second, rebuilt = (os.path.join(scratch, n) for n in ("first", "second", "rebuilt"))
    refresh.full_refresh(spark, src, first, earlier)
    meta = refresh.incremental_refresh(spark, src, first, second, later)
    refresh.full_refresh(spark, src, rebuilt, later)
    counts = {r["table_name"]: r["row_count"] for r in meta.collect()}
    assert set(counts) == set(refresh.REPORTING_TABLES)
    assert {r["last_update"] for r in meta.collect()} == {later}
    for table in ("historical_usage", "instance", "flavour", "volume", "image", "user", "role",
                  "project", "aggregate", "aggregate_host", "hypervisor"):
        got = spark.read.parquet(f"{second}/{table}")
        want = spark.read.parquet(f"{rebuilt}/{table}").select(*got.columns)
        assert spark_rows(got) == spark_rows(want), table
        assert counts[table] == got.count()
    # Allocations keep every earlier winner and add the batch's.
    stored = spark.read.parquet(f"{first}/allocation").select("id")
    assert stored.join(spark.read.parquet(f"{second}/allocation"), "id", "left_anti").count() == 0
    assert spark.read.parquet(f"{second}/metadata").filter(F.col("row_count") < 0).count() == 0
