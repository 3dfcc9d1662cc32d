"""Physical plan checks: filters reach the scan, scans read only needed columns, and
Python runs only in the identity decoder."""

import os

from cloudtally import jobs
from cloudtally.__main__ import main


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_change_filters_are_pushed_to_the_scan(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    for job in (jobs.flavour_table_incremental, jobs.volume_table_incremental,
                jobs.image_table_incremental):
        plan = _plan(job(spark, path))
        assert "PushedFilters: [Or(" in plan, plan


def test_latest_listing_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(jobs.zone_capacity(spark, os.path.join(data_root, "sf0.01")))
    assert "EqualTo(snapshot_at,ScalarSubquery" in plan


def test_usage_scans_only_lifetime_columns(spark, data_root):
    plan = _plan(jobs.zone_daily_usage(spark, os.path.join(data_root, "sf0.01")))
    scans = [line for line in plan.splitlines() if "vm_instances" in line and "FileScan" in line]
    assert scans and all("display_name" not in s and "user_id" not in s for s in scans)


def test_python_runs_only_in_the_identity_decoder(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    for name in ("daily_usage", "zone_daily_usage", "instance_table", "hypervisor_presence",
                 "allocation_table", "quota_usage", "user_table", "role_table"):
        plan = _plan(getattr(jobs, name)(spark, path))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    plan = _plan(jobs.project_table(spark, path))
    assert plan.count("ArrowEvalPython") == 1


def test_command_line_writes_a_report(spark, data_root, scratch):
    out = os.path.join(scratch, "zone_capacity")
    main(["report", "zone_capacity", "--source", os.path.join(data_root, "sf0.01"), "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == jobs.zone_capacity(spark, os.path.join(data_root, "sf0.01")).count()
