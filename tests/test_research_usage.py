"""Usage by field of research: small made-up rows worked out by hand, and its sums against daily usage."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.plans.usage import research_field_usage

D = dt.datetime


def test_fields_share_usage_by_percentage(spark):
    instances = spark.createDataFrame([
        ("p", D(2020, 1, 30), D(2020, 3, 2), 4, 1, 1, 1), ("p", D(2020, 2, 10, 5), D(2020, 2, 10, 9), 9, 9, 9, 9),
        ("q", D(2020, 3, 1), D(2020, 3, 4), 1, 1, None, 1), (None, D(2020, 4, 29), None, None, 2, 1, 0),
        ("q", None, None, 1, 1, 1, 1)],
        "project_id string, created_at timestamp_ntz, deleted_at timestamp_ntz, vcpus int, memory_mb int, root_gb int, ephemeral_gb int")
    organisations = spark.createDataFrame([("p", "Uni"), ("r", "Uni")], "project_id string, organisation string")
    allocations = spark.createDataFrame([
        ("p", "01", 60, "02", 20, "01", 20), ("q", "03", 0, None, 100, "04", None), (None, "05", 100, None, None, None, None)],
        "project_id string, " + ", ".join(f"field_of_research_{i} string, for_percentage_{i} int" for i in (1, 2, 3)))
    rows = research_field_usage(instances, organisations, allocations, D(2020, 5, 2)).collect()
    got = {(r[0].month, r[1], r[2]): tuple(r)[3:] for r in rows}
    want = {(month, "Uni", field): (days * 4 * share, days * share, days * 2 * share)
            for month, days in ((1, 2), (2, 29), (3, 1)) for field, share in (("01", 0.8), ("02", 0.2))}
    want |= {(3, None, None): (3, 3, 3), (4, None, None): (0, 4, 2), (5, None, None): (0, 2, 1)}
    assert got.keys() == want.keys() and len(rows) == len(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_months_add_up_to_daily_usage(spark, data_root):
    path = os.path.join(data_root, "odd")
    measures = {"vcpus": "vcpu_days", "memory": "memory_mb_days", "local_storage": "storage_gb_days"}
    daily = jobs.daily_usage(spark, path).groupBy(F.trunc("day", "MM").alias("month")).agg(*[F.sum(m).alias(m) for m in measures])
    report = jobs.research_field_usage(spark, path)
    assert report.groupBy("month", "organisation", "field_of_research").count().filter("count > 1").isEmpty()
    months = {r["month"]: r for r in report.groupBy("month").agg(*[F.sum(m).alias(m) for m in measures.values()]).collect()}
    rows = [r for r in daily.collect() if r["memory"]]
    assert rows and len(rows) == len(months)
    for r in rows:
        assert [months[r["month"]][n] for n in measures.values()] == pytest.approx([r[m] for m in measures])
