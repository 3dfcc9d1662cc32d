"""Daily usage: brute-force expansion on hand-built rows, a case worked out by hand, and laws."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.plans import usage
from cloudtally.sources.tables import SOURCE_SCHEMAS

D = dt.datetime


def _instances(spark, rows):
    cols = ["uuid", "project_id", "vcpus", "memory_mb", "root_gb", "ephemeral_gb",
            "created_at", "deleted_at", "host"]
    schema = ", ".join(f"{c} {SOURCE_SCHEMAS['vm_instances'][c].dataType.simpleString()}" for c in cols)
    return spark.createDataFrame(rows, schema)


def brute_daily(rows, as_of):
    """Expand every lifetime day by day."""
    starts = [r[6].date() for r in rows if r[6] is not None]
    if not starts:
        return []
    out = []
    day = min(starts)
    while day < as_of.date():
        v = m = s = 0
        for r in rows:
            if r[6] is None:
                continue
            end = as_of.date() if r[7] is None or r[7] > as_of else r[7].date()
            if r[6].date() <= day < end:
                v += r[2] or 0
                m += r[3] or 0
                s += (r[4] or 0) + (r[5] or 0)
        out.append((day, v, m, s))
        day += dt.timedelta(days=1)
    return out


# Odd rows: same-day lifetime, NULL creation, NULL measures, deletion after the
# run, deletion before creation, and a gap with no instances.
ROWS = [
    ("a", "p1", 1, 2048, 20, 50, D(2015, 11, 22, 13, 56), None, "h1"),
    ("b", "p2", 1, 2048, 20, 50, D(2015, 11, 23, 0, 1), None, "h2.example"),
    ("c", "p1", 4, 8096, 20, 150, D(2015, 11, 23, 5, 5), D(2015, 11, 24, 19, 40), "h3"),
    ("d", "p1", 2, 100, 1, 1, D(2015, 11, 18, 1, 0), D(2015, 11, 18, 9, 0), None),
    ("e", None, None, None, None, 7, D(2015, 11, 19, 0, 0), D(2015, 11, 26, 0, 0), "h1"),
    ("f", "p3", 8, 8, 8, 8, None, None, "h1"),
    ("g", "p3", 3, 3, 3, 3, D(2015, 11, 24, 0, 0), D(2015, 11, 20, 0, 0), "h1"),
]


def test_daily_usage_matches_brute_force(spark):
    as_of = D(2015, 11, 25)
    got = [tuple(r) for r in usage.daily_usage(_instances(spark, ROWS), as_of).orderBy("day").collect()]
    assert got == brute_daily(ROWS, as_of)



def test_three_instances_over_three_days(spark):
    rows = ROWS[:3]
    got = [tuple(r) for r in usage.daily_usage(_instances(spark, rows), D(2015, 11, 25)).orderBy("day").collect()]
    assert got == [
        (dt.date(2015, 11, 22), 1, 2048, 70),
        (dt.date(2015, 11, 23), 6, 12192, 310),
        (dt.date(2015, 11, 24), 2, 4096, 140),
    ]
    owners = usage.instance_owners(_instances(spark, rows))
    assert sorted(r["project_id"] for r in owners.collect()) == ["p1", "p2"]


def test_empty_input_gives_no_days(spark):
    assert usage.daily_usage(_instances(spark, []), D(2015, 11, 25)).count() == 0
    assert usage.restate_usage(_instances(spark, []).withColumn("updated_at", F.col("created_at")),
                               D(2015, 11, 20), D(2015, 11, 25)).count() == 0


def test_restated_days_equal_full_days(spark, data_root):
    path = os.path.join(data_root, "odd")
    full = {r["day"]: tuple(r) for r in jobs.daily_usage(spark, path).collect()}
    restated = jobs.restate_usage(spark, path).collect()
    assert restated and all(full[r["day"]] == tuple(r) for r in restated)
    assert min(r["day"] for r in restated) == jobs.WATERMARK.date()


def test_zone_split_sums_to_daily(spark, data_root):
    path = os.path.join(data_root, "odd")
    full = {r["day"]: tuple(r)[1:] for r in jobs.daily_usage(spark, path).collect()}
    zones = jobs.zone_daily_usage(spark, path).groupBy("day").agg(
        F.sum("vcpus"), F.sum("memory"), F.sum("local_storage")).collect()
    assert zones
    for r in zones:
        assert full[r[0]] == tuple(r)[1:]
    assert all(v == (0, 0, 0) for d, v in full.items() if d not in {r[0] for r in zones})


def test_flavour_split_sums_to_daily(spark, data_root):
    path = os.path.join(data_root, "odd")
    full = {r["day"]: tuple(r)[1:] for r in jobs.daily_usage(spark, path).collect()}
    flavours = jobs.flavour_daily_usage(spark, path)
    per_day = flavours.groupBy("day").agg(
        F.sum("vcpus"), F.sum("memory"), F.sum("local_storage")).collect()
    assert per_day
    for r in per_day:
        assert full[r[0]] == tuple(r)[1:]
    assert all(v == (0, 0, 0) for d, v in full.items() if d not in {r[0] for r in per_day})
    assert flavours.filter("instances <= 0").count() == 0
    assert flavours.groupBy("day", "flavour_id").count().filter("count > 1").count() == 0


def test_month_report_equals_june_usage(spark, data_root):
    path = os.path.join(data_root, "odd")
    first, last = jobs.USAGE_MONTH
    june = jobs.daily_usage(spark, path).filter(F.col("day").between(first, last)) \
        .agg(F.sum("vcpus")).first()[0]
    month = jobs.project_usage_month(spark, path).agg(F.sum("vcpu_days")).first()[0]
    assert june == month


def test_plans_read_only_needed_columns(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    plan = jobs.daily_usage(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "display_name" not in plan and "cell_name" not in plan


def test_zone_month_report_equals_project_month_report(spark, data_root):
    path = os.path.join(data_root, "odd")
    cols = ["instances", "instance_days", "vcpu_days", "memory_mb_days", "storage_gb_days"]
    by_zone = jobs.zone_usage_month(spark, path).agg(*[F.sum(c) for c in cols]).first()
    by_project = jobs.project_usage_month(spark, path).agg(*[F.sum(c) for c in cols]).first()
    assert tuple(by_zone) == tuple(by_project)
