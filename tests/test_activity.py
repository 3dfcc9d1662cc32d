"""Activity, utilisation and revision reports against plain counts. All rows are made up for the tests."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.plans.activity import active_users
from cloudtally.plans.revisions import usage_revisions
from tests.compare import spark_rows
from tests.test_usage import brute_daily

D = dt.datetime


def _months(begin, end):
    """First days of the months that hold an instant of [begin, end)."""
    month, out = begin.date().replace(day=1), []
    while D.combine(month, dt.time()) < end:
        out.append(month)
        month = (month + dt.timedelta(days=31)).replace(day=1)
    return out


def test_active_users_match_brute_force(spark):
    rng, as_of = random.Random(1), D(2021, 3, 1)
    rows = [("u1", "p1", D(2020, 1, 31, 23), D(2020, 2, 1)), (None, None, D(2019, 11, 2), D(2019, 12, 2)),
            ("u1", "p1", D(2020, 1, 5), D(2020, 1, 5)), ("u9", "p9", None, None), ("u2", "p2", D(2021, 5, 1), None)]
    for _ in range(120):
        begin = D(2020, 1, 1) + dt.timedelta(hours=rng.randrange(8000))
        rows.append((rng.choice(["u1", "u2", "u3", "u4", None]), rng.choice(["p1", "p2", "p3", None]), begin,
                     rng.choice([None, begin + dt.timedelta(hours=rng.randrange(3000))]) if rng.random() < 0.9 else begin))
    organisations = {"p1": "A", "p2": "A", "p3": None}
    want = {}
    for user, project, begin, end in rows:
        for month in _months(begin, min(end or as_of, as_of)) if begin and begin < min(end or as_of, as_of) else []:
            for key in ((organisations.get(project), False), (None, True)):
                users, projects = want.setdefault((month, *key), (set(), set()))
                users.add(user)
                projects.add(project)
    expected = []
    for (month, organisation, whole), (users, projects) in want.items():
        before = {u for (m, o, w), (some, _) in want.items() if (o, w) == (organisation, whole) and m < month for u in some}
        expected.append((month, organisation, whole, len(users - {None}), len(users - before - {None}), len(projects - {None})))
    frame = spark.createDataFrame(rows, "user_id string, project_id string, created_at timestamp_ntz, deleted_at timestamp_ntz")
    names = spark.createDataFrame(list(organisations.items()), "project_id string, organisation string")
    assert sorted(map(tuple, active_users(frame, names, as_of).collect()), key=str) == sorted(expected, key=str)


def test_active_users_in_several_organisations(spark):
    rows = [("u1", "p1", D(2020, 1, 5), D(2020, 3, 2)), ("u1", "p2", D(2020, 1, 9), D(2020, 2, 3)), ("u1", "p2", D(2020, 2, 9), D(2020, 2, 10)),
            ("u1", None, D(2020, 4, 1), None), (None, "p3", D(2020, 4, 1), None), ("u1", "p3", D(2020, 4, 2), None)]
    frame = spark.createDataFrame(rows, "user_id string, project_id string, created_at timestamp_ntz, deleted_at timestamp_ntz")
    names = spark.createDataFrame([("p1", "A"), ("p1", "A"), ("p2", "B"), ("p2", "A"), ("p3", "")], "project_id string, organisation string")
    months = [dt.date(2020, m, 1) for m in range(1, 5)]
    got = active_users(frame, names, D(2020, 5, 1))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (months[0], "A", False, 1, 1, 2), (months[1], "A", False, 1, 0, 2), (months[2], "A", False, 1, 0, 1),
        (months[0], "B", False, 1, 1, 1), (months[1], "B", False, 1, 0, 1), (months[3], "", False, 1, 1, 1),
        (months[3], None, False, 1, 1, 0), (months[0], None, True, 1, 1, 2), (months[1], None, True, 1, 0, 2),
        (months[2], None, True, 1, 0, 1), (months[3], None, True, 1, 0, 1)], key=str)
    # Ids move once for both the organisations and the whole cloud.
    moved = re.findall(r"Exchange hashpartitioning\((.*)", got._jdf.queryExecution().executedPlan().toString())
    assert any("kind#" in keys for keys in moved) and not any("kind#" in keys and "whole_cloud#" in keys for keys in moved)


def test_new_users_add_up_to_all_users(spark, data_root):
    path = os.path.join(data_root, "odd")
    ever = jobs.current_instances(spark, path).filter("created_at < least(deleted_at, TIMESTAMP_NTZ'2026-07-01')")
    new = jobs.active_users(spark, path).filter("whole_cloud").agg(F.sum("new_users")).first()[0]
    assert new == ever.select("user_id").filter("user_id IS NOT NULL").distinct().count() > 0


def test_revisions_equal_repeated_runs(spark):
    rng, first, last = random.Random(7), dt.date(2020, 1, 10), dt.date(2020, 1, 20)
    rows = []
    for i in range(25):
        for _ in range(rng.randint(1, 4)):  # each version may move an instance in time
            begin = D(2020, 1, rng.randint(2, 19), rng.randrange(24))
            end = rng.choice([None, begin + dt.timedelta(hours=rng.randrange(200))])
            landed = D(2020, 1, rng.randint(5, 22)) + dt.timedelta(minutes=rng.choice([0, 1, 700]))
            rows.append((f"i{i}", None, rng.choice([1, 2, None]), rng.randrange(3), 1, 1, rng.choice([begin, begin, None]), end, None, landed))
    rows.append(("early", None, 0, 0, 0, 0, D(2019, 12, 30), None, None, D(2020, 1, 12, 5)))
    rows.append(("early", None, 0, 0, 0, 0, D(2020, 1, 5), None, None, D(2020, 1, 14, 5)))
    rows = list({(r[0], r[-1]): r for r in rows}.values())
    want, before, run = [], {}, first
    while run <= last:
        known = {}
        for r in sorted(rows, key=lambda r: r[-1]):
            if r[-1] <= D.combine(run, dt.time()):
                known[r[0]] = r
        now = {d: tuple(v) for d, *v in brute_daily(list(known.values()), D.combine(run, dt.time()))}
        want += [(run, day, *v) for day, v in now.items() if before.get(day) != v]
        before, run = now, run + dt.timedelta(days=1)
    frame = spark.createDataFrame([(r[0], *r[2:8], r[9]) for r in rows + rows[:5]], "uuid string, vcpus int, memory_mb int, root_gb int, "
                                  "ephemeral_gb int, created_at timestamp_ntz, deleted_at timestamp_ntz, extracted_at timestamp_ntz")
    assert sorted(map(tuple, usage_revisions(frame, first, last).collect())) == sorted(want)
    assert usage_revisions(frame.limit(0), first, last).count() == 0


def test_latest_revisions_are_the_current_usage(spark, data_root):
    path = os.path.join(data_root, "odd")
    known = jobs.current_instances(spark, path).agg(F.max("extracted_at")).first()[0]
    if known > jobs.RUN_CLOCK:
        pytest.skip("rows landed after the last run")
    latest = jobs.usage_revisions(spark, path).groupBy("day").agg(F.max(F.struct("published", "vcpus", "memory", "local_storage")).alias("v"))
    assert spark_rows(latest.select("day", "v.vcpus", "v.memory", "v.local_storage")) == spark_rows(jobs.daily_usage(spark, path))


def test_every_running_instance_is_in_a_zone_of_its_poll(spark, data_root):
    path = os.path.join(data_root, "odd")
    polls = spark.read.parquet(f"{path}/compute_listings.parquet").filter("aggregates IS NOT NULL AND hypervisors IS NOT NULL") \
        .select("snapshot_at").distinct()
    current = jobs.current_instances(spark, path)
    running = polls.join(current, (F.col("created_at") <= F.col("snapshot_at"))
                         & (F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col("snapshot_at"))))
    got = jobs.zone_utilisation(spark, path).groupBy("snapshot_at").agg(F.sum("instances").alias("count"))
    assert spark_rows(got.filter("count > 0")) == spark_rows(running.groupBy("snapshot_at").count())
