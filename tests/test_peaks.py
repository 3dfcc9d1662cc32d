"""Peaks within a day against a look at every instant, and their relation to daily usage."""

import datetime as dt
import os
import random
import re

from cloudtally import jobs
from cloudtally.plans.peaks import peak_allocation

D = dt.datetime


def brute(rows, as_of):
    lives = [(b, min(e or as_of, as_of), v or 0, m or 0) for b, e, v, m in rows if b]
    out, day = [], min((b for b, *_ in lives), default=as_of).date()
    while day < as_of.date():
        begin = D.combine(day, dt.time())
        instants = [begin, *(b for b, *_ in lives if b.date() == day)]
        held = [[(1, v, m) for b, e, v, m in lives if b <= t < e] for t in instants]
        out.append((day, *(max(sum(x[i] for x in h) for h in held) for i in range(3))))
        day += dt.timedelta(days=1)
    return out


def test_peaks_match_brute_force(spark):
    rng, start, as_of = random.Random(1), D(2020, 2, 25), D(2020, 3, 9, 15)
    rows = [(None, None, 5, 5), (D(2020, 2, 24, 9), D(2020, 2, 24, 9), 9, 9), (D(2020, 2, 27), D(2020, 2, 28), 1, None),
            (D(2020, 2, 28), D(2020, 2, 29), 1, 3), (D(2020, 3, 8), D(2021, 1, 1), 2, 2), (D(2020, 4, 1), None, 2, 2),
            (D(2020, 3, 3, 5), D(2020, 3, 2), 4, 4)]
    for _ in range(150):
        begin = start + dt.timedelta(seconds=rng.choice([0, 3600, 86400, rng.randrange(500000)]))
        rows.append((begin, begin + dt.timedelta(seconds=rng.choice([60, 3600, 86400, rng.randrange(200000)])),
                     rng.choice([None, 1, 2, 8]), rng.randrange(100)))
    frame = spark.createDataFrame(rows, "created_at timestamp_ntz, deleted_at timestamp_ntz, vcpus int, memory_mb int")
    assert [tuple(r) for r in peak_allocation(frame, as_of).orderBy("day").collect()] == brute(rows, as_of)
    assert peak_allocation(frame.limit(0), as_of).count() == 0


def test_peaks_are_never_below_daily_usage(spark, data_root):
    path = os.path.join(data_root, "odd")
    both = jobs.daily_usage(spark, path).join(jobs.peak_allocation(spark, path), "day", "full")
    assert both.count() > 0
    assert both.filter("NOT coalesce(peak_vcpus >= vcpus AND peak_memory >= memory, false)").count() == 0


def test_only_the_days_are_run_through_in_one_piece(spark, data_root):
    plan = jobs.peak_allocation(spark, os.path.join(data_root, "odd"))._jdf.queryExecution().optimizedPlan().toString()
    keys = [re.findall(r"\[(\w+)#", line[line.rindex(" AS "):]) for line in plan.splitlines() if "Window [" in line]
    assert keys == [["day"], ["day", "minute"], ["minute", "first"]]  # partitioned by, ordered by
