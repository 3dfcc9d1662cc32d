"""How published usage changed as later extracts corrected it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.operators.intervals import add_up
from cloudtally.operators.keyed import latest_per_key
from cloudtally.plans.usage import LIFETIME_COLUMNS, USAGE_COLUMNS, usage_events


def usage_revisions(extracts: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Every value under which a day's usage was published by a run at midnight of each day.

    A run knows the rows extracted by then and publishes the usage of all days before
    it.  There is a row for each run and day that the run before gave another value
    or didn't publish, so the latest row of each day is the current usage table.

    Runs aren't repeated.  A version of an instance adds its days at the first run
    that knows it and takes them away at the run that knows a newer one.  Summed, that
    leaves a row for each run and day, however many instances there are, and running
    sums over the runs and then over the days give what each run published.
    """
    run = f"greatest(to_date(extracted_at + INTERVAL '0 23:59:59.999999' DAY TO SECOND), DATE'{first_run}')"
    known = extracts.selectExpr("uuid", "extracted_at", *LIFETIME_COLUMNS, f"{run} AS run").filter(f"run <= DATE'{last_run}'")
    versions = latest_per_key(known, ["uuid", "run"], "extracted_at").selectExpr(
        "*", "lead(run) OVER (PARTITION BY uuid ORDER BY run) AS replaced")
    names = ["started", *USAGE_COLUMNS]
    changes = usage_events(versions, ["run", "replaced"]).selectExpr("day", *names, "run", "replaced")
    turns = changes.selectExpr("day", "run", *names).unionAll(
        changes.filter("replaced IS NOT NULL").selectExpr("day", "replaced", *[f"-{n}" for n in names]))
    turns = add_up(turns, ["run", "day"], names)

    # Every run with every day on which anything can change or be published.
    runs = f"explode(sequence(DATE'{first_run}', DATE'{last_run}', INTERVAL 1 DAY)) AS run"
    days = turns.agg(F.min("day").alias("begin")).filter(f"begin < DATE'{last_run}'").selectExpr(
        f"explode(sequence(begin, date_sub(DATE'{last_run}', 1), INTERVAL 1 DAY)) AS day")
    grid = days.selectExpr("day", runs).join(turns, ["run", "day"], "left")
    upto = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    by_run = grid.selectExpr("run", "day", *[f"coalesce(sum({n}) OVER (PARTITION BY day ORDER BY run {upto}), 0L) AS {n}" for n in names])
    published = by_run.selectExpr(
        "run", "day", *[f"sum({n}) OVER (PARTITION BY run ORDER BY day {upto}) AS {n}" for n in USAGE_COLUMNS],
        f"day < run AND max(started > 0) OVER (PARTITION BY run ORDER BY day {upto}) AS covered")
    value = f"if(covered, struct({', '.join(USAGE_COLUMNS)}), NULL)"
    return published.selectExpr("*", f"lag({value}) OVER (PARTITION BY day ORDER BY run) AS before") \
        .filter(f"covered AND NOT before <=> {value}").selectExpr("run AS published", "day", *USAGE_COLUMNS)
