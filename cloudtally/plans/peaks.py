"""The most capacity held at any one moment of each day.

Daily usage counts whole days, so it misses what comes and goes within one.  Here
every creation and deletion is an event at its exact time, and a day's peak is the
greatest running total over its events.

A running total over all events would pass through one task.  Instead the events
of each minute are folded into two numbers, their net change and the highest point
on the way there, then the minutes of each day in the same way, and only the days,
one row each, are run through in one piece.  Events at one instant are summed
before anything is gathered, so a bulk creation stays one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

MEASURES = {
    "instances": "1L",
    "vcpus": "coalesce(CAST(vcpus AS BIGINT), 0L)",
    "memory": "coalesce(CAST(memory_mb AS BIGINT), 0L)",
}


def _events(instances: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per instant, the net change of each measure.

    An instance without any duration changes nothing but leaves its instant, as
    the first day is that of the earliest creation.
    """
    until = f"TIMESTAMP_NTZ'{as_of.isoformat(sep=' ')}'"
    spans = instances.filter("created_at IS NOT NULL").selectExpr(
        "created_at AS begin", f"least(deleted_at, {until}) AS end", *[f"{e} AS {n}" for n, e in MEASURES.items()])
    change = ", ".join(f"{{sign}}{n} AS {n}" for n in MEASURES)
    nothing = ", ".join(f"0L AS {n}" for n in MEASURES)
    turns = spans.selectExpr(f"""explode(if(begin < end,
        array(struct(begin AS at, {change.format(sign='')}), struct(end AS at, {change.format(sign='-')})),
        array(struct(begin AS at, {nothing})))) AS e""")
    return turns.selectExpr("e.*").groupBy("at").agg({n: "sum" for n in MEASURES}) \
        .selectExpr("at", *[f"`sum({n})` AS {n}" for n in MEASURES])


def _folded(parts: DataFrame, whole: str, order: str) -> DataFrame:
    """Per ``whole``, the net change of its parts and the highest point reached on the way.

    ``parts`` has, for each measure, its net change and its ``top_`` point, both from
    where the part begins.  ``first`` is the time of the earliest event.
    """
    before = f"OVER (PARTITION BY {whole} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    placed = parts.selectExpr(whole, "first", *MEASURES,
                              *[f"coalesce(sum({n}) {before}, 0L) + top_{n} AS top_{n}" for n in MEASURES])
    return placed.groupBy(whole).agg({"first": "min", **{n: "sum" for n in MEASURES}, **{f"top_{n}": "max" for n in MEASURES}}) \
        .selectExpr(whole, "`min(first)` AS first", *[f"`sum({n})` AS {n}" for n in MEASURES],
                    *[f"`max(top_{n})` AS top_{n}" for n in MEASURES])


def peak_allocation(instances: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per day, the most instances, vCPUs and memory (MB) held at any one instant.

    ``instances`` holds one current row per instance, which counts from its
    creation up to, not including, its deletion, or ``as_of`` if that comes first.
    There is a row for every day from the earliest creation to the day before
    ``as_of``.  The three peaks may fall at different instants.
    """
    last = f"DATE'{as_of.date().isoformat()}'"
    instants = _events(instances, as_of).selectExpr(
        "date_trunc('MINUTE', at) AS minute", "at AS first", *MEASURES, *[f"{n} AS top_{n}" for n in MEASURES])
    minutes = _folded(instants, "minute", "first").selectExpr("to_date(minute) AS day", "*")
    days = _folded(minutes, "day", "minute")
    # What is held when the day begins counts too, unless that changes at midnight itself.
    held = "sum({n}) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    totals = days.selectExpr(
        "day", f"least(coalesce(lead(day) OVER (ORDER BY day), {last}), {last}) AS next",
        *[f"{held.format(n=n)} AS {n}" for n in MEASURES],
        *[f"{held.format(n=n)} - {n} + if(first = CAST(day AS TIMESTAMP_NTZ), top_{n}, greatest(top_{n}, 0L)) AS peak_{n}"
          for n in MEASURES]).filter("day < next")
    return totals.selectExpr("day AS changed", "explode(sequence(day, date_sub(next, 1), INTERVAL 1 DAY)) AS day",
                             *MEASURES, *[f"peak_{n}" for n in MEASURES]) \
        .selectExpr("day", *[f"if(day = changed, peak_{n}, {n}) AS peak_{n}" for n in MEASURES])
