"""Turning lifetimes into daily totals without expanding every day.

An instance counts on each day in ``[start_day, end_day)``.  Expanding every
lifetime into its days costs instances x days.  Instead each lifetime emits
two signed events, ``+measure`` on its first day and ``-measure`` on the day
after its last, the events are summed per day (combined map-side, so the
shuffle carries at most one row per day and group from each task), and a
running sum over the days restores the daily totals.  The running sum sees
one row per day, so its size is bounded by the length of the reporting
period, not by the number of instances.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Expressions are written as SQL text: each statement costs one driver call,
# where composing Column objects costs one per expression node.


def _date(value: dt.date) -> str:
    return f"DATE'{value.isoformat()}'"


def lifetime_bounds(instances: DataFrame, as_of: dt.datetime,
                    since: dt.datetime | None = None) -> DataFrame:
    """Add ``start_day`` and ``end_day`` for instances with a creation time.

    ``start_day`` is the creation date, clipped to ``date(since)`` when
    given; ``end_day`` is the deletion date, or the run date when the
    instance is open or deleted after the run.  A lifetime inside one day
    has ``start_day == end_day`` and counts on no day.
    """
    start = "to_date(created_at)"
    if since is not None:
        start = f"greatest({start}, {_date(since.date())})"
    end = f"least(to_date(deleted_at), {_date(as_of.date())})"
    return instances.filter("created_at IS NOT NULL").selectExpr(
        "*", f"{start} AS start_day", f"{end} AS end_day")


def signed_events(spans: DataFrame, measures: dict[str, str],
                  groups: Sequence[str] = (), mark_starts: bool = False,
                  anchor: dt.date | None = None) -> DataFrame:
    """Per group and day, the net change of each measure.

    ``spans`` carries ``start_day`` and ``end_day``; ``measures`` maps output
    names to SQL expressions over the span rows.  Only spans with
    ``start_day < end_day`` change a measure.  With ``mark_starts`` every
    span, counted or not, leaves a (possibly zero) row on its start day, and
    with ``anchor`` every span also leaves a zero row on that day, so the
    result's first day is the first day a report must show.
    """
    names = list(measures)
    groups = list(groups)
    values = spans.selectExpr(*groups, "start_day", "end_day", "start_day < end_day AS _counted",
                              *[f"{expr} AS {n}" for n, expr in measures.items()])
    if not (mark_starts or anchor is not None):
        values = values.filter("_counted")
    zero = "CAST(0 AS BIGINT)"

    def event(day: str, fields: list[str], keep: str) -> str:
        body = ", ".join(f"'{n}', {f}" for n, f in zip(names, fields))
        return f"named_struct('day', {day}, {body}, '_keep', {keep})"

    elements = [
        event("start_day", [f"IF(_counted, {n}, {zero})" for n in names],
              "true" if mark_starts else "_counted"),
        event("end_day", [f"-{n}" for n in names], "_counted"),
    ]
    if anchor is not None:
        elements.append(event(_date(anchor), [zero] * len(names), "true"))
    exploded = values.selectExpr(
        *groups, f"explode(filter(array({', '.join(elements)}), e -> e._keep)) AS _e")
    flat = exploded.selectExpr(*groups, "_e.day AS day", *[f"_e.{n} AS {n}" for n in names])
    summed = flat.groupBy(*groups, "day").agg({n: "sum" for n in names})
    return summed.selectExpr(*groups, "day", *[f"`sum({n})` AS {n}" for n in names])


def _partition(groups: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(groups)} " if groups else ""


def running_totals(daily: DataFrame, names: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Running sums of ``names`` over ``day`` within each group."""
    frame = f"({_partition(groups)}ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return daily.selectExpr(*groups, "day", *[f"sum({n}) OVER {frame} AS {n}" for n in names])


def spread_runs(totals: DataFrame, names: Sequence[str], groups: Sequence[str],
                until: dt.date, keep: str = "true") -> DataFrame:
    """Expand change-day totals to every day until the next change in the group.

    ``totals`` has one row per group and change day with the totals that
    hold from that day on.  Rows failing the SQL condition ``keep`` are
    dropped before the expansion; days reach at most the day before ``until``.
    """
    last = _date(until)
    nxt = f"least(coalesce(lead(day) OVER ({_partition(groups)}ORDER BY day), {last}), {last})"
    marked = totals.selectExpr("*", f"{nxt} AS _next").filter(f"({keep}) AND day < _next")
    return marked.selectExpr(
        *groups, "explode(sequence(day, date_sub(_next, 1), INTERVAL 1 DAY)) AS day", *names)


def month_changes(spans: DataFrame, measures: dict[str, str], groups: Sequence[str]) -> DataFrame:
    """Per group and month, what the lifetimes that begin or end in it change.

    For each measure ``n`` there is ``n``, its change from the next month on, and
    ``part_n``, the change of this month's sum over days.  Both add up, so groups can
    be merged by summing.  One lifetime makes two events, however long it is.
    """
    groups, names = list(groups), list(measures)
    values = spans.filter("start_day < end_day").selectExpr(
        *groups, "start_day", "end_day", *[f"{expr} AS {n}" for n, expr in measures.items()])
    ends = "explode(array(struct(start_day AS day, 1L AS sign), struct(end_day AS day, -1L AS sign))) AS e"
    events = values.selectExpr(*groups, *names, ends).selectExpr(
        *groups, "trunc(e.day, 'MM') AS month", "datediff(last_day(e.day), e.day) + 1L AS left",
        *[f"e.sign * {n} AS {n}" for n in names])
    parts = events.selectExpr(*groups, "month", *names, *[f"left * {n} AS part_{n}" for n in names])
    return add_up(parts, [*groups, "month"], [*names, *[f"part_{n}" for n in names]])


def add_up(rows: DataFrame, groups: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Sums of ``names`` per group, under the same names."""
    return rows.groupBy(*groups).agg({n: "sum" for n in names}).selectExpr(*groups, *[f"`sum({n})` AS {n}" for n in names])


def month_totals(changes: DataFrame, names: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Per group and month, the sums over its days, from ``month_changes``.

    Months without a change are filled from the one before, up to the last change.
    """
    window = f"{_partition(groups)}ORDER BY month"
    held = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    marked = changes.selectExpr(
        *groups, "month AS changed", f"coalesce(lead(month) OVER ({window}), add_months(month, 1)) AS next",
        *names, *[f"part_{n}" for n in names], *[f"sum({n}) {held} AS held_{n}" for n in names])
    months = marked.selectExpr("*", "explode(sequence(changed, add_months(next, -1), INTERVAL 1 MONTH)) AS month")
    days = "day(last_day(month))"
    return months.selectExpr(*groups, "month", *[
        f"if(month = changed, (held_{n} - {n}) * {days} + part_{n}, held_{n} * {days}) AS {n}" for n in names])
