"""Allocated capacity over time, from instance lifetimes.

The instance source is a history of extracts: each ``uuid`` may be landed
several times, and its row with the newest ``extracted_at`` is its current
state.  Usage counts an instance on every day in ``[date(created_at),
end)``, where ``end`` is the deletion date, or the run date for an open
instance or one deleted after the run.  The soft-delete flag is ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import changed_since
from cloudtally.operators.intervals import (
    add_up,
    lifetime_bounds,
    month_changes,
    month_totals,
    running_totals,
    signed_events,
    spread_runs,
)
from cloudtally.operators.keyed import latest_per_key

USAGE_COLUMNS = ["vcpus", "memory", "local_storage"]


# Source columns each consumer of current instance rows needs; selecting
# them before de-duplication lets the scan read only these columns.
LIFETIME_COLUMNS = ["created_at", "deleted_at", "vcpus", "memory_mb", "root_gb", "ephemeral_gb"]


def current_instances(extracts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each instance's current row: the one with the newest ``extracted_at``.

    Re-read and doubly landed rows collapse, since rows equal in ``uuid`` and
    ``extracted_at`` are copies.  With ``columns`` only those columns (plus
    ``uuid`` and ``extracted_at``) are read and kept.
    """
    if columns is not None:
        wanted = ["uuid", "extracted_at"] + [c for c in columns if c not in ("uuid", "extracted_at")]
        extracts = extracts.selectExpr(*wanted)
    return latest_per_key(extracts, "uuid", "extracted_at")


def usage_measures() -> dict[str, str]:
    """Measures as SQL expressions over instance rows; a NULL adds nothing."""
    return {
        "vcpus": "coalesce(CAST(vcpus AS BIGINT), 0L)",
        "memory": "coalesce(CAST(memory_mb AS BIGINT), 0L)",
        "local_storage": "coalesce(CAST(root_gb AS BIGINT), 0L) + coalesce(CAST(ephemeral_gb AS BIGINT), 0L)",
    }


def _daily_series(spans: DataFrame, as_of: dt.datetime, anchor=None) -> DataFrame:
    """Daily totals from the first marked day to the day before ``as_of``.

    One aggregation turns lifetimes into at most one event row per day; a
    running sum and a spread over the days between events give every day.
    Both windows see only the per-day rows, so the instances are scanned
    and shuffled once.
    """
    deltas = signed_events(spans, usage_measures(), mark_starts=anchor is None, anchor=anchor)
    totals = running_totals(deltas, USAGE_COLUMNS)
    return spread_runs(totals, USAGE_COLUMNS, [], until=as_of.date())


def daily_usage(instances: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cloud-wide vCPUs, memory (MB) and local disk (GB) allocated per day.

    ``instances`` holds one current row per instance.  There is one row per
    day from the earliest creation date (same-day instances included) to the
    day before ``as_of``, with zeros on days without instances.
    """
    spans = lifetime_bounds(instances, as_of)
    return _daily_series(spans, as_of)


def usage_events(instances: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``day`` and the changes of usage on it, for the begin and end of every instance row.

    ``started`` counts creations, counted or not, as the first day of usage is that of
    the earliest one.  Open lifetimes have no end here, so the events hold for any run.
    """
    values = instances.filter("created_at IS NOT NULL").selectExpr(
        *keep, "to_date(created_at) AS begin", "to_date(deleted_at) AS end", *[f"{e} AS {n}" for n, e in usage_measures().items()])
    counted = "(end IS NULL OR begin < end)"
    begins = ", ".join(f"if({counted}, {n}, 0L) AS {n}" for n in USAGE_COLUMNS)
    ends = ", ".join(f"if({counted}, -{n}, 0L) AS {n}" for n in USAGE_COLUMNS)
    return values.selectExpr(*keep, f"inline(array(struct(begin AS day, 1L AS started, {begins}), "
                                    f"struct(end AS day, 0L AS started, {ends})))").filter("day IS NOT NULL")


def usage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day, how usage changes when some instances' rows ``before`` become the rows ``after``."""
    taken = usage_events(before).selectExpr("day", *[f"-{n} AS {n}" for n in ["started", *USAGE_COLUMNS]])
    return merge_changes(taken.unionByName(usage_events(after)))


def merge_changes(changes: DataFrame) -> DataFrame:
    """Changes summed per day, without days on which nothing remains."""
    names = ["started", *USAGE_COLUMNS]
    return add_up(changes, ["day"], names).filter(" OR ".join(f"{n} != 0" for n in names))


def usage_from_changes(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily usage up to the day before ``as_of`` from all changes since the beginning."""
    return spread_runs(running_totals(changes, USAGE_COLUMNS), USAGE_COLUMNS, [], until=as_of.date()) \
        .select("day", *USAGE_COLUMNS)


def instance_batch(instances: DataFrame, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Instances live at ``as_of`` or changed after ``since``: an incremental extract."""
    return instances.filter(changed_since(F.col("deleted_at"), F.col("updated_at"), since, as_of))


def restate_usage(batch: DataFrame, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Daily usage recomputed from ``date(since)`` to the day before ``as_of``.

    ``batch`` is an incremental extract (see ``instance_batch``).  It holds
    every instance alive on or after ``since``, so these days are complete
    and replace the stored ones; earlier stored days stay as they are.  An
    instance without a creation time counts on no day, but its batch is not
    empty; an empty batch restates nothing.
    """
    start = f"TIMESTAMP_NTZ'{since.isoformat(sep=' ')}'"
    batch = batch.withColumns({
        "deleted_at": F.expr(f"if(created_at IS NULL, {start}, deleted_at)"),
        "created_at": F.expr(f"coalesce(created_at, {start})")})
    spans = lifetime_bounds(batch, as_of, since)
    return _daily_series(spans, as_of, anchor=since.date())


def zone_daily_usage(instances: DataFrame, host_zones: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily usage per availability zone, the zone taken from the host topology.

    The zone is looked up by the instance's exact, unshortened host; an
    unknown or NULL host gives a NULL zone, which is a group of its own.
    Only (day, zone) pairs with at least one instance appear.
    """
    return _grouped_daily_series(_placed(instances, host_zones), "availability_zone", as_of)


def flavour_daily_usage(instances: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily live instances and allocated capacity per flavour.

    The flavour is the instance's ``instance_type_id``; a NULL flavour is a
    group of its own.  Only (day, flavour) pairs with at least one instance
    appear, and on every day the flavours sum to the cloud-wide usage.
    """
    keyed = instances.withColumnRenamed("instance_type_id", "flavour_id")
    return _grouped_daily_series(keyed, "flavour_id", as_of)


def _grouped_daily_series(instances: DataFrame, group: str, as_of: dt.datetime) -> DataFrame:
    """Per ``group`` and day, the live instances and their capacity.

    Events are summed per (group, day) with map-side combining, so a group
    holding most instances is reduced in every task before the shuffle; the
    windows then see at most one row per group and change day.
    """
    spans = lifetime_bounds(instances, as_of)
    measures = {"instances": "1L", **usage_measures()}
    names = list(measures)
    deltas = signed_events(spans, measures, [group])
    totals = running_totals(deltas, names, [group])
    return spread_runs(totals, names, [group], until=as_of.date(),
                       keep="instances > 0").selectExpr("day", group, *names)


def _placed(instances: DataFrame, host_zones: DataFrame) -> DataFrame:
    """Instances with the zone of their exact host in ``host_zones`` (NULL when none)."""
    zones = host_zones.selectExpr("host", "availability_zone AS _zone")
    return instances.drop("availability_zone").join(zones, "host", "left") \
        .withColumnRenamed("_zone", "availability_zone")


def period_usage(instances: DataFrame, groups: list[str], first_day: dt.date,
                 last_day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Instance-days of capacity per group over ``[first_day, last_day]``.

    Each instance's overlap with the period is computed in closed form, so
    nothing is expanded per day.  Groups are summed with map-side
    combining, so one group owning a large share of the instances is
    reduced in every task before the shuffle.  Only groups with at least
    one instance-day appear.
    """
    spans = lifetime_bounds(instances, as_of)
    lo = f"greatest(start_day, DATE'{first_day.isoformat()}')"
    hi = f"least(end_day, DATE'{(last_day + dt.timedelta(days=1)).isoformat()}')"
    per_instance = spans.selectExpr(
        *groups, f"CAST(datediff({hi}, {lo}) AS BIGINT) AS days",
        *[f"{e} AS {n}" for n, e in usage_measures().items()]).filter("days > 0")
    return per_instance.groupBy(*groups).agg(
        F.expr("count(1) AS instances"),
        F.expr("sum(days) AS instance_days"),
        F.expr("sum(days * vcpus) AS vcpu_days"),
        F.expr("sum(days * memory) AS memory_mb_days"),
        F.expr("sum(days * local_storage) AS storage_gb_days"),
    )


def project_usage_period(instances: DataFrame, projects: DataFrame, first_day: dt.date,
                         last_day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Instance-days of capacity per project over ``[first_day, last_day]``, with its name."""
    totals = period_usage(instances, ["project_id"], first_day, last_day, as_of)
    names = projects.selectExpr("id AS project_id", "name AS project_name")
    return totals.join(names, "project_id", "left").selectExpr(
        "project_id", "project_name", "instances", "instance_days", "vcpu_days",
        "memory_mb_days", "storage_gb_days",
    )


def zone_usage_period(instances: DataFrame, host_zones: DataFrame, first_day: dt.date,
                      last_day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Instance-days of capacity per availability zone of the host topology over a period.

    Zones are looked up as in ``zone_daily_usage``; a NULL zone is its own group.
    """
    return period_usage(_placed(instances, host_zones), ["availability_zone"],
                        first_day, last_day, as_of)


def instance_owners(instances: DataFrame) -> DataFrame:
    """Projects that own instances, deleted ones included, with their instance count."""
    return instances.filter("project_id IS NOT NULL").groupBy("project_id") \
        .agg(F.expr("count(1) AS instances"))


def research_field_usage(instances: DataFrame, organisations: DataFrame, allocations: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Monthly instance-days of capacity per organisation and field of research.

    ``organisations`` names each project's organisation and ``allocations`` its
    awarded request, whose fields share the project's usage in proportion to their
    percentages.  Usage without a field or an organisation goes to NULL, so a
    month's rows add up to its daily usage.  Only groups with an instance-day appear.

    Lifetimes are summed per project and month before the projects' fields are
    joined, so a project with most of the instances is one row a month there.
    """
    measures = {"instance_days": "1L", **usage_measures()}
    names = list(measures)
    changes = month_changes(lifetime_bounds(instances, as_of), measures, ["project_id"])
    pairs = ", ".join(f"struct(field_of_research_{i} AS field, for_percentage_{i} AS share)" for i in (1, 2, 3))
    fields = allocations.filter("project_id IS NOT NULL").selectExpr(
        "project_id", f"filter(array({pairs}), p -> p.field IS NOT NULL AND p.share > 0) AS fields")
    groups = ["organisation", "fields"]
    placed = changes.join(organisations, "project_id", "left").join(fields, "project_id", "left")
    merged = add_up(placed, [*groups, "month"], [*names, *[f"part_{n}" for n in names]])
    months = month_totals(merged, names, groups).filter("instance_days > 0")
    shared = months.selectExpr(
        "*", "aggregate(fields, 0D, (sum, p) -> sum + p.share) AS whole",
        "explode(if(size(fields) > 0, fields, array(struct(CAST(NULL AS STRING) AS field, CAST(NULL AS INT) AS share)))) AS p")
    weight = "coalesce(p.share / whole, 1D)"
    return shared.selectExpr("month", "organisation", "p.field AS field_of_research",
                             *[f"{weight} * {n} AS {n}" for n in USAGE_COLUMNS]) \
        .groupBy("month", "organisation", "field_of_research").agg(
            F.sum("vcpus").alias("vcpu_days"), F.sum("memory").alias("memory_mb_days"),
            F.sum("local_storage").alias("storage_gb_days"))
