"""What was allocated against what there was: of zones at every poll, of projects over their allocation's term."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.operators.intervals import add_up, lifetime_bounds, running_totals, signed_events
from cloudtally.plans.usage import usage_measures
from cloudtally.sources.listings import zoned_hypervisors


def zone_utilisation(instances: DataFrame, listings: DataFrame) -> DataFrame:
    """Allocated and physical capacity of each zone at every successful poll of the compute API.

    An instance belongs to the zone that its host has in the same poll, both names
    cut at the first dot; one whose host isn't listed belongs to the zone NULL.

    Each instance adds to its host at the first poll that finds it running and is
    taken away at the first that doesn't.  These changes are summed per host and poll
    before anything is gathered, so a host with most of the instances is small.
    """
    polls = listings.filter("aggregates IS NOT NULL AND hypervisors IS NOT NULL").dropDuplicates(["snapshot_at"])
    hypervisors = zoned_hypervisors(polls)
    capacity = hypervisors.groupBy("snapshot_at", "availability_zone").agg(
        F.countDistinct("host").alias("hosts"), F.expr("sum(coalesce(CAST(cpus AS BIGINT), 0L)) AS cpus"),
        F.expr("sum(coalesce(CAST(memory AS BIGINT), 0L)) AS memory_mb"))
    zones = hypervisors.groupBy("snapshot_at", "host").agg(F.max("availability_zone").alias("availability_zone"))

    times = polls.agg(F.sort_array(F.collect_list("snapshot_at")).alias("times"))  # one small list: a time for each poll
    before = "size(filter(times, s -> s < {0}))"
    used = {"instances": "1L", "vcpus": "coalesce(CAST(vcpus AS BIGINT), 0L)", "memory": "coalesce(CAST(memory_mb AS BIGINT), 0L)"}
    spans = instances.filter("created_at IS NOT NULL").withColumn("times", times.select("times").scalar()).selectExpr(
        "substring_index(host, '.', 1) AS host", "times", f"{before.format('created_at')} AS start_day",
        f"if(deleted_at IS NULL, size(times), {before.format('deleted_at')}) AS end_day", "vcpus", "memory_mb") \
        .filter("start_day < end_day")
    totals = running_totals(signed_events(spans, used, ["host"]), list(used), ["host"])
    held = totals.selectExpr("*", "lead(day) OVER (PARTITION BY host ORDER BY day) AS next").filter("instances > 0")
    running = held.withColumn("times", times.select("times").scalar()).selectExpr(
        "host", *used, "explode(slice(times, day + 1, next - day)) AS snapshot_at")
    placed = running.join(zones, ["snapshot_at", "host"], "left")

    measures = ["hosts", "cpus", "memory_mb", *used]
    both = capacity.selectExpr("snapshot_at", "availability_zone", "hosts", "cpus", "memory_mb", *[f"0L AS {n}" for n in used]).unionAll(
        placed.selectExpr("snapshot_at", "availability_zone", "0L", "0L", "0L", *used))
    return add_up(both, ["snapshot_at", "availability_zone"], measures).selectExpr(
        "snapshot_at", "availability_zone", *measures, "if(cpus != 0, vcpus / cpus, NULL) AS cpu_ratio",
        "if(memory_mb != 0, memory / memory_mb, NULL) AS memory_ratio")


def allocation_usage(allocations: DataFrame, instances: DataFrame, quotas: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each awarded allocation's project used on the days of its term so far, against its vCPU quota.

    ``allocations`` has one row per project, ``quotas`` the quota of every known one.
    A project's usage is constant between the days on which it changes, so the term
    is laid over those stretches instead of over single days or instances.
    """
    last, names = f"DATE'{as_of.date().isoformat()}'", ["vcpus", "memory", "local_storage"]
    terms = allocations.filter("project_id IS NOT NULL AND start_date IS NOT NULL").selectExpr(
        "id AS allocation_id", "project_id", "to_date(start_date) AS begin", f"least(to_date(end_date), {last}) AS until") \
        .filter("begin < until")
    owned = lifetime_bounds(instances.filter("project_id IS NOT NULL"), as_of)
    totals = running_totals(signed_events(owned, usage_measures(), ["project_id"]), names, ["project_id"])
    stretches = totals.selectExpr("*", "lead(day) OVER (PARTITION BY project_id ORDER BY day) AS next")
    days = "CAST(datediff(least(next, until), greatest(day, begin)) AS BIGINT)"
    used = stretches.join(terms.select("project_id", "begin", "until"), "project_id").selectExpr(
        "project_id", f"{days} AS days", *names).filter("days > 0").groupBy("project_id").agg(
        F.expr("sum(days * vcpus) AS vcpu_days"), F.expr("sum(days * memory) AS memory_mb_days"),
        F.expr("sum(days * local_storage) AS storage_gb_days"), F.max("vcpus").alias("peak_vcpus"))
    joined = terms.join(used, "project_id", "left").join(quotas.select("project_id", "quota_vcpus"), "project_id", "left")
    return joined.selectExpr(
        "allocation_id", "project_id", "CAST(datediff(until, begin) AS BIGINT) AS term_days",
        *[f"coalesce({n}, 0L) AS {n}" for n in ("vcpu_days", "memory_mb_days", "storage_gb_days", "peak_vcpus")], "quota_vcpus") \
        .selectExpr("*", "if(quota_vcpus > 0, vcpu_days / (quota_vcpus * term_days), NULL) AS used_share")
