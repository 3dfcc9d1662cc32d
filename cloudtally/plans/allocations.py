"""Awarded resource allocations, one per project.

A project may have several awarded requests.  The project's own extra
attributes may name the request it is tied to (``allocation_id``); that
request wins when it is among the project's candidates, otherwise the
earliest modified one does.  Requests without a project are all kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import is_personal, measure, ts_lit
from cloudtally.plans.inventory import live_instances

# Request statuses that mean an allocation was awarded.
AWARDED_STATUSES = ["A", "X", "J"]

ALLOCATION_COLUMNS = [
    "id", "project_id", "project_name", "contact_email", "approver_email", "chief_investigator",
    "status", "start_date", "end_date", "modified_time",
    "field_of_research_1", "for_percentage_1", "field_of_research_2", "for_percentage_2",
    "field_of_research_3", "for_percentage_3", "funding_national", "funding_node",
]


def awarded_requests(requests: DataFrame) -> DataFrame:
    """Awarded top-level requests with their chief investigator.

    The chief investigator is the smallest non-NULL investigator email, read
    from the nested list in place, so several investigators never multiply
    rows.  An empty project id becomes NULL.
    """
    top = requests.filter(F.col("parent_request_id").isNull()
                          & F.upper("status").isin(AWARDED_STATUSES))
    return top.select(
        "id",
        F.nullif(F.col("project_id"), F.lit("")).alias("project_id"),
        "project_name", "contact_email", "approver_email",
        F.array_min(F.transform("investigators", lambda i: i["email"])).alias("chief_investigator"),
        "status", "start_date", "end_date", "modified_time",
        "field_of_research_1", "for_percentage_1", "field_of_research_2", "for_percentage_2",
        "field_of_research_3", "for_percentage_3",
        F.col("funding_national_percent").alias("funding_national"),
        "funding_node",
    )


def allocation_pointers(projects: DataFrame) -> DataFrame:
    """The request each non-personal project names in ``extra.allocation_id``.

    The member is read as JSON: a JSON integer, or a string of digits.
    Invalid JSON, a missing or null member, or any other value gives NULL.
    Projects with a NULL name drop out.
    """
    kept = projects.filter(~is_personal(F.col("name"))
                           & F.lower("extra").contains("allocation_id"))
    # Read as the only element of a list and as the only member of an object, as text behind it breaks one of them.
    member_text = F.from_json(F.concat(F.lit('{"x":'), "extra", F.lit("}")), "x STRING", {"allowSingleQuotes": "false"})["x"]

    def member(kind: str):
        found = F.from_json(F.concat(F.lit("["), "extra", F.lit("]")), f"array<struct<allocation_id: {kind}>>",
                            {"allowSingleQuotes": "false"})
        return F.when((F.size(found) == 1) & member_text.isNotNull(), F.get(found, F.lit(0))["allocation_id"])

    as_number, as_text = member("BIGINT"), member("STRING")
    digits = F.when(as_text.rlike("^[0-9]+$"), as_text.try_cast("bigint"))
    return kept.select(F.col("id").alias("project_id"),
                       F.coalesce(as_number, digits).alias("allocation_id"))


def allocation_table(candidates: DataFrame, pointers: DataFrame,
                     since: dt.datetime | None = None) -> DataFrame:
    """One awarded request per project, plus every request without a project.

    ``candidates`` comes from ``awarded_requests``.  With ``since`` only
    requests modified at or after it are candidates (an incremental batch,
    deduplicated within itself).  Per project the winner is the pointed-to
    request, else the earliest ``modified_time`` (NULL first), then the
    smallest id.  A pointer to another project's request never matches,
    since pointers are joined by project.  The choice is a minimum per
    project, combined map-side, so a project with many requests stays cheap.
    """
    if since is not None:
        candidates = candidates.filter(F.col("modified_time") >= ts_lit(since))
    unassigned = candidates.filter(F.col("project_id").isNull())
    assigned = candidates.filter(F.col("project_id").isNotNull())
    marked = assigned.join(pointers, "project_id", "left").withColumn(
        "_unpointed", ~F.coalesce(F.col("allocation_id") == F.col("id"), F.lit(False)))
    rest = [c for c in ALLOCATION_COLUMNS if c not in ("project_id", "modified_time", "id")]
    winner = marked.groupBy("project_id").agg(
        F.min(F.struct("_unpointed", "modified_time", "id", *rest)).alias("_w"))
    chosen = winner.select("project_id", *[F.col(f"_w.{c}").alias(c)
                                           for c in ("modified_time", "id", *rest)])
    return chosen.select(*ALLOCATION_COLUMNS).unionByName(unassigned.select(*ALLOCATION_COLUMNS))


def expired_allocations(allocations: DataFrame, instances: DataFrame, volumes: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Projects whose allocation has ended but that still hold live instances or volumes.

    ``allocations`` has one row per project (``allocation_table``) and ``instances``
    one current row each.  What a project holds is summed before the join, so the
    join sees one row per project on every side.
    """
    ended = allocations.filter(F.col("project_id").isNotNull() & (F.col("end_date") < ts_lit(as_of))).select(
        "project_id", F.col("id").alias("allocation_id"), "end_date", "contact_email", "chief_investigator")
    machines = live_instances(instances).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("instances"), F.sum(measure(F.col("vcpus"))).alias("vcpus"),
        F.sum(measure(F.col("memory_mb"))).alias("memory"))
    disks = volumes.filter((F.col("deleted") == 0) & F.col("deleted_at").isNull()).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("volumes"), F.sum(measure(F.col("size"))).alias("volume_size"))
    held = ended.join(machines, "project_id", "left").join(disks, "project_id", "left")
    return held.filter("instances IS NOT NULL OR volumes IS NOT NULL").select(
        *ended.columns, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                          for c in ("instances", "vcpus", "memory", "volumes", "volume_size")])
