"""Readers for landed compute API listings.

Each listing record is one poll: ``snapshot_at`` plus the aggregate (host
group) list and the hypervisor list, both in API order.  A record whose
aggregate list is NULL is a failed poll.  A record may be landed twice;
copies are identical, so every consumer either dedupes on its key or
aggregates with an idempotent function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import ROUTED_ID

# Listing expressions are SQL text, so each step is one driver call.
_ROUTED = f"coalesce({{c}} RLIKE '{ROUTED_ID}', false)"


def _routed(col: str) -> str:
    return _ROUTED.format(c=col)


def listing_number_sql(col: str) -> str:
    """The integer id: the number of a routed id, else the id itself."""
    return (f"CASE WHEN {_routed(col)} THEN try_cast(regexp_extract({col}, '{ROUTED_ID}', 2) AS INT) "
            f"ELSE try_cast({col} AS INT) END")


def routed_cell_sql(col: str) -> str:
    """The cell of a routed id, NULL for a plain id."""
    return f"CASE WHEN {_routed(col)} THEN regexp_extract({col}, '{ROUTED_ID}', 1) END"


def listing_zone_sql(col: str, zone: str) -> str:
    """A routed aggregate lives in its cell; a plain one keeps its own zone field."""
    return f"CASE WHEN {_routed(col)} THEN regexp_extract({col}, '{ROUTED_ID}', 1) ELSE {zone} END"


def usable_polls(listings: DataFrame) -> DataFrame:
    """Records of successful polls (aggregate list present)."""
    return listings.filter("aggregates IS NOT NULL")


def latest_listing(listings: DataFrame, require_aggregates: bool = True) -> DataFrame:
    """The record with the greatest ``snapshot_at``, copies collapsed.

    The newest time is a scalar subquery, which the scan uses to skip every
    other record.  With ``require_aggregates`` the job fails when that
    record's aggregate list is NULL, rather than silently treating every
    host as unzoned.
    """
    newest = listings.selectExpr("max(snapshot_at)").scalar()
    latest = listings.filter(F.col("snapshot_at") == newest).dropDuplicates(["snapshot_at"])
    if require_aggregates:
        latest = latest.selectExpr(
            "snapshot_at",
            "CASE WHEN aggregates IS NULL THEN "
            "raise_error('the latest aggregate listing failed (aggregates is NULL)') "
            "ELSE aggregates END AS aggregates",
            "hypervisors",
        )
    return latest


def aggregate_entries(listings: DataFrame) -> DataFrame:
    """One row per record and listed aggregate, with its list position."""
    exploded = listings.selectExpr("snapshot_at", "posexplode(aggregates) AS (position, a)")
    return exploded.selectExpr(
        "snapshot_at",
        "CAST(position AS INT) AS position",
        f"{listing_number_sql('a.id')} AS id",
        f"{listing_zone_sql('a.id', 'a.availability_zone')} AS availability_zone",
        "a.name AS name",
        "a.created_at AS created",
        "a.deleted_at AS deleted",
        "a.deleted AS deleted_flag",
        "a.hosts AS hosts",
    )


def aggregate_hosts(entries: DataFrame, zoned_only: bool = True) -> DataFrame:
    """One row per record, aggregate and listed host (cut at the first dot).

    With ``zoned_only`` aggregates with a NULL or empty zone give no rows.
    Repeats of a host within one aggregate are not removed here.
    """
    if zoned_only:
        entries = entries.filter("availability_zone != ''")
    return entries.selectExpr(
        "snapshot_at", "position", "id", "availability_zone", "name", "deleted_flag",
        "explode(transform(hosts, h -> substring_index(h, '.', 1))) AS host",
    )


def host_zone_map(entries: DataFrame) -> DataFrame:
    """Per record, each host's zone: that of the last zoned aggregate listing it."""
    return aggregate_hosts(entries).groupBy("snapshot_at", "host").agg(
        F.expr("max_by(availability_zone, position) AS availability_zone"))


def hypervisor_entries(listings: DataFrame) -> DataFrame:
    """One row per record and listed hypervisor, with its list position and cell."""
    exploded = listings.selectExpr("snapshot_at", "posexplode(hypervisors) AS (position, h)")
    return exploded.selectExpr(
        "snapshot_at",
        "CAST(position AS INT) AS position",
        f"{listing_number_sql('h.id')} AS id",
        f"{routed_cell_sql('h.id')} AS cell",
        "substring_index(h.hypervisor_hostname, '.', 1) AS host",
        "h.hypervisor_hostname AS hostname",
        "h.host_ip AS ip_address",
        "h.vcpus AS cpus",
        "h.memory_mb AS memory",
        "h.local_gb AS local_storage",
    )


def zoned_hypervisors(listings: DataFrame) -> DataFrame:
    """Hypervisor entries with their zone: the host's zone in the same record, else the cell."""
    hyps = hypervisor_entries(listings)
    zones = host_zone_map(aggregate_entries(listings)).withColumnRenamed("availability_zone", "_zone")
    joined = hyps.join(zones, ["snapshot_at", "host"], "left")
    return joined.selectExpr("*", "coalesce(_zone, cell) AS availability_zone").drop("_zone")
