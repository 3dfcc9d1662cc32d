"""Host topology: host groups, zones, memberships and hypervisors.

Everything here reads the landed compute API listings.  Tables that track
presence over successive polls keep retired rows as inactive, never
deleting them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import ts_lit
from cloudtally.operators.keyed import latest_per_key
from cloudtally.operators.presence import advance_presence
from cloudtally.sources.listings import (
    aggregate_entries,
    aggregate_hosts,
    host_zone_map,
    latest_listing,
    usable_polls,
    zoned_hypervisors,
)

MEMBERSHIP_KEY = ["id", "availability_zone", "host"]
HYPERVISOR_KEY = ["id", "availability_zone", "host"]
HYPERVISOR_PAYLOAD = ["hostname", "ip_address", "cpus", "memory", "local_storage"]


def host_zones(listings: DataFrame) -> DataFrame:
    """The canonical zone of every compute host, from the latest listing.

    A host in several zoned aggregates takes the zone of the last one listed.
    Deleted aggregates still count.  Fails if the latest poll failed.
    """
    latest = latest_listing(listings)
    return host_zone_map(aggregate_entries(latest)).select("host", "availability_zone")


def aggregate_table(listings: DataFrame) -> DataFrame:
    """Host groups with zone and active flag, one row per (id, zone) ever listed.

    Values come from each key's latest listing; NULL zones form a key of
    their own.  Failed polls are skipped.
    """
    entries = aggregate_entries(usable_polls(listings)).select(
        "id", "availability_zone", "snapshot_at", "position", "name", "created", "deleted",
        F.coalesce(~F.col("deleted_flag"), F.lit(True)).alias("active"),
    )
    latest = latest_per_key(entries, ["id", "availability_zone"], ["snapshot_at", "position"])
    return latest.select("id", "availability_zone", "name", "created", "deleted", "active")


def _membership_sightings(polls: DataFrame) -> DataFrame:
    return aggregate_hosts(aggregate_entries(polls)).select("snapshot_at", *MEMBERSHIP_KEY)


def aggregate_host_presence(listings: DataFrame) -> DataFrame:
    """Group memberships with presence history over every successful poll."""
    polls = usable_polls(listings)
    return advance_presence(None, _membership_sightings(polls), polls, MEMBERSHIP_KEY) \
        .select(*MEMBERSHIP_KEY, "last_seen", "active")


def _hypervisor_sightings(polls: DataFrame) -> DataFrame:
    return zoned_hypervisors(polls).select(
        "snapshot_at", "position", *HYPERVISOR_KEY, *HYPERVISOR_PAYLOAD)


def hypervisor_presence(listings: DataFrame) -> DataFrame:
    """Hypervisors with capacity, zone and presence history over every successful poll.

    A hypervisor's zone is its host's zone in the aggregate listing of the
    same poll, else the cell of its routed id.  Capacity columns come from
    its latest sighting.
    """
    polls = usable_polls(listings)
    return advance_presence(
        None, _hypervisor_sightings(polls), polls, HYPERVISOR_KEY, HYPERVISOR_PAYLOAD,
        tiebreak=["position"],
    ).select(*HYPERVISOR_KEY, *HYPERVISOR_PAYLOAD, "last_seen", "active")


def membership_log(listings: DataFrame) -> DataFrame:
    """Flat membership history: one row per poll, aggregate position and host."""
    entries = aggregate_entries(usable_polls(listings))
    hosts = aggregate_hosts(entries, zoned_only=False)
    return hosts.select(
        "snapshot_at", "position", "id", "availability_zone",
        F.col("name").alias("aggregate_name"), F.col("deleted_flag").alias("deleted"), "host",
    ).dropDuplicates(["snapshot_at", "position", "host"])


def reload_memberships(listings: DataFrame) -> DataFrame:
    """Memberships of the latest listing alone, for a reload that keeps no history."""
    latest = latest_listing(listings)
    return aggregate_hosts(aggregate_entries(latest)).select(*MEMBERSHIP_KEY).distinct()


def zone_capacity(listings: DataFrame) -> DataFrame:
    """Physical capacity per availability zone in the latest listing."""
    hyps = zoned_hypervisors(latest_listing(listings))
    return hyps.groupBy("availability_zone").agg(
        F.countDistinct("host").alias("hosts"),
        F.sum(F.coalesce(F.col("cpus").cast("bigint"), F.lit(0))).alias("cpus"),
        F.sum(F.coalesce(F.col("memory").cast("bigint"), F.lit(0))).alias("memory_mb"),
        F.sum(F.coalesce(F.col("local_storage").cast("bigint"), F.lit(0))).alias("local_gb"),
    )


def restamp_zones(hypervisors: DataFrame, zones: DataFrame) -> DataFrame:
    """Stored hypervisor rows with their zone rewritten from the current host-to-zone map.

    Hosts missing from the map keep their zone.  Since the zone is part of
    the key, rows that now share a key collapse to the most recently seen
    one, an active row winning a tie.
    """
    lookup = zones.select("host", F.col("availability_zone").alias("_zone"))
    restamped = hypervisors.join(lookup, "host", "left").withColumn(
        "availability_zone", F.coalesce("_zone", "availability_zone")).drop("_zone")
    return latest_per_key(restamped, HYPERVISOR_KEY, ["last_seen", "active"]) \
        .select(*hypervisors.columns)


def hypervisors_from_nodes(nodes: DataFrame, since: dt.datetime | None = None,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Hypervisor rows from compute-node records, all in the constant zone ``nova``.

    ``nodes`` has ``id``, ``hypervisor_hostname``, ``host_ip``, ``vcpus``,
    ``memory_mb``, ``local_gb``, ``updated_at`` and ``deleted_at``.  With
    ``since`` only nodes live at ``as_of`` or changed after ``since`` are read.
    """
    if since is not None:
        since_col = ts_lit(since)
        cond = (F.col("deleted_at") > since_col) | (F.col("updated_at") > since_col)
        if as_of is None or as_of > since:
            cond = F.col("deleted_at").isNull() | cond
        nodes = nodes.filter(cond)
    return nodes.select(
        F.col("id").cast("int").alias("id"),
        F.lit("nova").alias("availability_zone"),
        F.substring_index("hypervisor_hostname", ".", 1).alias("host"),
        F.col("hypervisor_hostname").alias("hostname"),
        F.col("host_ip").alias("ip_address"),
        F.col("vcpus").alias("cpus"),
        F.col("memory_mb").alias("memory"),
        F.col("local_gb").alias("local_storage"),
    )


def memberships_from_tables(aggregate_hosts_table: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Current memberships from stored aggregate and aggregate-host records.

    Only active (undeleted) memberships count, deleted groups included; the
    group name comes from the stored aggregate row with the same id and zone.
    """
    groups = aggregates.select(
        "id", "availability_zone", F.col("name").alias("aggregate_name"))
    live = aggregate_hosts_table.filter(F.col("active")).select(*MEMBERSHIP_KEY)
    return live.join(groups, ["id", "availability_zone"], "inner") \
        .select("id", "availability_zone", "aggregate_name", "host")
