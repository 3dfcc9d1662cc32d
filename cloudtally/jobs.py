"""Ready-to-run reports over a folder of landed source tables.

Each job takes ``(spark, source_dir)`` plus optional run parameters and
returns a lazy DataFrame; nothing runs until the caller writes or collects
it.  The run parameters default to the packaged reporting period below;
pass ``as_of`` and ``since`` to report another one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cloudtally.plans import (activity, allocations, audit, identity, inventory, peaks, projects, refresh, revisions,
                              topology, usage, utilisation)
from cloudtally.session import new_run_dir
from cloudtally.sources.identities import decode_identities as decode_identity_rows
from cloudtally.sources.listings import hypervisor_entries, latest_listing
from cloudtally.sources.tables import Sources
from cloudtally.streaming import instances as instance_stream
from cloudtally.streaming import presence as presence_stream
from cloudtally.streaming import usage as usage_stream

# Default reporting period of the packaged jobs: the run clock, the
# incremental watermark, the overlap re-read on every incremental run, and
# the month of the monthly usage report.
RUN_CLOCK = dt.datetime(2026, 7, 1)
WATERMARK = dt.datetime(2026, 6, 1, 12)
OVERLAP = dt.timedelta(seconds=86400)
USAGE_MONTH = (dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _current(src: Sources, *columns: str) -> DataFrame:
    """Current instance rows, reading only ``columns`` (all columns when none are named)."""
    return usage.current_instances(src.vm_instances, list(columns) if columns else None)


_LIFETIME = usage.LIFETIME_COLUMNS
_LIVE = ["deleted", "deleted_at", "vcpus", "memory_mb"]


# Usage -------------------------------------------------------------------

def current_instances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every instance from the landed extracts."""
    return _current(_src(spark, source_dir))


def daily_usage(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Cloud-wide allocated capacity per day up to the day before ``as_of``."""
    return usage.daily_usage(_current(_src(spark, source_dir), *_LIFETIME), as_of)


def restate_usage(spark: SparkSession, source_dir: str, since: dt.datetime = WATERMARK,
                  as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Daily usage restated from the watermark's date on, from an incremental extract."""
    batch = usage.instance_batch(_current(_src(spark, source_dir), *_LIFETIME, "updated_at"),
                                 since, as_of)
    return usage.restate_usage(batch, since, as_of)


def zone_daily_usage(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Daily allocated capacity per availability zone of the host topology."""
    src = _src(spark, source_dir)
    return usage.zone_daily_usage(_current(src, *_LIFETIME, "host"),
                                  topology.host_zones(src.compute_listings), as_of)


def flavour_daily_usage(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Daily live instances and allocated capacity per flavour."""
    return usage.flavour_daily_usage(_current(_src(spark, source_dir), *_LIFETIME, "instance_type_id"),
                                     as_of)


def project_usage_month(spark: SparkSession, source_dir: str,
                        month: tuple[dt.date, dt.date] = USAGE_MONTH,
                        as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Instance-days of capacity per project over one month."""
    src = _src(spark, source_dir)
    return usage.project_usage_period(_current(src, *_LIFETIME, "project_id"), src.projects,
                                      month[0], month[1], as_of)


def zone_usage_month(spark: SparkSession, source_dir: str,
                     month: tuple[dt.date, dt.date] = USAGE_MONTH,
                     as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Instance-days of capacity per availability zone over one month."""
    src = _src(spark, source_dir)
    return usage.zone_usage_period(_current(src, *_LIFETIME, "host"),
                                   topology.host_zones(src.compute_listings), month[0], month[1], as_of)


def peak_allocation(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """The most instances, vCPUs and memory held at any one moment of each day."""
    return peaks.peak_allocation(_current(_src(spark, source_dir), "created_at", "deleted_at", "vcpus", "memory_mb"), as_of)


def research_field_usage(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Monthly instance-days of capacity per organisation and field of research."""
    src = _src(spark, source_dir)
    return usage.research_field_usage(_current(src, *_LIFETIME, "project_id"), project_organisation(spark, source_dir),
                                      allocation_table(spark, source_dir), as_of)


def usage_revisions(spark: SparkSession, source_dir: str,
                    runs: tuple[dt.date, dt.date] = (dt.date(2026, 4, 1), RUN_CLOCK.date())) -> DataFrame:
    """Every value under which a day's usage was published by a run at each midnight of a period."""
    return revisions.usage_revisions(_src(spark, source_dir).vm_instances, *runs)


def active_users(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Users and projects with running instances in each month, per organisation and for the whole cloud."""
    instances = _current(_src(spark, source_dir), "created_at", "deleted_at", "user_id", "project_id")
    return activity.active_users(instances, project_organisation(spark, source_dir), as_of)


def ghost_instances(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Instances still recorded as live on retired hosts."""
    src = _src(spark, source_dir)
    return activity.ghost_instances(_current(src, *_LIVE, "created_at", "host", "project_id"), src.compute_nodes, as_of)


def instance_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects owning instances in the full extract, with their instance counts."""
    return usage.instance_owners(_current(_src(spark, source_dir), "project_id"))


# Topology ----------------------------------------------------------------

def host_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host-to-zone map of the latest aggregate listing."""
    return topology.host_zones(_src(spark, source_dir).compute_listings)


def aggregate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host groups over every successful listing."""
    return topology.aggregate_table(_src(spark, source_dir).compute_listings)


def aggregate_host_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group memberships with presence history."""
    return topology.aggregate_host_presence(_src(spark, source_dir).compute_listings)


def hypervisor_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hypervisors with capacity, zone and presence history."""
    return topology.hypervisor_presence(_src(spark, source_dir).compute_listings)


def membership_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat history of memberships per poll."""
    return topology.membership_log(_src(spark, source_dir).compute_listings)


def reload_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Memberships of the latest listing, for a reload without history."""
    return topology.reload_memberships(_src(spark, source_dir).compute_listings)


def zone_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical capacity per zone in the latest listing."""
    return topology.zone_capacity(_src(spark, source_dir).compute_listings)


def zone_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocated against physical capacity of each zone at every poll."""
    src = _src(spark, source_dir)
    return utilisation.zone_utilisation(_current(src, "created_at", "deleted_at", "vcpus", "memory_mb", "host"),
                                        src.compute_listings)


def hypervisors_from_nodes(spark: SparkSession, source_dir: str, since: dt.datetime | None = WATERMARK,
                           as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Hypervisors from the compute nodes' own records, in service at ``as_of`` or changed after ``since``."""
    return topology.hypervisors_from_nodes(_src(spark, source_dir).compute_nodes, since, as_of)


def restamp_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hypervisor table with zones rewritten from the current host-to-zone map."""
    listings = _src(spark, source_dir).compute_listings
    return topology.restamp_zones(topology.hypervisor_presence(listings), topology.host_zones(listings))


def memberships_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current memberships read from the stored aggregate and aggregate-host tables."""
    listings = _src(spark, source_dir).compute_listings
    return topology.memberships_from_tables(
        topology.aggregate_host_presence(listings), topology.aggregate_table(listings))


# Inventory ---------------------------------------------------------------

def flavour_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.flavour_table(_src(spark, source_dir).flavours)


def flavour_table_incremental(spark: SparkSession, source_dir: str, since: dt.datetime = WATERMARK,
                              as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    return inventory.flavour_table(_src(spark, source_dir).flavours, since, as_of)


def volume_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.volume_table(_src(spark, source_dir).volumes)


def volume_table_incremental(spark: SparkSession, source_dir: str, since: dt.datetime = WATERMARK,
                             as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    return inventory.volume_table(_src(spark, source_dir).volumes, since, as_of)


def image_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.image_table(_src(spark, source_dir).images)


def image_table_incremental(spark: SparkSession, source_dir: str, since: dt.datetime = WATERMARK,
                            as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    return inventory.image_table(_src(spark, source_dir).images, since, as_of)


def instance_table(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return inventory.instance_table(_current(src), topology.host_zones(src.compute_listings))


def instance_table_incremental(spark: SparkSession, source_dir: str, since: dt.datetime = WATERMARK,
                               as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    src = _src(spark, source_dir)
    return inventory.instance_table(_current(src), topology.host_zones(src.compute_listings),
                                    since, as_of)


def image_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live images and their bytes per project."""
    src = _src(spark, source_dir)
    return inventory.image_storage(src.images, src.projects)


def flavour_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return inventory.flavour_popularity(_current(src, *_LIVE, "instance_type_id"), src.flavours)


def host_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    latest = latest_listing(src.compute_listings, require_aggregates=False)
    return inventory.host_allocation(_current(src, *_LIVE, "host"), hypervisor_entries(latest))


# Identity and projects ---------------------------------------------------

def decode_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_identity_rows(_src(spark, source_dir).identities)


def user_table(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return identity.user_table(src.accounts, src.identities)


def role_table(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return identity.role_table(src.grants, src.role_names, src.accounts, src.projects)


def project_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return identity.project_contacts(src.grants, src.role_names, src.identities)


def _organisations(src: Sources) -> DataFrame:
    contacts = identity.project_contacts(src.grants, src.role_names, src.identities)
    return identity.project_organisation(contacts, src.identities)


def project_organisation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    ids = src.projects.select("id")
    orgs = _organisations(src)
    return orgs.join(ids, orgs["project_id"] == ids["id"], "left_semi")


def project_quotas(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return projects.project_quotas(src.projects, projects.quota_limits_by_project(src.quota_limits))


def project_table(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return projects.project_table(
        src.projects,
        projects.quota_limits_by_project(src.quota_limits),
        _organisations(src),
        usage.instance_owners(_current(src, "project_id")),
    )


def quota_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return projects.quota_usage(_current(src, *_LIVE, "project_id"),
                                projects.quota_limits_by_project(src.quota_limits),
                                src.projects)


def storage_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return projects.storage_usage(src.volumes, projects.quota_limits_by_project(src.quota_limits),
                                  src.projects)


# Allocations -------------------------------------------------------------

def awarded_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocations.awarded_requests(_src(spark, source_dir).allocation_requests)


def allocation_pointers(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocations.allocation_pointers(_src(spark, source_dir).projects)


def allocation_table(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return allocations.allocation_table(
        allocations.awarded_requests(src.allocation_requests),
        allocations.allocation_pointers(src.projects))


def allocation_table_incremental(spark: SparkSession, source_dir: str,
                                 since: dt.datetime = WATERMARK) -> DataFrame:
    src = _src(spark, source_dir)
    return allocations.allocation_table(
        allocations.awarded_requests(src.allocation_requests),
        allocations.allocation_pointers(src.projects), since)


def expired_allocations(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Projects that still hold instances or volumes after their allocation has ended."""
    src = _src(spark, source_dir)
    return allocations.expired_allocations(allocation_table(spark, source_dir), _current(src, *_LIVE, "project_id"),
                                           src.volumes, as_of)


def allocation_usage(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """What each awarded allocation used over its term against its project's quota."""
    return utilisation.allocation_usage(
        allocation_table(spark, source_dir), _current(_src(spark, source_dir), *_LIFETIME, "project_id"),
        project_quotas(spark, source_dir), as_of)


# Audits ------------------------------------------------------------------

def reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values in the reporting tables that name a missing project, user, flavour or instance."""
    src = _src(spark, source_dir)
    links = _current(src, "project_id", "user_id", "instance_type_id").selectExpr(
        "uuid AS id", "project_id", "user_id AS created_by", "instance_type_id AS flavour")  # of the instance table
    return audit.reference_audit({
        "instance": links, "project": src.projects,
        **{name: build(spark, source_dir) for name, build in (
            ("role", role_table), ("user", user_table), ("flavour", flavour_table), ("volume", volume_table),
            ("image", image_table), ("allocation", allocation_table))}})


def reporting_catalogue(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                        as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Type, completeness and distinct values of every column of the tables stored in ``state_dir``.

    Without ``state_dir`` a full run at ``as_of`` stores them first.
    """
    if state_dir is None:
        state_dir = new_run_dir(spark, "catalogue")
        full_refresh(spark, source_dir, state_dir, as_of)
    return audit.column_profile({name: spark.read.parquet(f"{state_dir}/{name}") for name in refresh.REPORTING_TABLES})


# Refresh ---------------------------------------------------------------------

def refresh_metadata(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Bookkeeping written by a full run: per reporting table, the run clock and its row count."""
    return full_refresh(spark, source_dir, as_of=as_of)


def resolve_watermarks(spark: SparkSession, source_dir: str, as_of: dt.datetime = RUN_CLOCK,
                       options: refresh.RefreshOptions = refresh.RefreshOptions(),
                       state_dir: str | None = None) -> DataFrame:
    """Lower bounds of the next incremental read, from the bookkeeping stored in ``state_dir``.

    Without ``state_dir`` a full run at ``as_of`` writes the bookkeeping first.
    """
    if state_dir is None:
        metadata = full_refresh(spark, source_dir, as_of=as_of)
    else:
        metadata = spark.read.schema(refresh.METADATA_SCHEMA).parquet(f"{state_dir}/metadata")
    return refresh.resolve_watermarks(metadata, refresh.INCREMENTAL_TABLES, as_of, options)


def full_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Rebuild every reporting table into ``out_dir`` (a new folder under the shared folder
    when not given) and return the written refresh bookkeeping."""
    out_dir = out_dir or new_run_dir(spark, "full_refresh")
    return refresh.full_refresh(spark, _src(spark, source_dir), out_dir, as_of)


def incremental_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                        out_dir: str | None = None, as_of: dt.datetime = RUN_CLOCK,
                        options: refresh.RefreshOptions = refresh.RefreshOptions()) -> DataFrame:
    """One poll cycle from the stored state in ``state_dir`` into ``out_dir``.

    Without ``state_dir`` the cycle starts from a full run one overlap
    before ``as_of``, written to a new folder under the shared folder.
    Returns the upserted refresh bookkeeping.
    """
    src = _src(spark, source_dir)
    if state_dir is None:
        state_dir = new_run_dir(spark, "refresh")
        refresh.full_refresh(spark, src, state_dir, as_of - options.overlap)
    out_dir = out_dir or new_run_dir(spark, "refresh")
    return refresh.incremental_refresh(spark, src, state_dir, out_dir, as_of, options)


# Streaming -------------------------------------------------------------------

def stream_instance_upsert(spark: SparkSession, source_dir: str,
                           run_dir: str | None = None) -> DataFrame:
    """Consume the landed instance extracts as a stream into a keyed instance table.

    The table and the stream checkpoint live under ``run_dir`` (a new folder
    under the shared folder when not given); rerunning with the same folder
    resumes from the checkpoint.  Returns the table after the stream stops.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_instance_upsert")
    extracts = instance_stream.source_stream(spark, source_dir, "vm_instances")
    query = instance_stream.start_instance_upsert(extracts, f"{run_dir}/table", f"{run_dir}/checkpoint")
    query.awaitTermination()
    return instance_stream.read_instance_table(spark, f"{run_dir}/table")


def compact_instance_table(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                           upto: dt.datetime = WATERMARK) -> DataFrame:
    """Take the instance extracts up to a date into a base snapshot and keep later ones in its change log.

    Returns the table that base and log give together, after checking it against
    the full log.  The folder and restarts are as in ``stream_instance_upsert``.
    """
    run_dir = run_dir or new_run_dir(spark, "compact_instance_table")
    table = f"{run_dir}/table"
    later = f"coalesce(extracted_at >= TIMESTAMP_NTZ'{upto}', false)"
    for part, rows in (("history", f"NOT {later}"), ("later", later)):
        extracts = instance_stream.source_stream(spark, source_dir, "vm_instances").filter(rows)
        instance_stream.start_instance_upsert(extracts, table, f"{run_dir}/checkpoint-{part}").awaitTermination()
        if part == "history":
            instance_stream.compact_instance_table(spark, table)
    instance_stream.check_compaction(spark, table)
    return instance_stream.read_instance_table(spark, table)


def stream_presence(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consume listing records as a stream into the topology tables; returns the hypervisor table."""
    run_dir = run_dir or new_run_dir(spark, "stream_presence")
    listings = instance_stream.source_stream(spark, source_dir, "compute_listings")
    query = presence_stream.start_presence(listings, f"{run_dir}/state", f"{run_dir}/checkpoint")
    query.awaitTermination()
    return presence_stream.read_presence(spark, f"{run_dir}/state", "hypervisor")


def stream_usage(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                 as_of: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Consume instance extracts as a stream into daily usage, read out at ``as_of``."""
    run_dir = run_dir or new_run_dir(spark, "stream_usage")
    extracts = instance_stream.source_stream(spark, source_dir, "vm_instances")
    query = usage_stream.start_usage(extracts, f"{run_dir}/usage", f"{run_dir}/checkpoint", as_of)
    query.awaitTermination()
    return usage_stream.read_usage(spark, f"{run_dir}/usage")
