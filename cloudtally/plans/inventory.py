"""Inventory tables: flavours, instances, volumes and images, plus live-capacity reports.

Full builders take the whole source; incremental ones take only rows still
live at the run or changed since the watermark, and the caller upserts the
batch by key into the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import changed_since, measure, nonzero, short_host, soft_delete_active


def _changed(df: DataFrame, since: dt.datetime | None, as_of: dt.datetime | None) -> DataFrame:
    if since is None:
        return df
    if as_of is None:
        raise ValueError("an incremental read needs the run clock as_of")
    return df.filter(changed_since(F.col("deleted_at"), F.col("updated_at"), since, as_of))


def flavour_table(flavours: DataFrame, since: dt.datetime | None = None,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """The machine size catalogue with public and active flags (``flavorid`` is not unique)."""
    return _changed(flavours, since, as_of).select(
        "id",
        F.col("flavorid").alias("uuid"),
        "name", "vcpus",
        F.col("memory_mb").alias("memory"),
        F.col("root_gb").alias("root"),
        F.col("ephemeral_gb").alias("ephemeral"),
        nonzero(F.col("is_public")).alias("public"),
        soft_delete_active(F.col("deleted")).alias("active"),
    )


def volume_table(volumes: DataFrame, since: dt.datetime | None = None,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Volumes with their current attachment, attached flag and active flag.

    The attachment is the greatest instance uuid among undeleted attachments,
    read from the nested list in place, so no join or de-duplication is
    needed; a volume without one keeps a NULL.  ``attached`` reflects the
    volume's own status only.
    """
    live_attachments = F.filter("attachments", lambda a: a["deleted"] == 0)
    return _changed(volumes, since, as_of).select(
        "id", "project_id", "display_name", "size",
        F.col("created_at").alias("created"),
        F.col("deleted_at").alias("deleted"),
        F.coalesce(F.lower("attach_status") == "attached", F.lit(False)).alias("attached"),
        F.array_max(F.transform(live_attachments, lambda a: a["instance_uuid"])).alias("instance_uuid"),
        "availability_zone",
        soft_delete_active(F.col("deleted")).alias("active"),
    )


def image_table(images: DataFrame, since: dt.datetime | None = None,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Images with the owner as project, and public and active flags."""
    return _changed(images, since, as_of).select(
        "id",
        F.col("owner").alias("project_id"),
        "name", "size", "status",
        nonzero(F.col("is_public")).alias("public"),
        F.col("created_at").alias("created"),
        F.col("deleted_at").alias("deleted"),
        soft_delete_active(F.col("deleted")).alias("active"),
    )


def instance_table(instances: DataFrame, host_zones: DataFrame, since: dt.datetime | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Instances with reporting names, an active flag and the zone of their host.

    ``instances`` holds one current row per instance.  The source zone is
    discarded: the zone comes from the host topology by exact match of the
    unshortened host; no match gives NULL.  The host map has one row per
    physical host, so adaptive execution broadcasts it when it is small.
    """
    batch = _changed(instances, since, as_of)
    zones = host_zones.select(F.col("host").alias("hypervisor"), "availability_zone")
    shaped = batch.select(
        "project_id",
        F.col("uuid").alias("id"),
        F.col("display_name").alias("name"),
        "vcpus",
        F.col("memory_mb").alias("memory"),
        F.col("root_gb").alias("root"),
        F.col("ephemeral_gb").alias("ephemeral"),
        F.col("instance_type_id").alias("flavour"),
        F.col("user_id").alias("created_by"),
        F.col("created_at").alias("created"),
        F.col("deleted_at").alias("deleted"),
        soft_delete_active(F.col("deleted")).alias("active"),
        F.col("host").alias("hypervisor"),
        "cell_name",
    )
    return shaped.join(zones, "hypervisor", "left").select(
        "project_id", "id", "name", "vcpus", "memory", "root", "ephemeral", "flavour",
        "created_by", "created", "deleted", "active", "hypervisor", "availability_zone",
        "cell_name",
    )


def live_instances(instances: DataFrame) -> DataFrame:
    """Current instances that are neither flagged nor stamped deleted."""
    return instances.filter((F.col("deleted") == 0) & F.col("deleted_at").isNull())


def flavour_popularity(instances: DataFrame, flavours: DataFrame) -> DataFrame:
    """Live instance count and allocated capacity per flavour (NULL flavour is one group)."""
    per_flavour = live_instances(instances).groupBy(
        F.col("instance_type_id").alias("flavour_id")
    ).agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum(measure(F.col("vcpus"))).alias("vcpus"),
        F.sum(measure(F.col("memory_mb"))).alias("memory"),
    )
    names = flavours.select(F.col("id").alias("flavour_id"), "name")
    return per_flavour.join(names, "flavour_id", "left") \
        .select("flavour_id", "name", "instances", "vcpus", "memory")


def host_allocation(instances: DataFrame, latest_hypervisors: DataFrame) -> DataFrame:
    """Allocation ratio per listed compute host: live vCPUs and memory against capacity.

    ``latest_hypervisors`` holds the hypervisor entries of the latest listing.
    Instances are summed per host before the join, so the join sees one row
    per host on each side.
    """
    hosts = latest_hypervisors.groupBy("host").agg(
        F.max("cpus").alias("cpus"), F.max("memory").alias("memory_mb"))
    used = live_instances(instances).groupBy(short_host(F.col("host")).alias("host")).agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum(measure(F.col("vcpus"))).alias("vcpus"),
        F.sum(measure(F.col("memory_mb"))).alias("memory"),
    )
    zero = F.lit(0).cast("bigint")
    joined = hosts.join(used, "host", "left").select(
        "host", "cpus", "memory_mb",
        F.coalesce("instances", zero).alias("instances"),
        F.coalesce("vcpus", zero).alias("vcpus"),
        F.coalesce("memory", zero).alias("memory"),
    )
    return joined.select(
        "*",
        F.when(F.col("cpus") != 0, F.col("vcpus") / F.col("cpus")).alias("cpu_ratio"),
        F.when(F.col("memory_mb") != 0, F.col("memory") / F.col("memory_mb")).alias("memory_ratio"),
    )


def image_storage(images: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project, its live images and their total size in bytes.

    Live images have ``deleted = 0`` and no deletion time; a NULL size (an
    image still queued) adds nothing.  Every project appears, with zeros
    when it owns no live image.
    """
    live = images.filter((F.col("deleted") == 0) & F.col("deleted_at").isNull())
    owned = live.groupBy(F.col("owner").alias("project_id")).agg(
        F.count(F.lit(1)).alias("images"),
        F.sum(F.coalesce(F.col("size"), F.lit(0).cast("bigint"))).alias("image_bytes"),
    )
    zero = F.lit(0).cast("bigint")
    ids = projects.select(F.col("id").alias("project_id"))
    return ids.join(owned, "project_id", "left").select(
        "project_id",
        F.coalesce("images", zero).alias("images"),
        F.coalesce("image_bytes", zero).alias("image_bytes"),
    )
