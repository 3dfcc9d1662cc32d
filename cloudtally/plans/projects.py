"""The project dimension: quotas, organisation, flags and quota usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import is_personal, measure, non_negative_or_zero, nonzero
from cloudtally.plans.inventory import live_instances

QUOTA_COLUMNS = [
    "quota_instances", "quota_vcpus", "quota_memory",
    "quota_volume_total", "quota_snapshot", "quota_volume_count",
]


def quota_limits_by_project(quota_limits: DataFrame) -> DataFrame:
    """Six quota limits per project that has any live quota row, in one pass.

    Compute limits are the greatest ``hard_limit`` of the matching resource
    (negative, meaning unlimited, kept).  Storage limits sum every resource
    starting with the prefix (per-type quotas add in), negative or NULL
    limits counting 0.  A limit with no matching row is NULL.  One
    aggregation computes all six, combined map-side before the shuffle.
    """
    live = quota_limits.filter(F.col("deleted") == 0)
    resource = F.lower("resource")
    compute = F.col("service") == "compute"
    storage = F.col("service") == "storage"

    def compute_max(name: str):
        return F.max(F.when(compute & (resource == name), F.col("hard_limit")))

    def storage_sum(prefix: str):
        return F.sum(F.when(storage & resource.startswith(prefix),
                            non_negative_or_zero(F.col("hard_limit"))))

    return live.groupBy("project_id").agg(
        compute_max("instances").alias("quota_instances"),
        compute_max("cores").alias("quota_vcpus"),
        compute_max("ram").alias("quota_memory"),
        storage_sum("gigabytes").alias("quota_volume_total"),
        storage_sum("snapshots").alias("quota_snapshot"),
        storage_sum("volumes").alias("quota_volume_count"),
    )


def project_quotas(projects: DataFrame, quotas: DataFrame) -> DataFrame:
    """Every project with its six quota limits (NULL where none is set)."""
    ids = projects.select(F.col("id").alias("project_id"))
    return ids.join(quotas, "project_id", "left").select("project_id", *QUOTA_COLUMNS)


def project_table(projects: DataFrame, quotas: DataFrame, organisations: DataFrame,
                  owners: DataFrame) -> DataFrame:
    """The reporting project dimension.

    ``quotas`` comes from ``quota_limits_by_project``, ``organisations``
    from ``project_organisation`` and ``owners`` lists the project ids that
    own instances in the same extract (``instance_owners``).  A project is
    personal when its name starts with 'pt-' in any case.
    """
    flagged = owners.select("project_id").distinct().withColumn("has_instances", F.lit(True))
    base = projects.select(
        "id",
        F.col("name").alias("display_name"),
        "description",
        nonzero(F.col("enabled")).alias("enabled"),
        is_personal(F.col("name")).alias("personal"),
    )
    q = quotas.withColumnRenamed("project_id", "id")
    o = organisations.withColumnRenamed("project_id", "id")
    f = flagged.withColumnRenamed("project_id", "id")
    joined = base.join(o, "id", "left").join(f, "id", "left").join(q, "id", "left")
    return joined.select(
        "id", "display_name", "organisation", "description", "enabled", "personal",
        F.coalesce("has_instances", F.lit(False)).alias("has_instances"),
        *QUOTA_COLUMNS,
    )


def quota_usage(instances: DataFrame, quotas: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project, live compute usage against compute quotas and an over-quota flag.

    A negative limit means unlimited and never counts as exceeded.
    """
    used = live_instances(instances).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("used_instances"),
        F.sum(measure(F.col("vcpus"))).alias("used_vcpus"),
        F.sum(measure(F.col("memory_mb"))).alias("used_memory"),
    )
    ids = projects.select(F.col("id").alias("project_id"))
    limits = quotas.select("project_id", "quota_instances", "quota_vcpus", "quota_memory")
    zero = F.lit(0).cast("bigint")
    joined = ids.join(used, "project_id", "left").join(limits, "project_id", "left").select(
        "project_id",
        F.coalesce("used_instances", zero).alias("used_instances"),
        F.coalesce("used_vcpus", zero).alias("used_vcpus"),
        F.coalesce("used_memory", zero).alias("used_memory"),
        "quota_instances", "quota_vcpus", "quota_memory",
    )

    def exceeded(used_col: str, limit_col: str):
        return F.coalesce((F.col(limit_col) >= 0) & (F.col(used_col) > F.col(limit_col)), F.lit(False))

    over = (exceeded("used_instances", "quota_instances")
            | exceeded("used_vcpus", "quota_vcpus")
            | exceeded("used_memory", "quota_memory"))
    return joined.withColumn("over_quota", over)


def storage_usage(volumes: DataFrame, quotas: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project, live volumes and their size beside the volume and gigabyte quotas."""
    live = volumes.filter((F.col("deleted") == 0) & F.col("deleted_at").isNull())
    used = live.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("volumes"),
        F.sum(measure(F.col("size"))).alias("volume_size"),
    )
    ids = projects.select(F.col("id").alias("project_id"))
    limits = quotas.select("project_id", "quota_volume_total", "quota_volume_count")
    zero = F.lit(0).cast("bigint")
    return ids.join(used, "project_id", "left").join(limits, "project_id", "left").select(
        "project_id",
        F.coalesce("volumes", zero).alias("volumes"),
        F.coalesce("volume_size", zero).alias("volume_size"),
        "quota_volume_total", "quota_volume_count",
    )
