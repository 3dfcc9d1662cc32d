"""Full and incremental refresh of the reporting tables, with refresh bookkeeping.

The stored tables are plain Parquet folders.  A refresh never rewrites the
folder it reads: it reads the current state from ``state_dir`` and writes
the next state of every table to ``out_dir``, which must not exist yet and
which the caller then treats as current.  This keeps each run restartable: a failed run leaves the
previous state untouched, and rerunning it into a fresh folder is safe.

``metadata`` records, per table, the run clock of the last load and the
table's row count after it.  The next incremental run reads each source
from that clock minus an overlap, so late-landing rows are re-read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloudtally.functions.columns import ts_lit
from cloudtally.operators.keyed import merge_by_key, merge_newest, upsert
from cloudtally.plans import allocations, identity, inventory, projects, topology, usage
from cloudtally.plans.schemas import conform
from cloudtally.sources.tables import Sources

# Reporting tables in load order, with their keys.  Topology comes first
# (instances need host zones), instances before projects (projects flag
# instance owners of the same extract).
TABLE_KEYS: dict[str, list[str]] = {
    "aggregate": ["id", "availability_zone"],
    "aggregate_host": ["id", "availability_zone", "host"],
    "hypervisor": ["id", "availability_zone", "host"],
    "instance": ["id"],
    "historical_usage": ["day"],
    "project": ["id"],
    "user": ["id"],
    "role": ["role", "user", "project"],
    "flavour": ["id"],
    "volume": ["id"],
    "image": ["id"],
    "allocation": ["id"],
}
REPORTING_TABLES = list(TABLE_KEYS)

# Source rows kept beside the reporting tables: the newest extract of every instance.
CURRENT_INSTANCES = "current_instances"
# Of these, the ones that a poll cycle has read anew.
NEW_EXTRACTS = "new_extracts"

# Tables read incrementally from a watermark; usage follows the instance watermark.
INCREMENTAL_TABLES = ["flavour", "instance", "volume", "image", "allocation"]

METADATA_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass(frozen=True)
class RefreshOptions:
    """How the next incremental read picks its lower bound.

    Precedence: ``force`` (read everything), ``last_month`` (30 days),
    ``last_week`` (7 days), ``last_day`` (1 day), ``since_date``
    (``YYYYMMDD``), else the stored last update minus ``overlap``.
    """

    force: bool = False
    last_month: bool = False
    last_week: bool = False
    last_day: bool = False
    since_date: str | None = None
    overlap: dt.timedelta = dt.timedelta(seconds=86400)

    def override(self, as_of: dt.datetime) -> tuple[bool, dt.datetime | None]:
        """(True, bound) when an option fixes the bound for every table, else (False, None)."""
        if self.force:
            return True, None
        for flag, days in ((self.last_month, 30), (self.last_week, 7), (self.last_day, 1)):
            if flag:
                return True, as_of - dt.timedelta(days=days)
        if self.since_date:
            return True, dt.datetime.strptime(self.since_date, "%Y%m%d")
        return False, None


def resolve_watermarks(metadata: DataFrame, tables: list[str], as_of: dt.datetime,
                       options: RefreshOptions = RefreshOptions()) -> DataFrame:
    """Per table, the lower bound of the next incremental read (NULL: read everything).

    Only a stored last update gets the overlap subtracted; a table with no
    stored row is read whole.
    """
    spark = metadata.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    stored = metadata.select("table_name", "last_update")
    fixed, bound = options.override(as_of)
    if fixed:
        since = ts_lit(bound) if bound is not None else F.lit(None).cast("timestamp_ntz")
    else:
        since = F.col("last_update") - F.make_dt_interval(
            secs=F.lit(options.overlap.total_seconds()).cast("decimal(18,6)"))
    return names.join(stored, "table_name", "left").select("table_name", since.alias("since"))


def collect_watermarks(watermarks: DataFrame) -> dict[str, dt.datetime | None]:
    """Bring the per-table bounds to the driver; one row per table, so tiny."""
    return {r["table_name"]: r["since"] for r in watermarks.collect()}


def refresh_metadata(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """One bookkeeping row per table: its name, the run clock and its row count.

    The counts of all tables run as one job over a union of per-table
    aggregates.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), ts_lit(as_of).alias("last_update"), "row_count")
        for name, df in tables.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def build_tables(src: Sources, as_of: dt.datetime, instances: DataFrame,
                 since: dict[str, dt.datetime | None] | None = None) -> dict[str, DataFrame]:
    """Batches for every reporting table except the presence-tracked topology.

    ``instances`` holds current instance rows.  ``since`` gives per-table
    watermarks; a missing or None entry means a full read.
    """
    since = since or {}
    listings = src.compute_listings
    zones = topology.host_zones(listings)
    inst_since = since.get("instance")
    if inst_since is None:
        usage_batch = usage.daily_usage(instances, as_of)
    else:
        batch = usage.instance_batch(instances, inst_since, as_of)
        usage_batch = usage.restate_usage(batch, inst_since, as_of)
    owners = usage.instance_owners(instances)  # of all instances, as a batch would clear other projects' flags
    contacts = identity.project_contacts(src.grants, src.role_names, src.identities)
    orgs = identity.project_organisation(contacts, src.identities)
    projects_src = src.projects
    return {
        "instance": inventory.instance_table(instances, zones, inst_since,
                                             as_of if inst_since else None),
        "historical_usage": usage_batch,
        "project": projects.project_table(
            projects_src, projects.quota_limits_by_project(src.quota_limits), orgs, owners),
        "user": identity.user_table(src.accounts, src.identities),
        "role": identity.role_table(src.grants, src.role_names, src.accounts, projects_src),
        "flavour": inventory.flavour_table(src.flavours, since.get("flavour"), as_of),
        "volume": inventory.volume_table(src.volumes, since.get("volume"), as_of),
        "image": inventory.image_table(src.images, since.get("image"), as_of),
        "allocation": allocations.allocation_table(
            allocations.awarded_requests(src.allocation_requests),
            allocations.allocation_pointers(projects_src), since.get("allocation")),
    }


def newer_extracts(extracts: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Instance rows extracted at or after ``since``, and those without an extraction time."""
    if since is None:
        return extracts
    return extracts.filter((F.col("extracted_at") >= ts_lit(since)) | F.col("extracted_at").isNull())


def _store_current_instances(extracts: DataFrame, out_dir: str) -> DataFrame:
    """Write the current row of every instance as part of the state and read it back.

    Instances feed the instance table, usage and the project flags, which all
    scan the written rows.  The next cycle merges new extracts into them
    instead of reading the whole extract history.
    """
    return _write(usage.current_instances(extracts), f"{out_dir}/{CURRENT_INSTANCES}")


def _advance_current_instances(known: DataFrame, extracts: DataFrame, out_dir: str) -> DataFrame:
    """Write the stored current rows with newer extracts merged in, and read them back.

    The extracts of a poll cycle are few beside the stored rows.  They are written
    first, so that Spark knows their size and can leave the stored rows unshuffled.
    """
    new = _write(usage.current_instances(extracts), f"{out_dir}/{NEW_EXTRACTS}")
    return _write(merge_newest(known, new, "uuid", "extracted_at"), f"{out_dir}/{CURRENT_INSTANCES}")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back; an existing folder is an error.

    The schema is known, so no job has to look for it in the written files.
    """
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_all(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write independent tables to ``out_dir/<name>`` concurrently and read them back.

    Each write is its own Spark job, submitted from its own thread, so the
    scheduler fills the slots a small table leaves idle with tasks of the
    others instead of running the jobs one after another.  A failed write
    raises once all writes have ended.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(_write, df, f"{out_dir}/{name}") for name, df in tables.items()}
    return {name: futures[name].result() for name in tables}


def full_refresh(spark: SparkSession, src: Sources, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Rebuild every reporting table from all sources into ``out_dir``.

    Every table is built from the sources (instances from one written copy),
    so the tables are written concurrently; the metadata table is written
    last, from the written tables' row counts, so it never records a table
    that was not written.  Returns the written metadata.
    """
    listings = src.compute_listings
    instances = _store_current_instances(src.vm_instances, out_dir)
    built = {
        "aggregate": topology.aggregate_table(listings),
        "aggregate_host": topology.aggregate_host_presence(listings),
        "hypervisor": topology.hypervisor_presence(listings),
        **build_tables(src, as_of, instances),
    }
    written = _write_all({name: conform(built[name], name) for name in REPORTING_TABLES}, out_dir)
    return _write(refresh_metadata(written, as_of), f"{out_dir}/metadata")


def incremental_refresh(spark: SparkSession, src: Sources, state_dir: str, out_dir: str,
                        as_of: dt.datetime, options: RefreshOptions = RefreshOptions()) -> DataFrame:
    """One poll cycle: read sources from stored watermarks and write the next state.

    Instance extracts are read from the last stored update less the overlap
    (or an earlier bound that ``options`` gives) and merged into the stored
    instance rows.  Incremental tables take only rows live at ``as_of`` or
    changed since their watermark, and usage restates the days from the
    instance watermark on.  Every batch is merged into its stored table by key as
    the next state is written, so rows that leave the source stay.  Topology tables
    are restated from all landed listing polls, which may land in any order.  The
    metadata is upserted last.  Returns it.
    """
    stored = {name: spark.read.parquet(f"{state_dir}/{name}") for name in REPORTING_TABLES}
    metadata = spark.read.schema(METADATA_SCHEMA).parquet(f"{state_dir}/metadata")
    marks = collect_watermarks(resolve_watermarks(metadata, INCREMENTAL_TABLES, as_of, options))
    last_read = collect_watermarks(resolve_watermarks(
        metadata, ["instance"], as_of, RefreshOptions(overlap=options.overlap)))["instance"]
    bounds = [marks["instance"], last_read]
    known = spark.read.parquet(f"{state_dir}/{CURRENT_INSTANCES}")
    since = None if None in bounds else min(bounds)
    extracts = newer_extracts(src.vm_instances, since)
    if since is None:
        instances = _store_current_instances(known.unionByName(extracts), out_dir)
    else:
        instances = _advance_current_instances(known, extracts, out_dir)
    listings = src.compute_listings
    built = {
        "aggregate": topology.aggregate_table(listings),
        "aggregate_host": topology.aggregate_host_presence(listings),
        "hypervisor": topology.hypervisor_presence(listings),
        **build_tables(src, as_of, instances, marks),
    }
    written = _write_all({name: conform(merge_by_key(stored[name], built[name], TABLE_KEYS[name]), name)
                          for name in REPORTING_TABLES}, out_dir)
    bookkeeping = refresh_metadata(written, as_of)
    return _write(upsert(metadata, bookkeeping, ["table_name"]), f"{out_dir}/metadata")
