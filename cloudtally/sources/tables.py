"""Declared schemas and readers for the source tables.

Every source is read with an explicit schema, so a scan never has to open
file footers to infer one and a column the job does not select is never
read.  Tables are addressed by logical name; a mapping lets a deployment
land a table under another name or folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AGGREGATE_ITEM = _schema(
    ("id", _S), ("name", _S), ("availability_zone", _S), ("created_at", _TS),
    ("deleted_at", _TS), ("deleted", _B), ("hosts", T.ArrayType(_S)),
)

HYPERVISOR_ITEM = _schema(
    ("id", _S), ("hypervisor_hostname", _S), ("host_ip", _S), ("vcpus", _I),
    ("memory_mb", _I), ("local_gb", _I),
)

INVESTIGATOR = _schema(("email", _S), ("given_name", _S), ("surname", _S), ("institution", _S))

ATTACHMENT = _schema(("instance_uuid", _S), ("deleted", _I))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "role_names": _schema(("id", _S), ("name", _S), ("domain_id", _S)),
    "flavours": _schema(
        ("id", _L), ("flavorid", _S), ("name", _S), ("vcpus", _I), ("memory_mb", _I),
        ("root_gb", _I), ("ephemeral_gb", _I), ("is_public", _I), ("deleted", _I),
        ("updated_at", _TS), ("deleted_at", _TS),
    ),
    "compute_listings": _schema(
        ("snapshot_at", _TS),
        ("aggregates", T.ArrayType(AGGREGATE_ITEM)),
        ("hypervisors", T.ArrayType(HYPERVISOR_ITEM)),
    ),
    "compute_nodes": _schema(
        ("id", _L), ("hypervisor_hostname", _S), ("host_ip", _S), ("vcpus", _I), ("memory_mb", _I),
        ("local_gb", _I), ("updated_at", _TS), ("deleted_at", _TS),
    ),
    "projects": _schema(
        ("id", _S), ("name", _S), ("description", _S), ("enabled", _I), ("domain_id", _S),
        ("extra", _S),
    ),
    "accounts": _schema(
        ("id", _S), ("domain_id", _S), ("default_project_id", _S), ("enabled", _I),
        ("created_at", _TS),
    ),
    "identities": _schema(
        ("id", _L), ("persistent_id", _S), ("user_id", _S), ("displayname", _S), ("email", _S),
        ("shibboleth_attributes", T.BinaryType()), ("state", _S),
    ),
    "grants": _schema(
        ("type", _S), ("actor_id", _S), ("target_id", _S), ("role_id", _S), ("inherited", _B),
    ),
    "quota_limits": _schema(
        ("id", _L), ("service", _S), ("project_id", _S), ("resource", _S), ("hard_limit", _L),
        ("deleted", _I), ("created_at", _TS), ("updated_at", _TS),
    ),
    "vm_instances": _schema(
        ("uuid", _S), ("project_id", _S), ("display_name", _S), ("vcpus", _I), ("memory_mb", _I),
        ("root_gb", _I), ("ephemeral_gb", _I), ("instance_type_id", _L), ("user_id", _S),
        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS), ("deleted", _I),
        ("host", _S), ("availability_zone", _S), ("cell_name", _S), ("extracted_at", _TS),
    ),
    "volumes": _schema(
        ("id", _S), ("project_id", _S), ("display_name", _S), ("size", _I), ("created_at", _TS),
        ("updated_at", _TS), ("deleted_at", _TS), ("deleted", _I), ("attach_status", _S),
        ("availability_zone", _S), ("attachments", T.ArrayType(ATTACHMENT)),
    ),
    "images": _schema(
        ("id", _S), ("owner", _S), ("name", _S), ("size", _L), ("status", _S), ("is_public", _I),
        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS), ("deleted", _I),
    ),
    "allocation_requests": _schema(
        ("id", _L), ("parent_request_id", _L), ("project_id", _S), ("project_name", _S),
        ("contact_email", _S), ("approver_email", _S), ("status", _S), ("modified_time", _TS),
        ("start_date", _TS), ("end_date", _TS), ("field_of_research_1", _S),
        ("for_percentage_1", _I), ("field_of_research_2", _S), ("for_percentage_2", _I),
        ("field_of_research_3", _S), ("for_percentage_3", _I),
        ("funding_national_percent", _I), ("funding_node", _S),
        ("investigators", T.ArrayType(INVESTIGATOR)),
    ),
}


class Sources:
    """Reads source tables by logical name from one landing folder.

    ``layout`` maps a logical name to the file or folder name under
    ``base_dir`` when a deployment lands a table under another name;
    by default table ``t`` is read from ``<base_dir>/t.parquet``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet",
                 layout: Mapping[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt
        self.layout = dict(layout or {})

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{self.layout.get(name, f'{name}.{self.fmt}')}"

    def table(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        return self.spark.read.schema(schema).format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
