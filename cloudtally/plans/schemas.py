"""Declared columns and types of the stored reporting tables.

Every table is brought to its declared form before it is written, so what a
run happens to produce never changes the type of a stored column.  A value
that does not fit its column fails the write instead of being cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REPORTING_SCHEMAS: dict[str, str] = {
    "aggregate": "id int, availability_zone string, name string, created timestamp_ntz, "
                 "deleted timestamp_ntz, active boolean",
    "aggregate_host": "id int, availability_zone string, host string, last_seen timestamp_ntz, active boolean",
    "hypervisor": "id int, availability_zone string, host string, hostname string, ip_address string, "
                  "cpus int, memory int, local_storage int, last_seen timestamp_ntz, active boolean",
    "instance": "project_id string, id string, name string, vcpus int, memory int, root int, ephemeral int, "
                "flavour bigint, created_by string, created timestamp_ntz, deleted timestamp_ntz, "
                "active boolean, hypervisor string, availability_zone string, cell_name string",
    "historical_usage": "day date, vcpus bigint, memory bigint, local_storage bigint",
    "project": "id string, display_name string, organisation string, description string, enabled boolean, "
               "personal boolean, has_instances boolean, quota_instances bigint, quota_vcpus bigint, "
               "quota_memory bigint, quota_volume_total bigint, quota_snapshot bigint, quota_volume_count bigint",
    "user": "id string, name string, email string, default_project string, enabled boolean",
    "role": "role string, user string, project string",
    "flavour": "id bigint, uuid string, name string, vcpus int, memory int, root int, ephemeral int, "
               "public boolean, active boolean",
    "volume": "id string, project_id string, display_name string, size int, created timestamp_ntz, "
              "deleted timestamp_ntz, attached boolean, instance_uuid string, availability_zone string, "
              "active boolean",
    "image": "id string, project_id string, name string, size bigint, status string, public boolean, "
             "created timestamp_ntz, deleted timestamp_ntz, active boolean",
    "allocation": "id bigint, project_id string, project_name string, contact_email string, "
                  "approver_email string, chief_investigator string, status string, start_date timestamp_ntz, "
                  "end_date timestamp_ntz, modified_time timestamp_ntz, field_of_research_1 string, "
                  "for_percentage_1 int, field_of_research_2 string, for_percentage_2 int, "
                  "field_of_research_3 string, for_percentage_3 int, funding_national int, funding_node string",
}


def conform(table: DataFrame, name: str) -> DataFrame:
    """``table`` with exactly the declared columns of the reporting table ``name``, in order and type."""
    columns = [column.split(" ") for column in REPORTING_SCHEMAS[name].split(", ")]
    return table.selectExpr(*[f"CAST(`{column}` AS {kind}) AS `{column}`" for column, kind in columns])
