"""The stored tables' profile against counts in plain Python, and their types under later loads."""

import os

from cloudtally import jobs
from cloudtally.operators.keyed import upsert
from cloudtally.plans import refresh
from cloudtally.plans.audit import column_profile
from cloudtally.plans.schemas import REPORTING_SCHEMAS, conform


def test_catalogue_profiles_every_stored_column(spark, data_root, scratch):
    state = f"{scratch}/state"
    jobs.full_refresh(spark, os.path.join(data_root, "odd"), state)
    want = []
    for name in refresh.REPORTING_TABLES:
        rows = spark.read.parquet(f"{state}/{name}").collect()
        for position, column in enumerate(REPORTING_SCHEMAS[name].split(", "), 1):
            values = [r[position - 1] for r in rows]
            known = [v for v in values if v is not None]
            want.append((name, position, *column.split(" "), len(rows), len(rows) - len(known), len(set(known))))
    got = jobs.reporting_catalogue(spark, "", state)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_tables_without_rows_keep_their_columns(spark):
    empty = spark.createDataFrame([], REPORTING_SCHEMAS["flavour"])
    rows = column_profile({"flavour": empty}).collect()
    assert len(rows) == 9 and all(tuple(r)[4:] == (0, 0, 0) for r in rows)


def test_values_of_like_columns_are_counted_apart(spark):
    left = spark.sql("SELECT * FROM VALUES ('x', 'x', 1), ('x', NULL, 1), ('', NULL, 2) AS t(a, b, c)")
    right = spark.sql("SELECT * FROM VALUES ('x', 1), ('y', 1) AS t(b, a)")
    got = column_profile({"left": left, "right": right})
    assert sorted(map(tuple, got.collect())) == [
        ("left", 1, "a", "string", 3, 0, 2), ("left", 2, "b", "string", 3, 2, 1), ("left", 3, "c", "int", 3, 0, 2),
        ("right", 1, "b", "string", 2, 0, 2), ("right", 2, "a", "int", 2, 0, 1)]
    # A value moves with one number, not with the name of its table.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(number#" in plan and "hashpartitioning(table_name#" not in plan


def test_later_loads_keep_declared_types(spark):
    stored = conform(spark.createDataFrame([(1, 2**40)], "day int, vcpus long").selectExpr(
        "DATE'2020-01-01' AS day", "vcpus", "1L AS memory", "1L AS local_storage"), "historical_usage")
    narrow = spark.sql("SELECT DATE'2020-01-02' AS day, 1 AS vcpus, CAST(2 AS SMALLINT) AS memory, 3 AS local_storage")
    loaded = conform(upsert(stored, narrow, "day"), "historical_usage")
    assert column_profile({"historical_usage": loaded}).filter("data_type != 'bigint'").count() == 1  # the day
