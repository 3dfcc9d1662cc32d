"""Checks of the reporting tables: links that lead nowhere, and a profile of every column.

Both turn the tables into one stream of tagged values and count them in a single
aggregation.  Equal values are combined in every task before the shuffle, so a
value that most rows share is a few rows there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Which table's id each column names; the stored schema declares these links but enforces none.
LINKS = [
    ("role", "project", "project"),
    ("user", "default_project", "project"),
    ("instance", "project_id", "project"),
    ("volume", "project_id", "project"),
    ("image", "project_id", "project"),
    ("allocation", "project_id", "project"),
    ("role", "user", "user"),
    ("instance", "created_by", "user"),
    ("instance", "flavour", "flavour"),
    ("volume", "instance_uuid", "instance"),
]
LINKED_TABLES = sorted({name for table, _, parent in LINKS for name in (table, parent)})


def reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that name no row of the table they refer to, with the number of rows that hold them.

    ``tables`` has the reporting tables of ``LINKED_TABLES``.  Each is read once and
    gives its own ids and the values of its links.  NULL names nothing; an empty text
    is a value.  Deleted rows count on both sides.
    """
    own_id = len(LINKS)
    keys = []
    for name in LINKED_TABLES:
        links = [(i, column, parent) for i, (table, column, parent) in enumerate(LINKS) if table == name]
        if any(parent == name for _, _, parent in LINKS):
            links.append((own_id, "id", name))
        values = ", ".join(f"struct('{parent}' AS parent, CAST(`{column}` AS STRING) AS value, {i} AS link)"
                           for i, column, parent in links)
        keys.append(tables[name].selectExpr(f"inline(array({values}))").filter("value IS NOT NULL"))
    missing = reduce(DataFrame.unionAll, keys).groupBy("parent", "value").agg(
        F.bool_or(F.col("link") == own_id).alias("known"),
        F.array(*[F.count_if(F.col("link") == i) for i in range(own_id)]).alias("counts")).filter("NOT known")
    names = ", ".join(f"struct('{table}' AS table_name, '{column}' AS column_name)" for table, column, _ in LINKS)
    found = "struct(link.table_name, link.column_name, value, counts[i] AS row_count)"
    return missing.selectExpr(f"inline(transform(array({names}), (link, i) -> {found}))").filter("row_count > 0")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of every table: its place, type, rows, NULLs and exact number of distinct values.

    ``tables`` are stored tables.  All columns of all tables are counted in one
    aggregation by column and value.  Columns are numbered over all tables, as every
    value carries its column along.  A table without rows has its columns too.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, position, column, kind) for name, table in tables.items()
               for position, (column, kind) in enumerate(table.dtypes, 1)]
    declared = spark.createDataFrame([(number, *column) for number, column in enumerate(columns)],
                                     "number int, table_name string, position int, column_name string, data_type string")
    first = {name: number for number, (name, position, *_) in enumerate(columns) if position == 1}
    values = [table.selectExpr("posexplode(array({})) AS (at, value)".format(
                  ", ".join(f"CAST(`{column}` AS STRING)" for column in table.columns)))
              .selectExpr(f"at + {first[name]} AS number", "value") for name, table in tables.items()]
    counts = reduce(DataFrame.unionAll, values).groupBy("number", "value").agg(F.count("*").alias("rows"))
    found = counts.groupBy("number").agg(
        F.sum("rows").alias("row_count"), F.expr("sum(rows) FILTER (WHERE value IS NULL)").alias("null_count"),
        F.count("value").alias("distinct_count"))
    zero = F.lit(0).cast("bigint")
    return declared.join(found, "number", "left").select(
        "table_name", "position", "column_name", "data_type",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_count", "distinct_count")])
