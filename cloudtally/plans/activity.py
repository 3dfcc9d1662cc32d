"""Who runs instances, and which instances only seem to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import short_host, ts_lit
from cloudtally.operators.intervals import add_up
from cloudtally.plans.inventory import live_instances


def active_users(instances: DataFrame, organisations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Users and projects with running instances in each month, per organisation and for the whole cloud.

    An instance is active in every month that holds an instant from its creation up
    to, not including, its deletion or ``as_of``.  Its organisation is that of its
    project, else NULL.  ``new_users`` were in no earlier month active in the same
    organisation, or for the whole cloud anywhere.

    Months aren't listed for each instance.  Its months are a range, and the ranges
    of one user are cut so that none overlap; then each adds one to the count where
    it begins and takes it away behind its end.  Ranges that begin in the same month
    are one before they are gathered, so a user with very many instances is small.
    They are gathered by user alone, once for the organisations and the whole cloud.
    """
    end = F.least("deleted_at", ts_lit(as_of))
    spans = instances.filter(F.col("created_at") < end).select(
        "user_id", "project_id", F.trunc("created_at", "MM").alias("begin"),
        F.trunc(end - F.expr("INTERVAL 1 MICROSECOND"), "MM").alias("until")).join(organisations, "project_id", "left")
    # An instance without a user or a project still gives its month a row, through 'any',
    # whose ids are the organisations, so that their rows don't all go to one task.
    kinds = ("inline(array(struct('any' AS kind, coalesce(organisation, '') AS id), "
             "struct('user' AS kind, user_id AS id), struct('project' AS kind, project_id AS id)))")
    scopes = "inline(array(struct(organisation, false AS whole_cloud), struct(CAST(NULL AS STRING) AS organisation, true AS whole_cloud)))"
    members = spans.selectExpr("organisation", "begin", "until", kinds).filter("id IS NOT NULL") \
        .groupBy("organisation", "kind", "id", "begin").agg(F.max("until").alias("until")) \
        .repartition("kind", "id").selectExpr("kind", "id", "begin", "until", scopes)
    reached = ("max(until) OVER (PARTITION BY organisation, whole_cloud, kind, id ORDER BY begin "
               "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    apart = members.selectExpr("*", f"{reached} AS reached").selectExpr(
        "organisation", "whole_cloud", "kind", "reached IS NULL AS first",
        "greatest(begin, add_months(reached, 1)) AS begin", "add_months(until, 1) AS after").filter("begin < after")
    turns = apart.selectExpr("organisation", "whole_cloud", "kind", "first",
                             "inline(array(struct(begin AS month, 1L AS n), struct(after AS month, -1L AS n)))")
    counted = turns.selectExpr(
        "organisation", "whole_cloud", "month", *[f"if(kind = '{k}', n, 0L) AS {k}" for k in ("any", "user", "project")],
        "if(kind = 'user' AND first AND n > 0, 1L, 0L) AS new")
    groups = ["organisation", "whole_cloud"]
    changes = add_up(counted, [*groups, "month"], ["any", "user", "project", "new"])
    window = "(PARTITION BY organisation, whole_cloud ORDER BY month"
    held = changes.selectExpr(
        *groups, "month AS changed", "new", f"coalesce(lead(month) OVER {window}), add_months(month, 1)) AS next",
        *[f"sum({k}) OVER {window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {k}" for k in ("any", "user", "project")])
    return held.filter("any > 0").selectExpr(
        "*", "explode(sequence(changed, add_months(next, -1), INTERVAL 1 MONTH)) AS month").selectExpr(
        "month", *groups, "user AS users", "if(month = changed, new, 0L) AS new_users", "project AS projects")


def ghost_instances(instances: DataFrame, nodes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Instances recorded as live on hosts that are out of service.

    ``nodes`` has the compute nodes' records.  A host is retired when all of its
    records are deleted by ``as_of``, the last of them at ``retired_at``.
    ``ghost_days`` are the days since then on which usage still counts the instance.
    """
    gone = F.col("deleted_at") <= ts_lit(as_of)
    retired = nodes.groupBy(short_host(F.col("hypervisor_hostname")).alias("host")).agg(
        F.max("deleted_at").alias("retired_at"), F.bool_and(F.coalesce(gone, F.lit(False))).alias("retired")) \
        .filter("retired").drop("retired")
    live = live_instances(instances).withColumn("host", short_host(F.col("host")))
    day = f"DATE'{as_of.date().isoformat()}'"
    since = "greatest(to_date(created_at), to_date(retired_at))"
    return live.join(retired, "host").selectExpr(
        "uuid", "project_id", "host", "retired_at", "vcpus", "memory_mb",
        f"CAST(if(created_at IS NULL, 0, greatest(datediff({day}, {since}), 0)) AS BIGINT) AS ghost_days")
