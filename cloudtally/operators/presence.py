"""Presence history: which keys are current and when each was last seen.

A listing is polled repeatedly.  Every key ever listed keeps one row; it is
``active`` when the latest poll lists it, and ``last_seen`` is the latest
poll's time when active, otherwise the time of the first poll after its
last appearance (the poll that found it gone).  Rows are never deleted.

The same fold serves a full rebuild (no prior state, every poll at once)
and an incremental or streaming update (prior state plus the polls that
arrived since).  Both are aggregations per key plus a join against the list
of polls, which has one row per poll and so stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.operators.keyed import null_safe_match


def advance_presence(
    state: DataFrame | None,
    sightings: DataFrame,
    polls: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Apply a run of polls to a presence table.

    ``sightings`` has one row per poll and key seen in it, with
    ``snapshot_at``, the ``keys``, the ``payload`` columns and optional
    ``tiebreak`` columns that order sightings of one key within one poll
    (the last one wins).  ``polls`` has a ``snapshot_at`` row for every
    applied poll, including polls that listed nothing; all of them must be
    later than any poll already folded into ``state``.  ``state`` has the
    keys, payload, ``last_seen`` and ``active``, or is None for a rebuild.

    The output has the keys, payload, ``last_seen`` and ``active``.
    """
    keys = list(keys)
    payload = list(payload)
    polls = polls.selectExpr("snapshot_at").distinct()
    poll_seq = polls.selectExpr(
        "snapshot_at AS last_at", "lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at")

    packed = ", ".join(["snapshot_at", *tiebreak, *payload])
    seen = sightings.groupBy(*keys).agg(F.expr(f"max(struct({packed})) AS _last"))
    seen = seen.selectExpr(*keys, "_last.snapshot_at AS last_at", *[f"_last.{c} AS {c}" for c in payload])
    fresh = seen.join(poll_seq, "last_at", "left").selectExpr(
        *keys, *payload, "coalesce(next_at, last_at) AS last_seen", "next_at IS NULL AS active")
    if state is None:
        return fresh

    first_poll = polls.select(F.min("snapshot_at")).scalar()
    prefix = "_fresh_"
    fresh_keys = fresh.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys])
    unseen = state.join(fresh_keys, null_safe_match(state, fresh_keys, keys, prefix), "left_anti")
    has_polls = first_poll.isNotNull()
    unseen = unseen.select(
        *keys, *payload,
        F.when(F.col("active") & has_polls, first_poll).otherwise(F.col("last_seen")).alias("last_seen"),
        (F.col("active") & ~has_polls).alias("active"),
    )
    return unseen.unionByName(fresh)
