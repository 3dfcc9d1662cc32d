"""Keyed building blocks: latest row per key and whole-row upserts.

Both are aggregations or joins on the key, so Spark plans them as one
shuffle on the key.  The latest-row choice is an aggregate (``max`` over a
struct whose first fields are the ordering), which Spark combines map-side
before the shuffle: a key holding a large share of the rows is reduced in
every task first and never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
                   descending: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (smallest if not ``descending``).

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic even for rows that differ only outside the key and order.
    NULL keys form one group each, as in SQL ``GROUP BY``.  The expressions
    are written as SQL text so the plan is built in a few driver calls.
    """
    keys = _names(keys)
    order = _names(order)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    pick = "max" if descending else "min"
    packed = ", ".join(_q(c) for c in order + rest)
    grouped = df.groupBy(*keys).agg(F.expr(f"{pick}(struct({packed})) AS _row"))
    return grouped.selectExpr(
        *[_q(c) if c in keys else f"_row.{_q(c)} AS {_q(c)}" for c in columns])


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    right_prefix: str) -> Column:
    """Join condition equating ``keys`` of ``left`` with prefixed keys of ``right``; NULL equals NULL."""
    return reduce(
        lambda a, b: a & b,
        [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys],
    )


def upsert(target: DataFrame, batch: DataFrame, keys: str | Sequence[str],
           order: str | Sequence[str] | None = None) -> DataFrame:
    """The next state of a keyed table after replacing rows by key.

    Each batch row replaces the stored row with the same key (NULL matching
    NULL); rows whose key is not in the batch stay, and nothing is deleted.
    When the batch repeats a key, the row with the greatest ``order`` wins;
    without ``order`` the batch must already be unique on the key.  An empty
    batch returns the target unchanged.  The result is a new DataFrame that
    the caller writes to a new location.  The batch is read twice, for its
    keys and for its rows, so write one that is costly to compute first; a
    small batch then leaves the target unshuffled.
    """
    keys = _names(keys)
    if order is not None:
        batch = latest_per_key(batch, keys, order)
    batch = batch.selectExpr(*[_q(c) for c in target.columns])
    prefix = "_batch_"
    batch_keys = batch.selectExpr(*[f"{_q(k)} AS {_q(prefix + k)}" for k in keys])
    kept = target.join(batch_keys, null_safe_match(target, batch_keys, keys, prefix), "left_anti")
    return kept.unionByName(batch)


def merge_by_key(target: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The same next state as ``upsert`` for a batch that holds much of the table.

    Table and batch go through one aggregation, each read once, so a batch that is
    costly to compute need not be written first.  The batch must be unique on the key.
    """
    columns = [_q(c) for c in target.columns]
    both = target.selectExpr(*columns, "false AS _new").unionAll(batch.selectExpr(*columns, "true AS _new"))
    return latest_per_key(both, keys, "_new").drop("_new")


def merge_newest(target: DataFrame, batch: DataFrame, keys: str | Sequence[str],
                 order: str | Sequence[str]) -> DataFrame:
    """The newest row per key over a table and a batch, for a table that is unique on the key.

    Only rows whose key is in the batch are compared with it.  A stored batch whose keys
    are few enough for Spark to broadcast leaves the rest of the table unshuffled; with
    more keys both joins read one shuffle of the table.
    """
    keys = _names(keys)
    prefix = "_batch_"
    batch_keys = batch.selectExpr(*[f"{_q(k)} AS {_q(prefix + k)}" for k in keys])
    match = null_safe_match(target, batch_keys, keys, prefix)
    again = target.join(batch_keys, match, "left_semi")
    return target.join(batch_keys, match, "left_anti").unionByName(
        latest_per_key(again.unionByName(batch), keys, order))
