"""Column expressions shared by several reporting tables.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run next to the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A routed id names a cell and a number: text before the first '!', then the
# cell up to the '@', then the number after it, as in "root!east!c1@7".
ROUTED_ID = r"^[^!]*!([^@]*)@(.*)$"


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def soft_delete_active(deleted: Column) -> Column:
    """Active unless the integer soft-delete flag is non-zero; NULL stays NULL."""
    return deleted == 0


def nonzero(flag: Column) -> Column:
    """An integer flag read as a boolean; NULL stays NULL."""
    return flag != 0


def short_host(name: Column) -> Column:
    """Host name up to the first dot."""
    return F.substring_index(name, ".", 1)


def is_personal(name: Column) -> Column:
    """Personal trial projects are named 'pt-...', in any case."""
    return F.lower(name).startswith("pt-")


def non_negative_or_zero(limit: Column) -> Column:
    """A negative (unlimited) or NULL limit counts as 0 in storage sums."""
    return F.when(limit >= 0, limit).otherwise(F.lit(0).cast("bigint"))


def measure(col: Column) -> Column:
    """A capacity measure as a long, a NULL adding nothing."""
    return F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))


def changed_since(deleted_at: Column, updated_at: Column,
                  since: dt.datetime, as_of: dt.datetime) -> Column:
    """Rows still live at ``as_of`` or changed after ``since``.

    The rule is ``coalesce(deleted_at, as_of) > since OR updated_at > since``.
    It is written without ``coalesce`` so that the scan can push it down to
    the source; the ``IS NULL`` term is only true when ``as_of > since``.
    A NULL result means the row is not kept, as in any filter.
    """
    since_col = ts_lit(since)
    cond = (deleted_at > since_col) | (updated_at > since_col)
    if as_of > since:
        cond = deleted_at.isNull() | cond
    return cond
