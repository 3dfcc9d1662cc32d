"""Reporting tables and reports, built from sources with the shared operators.

``sql/`` holds, for most reports, an independent SQL statement of the same
result over the source tables (registered as views under their names).  It
documents each report in plain SQL and serves as a test oracle.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``.

    A report that builds on another names it in braces, where its statement is put in.
    """
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{reference_sql(match[1])})", text)


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
