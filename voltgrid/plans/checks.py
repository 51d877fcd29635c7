"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file in ``sql/`` is named after the query it describes and reads
the raw tables as views named after them.  Tests compare each query with its
SQL; only queries whose result SQL can state exactly have one.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over views of the input tables."""
    folder = resources.files("voltgrid.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
