"""Reference SQL for DuckDB, one ``<query>.sql`` file per query it can state.

Each file reads the raw tables as views named after them and computes the
same result as the query of the same name, so tests can compare the Spark
job with an independent engine.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Every reference query in this folder, keyed by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
