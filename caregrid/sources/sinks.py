"""Sinks: results written by the executors, never collected to one process."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_dashboard(document: DataFrame, out_dir: str) -> str:
    """Write a dashboard document as a folder tree of JSON-lines sections.

    ``document`` is the long-form table of the dashboard jobs (``dashboard,
    tier, metric, seq, record``).  The tree ``dashboard=<name>/tier=<tier>/
    metric=<metric>/`` mirrors the document's nesting; each leaf holds that
    section's records, one JSON object per line, with their sequence
    number, possibly in several files (sections are not gathered into one
    task).  Returns ``out_dir``.
    """
    (
        document.sortWithinPartitions("dashboard", "tier", "metric", "seq")
        .write.mode("errorifexists")
        .partitionBy("dashboard", "tier", "metric")
        .json(out_dir)
    )
    return out_dir
