"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from caregrid.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"top_active_disorders", "kpi_history", "stream_monthly_visits"} <= set(listed)
    assert "raw" not in listed


def test_writes_a_result(spark, data_root, scratch_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir=scratch_dir), "causes")
    raw_dir = os.path.join(data_root, "sf0.001")
    assert main(["top_causes", raw_dir, "--out", out, "--format", "json", "--param", "k=3"]) == 0
    rows = spark.read.json(out).collect()
    assert len(rows) == 3 and sorted(r["rank"] for r in rows) == [1, 2, 3]
