"""Non-default parameters of the jobs and operators."""

from __future__ import annotations

import os
import tempfile

from caregrid.operators import conditions as CO
from caregrid.operators import encounters as E
from caregrid.operators import profiling as N
from caregrid.plans import jobs
from caregrid.schemas import TABLES
from caregrid.sources.raw import read_raw


def test_null_profile_of_every_table(spark, data_root):
    raw_dir = os.path.join(data_root, "odd")
    for table in TABLES:
        raw = jobs.raw(spark, raw_dir, table)
        got = [(r["position"], r["column_name"], r["nulls"]) for r in N.null_profile(raw).orderBy("position").collect()]
        frame = raw.toPandas()
        assert got == [(i, c, int(frame[c].isna().sum())) for i, c in enumerate(raw.columns)]


def test_complete_records_and_one_missing_field(spark, data_root):
    raw = jobs.raw(spark, os.path.join(data_root, "odd"), "allergies")
    frame = raw.toPandas()
    missing = frame.isna().sum(axis=1)
    assert N.rows_by_null_count(raw, 0).count() == int((missing == 0).sum())
    assert N.rows_by_null_count(raw, 2).count() == int((missing == 2).sum())


def test_network_limit_is_clamped(spark, data_root):
    c = jobs.conditions(spark, os.path.join(data_root, "sf0.01"))
    edges = CO.disease_transitions(c)
    assert CO.transition_network(edges, 1).count() == min(5, edges.count())
    assert CO.transition_network(edges, 10_000).count() == min(200, edges.count())


def test_empty_search_text_matches_every_concept(spark, data_root):
    c = jobs.conditions(spark, os.path.join(data_root, "odd"))
    incidence = CO.incidence_velocity(c)
    assert CO.search_incidence(incidence, "").count() == incidence.count()
    upper = CO.search_incidence(incidence, "INFECTION").count()
    assert upper == CO.search_incidence(incidence, "infection").count()


def test_shorter_month_window(spark, data_root):
    e = jobs.encounters(spark, os.path.join(data_root, "odd"))
    months = sorted(r["month"] for r in E.monthly_visit_report(e).collect())
    assert [r["month"] for r in E.readmission_timeline(e, 3).collect()] == months[-3:]
    assert [r["month"] for r in E.uncovered_cost_trajectory(e, 3).collect()] == months[-3:]


def test_csv_without_header(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch_dir)
    path = os.path.join(folder, "conditions.csv")
    # Made-up condition rows, no header line.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("2021-05-01,,p9,e9,SNOMED,7,Rash (finding)\n")
    rows = read_raw(spark, path, "conditions", header=False).collect()
    assert len(rows) == 1 and rows[0]["patient_id"] == "p9" and rows[0]["code"] == 7
