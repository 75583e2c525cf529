"""Derived views and documents agree with the measures they are built from."""

from __future__ import annotations

import json
import os

import pytest

from caregrid.operators import conditions as CO
from caregrid.operators import encounters as E
from caregrid.operators import patients as P
from caregrid.operators import reports as R
from caregrid.plans import jobs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    raw_dir = os.path.join(data_root, "odd")
    return jobs.patients(spark, raw_dir), jobs.conditions(spark, raw_dir), jobs.encounters(spark, raw_dir)


def test_survival_by_gender_is_the_curve_side_by_side(tables):
    p, _, _ = tables
    curve = {(r["gender"], r["age_bin"]): r["survival"] for r in P.survival_curve(p).collect()}
    side = P.survival_by_gender(P.survival_curve(p)).collect()
    assert len(side) == 17
    for r in side:
        assert r["male_pct"] == pytest.approx(curve[("M", r["age_bin"])] * 100)
        assert r["female_pct"] == pytest.approx(curve[("F", r["age_bin"])] * 100)


def test_network_nodes_are_the_edge_endpoints(tables):
    _, c, _ = tables
    net = CO.transition_network(CO.disease_transitions(c), 7)
    edges = net.collect()
    assert len(edges) == min(7, CO.disease_transitions(c).count())
    nodes = {r["node"] for r in CO.transition_nodes(net).collect()}
    assert nodes == {r["src"] for r in edges} | {r["dst"] for r in edges}
    assert all(r["strong"] == (r["probability"] > 0.5) for r in edges)


def test_executive_overview_repeats_the_indicators(tables):
    p, c, e = tables
    over = {r["kpi"]: r["value"] for r in R.executive_overview(p, c, e).collect()}
    assert list(over) == R.OVERVIEW_KPIS or set(over) == set(R.OVERVIEW_KPIS)
    assert over["total_patients"] == P.headline_kpis(p).first()["total_patients"]
    assert over["average_time_to_cure"] == CO.average_time_to_cure(c).first()[0]
    fin = E.recent_visit_finance(e).first()
    assert over["total_covered_amount"] == pytest.approx(fin["total_covered_amount"])
    assert over["unique_patients_seen"] == E.recent_visit_activity(e).first()["unique_patients_seen"]


def test_ranked_cuts_follow_their_measures(tables):
    p, c, e = tables
    cuts = R.dashboard_ranked_cuts(p, c, e).collect()
    by_cut = {}
    for r in cuts:
        by_cut.setdefault(r["cut"], []).append(r)
    gravity = {r["concept"]: r["score"] for r in CO.clinical_gravity(c).collect()}
    assert len(by_cut["clinical_gravity"]) == min(10, len(gravity))
    for r in by_cut["clinical_gravity"]:
        assert gravity[r["label"]] == r["value"]
    gaps = sorted(r["avg_gap_days"] for r in CO.recurrence_gap(c).collect())
    assert [r["value"] for r in sorted(by_cut["longest_recurrence_gap"], key=lambda r: r["rank"])] == sorted(
        gaps, reverse=True)[:5]
    assert [r["value"] for r in sorted(by_cut["shortest_recurrence_gap"], key=lambda r: r["rank"])] == gaps[:5]
    for rows in by_cut.values():
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_dashboard_sections_hold_their_measures(tables):
    p, c, e = tables
    doc = R.conditions_dashboard(c, p).collect()
    sections = {}
    for r in doc:
        sections.setdefault((r["tier"], r["metric"]), []).append(json.loads(r["record"]))
    assert len(sections[("advanced_metrics", "comorbidity_pairs")]) == CO.comorbidity_pairs(c).count()
    assert len(sections[("metrics", "top_active_disorders")]) == CO.top_active_disorders(c).count()
    kpis = sections[("kpis", "condition_kpis")][0]
    assert kpis["total_diagnoses"] == c.count()
    enc = R.encounters_dashboard(e).collect()
    assert {r["tier"] for r in enc} == {"kpis", "metrics", "advanced_metrics"}
    pat = R.patient_dashboard(p).collect()
    assert {r["tier"] for r in pat} == {"kpis", "metrics", "advanced_metrics", "metric_trends"}
    assert sum(1 for r in pat if r["metric"] == "survival_curve") == 34


def test_dashboard_written_as_a_section_tree(spark, tables, scratch_dir):
    import tempfile

    from caregrid.sources.sinks import write_dashboard

    _, _, e = tables
    doc = R.encounters_dashboard(e)
    out = write_dashboard(doc, os.path.join(tempfile.mkdtemp(prefix="run-", dir=scratch_dir), "doc"))
    assert os.path.isdir(os.path.join(out, "dashboard=encounters", "tier=metrics", "metric=top_causes"))
    back = spark.read.json(out)
    assert back.count() == doc.count()
    causes = back.filter("metric = 'top_causes'").collect()
    assert sorted(json.loads(r["record"])["rank"] for r in causes) == list(range(1, len(causes) + 1))
