"""Histories, alerts, audits and summaries on small hand-made records."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from caregrid.operators import readmission, sequences
from caregrid.operators import records as X
from caregrid.operators.profiling import value_combinations, value_counts
from caregrid.plans import jobs
from caregrid.sources.raw import read_raw
from caregrid.sources.store import read_table
from tests.rawdata import D, M, raw_frame, ts, write_all

TABLES = ("patients", "encounters", "conditions", "medications", "procedures", "allergies")


def visit(n, patient, start, end, kind="inpatient", hospital="h"):
    return {
        "encounter_id": f"v{n}", "patient_id": patient, "start_ts": ts(start), "end_ts": end and ts(end),
        "encounter_type": kind, "hospital_id": hospital, "total_fee": M("10.50"),
    }


def drug(patient, code, start, end=None, text="x", **other):
    return {"patient_id": patient, "medication_code": code, "start_ts": ts(start), "end_ts": end and ts(end),
            "medication": text, "net_cost": M("1.00"), **other}


def test_concurrent_medications(spark):
    rows = [
        drug("a", 1, "2020-05-01", "2020-05-10"),
        drug("a", 2, "2020-05-05", "2020-05-08"),
        drug("a", 1, "2020-05-06"),
        drug("a", 3, "2020-05-08"),
        drug("b", 1, "1969-05-05", "1969-05-05"),  # never runs
        drug("c", 1, "1969-05-05", "1969-06-01"),
        drug("c", 1, "1969-06-01", "1972-01-01"),
        drug("c", 2, "1971-06-01"),
    ]
    found = sequences.concurrent_medications(raw_frame(spark, "medications", rows + rows))
    got = {r.patient_id: (r.most_at_once, r.reached_at.date()) for r in found.collect()}
    assert got == {"a": (2, D(2020, 5, 5)), "c": (2, D(1971, 6, 1))}
    assert sequences.concurrent_medications(raw_frame(spark, "medications", [])).count() == 0


def test_readmissions_include_both_limits(spark):
    rows = [
        visit(1, "a", "2020-01-01", "2020-01-02"),
        visit(2, "a", "2020-02-01", "2020-02-01", hospital="g"),  # 30 days later to the second
        visit(3, "b", "2020-01-01", "2020-01-02"),
        visit(4, "b", "2020-02-01 00:00:01", None, "Inpatient"),  # a second too late
        visit(5, "c", "2020-01-01", "2020-01-02"),
        visit(6, "c", "2020-01-02", None),  # starts as the other ends
        visit(7, "d", "2020-01-01", "2020-01-02"),
        visit(8, "d", "2020-01-05", "2020-01-06", "wellness"),
    ]
    found = sequences.hospital_readmissions(raw_frame(spark, "encounters", rows + rows[:3])).collect()
    assert {r.hospital_id: (r.stays, r.readmitted) for r in found} == {"h": (4, 2), "g": (1, 0)}
    assert {r.hospital_id: r.rate for r in found} == {"h": 50.0, "g": 0.0}


def frequent_and_rare_visits():
    """Made-up visits: some patients come every two weeks, others twice a year; all with some chance."""
    rng, rows = random.Random(3), []
    for i in range(60):
        gap, day = (14, 0) if i % 3 == 0 else (180, 0)
        while day < 3 * 365 + 200:
            start = D.fromordinal(D(2023, 6, 1).toordinal() + day).isoformat()
            rows.append(visit(len(rows), f"p{i}", f"{start} 10:00:00", f"{start} 11:00:00"))
            day += rng.randint(gap // 2, gap * 2)
    return rows


def test_readmission_risk_ranks_without_looking_ahead(spark):
    rows = frequent_and_rare_visits()
    visits = raw_frame(spark, "encounters", rows + rows[:5])
    found = {r.encounter_id: r for r in readmission.readmission_risk(visits, "2026-06-30").collect()}
    first, last = ts("2025-05-31"), ts("2026-05-31")
    assert set(found) == {r["encounter_id"] for r in rows if first <= r["end_ts"] < last}
    yes = [r.probability for r in found.values() if r.returned]
    no = [r.probability for r in found.values() if not r.returned]
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert len(yes) > 50 and len(no) > 50 and wins > 0.7 * len(yes) * len(no)
    # Without everything after some visit, its chance stays the same.
    cut = ts("2026-01-01")
    earlier = visits.where(F.col("start_ts") < F.lit(cut))
    again = {r.encounter_id: r for r in readmission.readmission_risk(earlier, "2026-06-30").collect()}
    kept = [n for n in again if found[n].probability is not None]
    assert len(kept) > 50 and all(abs(again[n].probability - found[n].probability) < 1e-9 for n in kept)


def test_readmission_risk_without_earlier_visits(spark):
    one = raw_frame(spark, "encounters", [visit(1, "a", "2026-01-01", "2026-01-02")])
    assert [tuple(r) for r in readmission.readmission_risk(one).collect()] == [("v1", "a", False, 0.5)]
    assert readmission.readmission_risk(raw_frame(spark, "encounters", [])).count() == 0


def test_allergy_alerts_take_names_literally(spark):
    def allergy(agent, when, system="rxNORM"):
        return {"patient_id": "a", "agent": agent, "recorded_date": when, "code_system": system}

    allergies = [
        allergy(" Aspirin ", D(2020, 1, 2)), allergy("aspirin", D(2021, 1, 1)), allergy("  ", D(2000, 1, 1)),
        allergy("a%n", D(2000, 1, 1)), allergy("Chew", D(2000, 1, 1), "SNOMED-CT"),
    ]
    drugs = [
        drug("a", 1, "2020-01-01 23:59:59", text="ASPIRIN 81"), drug("a", 1, "2020-01-02", text="Chewable ASPIRIN 81"),
        drug("b", 1, "2020-01-02", text="aspirin"),
    ]
    found = X.allergy_alerts(raw_frame(spark, "allergies", allergies * 2), raw_frame(spark, "medications", drugs * 2))
    assert [(r.patient_id, r.medication, r.agent) for r in found.collect()] == [("a", "Chewable ASPIRIN 81", "aspirin")]


def test_audit_sets_rows_aside(spark, tmp_path):
    tables = {
        "patients": [{"patient_id": "a", "birth_date": D(2000, 1, 1), "death_date": D(1999, 1, 1)}] * 2,
        "encounters": [visit(1, "a", "2020-01-02", "2020-01-01"), visit(2, "x", "2020-01-01", None)],
        "conditions": [
            {"patient_id": "b", "encounter_id": "v1", "code": 1},
            {"patient_id": "a", "encounter_id": "v9", "code": 1},
            {"patient_id": "a", "encounter_id": None, "code": 1},
        ],
    }
    write_all(spark, f"{tmp_path}/raw", tables)
    found = jobs.record_integrity_audit(spark, f"{tmp_path}/raw", store=f"{tmp_path}/store").collect()
    assert len(found) == 19
    assert {(r.table_name, r.problem): r.n for r in found if r.n} == {
        ("patients", "ends_before_start"): 2,
        ("encounters", "ends_before_start"): 1,
        ("encounters", "unknown_patient"): 1,
        ("conditions", "unknown_patient"): 1,
        ("conditions", "other_patient"): 1,
        ("conditions", "unknown_visit"): 1,
    }
    aside = read_table(spark, f"{tmp_path}/store", "quarantine").where("problem = 'unknown_visit'").collect()
    assert [json.loads(r.record)["encounter_id"] for r in aside] == ["v9"]


def test_summary_counts_repeats_once(spark):
    tables = {t: [] for t in TABLES} | {
        "patients": [{"patient_id": "a"}, {"patient_id": "a", "death_date": D(2020, 1, 1)}, {"patient_id": "b"}],
        "encounters": [visit(1, "a", "2020-01-01", None), visit(2, "a", "2021-01-01", None), visit(3, "z", "2021-01-01", None)],
        "medications": [drug("a", 1, "2020-01-01"), drug("a", 2, "2020-01-01", "2020-02-01")],
    }
    frames = {t: raw_frame(spark, t, rows * 2) for t, rows in tables.items()}
    rows = {r.patient_id: r for r in X.patient_summary(frames).collect()}
    assert set(rows) == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert (a.died, a.visits, a.visit_fees, a.ongoing_medications) == (True, 2, M("21.00"), 1)
    assert a.latest_visit.year == 2021
    assert (b.died, b.visits, b.visit_fees, b.latest_visit, b.allergies) == (False, 0, 0, None, 0)


def test_catalogue_keeps_inner_brackets(spark):
    texts = [" Infection (viral) of ear (disorder)", "Infection", "Infection  ", "A (b) c", "(x)", "a (b (c))"]
    rows = [{"patient_id": "p", "code": i, "description": text} for i, text in enumerate(texts)]
    found = X.condition_catalogue(raw_frame(spark, "conditions", rows)).collect()
    assert {(r.concept, r.tag): r.codes for r in found} == {
        ("Infection (viral) of ear", "disorder"): [0],
        ("Infection", ""): [1, 2],
        ("A (b) c", ""): [3],
        ("", "x"): [4],
        ("a (b", "c)"): [5],
    }


@pytest.mark.parametrize("header", [True, False])
def test_csv_fields_survive(spark, tmp_path, header):
    texts = ['a "quoted", one', "two\nlines\r\nhere", "  outer  ", "Ünï\\cödé", '"', None]
    names = [f.name for f in raw_frame(spark, "conditions", []).schema]
    head = ",".join(f"other{i}" for i in range(len(names))) + "\n" if header else ""

    def field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    lines = [f"2020-01-0{i + 1},,p,,s,{i},{field(text)}\n" for i, text in enumerate(texts)]
    path = tmp_path / "conditions.csv"
    path.write_bytes((head + "".join(lines)).encode())
    rows = read_raw(spark, str(path), "conditions", header=header).orderBy("code").collect()
    assert [r.description for r in rows] == texts
    assert rows[0].onset_date == D(2020, 1, 1) and rows[0].encounter_id is None


def test_csv_exports_are_kept_and_described(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    for table in TABLES:
        names = raw_frame(spark, table, []).columns
        extra = ["ward"] if table == "conditions" else []
        rows = ["2020-01-01,,p,,s,7,Cold (disorder),w1\n"] if table == "conditions" else []
        (folder / f"{table}.csv").write_text(",".join(names + extra) + "\n" + "".join(rows))
    found = jobs.load_csv_exports(spark, str(folder), store=f"{tmp_path}/store").where("table_name = 'conditions'")
    got = {r.column_name: (r.n, r.filled, r.smallest, r.largest) for r in found.collect()}
    assert got["code"] == (1, 1, "7", "7") and got["tag"] == (1, 1, "disorder", "disorder")
    assert got["resolved_date"] == (1, 0, None, None) and got["ward"] == (1, 1, "w1", "w1")
    assert read_table(spark, f"{tmp_path}/store", "conditions").first().concept == "Cold"
    (folder / "allergies.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="allergies"):
        jobs.load_csv_exports(spark, str(folder), store=f"{tmp_path}/other")


def test_ranks_equal_a_plain_sort(spark):
    values = [f"{i % 700:04}" for i in range(1000)] + ["", "é", "😀", None]
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "v string, w int")
    counts = {v: values.count(v) for v in values if v is not None}
    want = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    got = value_counts(df, "v").orderBy("rank").collect()
    assert [(r.value, r.n, r["rank"]) for r in got] == [(v, n, i + 1) for i, (v, n) in enumerate(want)]
    pairs = value_combinations(df, ["w", "v"]).orderBy("rank").collect()
    assert [r["rank"] for r in pairs] == list(range(1, len(pairs) + 1))
    assert [(-r.n, r["values"]) for r in pairs] == sorted((-r.n, r["values"]) for r in pairs)
    assert value_counts(df.limit(0), "v").count() == 0


def test_nested_dashboards(spark, tmp_path):
    write_all(spark, str(tmp_path), {"patients": [{"patient_id": "a", "birth_date": D(2000, 1, 1), "income": 10, "race": 'x"y'}]})
    documents = {r.dashboard: json.loads(r.document) for r in jobs.dashboard_document(spark, str(tmp_path)).collect()}
    assert set(documents) == {"patients", "conditions", "encounters", "allergies"}
    patients = documents["patients"]
    assert patients["kpis"]["total_patients"] == 1 and patients["kpis"]["median_family_income"] == 10
    assert patients["kpis"]["gender_balance_ratio"] is None
    assert patients["advanced_metrics"]["demographic_entropy"][0]["race"] == 'x"y'
    assert documents["conditions"]["metrics"]["top_active_disorders"] == []
    assert documents["allergies"]["kpis"]["allergy_risk_stratification"] == []
