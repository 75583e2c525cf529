"""Cleaning rules on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt

from caregrid.operators import cleaning as T
from tests.rawdata import D, raw_frame, ts


def test_patient_rules(spark):
    # Made-up people for the test.
    rows = [
        {"patient_id": "a", "first_name": "Vera56", "middle_name": "Lee12", "last_name": "Ko1va2",
         "gender": "M", "salutation": "Dr.", "postal_code": "1234"},
        {"patient_id": "b", "first_name": "Ann", "gender": None, "postal_code": "12345-6789",
         "passport": "pp-1", "doctorate": "PhD", "marital_status": "S"},
        {"patient_id": "c", "first_name": "Óscar7", "gender": "F", "postal_code": None},
    ]
    out = {r["patient_id"]: r for r in T.clean_patients(raw_frame(spark, "patients", rows)).collect()}
    assert out["a"]["first_name"] == "Vera" and out["a"]["middle_name"] == "Lee"
    assert out["a"]["last_name"] == "Ko1va" and out["a"]["salutation"] == "Mr."
    assert out["a"]["postal_code"] == "01234"
    assert out["a"]["passport"] == "N/A" and out["a"]["doctorate"] == "No doctorate"
    assert out["a"]["marital_status"] == "Unknown"
    assert out["b"]["salutation"] == "Ms." and out["b"]["postal_code"] == "12345-6789"
    assert out["b"]["middle_name"] == "N/A" and out["b"]["doctorate"] == "PhD"
    assert out["c"]["first_name"] == "Óscar" and out["c"]["postal_code"] is None
    assert "maiden_name" not in out["a"] and "lifetime_expenses" not in out["a"]


def test_condition_concept_and_tag(spark):
    descriptions = {
        "Acute joint lesion (finding)": ("Acute joint lesion", "finding"),
        "A (left side) of B (disorder)": ("A", "left side) of B (disorder"),
        "A (disorder)  ": ("A", ""),
        "A": ("", ""),
        "  Spaced  (  disorder )": ("Spaced", "disorder"),
    }
    rows = [{"description": d, "code": i} for i, d in enumerate(descriptions)]
    out = T.clean_conditions(raw_frame(spark, "conditions", rows)).orderBy("code").collect()
    assert [(r["concept"], r["tag"]) for r in out] == list(descriptions.values())


def test_condition_event_view(spark):
    rows = [
        {"description": "A (left side) of B (disorder)", "resolved_date": D(2020, 1, 2), "code": 1},
        {"description": "A (finding)  ", "code": 2},
    ]
    out = T.condition_events(raw_frame(spark, "conditions", rows)).orderBy("code").collect()
    assert (out[0]["event_description"], out[0]["event_type"], out[0]["event_end"]) == (
        "A ", "left side) of B (disorder", "2020-01-02")
    assert (out[1]["event_description"], out[1]["event_type"], out[1]["event_end"]) == (None, None, "Undergoing")


def test_allergy_codes_and_severity(spark):
    rows = [
        {"severity": "MILD", "reaction_code": "9000000000", "symptom_code": "+5", "agent_code": 1},
        {"severity": "moderate ", "reaction_code": "n/a", "symptom_code": " 5", "agent_code": 2},
        {"severity": "severe", "reaction_code": "99999999999999999999", "symptom_code": "", "agent_code": 3},
    ]
    out = T.clean_allergies(raw_frame(spark, "allergies", rows)).orderBy("agent_code").collect()
    assert [r["severity"] for r in out] == ["Mild", "Moderate ", "Severe"]
    assert [r["reaction_code"] for r in out] == [9000000000, None, None]
    assert [r["symptom_code"] for r in out] == [5, None, None]


def test_encounter_open_visit_closes_at_as_of(spark):
    rows = [
        {"encounter_id": "e1", "start_ts": ts("2026-06-29T10:00:00"), "end_ts": None},
        {"encounter_id": "e2", "start_ts": ts("2026-07-02T10:00:00"), "end_ts": None},
    ]
    out = T.clean_encounters(raw_frame(spark, "encounters", rows), dt.date(2026, 6, 30)).orderBy("encounter_id")
    ends = [r["end_ts"].replace(tzinfo=None) for r in out.collect()]
    assert ends == [dt.datetime(2026, 6, 30), dt.datetime(2026, 6, 30)]


def test_local_time_labels(spark):
    rows = [{"encounter_id": "e", "start_ts": ts("2020-01-01T23:00:00"), "end_ts": None,
             "medication_code": 7}]
    enc = T.encounter_local_times(raw_frame(spark, "encounters", rows)).first()
    assert enc["start_local"] == "2020-01-02T04:30:00Z" and enc["end_local"] is None
    med = T.medication_local_times(raw_frame(spark, "medications", rows)).first()
    assert med["start_local"] == "2020-01-02T04:30:00" and med["end_local"] is None


def test_last_paren_parse_keeps_inner_brackets_in_the_concept(spark):
    rows = [
        {"description": "Infection (viral) of ear (disorder)", "code": 1},
        {"description": "Acute joint lesion (finding)", "code": 2},
        {"description": "No tag here", "code": 3},
    ]
    out = T.clean_conditions(raw_frame(spark, "conditions", rows), parse="last_paren").orderBy("code").collect()
    assert [(r["concept"], r["tag"]) for r in out] == [
        ("Infection (viral) of ear", "disorder"), ("Acute joint lesion", "finding"), ("", "")]
    default = T.clean_conditions(raw_frame(spark, "conditions", rows[:1])).first()
    assert (default["concept"], default["tag"]) == ("Infection", "viral) of ear (disorder")
