"""Population surveillance, histories and research extracts on small hand-made records."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caregrid.operators import extracts, surveillance
from caregrid.plans import jobs
from tests.rawdata import D, M, raw_frame, ts, write_all


def stay(n, start, end, kind="inpatient", hospital="h"):
    return {"encounter_id": f"v{n}", "patient_id": "a", "start_ts": ts(start), "end_ts": end and ts(end),
            "encounter_type": kind, "hospital_id": hospital}


def case(patient, code, onset, **other):
    return {"patient_id": patient, "code": code, "onset_date": D.fromisoformat(onset), "description": "x (disorder)", **other}


def test_census_counts_nights_and_keeps_its_balance(spark):
    rows = [
        stay(1, "2026-06-20 10:00", "2026-06-23 00:00"),  # overnight until midnight, discharged on the 23rd
        stay(2, "2026-06-21 08:00", "2026-06-21 20:00", "INPATIENT"),
        stay(3, "2026-06-27 08:00", None),
        stay(4, "2026-06-22", "2026-06-21"),  # ends before it starts
        stay(5, "2026-06-22", None, "wellness"),
        stay(6, "2026-06-30", None),  # not before the as-of date
    ]
    found = surveillance.hospital_census(raw_frame(spark, "encounters", rows + rows), D(2026, 6, 30))
    got = {r.day.day: (r.admitted, r.discharged, r.overnight) for r in found.collect()}
    assert got == {20: (1, 0, 1), 21: (1, 1, 1), 22: (0, 0, 1), 23: (0, 1, 0), 27: (1, 0, 1), 28: (0, 0, 1), 29: (0, 0, 1)}


def test_outbreaks_need_more_than_two_deviations(spark):
    people = [{"patient_id": f"p{i}", "county": county} for i in range(40) for county in ("Kent", "York")]

    def weeks(code, *numbers):
        first = D(2024, 1, 1).toordinal()
        return [case(f"p{i}", code, D.fromordinal(first + 7 * w + i % 7).isoformat()) for w, n in enumerate(numbers) for i in range(n)]

    # Weeks of 0 and 2 cases: mean 1 and variance 4/3 in three of the weeks before, so 3 cases fall short and 4 don't.
    rows = weeks(1, 0, 1, 2, 3) + weeks(2, 0, 1, 2, 4) + weeks(3, 2, 2, 2, 2) + weeks(4, 0, 0, 0, 3)
    frames = raw_frame(spark, "conditions", rows + rows + [case("stranger", 4, "2024-01-22")]), raw_frame(spark, "patients", people)
    found = surveillance.outbreak_alerts(*frames, baseline=3).collect()
    assert {(r.county, r.code, r.week, r.cases, r.expected) for r in found} == {
        ("Kent", 2, D(2024, 1, 22), 4, 1.0), ("Kent", 4, D(2024, 1, 22), 3, 0.0)
    }  # 3 cases after 0, 1 and 2 are exactly the mean and two deviations
    with pytest.raises(ValueError):
        surveillance.outbreak_alerts(*frames, baseline=1)


def test_side_effects_compare_first_dates_within_both_limits(spark):
    taken = [{"patient_id": p, "medication_code": 7, "start_ts": ts(day)} for p in "abcdef" for day in ("2020-03-01 23:59", "2021-01-01")]
    began = [case("a", 1, "2020-03-11"), case("b", 1, "2020-02-20"), case("c", 1, "2020-03-12"), case("d", 1, "2020-03-01"),
             case("e", 1, "2020-03-02"), case("e", 1, "2020-05-01"), case("f", 2, "2020-03-02")]
    frames = raw_frame(spark, "medications", taken), raw_frame(spark, "conditions", began + began)
    found = surveillance.side_effect_signals(*frames, days=10).collect()
    assert {tuple(r) for r in found} == {(7, 1, 2, 1, 2.0), (7, 2, 1, 0, None)}


def test_survival_follows_deaths_and_the_people_still_at_risk(spark):
    deaths = {"a": D(2026, 1, 11), "b": D(2026, 1, 21), "c": None, "d": D(2026, 7, 5), "e": D(2025, 1, 1)}
    people = [{"patient_id": p, "death_date": day} for p, day in deaths.items()]
    rows = [case(p, 1, "2026-01-01") for p in "abde"] + [case("c", 1, "2026-01-16"), case("c", 1, "2026-02-01"), case("x", 1, "2026-01-01"), case("e", 2, "2026-01-01")]
    frames = raw_frame(spark, "conditions", rows), raw_frame(spark, "patients", people + people)
    found = surveillance.survival_after_diagnosis(*frames, D(2026, 1, 31)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [(1, 0, 4, 0), (1, 10, 4, 1), (1, 20, 2, 1)]
    assert [r.survival for r in found] == [1.0, 0.75, 0.375]


def test_pathways_are_whole_and_shares_add_up(spark):
    def drug(patient, code, day, treats="5"):
        return {"patient_id": patient, "medication_code": code, "start_ts": ts(f"2020-01-{day:02}"), "condition_code": treats}

    rows = [drug("a", 2, 1), drug("a", 1, 2), drug("a", 2, 3), drug("b", 1, 2), drug("b", 2, 1), drug("c", 2, 1), drug("c", 1, 1),
            drug("d", 1, 1, "x"), drug("d", 1, 1, None)]
    found = surveillance.treatment_pathways(jobs.T.clean_medications(raw_frame(spark, "medications", rows + rows))).collect()
    assert {(tuple(r.pathway), r.patients, round(r.share, 6)) for r in found} == {((2, 1), 2, 66.666667), ((1, 2), 1, 33.333333)}


def histories(spark, folder):
    """Made-up records: a visit of another person, an unknown visit, and rows that repeat."""
    visit = {**stay(1, "2020-01-01 23:00", None), "total_fee": M("10.50")}
    write_all(spark, folder, {
        "patients": [{"patient_id": "a", "first_name": 'An"na12\n'}, {"patient_id": "b"}] * 2,
        "encounters": [visit, visit, {**stay(2, "2020-02-01", "2020-02-02"), "patient_id": "b"}],
        "conditions": [case("a", 1, "2020-01-01", encounter_id=v) for v in ("v1", "v1", "v2", None)] + [case("x", 1, "2020-01-01")],
        "allergies": [{"patient_id": "a", "agent_code": 3, "encounter_id": "v9"}],
    })
    return {r.patient_id: json.loads(r.history) for r in jobs.patient_histories(spark, folder, out_dir=f"{folder}/out").collect()}


def test_histories_nest_records_in_their_own_visits(spark, tmp_path):
    found = histories(spark, str(tmp_path))
    assert set(found) == {"a", "b"}
    a, b = found["a"], found["b"]
    (visit,) = a["visits"]
    assert visit["start_ts"] == "2020-01-01T23:00:00.000000Z" and visit["end_ts"] == "2026-06-30T00:00:00.000000Z"
    assert visit["total_fee"] == 10.5 and [c["onset_date"] for c in visit["conditions"]] == ["2020-01-01"]
    assert visit["medications"] == visit["procedures"] == visit["allergies"] == []
    assert sorted(str(c.get("encounter_id")) for c in a["other"]["conditions"]) == ["None", "v2"]
    assert [x["agent_code"] for x in a["other"]["allergies"]] == [3]
    assert len(a["person"]) == 1 and a["person"][0]["first_name"] == 'An"na12\n'
    assert b["other"] == {name: [] for name in extracts.RECORDED} and b["visits"][0]["conditions"] == []


def test_histories_keep_every_distinct_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = [json.loads(r.history) for r in jobs.patient_histories(spark, folder).collect()]
    known = jobs.raw(spark, folder, "patients").select("patient_id").distinct()
    assert len(documents) == known.count()
    for name in extracts.RECORDED:
        rows = jobs.CLEANERS[name](spark, folder, jobs.AS_OF).join(known, "patient_id", "left_semi").distinct().count()
        assert rows == sum(len(d["other"][name]) + sum(len(v[name]) for v in d["visits"]) for d in documents)


def people_with_traits():
    groups = [("M", "White", "MA", 3), ("M", "asian", "MA", 1), ("M", "black", "MA", 1), ("M", "black", "NY", 1), ("M", None, "TX", 1), ("F", "white", "MA", 1)]
    return [
        {"patient_id": f"{g}{r}{s}{i}", "gender": g, "race": r, "state": s, "birth_date": D(1980, 1, 1)}
        for g, r, s, n in groups for i in range(n)
    ]


def test_extract_hides_traits_step_by_step(spark):
    old = {"patient_id": "old", "gender": "F", "race": "white", "state": "MA", "birth_date": D(1900, 1, 1)}
    people = raw_frame(spark, "patients", [*people_with_traits(), old, old])
    rest = raw_frame(spark, "conditions", [case("MWhiteMA0", c, "2020-01-01") for c in (9, 1, 9)]), raw_frame(spark, "medications", [])
    found = extracts.research_extract(people, *rest, b"made up for this test", D(2026, 6, 30), k=2).collect()
    traits = Counter((r.age_band, r.gender, r.race, r.state) for r in found)
    assert traits == {("40-49", "M", "white", "MA"): 3, ("40-49", "M", None, "MA"): 2, ("40-49", "M", None, None): 2}
    assert sorted(r.conditions for r in found)[-1] == [1, 9] and all(r.medications == [] for r in found)
    assert len({r.person for r in found}) == len(found)


def test_extract_never_shows_the_secret_and_links_only_with_it(spark, data_root):
    folder, secret = f"{data_root}/sf0.001", b"made-up-secret"
    first = jobs.research_extract(spark, folder, secret)
    assert "made-up-secret" not in first._jdf.queryExecution().toString()
    names = {r.person for r in first.select("person").collect()}
    assert names == {r.person for r in jobs.research_extract(spark, folder, secret).select("person").collect()}
    assert names.isdisjoint(r.person for r in jobs.research_extract(spark, folder).select("person").collect())
    shared = first.groupBy(*extracts.TRAITS).count().agg(F.min("count")).first()[0]
    assert shared is None or shared >= 5


def test_overdue_people_have_no_recent_or_planned_visit(spark):
    people = [{"patient_id": p, "death_date": D(2020, 1, 1) if p == "dead" else None} for p in ("late", "never", "planned", "edge", "dead", "new")]
    rows = [case(p["patient_id"], c, "2026-04-01") for p in people[:5] for c in (2, 1)] + [case("new", 1, "2026-04-02")]
    visits = [("late", "2025-06-29 23:59:59"), ("edge", "2025-06-30"), ("planned", "2027-01-01"), ("planned", "2020-01-01")]
    visits = raw_frame(spark, "encounters", [{"patient_id": p, "start_ts": ts(at)} for p, at in visits])
    found = surveillance.overdue_follow_ups(
        raw_frame(spark, "patients", people), jobs.T.clean_conditions(raw_frame(spark, "conditions", rows)), visits, D(2026, 6, 30)
    )
    assert {(r.patient_id, tuple(r.conditions), r.last_visit is None) for r in found.collect()} == {
        ("late", (1, 2), False), ("never", (1, 2), True)
    }
