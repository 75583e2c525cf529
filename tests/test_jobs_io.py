"""Load, refresh, export and streaming jobs: round trips, reruns and restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caregrid.plans import jobs
from caregrid.sources.store import read_table
from caregrid.streaming import visits as S
from tests.rawdata import M, raw_frame, ts, write_all


def _fresh(base: str) -> str:
    return tempfile.mkdtemp(prefix="run-", dir=base)


def test_refresh_twice_gives_same_tables(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    store = _fresh(scratch_dir)
    first = {r["table_name"]: r["n"] for r in jobs.refresh_cleaned_tables(spark, raw_dir, store=store).collect()}
    snap = sorted(map(tuple, read_table(spark, store, "conditions").collect()), key=repr)
    again = {r["table_name"]: r["n"] for r in jobs.refresh_cleaned_tables(spark, raw_dir, store=store).collect()}
    assert first == again
    for table, n in first.items():
        assert n == jobs.raw(spark, raw_dir, table).count()
    assert sorted(map(tuple, read_table(spark, store, "conditions").collect()), key=repr) == snap


def test_load_job_reads_back_cleaned_rows(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    store = _fresh(scratch_dir)
    loaded = jobs.load_patients(spark, raw_dir, store=store)
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(
        map(tuple, jobs.patients(spark, raw_dir).collect()), key=repr)
    assert read_table(spark, store, "patients").count() == loaded.count()


def test_export_records_round_trip(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    out = jobs.export_patient_records(spark, raw_dir, os.path.join(_fresh(scratch_dir), "export"))
    cleaned = jobs.patients(spark, raw_dir)
    want = sorted(
        (json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True, default=str)
         for r in cleaned.collect())
    )
    got = sorted(json.dumps(json.loads(r["record"]), sort_keys=True) for r in out.collect())
    assert got == want
    assert out.filter(F.col("patient_id").isNull()).count() == 0


def _visit(i: int, start: str, hospital: str = "h1", patient: str = "p1", fee: str = "10.00") -> dict:
    return {"encounter_id": f"e{i}", "start_ts": ts(start), "patient_id": patient, "hospital_id": hospital,
            "reason_code": 1, "base_fee": M(fee), "total_fee": M(fee)}


def test_stream_ingest_survives_restart_and_late_repeats(spark, scratch_dir):
    base = _fresh(scratch_dir)
    source = os.path.join(base, "exports")
    store = os.path.join(base, "store")
    # Made-up visits in three export files; the third repeats e1 and adds a late row.
    batches = [
        [_visit(1, "2024-01-05T10:00:00"), _visit(2, "2024-02-05T10:00:00", patient=None)],
        [_visit(3, "2024-03-05T10:00:00"), _visit(3, "2024-03-05T10:00:00")],
        [_visit(1, "2024-01-05T10:00:00"), _visit(4, "2023-12-31T23:59:59", hospital="h2")],
    ]
    for i, rows in enumerate(batches[:2]):
        raw_frame(spark, "encounters", rows).coalesce(1).write.parquet(f"{source}/part{i}")
    first = S.ingest_encounters(spark, f"{source}/*", store=store)
    assert sorted(r["encounter_id"] for r in first.collect()) == ["e1", "e2", "e3"]
    early = S.monthly_visits(spark, f"{source}/*", store=store)
    assert {(str(r["month"]), r["hospital_id"]): r["patients"] for r in early.collect()} == {
        ("2024-01-01", "h1"): 1, ("2024-02-01", "h1"): 0, ("2024-03-01", "h1"): 1}
    raw_frame(spark, "encounters", batches[2]).coalesce(1).write.parquet(f"{source}/part2")
    second = S.ingest_encounters(spark, f"{source}/*", store=store)
    assert sorted(r["encounter_id"] for r in second.collect()) == ["e1", "e2", "e3", "e4"]
    assert second.columns[:3] == ["encounter_id", "start_ts", "end_ts"]

    totals = S.monthly_visits(spark, f"{source}/*", store=store)
    got = {(str(r["month"]), r["hospital_id"]): (r["visits"], r["patients"], float(r["revenue"]))
           for r in totals.collect()}
    assert got == {
        ("2024-01-01", "h1"): (2, 1, 20.0),
        ("2024-02-01", "h1"): (1, 0, 10.0),
        ("2024-03-01", "h1"): (2, 1, 20.0),
        ("2023-12-01", "h2"): (1, 1, 10.0),
    }


def _files(folder: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize("job", [S.monthly_visits, S.ingest_encounters])
def test_streams_write_few_files_however_many_months(spark, scratch_dir, job):
    base = _fresh(scratch_dir)
    # Made-up visits in 60 months; the second file repeats them.
    rows = [_visit(i, f"{2015 + i // 12}-{i % 12 + 1:02d}-05T10:00:00") for i in range(60)]
    for part in range(2):
        raw_frame(spark, "encounters", rows).coalesce(1).write.parquet(f"{base}/exports/part{part}")
    found = job(spark, f"{base}/exports/*", store=f"{base}/store", files_per_batch=1)
    assert found.count() == 60
    assert _files(f"{base}/store") < 60
    if job is S.monthly_visits:
        assert {(r.visits, r.patients) for r in found.collect()} == {(2, 1)}


def test_stream_jobs_match_batch_on_test_tables(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "sf0.001")
    store = _fresh(scratch_dir)
    ingested = jobs.stream_encounter_ingest(spark, raw_dir, store=store)
    batch = jobs.encounters(spark, raw_dir).dropDuplicates(["encounter_id"])
    assert sorted(map(tuple, ingested.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    totals = jobs.stream_monthly_visits(spark, raw_dir, store=store)
    e = jobs.raw(spark, raw_dir, "encounters")
    want = e.groupBy(F.trunc(F.to_date("start_ts"), "month").alias("month"), "hospital_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients"),
        F.sum("total_fee").cast("decimal(28,2)").alias("revenue"))
    assert sorted(map(tuple, totals.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_empty_tables_do_not_fail(spark, scratch_dir):
    raw_dir = _fresh(scratch_dir)
    write_all(spark, raw_dir, {})
    assert {r["table_name"]: r["n"] for r in jobs.table_counts(spark, raw_dir).collect()} == {
        "patients": 0, "procedures": 0, "encounters": 0}
    for name in ("patient_headline_kpis", "condition_kpis", "allergy_kpis", "recent_visit_finance",
                 "income_inequality_index", "mortality_by_income", "survival_curve", "kpi_history"):
        getattr(jobs, name)(spark, raw_dir).collect()
    curve = jobs.survival_curve(spark, raw_dir).collect()
    assert len(curve) == 34 and {(r["at_risk"], r["deaths"], r["survival"]) for r in curve} == {(0, 0, 1.0)}
    assert {(r["male_pct"], r["female_pct"]) for r in jobs.survival_by_gender(spark, raw_dir).collect()} == {(100.0, 100.0)}
    assert jobs.condition_kpis(spark, raw_dir).first()["unique_conditions"] == 0


def test_reports_from_the_store_equal_reports_from_raw(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    store = _fresh(scratch_dir)
    jobs.refresh_cleaned_tables(spark, raw_dir, store=store).collect()
    for name in ("allergies_dashboard", "executive_overview", "dashboard_ranked_cuts"):
        from_raw = sorted(map(tuple, getattr(jobs, name)(spark, raw_dir).collect()), key=repr)
        from_store = sorted(map(tuple, getattr(jobs, name)(spark, raw_dir, store=store).collect()), key=repr)
        assert from_store == from_raw, name


def test_refresh_drops_cached_copies_of_old_tables(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    store = _fresh(scratch_dir)
    jobs.load_allergies(spark, raw_dir, store=store)
    cached = read_table(spark, store, "allergies", cache=True)
    assert cached.count() > 0 and cached.is_cached
    jobs.refresh_cleaned_tables(spark, raw_dir, store=store).collect()
    assert not cached.is_cached


def test_continuous_ingest_can_be_stopped_and_resumed(spark, scratch_dir):
    base = _fresh(scratch_dir)
    source, store = os.path.join(base, "exports"), os.path.join(base, "store")
    # Made-up visits for the test.
    raw_frame(spark, "encounters", [_visit(1, "2024-05-01T08:00:00"), _visit(2, "2024-05-02T08:00:00")]) \
        .coalesce(1).write.parquet(f"{source}/part0")
    query = S.ingest_encounters(spark, f"{source}/*", store=store, once=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    raw_frame(spark, "encounters", [_visit(2, "2024-05-02T08:00:00"), _visit(3, "2024-06-01T08:00:00")]) \
        .coalesce(1).write.parquet(f"{source}/part1")
    table = S.ingest_encounters(spark, f"{source}/*", store=store)
    assert sorted(r["encounter_id"] for r in table.collect()) == ["e1", "e2", "e3"]


def test_ingest_closes_open_visits_at_the_date_of_each_run(spark, data_root, scratch_dir):
    raw_dir, store = os.path.join(data_root, "sf0.001"), _fresh(scratch_dir)
    for as_of in ("2026-06-30", "2026-09-30"):
        got = jobs.stream_encounter_ingest(spark, raw_dir, as_of, store).select("encounter_id", "end_ts")
        expected = jobs.encounters(spark, raw_dir, as_of).select("encounter_id", "end_ts").distinct()
        assert got.count() == expected.count()
        assert got.exceptAll(expected).isEmpty()
