"""Worked examples and brute-force checks for measures SQL cannot state simply."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caregrid.operators import conditions as CO
from caregrid.operators import patients as P
from caregrid.plans import jobs
from tests.rawdata import D, raw_frame


def _patients(spark, rows):
    from caregrid.operators.cleaning import clean_patients

    return clean_patients(raw_frame(spark, "patients", rows))


def test_gini_worked_examples(spark):
    incomes = [60000, 20000, 20000, 10000, 40000, 30000]
    p = _patients(spark, [{"patient_id": str(i), "income": x} for i, x in enumerate(incomes)])
    r = P.income_inequality_index(p).first()
    assert r["gini"] == pytest.approx(0.296296, abs=1e-6)
    assert r["gini_dense_rank"] == pytest.approx(0.018519, abs=1e-6)
    equal = _patients(spark, [{"patient_id": str(i), "income": 5} for i in range(4)])
    r = P.income_inequality_index(equal).first()
    assert r["gini"] == pytest.approx(0.0) and r["gini_dense_rank"] == pytest.approx(-0.75)
    none = _patients(spark, [{"patient_id": "x", "income": None}])
    r = P.income_inequality_index(none).first()
    assert r["gini"] is None and r["gini_dense_rank"] is None


def test_gini_matches_pairwise_definition(spark, data_root):
    p = jobs.patients(spark, os.path.join(data_root, "sf0.01"))
    x = np.array([r[0] for r in p.select("income").dropna().collect()], dtype=float)
    want = np.abs(x[:, None] - x[None, :]).sum() / (2 * len(x) * x.sum())
    assert P.income_inequality_index(p).first()["gini"] == pytest.approx(want, rel=1e-9)


def test_median_is_an_observed_value_near_the_middle(spark, data_root):
    for ds in ("sf0.01", "odd"):
        p = jobs.patients(spark, os.path.join(data_root, ds))
        vals = sorted(r[0] for r in p.filter("death_date IS NULL AND income IS NOT NULL").select("income").collect())
        got = P.median_family_income(p).first()[0]
        m = len(vals)
        target = math.ceil(m / 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == got]
        assert positions and min(abs(r - target) for r in positions) <= max(1, math.ceil(m / 10000))
    tiny = _patients(spark, [{"patient_id": str(i), "income": v} for i, v in enumerate([10, 20, 30, 40])])
    assert P.median_family_income(tiny).first()[0] == 20


def _age(birth, death, as_of=pd.Timestamp("2026-06-30")):
    end = death if not pd.isna(death) else as_of
    return int((end - birth).days / 365.25)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_survival_curve_brute_force(spark, data_root, dataset):
    p = jobs.patients(spark, os.path.join(data_root, dataset))
    got = {(r["gender"], r["age_bin"]): r for r in P.survival_curve(p).collect()}
    df = p.select("birth_date", "death_date", "gender").toPandas()
    df = df[df.birth_date.notna()]
    df["birth_date"] = pd.to_datetime(df.birth_date)
    df["death_date"] = pd.to_datetime(df.death_date)
    df["age"] = [_age(b, d) for b, d in zip(df.birth_date, df.death_date)]
    assert len(got) == 34
    for g in ("M", "F"):
        sub = df[df.gender == g]
        prev = 1.0
        for b in range(5, 90, 5):
            at_risk = int((sub.age >= b).sum())
            deaths = int(((sub.death_date.notna()) & (sub.age > b - 5) & (sub.age <= b)).sum())
            step = math.floor((1 - deaths / max(at_risk, 1)) * 100 + 0.5) / 100
            prev = math.floor(prev * step * 1000 + 0.5) / 1000
            row = got[(g, b)]
            assert (row["at_risk"], row["deaths"]) == (at_risk, deaths)
            assert row["survival"] == pytest.approx(prev, abs=1e-12)


def test_mortality_trend_example(spark):
    # Made-up cohort: six people exposed in 2020, one of whom dies that year.
    rows = [{"patient_id": str(i), "birth_date": D(1990, 1, 1)} for i in range(5)]
    rows.append({"patient_id": "d", "birth_date": D(1990, 1, 1), "death_date": D(2020, 5, 1)})
    out = {r["year"]: r["value"] for r in P.mortality_rate_trend(_patients(spark, rows), "2026-06-30").collect()}
    assert out[2020] == 16.67 and out[2021] == 0.0 and len(out) == 10


def test_recurrence_gap_example(spark):
    from caregrid.operators.cleaning import clean_conditions

    rows = [
        {"patient_id": "p", "description": "Flu (disorder)", "onset_date": D(2023, 1, 1), "resolved_date": D(2023, 1, 11)},
        {"patient_id": "p", "description": "Flu (disorder)", "onset_date": D(2023, 3, 1)},
    ]
    c = clean_conditions(raw_frame(spark, "conditions", rows))
    assert [tuple(r) for r in CO.recurrence_gap(c).collect()] == [("Flu", 49)]


def test_bucketed_transitions_equal_plain_self_join(spark, data_root):
    for ds in ("sf0.01", "odd"):
        c = jobs.conditions(spark, os.path.join(data_root, ds))
        for max_days in (365, 30):
            got = {(r["src"], r["dst"]): r["n"] for r in CO.disease_transitions(c, max_days).collect()}
            e = c.filter("patient_id IS NOT NULL AND onset_date IS NOT NULL").select(
                "patient_id", "concept", "onset_date").distinct()
            a, b = e.alias("a"), e.alias("b")
            naive = (
                a.join(b, "patient_id")
                .where("a.concept <> b.concept AND datediff(b.onset_date, a.onset_date) BETWEEN 1 AND %d" % max_days)
                .groupBy("a.concept", "b.concept").count().collect()
            )
            assert got == {(r[0], r[1]): r[2] for r in naive}


@pytest.mark.parametrize("damping, tol", [(0.85, 1e-10), (0.99, 1e-5)])
def test_transition_rank_fixed_point(spark, data_root, damping, tol):
    if damping == 0.85:
        edges = CO.disease_transitions(jobs.conditions(spark, os.path.join(data_root, "sf0.001")))
    else:  # a small graph with a cycle, a dead end and a concept that nothing leads to
        links = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "end", 2), ("d", "a", 1)]
        edges = spark.createDataFrame(links, "src string, dst string, n long")
    got = {r["concept"]: r["rank"] for r in CO.transition_rank(edges, damping, tol).collect()}
    e = edges.select("src", "dst", "n").toPandas()
    nodes = sorted(set(e.src) | set(e.dst))
    idx = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    w = np.zeros((size, size))
    for s, d, n in e.itertuples(index=False):
        w[idx[s], idx[d]] += n
    out = w.sum(axis=1)
    dangling = out == 0
    w[~dangling] /= out[~dangling, None]
    # Solve r = (1 - damping)/N + damping (W^T r + sum(r[dangling]) / N) with sum(r) = 1 directly.
    a = np.eye(size) - damping * (w.T + np.outer(np.ones(size), dangling.astype(float)) / size)
    r = np.linalg.solve(a, np.full(size, (1 - damping) / size))
    assert set(got) == set(nodes)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], rel=1e-4)


def test_concept_pair_grid_is_every_ordered_pair(spark, data_root):
    c = jobs.conditions(spark, os.path.join(data_root, "odd"))
    k = c.select("concept").distinct().count()
    grid = CO.concept_pair_grid(c)
    assert grid.count() == k * (k - 1)
    total = c.count()
    sq = sum(r[0] * r[0] for r in c.groupBy("concept").count().select("count").collect())
    assert grid.agg({"n": "sum"}).first()[0] == total * total - sq


def test_results_do_not_depend_on_partitioning(spark, data_root):
    c = jobs.conditions(spark, os.path.join(data_root, "odd"))
    for fn in (CO.top_active_disorders, CO.clinical_gravity, CO.disease_resolution_efficiency, CO.recurrence_gap):
        a = sorted(map(tuple, fn(c).collect()))
        b = sorted(map(tuple, fn(c.repartition(7, "code")).collect()))
        assert a == b


def test_kpi_history_equals_recomputing_each_date(spark, data_root):
    from caregrid.operators import reports as R

    raw_dir = os.path.join(data_root, "sf0.01")
    p, c, e = jobs.patients(spark, raw_dir), jobs.conditions(spark, raw_dir), jobs.encounters(spark, raw_dir)
    hist = {r["kpi"]: r for r in R.kpi_history(p, c, e, "2026-06-30").collect()}
    assert len(hist) == 24
    for period, day in R.history_dates("2026-06-30").items():
        d = F.lit(day)
        if period == "value":
            pp, cc, ee = p, c, e
        else:
            pp = p.filter(F.col("birth_date").isNull() | (F.col("birth_date") <= d)).withColumn(
                "death_date", F.when(F.col("death_date") <= d, F.col("death_date")))
            cc = c.filter(F.col("onset_date").isNull() | (F.col("onset_date") <= d)).withColumn(
                "resolved_date", F.when(F.col("resolved_date") <= d, F.col("resolved_date")))
            open_end = F.greatest(F.to_timestamp(d), F.col("start_ts"))
            ee = e.filter(F.to_date("start_ts") <= d).withColumn(
                "end_ts", F.when(F.to_date("end_ts") > d, open_end).otherwise(F.col("end_ts")))
        want = {r["kpi"]: r["value"] for r in R.kpi_snapshot(pp, cc, ee, day).collect()}
        for kpi, v in want.items():
            got = hist[kpi][period]
            assert (got is None and v is None) or got == pytest.approx(v, rel=1e-9), (period, kpi)


def test_change_ignores_scheduled_visits(spark):
    from caregrid.operators import reports as R

    # Made-up visits: one hour each, on the as-of day, a month before, and scheduled later.
    days = ["2026-06-30"] * 3 + ["2026-05-30"] * 3 + ["2026-09-01"] * 5
    rows = [(f"e{i}", f"{d} 10:00:00", f"{d} 11:00:00") for i, d in enumerate(days)]
    visits = spark.createDataFrame(rows, "id string, start_ts string, end_ts string").selectExpr(
        "id", "CAST(start_ts AS timestamp) AS start_ts", "CAST(end_ts AS timestamp) AS end_ts")
    seen = R.encounters_history(visits, R.history_dates("2026-06-30"))
    hours = "CAST(sum(unix_timestamp(end_ts) - unix_timestamp(start_ts)) / 3600 AS int) AS hours"
    got = {r["period"]: (r["n"], r["hours"]) for r in
           seen.groupBy("period").agg({"id": "count"}).withColumnRenamed("count(id)", "n").join(
               seen.selectExpr("period", "start_ts", "end_ts").groupBy("period").agg(
                   F.expr(hours.split(" AS hours")[0]).alias("hours")), "period").collect()}
    assert got == {"value": (11, 11), "comparable": (6, 6), "prev_week": (3, 3), "prev_month": (3, 3)}
    history = spark.createDataFrame([("total_visit_volume", 9.0, 4.0, 4.0)], "kpi string, value double, comparable double, prev_month double")
    assert R.kpi_change(history).first()["verdict"] == "flat"


def test_approx_monthly_patients_within_tolerance(spark, data_root):
    from caregrid.operators import encounters as E

    e = jobs.encounters(spark, os.path.join(data_root, "sf0.01"))
    approx = {r["month"]: (r["visits"], r["approx_patients"]) for r in E.approx_monthly_patients(e).collect()}
    exact = {r["month"]: (r["visits"], r["unique_patients"]) for r in E.monthly_visit_report(e).collect()}
    assert set(approx) == set(exact)
    for month, (visits, c) in exact.items():
        assert approx[month][0] == visits
        assert abs(approx[month][1] - c) <= 0.10 * c + 2


def test_placeholder_history_and_change_verdicts(spark, data_root):
    from caregrid.operators import reports as R

    raw_dir = os.path.join(data_root, "sf0.001")
    p, c, e = jobs.patients(spark, raw_dir), jobs.conditions(spark, raw_dir), jobs.encounters(spark, raw_dir)
    hist = R.kpi_history(p, c, e, "2026-06-30", method="placeholder").collect()
    assert len(hist) == 24 and {r["method"] for r in hist} == {"placeholder"}
    for r in hist:
        v = r["value"] or 0.0
        assert r["prev_year"] == pytest.approx(math.floor(v * 0.75 * 100 + 0.5) / 100) or r["value"] is None
    # Made-up history rows to pin the verdict rules.
    rows = [("total_patients", 110.0, 100.0), ("average_time_to_cure", 12.0, 10.0),
            ("average_patient_out_of_pocket", 8.0, 10.0), ("mortality_rate", 5.0, 5.0), ("unique_conditions", 3.0, 0.0)]
    history = spark.createDataFrame(rows, "kpi string, value double, prev_month double").withColumn("comparable", F.col("value"))
    out = {r["kpi"]: r for r in R.kpi_change(history, "prev_month").collect()}
    assert out["total_patients"]["verdict"] == "better" and out["total_patients"]["pct"] == pytest.approx(10.0)
    assert out["average_time_to_cure"]["verdict"] == "worse"
    assert out["average_patient_out_of_pocket"]["verdict"] == "better"
    assert out["mortality_rate"]["verdict"] == "flat"
    assert out["unique_conditions"]["pct"] == 0.0 and out["unique_conditions"]["diff"] == 3.0


@pytest.mark.parametrize(
    "table,column",
    [("patients", "patient_id"), ("conditions", "onset_date"), ("encounters", "total_fee"),
     ("medications", "quantity"), ("allergies", "severity"), ("encounters", "patient_id")],
)
def test_value_counts_ranks_like_a_plain_sort(spark, data_root, table, column):
    from caregrid.operators import profiling as N

    raw = jobs.raw(spark, os.path.join(data_root, "odd"), table)
    got = [(r["value"], r["n"], r["rank"]) for r in N.value_counts(raw, column).orderBy("rank").collect()]
    values = [r[0] for r in raw.select(N._as_text(raw, column).alias("v")).filter("v IS NOT NULL").collect()]
    counts = pd.Series(values).value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert got == [(v, n, i + 1) for i, (v, n) in enumerate(ordered)]


def test_gini_matches_pairwise_definition_on_odd_rows(spark, data_root):
    p = jobs.patients(spark, os.path.join(data_root, "odd"))
    x = np.array([r[0] for r in p.select("income").dropna().collect()], dtype=float)
    want = np.abs(x[:, None] - x[None, :]).sum() / (2 * len(x) * x.sum())
    assert P.income_inequality_index(p).first()["gini"] == pytest.approx(want, rel=1e-9)


def test_recurrence_gap_across_years_brute_force(spark):
    import datetime as dt
    import random

    from caregrid.operators.cleaning import clean_conditions

    rng = random.Random(7)
    rows = []
    # Made-up episodes: three patients (one NULL), two concepts, spread over four years,
    # with exact copies, open episodes and a few missing onsets.
    for _ in range(400):
        onset = None if rng.random() < 0.03 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(1460))
        resolved = None if (onset is None or rng.random() < 0.2) else onset + dt.timedelta(days=rng.randrange(-3, 60))
        row = {"patient_id": rng.choice(["a", "b", None]), "description": rng.choice(["Flu (disorder)", "Cough (finding)"]),
               "onset_date": onset, "resolved_date": resolved, "code": 1}
        rows.extend([row] * rng.choice([1, 1, 1, 2, 3]))
    c = clean_conditions(raw_frame(spark, "conditions", rows))
    got = {r["concept"]: r["avg_gap_days"] for r in CO.recurrence_gap(c).collect()}

    far = dt.date(9999, 12, 31)
    frame = pd.DataFrame(rows)
    frame["concept"] = frame["description"].str.split(" \\(").str[0]
    want = {}
    for concept, sub in frame.groupby("concept"):
        gaps = []
        for _, grp in sub.groupby(sub["patient_id"].fillna("\\0"), sort=False):
            ordered = sorted(grp.itertuples(), key=lambda r: (r.onset_date or far, r.resolved_date or far))
            for prev, cur in zip(ordered, ordered[1:]):
                if prev.resolved_date is not None and cur.onset_date is not None:
                    g = (cur.onset_date - prev.resolved_date).days
                    if g > 0:
                        gaps.append(g)
        if gaps:
            want[concept] = int(sum(gaps) / len(gaps))
    assert got == want


def test_exact_median_is_the_middle_value(spark, data_root):
    p = jobs.patients(spark, os.path.join(data_root, "odd"))
    vals = sorted(r[0] for r in p.filter("death_date IS NULL AND income IS NOT NULL").select("income").collect())
    assert P.median_family_income(p, exact=True).first()[0] == vals[math.ceil(len(vals) / 2) - 1]
