"""Invariants that must hold for any input, checked on the test tables and on generated rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caregrid.operators import conditions as CO
from caregrid.operators import encounters as E
from caregrid.operators import patients as P
from caregrid.plans import jobs
from tests.rawdata import raw_frame


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_plus_resolved_is_total(spark, data_root, dataset):
    c = jobs.conditions(spark, os.path.join(data_root, dataset))
    k = CO.condition_kpis(c).first()
    resolved = round(k["global_recovery_rate"] * max(k["total_diagnoses"], 1) / 100)
    assert k["current_active_burden"] + resolved == k["total_diagnoses"]
    assert k["chronic_condition_burden"] <= k["current_active_burden"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_repeat_patients_never_exceed_patients_seen(spark, data_root, dataset):
    e = jobs.encounters(spark, os.path.join(data_root, dataset))
    for r in E.monthly_visit_report(e).collect():
        assert 0 <= r["repeat_patients"] <= r["unique_patients"] <= r["visits"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ranks_are_a_permutation(spark, data_root, dataset):
    c = jobs.conditions(spark, os.path.join(data_root, dataset))
    edges = CO.disease_transitions(c)
    ranks = sorted(r[0] for r in edges.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))
    per_src = edges.groupBy("src").agg(F.sum("probability").alias("s"), F.count(F.lit(1)).alias("k")).collect()
    # Rounded shares of one source add up to 1 within the rounding of each term.
    for r in per_src:
        assert abs(r["s"] - 1.0) <= 0.005 * r["k"] + 1e-9


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**9)), min_size=1, max_size=40))
def test_gini_equals_the_pairwise_definition(spark, incomes):
    # Made-up incomes, NULLs included.
    p = raw_frame(spark, "patients", [{"patient_id": str(i), "income": x} for i, x in enumerate(incomes)])
    r = P.income_inequality_index(p).first()
    x = np.array([v for v in incomes if v is not None], dtype=float)
    if len(x) == 0 or x.sum() == 0:
        assert r["gini"] is None and r["gini_dense_rank"] is None
        return
    want = np.abs(x[:, None] - x[None, :]).sum() / (2 * len(x) * x.sum())
    assert r["gini"] == pytest.approx(want, rel=1e-9, abs=1e-12)
    d = {v: i + 1 for i, v in enumerate(sorted(set(x)))}
    dense = 2 * sum(v * d[v] for v in x) / (len(x) * x.sum()) - (len(x) + 1) / len(x)
    assert r["gini_dense_rank"] == pytest.approx(dense, rel=1e-9, abs=1e-12)
