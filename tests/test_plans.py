"""Plan properties: measures stay inside the JVM and build their plans without running jobs."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from caregrid.operators import conditions, extracts, sequences
from caregrid.plans import jobs

# Jobs whose purpose is to write, or that must act to finish (iteration, a looked-up default).
ACTING = {
    "load_patients", "load_conditions", "load_encounters", "load_allergies", "load_medications",
    "load_procedures", "refresh_cleaned_tables", "export_patient_records", "stream_encounter_ingest",
    "stream_monthly_visits", "transition_rank", "patient_record_lookup", "patient_histories",
}
QUERIES = [
    "allergy_kpis", "allergy_risk_stratification", "top_causative_agents", "severity_distribution",
    "allergen_class_breakdown", "null_profile", "rows_by_null_count", "value_counts", "condition_kpis",
    "patient_complexity_score", "average_time_to_cure", "mean_active_conditions", "top_active_disorders",
    "chronic_vs_acute", "disease_resolution_efficiency", "top_recurring_disorders", "comorbidity_distribution",
    "clinical_gravity", "incidence_velocity", "comorbidity_pairs", "disease_transitions", "recurrence_gap",
    "age_based_burden", "concept_pair_grid", "search_incidence", "top_comorbidity_pairs", "transition_network",
    "transition_nodes", "transition_neighbours", "patient_dashboard", "conditions_dashboard",
    "encounters_dashboard", "allergies_dashboard", "executive_overview", "kpi_history", "kpi_change",
    "dashboard_ranked_cuts", "disorder_profile", "recent_visit_activity", "recent_visit_finance",
    "encounters_by_type", "top_causes", "coverage_vs_oop_by_type", "top_practitioners", "fee_divergence_by_type",
    "most_expensive_causes", "high_cost_anomaly_index", "duration_distribution_by_type", "table_counts",
    "condition_event_view", "patient_headline_kpis", "mean_family_income", "median_family_income",
    "avg_patient_age", "economic_dependence_ratio", "cultural_diversity_score", "mortality_rate",
    "age_wealth_correlation", "income_inequality_index", "survival_curve", "demographic_entropy",
    "wealth_trajectory", "mortality_by_income", "economic_dependence_trend", "cultural_diversity_trend",
    "mortality_rate_trend", "survival_by_gender", "mortality_matrix", "city_population_profile",
    "readmission_timeline", "uncovered_cost_trajectory", "monthly_visit_report", "approx_monthly_patients",
    "encounter_local_times", "medication_local_times", "treatment_pathways", "daily_hospital_census",
    "outbreak_alerts", "drug_side_effect_signals", "survival_after_diagnosis", "overdue_follow_ups",
]


def test_building_a_plan_runs_no_job_and_no_python(spark, data_root):
    raw_dir = os.path.join(data_root, "sf0.001")
    tracker = spark.sparkContext.statusTracker()
    for name in QUERIES:
        assert name not in ACTING
        before = set(tracker.getJobIdsForGroup())
        df = getattr(jobs, name)(spark, raw_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        started = set(tracker.getJobIdsForGroup()) - before
        # Binding Parquet columns by position reads each file's footer (a
        # footer-only job named after the parquet reader); nothing else may run.
        for job in started:
            stages = [tracker.getStageInfo(s) for s in tracker.getJobInfo(job).stageIds]
            names = [st.name for st in stages if st is not None]
            assert all(n.startswith("parquet at") for n in names), f"{name} ran {names} while building its plan"
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan, f"{name} evaluates Python"
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, data_root):
    raw_dir = os.path.join(data_root, "sf0.01")
    plan = jobs.recent_visit_finance(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_ts), GreaterThanOrEqual(start_ts" in plan
    scan = jobs.top_causes(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reason:string>" in scan


def _moves_by_patient(df) -> int:
    """How many shuffles deal rows out by patient, alone or with other keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\([^)]*patient", plan))


def test_visits_move_once_to_be_compared_with_later_ones(spark, data_root):
    visits = jobs.raw(spark, os.path.join(data_root, "sf0.001"), "encounters")
    found = sequences.returned_within(visits, 720, ["encounter_id"], earlier=(F.unix_micros("end_ts"), True))
    assert _moves_by_patient(found) == 1


def test_histories_move_each_record_once(spark, data_root):
    raw_dir = os.path.join(data_root, "sf0.001")
    tables = {t: jobs.RULES[t](jobs.raw(spark, raw_dir, t), jobs.AS_OF) for t in jobs.TABLES}
    assert _moves_by_patient(extracts.patient_histories(tables)) == 1


@pytest.mark.parametrize("measure", ["disease_transitions", "comorbidity_pairs", "recurrence_gap"])
def test_conditions_move_once_by_patient(spark, data_root, measure):
    rows = jobs.conditions(spark, os.path.join(data_root, "sf0.001"))
    assert _moves_by_patient(getattr(conditions, measure)(rows)) == 1


def test_transition_rank_reads_the_transitions_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 3)], "src string, dst string, n long")
    assert conditions.transition_rank(edges.mapInPandas(counted, edges.schema)).count() == 3
    assert read.value == 3
