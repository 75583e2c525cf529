"""Runnable jobs: each takes a session and the folder of raw exports.

Every function here reads the raw tables it needs from ``raw_dir`` (one
``<table>.parquet`` per table), applies the cleaning rules and one measure,
and returns the lazy result.  Nothing runs until the caller acts on the
result, except in the load, refresh and export jobs, whose purpose is to
write.

Jobs that write put their output below ``store``; by default the
``caregrid`` folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.config import DEFAULT_AS_OF, ensure_utc, shared_dir, warehouse_dir
from caregrid.operators import allergies as A
from caregrid.operators import cleaning as T
from caregrid.operators import conditions as CO
from caregrid.operators import encounters as E
from caregrid.operators import extracts as D
from caregrid.operators import patients as P
from caregrid.operators import profiling as N
from caregrid.operators import records as X
from caregrid.operators import reports as R
from caregrid.operators import sequences as Q
from caregrid.operators import surveillance as V
from caregrid.operators.readmission import readmission_risk as predict_returns
from caregrid.schemas import TABLES
from caregrid.streaming import visits as S
from caregrid.sources.raw import read_raw, read_raw_table, table_path
from caregrid.sources.store import materialize, new_version, read_table, write_table

AS_OF = DEFAULT_AS_OF


def raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return read_raw_table(spark, raw_dir, table)


def patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.clean_patients(raw(spark, raw_dir, "patients"))


def conditions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.clean_conditions(raw(spark, raw_dir, "conditions"))


def encounters(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return T.clean_encounters(raw(spark, raw_dir, "encounters"), as_of)


def allergies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.clean_allergies(raw(spark, raw_dir, "allergies"))


def medications(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.clean_medications(raw(spark, raw_dir, "medications"))


def procedures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.clean_procedures(raw(spark, raw_dir, "procedures"))


#: How each table's raw rows are cleaned; open visits end at the as-of date.
RULES = {
    "patients": lambda df, as_of: T.clean_patients(df),
    "encounters": T.clean_encounters,
    "conditions": lambda df, as_of: T.clean_conditions(df),
    "allergies": lambda df, as_of: T.clean_allergies(df),
    "medications": lambda df, as_of: T.clean_medications(df),
    "procedures": lambda df, as_of: T.clean_procedures(df),
}
#: The cleaned rows of each table of a folder.
CLEANERS = {
    table: lambda spark, raw_dir, as_of, table=table: RULES[table](raw(spark, raw_dir, table), as_of) for table in RULES
}


# --------------------------------------------------------------------------
# load, refresh, export


def _store(spark: SparkSession, store: str | None) -> str:
    return store or warehouse_dir(spark)


def load_table(spark: SparkSession, raw_dir: str, table: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Clean one raw table and write it as a new version of the cleaned table."""
    path = write_table(CLEANERS[table](spark, raw_dir, as_of), _store(spark, store), table)
    return spark.read.parquet(path)


def load_patients(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    return load_table(spark, raw_dir, "patients", store=store)


def load_conditions(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    return load_table(spark, raw_dir, "conditions", store=store)


def load_encounters(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    return load_table(spark, raw_dir, "encounters", as_of=as_of, store=store)


def load_allergies(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    return load_table(spark, raw_dir, "allergies", store=store)


def load_medications(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    return load_table(spark, raw_dir, "medications", store=store)


def load_procedures(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    return load_table(spark, raw_dir, "procedures", store=store)


def refresh_cleaned_tables(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Rebuild all six cleaned tables from the current raw exports.

    Each table is written whole as a new version and only then becomes the
    current one, so a stop part way leaves every table at its previous
    complete version and a rerun produces the same tables.  Copies of older
    versions cached through the store are dropped as each table is
    replaced.  Returns the row count of each newly written table.
    """
    root = _store(spark, store)
    counts = []
    for table in TABLES:
        write_table(CLEANERS[table](spark, raw_dir, as_of), root, table)
        counts.append(read_table(spark, root, table).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(table).alias("table_name"), "n"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_csv_exports(
    spark: SparkSession, csv_dir: str, as_of=AS_OF, header: bool = True, store: str | None = None
) -> DataFrame:
    """Load all six ``<table>.csv`` exports into the cleaned tables and report what each column holds.

    Columns are bound by position, whatever a header says; ``header=False`` loads
    files without one.  A file with fewer columns than declared is an error, which
    is found before anything is written; surplus columns keep their names.
    """
    ensure_utc(spark)
    exports = {t: read_raw(spark, f"{csv_dir.rstrip('/')}/{t}.csv", t, "csv", header) for t in TABLES}
    profiles = []
    for table, df in exports.items():
        kept = materialize(RULES[table](df, as_of), _store(spark, store), table)
        profile = N.column_profile(kept, unranged=("latitude", "longitude"))
        profiles.append(profile.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def export_patient_records(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every cleaned patient row as one JSON line; return (patient_id, record).

    The records are written by the executors straight to ``out_dir``
    (default: a new folder below the store); nothing is collected.
    """
    out_dir = out_dir or f"{warehouse_dir(spark)}/exports/patients/v={new_version()}"
    p = patients(spark, raw_dir)
    p.select(F.to_json(F.struct(*p.columns)).alias("value")).write.mode("errorifexists").text(out_dir)
    lines = spark.read.text(out_dir)
    return lines.select(F.get_json_object("value", "$.patient_id").alias("patient_id"), F.col("value").alias("record"))


def table_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows in the patient, procedure and encounter tables (0 for an empty table)."""
    parts = [
        raw(spark, raw_dir, t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n")
        for t in ("patients", "procedures", "encounters")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------
# views of raw rows


def condition_event_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.condition_events(raw(spark, raw_dir, "conditions"))


def encounter_local_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.encounter_local_times(raw(spark, raw_dir, "encounters"))


def medication_local_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.medication_local_times(raw(spark, raw_dir, "medications"))


# --------------------------------------------------------------------------
# profiling


def null_profile(spark: SparkSession, raw_dir: str, table: str = "patients") -> DataFrame:
    return N.null_profile(raw(spark, raw_dir, table))


def rows_by_null_count(spark: SparkSession, raw_dir: str, k: int = 1) -> DataFrame:
    return N.rows_by_null_count(raw(spark, raw_dir, "allergies"), k)


def value_counts(spark: SparkSession, raw_dir: str, table: str = "conditions", column: str = "description") -> DataFrame:
    return N.value_counts(raw(spark, raw_dir, table), column)


def value_combinations(
    spark: SparkSession, raw_dir: str, table: str = "allergies", columns: Sequence[str] = ("code_system", "agent")
) -> DataFrame:
    return N.value_combinations(raw(spark, raw_dir, table), columns)


def lookup_records(
    spark: SparkSession,
    raw_dir: str,
    table: str = "allergies",
    column: str = "code_system",
    values: Sequence = ("RxNorm",),
) -> DataFrame:
    """Raw rows that hold one of ``values`` in ``column``."""
    return N.lookup_records(raw(spark, raw_dir, table), column, values)


def _raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {table: raw(spark, raw_dir, table) for table in TABLES}


def record_integrity_audit(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    """Rows with each broken link or date, counted; the rows themselves go to the ``quarantine`` table."""
    found = materialize(X.rows_with_problems(_raw_tables(spark, raw_dir)), _store(spark, store), "quarantine")
    return X.problem_counts(spark, found)


def patient_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.patient_summary(_raw_tables(spark, raw_dir))


def patient_record_lookup(spark: SparkSession, raw_dir: str, patient_id: str | None = None) -> DataFrame:
    tables = {t: raw(spark, raw_dir, t) for t in N.TIMELINE_COLUMNS}
    return N.patient_record_lookup(tables, patient_id)


# --------------------------------------------------------------------------
# patients


def patient_headline_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.headline_kpis(patients(spark, raw_dir))


def mean_family_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.mean_family_income(patients(spark, raw_dir))


def median_family_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.median_family_income(patients(spark, raw_dir))


def avg_patient_age(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.avg_patient_age(patients(spark, raw_dir), as_of)


def economic_dependence_ratio(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.economic_dependence_ratio(patients(spark, raw_dir), as_of)


def cultural_diversity_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.cultural_diversity_score(patients(spark, raw_dir))


def mortality_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.mortality_rate(patients(spark, raw_dir))


def age_wealth_correlation(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.age_wealth_correlation(patients(spark, raw_dir), as_of)


def income_inequality_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.income_inequality_index(patients(spark, raw_dir))


def survival_curve(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.survival_curve(patients(spark, raw_dir), as_of)


def survival_by_gender(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.survival_by_gender(P.survival_curve(patients(spark, raw_dir), as_of))


def demographic_entropy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.demographic_entropy(patients(spark, raw_dir))


def city_population_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.city_population_profile(patients(spark, raw_dir))


def wealth_trajectory(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.wealth_trajectory(patients(spark, raw_dir), as_of)


def mortality_by_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.mortality_by_income(patients(spark, raw_dir))


def mortality_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.mortality_matrix(P.mortality_by_income(patients(spark, raw_dir)))


def economic_dependence_trend(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.economic_dependence_trend(patients(spark, raw_dir), as_of)


def cultural_diversity_trend(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.cultural_diversity_trend(patients(spark, raw_dir), as_of)


def mortality_rate_trend(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return P.mortality_rate_trend(patients(spark, raw_dir), as_of)


# --------------------------------------------------------------------------
# conditions


def condition_kpis(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return CO.condition_kpis(conditions(spark, raw_dir), as_of)


def patient_complexity_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.patient_complexity_score(conditions(spark, raw_dir))


def average_time_to_cure(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.average_time_to_cure(conditions(spark, raw_dir))


def mean_active_conditions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.mean_active_conditions(conditions(spark, raw_dir))


def top_active_disorders(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return CO.top_active_disorders(conditions(spark, raw_dir), k)


def chronic_vs_acute(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return CO.chronic_vs_acute(conditions(spark, raw_dir), as_of)


def disease_resolution_efficiency(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    return CO.disease_resolution_efficiency(conditions(spark, raw_dir), k)


def top_recurring_disorders(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return CO.top_recurring_disorders(conditions(spark, raw_dir), k)


def comorbidity_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.comorbidity_distribution(conditions(spark, raw_dir))


def clinical_gravity(spark: SparkSession, raw_dir: str, k: int = 15) -> DataFrame:
    return CO.clinical_gravity(conditions(spark, raw_dir), k)


def incidence_velocity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.incidence_velocity(conditions(spark, raw_dir))


def search_incidence(spark: SparkSession, raw_dir: str, text: str = "infection") -> DataFrame:
    return CO.search_incidence(CO.incidence_velocity(conditions(spark, raw_dir)), text)


def comorbidity_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.comorbidity_pairs(conditions(spark, raw_dir))


def top_comorbidity_pairs(spark: SparkSession, raw_dir: str, k: int = 15) -> DataFrame:
    return CO.top_comorbidity_pairs(CO.comorbidity_pairs(conditions(spark, raw_dir)), k)


def concept_pair_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.concept_pair_grid(conditions(spark, raw_dir))


def disease_transitions(spark: SparkSession, raw_dir: str, max_days: int = 365) -> DataFrame:
    return CO.disease_transitions(conditions(spark, raw_dir), max_days)


def transition_network(spark: SparkSession, raw_dir: str, limit: int = 50) -> DataFrame:
    return CO.transition_network(CO.disease_transitions(conditions(spark, raw_dir)), limit)


def transition_neighbours(spark: SparkSession, raw_dir: str, limit: int = 50, concept: str | None = None) -> DataFrame:
    network = CO.transition_network(CO.disease_transitions(conditions(spark, raw_dir)), limit)
    return CO.transition_neighbours(network, concept)


def transition_rank(spark: SparkSession, raw_dir: str, max_days: int = 365) -> DataFrame:
    shared_dir(spark)  # the iteration cuts lineage with reliable checkpoints
    return CO.transition_rank(CO.disease_transitions(conditions(spark, raw_dir), max_days))


def recurrence_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.recurrence_gap(conditions(spark, raw_dir))


def age_based_burden(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.age_based_burden(conditions(spark, raw_dir), patients(spark, raw_dir))


def disorder_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CO.disorder_profile(conditions(spark, raw_dir))


# --------------------------------------------------------------------------
# encounters


def recent_visit_activity(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return E.recent_visit_activity(encounters(spark, raw_dir, as_of), as_of)


def recent_visit_finance(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return E.recent_visit_finance(encounters(spark, raw_dir, as_of), as_of)


def encounters_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.encounters_by_type(encounters(spark, raw_dir))


def top_causes(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return E.top_causes(encounters(spark, raw_dir), k)


def coverage_vs_oop_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.coverage_vs_oop_by_type(encounters(spark, raw_dir))


def top_practitioners(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return E.top_practitioners(encounters(spark, raw_dir), k)


def fee_divergence_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.fee_divergence_by_type(encounters(spark, raw_dir))


def most_expensive_causes(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return E.most_expensive_causes(encounters(spark, raw_dir), k)


def high_cost_anomaly_index(spark: SparkSession, raw_dir: str, z: float = 2.0) -> DataFrame:
    return E.high_cost_anomaly_index(encounters(spark, raw_dir), z)


def duration_distribution_by_type(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return E.duration_distribution_by_type(encounters(spark, raw_dir, as_of))


def readmission_timeline(spark: SparkSession, raw_dir: str, months: int = 12) -> DataFrame:
    return E.readmission_timeline(encounters(spark, raw_dir), months)


def uncovered_cost_trajectory(spark: SparkSession, raw_dir: str, months: int = 12) -> DataFrame:
    return E.uncovered_cost_trajectory(encounters(spark, raw_dir), months)


def monthly_visit_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.monthly_visit_report(encounters(spark, raw_dir))


def approx_monthly_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.approx_monthly_patients(encounters(spark, raw_dir))


# --------------------------------------------------------------------------
# allergies


def allergy_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.allergy_kpis(allergies(spark, raw_dir))


def allergy_risk_stratification(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.allergy_risk_stratification(allergies(spark, raw_dir))


def top_causative_agents(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return A.top_causative_agents(allergies(spark, raw_dir), k)


def severity_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.severity_distribution(allergies(spark, raw_dir))


def allergen_class_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.allergen_class_breakdown(allergies(spark, raw_dir))


# --------------------------------------------------------------------------
# histories, medications and costs


def procedure_local_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return T.procedure_local_times(raw(spark, raw_dir, "procedures"))


def condition_catalogue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.condition_catalogue(raw(spark, raw_dir, "conditions"))


def condition_cost_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.condition_costs(*(raw(spark, raw_dir, t) for t in ("encounters", "medications", "procedures")))


def allergy_prescription_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return X.allergy_alerts(raw(spark, raw_dir, "allergies"), raw(spark, raw_dir, "medications"))


def concurrent_medications(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.concurrent_medications(raw(spark, raw_dir, "medications"))


def hospital_readmission_report(spark: SparkSession, raw_dir: str, days: int = 30) -> DataFrame:
    return Q.hospital_readmissions(raw(spark, raw_dir, "encounters"), days)


def readmission_risk(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return predict_returns(raw(spark, raw_dir, "encounters"), as_of)


def treatment_pathways(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.treatment_pathways(medications(spark, raw_dir))


# --------------------------------------------------------------------------
# population surveillance and extracts


def daily_hospital_census(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return V.hospital_census(raw(spark, raw_dir, "encounters"), as_of)


def outbreak_alerts(spark: SparkSession, raw_dir: str, baseline: int = 8, min_cases: int = 3) -> DataFrame:
    return V.outbreak_alerts(raw(spark, raw_dir, "conditions"), raw(spark, raw_dir, "patients"), baseline, min_cases)


def drug_side_effect_signals(spark: SparkSession, raw_dir: str, days: int = 365) -> DataFrame:
    return V.side_effect_signals(raw(spark, raw_dir, "medications"), raw(spark, raw_dir, "conditions"), days)


def survival_after_diagnosis(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    return V.survival_after_diagnosis(raw(spark, raw_dir, "conditions"), raw(spark, raw_dir, "patients"), as_of)


def overdue_follow_ups(spark: SparkSession, raw_dir: str, as_of=AS_OF) -> DataFrame:
    people, visits = (raw(spark, raw_dir, t) for t in ("patients", "encounters"))
    return V.overdue_follow_ups(people, conditions(spark, raw_dir), visits, as_of)


def patient_histories(spark: SparkSession, raw_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write every person's history as one JSON line; return (patient_id, history).

    The executors write gzip files to ``out_dir`` (default: a new folder below the store).
    """
    out_dir = out_dir or f"{warehouse_dir(spark)}/exports/histories/v={new_version()}"
    tables = {t: RULES[t](raw(spark, raw_dir, t), as_of) for t in TABLES}
    D.patient_histories(tables).select(F.col("history").alias("value")).write.mode("errorifexists").text(
        out_dir, compression="gzip"
    )
    lines = spark.read.text(out_dir)
    return lines.select(
        F.get_json_object("value", "$.person[0].patient_id").alias("patient_id"), F.col("value").alias("history")
    )


def research_extract(
    spark: SparkSession, raw_dir: str, secret: bytes | None = None, as_of=AS_OF, k: int = 5
) -> DataFrame:
    """A table for researchers without names; ``secret`` keys the pseudonyms.

    Extracts made with the same secret can be linked.  Without one, a random secret is used
    for this extract alone and then forgotten.
    """
    people, found, taken = (raw(spark, raw_dir, t) for t in ("patients", "conditions", "medications"))
    return D.research_extract(people, found, taken, secret or secrets.token_bytes(32), as_of, k)


# --------------------------------------------------------------------------
# reports and dashboards
#
# With ``store`` the cleaned tables are read from the store's newest committed
# versions (written by the load or refresh jobs) instead of being cleaned again
# from the raw exports; stored visits were closed at the as-of date of their load.


def cleaned(spark: SparkSession, raw_dir: str, table: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """One cleaned table: from the store when given, else cleaned from the raw export."""
    if store:
        return read_table(spark, store, table)
    return CLEANERS[table](spark, raw_dir, as_of)


def executive_overview(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    p, c, e = (cleaned(spark, raw_dir, t, as_of, store) for t in ("patients", "conditions", "encounters"))
    return R.executive_overview(p, c, e, as_of)


def kpi_history(
    spark: SparkSession, raw_dir: str, as_of=AS_OF, method: str = "measured", store: str | None = None
) -> DataFrame:
    p, c, e = (cleaned(spark, raw_dir, t, as_of, store) for t in ("patients", "conditions", "encounters"))
    return R.kpi_history(p, c, e, as_of, method)


def kpi_change(
    spark: SparkSession, raw_dir: str, as_of=AS_OF, period: str = "prev_month", store: str | None = None
) -> DataFrame:
    return R.kpi_change(kpi_history(spark, raw_dir, as_of, store=store), period)


def dashboard_ranked_cuts(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    p, c, e = (cleaned(spark, raw_dir, t, AS_OF, store) for t in ("patients", "conditions", "encounters"))
    return R.dashboard_ranked_cuts(p, c, e)


def patient_dashboard(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    return R.patient_dashboard(cleaned(spark, raw_dir, "patients", as_of, store), as_of)


def conditions_dashboard(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    c = cleaned(spark, raw_dir, "conditions", as_of, store)
    return R.conditions_dashboard(c, cleaned(spark, raw_dir, "patients", as_of, store), as_of)


def encounters_dashboard(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    return R.encounters_dashboard(cleaned(spark, raw_dir, "encounters", as_of, store), as_of)


def allergies_dashboard(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    return R.allergies_dashboard(cleaned(spark, raw_dir, "allergies", AS_OF, store))


def dashboard_document(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """All four dashboards as nested JSON, from the cleaned tables that the load jobs keep.

    Without ``store`` the tables are loaded from the raw exports first.
    """
    tables = ("patients", "conditions", "encounters", "allergies")
    if store:
        kept = [read_table(spark, store, table) for table in tables]
    else:
        kept = [load_table(spark, raw_dir, table, as_of) for table in tables]
    return R.dashboard_documents(*kept, as_of)


# --------------------------------------------------------------------------
# streaming


def stream_encounter_ingest(spark: SparkSession, raw_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Ingest the visit export as a stream (run to completion) into the cleaned visit table."""
    return S.ingest_encounters(spark, table_path(raw_dir, "encounters"), as_of, store)


def stream_monthly_visits(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    """Stream the visit export (run to completion) into running per-hospital monthly totals."""
    return S.monthly_visits(spark, table_path(raw_dir, "encounters"), store)


def transition_nodes(spark: SparkSession, raw_dir: str, limit: int = 50) -> DataFrame:
    """The concepts at either end of the displayed transition network."""
    return CO.transition_nodes(CO.transition_network(CO.disease_transitions(conditions(spark, raw_dir)), limit))
