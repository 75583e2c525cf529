"""Cross-domain reports: overview, indicator history and change, ranked cuts, dashboards.

Reports combine one-row indicator frames by unpivoting them to
``(kpi, value)`` rows and taking their union, never by joining one-row
frames to each other.  Dashboard documents are long-form tables, one row
per result row with its JSON record, so a dashboard with large sections
(every comorbidity pair, every transition) never funnels into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions import columns as C
from caregrid.operators import allergies as A
from caregrid.operators import conditions as CO
from caregrid.operators import encounters as E
from caregrid.operators import patients as P

#: The 24 headline indicators, by domain, in dashboard order.
PATIENT_KPIS = [
    "total_patients", "active_patient_rate", "gender_balance_ratio", "mean_family_income",
    "median_family_income", "avg_patient_age", "married_rate", "higher_education_rate",
]
CONDITION_KPIS = [
    "current_active_burden", "global_recovery_rate", "patient_complexity_score", "average_time_to_cure",
    "admissions_last_30_days", "total_diagnoses", "unique_conditions", "chronic_condition_burden",
]
ENCOUNTER_KPIS = [
    "total_visit_volume", "total_revenue_generated", "average_encounter_duration_hours",
    "average_patient_out_of_pocket", "average_base_fee", "total_covered_amount",
    "unique_patients_seen", "average_practitioner_load",
]
#: The eight indicators of the overview page, in display order.
OVERVIEW_KPIS = [
    "total_patients", "current_active_burden", "average_time_to_cure", "global_recovery_rate",
    "total_revenue_generated", "unique_patients_seen", "total_covered_amount",
    "average_patient_out_of_pocket",
]
#: Indicators for which a fall is an improvement.
LOWER_IS_BETTER = {"average_time_to_cure", "average_patient_out_of_pocket"}
#: Factors of the placeholder history: week, month and year before.
PLACEHOLDER_FACTORS = {"prev_week": 0.98, "prev_month": 0.92, "prev_year": 0.75}
PERIODS = ["prev_week", "prev_month", "prev_year"]


def as_kpi_rows(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Indicator columns as ``(by..., kpi, value double)`` rows."""
    cols = [c for c in frame.columns if c not in by]
    typed = frame.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(list(by), cols, "kpi", "value")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def patient_kpi_rows(p: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    return _union(
        [
            as_kpi_rows(P.headline_kpis(p, by), by),
            as_kpi_rows(P.mean_family_income(p, by), by),
            as_kpi_rows(P.median_family_income(p, by=by), by),
            as_kpi_rows(P.avg_patient_age(p, as_of, by), by),
        ]
    )


def condition_kpi_rows(c: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    return _union(
        [
            as_kpi_rows(CO.condition_kpis(c, as_of, by), by),
            as_kpi_rows(CO.patient_complexity_score(c, by), by),
            as_kpi_rows(CO.average_time_to_cure(c, by), by),
        ]
    )


def encounter_kpi_rows(e: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    return _union(
        [as_kpi_rows(E.recent_visit_activity(e, as_of, by), by), as_kpi_rows(E.recent_visit_finance(e, as_of, by), by)]
    )


def executive_overview(p: DataFrame, c: DataFrame, e: DataFrame, as_of=None) -> DataFrame:
    """The eight cross-domain indicators of the overview page, one row each."""
    rows = _union(
        [
            as_kpi_rows(P.headline_kpis(p).select("total_patients")),
            as_kpi_rows(CO.condition_kpis(c, as_of).select("current_active_burden", "global_recovery_rate")),
            as_kpi_rows(CO.average_time_to_cure(c)),
            as_kpi_rows(
                E.recent_visit_finance(e, as_of).select(
                    "total_revenue_generated", "total_covered_amount", "average_patient_out_of_pocket"
                )
            ),
            as_kpi_rows(E.recent_visit_activity(e, as_of).select("unique_patients_seen")),
        ]
    )
    return rows


# --------------------------------------------------------------------------
# indicator history


def _months_before(day: _dt.date, months: int) -> _dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    last = (_dt.date(y + (m == 12), m % 12 + 1, 1) - _dt.timedelta(days=1)).day
    return _dt.date(y, m, min(day.day, last))


def history_dates(as_of=None) -> dict[str, _dt.date]:
    """The date of each snapshot.

    ``value`` holds all rows at the as-of date; ``comparable`` and the three
    earlier ones hold what was known by the end of their day.
    """
    d = C.to_date(as_of)
    return {
        "value": d,
        "comparable": d,
        "prev_week": d - _dt.timedelta(days=7),
        "prev_month": _months_before(d, 1),
        "prev_year": _months_before(d, 12),
    }


def _snapshots(df: DataFrame, dates: dict[str, _dt.date], starts: F.Column) -> DataFrame:
    """Each row once per snapshot it belongs to, with ``period`` and ``day`` columns.

    The current snapshot holds every row; an earlier one holds the rows
    that had started by the end of its day (``starts`` is the start date).
    One scan feeds all snapshots.
    """
    snaps = F.array(
        *[
            F.struct(F.lit(period).alias("period"), F.lit(day).alias("day"), F.lit(period != "value").alias("past"))
            for period, day in dates.items()
        ]
    )

    def keep(s: F.Column) -> F.Column:
        return ~s["past"] | starts.isNull() | (starts <= s["day"])

    return df.withColumn("_s", F.explode(F.filter(snaps, keep))).select(
        "*", F.col("_s.period").alias("period"), F.col("_s.day").alias("day"), F.col("_s.past").alias("_past")
    ).drop("_s")


def patients_history(p: DataFrame, dates: dict[str, _dt.date]) -> DataFrame:
    """Patients per snapshot: later births absent, later deaths undone."""
    s = _snapshots(p, dates, F.col("birth_date"))
    undo = F.col("_past") & (F.col("death_date") > F.col("day"))
    return s.withColumn("death_date", F.when(~undo, F.col("death_date"))).drop("_past")


def conditions_history(c: DataFrame, dates: dict[str, _dt.date]) -> DataFrame:
    """Conditions per snapshot: later onsets absent, later resolutions reopened."""
    s = _snapshots(c, dates, F.col("onset_date"))
    undo = F.col("_past") & (F.col("resolved_date") > F.col("day"))
    return s.withColumn("resolved_date", F.when(~undo, F.col("resolved_date"))).drop("_past")


def encounters_history(e: DataFrame, dates: dict[str, _dt.date]) -> DataFrame:
    """Visits per snapshot: later visits absent, a visit that ends on a later day is still open.

    As in the cleaned table, an open visit is counted up to the start of the
    snapshot's day, or 0 hours if it began on that day.
    """
    s = _snapshots(e, dates, F.to_date("start_ts"))
    midnight = F.greatest(F.to_timestamp(F.col("day")), F.col("start_ts"))
    still_open = F.col("end_ts").isNull() | (F.to_date("end_ts") > F.col("day"))
    return s.withColumn(
        "end_ts", F.when(F.col("_past") & still_open, midnight).otherwise(F.col("end_ts"))
    ).drop("_past")


def kpi_history(
    p: DataFrame, c: DataFrame, e: DataFrame, as_of=None, method: str = "measured"
) -> DataFrame:
    """Each headline indicator now and one week, one month and one year before.

    ``value`` is the indicator over all rows; ``comparable`` leaves out what is
    dated after the as-of date, as the earlier values leave out what came later.

    ``method="measured"`` recomputes every indicator on the tables as they
    stood at each earlier date.  Rows are labelled with the snapshots they
    belong to and every indicator family is aggregated once, grouped by
    snapshot, so each table is scanned once per family rather than once
    per date.  ``method="placeholder"`` returns fixed-factor stand-ins instead:
    the current value times 0.98, 0.92 and 0.75 rounded to 2 decimals (0
    when the value is NULL), and says so in the ``method`` column.
    """
    dates = history_dates(as_of)
    if method == "placeholder":
        now = kpi_snapshot(p, c, e, dates["value"])
        cols = [
            F.coalesce(C.round_half_up(F.col("value") * f, 2), F.lit(0.0)).alias(period)
            for period, f in PLACEHOLDER_FACTORS.items()
        ]
        return now.select("kpi", "value", F.col("value").alias("comparable"), *cols, F.lit("placeholder").alias("method"))
    if method != "measured":
        raise ValueError(f"unknown method {method!r}")
    by, day = ["period"], F.col("day")
    long = _union(
        [
            patient_kpi_rows(patients_history(p, dates), day, by),
            condition_kpi_rows(conditions_history(c, dates), day, by),
            encounter_kpi_rows(encounters_history(e, dates), day, by),
        ]
    )
    wide = long.groupBy("kpi").pivot("period", list(dates)).agg(F.first("value"))
    return wide.select("kpi", "value", "comparable", *PERIODS, F.lit("measured").alias("method"))


def kpi_snapshot(p: DataFrame, c: DataFrame, e: DataFrame, as_of=None) -> DataFrame:
    """All 24 headline indicators at ``as_of`` as ``(kpi, value)`` rows."""
    return _union([patient_kpi_rows(p, as_of), condition_kpi_rows(c, as_of), encounter_kpi_rows(e, as_of)])


def kpi_change(history: DataFrame, period: str = "prev_month") -> DataFrame:
    """Change of each indicator against ``period``, with a better/worse/flat verdict.

    Compares with ``comparable``, so rows dated after the as-of date, such as
    scheduled visits, are no growth.  ``pct`` is 0 when the earlier value is 0 or missing.  Higher is better
    except for time to cure and out-of-pocket cost.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    prev = F.col(period)
    diff = F.col("comparable") - prev
    pct = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(diff / prev * 100.0)
    lower_better = F.col("kpi").isin(sorted(LOWER_IS_BETTER))
    verdict = (
        F.when(diff.isNull() | (diff == 0), "flat")
        .when((diff > 0) != lower_better, "better")
        .otherwise("worse")
    )
    return history.select(
        "kpi", "value", prev.alias("previous"), diff.alias("diff"), pct.alias("pct"), verdict.alias("verdict")
    )


# --------------------------------------------------------------------------
# ranked display cuts


def _cut(df: DataFrame, name: str, label: str, value: str, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.lit(name).alias("cut"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def dashboard_ranked_cuts(p: DataFrame, c: DataFrame, e: DataFrame) -> DataFrame:
    """The ranked cuts the dashboards display, in long form ``(cut, rank, label, value)``.

    Top 10 gravity scores; the 10 slowest of the 20 fastest-resolving
    disorders; the 5 longest and 5 shortest recurrence gaps; the 10 reasons
    with most cost anomalies; the first 10 cities by race entropy.
    """
    gravity = CO.clinical_gravity(c)
    efficiency = CO.disease_resolution_efficiency(c)
    gaps = CO.recurrence_gap(c)
    anomalies = E.high_cost_anomaly_index(e)
    cities = P.demographic_entropy(p).select("city", "entropy").distinct()
    return _union(
        [
            _cut(gravity, "clinical_gravity", "concept", "score", [F.col("rank").asc()], 10),
            _cut(efficiency, "slowest_resolving", "concept", "avg_days", [F.col("rank").asc()], 10),
            _cut(gaps, "longest_recurrence_gap", "concept", "avg_gap_days",
                 [F.col("avg_gap_days").desc(), F.col("concept").asc()], 5),
            _cut(gaps, "shortest_recurrence_gap", "concept", "avg_gap_days",
                 [F.col("avg_gap_days").asc(), F.col("concept").asc()], 5),
            _cut(anomalies, "cost_anomalies", "reason", "n", [F.col("n").desc(), F.col("reason").asc()], 10),
            _cut(cities, "city_entropy", "city", "entropy",
                 [F.col("entropy").desc(), F.col("city").asc_nulls_last()], 10),
        ]
    )


# --------------------------------------------------------------------------
# dashboard documents


#: Tier, metric and result of each section.
Sections = list[tuple[str, str, DataFrame]]


def _section(df: DataFrame, dashboard: str, tier: str, metric: str, nulls: bool = False) -> DataFrame:
    seq = F.col("rank").cast("long") if "rank" in df.columns else F.lit(None).cast("long")
    return df.select(
        F.lit(dashboard).alias("dashboard"),
        F.lit(tier).alias("tier"),
        F.lit(metric).alias("metric"),
        seq.alias("seq"),
        F.to_json(
            F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": str(not nulls).lower()}
        ).alias("record"),
    )


def _document(dashboard: str, sections: Sections) -> DataFrame:
    return _union([_section(df, dashboard, tier, metric) for tier, metric, df in sections])


def patient_sections(p: DataFrame, as_of=None, exact: bool = False) -> Sections:
    return [
        ("kpis", "headline", P.headline_kpis(p)),
        ("kpis", "mean_family_income", P.mean_family_income(p)),
        ("kpis", "median_family_income", P.median_family_income(p, exact)),
        ("kpis", "avg_patient_age", P.avg_patient_age(p, as_of)),
        ("metrics", "economic_dependence_ratio", P.economic_dependence_ratio(p, as_of)),
        ("metrics", "cultural_diversity_score", P.cultural_diversity_score(p)),
        ("metrics", "mortality_rate", P.mortality_rate(p)),
        ("metrics", "age_wealth_correlation", P.age_wealth_correlation(p, as_of)),
        ("metrics", "income_inequality_index", P.income_inequality_index(p)),
        ("advanced_metrics", "survival_curve", P.survival_curve(p, as_of)),
        ("advanced_metrics", "demographic_entropy", P.demographic_entropy(p)),
        ("advanced_metrics", "wealth_trajectory", P.wealth_trajectory(p, as_of)),
        ("advanced_metrics", "mortality_by_income", P.mortality_by_income(p)),
        ("metric_trends", "economic_dependence_trend", P.economic_dependence_trend(p, as_of)),
        ("metric_trends", "cultural_diversity_trend", P.cultural_diversity_trend(p, as_of)),
        ("metric_trends", "mortality_rate_trend", P.mortality_rate_trend(p, as_of)),
    ]


def patient_dashboard(p: DataFrame, as_of=None) -> DataFrame:
    """The patient dashboard: indicators, population metrics, curves, grids and yearly trends."""
    return _document("patients", patient_sections(p, as_of))


def conditions_sections(c: DataFrame, p: DataFrame, as_of=None) -> Sections:
    return [
        ("kpis", "condition_kpis", CO.condition_kpis(c, as_of)),
        ("kpis", "patient_complexity_score", CO.patient_complexity_score(c)),
        ("kpis", "average_time_to_cure", CO.average_time_to_cure(c)),
        ("metrics", "top_active_disorders", CO.top_active_disorders(c)),
        ("metrics", "chronic_vs_acute", CO.chronic_vs_acute(c, as_of)),
        ("metrics", "disease_resolution_efficiency", CO.disease_resolution_efficiency(c)),
        ("metrics", "top_recurring_disorders", CO.top_recurring_disorders(c)),
        ("metrics", "comorbidity_distribution", CO.comorbidity_distribution(c)),
        ("metrics", "clinical_gravity", CO.clinical_gravity(c)),
        ("advanced_metrics", "incidence_velocity", CO.incidence_velocity(c)),
        ("advanced_metrics", "comorbidity_pairs", CO.comorbidity_pairs(c)),
        ("advanced_metrics", "disease_transitions", CO.disease_transitions(c)),
        ("advanced_metrics", "recurrence_gap", CO.recurrence_gap(c)),
        ("advanced_metrics", "age_based_burden", CO.age_based_burden(c, p)),
    ]


def conditions_dashboard(c: DataFrame, p: DataFrame, as_of=None) -> DataFrame:
    """The conditions dashboard: indicators, rankings, comorbidity, transitions, gaps, age burden."""
    return _document("conditions", conditions_sections(c, p, as_of))


def encounters_sections(e: DataFrame, as_of=None) -> Sections:
    return [
        ("kpis", "recent_visit_activity", E.recent_visit_activity(e, as_of)),
        ("kpis", "recent_visit_finance", E.recent_visit_finance(e, as_of)),
        ("metrics", "encounters_by_type", E.encounters_by_type(e)),
        ("metrics", "top_causes", E.top_causes(e)),
        ("metrics", "coverage_vs_oop_by_type", E.coverage_vs_oop_by_type(e)),
        ("metrics", "top_practitioners", E.top_practitioners(e)),
        ("metrics", "fee_divergence_by_type", E.fee_divergence_by_type(e)),
        ("metrics", "most_expensive_causes", E.most_expensive_causes(e)),
        ("advanced_metrics", "high_cost_anomaly_index", E.high_cost_anomaly_index(e)),
        ("advanced_metrics", "duration_distribution_by_type", E.duration_distribution_by_type(e)),
        ("advanced_metrics", "readmission_timeline", E.readmission_timeline(e)),
        ("advanced_metrics", "uncovered_cost_trajectory", E.uncovered_cost_trajectory(e)),
    ]


def encounters_dashboard(e: DataFrame, as_of=None) -> DataFrame:
    """The encounters dashboard: recent-visit indicators, per-type and per-reason views, timelines."""
    return _document("encounters", encounters_sections(e, as_of))


def allergies_sections(a: DataFrame) -> Sections:
    return [
        ("kpis", "allergy_kpis", A.allergy_kpis(a)),
        ("metrics", "allergy_risk_stratification", A.allergy_risk_stratification(a)),
        ("metrics", "top_causative_agents", A.top_causative_agents(a)),
        ("metrics", "severity_distribution", A.severity_distribution(a)),
        ("metrics", "allergen_class_breakdown", A.allergen_class_breakdown(a)),
    ]


def allergies_dashboard(a: DataFrame) -> DataFrame:
    """The allergies dashboard: indicators and four distributions."""
    return _document("allergies", allergies_sections(a))


# --------------------------------------------------------------------------
# nested documents

#: Sections of one row, whose columns stand straight in their tier.
SINGLE_ROW = {
    "headline", "mean_family_income", "median_family_income", "avg_patient_age", "economic_dependence_ratio",
    "cultural_diversity_score", "mortality_rate", "age_wealth_correlation", "income_inequality_index",
    "condition_kpis", "patient_complexity_score", "average_time_to_cure", "recent_visit_activity",
    "recent_visit_finance", "allergy_kpis",
}


def _nested(sections: DataFrame) -> DataFrame:
    """One JSON object per dashboard from rows ``dashboard, tier, metric, record``.

    Records of a metric are joined first, then those of a tier, so the tasks of
    the many metrics share the work until the final text is put together.
    """
    several = F.concat(F.lit('"'), F.col("metric"), F.lit('":['), F.array_join("records", ","), F.lit("]"))
    fields = F.element_at("records", 1)
    single = F.substring(fields, F.lit(2), F.length(fields) - 2)
    metrics = sections.groupBy("dashboard", "tier", "metric").agg(F.collect_list("record").alias("records"))
    text = F.when(F.col("metric").isin(sorted(SINGLE_ROW)), single).otherwise(several)
    tiers = metrics.groupBy("dashboard", "tier").agg(F.sort_array(F.collect_list(text)).alias("parts"))
    tier = F.concat(F.lit('"'), F.col("tier"), F.lit('":{'), F.array_join("parts", ","), F.lit("}"))
    whole = tiers.groupBy("dashboard").agg(F.sort_array(F.collect_list(tier)).alias("tiers"))
    return whole.select("dashboard", F.concat(F.lit("{"), F.array_join("tiers", ","), F.lit("}")).alias("document"))


def dashboard_documents(p: DataFrame, c: DataFrame, e: DataFrame, a: DataFrame, as_of=None) -> DataFrame:
    """``dashboard, document``: each of the four dashboards as one nested JSON object of tiers.

    Metrics of one row put their columns straight into their tier; any other is an
    array of objects under its name, empty if it has no rows.  NULLs stay null.
    """
    dashboards = {
        "patients": patient_sections(p, as_of, exact=True),
        "conditions": conditions_sections(c, p, as_of),
        "encounters": encounters_sections(e, as_of),
        "allergies": allergies_sections(a),
    }
    tiers = {"allergy_risk_stratification": "kpis"}
    rows, names = [], []
    for dashboard, sections in dashboards.items():
        for tier, metric, df in sections:
            tier = tiers.get(metric, tier)
            names.append((dashboard, tier, metric, None))
            rows.append(_section(df, dashboard, tier, metric, nulls=True).drop("seq"))
    every = p.sparkSession.createDataFrame(names, "dashboard string, tier string, metric string, record string")
    return _nested(_union([every, *rows]))
