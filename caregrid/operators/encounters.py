"""Visit (encounter) measures over the cleaned encounter table.

Inputs are cleaned encounter rows (``clean_encounters``), where an open
visit already ends at midnight UTC of the as-of date.  *Recent* visits
start at or after midnight of ``as_of - 30 days`` with no upper bound, so
scheduled future visits count as recent.  Money is summed exactly in
decimal and divided last; ``hours`` is whole seconds / 3600 and ``oop`` is
``total_fee - coverage`` with NULL coverage as 0.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import columns as C
from caregrid.functions.ranking import top_k

RECENT_DAYS = 30


def hours() -> F.Column:
    """Visit length in hours, from whole seconds."""
    return C.seconds_between("start_ts", "end_ts") / 3600.0


def oop() -> F.Column:
    """Out-of-pocket amount: total fee minus coverage (NULL as 0)."""
    return C.out_of_pocket()


def typed() -> F.Column:
    """The visit has a non-empty type."""
    return F.col("encounter_type").isNotNull() & (F.col("encounter_type") != "")


def recent(e: DataFrame, as_of=None, days: int = RECENT_DAYS) -> DataFrame:
    """Visits starting at or after midnight UTC of ``as_of - days`` (no upper bound).

    ``as_of`` may be a date or a date column.
    """
    if isinstance(as_of, F.Column):
        return e.filter(F.col("start_ts") >= F.to_timestamp(F.date_sub(as_of, days)))
    d = C.to_date(as_of) - _dt.timedelta(days=days)
    return e.filter(F.col("start_ts") >= C.as_of_midnight(d))


def _groups(key: str) -> F.Column:
    return F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))


def recent_visit_activity(e: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    """Volume, mean duration, distinct patients and mean visits per practitioner."""
    r = recent(e, as_of)
    agg = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_visit_volume"),
        F.avg(hours()).alias("h"),
        F.count_distinct("patient_id").alias("unique_patients_seen"),
        _groups("practitioner_id").alias("g"),
    )
    return agg.select(
        *by,
        "total_visit_volume",
        F.coalesce(F.col("h"), F.lit(0.0)).alias("average_encounter_duration_hours"),
        "unique_patients_seen",
        F.coalesce(
            F.try_divide(F.col("total_visit_volume").cast("double"), F.col("g").cast("double")), F.lit(0.0)
        ).alias("average_practitioner_load"),
    )


def recent_visit_finance(e: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, mean out-of-pocket, mean base fee and covered amount of recent visits."""
    r = recent(e, as_of)
    agg = r.groupBy(*by).agg(
        F.sum("total_fee").alias("rev"),
        F.sum(oop()).alias("oop"),
        F.sum("base_fee").alias("base"),
        F.sum("coverage").alias("cov"),
        F.count(F.lit(1)).alias("k"),
    )
    zero = F.lit(0.0)
    return agg.select(
        *by,
        F.coalesce(F.col("rev").cast("double"), zero).alias("total_revenue_generated"),
        F.coalesce(C.exact_mean("oop", "k"), zero).alias("average_patient_out_of_pocket"),
        F.coalesce(C.exact_mean("base", "k"), zero).alias("average_base_fee"),
        F.coalesce(F.col("cov").cast("double"), zero).alias("total_covered_amount"),
    )


def encounters_by_type(e: DataFrame) -> DataFrame:
    """Visits per (case-sensitive) encounter type, NULL and empty types left out."""
    return e.filter(typed()).groupBy("encounter_type").agg(F.count(F.lit(1)).alias("n"))


def top_causes(e: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent visit reasons."""
    counts = e.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("reason").asc()]).select(
        "reason", "n", F.col("rank").cast("int")
    )


def coverage_vs_oop_by_type(e: DataFrame) -> DataFrame:
    """Mean coverage (NULLs skipped) beside mean out-of-pocket, per type, to the cent."""
    agg = e.filter(typed()).groupBy("encounter_type").agg(
        F.sum("coverage").alias("cov"),
        F.count("coverage").alias("cov_n"),
        F.sum(oop()).alias("oop"),
        F.count(F.lit(1)).alias("k"),
    )
    return agg.select(
        "encounter_type",
        F.coalesce(C.mean_cents_half_up("cov", "cov_n"), F.lit(0.0)).alias("covered"),
        C.mean_cents_half_up("oop", "k").alias("oop"),
    )


def top_practitioners(e: DataFrame, k: int = 10) -> DataFrame:
    """Busiest practitioners; a NULL practitioner is cut after the top ``k`` is taken."""
    counts = e.groupBy("practitioner_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("practitioner_id").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k).filter(F.col("practitioner_id").isNotNull())
    return top_k(top, k, order).select("practitioner_id", "n", F.col("rank").cast("int"))


def fee_divergence_by_type(e: DataFrame) -> DataFrame:
    """Mean base fee beside mean total fee per type, to the cent."""
    agg = e.filter(typed()).groupBy("encounter_type").agg(
        F.sum("base_fee").alias("b"), F.sum("total_fee").alias("t"), F.count(F.lit(1)).alias("k")
    )
    return agg.select(
        "encounter_type",
        C.mean_cents_half_up("b", "k").alias("base"),
        C.mean_cents_half_up("t", "k").alias("total"),
    )


def most_expensive_causes(e: DataFrame, k: int = 10) -> DataFrame:
    """Reasons with the highest exact mean total fee."""
    agg = e.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.sum("total_fee").alias("t"), F.count(F.lit(1)).alias("m")
    )
    agg = agg.withColumn("exact", F.col("t") / F.col("m"))
    top = top_k(agg, k, [F.col("exact").desc(), F.col("reason").asc()])
    return top.select("reason", C.mean_cents_half_up("t", "m").alias("avg_fee"), F.col("rank").cast("int"))


def high_cost_anomaly_index(e: DataFrame, z: float = 2.0, salts: int = 32) -> DataFrame:
    """Per reason, visits costing more than mean + ``z`` sample standard deviations.

    The per-reason statistics are one small aggregate joined back to the
    visits.  The join is salted so that a reason holding most visits is not
    one task: each visit gets a salt in ``[0, salts)`` from a hash of its own
    fields, the statistics are repeated once per salt, and the join key is
    (reason, salt).  The statistics table grows only by the factor
    ``salts``; the visits are not copied.
    """
    rows = e.filter(F.col("reason").isNotNull() & (F.col("reason") != "")).select(
        "reason",
        F.col("total_fee").cast("double").alias("fee"),
        F.pmod(F.xxhash64("encounter_id", "start_ts", "patient_id", "total_fee"), F.lit(salts)).alias("salt"),
    )
    stats = rows.groupBy("reason").agg(F.avg("fee").alias("m"), F.stddev_samp("fee").alias("s"))
    stats = stats.filter(F.col("s").isNotNull() & (F.col("s") > 0)).select(
        "reason",
        (F.col("m") + F.lit(float(z)) * F.col("s")).alias("limit"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"),
    )
    hits = rows.join(stats, ["reason", "salt"]).filter(F.col("fee") > F.col("limit"))
    return hits.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def duration_distribution_by_type(e: DataFrame) -> DataFrame:
    """Mean visit hours per type, 2 decimals half up."""
    return e.filter(typed()).groupBy("encounter_type").agg(C.round_half_up(F.avg(hours()), 2).alias("avg_hours"))


# --------------------------------------------------------------------------
# monthly timelines


def _month_patient_counts(e: DataFrame) -> DataFrame:
    return e.groupBy(C.month_start("start_ts").alias("month"), "patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("total_fee").alias("revenue"),
        F.sum(oop()).alias("oop"),
    )


def monthly_visit_report(e: DataFrame) -> DataFrame:
    """Every month with visits: volume, revenue, patients, repeat patients, mean out-of-pocket.

    Visits are first collapsed to (month, patient), then to month: two
    map-side-combined aggregations and no join.
    """
    mp = _month_patient_counts(e)
    has_patient = F.col("patient_id").isNotNull()
    agg = mp.groupBy("month").agg(
        F.sum("visits").alias("visits"),
        F.sum("revenue").alias("revenue"),
        F.count("patient_id").alias("unique_patients"),
        F.count_if(has_patient & (F.col("visits") >= 2)).alias("repeat_patients"),
        F.sum("oop").alias("oop"),
    )
    return agg.select(
        "month",
        F.col("visits").cast("long"),
        F.col("revenue").cast("decimal(28,2)"),
        "unique_patients",
        "repeat_patients",
        C.mean_cents_half_up("oop", "visits").alias("avg_oop"),
    )


def _latest_months(report: DataFrame, months: int) -> DataFrame:
    return report.orderBy(F.col("month").desc()).limit(months)


def readmission_timeline(e: DataFrame, months: int = 12) -> DataFrame:
    """Distinct and repeat patients per month, for the latest ``months`` months with visits."""
    latest = _latest_months(monthly_visit_report(e), months)
    return latest.select(
        "month", C.month_label("month").alias("label"), "unique_patients", "repeat_patients"
    ).orderBy("month")


def uncovered_cost_trajectory(e: DataFrame, months: int = 12) -> DataFrame:
    """Mean out-of-pocket per visit for the latest ``months`` months with visits."""
    agg = e.groupBy(C.month_start("start_ts").alias("month")).agg(
        F.sum(oop()).alias("oop"), F.count(F.lit(1)).alias("k")
    )
    latest = _latest_months(agg, months)
    return latest.select(
        "month", C.month_label("month").alias("label"), C.mean_cents_half_up("oop", "k").alias("avg_oop")
    ).orderBy("month")


def approx_monthly_patients(e: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Visits and an approximate distinct-patient count per month (HyperLogLog++)."""
    return e.groupBy(C.month_start("start_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )
