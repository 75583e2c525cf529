"""Allergy measures over the cleaned allergy table.

Severities are already title-cased by ``clean_allergies`` and are not
trimmed, so ``'moderate '`` stays apart from ``'Moderate'``.  Every measure
counts rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import columns as C
from caregrid.functions.ranking import top_k


def allergy_kpis(a: DataFrame) -> DataFrame:
    """Allergic population, severe share, drug share and multi-record patient share.

    Rows are collapsed per patient first (NULL one group), then once more,
    so the distinct-patient count needs no separate pass.
    """
    per_patient = a.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("severity") == "Severe").alias("severe"),
        F.count_if(F.col("code_system") == "RxNorm").alias("drug"),
    )
    agg = per_patient.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("k").alias("n"),
        F.sum("severe").alias("severe"),
        F.sum("drug").alias("drug"),
        F.count_if(F.col("k") >= 2).alias("poly"),
    )
    return agg.select(
        F.col("groups").alias("total_allergic_population"),
        C.percent("severe", "n").alias("severe_anaphylactic_risk_rate"),
        C.percent("drug", "n").alias("drug_hypersensitivity_rate"),
        C.percent("poly", "groups").alias("poly_allergen_patient_rate"),
    )


def allergy_risk_stratification(a: DataFrame) -> DataFrame:
    """Rows per allergen class and severity, both present."""
    rows = a.filter(F.col("agent_class").isNotNull() & F.col("severity").isNotNull())
    return rows.groupBy("agent_class", "severity").agg(F.count(F.lit(1)).alias("n"))


def top_causative_agents(a: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agents with the most rows; a NULL agent is a group like any other."""
    counts = a.groupBy("agent").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("agent").asc_nulls_last()]).select(
        "agent", "n", F.col("rank").cast("int")
    )


def severity_distribution(a: DataFrame) -> DataFrame:
    """Rows per (title-cased) severity."""
    return a.filter(F.col("severity").isNotNull()).groupBy("severity").agg(F.count(F.lit(1)).alias("n"))


def allergen_class_breakdown(a: DataFrame) -> DataFrame:
    """Rows per allergen class."""
    return a.filter(F.col("agent_class").isNotNull()).groupBy("agent_class").agg(F.count(F.lit(1)).alias("n"))
