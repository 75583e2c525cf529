"""Views that bring the six tables together: audits, summaries, alerts and costs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions import columns as C

Tables = Mapping[str, DataFrame]
MONEY = "decimal(28,2)"

#: Where each table's rows begin and end.
SPANS = {
    "patients": ("birth_date", "death_date"),
    "encounters": ("start_ts", "end_ts"),
    "conditions": ("onset_date", "resolved_date"),
    "medications": ("start_ts", "end_ts"),
    "procedures": ("start_ts", "end_ts"),
    "allergies": ("recorded_date", "stop_date"),
}


def problems_of(table: str) -> list[str]:
    """The problems that a row of the table can have."""
    links = [] if table == "patients" else ["unknown_patient"]
    links += [] if table in ("patients", "encounters") else ["unknown_visit", "other_patient"]
    return [*links, "ends_before_start"]


def rows_with_problems(tables: Tables) -> DataFrame:
    """``table_name, problem, patient_id, record`` for each problem of each raw row.

    A row's patient or visit may be unknown, its visit may be another patient's,
    and it may end before it starts.  ``record`` is the whole row as JSON.
    """
    people = tables["patients"].select(F.col("patient_id").alias("_person")).distinct()
    visits = tables["encounters"].groupBy(F.col("encounter_id").alias("_visit"))
    visits = visits.agg(F.min("patient_id").alias("_first"), F.max("patient_id").alias("_last"))
    found = []
    for table, (start, end) in SPANS.items():
        rows = tables[table]
        rows = rows.select("*", F.to_json(F.struct(*rows.columns)).alias("record"))
        tests = {"ends_before_start": F.col(end) < F.col(start)}
        if table != "patients":
            rows = rows.join(people, F.col("patient_id") == F.col("_person"), "left")
            tests["unknown_patient"] = F.col("_person").isNull()
        if table not in ("patients", "encounters"):
            rows = rows.join(visits, F.col("encounter_id") == F.col("_visit"), "left")
            tests["unknown_visit"] = F.col("encounter_id").isNotNull() & F.col("_visit").isNull()
            tests["other_patient"] = (F.col("_first") != F.col("patient_id")) | (F.col("_last") != F.col("patient_id"))
        problems = F.array_compact(F.array(*(F.when(tests[name], name) for name in problems_of(table))))
        found.append(rows.select(F.lit(table).alias("table_name"), F.explode(problems).alias("problem"), "patient_id", "record"))
    return reduce(DataFrame.unionByName, found)


def problem_counts(spark: SparkSession, found: DataFrame) -> DataFrame:
    """``table_name, problem, n`` for every problem a table can have, 0 included."""
    every = [(table, problem) for table in SPANS for problem in problems_of(table)]
    every = spark.createDataFrame(every, "table_name string, problem string")
    counts = found.groupBy("table_name", "problem").count()
    return every.join(counts, ["table_name", "problem"], "left").select(
        "table_name", "problem", F.coalesce("count", F.lit(0)).cast("long").alias("n")
    )


def patient_summary(tables: Tables) -> DataFrame:
    """One row per person of the patient table that sums up their record in all six tables.

    Every table is reduced to one row per person and counted thing; these rows
    are merged together, instead of joining the tables.  Repeated rows count once.
    """

    def things(table: str, kind: str, key: str, where: str = "true", latest=None, fee=None) -> DataFrame:
        none = F.lit(None)
        return tables[table].where(where).select(
            "patient_id",
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("thing"),
            (none if latest is None else F.col(latest)).cast("timestamp").alias("latest"),
            (none if fee is None else F.col(fee)).cast("decimal(18,2)").alias("fee"),
        )

    parts = [
        things("patients", "person", "patient_id"),
        things("patients", "died", "patient_id", "death_date IS NOT NULL"),
        things("encounters", "visits", "encounter_id", latest="start_ts", fee="total_fee"),
        things("conditions", "active_conditions", "code", "resolved_date IS NULL"),
        things("medications", "ongoing_medications", "medication_code", "end_ts IS NULL"),
        things("procedures", "procedures", "procedure_code"),
        things("allergies", "allergies", "agent_code"),
    ]
    once = reduce(DataFrame.unionByName, parts).where("thing IS NOT NULL").groupBy("patient_id", "kind", "thing")
    once = once.agg(F.max("latest").alias("latest"), F.max("fee").alias("fee"))

    def number(kind: str):
        return F.count_if(F.col("kind") == kind).alias(kind)

    people = once.groupBy("patient_id").agg(
        number("person"),
        (F.count_if(F.col("kind") == "died") > 0).alias("died"),
        number("visits"),
        F.max("latest").alias("latest_visit"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("visit_fees"),
        *map(number, ("active_conditions", "ongoing_medications", "procedures", "allergies")),
    )
    return people.where("person > 0").drop("person")


def condition_costs(encounters: DataFrame, medications: DataFrame, procedures: DataFrame) -> DataFrame:
    """Visits, prescriptions and procedures recorded for each condition, with their amounts and patients.

    Takes raw rows, which all count.  Those whose condition code is no 64-bit
    integer belong to no condition.
    """
    sources = {
        "visits": (encounters, "diagnosis_code", "diagnosis", "total_fee", "visit_fees"),
        "prescriptions": (medications, "condition_code", "condition_treated", "net_cost", "medication_cost"),
        "procedures": (procedures, "diagnosis_code", "diagnosis", "cost", "procedure_cost"),
    }
    parts = []
    for kind, (rows, code, name, amount, _) in sources.items():
        columns = {"condition_code": C.parse_int64(code), "name": F.col(name), "kind": F.lit(kind), "amount": F.col(amount)}
        parts.append(rows.select("patient_id", *(column.alias(new) for new, column in columns.items())))
    rows = reduce(DataFrame.unionByName, parts).where("condition_code IS NOT NULL")
    numbers, sums = [], []
    for kind, (*_, total) in sources.items():
        numbers.append((kind, F.count_if(F.col("kind") == kind)))
        sums.append((total, F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast(MONEY)))
    # First by patient, so that a frequent condition is added up in many tasks.
    by_patient = rows.groupBy("condition_code", "patient_id").agg(
        F.min("name").alias("name"), *(column.alias(name) for name, column in numbers + sums)
    )
    return by_patient.groupBy("condition_code").agg(
        F.min("name").alias("name"),
        F.count("patient_id").alias("patients"),
        *(F.sum(name).alias(name) for name, _ in numbers),
        *(F.sum(name).cast(MONEY).alias(name) for name, _ in sums),
    )


def condition_catalogue(conditions: DataFrame) -> DataFrame:
    """All conditions by full name and tag: codes, rows, active rows and patients.

    The tag is what the last pair of brackets at the end of the description holds;
    brackets before it stay in the name, and a description without any is a name.
    """
    text = F.trim("description")
    tagged = r"(?s)^(.*)\((.*)\)\z"
    shaped = text.rlike(tagged)
    rows = conditions.select(
        F.when(shaped, F.trim(F.regexp_extract(text, tagged, 1))).otherwise(text).alias("concept"),
        F.when(shaped, F.trim(F.regexp_extract(text, tagged, 2))).otherwise("").alias("tag"),
        "code",
        "patient_id",
        F.col("resolved_date").isNull().alias("active"),
    )
    by_patient = rows.groupBy("concept", "tag", "patient_id").agg(
        F.array_sort(F.collect_set("code")).alias("codes"), F.count("*").alias("n"), F.count_if("active").alias("active")
    )
    return by_patient.groupBy("concept", "tag").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes"),
        F.sum("n").alias("n"),
        F.sum("active").alias("active"),
        F.count("patient_id").alias("patients"),
    )


def allergy_alerts(allergies: DataFrame, medications: DataFrame) -> DataFrame:
    """Prescriptions of a drug to which the patient already had a recorded allergy.

    A drug allergy names its agent; a prescription raises an alert if its text
    contains that name in any letter case and it starts on the allergy's date or later.
    Names are looked for in each patient's distinct texts only.
    """
    agent = F.lower(F.trim("agent"))
    drugs = allergies.where((F.lower("code_system") == "rxnorm") & (agent != ""))
    drugs = drugs.groupBy("patient_id", agent.alias("agent")).agg(F.min("recorded_date").alias("since"))
    names = medications.select("patient_id", "medication").distinct()
    matching = names.join(drugs, "patient_id").where(F.contains(F.lower("medication"), F.col("agent")))
    prescriptions = medications.select("patient_id", "encounter_id", "medication_code", "medication", "start_ts")
    return (
        prescriptions.distinct()
        .join(matching, ["patient_id", "medication"])
        .where(F.col("since") <= F.to_date("start_ts"))
        .select("patient_id", "encounter_id", "medication_code", "medication", "start_ts", "agent")
    )
