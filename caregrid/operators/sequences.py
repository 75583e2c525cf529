"""Measures over the order of events in a patient's history.

Each sorts a history once and adds up changes along it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600 * 1_000_000


def running_totals(events: DataFrame, keys: list[str], order: list[str], value: str, total: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` over a key's events up to each one, equal ones included.

    ``order`` begins with a time in microseconds.  A history is cut into stretches of about
    a year that are summed apart, and the totals of earlier ones are added afterwards.
    """
    rows = events.withColumn("_year", F.floor(F.col(order[0]) / (366 * 24 * HOUR)))
    inside = Window.partitionBy(*keys, "_year").orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy(*keys, "_year").agg(F.sum(value).alias("_sum"))
    years = years.select(*keys, "_year", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return (
        rows.withColumn(total, F.sum(value).over(inside))
        .join(years, [*keys, "_year"])
        .withColumn(total, F.col(total) + F.col("_before"))
        .drop("_year", "_before")
    )


def concurrent_medications(medications: DataFrame) -> DataFrame:
    """How many different medications each patient took at once at most, and since when.

    A prescription runs from its start up to, but not including, its end, without
    an end forever, and never if the end is not after the start.  Prescriptions of
    one medication that overlap count once.
    """
    micros = {name: F.unix_micros(F.col(name)) for name in ("start_ts", "end_ts")}
    running = medications.where("end_ts IS NULL OR end_ts > start_ts")
    running = running.select("patient_id", "medication_code", *(column.alias(name) for name, column in micros.items()))
    change = F.inline(
        F.array(
            F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change")),
        )
    )
    medication = ["patient_id", "medication_code"]
    changes = running.distinct().select(*medication, change).where("at IS NOT NULL")
    changes = changes.groupBy(*medication, "at").agg(F.sum("change").alias("change"))
    # A medication begins where its first prescription starts to run, and stops with the last.
    open_ = running_totals(changes, medication, ["at"], "change", "open")
    taken = (F.col("open") > 0).cast("int") - (F.col("open") - F.col("change") > 0).cast("int")
    changes = open_.groupBy("patient_id", "at").agg(F.sum(taken).alias("change"))
    at_once = running_totals(changes, ["patient_id"], ["at"], "change", "n")
    most = at_once.groupBy("patient_id").agg(F.max(F.struct("n", (-F.col("at")).alias("at"))).alias("most"))
    return most.select(
        "patient_id",
        F.col("most.n").cast("long").alias("most_at_once"),
        F.timestamp_micros(-F.col("most.at")).alias("reached_at"),
    )


def starts_until(visits: DataFrame, marks: Mapping[str, tuple[Column, bool]], carried: list[str]) -> DataFrame:
    """``carried`` columns of each visit, and how many visits of its patient had started at each mark.

    A mark is a time in microseconds, and whether visits that start in that very moment count; the
    visit itself counts like any other.  Visits must be distinct; those without a patient are left out.
    Visits are dealt to tasks by patient before their starts and marks are laid out, so only the
    visits themselves move.  Both are sorted together and counted in one pass, so a long history is
    never compared with itself.
    """

    def event(at: Column, turn: int, start: int, mark: str | None, visit: Column) -> Column:
        values = {"at": at, "turn": F.lit(turn), "start": F.lit(start), "mark": F.lit(mark).cast("string"), "visit": visit}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    whole = F.struct(*carried)
    absent = F.when(F.lit(False), whole)
    events = [event(F.unix_micros("start_ts"), 1, 1, None, absent), event(F.lit(0).cast("long"), 0, 0, "", whole)]
    events += [event(at, 2 if included else 0, 0, name, absent) for name, (at, included) in marks.items()]
    rows = visits.where("patient_id IS NOT NULL").repartition("patient_id")
    rows = rows.withColumn("_number", F.monotonically_increasing_id())
    rows = rows.select(F.col("patient_id").alias("_patient"), "_number", F.inline(F.array(*events))).where("at IS NOT NULL")
    counted = rows.withColumn("n", F.sum("start").over(Window.partitionBy("_patient").orderBy("at", "turn")))
    totals = [F.max(F.when(F.col("mark") == name, F.col("n"))).alias(name) for name in marks]
    found = counted.where("mark IS NOT NULL").groupBy("_patient", "_number").agg(F.max("visit").alias("visit"), *totals)
    return found.select("visit.*", *marks)


def distinct_visits(encounters: DataFrame, columns: list[str]) -> DataFrame:
    """One row per visit; rows that repeat an ``encounter_id`` are copies."""
    first = [F.min(name).alias(name) for name in columns]
    return encounters.groupBy("encounter_id").agg(*first)


def returned_within(visits: DataFrame, hours: int, carried: list[str], **marks: tuple[Column, bool]) -> DataFrame:
    """Adds ``returned``: another visit of the patient starts at the visit's end or up to ``hours`` later.

    Only visits with an end are returned, with ``carried`` and the further marks.
    """
    end = F.unix_micros("end_ts")
    window = {"_before": (end, False), "_after": (end + hours * HOUR, True)}
    visits = visits.withColumn("_itself", F.unix_micros("start_ts").between(end, end + hours * HOUR))
    counted = starts_until(visits, window | marks, [*carried, "_itself"]).where("_after IS NOT NULL")
    others = F.col("_after") - F.col("_before") - F.col("_itself").cast("int")
    return counted.select(*carried, (others > 0).alias("returned"), *marks)


def hospital_readmissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Per hospital: ended inpatient stays, and how many were followed by another one within ``days``.

    The following stay may be at any hospital and may still be open.
    """
    stays = encounters.where(F.lower("encounter_type") == "inpatient")
    stays = distinct_visits(stays, ["patient_id", "hospital_id", "start_ts", "end_ts"])
    followed = returned_within(stays, 24 * days, ["encounter_id", "hospital_id"])
    counts = followed.groupBy("hospital_id").agg(
        F.count("*").alias("stays"), F.count_if("returned").alias("readmitted")
    )
    return counts.withColumn("rate", F.col("readmitted") / F.col("stays") * 100.0)
