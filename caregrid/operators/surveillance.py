"""Watching over a population: bed use, outbreaks, side effects, survival and care that is overdue.

Each measure first reduces its rows to one per person and code, or to counts per day or
week, and only then sorts.  What is sorted in one task is bounded by the calendar,
not by the number of records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.config import to_date
from caregrid.functions import columns as C
from caregrid.operators.sequences import distinct_visits

#: Days after which an open disorder counts as chronic.
CHRONIC_DAYS = 90


def hospital_census(encounters: DataFrame, as_of=None) -> DataFrame:
    """Inpatients that each hospital admitted, discharged and kept overnight, per day before ``as_of``.

    A stay that ends at midnight was overnight and is discharged on the new day.  Stays are
    counted where they begin and end, so the days between cost nothing until the result is laid out.
    """
    stays = encounters.where(F.lower("encounter_type") == "inpatient")
    stays = distinct_visits(stays, ["hospital_id", "start_ts", "end_ts"]).where("end_ts IS NULL OR end_ts >= start_ts")

    def change(at: str, admitted: int, discharged: int):
        values = {"day": F.to_date(at), "admitted": F.lit(admitted), "discharged": F.lit(discharged)}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    until = C.as_of_date(as_of)
    changes = stays.select("hospital_id", F.inline(F.array(change("start_ts", 1, 0), change("end_ts", 0, 1))))
    days = changes.where(F.col("day") < until).groupBy("hospital_id", "day")
    days = days.agg(F.sum("admitted").alias("admitted"), F.sum("discharged").alias("discharged"))
    order = Window.partitionBy("hospital_id").orderBy("day")
    days = days.select(
        "*",
        F.sum(F.col("admitted") - F.col("discharged")).over(order).alias("overnight"),
        F.coalesce(F.lead("day").over(order), until).alias("next"),
    )
    # Days without a change repeat the number kept overnight, as long as there is anybody.
    last = F.when(F.col("overnight") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    laid_out = days.withColumn("shown", F.explode(F.sequence("day", last)))
    changed = F.col("shown") == F.col("day")
    return laid_out.select(
        "hospital_id",
        F.col("shown").alias("day"),
        F.when(changed, F.col("admitted")).otherwise(0).alias("admitted"),
        F.when(changed, F.col("discharged")).otherwise(0).alias("discharged"),
        "overnight",
    )


def outbreak_alerts(conditions: DataFrame, patients: DataFrame, baseline: int = 8, min_cases: int = 3) -> DataFrame:
    """Weeks in which a county had more new cases of a condition than the ``baseline`` weeks before suggest.

    An alert needs more than their mean plus two sample standard deviations; weeks without a
    case count as 0.  The comparison is made in whole numbers, so that rounding never decides.
    """
    if baseline < 2:
        raise ValueError("a standard deviation needs a baseline of two weeks or more")
    week = F.trunc("onset_date", "week").alias("week")
    people = patients.groupBy("patient_id").agg(F.min("county").alias("county"))
    cases = conditions.select("patient_id", "code", week).distinct().join(people, "patient_id")
    cases = cases.groupBy("county", "code", "week").agg(F.count("*").alias("cases"))
    number = F.floor(F.datediff("week", F.lit(dt.date(1970, 1, 5))) / 7)
    before = Window.partitionBy("county", "code").orderBy(number).rangeBetween(-baseline, -1)
    cases = cases.select(
        "*",
        F.coalesce(F.sum("cases").over(before), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0)).alias("squares"),
    )
    # With n weeks: cases - total / n > 2 * deviation, multiplied by n and squared.
    above = baseline * F.col("cases") - F.col("total")
    spread = baseline * F.col("squares") - F.col("total") * F.col("total")
    alert = (above > 0) & ((baseline - 1) * above * above > 4 * baseline * spread)
    expected = (F.col("total") / F.lit(baseline)).alias("expected")
    return cases.where(alert & (F.col("cases") >= min_cases)).select("county", "code", "week", "cases", expected)


def side_effect_signals(medications: DataFrame, conditions: DataFrame, days: int = 365) -> DataFrame:
    """How many people first had a condition within ``days`` after, and before, they first took a medication.

    First dates are compared within stretches of ``days`` and their neighbours only, so
    a long history isn't compared with itself as a whole.
    """
    taken = medications.groupBy("patient_id", "medication_code").agg(F.to_date(F.min("start_ts")).alias("taken"))
    began = conditions.groupBy("patient_id", F.col("code").alias("condition_code"))
    began = began.agg(F.min("onset_date").alias("began"))

    def stretch(day: str):
        return F.floor(F.unix_date(day) / days)

    near = F.explode(F.sequence(stretch("taken") - 1, stretch("taken") + 1))
    pairs = taken.withColumn("stretch", near).join(
        began.withColumn("stretch", stretch("began")), ["patient_id", "stretch"]
    )
    later = F.datediff("began", "taken")
    counts = pairs.where((later != 0) & later.between(-days, days)).groupBy("medication_code", "condition_code")
    counts = counts.agg(F.count_if(later > 0).alias("after"), F.count_if(later < 0).alias("before"))
    return counts.withColumn("ratio", F.try_divide("after", "before"))


def survival_after_diagnosis(conditions: DataFrame, patients: DataFrame, as_of=None) -> DataFrame:
    """Kaplan-Meier estimate per condition: the share of people alive after a number of days.

    Time runs from a person's first onset to their death, or to ``as_of`` for those who were alive
    then.  There is a row for day 0 and for each day on which somebody died.
    """
    until = C.as_of_date(as_of)
    people = patients.groupBy("patient_id").agg(F.min("death_date").alias("death"))
    onsets = conditions.groupBy("patient_id", "code").agg(F.min("onset_date").alias("onset")).join(people, "patient_id")
    died = F.coalesce(F.col("death") <= until, F.lit(False))
    times = onsets.select("code", died.alias("died"), F.datediff(F.when(died, F.col("death")).otherwise(until), "onset").alias("days"))
    # Everybody is also there on day 0, which gives each condition its first row.
    last = F.struct("days", F.col("died").cast("long").alias("deaths"), F.lit(1).cast("long").alias("ended"))
    first = F.struct(F.lit(0).alias("days"), F.lit(0).cast("long").alias("deaths"), F.lit(0).cast("long").alias("ended"))
    ends = times.where("days >= 0").select("code", F.inline(F.array(last, first))).groupBy("code", "days")
    ends = ends.agg(F.sum("deaths").alias("deaths"), F.sum("ended").alias("ended"))
    from_here = Window.partitionBy("code").orderBy(F.col("days").desc())
    so_far = Window.partitionBy("code").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(from_here)).where("days = 0 OR deaths > 0")
    alive = F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far)
    return at_risk.select("code", "days", "at_risk", "deaths", alive.alias("survival"))


def treatment_pathways(medications: DataFrame) -> DataFrame:
    """The orders in which people were first given the medications for a condition, and how common each is.

    ``medications`` are cleaned prescriptions.  A medication counts from its first prescription for
    the condition; of those that began together the smaller code comes first.
    """
    person = ["condition_code", "patient_id"]
    firsts = medications.where("condition_code IS NOT NULL").groupBy(*person, "medication_code")
    firsts = firsts.agg(F.min("start_ts").alias("start_ts"))
    steps = F.array_sort(F.collect_list(F.struct("start_ts", "medication_code")))
    pathways = firsts.groupBy(*person).agg(steps.getField("medication_code").alias("pathway"))
    counts = pathways.groupBy("condition_code", "pathway").agg(F.count("*").alias("patients"))
    totals = counts.groupBy("condition_code").agg(F.sum("patients").alias("total"))
    return counts.join(totals, "condition_code").select(
        "condition_code", "pathway", "patients", C.percent("patients", "total").alias("share")
    )


def overdue_follow_ups(patients: DataFrame, conditions: DataFrame, encounters: DataFrame, as_of=None) -> DataFrame:
    """Living people with a chronic disorder and no visit in the year before ``as_of`` or later.

    ``conditions`` are cleaned ones.  ``last_visit`` is NULL for people who never had a visit.
    """
    day = to_date(as_of)
    chronic = conditions.where("tag = 'disorder' AND resolved_date IS NULL")
    chronic = chronic.where(F.col("onset_date") <= F.lit(day - dt.timedelta(CHRONIC_DAYS))).groupBy("patient_id")
    chronic = chronic.agg(F.array_sort(F.collect_set("code")).alias("conditions"))
    living = patients.groupBy("patient_id").agg(F.max("death_date").alias("death")).where("death IS NULL")
    visits = encounters.groupBy("patient_id").agg(F.max("start_ts").alias("last_visit"))
    seen = F.col("last_visit") >= C.as_of_midnight(day - dt.timedelta(365))
    listed = living.join(chronic, "patient_id").join(visits, "patient_id", "left")
    return listed.where(~F.coalesce(seen, F.lit(False))).select("patient_id", "conditions", "last_visit")
