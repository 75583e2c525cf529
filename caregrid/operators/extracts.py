"""Whole records of people for use elsewhere: nested histories, and a table without names for research."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions import columns as C

#: What is recorded at a visit.
RECORDED = ("conditions", "medications", "procedures", "allergies")
#: Traits by which somebody could be recognised.
TRAITS = ["age_band", "gender", "race", "state"]
#: Traits that are given up, one after the other, where too few people share them.
GIVEN_UP = ["race", "state", "gender"]

JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"}


def patient_histories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One nested JSON document per person in ``patients``, made from the six cleaned tables.

    ``person`` holds their patient rows, ``visits`` their visits, each with what was recorded at it,
    and ``other`` the records that belong to none of their own visits.  Equal rows appear once.
    The tables are stacked and dealt to tasks by person once, then grouped there by visit and by person.
    """

    def stacked(name: str) -> DataFrame:
        df = tables[name]
        visit = F.lit(None).cast("string") if name == "patients" else F.col("encounter_id")
        return df.select("patient_id", visit.alias("encounter_id"), F.struct(*df.columns).alias(name))

    def all_of(name: str | Column) -> Column:
        return F.flatten(F.collect_list(name))

    names = ("patients", "encounters", *RECORDED)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(stacked, names)).repartition("patient_id")
    visits = rows.groupBy("patient_id", "encounter_id").agg(*(F.collect_set(name).alias(name) for name in names))
    columns = tables["encounters"].columns
    whole = F.transform("encounters", lambda v: F.struct(*(v[c].alias(c) for c in columns), *RECORDED))
    unseen = F.size("encounters") == 0
    people = visits.groupBy("patient_id").agg(
        all_of("patients").alias("person"),
        all_of(whole).alias("visits"),
        F.struct(*(all_of(F.when(unseen, F.col(name))).alias(name) for name in RECORDED)).alias("other"),
    )
    document = F.to_json(F.struct("person", "visits", "other"), JSON_TIMES)
    return people.where(F.size("person") > 0).select("patient_id", document.alias("history"))


def pseudonyms(secret: bytes):
    """A column function that names people by a keyed hash of their id.

    The key stays inside the function: as a literal it would be printed in plans and event logs.
    """

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest())

    return pseudonym


def shared_traits(people: DataFrame, k: int) -> DataFrame:
    """For each combination of traits, how many of ``GIVEN_UP`` must go so that ``k`` people share the rest.

    Combinations that stay too rare are left out.  Only the counts of combinations are compared.
    """
    found = people.groupBy(*TRAITS).agg(F.count("*").alias("n"))
    found = found.withColumn("given_up", F.when(F.col("n") >= k, 0))
    for step in range(1, len(GIVEN_UP) + 1):
        kept = [trait for trait in TRAITS if trait not in GIVEN_UP[:step]]
        left = F.sum(F.when(F.col("given_up").isNull(), F.col("n"))).over(Window.partitionBy(*kept))
        found = found.withColumn("given_up", F.coalesce("given_up", F.when(left >= k, step)))
    return found.where("given_up IS NOT NULL").drop("n")


def research_extract(
    patients: DataFrame, conditions: DataFrame, medications: DataFrame, secret: bytes, as_of=None, k: int = 5
) -> DataFrame:
    """One row per person with broad traits and medical codes; at least ``k`` people share the traits shown.

    Race, then state, then gender become NULL for people who would stand out with them;
    who still does is withheld.
    """
    if k < 1 or not secret:
        raise ValueError("k must be 1 or more, and the secret must not be empty")
    first = {"race": F.lower("race")}
    columns = ["birth_date", "death_date", "gender", "race", "state"]
    people = patients.groupBy("patient_id").agg(*(F.min(first.get(c, F.col(c))).alias(c) for c in columns))
    until = F.coalesce("death_date", C.as_of_date(as_of))
    decade = F.greatest(F.floor(F.datediff(until, "birth_date") / C.DAYS_PER_YEAR / 10), F.lit(0)) * 10
    band = F.when(decade >= 90, "90+").otherwise(F.concat_ws("-", decade, decade + 9))
    people = people.select("patient_id", F.when(decade.isNotNull(), band).alias("age_band"), *TRAITS[1:])

    levels = shared_traits(people, k).select(*(F.col(t).alias(f"_{t}") for t in TRAITS), "given_up")
    same = reduce(lambda a, b: a & b, (F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS))
    shown = {t: F.when(F.col("given_up") <= i, F.col(t)) for i, t in enumerate(GIVEN_UP)}
    people = people.join(levels, same).withColumns(shown)

    def codes(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.groupBy("patient_id").agg(F.array_sort(F.collect_set(column)).alias(name))

    people = people.join(codes(conditions, "code", "conditions"), "patient_id", "left")
    people = people.join(codes(medications, "medication_code", "medications"), "patient_id", "left")
    none = F.array().cast("array<bigint>")
    lists = (F.coalesce(name, none).alias(name) for name in ("conditions", "medications"))
    return people.select(pseudonyms(secret)("patient_id").alias("person"), *TRAITS, *lists)
