"""Predict returns: a model fitted on visits whose outcome was known at an earlier date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.config import warehouse_dir
from caregrid.functions import columns as C
from caregrid.operators.sequences import HOUR, distinct_visits, returned_within
from caregrid.sources.store import materialize

DAY = 24 * HOUR
#: Days before a visit's end in which the patient's visits are counted.
PAST = (7, 30, 90, 365)


def visit_features(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Per ended visit: whether the patient returned within ``days``, and what was known at its end.

    Known are the visits that had started by then, this one included: how many of
    them in the last week, month, quarter and year, and in all.
    """
    visits = distinct_visits(encounters, ["patient_id", "start_ts", "end_ts"])
    end = F.unix_micros("end_ts")
    marks = {"known": (end, True)} | {f"until_{n}": (end - n * DAY, False) for n in PAST}
    rows = returned_within(visits, 24 * days, ["encounter_id", "patient_id", "end_ts"], **marks)
    recent = {f"last_{n}": F.log1p(F.col("known") - F.col(f"until_{n}")) for n in PAST}
    return rows.select(
        "encounter_id", "patient_id", "end_ts", "returned",
        *(column.alias(name) for name, column in recent.items()), F.log1p("known").alias("all"),
    )


def readmission_risk(encounters: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """The chance that the patient returns within ``days``, for visits of the year that can be judged by now.

    These ended at least ``days`` before ``as_of``, in the 365 days up to then.  The
    model is fitted on visits that ended at least ``days`` before that year began, so
    their returns were known by then.  Without both outcomes among those, every
    visit gets their share of returns.
    """
    # Kept as a table, because the model reads the features several times.
    rows = materialize(visit_features(encounters, days), warehouse_dir(encounters.sparkSession), "visit_features")
    names = [*(f"last_{n}" for n in PAST), "all"]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).drop(*names)
    until = C.as_of_midnight(as_of) - F.make_dt_interval(F.lit(days))
    since = until - F.make_dt_interval(F.lit(365))
    known = rows.where(F.col("end_ts") < since - F.make_dt_interval(F.lit(days)))
    known = known.withColumn("label", F.col("returned").cast("double"))
    asked = rows.where((F.col("end_ts") >= since) & (F.col("end_ts") < until))
    share, both = known.agg(F.avg("label"), F.count_distinct("label") == 2).first()
    if both:
        model = LogisticRegression(maxIter=30, regParam=1e-4).fit(known)
        chance = vector_to_array("probability")[1]
        asked = model.transform(asked)
    else:
        chance = F.lit(0.5 if share is None else float(share))
    return asked.select("encounter_id", "patient_id", "returned", chance.alias("probability"))
