"""Cleaning rules: raw export rows to the cleaned tables the metrics read.

Each rule is a single projection (no filter, no deduplication), so it
fuses with the scan and with whatever metric consumes it, and one output
row exists per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import columns as C
from caregrid.schemas import placeholders


def _drop_placeholders(df: DataFrame, table: str) -> DataFrame:
    return df.drop(*placeholders(table))


def clean_patients(raw: DataFrame) -> DataFrame:
    """Patient rules.

    Names lose one trailing run of digits; the salutation is derived from
    gender (``Mr.`` for exactly ``M``, else ``Ms.``); missing passport and
    middle name read ``N/A``, missing doctorate ``No doctorate`` and missing
    marital status ``Unknown``; postal codes shorter than five characters
    are left-padded with zeros (a leading zero lost to a numeric export).
    """
    pc = F.col("postal_code")
    df = raw.withColumns(
        {
            "salutation": F.when(F.col("gender") == "M", "Mr.").otherwise("Ms."),
            "first_name": C.strip_trailing_digits("first_name"),
            "middle_name": F.coalesce(C.strip_trailing_digits("middle_name"), F.lit("N/A")),
            "last_name": C.strip_trailing_digits("last_name"),
            "passport": F.coalesce(F.col("passport"), F.lit("N/A")),
            "doctorate": F.coalesce(F.col("doctorate"), F.lit("No doctorate")),
            "marital_status": F.coalesce(F.col("marital_status"), F.lit("Unknown")),
            "postal_code": F.when(F.length(pc) < 5, F.lpad(pc, 5, "0")).otherwise(pc),
        }
    )
    return _drop_placeholders(df, "patients")


def clean_conditions(raw: DataFrame, parse: str = "first_paren") -> DataFrame:
    """Condition rules: ``description`` becomes ``concept`` and ``tag``.

    With ``parse="first_paren"`` (the default) the concept is the trimmed
    text before the first ``(`` and the tag the trimmed text from that
    bracket to a final ``)``; a description without that shape gives ``''``.
    ``parse="last_paren"`` instead takes the last bracket group as the tag,
    which keeps inner brackets such as ``Infection (viral) of ear`` inside
    the concept.
    """
    d = F.col("description")
    if parse == "first_paren":
        concept, tag = C.concept_of(d), C.tag_of(d)
    elif parse == "last_paren":
        shaped = r"(?s)^(.*)\(([^()]*)\)\z"
        concept = F.trim(F.regexp_extract(d, shaped, 1))
        tag = F.trim(F.regexp_extract(d, shaped, 2))
    else:
        raise ValueError(f"unknown parse mode {parse!r}")
    df = _drop_placeholders(raw, "conditions")
    declared = ["onset_date", "resolved_date", "patient_id", "encounter_id", "code"]
    surplus = [F.col(f"`{name}`") for name in df.columns if name not in (*declared, "description")]
    return df.select(*declared, concept.alias("concept"), tag.alias("tag"), *surplus)


def clean_encounters(raw: DataFrame, as_of=None) -> DataFrame:
    """Visit rules: an open visit (NULL end) ends at midnight UTC of ``as_of``."""
    return close_visits(open_encounters(raw), as_of)


def open_encounters(raw: DataFrame) -> DataFrame:
    """Cleaned visits that keep a NULL end while they are open."""
    return _drop_placeholders(raw, "encounters")


def close_visits(visits: DataFrame, as_of=None) -> DataFrame:
    """Ends open visits at midnight UTC of ``as_of``."""
    return visits.withColumn("end_ts", F.coalesce(F.col("end_ts"), C.as_of_midnight(as_of)))


def clean_allergies(raw: DataFrame) -> DataFrame:
    """Allergy rules: title-cased severities, 64-bit reaction and symptom codes."""
    df = _drop_placeholders(raw, "allergies")
    return df.withColumns(
        {
            "severity": C.title_case("severity"),
            "symptom_severity": C.title_case("symptom_severity"),
            "reaction_code": C.parse_int64("reaction_code"),
            "symptom_code": C.parse_int64("symptom_code"),
        }
    )


def clean_medications(raw: DataFrame) -> DataFrame:
    """Prescription rules: the treated-condition code becomes a 64-bit integer."""
    df = _drop_placeholders(raw, "medications")
    return df.withColumn("condition_code", C.parse_int64("condition_code"))


def clean_procedures(raw: DataFrame, shift_minutes: int = C.LOCAL_SHIFT_MINUTES) -> DataFrame:
    """Procedure rules: 64-bit diagnosis code plus local-time display labels.

    The true instants stay in ``start_ts`` and ``end_ts``; the shifted
    labels are added beside them.
    """
    df = _drop_placeholders(raw, "procedures")
    df = df.withColumn("diagnosis_code", C.parse_int64("diagnosis_code"))
    return local_time_labels(df, shift_minutes, "Z")


def local_time_labels(df: DataFrame, minutes: int = C.LOCAL_SHIFT_MINUTES, suffix: str = "Z") -> DataFrame:
    """Add ``start_local`` and ``end_local``: the instants plus ``minutes``.

    Labels read ``yyyy-MM-dd'T'HH:mm:ss`` followed by ``suffix``; a NULL
    instant gives a NULL label.
    """
    return df.withColumns(
        {
            "start_local": C.local_label("start_ts", minutes, suffix),
            "end_local": C.local_label("end_ts", minutes, suffix),
        }
    )


def condition_events(raw: DataFrame) -> DataFrame:
    """Display view of raw conditions for a patient timeline.

    An active episode ends ``Undergoing``; a description shaped
    ``text (tag)`` gives both parts untrimmed, any other gives NULLs.
    """
    d = F.col("description")
    return raw.select(
        F.col("onset_date").alias("event_start"),
        F.coalesce(F.date_format("resolved_date", "yyyy-MM-dd"), F.lit("Undergoing")).alias("event_end"),
        "patient_id",
        "encounter_id",
        "code",
        C.event_description_of(d).alias("event_description"),
        C.event_type_of(d).alias("event_type"),
    )


def encounter_local_times(raw: DataFrame) -> DataFrame:
    """Visit display labels shifted by 5 h 30 min, with a ``Z`` suffix."""
    return local_time_labels(raw.select("encounter_id", "start_ts", "end_ts")).select(
        "encounter_id", "start_local", "end_local"
    )


def medication_local_times(raw: DataFrame) -> DataFrame:
    """Prescription display labels shifted by 5 h 30 min, no zone letter."""
    df = raw.select("encounter_id", "medication_code", "start_ts", "end_ts")
    return local_time_labels(df, suffix="").select(
        "encounter_id", "medication_code", "start_local", "end_local"
    )


def procedure_local_times(raw: DataFrame) -> DataFrame:
    """Procedure display labels shifted by 5 h 30 min, with a ``Z`` suffix."""
    df = raw.select("encounter_id", "procedure_code", "start_ts", "end_ts")
    return local_time_labels(df).select("encounter_id", "procedure_code", "start_local", "end_local")
