"""Declared schemas of the six raw export tables and their cleaned forms.

Raw exports are bound by position: whatever the header or file says, the
n-th column gets the n-th declared name and type.  Columns marked as
placeholders sit in the export but carry nothing the analytics use; the
load jobs drop them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
L = T.LongType()
DBL = T.DoubleType()
MONEY = T.DecimalType(18, 2)

# (name, type, placeholder) in export order.
RAW_COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "patients": [
        ("patient_id", S, False),
        ("birth_date", D, False),
        ("death_date", D, False),
        ("ssn", S, False),
        ("driver_license", S, False),
        ("passport", S, False),
        ("salutation", S, False),
        ("first_name", S, False),
        ("middle_name", S, False),
        ("last_name", S, False),
        ("doctorate", S, False),
        ("maiden_name", S, True),
        ("marital_status", S, False),
        ("race", S, False),
        ("ethnicity", S, False),
        ("gender", S, False),
        ("birthplace", S, False),
        ("address", S, False),
        ("city", S, False),
        ("state", S, False),
        ("county", S, False),
        ("fips_code", S, True),
        ("postal_code", S, False),
        ("latitude", DBL, False),
        ("longitude", DBL, False),
        ("lifetime_expenses", DBL, True),
        ("lifetime_coverage", DBL, True),
        ("income", L, False),
    ],
    "encounters": [
        ("encounter_id", S, False),
        ("start_ts", TS, False),
        ("end_ts", TS, False),
        ("patient_id", S, False),
        ("hospital_id", S, False),
        ("practitioner_id", S, False),
        ("payer_id", S, True),
        ("encounter_type", S, False),
        ("reason_code", L, False),
        ("reason", S, False),
        ("base_fee", MONEY, False),
        ("total_fee", MONEY, False),
        ("coverage", MONEY, False),
        ("diagnosis_code", S, False),
        ("diagnosis", S, False),
    ],
    "conditions": [
        ("onset_date", D, False),
        ("resolved_date", D, False),
        ("patient_id", S, False),
        ("encounter_id", S, False),
        ("code_system", S, True),
        ("code", L, False),
        ("description", S, False),
    ],
    "medications": [
        ("start_ts", TS, False),
        ("end_ts", TS, False),
        ("patient_id", S, False),
        ("payer_id", S, True),
        ("encounter_id", S, False),
        ("medication_code", L, False),
        ("medication", S, False),
        ("unit_cost", MONEY, False),
        ("coverage", MONEY, False),
        ("quantity", L, False),
        ("net_cost", MONEY, False),
        ("condition_code", S, False),
        ("condition_treated", S, False),
    ],
    "procedures": [
        ("start_ts", TS, False),
        ("end_ts", TS, False),
        ("patient_id", S, False),
        ("encounter_id", S, False),
        ("code_system", S, True),
        ("procedure_code", L, False),
        ("description", S, False),
        ("cost", MONEY, False),
        ("diagnosis_code", S, False),
        ("diagnosis", S, False),
    ],
    "allergies": [
        ("recorded_date", D, False),
        ("stop_date", D, True),
        ("patient_id", S, False),
        ("encounter_id", S, False),
        ("agent_code", L, False),
        ("code_system", S, False),
        ("agent", S, False),
        ("agent_aim", S, False),
        ("agent_class", S, False),
        ("reaction_code", S, False),
        ("reaction", S, False),
        ("severity", S, False),
        ("symptom_code", S, False),
        ("symptom", S, False),
        ("symptom_severity", S, False),
    ],
}

TABLES = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """The declared raw schema of ``table``, placeholders included."""
    return T.StructType(
        [T.StructField(name, dtype, True) for name, dtype, _ in RAW_COLUMNS[table]]
    )


def placeholders(table: str) -> list[str]:
    """Names of the placeholder columns the load job drops."""
    return [name for name, _, placeholder in RAW_COLUMNS[table] if placeholder]
