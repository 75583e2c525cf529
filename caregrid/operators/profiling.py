"""Data-quality profiling of raw tables: missing values, frequencies, record lookup.

These are the checks an analyst runs before trusting an export, written as
Spark jobs so they run over whole tables of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.functions.ranking import global_positions, value_ranges


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its 0-based position, name and number of NULLs.

    A single aggregation counts the NULLs of every column at once.
    """
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(cells)).select(
        F.col("position").cast("int"), "column_name", F.col("nulls").cast("long")
    )


def rows_by_null_count(df: DataFrame, k: int = 0) -> DataFrame:
    """Rows in which exactly ``k`` fields are NULL, unchanged."""
    missing = sum((F.col(f"`{c}`").isNull().cast("int") for c in df.columns), F.lit(0))
    return df.filter(missing == k)


def column_profile(df: DataFrame, unranged: Sequence[str] = ()) -> DataFrame:
    """One row per column: rows, non-NULL values, and the smallest and largest one as text.

    Text is ordered by code point, everything else by value.  Columns in
    ``unranged`` get no extremes.  One aggregation covers all columns.
    """
    values = [F.count("*").alias("n")]
    for i, name in enumerate(df.columns):
        column = F.col(f"`{name}`")
        values += [F.count(column).alias(f"filled{i}"), F.min(column).alias(f"least{i}"), F.max(column).alias(f"most{i}")]
    found = df.agg(*values)
    rows = []
    for i, name in enumerate(df.columns):
        ends = [F.lit(None).cast("string") if name in unranged else _as_text(found, f"{end}{i}") for end in ("least", "most")]
        cells = {"column_name": F.lit(name), "n": F.col("n"), "filled": F.col(f"filled{i}")}
        cells |= dict(zip(("smallest", "largest"), ends))
        rows.append(F.struct(*(cell.alias(key) for key, cell in cells.items())))
    return found.select(F.inline(F.array(*rows)))


def _as_text(df: DataFrame, column: str) -> F.Column:
    """A column as display text: dates ``yyyy-MM-dd``, numbers in decimal."""
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def value_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each combination of values of ``columns``, ranked by frequency.

    Returns ``values`` (as text, in the order of the columns), ``n`` and ``rank``,
    which orders by count descending, then by the values.  Rows with a NULL in any
    of the columns are left out.  Ranks are counted in ranges whose limits come
    from the data, so no task orders all combinations.
    """
    filled = df.dropna(subset=[f"`{c}`" for c in columns])
    text = F.array(*(_as_text(df, column) for column in columns))
    counts = filled.groupBy(text.alias("values")).agg(F.count(F.lit(1)).alias("n"))
    counts = value_ranges(counts, "values", "range")
    bucket = F.struct((-F.col("n")).alias("neg_n"), "range")
    ranked = global_positions(counts, bucket, [F.col("n").desc(), F.col("values").asc()], index_col="rank")
    return ranked.select("values", "n", F.col("rank").cast("long"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL ``value`` of one column, as :func:`value_combinations` ranks them."""
    return value_combinations(df, [column]).select(F.col("values")[0].alias("value"), "n", "rank")


def frequency_table(df: DataFrame, cols: list[str], where: str | F.Column | None = None) -> DataFrame:
    """Rows per combination of ``cols`` (rows with a NULL in any of them dropped), most frequent first.

    ``where`` optionally narrows the rows first.  The number of output rows
    is the cardinality of the combination.  Ties are ordered by the values.
    """
    rows = df if where is None else df.filter(where)
    counts = rows.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), *[F.col(c).asc() for c in cols])


def lookup_records(
    df: DataFrame,
    column: str,
    values: Iterable | DataFrame,
    cols: list[str] | None = None,
) -> DataFrame:
    """All rows whose ``column`` is one of ``values``, optionally narrowed to ``cols``.

    ``values`` may be a Python collection (becoming a filter that reaches
    the Parquet scan) or a DataFrame of keys (becoming a semi join).
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(column))
        out = df.join(keys, column, "left_semi")
    else:
        out = df.filter(F.col(column).isin(list(values)))
    return out.select(*cols) if cols else out


#: Per raw table: the column giving the record's time and its code and text.
TIMELINE_COLUMNS: Mapping[str, tuple[str, str | None, str | None]] = {
    "patients": ("birth_date", None, None),
    "encounters": ("start_ts", "reason_code", "reason"),
    "conditions": ("onset_date", "code", "description"),
    "medications": ("start_ts", "medication_code", "medication"),
    "procedures": ("start_ts", "procedure_code", "description"),
    "allergies": ("recorded_date", "agent_code", "agent"),
}


def patient_record_lookup(tables: Mapping[str, DataFrame], patient_id: str | None = None) -> DataFrame:
    """Every raw record of one patient across the tables, as one timeline.

    ``patient_id`` defaults to the smallest id in the patient table (one
    scalar fetched first), so the equality filter is a literal that reaches
    each Parquet scan and can skip row groups.
    """
    if patient_id is None:
        patient_id = tables["patients"].agg(F.min("patient_id")).first()[0]
    target = F.lit(patient_id).cast("string")
    parts = []
    for name, (when_col, code_col, text_col) in TIMELINE_COLUMNS.items():
        if name not in tables:
            continue
        t = tables[name].filter(F.col("patient_id") == target)
        parts.append(
            t.select(
                F.lit(name).alias("table_name"),
                F.col(when_col).cast("timestamp").alias("event_at"),
                (F.col(code_col) if code_col else F.lit(None)).cast("long").alias("code"),
                (F.col(text_col) if text_col else F.lit(None)).cast("string").alias("description"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ranked_view(df: DataFrame, by: str, k: int, descending: bool = True, key: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``by`` (ties by ``key``), numbered in ``rank``."""
    first = F.col(by).desc() if descending else F.col(by).asc()
    order = [first] + ([F.col(key).asc_nulls_last()] if key else [])
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
