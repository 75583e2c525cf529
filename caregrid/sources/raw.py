"""Readers for the six raw clinical export tables.

Exports are bound **by position**: the n-th column of the file gets the
n-th declared name and type, whatever the file calls it.  Parquet exports
carry their own footer schema, so reading them costs no inference pass;
CSV exports are read as text and converted to the declared types.  Their fields
may hold line breaks, so a CSV file can't be split and one task reads it; large
exports should come as many files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.schemas import RAW_COLUMNS
from caregrid.sources.store import is_missing


def table_path(root: str, table: str) -> str:
    """Location of ``table`` below a folder of raw exports."""
    return f"{root.rstrip('/')}/{table}.parquet"


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename and type ``df``'s columns by position as ``table`` declares.

    Fewer columns than declared is an error; surplus columns keep their
    names.  A column whose stored type differs from the declared one is
    converted with ``try_cast``, so a malformed value becomes NULL instead
    of failing the whole job.
    """
    declared = RAW_COLUMNS[table]
    present = df.schema.fields
    if len(present) < len(declared):
        raise ValueError(
            f"{table}: export has {len(present)} columns, {len(declared)} are declared"
        )
    cols = []
    for field, (name, dtype, _) in zip(present, declared):
        c = F.col(f"`{field.name}`")
        if field.dataType != dtype:
            c = c.try_cast(dtype)
        cols.append(c.alias(name))
    cols += [F.col(f"`{f.name}`") for f in present[len(declared):]]
    return df.select(*cols)


def read_raw(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str | None = None,
    header: bool = True,
) -> DataFrame:
    """Scan one raw export at ``path`` with ``table``'s declared columns.

    ``fmt`` is ``"parquet"`` or ``"csv"``; by default it follows the file
    suffix.  CSV fields that are empty become NULL; all others survive as they
    are, with quotes, commas, line breaks and outer spaces.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return bind_columns(spark.read.options(header=header, escape='"', multiLine=True).csv(path), table)
    return bind_columns(spark.read.parquet(path), table)


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan ``table`` from a folder holding ``<table>.parquet``, or else ``<table>.csv`` with a header."""
    try:
        return read_raw(spark, table_path(root, table), table)
    except AnalysisException as error:
        if not is_missing(error):
            raise
    return read_raw(spark, f"{root.rstrip('/')}/{table}.csv", table)
