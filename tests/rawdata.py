"""Builders for small raw export tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from caregrid.schemas import RAW_COLUMNS, raw_schema

D = dt.date
M = decimal.Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; missing fields are NULL."""
    names = [n for n, _, _ in RAW_COLUMNS[table]]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], raw_schema(table))


def write_raw(spark: SparkSession, folder: str, table: str, rows: list[dict]) -> None:
    raw_frame(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def write_all(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> None:
    """Write the given tables, and every other raw table empty."""
    for table in RAW_COLUMNS:
        write_raw(spark, folder, table, tables.get(table, []))
