"""The cleaned-table store: versioned Parquet tables with a commit log.

Every write of a cleaned table goes to a fresh version folder.  Only after
Spark has committed that folder is a line appended to the store's commit
log (itself a small Parquet table, appended one file per commit).  Readers
take the newest logged version of a table, so a reader never sees a half
written table, and a job that stops part way leaves nothing a reader
picks up: rerunning it simply writes and logs a new complete version.

Old versions are left in place; pruning them is a retention decision for
whoever owns the storage folder.  Copies cached through ``read_table(...,
cache=True)`` are unpersisted when a newer version of their table is
written.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "_commits"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={version}"


def write_table(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of ``table`` below ``root``; return its path."""
    spark = df.sparkSession
    version = new_version()
    path = version_path(root, table, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = spark.createDataFrame(
        [(table, version, _dt.datetime.now(_dt.timezone.utc))], _LOG_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{_LOG}")
    _drop_cached(root, table)
    return path


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest committed version of ``table``, or None."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{_LOG}")
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    row = (
        log.filter(F.col("table_name") == table)
        .orderBy(F.col("committed_at").desc(), F.col("version").desc())
        .select("version")
        .limit(1)
        .first()
    )
    return None if row is None else row["version"]


#: Frames cached through ``read_table(..., cache=True)``, by (store root, table).
_CACHED: dict[tuple[str, str], list[DataFrame]] = {}


def _drop_cached(root: str, table: str) -> None:
    """Unpersist the cached copies of older versions of ``table``."""
    for df in _CACHED.pop((root.rstrip("/"), table), []):
        df.unpersist()


def read_table(spark: SparkSession, root: str, table: str, cache: bool = False) -> DataFrame:
    """Read the newest committed version of ``table``.

    With ``cache=True`` the rows are kept in memory (spilling to disk) for
    reuse, until a newer version of the table is written through this
    store, which drops the cached copy.
    """
    version = current_version(spark, root, table)
    if version is None:
        raise FileNotFoundError(f"no committed version of {table!r} below {root}")
    df = spark.read.parquet(version_path(root, table, version))
    if cache:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        _CACHED.setdefault((root.rstrip("/"), table), []).append(df)
    return df


def materialize(df: DataFrame, root: str | None = None, table: str | None = None) -> DataFrame:
    """Keep a cleaned table for reuse by several measures.

    With ``root`` and ``table`` the rows are written as a new committed
    version below ``root`` and read back, so the copy outlives the session
    and survives lost executors.  Without them the rows are persisted in
    memory, spilling to disk, for the life of the session; the caller
    unpersists when done.
    """
    if root is not None and table is not None:
        return df.sparkSession.read.parquet(write_table(df, root, table))
    return df.persist(StorageLevel.MEMORY_AND_DISK)
