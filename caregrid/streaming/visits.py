"""Structured Streaming jobs over raw visit exports as they are appended.

Both jobs read new export files as micro-batches with a declared schema and
keep their progress in a checkpoint folder, so a stopped job resumes at the
first unprocessed file.  Their sinks are written so that replaying a batch
after a failure (which Structured Streaming does for the last uncommitted
batch) changes nothing:

* ``ingest_encounters`` appends cleaned visits, first removing any
  ``encounter_id`` already in the table.  A repeat of a visit is identical
  to it, start included, so the check reads only stored visits that start
  in the time span of the batch.
* ``monthly_visits`` keeps, per batch, one row for each (month, hospital,
  patient) and the running totals up to that batch, each in the batch's own
  folder (overwritten on replay).  Late rows count in their own month;
  nothing is dropped for lateness.

A batch takes about ``BATCH`` of export files.  Its outputs are a few files,
however many months it spans, so neither listing them nor writing them
grows with the calendar.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from caregrid.config import DEFAULT_AS_OF, ensure_utc, warehouse_dir
from caregrid.functions import columns as C
from caregrid.operators.cleaning import close_visits, open_encounters
from caregrid.sources.raw import bind_columns
from caregrid.sources.store import is_missing

#: Bytes of export files in a batch; a larger file makes a batch by itself.
BATCH = 1 << 30


def _source_glob(path: str) -> str:
    """A glob matching exactly ``path``; a file stream accepts a glob but not a bare file."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _stream_dir(spark: SparkSession, store: str | None, name: str, source: str) -> str:
    """Per-source folder for a job's checkpoint and outputs."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{(store or warehouse_dir(spark)).rstrip('/')}/streams/{name}/{tag}"


def read_raw_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of a raw export, columns bound by position.

    The stored schema is taken from the files' footers once (no data is
    read), then imposed on the stream; new files must share it.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH)
    return bind_columns(spark.readStream.schema(schema).option(*limit).parquet(_source_glob(path)), table)


def _in_span(column: str, batch: DataFrame) -> Column:
    """Whether ``column`` lies between its least and greatest value in ``batch``."""
    return F.col(column).between(*map(F.lit, batch.agg(F.min(column), F.max(column)).first()))


def _has_table(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise


def ingest_encounters(
    spark: SparkSession,
    source: str,
    as_of=DEFAULT_AS_OF,
    store: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame | StreamingQuery:
    """Append newly exported visits to the cleaned visit table, once per ``encounter_id``.

    ``source`` is the raw visit export (a file or a folder of files).  With
    ``once=True`` the job processes everything available and stops (the
    way a scheduled run uses it); otherwise it keeps running and the
    handle is the caller's to stop.  Returns the cleaned table, or the
    running query when ``once`` is false.  Open visits are stored without an
    end and closed at ``as_of`` when the table is returned, so every run can
    use another date.
    """
    ensure_utc(spark)
    base = _stream_dir(spark, store, "ingested_encounters", source)
    target = f"{base}/table"
    stream = read_raw_stream(spark, source, "encounters", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = open_encounters(batch).dropDuplicates(["encounter_id"])
        if _has_table(spark, target):
            known = spark.read.parquet(target).where(_in_span("start_ts", batch)).select("encounter_id")
            fresh = fresh.join(known, "encounter_id", "left_anti")
        fresh.write.mode("append").parquet(target)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint")
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if not once:
        return query
    query.awaitTermination()
    return close_visits(spark.read.parquet(target), as_of)


def monthly_visits(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame | StreamingQuery:
    """Running visits, distinct patients and revenue per month and hospital.

    Returns the running-total table (the running query when ``once`` is
    false).  Two tables below the job's folder carry the state, with a folder
    for each batch:

    * ``patients``: the batch's visits and revenue per (month, hospital,
      patient), and whether no earlier batch had that patient there, so
      distinct patients stay exact.
    * ``totals``: the running result, which adds the batch to the totals of
      the batch before.

    A replayed batch overwrites its own folders with the same rows, so
    restarts neither lose nor double-count anything.
    """
    ensure_utc(spark)
    base = _stream_dir(spark, store, "monthly_hospital_visits", source)
    patients, totals = f"{base}/patients", f"{base}/totals"
    stream = read_raw_stream(spark, source, "encounters", files_per_batch)
    place = ["month", "hospital_id"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("month", C.month_start("start_ts"))
        seen = batch.groupBy(*place, "patient_id").agg(
            F.count("*").alias("visits"), F.sum("total_fee").alias("revenue")
        )
        new = F.col("patient_id").isNotNull()
        if batch_id:
            earlier = spark.read.parquet(patients).where((F.col("batch_id") < batch_id) & F.col("new"))
            earlier = earlier.where(_in_span("month", batch)).select(*place, "patient_id", F.lit(True).alias("known"))
            seen = seen.join(earlier, [*place, "patient_id"], "left")
            new &= F.col("known").isNull()
        seen = seen.select(*place, "patient_id", "visits", "revenue", new.alias("new"))
        seen.write.mode("overwrite").parquet(f"{patients}/batch_id={batch_id}")
        added = spark.read.parquet(f"{patients}/batch_id={batch_id}")
        added = added.select(*place, "visits", F.col("new").cast("long").alias("patients"), "revenue")
        if batch_id:
            added = added.unionByName(spark.read.parquet(f"{totals}/batch_id={batch_id - 1}"))
        running = added.groupBy(*place).agg(
            F.sum("visits").alias("visits"),
            F.sum("patients").alias("patients"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        running.write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint")
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if not once:
        return query
    query.awaitTermination()
    running = spark.read.parquet(totals)
    last = running.agg(F.max("batch_id")).first()[0]
    return running.where(F.col("batch_id") == last).drop("batch_id")
