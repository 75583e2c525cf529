"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from caregrid.config import shared_dir

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


#: Bytes that a Python worker gets at a time.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Lets texts reach Python workers in batches of bounded size, however long they are.

    A size that the session already sets stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, spark.conf.get(name, str(BATCH_BYTES)))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A Parquet table of the folder, by any path that Spark can read."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the cluster's shared folder that nothing has used yet."""
    return f"{shared_dir(spark)}/caregrid-corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a Parquet table in the shared folder.

    What several later steps need is computed once, and a lost executor costs
    a read of the table instead of a new computation.
    """
    bound_batches(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
