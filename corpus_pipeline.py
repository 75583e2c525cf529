"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the corpus tables.  All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.common import read, tokenizer_file, written
from caregrid.llm.mixing import mixed_documents
from caregrid.llm.near_duplicates import distinct_documents
from caregrid.llm.packing import pack_documents
from caregrid.llm.repeats import remove_repeats
from caregrid.llm.toxicity import fit, score_documents


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't call toxic."""
    model = fit(docs, read(spark, folder, "labels"))
    return score_documents(docs, model).where("toxic_score < 0.5").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return distinct_documents(docs, words=5, percent=80)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that consist of such passages go."""
    rest = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the documents' tokens lie in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the folder's documents, each on the written result of the one before."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
