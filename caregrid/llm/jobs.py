"""Jobs over the tables of a corpus folder.

Each takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``, and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.common import new_folder, read, tokenizer_file, written
from caregrid.llm.mixing import mix_sources
from caregrid.llm.near_duplicates import near_duplicates
from caregrid.llm.nearest import nearest
from caregrid.llm.negatives import hard_negatives
from caregrid.llm.packing import pack_documents
from caregrid.llm.pieces import decode_documents, encode_documents
from caregrid.llm.repeats import remove_repeats
from caregrid.llm.search import search
from caregrid.llm.sharding import assign_shards
from caregrid.llm.signatures import rank_documents
from caregrid.llm.token_counts import count_tokens
from caregrid.llm.toxicity import fit, score_documents
from caregrid.llm.warc import read_archives, write_archives


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and whether it is over 4096."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes from each document."""
    return mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a shuffle over 40 shards of equal row counts."""
    return assign_shards(read(spark, folder, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and describes the records read back from them."""
    path = new_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long").alias(name[column])

    name = {"record_id": "page_id", "refers_to": "refers_to"}
    return read_archives(spark, path, payloads=False).select(
        page("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without strings of 100 bytes that occur earlier."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every twentieth document, among all documents."""
    return search(read(spark, folder, "documents"), F.col("doc_id") % 20 == 0, k=10)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the rows carry the next class's label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    # Written in between, so that an executor never runs workers for both steps at once.
    encoded = written(encode_documents(read(spark, folder, "documents"), model), "piece-ids")
    decoded = decode_documents(encoded, model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
