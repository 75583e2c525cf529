"""Rank documents for text items exactly, over bit-sliced Bloom signatures.

The index holds a bitmap over a block's documents for each bit of their Bloom
signatures.  The bitmaps of a term's bits, combined, mark all documents that hold
the term and a few others, and separate entries tell how often at least it occurs.
Added up by weight they bound every document's score from above.  Only documents
whose bound reaches the score that an item's best ones have are read again and
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.blocks import block_pairs
from caregrid.llm.common import written

#: Every ASCII byte but letters and digits ends a term; A-Z are lower-cased.
TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
#: Occurrences of a term that have entries of their own in a signature.
OFTEN = (1, 2, 3, 5, 9)
#: Bits that an entry sets, and signature bits for each entry.  A frequent false
#: positive would raise most bounds, as an item's rare terms weigh the most.
HASHES, ROOM = 8, 16
#: Distinct terms of a signature; a longer document has several.
TERMS = 400
#: Most signatures of a block, characters of text that are read at a time, documents and items that a task compares.
BLOCK, PORTION, ROWS, ITEMS = 4096, 1 << 23, 1 << 13, 256


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct term of each text, by row; and the texts' numbers of terms."""
    encoded = [(text or "").encode().translate(TERM_BYTES) + b" " for text in texts]
    data = np.frombuffer(b" " + b"".join(encoded), np.uint8)
    inside = data != 32
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    row = np.searchsorted(np.cumsum([len(text) for text in encoded]), start - 1, side="right")
    lengths = np.bincount(row, minlength=len(texts))
    if not len(start):
        return row, np.empty(0, np.uint64), row, lengths
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # A term's hash is the sum over its bytes, each hashed with its place in the term.
    at = np.flatnonzero(inside)
    first = np.cumsum(end - start) - (end - start)
    place = np.arange(len(at)) - np.repeat(first, end - start)
    term = mix(np.add.reduceat(mix((place.astype(np.uint64) << np.uint64(8)) + data[at]), first))
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(term) != 0)))
    return row[new], term[new], np.diff(np.append(new, len(row))), lengths


def bits_of(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The ``HASHES`` signature bits ``[term, hash]`` for a term that occurs ``OFTEN[level]`` times."""
    value = mix(terms + np.uint64(level))
    step = (value >> np.uint64(32)) | np.uint64(1)
    return ((value[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


INDEX = "key long, keys binary, lengths binary, counts binary, slices binary, term long, n long"


def signature_blocks(keys: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray, lengths: np.ndarray):
    """Signatures of documents whose terms are given, by blocks: index rows without ``term`` and ``n``.

    Documents of like size lie together, as the longest signature sets the length of all.
    """
    terms = np.bincount(row, minlength=len(keys))
    first = np.cumsum(terms) - terms
    parts = -(-terms // TERMS)
    size = np.ceil(np.log2(np.clip(terms, 1, TERMS)) / 2).astype(np.int64)
    order = np.argsort(size, kind="stable")
    order = order[terms[order] > 0]
    # A block ends with a size, or before a document that would make it too large.
    new = (np.diff(size[order]) != 0) | (np.diff(np.cumsum(parts[order]) // BLOCK) != 0)
    for own in np.split(order, np.flatnonzero(new) + 1) if len(order) else []:
        start = np.cumsum(parts[own]) - parts[own]
        entry = np.repeat(first[own], terms[own]) + np.arange(terms[own].sum())
        entry -= np.repeat(np.cumsum(terms[own]) - terms[own], terms[own])
        signature = np.repeat(start, terms[own]) + (entry - np.repeat(first[own], terms[own])) // TERMS
        often = [count[entry] >= times for times in OFTEN]
        width = ROOM * int(np.bincount(signature, np.sum(often, axis=0)).max())
        bitmap = np.zeros((width, int(parts[own].sum())), bool)
        for level, chosen in enumerate(often):
            bitmap[bits_of(term[entry[chosen]], level, width), signature[chosen, None]] = True
        data = {"keys": keys[own], "lengths": lengths[own], "counts": parts[own], "slices": np.packbits(bitmap, axis=1)}
        yield pd.DataFrame({"key": keys[own[:1]]} | {name: [value.tobytes()] for name, value in data.items()})


def build_index(docs: DataFrame) -> DataFrame:
    """Rows of two kinds: signatures of a block of documents, and in how many documents a term occurs.

    A document's key is a hash of its id and text.  ``keys`` and ``lengths`` list
    the block's documents, ``counts`` how many signatures each has, and ``slices``
    the signatures, a bitmap for each bit.
    """
    rows = docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key"), "text")
    names = [field.split()[0] for field in INDEX.split(", ")]

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum([len(text or "") for text in batch["text"]]) // PORTION
            for _, own in batch.groupby(part):
                row, term, count, lengths = terms_of(own["text"].tolist())
                found, n = np.unique(term, return_counts=True)
                terms = pd.DataFrame({"term": found.astype(np.int64), "n": n})
                for out in (terms, *signature_blocks(own["key"].to_numpy(), row, term, count, lengths)):
                    yield out.reindex(columns=names).astype({"key": "Int64", "term": "Int64", "n": "Int64"})

    return rows.mapInPandas(indexed, INDEX)


def item_terms(items: DataFrame) -> DataFrame:
    """``item, term`` for each distinct term of each text."""

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, term, _, _ = terms_of(batch["text"].tolist())
            yield pd.DataFrame({"item": batch["item"].to_numpy()[row], "term": term.astype(np.int64)})

    return items.mapInPandas(terms, "item long, term long")


def upper_bounds(block, terms: np.ndarray, weights: np.ndarray, documents: int, total: int) -> np.ndarray:
    """The highest score that each document of a block can have for an item."""
    lengths, counts = np.frombuffer(block.lengths, np.int64), np.frombuffer(block.counts, np.int64)
    signatures = int(counts.sum())
    slices = np.frombuffer(block.slices, np.uint8).reshape(-1, -(-signatures // 8))
    norm = 20.0 * (50 + 50 * lengths * documents // total)
    bound, before = np.zeros(len(lengths)), np.zeros(len(lengths))
    held = np.full((len(terms), slices.shape[1]), 255, np.uint8)
    for level in range(len(OFTEN)):
        # A term that occurs so often also has the entries for fewer occurrences.
        for hashed in bits_of(terms, level, len(slices)).T:
            held &= slices[hashed]
        here = np.unpackbits(held, axis=1, count=signatures)
        if signatures > len(lengths):
            here = np.maximum.reduceat(here, np.cumsum(counts) - counts, axis=1)
        most = OFTEN[level + 1] - 1 if level + 1 < len(OFTEN) else lengths
        value = 1e9 * most / (1000 * most + norm)
        bound += weights @ here.astype(np.float32) * (value - before)
        before = value
    return bound * (1 + 1e-6)


def exact_scores(docs: DataFrame, pairs: DataFrame, asked: DataFrame, documents: int, total: int) -> DataFrame:
    """``item, key, doc_id, copies, score`` of the pairs ``item, key``, read from the documents' whole texts."""
    pairs = written(pairs, "candidate-pairs")
    doc_id = F.col("doc_id").cast("long")
    keyed = docs.select(F.xxhash64(doc_id, "text").alias("key"), doc_id.alias("doc_id"), "text")
    texts = keyed.join(pairs.select("key").distinct(), "key", "left_semi")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum([len(text) for text in batch["text"]]) // PORTION
            for _, own in batch.groupby(part):
                row, term, count, lengths = terms_of(own["text"].tolist())
                out = own[["key", "doc_id"]].astype({"doc_id": "Int64"}).iloc[row]
                yield out.assign(term=term.astype(np.int64), tf=count, length=lengths[row])

    counts = texts.mapInPandas(counted, "key long, doc_id long, term long, tf long, length long")
    counts = counts.join(asked.select("term").distinct(), "term", "left_semi")
    norm = F.expr(f"50 + (50 * length * {documents}L) div {total}L")
    score = F.expr("weight * ((1000000000 * tf) div (1000 * tf + 20 * norm))")
    return (
        counts.join(pairs.join(asked, "item"), ["key", "term"])
        .withColumn("norm", norm)
        .select("item", "key", "doc_id", "term", score.alias("score"))
        .repartition("item", "key")
        # Equal rows share a key, and each brings the same terms.
        .groupBy("item", "key", "term")
        .agg(F.first("doc_id").alias("doc_id"), F.first("score").alias("score"), F.count("*").alias("copies"))
        .groupBy("item", "key")
        .agg(F.first("doc_id").alias("doc_id"), F.max("copies").alias("copies"), F.sum("score").alias("score"))
        .where("score > 0")
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``doc_id, text`` that score highest for each row of ``item_id, text``.

    Returns ``item_id, rank, doc_id, score``, highest first and ties by smaller id,
    null last.  Scores are whole numbers: each distinct term of the item adds its
    weight, which falls with the number of documents that hold it, times a share
    that grows with its occurrences in the document and falls with the document's
    length.  Only scores above 0 count, so null and empty texts are never found and
    find nothing.  Repeated documents count and are found each; items that repeat an
    id are one item with the terms of all; items without an id take no part.
    """
    index = written(build_index(docs), "signature-index")
    signatures = index.where("slices IS NOT NULL").drop("term", "n")

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = np.frombuffer(b"".join(batch["lengths"]), np.int64)
            yield pd.DataFrame({"documents": [len(lengths)], "total": [int(lengths.sum())]})

    counts = signatures.select("lengths").mapInPandas(sizes, "documents long, total long")
    documents, total = counts.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    total = max(total, 1)
    items = items.select(F.col("item_id").cast("long").alias("item"), "text").where("item IS NOT NULL")
    wanted = written(item_terms(items).distinct(), "item-terms")
    known = index.where("term IS NOT NULL").select("term", "n").join(wanted.select("term").distinct(), "term")
    known = known.groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * F.lit(documents) + 2) / (2.0 * F.col("df") + 1)))
    asked = written(wanted.join(known, "term").select("item", "term", weight.alias("weight")), "weighted-terms")
    queries = asked.groupBy(F.col("item").alias("key")).agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    queries = written(queries, "items")
    blocks = [-(-documents // ROWS) or 1, -(-queries.count() // ITEMS) or 1]
    most = 4 * k

    def bounds(block: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        parts = list(block.itertuples())
        keys = np.frombuffer(b"".join(block["keys"]), np.int64)
        for item in items.itertuples() if parts else []:
            terms = np.array([t["term"] for t in item.terms], np.int64).astype(np.uint64)
            weights = np.array([t["weight"] for t in item.terms], np.float32)
            bound = np.concatenate([upper_bounds(part, terms, weights, documents, total) for part in parts])
            if hasattr(item, "least"):
                near = np.flatnonzero(bound >= item.least)
            else:
                near = np.argpartition(-bound, most - 1)[:most] if len(bound) > most else np.flatnonzero(bound > 0)
            out.append((np.full(len(near), item.key), keys[near], bound[near]))
        return pd.DataFrame(dict(zip(("item", "key", "bound"), map(np.concatenate, zip(*out)))))

    schema = "item long, key long, bound double"
    # The documents with the highest bounds show what score the k best ones reach at
    # least.  A few times k are scored, as some bounds are far too high.
    highest = Window.partitionBy("item").orderBy(F.col("bound").desc(), "key")
    first = block_pairs(signatures, queries, bounds, schema, *blocks).distinct()
    first = first.withColumn("n", F.row_number().over(highest)).where(F.col("n") <= most).select("item", "key")
    highest = Window.partitionBy("item").orderBy(F.col("score").desc())
    reached = exact_scores(docs, first, asked, documents, total).withColumn("n", F.row_number().over(highest))
    reached = reached.where(F.col("n") <= k).groupBy(F.col("item").alias("key"))
    least = reached.agg(F.when(F.count("*") >= k, F.min("score")).otherwise(1).alias("least"))
    queries = written(queries.join(least, "key"), "items-with-least-scores")
    possible = block_pairs(signatures, queries, bounds, schema, *blocks).select("item", "key").distinct()
    found = exact_scores(docs, possible, asked, documents, total)
    found = found.select("item", "doc_id", "score", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)))))
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")
