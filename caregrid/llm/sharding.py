"""Shuffle documents into shards with a computable permutation.

All documents get consecutive global numbers.  A Feistel network over the
smallest sufficient even number of bits permutes them; results beyond the last
document walk on through the network until they fall inside.  The permuted
number gives both the shard and the slot in it, so the shuffled place of any
document can be computed without sorting, and the same rows and seed give the
same shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.common import written

#: Hash parts in which documents are numbered; their offsets are all that one task sorts.
PARTS = 4096


def mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of each value."""
    x = values ^ np.uint64(key)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def permute(numbers: np.ndarray, size: int, seed: int, rounds: int = 6) -> np.ndarray:
    """Permutes ``0 .. size - 1``; the result for a number depends on size and seed alone."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    keys = mixed(np.arange(1, rounds + 1, dtype=np.uint64), seed & (1 << 64) - 1)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mixed(right, int(key)) & mask)
        out[walking] = x = (left << half) | right
        walking = walking[x >= np.uint64(size)]
    return out.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 7) -> DataFrame:
    """Every document's place in a reproducible shuffle over ``shards`` shards.

    Returns ``doc_id, size, text_crc32, number, shard, slot``: the size is the
    text's UTF-8 bytes plus 16, ``number`` the global row number before the
    shuffle.  Shard counts differ by one at most and slots run from 0 without
    gaps.  A null text has no bytes and the checksum 0.  Equal rows are numbered
    one after the other and can be exchanged; documents with equal texts are
    spread like any others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = ["doc_id", "size", "text_crc32"]
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # Equal rows are counted before they meet in one task.
    groups = rows.groupBy(key).agg(F.count("*").alias("n")).withColumn("part", F.pmod(F.xxhash64(*key), F.lit(PARTS)))
    groups = written(groups, "shard-rows")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        groups.groupBy("part")
        .agg(F.sum("n").alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
            F.sum("rows").over(Window.partitionBy()).alias("total"),
        )
    )
    inside = Window.partitionBy("part").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)

    @F.pandas_udf("long")
    def shuffled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for number, total in batches:
            size = int(total.iloc[0]) if len(total) else 1
            yield pd.Series(permute(number.to_numpy(), size, seed))

    first = F.col("start") + F.col("ahead")
    return (
        groups.withColumn("ahead", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(F.broadcast(starts), "part")
        .select(*key, "total", F.explode(F.sequence(first, first + F.col("n") - 1)).alias("number"))
        .withColumn("place", shuffled("number", "total"))
        .select(
            *key,
            "number",
            (F.col("place") % shards).cast("int").alias("shard"),
            F.floor(F.col("place") / shards).alias("slot"),
        )
    )
