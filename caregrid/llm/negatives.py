"""Mine hard negatives: rows of another class that score a little below an anchor's positives.

Every vector is rotated and kept as a few one-bit codes: the signs of the rotated
vector, then the signs of what that code leaves over, and so on, each with its
alignment, the length of the vector along the code.  Counting equal bits
estimates a score, and by the Cauchy-Schwarz inequality the rest that no code
covers can change it only so much.  Rows whose interval cannot matter are left
out; all others are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.blocks import block_pairs
from caregrid.llm.common import written

#: One-bit codes of a vector, and bits to which an anchor is rounded against them.
CODES, LEVELS = 3, 6
#: Rows and anchors that a task compares.
ROWS, ANCHORS = 1 << 15, 1 << 12


def rotation(width: int) -> np.ndarray:
    """An orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(17).normal(size=(width, width)))[0]


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes as bytes ``[row, code, byte]``; the alignments and the length of the rest ``[row, CODES + 1]``."""
    rest = vectors.astype(np.float64) @ rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        sign = np.where(rest > 0, 1.0, -1.0)
        alignment = np.abs(rest).mean(1)
        rest = rest - alignment[:, None] * sign
        codes.append(np.packbits(sign > 0, axis=1))
        alignments.append(alignment)
    return np.stack(codes, 1), np.stack([*alignments, np.linalg.norm(rest, axis=1)], 1)


class Codes:
    """A block's codes, and score intervals of an anchor against them."""

    def __init__(self, codes: np.ndarray, alignments: np.ndarray, width: int):
        bits = np.zeros((*codes.shape[:2], -(-codes.shape[2] // 8) * 8), np.uint8)
        bits[..., : codes.shape[2]] = codes
        #: Machine words of one code lie together, by ``[code, word, row]``.
        self.words = np.ascontiguousarray(bits.view(np.uint64).transpose(1, 2, 0))
        self.alignments, self.width = alignments.T, width
        self.ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each row can have with a rotated anchor."""
        low = anchor.min()
        step = (anchor.max() - low) / ((1 << LEVELS) - 1) or 1.0
        level = np.rint((anchor - low) / step).astype(np.int64)
        error = np.abs(anchor - low - step * level).sum()
        planes = np.zeros((LEVELS, self.words.shape[1] * 8), np.uint8)
        packed = np.packbits((level >> np.arange(LEVELS)[:, None] & 1).astype(bool), axis=1)
        planes[:, : packed.shape[1]] = packed
        planes = planes.view(np.uint64)
        middle = np.zeros(self.words.shape[2])
        for code, ones, alignment in zip(self.words, self.ones, self.alignments):
            common = np.zeros(len(middle), np.int64)
            for j, plane in enumerate(planes):
                for words, own in zip(code, plane):
                    common += np.bitwise_count(words & own).astype(np.int64) << j
            # The anchor's sum over the one bits, less its sum over the others.
            product = 2 * (low * ones + step * common) - (low * self.width + step * level.sum())
            middle += alignment * product
        slack = self.alignments[:-1].sum(0) * error + self.alignments[-1] * np.linalg.norm(anchor)
        slack = slack * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
        return middle - slack, middle + slack


def scored(rows: np.ndarray, anchor: np.ndarray, ids: np.ndarray, most: int, least, largest) -> tuple:
    """Ids and whole-number scores of the best ``most`` rows between two scores."""
    score = rows @ anchor
    inside = np.flatnonzero((score >= least) & (score <= largest))
    best = inside[np.lexsort((ids[inside], -score[inside]))][:most]
    return ids[best], score[best]


def coded_vectors(vectors: DataFrame, label: Column, scale: float) -> DataFrame:
    """``key, label, values, codes, alignments`` of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("key"), label.cast("long").alias("label"), vector.alias("vector"))
        .where(F.col("key").isNotNull() & F.col("label").isNotNull() & finite)
        .select("key", "label", whole.alias("values"))
        .groupBy("key")
        .agg(F.min(F.struct("label", "values")).alias("row"))
        .select("key", "row.*")
    )
    rows = written(rows, "whole-vectors")
    width = max(8, -(-(rows.agg(F.max(F.size("values"))).first()[0] or 0) // 8) * 8)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.zeros((len(batch), width), np.int64)
            for row, own in zip(values, batch["values"]):
                row[: len(own)] = own
            codes, alignments = one_bit_codes(values)
            packed = {"values": values, "codes": codes, "alignments": alignments}
            yield batch.assign(**{name: [row.tobytes() for row in data] for name, data in packed.items()})

    schema = "key long, label long, values binary, codes binary, alignments binary"
    return written(rows.mapInPandas(code, schema), "vector-codes")


def unpacked(rows: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    label: Column | None = None,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and positive, the best negatives that score within a band of the positive.

    Takes ``vec_id, embedding, label`` (or the given label) and returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.  ``anchors``
    is a condition on ``vec_id``.  Vectors are compared by inner product after each
    number times ``scale`` is rounded down; products must fit 64 bits.  Positives
    are the best other rows of the anchor's label, negatives the best of other
    labels whose score is between the two percentages of the positive's.  Higher
    scores come first, then smaller ids.

    Rows with a null id, label or vector, or null or non-finite numbers, take no
    part; shorter vectors are filled up with zeros; of rows that repeat an id, the
    one with the smallest label and vector counts.
    """
    rows = coded_vectors(vectors, F.col("label") if label is None else label, scale)
    chosen = rows.withColumn("vec_id", F.col("key")).where(anchors).select("key", "label", "values")
    blocks = [max(1, -(-df.count() // size)) for df, size in ((rows, ROWS), (chosen, ANCHORS))]

    def pairs(block: pd.DataFrame, asked: pd.DataFrame):
        """Each anchor with its row of ``asked``, the block's arrays and the score intervals."""
        if not len(block) or not len(asked):
            return
        values, ids = unpacked(block["values"], np.int64), block["key"].to_numpy()
        width = values.shape[1]
        codes = np.frombuffer(b"".join(block["codes"]), np.uint8).reshape(len(block), CODES, -1)
        codes = Codes(codes, unpacked(block["alignments"], np.float64), width)
        own = unpacked(asked["values"], np.int64)
        labels = block["label"].to_numpy()
        for row, anchor, turned in zip(asked.itertuples(), own, own @ rotation(width)):
            yield row, anchor, values, ids, labels == row.label, codes.intervals(turned)

    def same_label(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [(np.empty(0, np.int64),) * 3]
        for row, anchor, values, ids, same, (low, high) in pairs(block, asked):
            others = np.flatnonzero(same & (ids != row.key))
            if len(others) > positives:
                others = others[high[others] >= np.partition(low[others], -positives)[-positives]]
            found, score = scored(values[others], anchor, ids[others], positives, -np.inf, np.inf)
            out.append((np.full(len(found), row.key), found, score))
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out)))))

    def other_labels(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [(np.empty(0, np.int64),) * 5]
        for row, anchor, values, ids, same, (low, high) in pairs(block, asked):
            for positive in row.positives:
                positive_id, most = int(positive["positive_id"]), int(positive["positive_score"])
                # Whole numbers with band[0] * most <= 100 * score <= band[1] * most.
                least, largest = -(-band[0] * most // 100), band[1] * most // 100
                sure = low[~same & (low >= least) & (high <= largest)]
                enough = np.partition(sure, -negatives)[-negatives] if len(sure) >= negatives else least
                open_ = np.flatnonzero(~same & (high >= enough) & (low <= largest))
                found, score = scored(values[open_], anchor, ids[open_], negatives, least, largest)
                same_size = [np.full(len(found), value) for value in (row.key, positive_id, most)]
                out.append((*same_size, found, score))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out)))))

    first = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    found = block_pairs(rows, chosen, same_label, "anchor_id long, positive_id long, positive_score long", *blocks)
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    own = found.groupBy(F.col("anchor_id").alias("key")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asked = written(chosen.join(own, "key"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return (
        block_pairs(rows, asked, other_labels, schema, *blocks)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
