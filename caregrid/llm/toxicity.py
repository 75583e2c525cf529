"""Learn from labelled documents which texts are toxic, and score whole corpora.

Words are described by how much more often the word itself, and its sequences
of four and five characters, occur in toxic than in other labelled documents.
A recurrent classifier reads these word and character inputs in overlapping
windows; a document scores as its most toxic window.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.gru import Adam, Weights, gradients, log_odds, new_weights, sigmoid, weighted_inputs

WORDS = re.compile(r"\w+")
#: Words in a window, and from one window's start to the next.
LENGTH, STRIDE = 32, 16
#: Windows that are scored at a time, few enough for a processor's cache.
WINDOWS = 2048
#: Character sequences that are counted, and 0 for whole words.
KINDS = (0, 4, 5)
SLOTS = 1 << 18


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def hashed_parts(words: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Where each word starts among all characters; by kind the slots, and which of them count.

    Words stand between a begin and an end mark, which are part of the sequences.
    """
    text = "".join(f"\2{word}\3" for word in words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(codes == 2)
    ends = np.append(starts[1:], len(codes))
    left = np.repeat(ends, ends - starts) - np.arange(len(codes))
    slots, valid = [], []
    for kind in KINDS:
        if kind:
            value = np.zeros(len(codes), np.uint64)
            for i in range(kind):
                value[: len(codes) - i] = value[: len(codes) - i] * np.uint64(0x9E3779B97F4A7C15) + codes[i:]
            valid.append(left >= kind)
        else:
            with np.errstate(over="ignore"):
                power = np.cumprod(np.full(int((ends - starts).max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
            value = np.add.reduceat(codes * power[np.arange(len(codes)) - np.repeat(starts, ends - starts)], starts)
            valid.append(np.ones(len(starts), bool))
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        slots.append((value >> np.uint64(46)).astype(np.int64))
    return starts, slots, valid


def word_features(words: list[str], odds: list[np.ndarray]) -> np.ndarray:
    """Per word: its own odds, and the highest and mean odds of its sequences."""
    if not words:
        return np.zeros((0, 2 * len(KINDS) - 1), np.float32)
    starts, slots, valid = hashed_parts(words)
    columns = [odds[0][slots[0]]]
    for table, slot, ok in zip(odds[1:], slots[1:], valid[1:]):
        value = np.where(ok, table[slot], 0)
        columns.append(np.maximum.reduceat(value, starts))
        columns.append(np.add.reduceat(value, starts) / np.maximum(np.add.reduceat(ok.astype(np.float32), starts), 1))
    return np.stack(columns, 1).astype(np.float32)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows over documents that follow each other: document and word numbers ``[window, time]``.

    Each overlaps the one before; the last one of a document ends with it.  Shorter
    documents have one window, filled up with -1.
    """
    count = 1 + np.maximum(0, -(-(lengths - LENGTH) // STRIDE))
    document = np.repeat(np.arange(len(lengths)), count)
    place = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(place * STRIDE, np.maximum(lengths[document] - LENGTH, 0))
    inside = start[:, None] + np.arange(LENGTH)
    first = (np.cumsum(lengths) - lengths)[document][:, None]
    return document, np.where(inside < lengths[document][:, None], first + inside, -1)


@dataclass
class Classifier:
    """Counted odds of words and character sequences, and the network's weights."""

    odds: list[np.ndarray]
    weights: Weights = field(default_factory=dict)

    def read(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document and word rows of every window, and the features of the distinct words."""
        codes, distinct = pd.factorize(np.array([w for words in texts for w in words] or [""], dtype=object))
        document, words = windows(np.array([len(words) for words in texts]))
        return document, np.where(words < 0, -1, codes[words]), word_features(list(distinct), self.odds)

    def window_odds(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        weighted = weighted_inputs(features, self.weights)
        parts = [log_odds(rows[i : i + WINDOWS].T, weighted, self.weights) for i in range(0, len(rows), WINDOWS)]
        return np.concatenate(parts)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability by text that it is toxic."""
        document, rows, features = self.read([words_of(text) for text in texts])
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, document, self.window_odds(rows, features))
        return sigmoid(best)


def train(texts: list[str | None], toxic: np.ndarray, hidden: int = 8, steps: int = 600, seed: int = 5) -> Classifier:
    """Fits the classifier; the result depends on the rows and parameters alone.

    Only documents are labelled, so each teaches with its most suspicious
    windows, chosen anew as the network learns.  What a document's own words add
    to the counts is left out of its own inputs.
    """
    texts = [words_of(text) for text in texts]
    toxic = np.asarray(toxic).astype(np.int64)
    counts = [np.zeros((2, SLOTS), np.float32) for _ in KINDS]
    for words, label in zip(texts, toxic):
        if words:
            _, slots, valid = hashed_parts(sorted(set(words)))
            for count, slot, ok in zip(counts, slots, valid):
                count[label, np.unique(slot[ok])] += 1
    share = max(1, int(toxic.sum())) / max(1, int((1 - toxic).sum()))

    def odds(label: int | None) -> list[np.ndarray]:
        own = [np.float32(label == 0), np.float32(label == 1)]
        return [np.log((np.maximum(c[1] - own[1], 0) + 1) / (share * np.maximum(c[0] - own[0], 0) + 1)) for c in counts]

    model = Classifier(odds(None), new_weights(2 * len(KINDS) - 1, hidden, seed))
    views = [Classifier(odds(label), model.weights) for label in (0, 1)]
    optimizer, rng = Adam(model.weights), np.random.default_rng(seed)
    for half in (0, 1):
        chosen = []
        for label, view in enumerate(views):
            group = [words for words, own in zip(texts, toxic) if own == label]
            for i in range(0, len(group), 500):
                document, rows, features = view.read(group[i : i + 500])
                x = np.vstack([features, np.zeros((1, features.shape[1]), np.float32)])
                # The inputs choose first, then the network.
                score = view.window_odds(rows, features) if half else np.maximum(x, 0).sum(1)[rows].sum(1)
                order = np.lexsort((-score, document))
                rank = np.arange(len(order)) - np.searchsorted(document[order], document[order])
                best = order[rank < (1 if label else 3)]
                chosen.append((x[rows[best]], rows[best] >= 0, np.full(len(best), label, np.float32)))
        x, real, labels = (np.concatenate(parts) for parts in zip(*chosen))
        for _ in range(steps // 2):
            part = rng.integers(0, len(labels), 128)
            _, grad = gradients(x[part].transpose(1, 0, 2), real[part].T, labels[part], model.weights)
            optimizer.step(grad)
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = 3000) -> bytes | None:
    """A pickled classifier from the labelled documents; None if none is labelled.

    Learns from at most ``most`` toxic and as many other documents, chosen by a
    hash of their id; rows with a null id or label do not count.  One task trains.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    known = known.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    groups = (known.where("toxic = 0"), known.where("toxic != 0"))
    # Every partition keeps its first rows before they meet.
    first, second = (group.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for group in groups)
    sample = first.unionByName(second)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        return pd.DataFrame({"model": [pickle.dumps(train(rows["text"].tolist(), rows["toxic"].to_numpy()))]})

    found = texts.groupBy().applyInPandas(trained, "model binary").collect()
    return bytes(found[0]["model"]) if found else None


def score_documents(docs: DataFrame, model: bytes | None) -> DataFrame:
    """All columns of the documents, and ``toxic_score`` between 0 and 1.

    Only the text counts.  Null and empty texts have one window without words;
    without a model every score is 0.  A column ``toxic_score`` is replaced.
    """
    if model is None:
        return docs.withColumn("toxic_score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = pickle.loads(shared.value)
        for texts in batches:
            # A few hundred texts at a time bound the memory for their words.
            parts = [classifier.scores(texts[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("toxic_score", score("text"))
