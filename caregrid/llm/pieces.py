"""Encode texts to SentencePiece ids and decode ids back to texts.

Vocabulary entries never go on after a white-space marker, so a text falls into
marked words that can be segmented apart.  Each distinct word is segmented once,
into a table of ids; the texts' ids are then looked up by word and joined by
position.  Every task has a table of its own: to join words over the cluster
instead, every text would have to be shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space in normalized text.
MARK = "▁"
WORDS = re.compile(f"{MARK}+[^{MARK}]*")
START = re.compile(f"(?<!{MARK}){MARK}")
#: Characters of text whose words are held at a time.
PORTION = 1 << 19


@lru_cache(maxsize=2)
def load_model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary, if texts can be cut at its white-space markers; else a ValueError."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    entries = range(model.get_piece_size())
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in entries):
        raise ValueError(f"{model_file}: an entry goes on after a space")
    if not any(map(model.is_byte, entries)) or model.normalize("a  b ") != f"{MARK}a{MARK}{MARK}b{MARK}":
        raise ValueError(f"{model_file}: needs single bytes as entries, and has to keep all spaces")
    return model


def parts(text: str) -> Iterator[str]:
    """A normalized text in parts of about ``PORTION`` characters that begin with a marked word."""
    start = 0
    while start < len(text):
        following = START.search(text, start + PORTION)
        end = following.start() if following else len(text)
        yield text[start:end]
        start = end


class WordTable:
    """Ids of the distinct words seen so far; at ``limit`` words it starts afresh."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, limit: int = 200_000):
        self.model, self.limit = model, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.first, self.size, self.ids = (np.empty(0, kind) for kind in (np.int64, np.int64, np.int32))

    def add(self, words: list[str]) -> None:
        # The library puts a marker in front of every text, so each word lends it one.
        found = self.model.encode([word[1:].replace(MARK, " ") for word in words])
        size = np.array([len(ids) for ids in found], np.int64)
        first = len(self.ids) + np.cumsum(size) - size
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(size.sum()))
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.first, self.size, self.ids = (
            np.append(old, new) for old, new in ((self.first, first), (self.size, size), (self.ids, ids))
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of normalized texts: each word's ids from the table, joined by position."""
        words = [WORDS.findall(text) for text in texts]
        codes, distinct = pd.factorize(np.array([*chain.from_iterable(words)], dtype=object))
        if len(self.rows) > self.limit:
            self.clear()
        self.add([word for word in distinct if word not in self.rows])
        row = np.array([self.rows[word] for word in distinct], np.int64)[codes]
        size = self.size[row]
        end = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(end[-1]) + np.repeat(self.first[row] - end[:-1], size)]
        return np.split(ids, end[np.cumsum([len(own) for own in words])][:-1])


def encode(table: WordTable, texts: list[str | None]) -> Iterator[np.ndarray]:
    """Ids of each text as 32-bit numbers; none for null and empty texts."""
    held, size = [], 0
    for text in texts:
        text = table.model.normalize(text or "")
        if held and size + len(text) > PORTION:
            yield from table.encode(held)
            held, size = [], 0
        if len(text) > PORTION:
            yield np.concatenate([table.encode([part])[0] for part in parts(text)])
        else:
            held.append(text)
            size += len(text)
    if held:
        yield from table.encode(held)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` of every row: the whole text's ids, without begin or end ids.

    The ids are those of the vocabulary's own library.  Null and empty texts have
    none.  Repeated rows are encoded each; other columns are ignored.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(load_model(model_file))
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.iloc[i : i + 500].reset_index(drop=True)
                ids = pd.Series(list(encode(table, batch["text"])), dtype=object)
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns, and the ``text`` that the array column ``ids`` stands for; null for null.

    A column ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_file)
        for batch in batches:
            yield pd.Series([None if ids is None else model.decode(ids.tolist()) for ids in batch], dtype=object)

    return encoded.withColumn("text", decoded("ids"))
