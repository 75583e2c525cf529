"""Count tokens by byte-pair merging, without producing token ids.

A text is cut into chunks that no vocabulary entry crosses.  In each distinct
chunk the best-ranked adjacent pair is merged again and again: the symbols
form a linked list and the possible merges a heap.  The count is the number of
symbols at the start minus the number of merges.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space inside vocabulary entries.
SPACE = "▁"


class ChunkCounts(dict):
    """Token count by chunk, computed at the first lookup of a chunk.

    ``ranks`` gives each vocabulary entry its merge priority, lowest first;
    equal ranks merge from the left.  A character outside the vocabulary
    counts as its UTF-8 bytes.  At ``limit`` chunks the memory starts afresh.
    """

    def __init__(self, ranks: dict[str, int], limit: int = 1_000_000):
        super().__init__()
        self.ranks, self.limit = ranks, limit
        self.characters = {entry for entry in ranks if len(entry) == 1}

    def __missing__(self, chunk: str) -> int:
        count = self.symbols(chunk) - self.merges(chunk)
        if len(chunk) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = count
        return count

    def symbols(self, chunk: str) -> int:
        if self.characters.issuperset(chunk):
            return len(chunk)
        return sum(1 if c in self.characters else len(c.encode()) for c in chunk)

    def merges(self, chunk: str) -> int:
        rank, n = self.ranks.get, len(chunk)
        symbols = list(chunk)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [
            (r, i, pair)
            for i, pair in enumerate(map(str.__add__, chunk, chunk[1:]))
            if (r := rank(pair)) is not None
        ]
        heapq.heapify(heap)
        done = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j == n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair, ""
            done += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                longer = pair + symbols[k]
                if (r := rank(longer)) is not None:
                    heapq.heappush(heap, (r, i, longer))
            h = before[i]
            if h >= 0:
                longer = symbols[h] + pair
                if (r := rank(longer)) is not None:
                    heapq.heappush(heap, (r, h, longer))
        return done


def chunk_pattern(entries: dict[str, int]) -> re.Pattern[str]:
    """Matches chunks that no entry crosses.

    A chunk ends before a space, around a line break or tab that is in no
    entry, and between a word and a punctuation mark that follows a letter in
    no entry.
    """
    inside = {entry[i : i + 2] for entry in entries for i in range(len(entry) - 1)}
    joined = {pair[1] for pair in inside if pair[0].isalpha()}
    alone = "".join(c for c in "\n\t\r" if not any(c in entry for entry in entries))
    marks = re.escape("".join(c for c in string.punctuation if c not in joined))
    word, other = r"[^\W\d_]", rf"(?:[\d_]|[^\w{SPACE}{alone}])"
    joining = rf"(?:[\d_]|[^\w{SPACE}{alone}{marks}])"
    chunk = rf"{SPACE}*{other}*(?:{word}+(?:{joining}{other}*)?)*"
    return re.compile(f"[{alone}]|{chunk}" if alone else chunk)


class TokenCounter:
    """Counts the tokens of whole texts for one vocabulary file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        ranks = {
            self.model.id_to_piece(i): -self.model.get_score(i)
            for i in range(self.model.get_piece_size())
            if not any(test(i) for test in special)
        }
        if any(SPACE in entry.lstrip(SPACE) for entry in ranks):
            raise ValueError(f"{model_file}: an entry goes on after a space; texts can't be cut there")
        self.chunks = chunk_pattern(ranks)
        self.counts = ChunkCounts(ranks)

    def count(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, self.chunks.findall(self.model.normalize(text))))


@lru_cache(maxsize=2)
def counter(model_file: str) -> TokenCounter:
    """One counter per worker process, so that its chunk counts serve later tasks."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Whole texts are counted as the vocabulary's own library splits them, without
    begin or end tokens.  A null text counts as an empty one: 0 bytes, 0 tokens.
    Repeated rows are counted each; other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model_file).count
        for batch in texts:
            yield pd.Series([count(text) for text in batch], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
