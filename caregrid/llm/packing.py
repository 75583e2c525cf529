"""Pack tokenized documents into sequences of a fixed capacity.

Harmonic packing: a piece that fits ``k`` times into a sequence, but not
``k + 1`` times, belongs to class ``k``, and a sequence of class ``k`` takes
exactly ``k`` pieces.  Classes never look at each other, so every worker fills
its own sequences.  Documents are cut where a piece would leave much room:
first at the capacity, then at the next smaller reciprocal of it.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caregrid.llm.common import written

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"
#: Groups that fill sequences on their own before their rests are put together.
WORKERS = 256


#: Unicode white space.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


#: Letters of the words that are looked up apart from digits and punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class TokenIds(dict):
    """Ids of a text's parts as little-endian 32-bit numbers, by part.

    The byte-level split of the vocabulary always cuts before the last space in
    front of a word, so a text's ids are the ids of such parts in order.  Parts
    of Latin letters, digits and punctuation are cut further where these meet, and
    each such word is merged by itself.  A text that spells out one of the
    special tokens is encoded as a whole.
    """

    SPLIT = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
    PLAIN = re.compile(f" ?[!-~{LETTERS}]+")
    WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^ 0-9{LETTERS}]+")

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.characters))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def __missing__(self, part: str) -> bytes:
        if not self.PLAIN.fullmatch(part):
            ids = self.encode(part)
        elif len(words := self.WORDS.findall(part)) > 1:
            ids = b"".join(map(self.__getitem__, words))
        else:
            ids = self.merge(part)
        if len(part) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[part] = ids
        return ids

    def of(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.encode(text)
        return b"".join(map(self.__getitem__, self.SPLIT.findall(text)))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One per worker process, so that known parts serve later tasks."""
    return TokenIds(path)


@lru_cache(maxsize=1 << 16)
def cut(length: int, capacity: int, slack: float = 1 / 32) -> tuple[int, ...]:
    """Lengths of the pieces of a rest shorter than the capacity.

    A piece stays whole if ``k`` of its length leave at most ``slack`` of a
    sequence empty; else it fills exactly one ``k + 1``-th and the rest is cut on.
    """
    pieces = []
    while length:
        k = capacity // length
        if capacity - k * length > slack * capacity and capacity // (k + 1) > 0:
            pieces.append(capacity // (k + 1))
        else:
            pieces.append(length)
        length -= pieces[-1]
    return tuple(pieces)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, with the end id behind them, cut into pieces."""
    end = struct.pack("<I", end_id)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = token_ids(tokenizer_path).of
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = ids_of(text or "") + end
                tokens, start = len(ids) // 4, 0
                whole, rest = divmod(tokens, capacity)
                for length in (capacity,) * whole + cut(rest, capacity):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(part), tokens))
                    start += length
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def fill(pieces: DataFrame, groups: list[str], capacity: int) -> DataFrame:
    """Puts the pieces of each group into sequences of ``k``; adds whether each is full."""
    place = Window.partitionBy(*groups).orderBy("doc_id", "start", "ids_crc32")
    k = F.col("k")
    numbered = pieces.withColumns(
        {"place": F.row_number().over(place) - 1, "n": F.count("*").over(Window.partitionBy(*groups))}
    ).withColumn("bin", F.floor(F.col("place") / k))
    inside = Window.partitionBy(*groups, "bin").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return numbered.withColumns(
        {
            "offset": F.coalesce(F.sum("length").over(inside), F.lit(0)),
            "full": (F.col("bin") + 1) * k <= F.col("n"),
        }
    )


def first_fit(capacity: int):
    """Packs a bounded rest, longest piece first, each where the least room is left."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        open_by_room: dict[int, list[int]] = {}
        sequence, offset, count = [], [], 0
        for length in rows["length"].tolist():
            room = next((r for r in range(length, capacity) if open_by_room.get(r)), None)
            if room is None:
                room, number, count = capacity, count, count + 1
            else:
                number = open_by_room[room].pop()
            sequence.append(number)
            offset.append(capacity - room)
            open_by_room.setdefault(room - length, []).append(number)
        rows = rows.assign(sequence_id=[4 * n + 3 for n in sequence], offset=offset)
        return rows[[field.split()[0] for field in PACKED.split(", ")]]

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Where each piece of each document's token ids lies in the packed sequences.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Every id lies in one piece; the offsets of a sequence run from 0 without
    gaps, and its room behind the last piece is padding.  A null text is empty:
    its only id is the end id.  Repeated rows are packed each.

    Each of ``WORKERS`` groups fills the sequences of a class alone.  What does
    not fill one (under ``k`` pieces) is put together by class, and of that the
    last under ``k`` pieces of all classes, some thousands at most at any input
    size, are packed by best fit.
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity, end_id), "pack-pieces")
    pieces = pieces.withColumns(
        {
            "k": F.floor(F.lit(capacity) / F.col("length")),
            "worker": F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(WORKERS)),
        }
    )
    columns = [*pieces.columns]
    own = fill(pieces, ["k", "worker"], capacity)
    shared = fill(own.where(~F.col("full")).select(columns), ["k"], capacity)
    rest = shared.where(~F.col("full")).select(columns)

    def numbered(packed: DataFrame, step: int, worker) -> DataFrame:
        key = ((F.col("bin") * WORKERS + worker) * (capacity + 1) + F.col("k")) * 4 + step
        return packed.where("full").select(*columns[:5], key.alias("sequence_id"), "offset")

    return (
        numbered(own, 1, F.col("worker"))
        .unionByName(numbered(shared, 2, F.lit(0)))
        .unionByName(rest.groupBy().applyInPandas(first_fit(capacity), PACKED))
    )
