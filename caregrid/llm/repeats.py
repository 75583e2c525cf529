"""Remove passages that occur earlier in the corpus, byte by byte.

Equal strings of ``LENGTH`` bytes have the same anchor: the 24 bytes inside them
with the smallest hash.  Documents are cut into segments whose strings share an
anchor, and only segments with a repeated anchor go on.  Equal segments are kept
once.  The others are indexed by anchor: the run-compressed Burrows-Wheeler
transform of a repetitive set of segments has few runs, only the suffixes at run
ends are compared with each other, and the match lengths of all positions in
between follow while the text streams by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.common import written

#: Bytes of a string that counts as a repeat, and of an anchor.
LENGTH, ANCHOR = 100, 24
#: Window starts that may share an anchor.
SHARED = LENGTH - ANCHOR + 1
#: Segments with one anchor that one task indexes together, and bytes from which
#: an index ends with the next anchor.  Positions in an index take 21 bits.
INDEXED, INDEX_BYTES = 8000, 1 << 19
PLACE = np.uint64(21)
#: Bytes of documents that are cut at a time; a position among them takes 22 bits.
#: Longer documents are cut in stretches.
CUT_BYTES = 1 << 20
LAST = (1 << 63) - 1

SEGMENTS = "anchor long, segment long, doc long, tag long, start long, windows long"
FOUND = "anchor long, doc long, tag long, start long, end long"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def eights(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray((len(data) - 7,), kind, data.tobytes(), strides=(1,)).astype(np.uint64)


def cut(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of the texts: text number, start, windows, anchor hash and segment hash."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)
    block = eights(data, "<u8")
    hashes = mix(mix(block[: -ANCHOR + 8]) + block[8 : -ANCHOR + 16] * np.uint64(0x9E3779B97F4A7C15))
    hashes = mix(hashes + mix(block[16:]))
    place = np.uint64((1 << 22) - 1)
    low = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= SHARED:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: len(low) - SHARED + width], low[SHARED - width :])
    n = int(lengths.sum())
    text = np.repeat(np.arange(len(texts)), lengths)
    first = np.cumsum(lengths) - lengths
    at = np.flatnonzero(np.arange(n) + LENGTH <= (first + lengths)[text])
    if not len(at):
        return (np.empty(0, np.int64),) * 5
    anchor = (low[at] & place).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text[at]) != 0)))
    windows = np.diff(np.append(new, len(at)))
    start, anchor = at[new], anchor[new]
    end = start + LENGTH - 1 + windows
    whole = mix((windows << 8).astype(np.uint64) + (anchor - start).astype(np.uint64))
    for i in range(0, LENGTH + SHARED, ANCHOR):
        whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(start + i, end - ANCHOR)])
    text = text[start]
    return text, start - first[text], windows, hashes[anchor].astype(np.int64), whole.astype(np.int64)


def portions(texts: list[bytes], most: int) -> Iterator[tuple[tuple, tuple, tuple]]:
    """The texts in portions of about ``most`` bytes: text number, offset and bytes of each stretch.

    Stretches of a text overlap so far that every string of ``LENGTH`` bytes lies whole in one.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - LENGTH + 1), most):
            held.append((number, start, text[start : start + most + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= most:
                yield tuple(zip(*held))
                held, size = [], 0
    if held:
        yield tuple(zip(*held))


def segments(docs: DataFrame) -> DataFrame:
    """Segments of all texts; a repeat inside the same portion of rows is marked by no windows.

    Such a row covers ``start`` up to ``segment`` and need not be looked up any more.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(["doc", "tag"]).sort_values(["doc", "tag"])
            doc, tag = batch["doc"].to_numpy(), batch["tag"].to_numpy()
            for number, offset, stretches in portions(batch["text"].tolist(), CUT_BYTES):
                text, start, windows, anchor, whole = cut(list(stretches))
                text, start = np.array(number)[text], start + np.array(offset)[text]
                once = np.zeros(len(text), bool)
                once[np.unique(whole, return_index=True)[1]] = True
                again = np.flatnonzero(~once)
                # Repeats that follow each other cover one stretch.
                new = np.append(True, (np.diff(again) != 1) | (np.diff(text[again]) != 0))[: len(again)]
                head, tail = again[new], again[np.append(new[1:], True)[: len(again)]]
                end = start + windows + LENGTH - 1
                kept = np.flatnonzero(once)
                every = np.concatenate([kept, head])
                yield pd.DataFrame(
                    {
                        "anchor": anchor[every],
                        "segment": np.concatenate([whole[kept], end[tail]]),
                        "doc": doc[text[every]],
                        "tag": tag[text[every]],
                        "start": start[every],
                        "windows": np.concatenate([windows[kept], np.zeros(len(head), np.int64)]),
                    }
                )

    return docs.mapInPandas(rows, SEGMENTS)


def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted segments, those to index (with their anchor), and what equal ones cover (without).

    Of equal segments the first stays; it is indexed if its anchor has others.
    """
    before = pd.DataFrame()
    for batch in batches:
        found = batch[batch["windows"] == 0]
        yield pd.DataFrame(
            {"anchor": None, "doc": found["doc"], "tag": found["tag"], "start": found["start"], "end": found["segment"]}
        ).astype({"anchor": "Int64"})
        rows = pd.concat([before, batch[batch["windows"] > 0]], ignore_index=True)
        rows = rows.drop_duplicates(["segment", "doc", "tag", "start"])
        if not len(rows):
            continue
        rows["end"] = rows["start"] + rows["windows"] + LENGTH - 1
        anchor, segment = rows["anchor"].to_numpy(), rows["segment"].to_numpy()
        new = np.append(True, (np.diff(anchor) != 0) | (np.diff(segment) != 0))
        covered = rows[~new].assign(anchor=None)
        firsts = rows[new]
        own = firsts["anchor"].to_numpy()
        same = np.append(np.diff(own) == 0, False)
        others = same | np.append(False, same[:-1])
        sent = firsts["sent"].to_numpy(dtype=bool, na_value=False) if "sent" in firsts else np.zeros(len(own), bool)
        out = pd.concat([covered, firsts[others & ~sent]])
        yield out[["anchor", "doc", "tag", "start", "end"]].astype({"anchor": "Int64"})
        # The last segment stands for its equals and its anchor in the next batch.
        before = firsts.tail(1).assign(sent=bool(others[-1] or sent[-1]))


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions in the order of the bytes that follow them."""
    n, mask = len(data), np.uint64((1 << 21) - 1)
    place = np.arange(n, dtype=np.uint64)
    key = eights(np.append(data, np.zeros(7, np.uint8)), ">u8") >> np.uint64(24)
    key, width = key << PLACE | place, 5
    while True:
        key.sort()
        order, key = (key & mask).astype(np.int64), key >> PLACE
        new = np.append(False, key[1:] != key[:-1])
        if new.sum() == n - 1:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        key = rank << (PLACE + PLACE) | place
        key[: max(0, n - width)] |= (rank[width:] + np.uint64(1)) << PLACE
        width *= 2


def match_lengths(data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and how far each suffix agrees with the one before it (by text position).

    Where two neighbours in the order follow the same byte, their predecessors
    are neighbours too and agree on one byte more.  So only the suffixes at which
    a run of the transform begins, and those at ``heads``, are compared; from
    there the length falls by one at each next position.
    """
    most = 320  # more than a segment and a string
    order = suffix_order(data)
    transform = data[order - 1]
    run = np.flatnonzero(np.append(True, np.diff(transform) != 0))
    before = np.empty(len(data), np.int64)
    before[order] = np.append(-1, order[:-1])
    sampled = np.union1d(order[run], heads)
    padded = np.append(data, np.zeros(most + 8, np.uint8))
    words = eights(padded, "<u8")
    agreed, open_ = np.zeros(len(sampled), np.int64), np.flatnonzero(before[sampled] >= 0)
    for _ in range(0, most, 8):
        a, b = sampled[open_] + agreed[open_], before[sampled[open_]] + agreed[open_]
        inside = np.maximum(a, b) < len(data)
        differ = words[np.minimum(a, len(data))] ^ words[np.minimum(b, len(data))]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        agreed[open_] += np.where(inside, equal, 0)
        open_ = open_[inside & (equal == 8)]
    last = np.zeros(len(data), np.int64)
    last[sampled] = np.arange(len(sampled))
    last = np.maximum.accumulate(last)
    return order, agreed[last] + sampled[last] - np.arange(len(data))


def marked(rows: pd.DataFrame) -> pd.DataFrame:
    """What strings that start earlier cover in the segments of one index."""
    lengths = np.array([len(t) for t in rows["text"]])
    data = np.frombuffer(b"\0".join(rows["text"]) + b"\0", np.uint8)
    heads = np.cumsum(lengths + 1) - lengths - 1
    order, agreed = match_lengths(data, heads)
    row = np.repeat(np.arange(len(rows)), lengths + 1)
    inside = np.arange(len(data)) - heads[row]
    valid = inside + LENGTH <= lengths[row]
    # Windows in the order of documents, the earliest of each group of equal ones.
    document = rows.groupby(["doc", "tag"]).ngroup().to_numpy()
    time = (document[row] << 32) + rows["start"].to_numpy()[row] + inside
    time = np.where(valid, time, LAST)[order]
    group = np.flatnonzero(np.append(True, agreed[order[1:]] < LENGTH))
    first = np.repeat(np.minimum.reduceat(time, group), np.diff(np.append(group, len(order))))
    later = np.zeros(len(data), bool)
    later[order] = (time != first) & (time != LAST)
    at = np.flatnonzero(later)
    new = np.append(True, np.diff(at) != 1)[: len(at)]
    head, tail = at[new], at[np.append(new[1:], True)[: len(at)]]
    found = rows.iloc[row[head]]
    return pd.DataFrame(
        {
            "doc": found["doc"].to_numpy(),
            "tag": found["tag"].to_numpy(),
            "start": found["start"].to_numpy() + inside[head],
            "end": found["start"].to_numpy() + inside[tail] + LENGTH,
        }
    )


def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks sorted segments, in indexes that end between two anchors."""
    rest = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
        anchor = rows["anchor"].to_numpy()
        new = np.append(True, np.diff(anchor) != 0)[: len(rows)]
        size = np.cumsum([len(t) for t in rows["text"]])
        part = np.maximum.accumulate(np.where(new, size // INDEX_BYTES, 0))
        for number in np.unique(part)[:-1]:
            yield marked(rows[part == number].reset_index(drop=True))
        rest = rows[part == part[-1]] if len(rows) else rows
    if len(rest):
        yield marked(rest.reset_index(drop=True))


def single_strings(segments: DataFrame) -> DataFrame:
    """What earlier strings cover in segments of very frequent anchors, string by string."""
    starts = F.sequence(F.lit(0), F.octet_length("text") - LENGTH)
    strings = segments.select("doc", "tag", "start", "text", F.explode(starts).alias("i")).select(
        "doc",
        "tag",
        (F.col("start") + F.col("i")).alias("start"),
        F.sha2(F.substring("text", F.col("i") + 1, F.lit(LENGTH)), 256).alias("string"),
    )
    strings = written(strings, "strings")
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "tag", "start")).alias("first"))
    later = strings.join(first, "string").where(F.struct("doc", "tag", "start") != F.col("first"))
    return later.select("doc", "tag", "start", (F.col("start") + LENGTH).alias("end"))


def keyed(docs: DataFrame, *others: Column) -> DataFrame:
    """The documents after a key that orders them: the id, null last, and a hash of the text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc")
    return docs.select(doc, F.xxhash64(text).alias("tag"), text.alias("text"), *others)


def earlier_spans(docs: DataFrame) -> DataFrame:
    """``doc, tag, spans`` of documents with repeats; a span is ``start << 32 | end`` and may overlap others."""
    texts = keyed(docs)
    order = ["anchor", "segment", "doc", "tag", "start"]
    cuts = segments(texts).repartition("anchor").sortWithinPartitions(*order)
    found = written(cuts.mapInPandas(repeated, FOUND), "repeated-segments")
    wanted = found.where("anchor IS NOT NULL")
    part = F.substring("text", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int"))
    # Repeated rows are one document, or each would bring its segments again.
    once = texts.dropDuplicates(["doc", "tag"])
    wanted_texts = wanted.join(once, ["doc", "tag"]).select("anchor", "doc", "tag", "start", part.alias("text"))
    frequent = wanted.groupBy("anchor").count().where(F.col("count") > INDEXED).select("anchor")
    frequent = written(frequent, "frequent-anchors")
    rare, covered = wanted_texts, found.where("anchor IS NULL").select("doc", "tag", "start", "end")
    if not frequent.isEmpty():
        wanted_texts = written(wanted_texts, "segment-texts")
        rare = wanted_texts.join(frequent, "anchor", "left_anti")
        covered = covered.unionByName(single_strings(wanted_texts.join(frequent, "anchor", "left_semi")))
    rare = rare.repartition("anchor").sortWithinPartitions("anchor")
    covered = covered.unionByName(rare.mapInPandas(indexed, "doc long, tag long, start long, end long"))
    span = F.shiftleft("start", 32).bitwiseOR(F.col("end"))
    return covered.groupBy("doc", "tag").agg(F.collect_set(span).alias("spans"))


def merged(spans: np.ndarray | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the spans cover."""
    runs: list[list[int]] = []
    for span in np.sort(spans).tolist() if spans is not None else []:
        start, end = span >> 32, span & 0xFFFFFFFF
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the bytes that an earlier string of ``LENGTH`` bytes covers.

    Returns all columns of ``docs`` with the remaining text, and ``n_bytes,
    n_removed, n_spans, kept_sha256``: size before, bytes and maximal runs removed,
    and the digest of the remaining bytes.  A character of which only some bytes
    remain leaves the text, but not the digest.

    Earlier means a smaller ``doc_id`` (null last) or an earlier start in the same
    document.  Strings are compared as in the input and never cross documents.
    Null texts become empty ones.  Rows that repeat an id and text are
    one document and keep the same bytes; other columns do not matter, and those
    with the names of results are replaced.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*results)

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data, runs, parts, at = text, merged(own), [], 0
            for start, end in runs:
                parts.append(data[at:start])
                at = end
            left = b"".join([*parts, data[at:]])
            size = len(data)
            rows.append(
                (left.decode("utf-8", "ignore"), size, size - len(left), len(runs), hashlib.sha256(left).hexdigest())
            )
        return pd.DataFrame(rows, columns=["text", *results])

    # A deterministic function would run a second time, in workers of its own, where a caller filters by its results.
    kept = kept.asNondeterministic()
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = {name: f"kept {i}" for i, name in enumerate(others)}
    rows = keyed(docs, *(F.col(f"`{name}`").alias(new) for name, new in held.items()))
    rows = rows.join(earlier_spans(docs), ["doc", "tag"], "left").withColumn("kept", kept("text", "spans"))
    columns = {
        "doc_id": F.when(F.col("doc") != LAST, F.col("doc")),
        "text": F.col("kept.text"),
    } | {name: F.col(new) for name, new in held.items()}
    names = [*docs.columns, *results]
    return rows.select(*(columns.get(name, F.col(f"kept.{name}")).alias(name) for name in names))
