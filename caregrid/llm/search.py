"""Exact top-k text search by BM25 over an inverted index in shards.

Word statistics come from the whole corpus, so a shard's scores are final and
the best of all shards are the best of all documents.  A shard keeps its postings
in parts and answers many queries at a time: rare words are added up from their
postings, frequent ones by a product of matrices.  Block maxima tell how much the
frequent words can add to any document of a block; where no query can reach its
k-th best score so far, the block is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.common import written

K1, B = 1.2, 0.75
#: Shards of a corpus, however small, and most postings of one.  All queries go to
#: each shard, so their number stays the same until postings fill the shards.
SHARDS, SHARD = 12, 80_000_000
#: Postings and documents from which a part of a shard ends, and documents of a block.
PART, ROWS, BLOCK = 3_000_000, 16_384, 64
#: Share of a part's documents from which a word counts as frequent there, and most cells for such words.
FREQUENT, CELLS = 1 / 16, 1 << 23
#: Scores that differ by less may be equal once they are rounded.
TIE = 2e-9
#: Queries that are scored together, and postings that are added up at a time.
QUERIES, PORTION = 64, 1 << 21


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and count of each distinct word of each text, and the texts' lengths."""
    split = [(text or "").lower().encode().split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    codes, distinct = pd.factorize(np.array([w for words in split for w in words] or [b""], dtype=object))
    codes = codes[: lengths.sum()]
    pairs, counts = np.unique(np.repeat(np.arange(len(split)), lengths) * len(distinct) + codes, return_counts=True)
    hashes = pd.util.hash_array(distinct, categorize=False).astype(np.int64)
    return pairs // len(distinct), hashes[pairs % len(distinct)], counts, lengths


def document_terms(docs: DataFrame, most: int = 500) -> DataFrame:
    """``doc_id, asked, length``, and the hash and count of each distinct word, as 64 and 32-bit numbers."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), most):
                batch = whole.iloc[i : i + most]
                row, term, count, lengths = terms_of(batch["text"].tolist())
                ends = np.searchsorted(row, np.arange(len(batch) + 1))
                own = [slice(*pair) for pair in zip(ends, ends[1:])]
                count = count.astype(np.int32)
                yield batch[["doc_id", "asked"]].assign(
                    length=lengths, terms=[term[o].tobytes() for o in own], counts=[count[o].tobytes() for o in own]
                )

    return docs.mapInPandas(split, "doc_id long, asked boolean, length long, terms binary, counts binary")


def word_counts(terms: DataFrame) -> DataFrame:
    """``term, n``: in how many documents each word occurs."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(np.frombuffer(b"".join(batch["terms"]), np.int64), return_counts=True)
            yield pd.DataFrame({"term": found, "n": n})

    return terms.select("terms").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all spans, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Postings:
    """Inverted index of some documents, by word."""

    def __init__(self, docs: pd.DataFrame, mean_length: float):
        self.ids = docs["doc_id"].to_numpy()
        self.norms = K1 * (1 - B + B * docs["length"].to_numpy() / mean_length)
        term = np.frombuffer(b"".join(docs["terms"]), np.int64)
        count = np.frombuffer(b"".join(docs["counts"]), np.int32)
        row = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) // 8 for t in docs["terms"]])
        order = np.argsort(term, kind="stable")
        self.rows, self.counts = row[order], count[order].astype(np.min_scalar_type(count.max()))
        self.terms, self.starts, self.lengths = np.unique(term[order], return_index=True, return_counts=True)


class Index:
    """Postings with their weights, and the frequent words as rows of a table with block maxima."""

    def __init__(self, postings: Postings):
        self.postings, self.size = postings, len(postings.ids)
        self.weights = postings.counts * (K1 + 1) / (postings.counts + postings.norms[postings.rows])
        often = np.flatnonzero(postings.lengths > max(FREQUENT * self.size, 8))
        often = often[np.argsort(-postings.lengths[often], kind="stable")][: CELLS // self.size]
        self.line = np.full(len(postings.terms), -1)
        self.line[often] = np.arange(len(often))
        self.table = np.zeros((len(often), self.size))
        at = spans(postings.starts[often], postings.lengths[often])
        self.table[np.repeat(np.arange(len(often)), postings.lengths[often]), postings.rows[at]] = self.weights[at]
        self.blocks = np.arange(0, self.size, BLOCK)
        self.most = np.maximum.reduceat(self.table, self.blocks, axis=1)

    def search(
        self, ids: np.ndarray, query: np.ndarray, terms: np.ndarray, idf: np.ndarray, least: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query number, document and score of all that may be among the ``k`` best of a query.

        ``query`` numbers the queries ``ids`` and lists one for each of ``terms``, in
        order; ``least`` is the score that each must reach.
        """
        at = np.minimum(np.searchsorted(self.postings.terms, terms), len(self.postings.terms) - 1)
        known = self.postings.terms[at] == terms
        query, at, idf = query[known], at[known], idf[known]
        own = np.minimum(np.searchsorted(self.postings.ids, ids), self.size - 1)
        held = self.postings.ids[own] == ids
        for first in range(0, len(ids), QUERIES):
            part = slice(*np.searchsorted(query, [first, first + QUERIES]))
            row, word, weight = query[part] - first, at[part], idf[part]
            line = self.line[word]
            rare = line < 0
            score = self.added(row[rare], word[rare], weight[rare], min(QUERIES, len(ids) - first))
            asked = np.zeros((len(score), len(self.table)))
            asked[row[~rare], line[~rare]] = weight[~rare]
            itself = np.flatnonzero(held[first : first + QUERIES])
            score[itself, own[first + itself]] = -np.inf
            goal = self.reached(score, least[first : first + QUERIES], k)
            possible = np.maximum.reduceat(score, self.blocks, axis=1) + asked @ self.most >= goal[:, None]
            wanted = possible.any(0).repeat(BLOCK)[: self.size]
            if 2 * wanted.sum() > self.size:
                score += asked @ self.table
            else:
                score[:, wanted] += asked @ self.table[:, wanted]
            row, found = np.nonzero(score >= self.reached(score, goal, k)[:, None])
            yield first + row, self.postings.ids[found], score[row, found]

    def added(self, row: np.ndarray, word: np.ndarray, weight: np.ndarray, queries: int) -> np.ndarray:
        """What words add to the scores ``[query, document]``, from their postings."""
        score = np.zeros(queries * self.size)
        starts, lengths = self.postings.starts[word], self.postings.lengths[word]
        ends = np.searchsorted(np.cumsum(lengths) // PORTION, np.arange(1, lengths.sum() // PORTION + 2))
        for first, last in zip(np.append(0, ends), ends):
            part = slice(first, last)
            at, times = spans(starts[part], lengths[part]), lengths[part]
            cell = np.repeat(row[part] * self.size, times) + self.postings.rows[at]
            score += np.bincount(cell, np.repeat(weight[part], times) * self.weights[at], len(score))
        return score.reshape(queries, self.size)

    def reached(self, score: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
        """A score above 0 that the ``k`` best documents reach, from the best of each block; ties included."""
        if len(self.blocks) >= k:
            best = np.partition(np.maximum.reduceat(score, self.blocks, axis=1), -k, axis=1)[:, -k]
            least = np.maximum(least, best - TIE)
        return np.maximum(least, np.finfo(float).tiny)


def best_matches(parts: list[Postings], queries: pd.DataFrame, documents: int, k: int) -> pd.DataFrame:
    """``query_id, doc_id, score`` of the ``k`` best documents of all parts for each query."""
    words = [len(n) for n in queries["n"]]
    query = np.repeat(np.arange(len(queries)), words)
    terms, n = (np.concatenate([*queries[name]]) for name in ("asked_terms", "n"))
    ids, idf = queries["doc_id"].to_numpy(), np.log(1 + (documents - n + 0.5) / (n + 0.5))
    least = np.zeros(len(ids))
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for part in parts:
        found = Index(part).search(ids, query, terms, idf, least, k)
        number, doc, score = (np.concatenate(c) for c in zip(best, *found))
        order = np.lexsort((doc, -np.round(score, 9), number))
        number = number[order]
        place = np.arange(len(order)) - np.searchsorted(number, number)
        order, number, place = order[place < k], number[place < k], place[place < k]
        best = number, doc[order], score[order]
        least[number[place == k - 1]] = best[2][place == k - 1] - TIE
    return pd.DataFrame({"query_id": ids[best[0]], "doc_id": best[1], "score": best[2]})


def search(docs: DataFrame, asked, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each document where ``asked`` holds best by BM25.

    Returns ``query_id, rank, doc_id, score``, best first and ties by smaller id.
    The query is the document's whole text, each distinct word once; words are
    lower-cased and end at ASCII white space.  A document does not find itself, and
    only documents that share a word are found, so null and empty texts neither
    ask nor answer.  Rows with a null id take no part; of rows that repeat an id,
    the one with the smallest text counts.
    """
    docs = docs.where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long")).select("doc_id", "text")
    repeated = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        # Only these texts have to meet.
        chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(chosen)
    terms = written(document_terms(docs.withColumn("asked", F.coalesce(asked, F.lit(False)))), "document-terms")
    sizes = terms.agg(F.count("*"), F.avg("length"), F.sum(F.octet_length("terms") / 8)).first()
    count, mean_length, postings = sizes[0], float(sizes[1] or 1.0), int(sizes[2] or 0)
    shards = max(SHARDS, -(-postings // SHARD))

    def asking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [len(t) // 8 for t in batch["terms"]]
            term = np.frombuffer(b"".join(batch["terms"]), np.int64)
            yield pd.DataFrame({"query_id": np.repeat(batch["doc_id"].to_numpy(), words), "term": term})

    # A word that no other document has finds nothing.
    shared = word_counts(terms).where("n > 1")
    queries = (
        terms.where("asked")
        .mapInPandas(asking, "query_id long, term long")
        .join(shared, "term")
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("term", F.col("n").cast("int").alias("n"))).alias("words"))
        .select("query_id", F.col("words.term").alias("terms"), F.col("words.n").alias("n"))
    )
    queries = written(queries, "queries")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, held, size = None, [], [], 0
        for batch in batches:
            for number, rows in batch.groupby("shard", sort=True):
                if number != current:
                    current, parts, held, size = number, [], [], 0
                asks = rows["asking"].to_numpy(dtype=bool)
                if not asks.all():
                    held.append(rows.loc[~asks, ["doc_id", "length", "terms", "counts"]])
                    size += max(held[-1]["terms"].map(len).sum() / 8 / PART, len(held[-1]) / ROWS)
                # The queries of a shard follow all of its documents.
                if held and (size >= 1 or asks.any()):
                    parts.append(Postings(pd.concat(held), mean_length))
                    held, size = [], 0
                if asks.any() and parts:
                    yield best_matches(parts, rows.loc[asks, ["doc_id", "asked_terms", "n"]], count, k)

    # One table, so that a task holds one shard and reads its queries a batch at a time.
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked_rows = queries.select(
        everywhere, F.lit(True).alias("asking"), F.col("query_id").alias("doc_id"), F.col("terms").alias("asked_terms"), "n"
    )
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    held_rows = terms.where("length > 0").select(shard, F.lit(False).alias("asking"), "doc_id", "length", "terms", "counts")
    found = (
        held_rows.unionByName(asked_rows, allowMissingColumns=True)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "asking", "doc_id")
        .mapInPandas(answer, "query_id long, doc_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")
