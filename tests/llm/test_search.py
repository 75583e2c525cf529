"""Vector and text search against comparison with all rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from caregrid.llm import nearest as nearest_vectors
from caregrid.llm import search as text_search
from caregrid.llm.nearest import nearest
from caregrid.llm.search import search

from .rows import DOCS, documents, odd_texts, prose


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)]
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[100:160] = data[0]
    rows = [(i, row.tolist()) for i, row in enumerate(data)]
    bad = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (None, data[0].tolist())]
    docs = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest(docs, F.col("vec_id") % 20 == 0, k=10, candidates=4000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        score = np.round(data @ data[query], 12)
        score[query] = -9
        hits += len(set(found) & set(np.lexsort((np.arange(3000), -score))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)
    assert got[0] == list(range(100, 110))
    assert nearest(docs.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_measure_how_far_to_search(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CELL", 300)  # ranges span cells, and full cells are split
    rng = np.random.default_rng(5)
    data = rng.normal(size=(4000, 24)).astype(np.float32)
    data[:1500] = data[0] + 0.02 * rng.normal(size=(1500, 24))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    rows = [(i, row.tolist()) for i, row in enumerate(data)] + [(4000, [1.0] * 30)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(docs, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = data.astype(np.float64)
    hits = 0
    for query, part in found.groupby("query_id"):
        score = exact @ exact[query]
        assert np.allclose(part["score"], score[part["vec_id"]], atol=1e-12)
        score[query] = -9
        hits += len(set(part["vec_id"]) & set(np.argsort(-score)[:10].tolist()))
    assert len(found) == 2000 and hits >= 0.9 * 2000


def test_text_search_equals_full_scoring(spark):
    texts = odd_texts() + [prose(i % 90, 10 + i % 50) + " the the of" for i in range(300)]
    got: dict = {}
    for r in search(documents(spark, texts), F.col("doc_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    counts = [Counter((text or "").lower().encode().split()) for text in texts]
    df = Counter(word for c in counts for word in c)
    mean = sum(map(Counter.total, counts)) / len(texts)
    for query in range(0, len(texts), 20):
        scores = {}
        for i, c in enumerate(counts):
            shared = set(c) & set(counts[query])
            if i != query and shared:
                norm = 1.2 * (0.25 + 0.75 * c.total() / mean)
                scores[i] = sum(
                    math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in shared
                )
        best = sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:5]
        assert [i for i, _ in got.get(query, [])] == [i for i, _ in best]
        assert np.allclose([s for _, s in got.get(query, [])], [s for _, s in best])
    assert search(spark.createDataFrame([], DOCS), F.col("doc_id") % 20 == 0).count() == 0


def test_queries_reach_a_shard_in_batches(spark, monkeypatch):
    docs = documents(spark, [prose(i % 90, 10 + i % 50) for i in range(300)])
    order = ["query_id", "rank"]
    whole = text_search.search(docs, F.col("doc_id") % 2 == 0, k=5).orderBy(order).collect()
    most = "spark.sql.execution.arrow.maxRecordsPerBatch"
    monkeypatch.setattr(text_search, "SHARD", 100)
    before = spark.conf.get(most)
    spark.conf.set(most, "7")
    try:
        found = text_search.search(docs, F.col("doc_id") % 2 == 0, k=5)
        plan = found._jdf.queryExecution().toString()
        parts = found.orderBy(order).collect()
    finally:
        spark.conf.set(most, before)
    # A grouped function would get all queries of a shard as one frame.
    assert "MapInPandas" in plan and "CoGroup" not in plan
    assert [(r.query_id, r.doc_id) for r in parts] == [(r.query_id, r.doc_id) for r in whole]
    assert np.allclose([r.score for r in parts], [r.score for r in whole])


def test_larger_corpora_dont_send_queries_to_more_shards(spark):
    def copies(documents: int) -> str:
        docs = spark.range(documents).selectExpr("id AS doc_id", "concat('word ', id % 50) AS text")
        plan = text_search.search(docs, F.col("doc_id") % 20 == 0)._jdf.queryExecution().optimizedPlan().toString()
        return re.search(r"explode\((.*?)\)", plan)[1]

    assert copies(100) == copies(40_000)


def test_parts_of_a_shard_answer_like_one():
    # Copies tie, and long runs of them fill whole blocks.
    texts = [prose(i % 40 if i < 600 else i, 5 + i % 40) for i in range(900)] + [prose(3, 30)] * 300
    row, term, count, lengths = text_search.terms_of(texts)
    n = dict(zip(*np.unique(term, return_counts=True)))
    own = [row == i for i in range(len(texts))]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "length": lengths})
    docs["terms"] = [term[o].tobytes() for o in own]
    docs["counts"] = [count[o].astype(np.int32).tobytes() for o in own]
    queries = docs.loc[::10, ["doc_id"]].assign(asked_terms=[term[o] for o in own[::10]])
    queries["n"] = [np.array([n[t] for t in terms]) for terms in queries["asked_terms"]]
    mean = lengths.mean()
    found = []
    for size in (len(texts), 130, 7):
        parts = [text_search.Postings(docs[i : i + size], mean) for i in range(0, len(texts), size)]
        found.append(text_search.best_matches(parts, queries, len(texts), 10))
    terms_by_query = dict(zip(queries["doc_id"], queries["asked_terms"]))
    weight = count * 2.2 / (count + 1.2 * (0.25 + 0.75 * lengths[row] / mean))
    for query, group in found[0].groupby("query_id"):
        asked = np.isin(term, terms_by_query[query])
        idf = np.array([math.log(1 + (len(texts) - n[t] + 0.5) / (n[t] + 0.5)) for t in term[asked]])
        score = np.bincount(row[asked], idf * weight[asked], len(texts))
        score[query] = 0
        best = np.lexsort((np.arange(len(texts)), -np.round(score, 9)))[:10]
        assert group["doc_id"].tolist() == best.tolist()
        assert np.allclose(group["score"], score[best])
    for other in found[1:]:
        assert other[["query_id", "doc_id"]].equals(found[0][["query_id", "doc_id"]])
        assert np.allclose(other["score"], found[0]["score"])
