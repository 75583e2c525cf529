"""Ranked documents against scores of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from caregrid.llm import signatures
from caregrid.llm.signatures import rank_documents

from .rows import DOCS, documents, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(texts: list, items: list, k: int) -> list:
    counts = [Counter(terms(text)) for text in texts]
    total, n = sum(c.total() for c in counts), sum(map(bool, counts))
    df = Counter(word for c in counts for word in c)
    out = []
    for item, text in enumerate(items):
        score = Counter()
        for word in set(terms(text)) & set(df):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
            for i, c in enumerate(counts):
                norm = 50 + 50 * c.total() * n // total
                score[i] += weight * (10**9 * c[word] // (1000 * c[word] + 20 * norm))
        best = sorted(((-s, i) for i, s in score.items() if s), key=lambda row: row)[:k]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return out


def test_equals_scores_of_all_documents(spark, monkeypatch):
    texts = odd_texts() + [prose(i % 90, 5 + i % 70) + " the The of-OF ÉÉ x1" * (i % 4) for i in range(400)]
    items = [None, "", "the", "THE of zzz", prose(3, 40), prose(7, 4) + " x1", "ÉÉ éé", texts[5][:3000]]
    asked = spark.createDataFrame(list(enumerate(items)) + [(None, "the")], "item_id long, text string")
    want = brute_force(texts, items, 7)
    docs = documents(spark, texts).withColumnRenamed("lang", "key")
    for sizes in ((4096, 1 << 16, 256, 400), (8, 50, 3, 6)):
        for name, size in zip(("BLOCK", "ROWS", "ITEMS", "TERMS"), sizes):
            monkeypatch.setattr(signatures, name, size)
        found = rank_documents(docs, asked, k=7).orderBy("item_id", "rank").collect()
        assert [tuple(r) for r in found] == want


def test_repeated_rows_are_found_each(spark):
    docs = documents(spark, ["a b", "a", "c"]).unionByName(documents(spark, ["a b"]))
    asked = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in rank_documents(docs, asked).orderBy("rank").collect()] == [(1, 0), (2, 0)]


def test_empty_tables(spark):
    docs, asked = documents(spark, ["a b"]), spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert rank_documents(spark.createDataFrame([], DOCS), asked).count() == 0
    assert rank_documents(docs.withColumn("text", F.lit(None).cast("string")), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0


def test_terms_of_bytes():
    row, term, count, lengths = signatures.terms_of(["b a B", None, "é-É", "-", "a"])
    assert lengths.tolist() == [3, 0, 2, 0, 1] and row.tolist() == [0, 0, 2, 2, 4]
    assert sorted(count.tolist()) == [1, 1, 1, 1, 2] and len(np.unique(term)) == 4
