"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregrid.llm import near_duplicates as near
from caregrid.llm import repeats
from caregrid.llm.components import connected_components

from .rows import DOCS, documents, odd_texts, prose


def edited(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus() -> list:
    bases = [prose(100 + i, 120) for i in range(12)]
    return odd_texts() + bases + [edited(base, i, i % 9) for i, base in enumerate(bases * 12)] + bases[:2]


def groups_of(texts: list, words: int) -> dict:
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    first = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if first[i] != first[j] and a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    first[i] = first[j] = min(first[i], first[j])
                    changed = True
    return {i: (len(s), f) for i, (s, f) in enumerate(zip(sets, first))}


@pytest.mark.parametrize("words, node", [(2, 4096), (5, 4096), (5, 40)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, words, node):
    texts = corpus()
    monkeypatch.setattr(near.small_nodes, "__defaults__", (node,))
    rows = near.near_duplicates(documents(spark, texts), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_of(texts, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def small_tasks(monkeypatch, most: int) -> None:
    monkeypatch.setattr(near, "NODE", most)
    monkeypatch.setattr(near.small_nodes, "__defaults__", (most,))
    monkeypatch.setattr(near.large_node_links, "__defaults__", (*near.large_node_links.__defaults__[:-1], most))


def test_many_near_copies_of_one_text_are_one_group(spark, monkeypatch):
    # Most of these share every token, so no branching divides them.
    small_tasks(monkeypatch, 20)
    texts = [edited(prose(70, 1000), i, 1) for i in range(90)] + [prose(71, 1000)]
    got = {r.doc_id: r.component_id for r in near.near_duplicates(documents(spark, texts), 2).collect()}
    assert got == dict.fromkeys(range(90), 0) | {90: 90}


def test_members_of_a_large_group_with_few_links_stay_in_it(spark, monkeypatch):
    # Each text is similar enough only to the next ones in the row.
    small_tasks(monkeypatch, 16)
    words = prose(72, 1200).split()
    texts = [" ".join(words[i * 10 : i * 10 + 100]) for i in range(100)]
    assert len({f for _, f in groups_of(texts, 2).values()}) == 1
    got = {r.doc_id: r.component_id for r in near.near_duplicates(documents(spark, texts), 2).collect()}
    assert got == dict.fromkeys(range(100), 0)


def test_distinct_documents_keep_one_of_each_group(spark):
    texts = corpus()
    docs = documents(spark, texts).withColumnRenamed("lang", "kept")
    got = near.distinct_documents(docs.union(docs.limit(20)))
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted({f for _, f in groups_of(texts, 5).values()})


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (None, 3), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(61), 0) | dict.fromkeys((100, 101, 103), 100)


def without_repeats(texts: list) -> dict:
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                covered[at : at + 100] = True
            seen.add(string)
        left = bytes(np.frombuffer(data, np.uint8)[~covered[:-1]])
        runs = int((np.diff(covered.astype(int)) == -1).sum())
        out[i] = (len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("indexed", [8000, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(repeats, "INDEXED", indexed)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 5000)
    monkeypatch.setattr(repeats, "CUT_BYTES", 20_000)
    passage = prose(9, 40)
    texts = corpus() + [prose(500 + i, i % 7) + passage[i % 3 :] + prose(600 + i, 9) for i in range(30)]
    texts += ["ab" * 200, "ab" * 170, "\0" * 300, passage[:99], passage[5:106]]
    rows = repeats.remove_repeats(documents(spark, texts).repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == without_repeats(texts)


def test_repeats_far_into_a_long_text(spark):
    first, second = (random.Random(seed).randbytes(2_500_000).hex() for seed in (1, 2))
    first = first[:3000]
    second = second[:4_700_000] + first[500:2500] + second[4_700_000:]
    rows = repeats.remove_repeats(documents(spark, [first, second])).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in rows} == {0: (0, 0), 1: (2000, 1)}
    assert max(rows, key=lambda r: r.doc_id).text == second.replace(first[500:2500], "")


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    text = prose(3, 60)
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    rows = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id or -1, r.text) for r in rows) == [(-1, ""), (-1, ""), (5, text), (5, text)]


def test_many_repeats_of_one_row_are_one_document(spark):
    passage = prose(80, 30)[:120]
    texts = [prose(81 + i, 20) + passage + prose(91 + i, 20) for i in range(2)]
    many = spark.range(16_000).select(F.lit(0).cast("long").alias("doc_id"), F.lit(texts[0]).alias("text"))
    docs = many.union(spark.createDataFrame([(1, texts[1])], many.schema))
    rows = repeats.remove_repeats(docs).drop("text").distinct().collect()
    assert len(rows) == 2
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == without_repeats(texts)


def test_texts_without_ids_have_keys_of_their_own(spark):
    docs = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert repeats.keyed(docs).select("doc", "tag").distinct().count() == 20_000


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near.near_duplicates(none).count() == near.distinct_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_filtered_results_digest_each_text_once(spark):
    docs = documents(spark, [prose(i % 5, 60) for i in range(20)])
    rest = repeats.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes")
    plan = rest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
