"""Token counts, packing, sharding and mixing against direct computation."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from caregrid.llm.common import tokenizer_file
from caregrid.llm.mixing import mix_sources, mixed_documents
from caregrid.llm.packing import pack_documents
from caregrid.llm.sharding import assign_shards, permute
from caregrid.llm.token_counts import count_tokens

from .rows import DOCS, documents, odd_texts, prose


def test_token_counts_equal_the_library(spark):
    texts = [*odd_texts(), "a  b   c", "(x).y, 1.5 e.g. don't ﬁ 字", "▁ ▁▁", "aaaaaaaaaaa" * 9]
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {row.doc_id: row for row in count_tokens(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 4096)


def test_packing_keeps_every_id_once(spark):
    texts = odd_texts() + [prose(i, 20 * i) for i in range(60)]
    path = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents(spark, texts), path, capacity=512).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for row in sorted(pieces[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 512
    assert sum(r.length for rows in pieces.values() for r in rows) > 0.95 * 512 * len(sequences)


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_permutation_reaches_every_number(size):
    assert sorted(permute(np.arange(size), size, 3)) == list(range(size))


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = documents(spark, odd_texts() + [prose(i, 5) for i in range(200)])
    docs = docs.union(docs.limit(7))
    rows = assign_shards(docs, 8).collect()
    assert sorted(rows) == sorted(assign_shards(docs.repartition(5), 8).collect())
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.slot)
    assert len(rows) == docs.count() and len(shards) == 8
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_mix_meets_targets_and_limits(spark):
    texts = [prose(i, 5 + i % 90) for i in range(1500)] + [None, "", "one"]
    docs = documents(spark, texts, sources=("a", "b", "b", "b", "c", "c", "c", "c", "c", None))
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
        assert row.taken <= 3 * row.size and row.size == len((texts[row.doc_id] or "").split())
    sizes = {s: sum(r.size for r in own) for s, own in by_source.items()}
    targets = {s: own[0].target for s, own in by_source.items()}
    # Weights 1, 2, 3, 1: the null source is last, and c may not exceed its share.
    share = sum(sizes.values()) / 7
    expected, over = {"a": share, "b": 2 * share, "c": 3 * share, None: share}, 0.0
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    while above := [s for s in expected if expected[s] > 3 * sizes[s] + 1e-6]:
        for s in above:
            expected[s] = 3.0 * sizes[s]
        free = [s for s in expected if expected[s] < 3 * sizes[s]]
        over = sum(sizes.values()) - sum(expected[s] for s in expected if s not in free)
        expected |= {s: over * weights[s] / sum(weights[f] for f in free) for s in free}
    assert targets == pytest.approx(expected)
    for source, own in by_source.items():
        assert sum(r.taken for r in own) == pytest.approx(targets[source], rel=0.03)
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert assign_shards(none).count() == mix_sources(none).count() == mixed_documents(none).count() == 0
