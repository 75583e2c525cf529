"""Piece ids against the vocabulary's own library."""

from __future__ import annotations

import pytest
import sentencepiece

from caregrid.llm import jobs, pieces
from caregrid.llm.common import tokenizer_file

from .rows import DOCS, documents, odd_texts, prose

TEXTS = [*odd_texts(), "▁a ▁▁ b", "  a  ", "a" * 5000, "\n\n  x\t", "😀 é 漢字 ​", "</s><unk>", prose(9, 400) * 3]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@pytest.mark.parametrize("portion", [7, 1000, 1 << 22])
def test_ids_equal_the_library(library, monkeypatch, portion):
    monkeypatch.setattr(pieces, "PORTION", portion)
    for limit in (3, 200_000):
        table = pieces.WordTable(pieces.load_model(tokenizer_file("piece_bpe_32k.model")), limit)
        found = pieces.encode(table, TEXTS)
        assert [ids.tolist() for ids in found] == [library.encode(text or "") for text in TEXTS]


def test_documents_are_encoded_and_decoded(spark, library):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, [*TEXTS, TEXTS[-1]]).withColumnRenamed("lang", "ids")
    encoded = pieces.encode_documents(docs, model)
    rows = pieces.decode_documents(encoded, model).collect()
    want = [(i, library.encode(text or "")) for i, text in enumerate([*TEXTS, TEXTS[-1]])]
    assert sorted((r.doc_id, r.ids) for r in rows) == want
    assert {r.doc_id: r.text for r in rows} == {i: library.decode(ids) for i, ids in want}
    missing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert pieces.decode_documents(missing, model).first().text is None
    assert pieces.encode_documents(spark.createDataFrame([], DOCS), model).count() == 0


def test_digests_of_a_folder(spark, data_root, library):
    folder = f"{data_root}/sf0.001"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.encoded_documents(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(text or "")) for i, text in texts.items()}
    assert all(len(r.ids_sha256) == len(r.decoded_sha256) == 64 for r in rows)
