"""The classifier: exact gradients, held-out accuracy, odd rows."""

from __future__ import annotations

import numpy as np

from caregrid.llm import gru
from caregrid.llm.toxicity import fit, score_documents

from .rows import DOCS, documents, odd_texts, prose


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in gru.new_weights(3, 4, 1).items()}
    x, real, labels = rng.normal(size=(6, 5, 3)), np.ones((6, 5), bool), np.array([1.0, 0, 1, 0, 1])
    real[4:, 2] = False
    grad = gru.gradients(x, real, labels, weights)[1]
    for name, values in weights.items():
        flat = values.reshape(-1)
        for i in range(0, flat.size, 5):
            kept = flat[i]
            flat[i] = kept + 1e-5
            above = gru.gradients(x, real, labels, weights)[0]
            flat[i] = kept - 1e-5
            below = gru.gradients(x, real, labels, weights)[0]
            flat[i] = kept
            assert abs((above - below) / 2e-5 - grad[name].reshape(-1)[i]) < 1e-7


def test_held_out_accuracy(spark):
    # Invented insults mark the toxic documents, some by their stem alone.
    insults = ["grumbolo", "skronk", "vlazzeko", "vlazzemi"]
    texts = []
    for i in range(600):
        words = prose(i, 40 + i % 80).split()
        if i % 4 == 0:
            words[i % 40] = insults[i // 4 % 4]
        texts.append(" ".join(words))
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxic_score for r in score_documents(docs, fit(docs, labels)).collect()}
    assert all(0 <= score <= 1 for score in scored.values()) and len(scored) == docs.count()
    right = [(scored[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.97


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.toxic_score for r in score_documents(docs, fit(docs, none)).collect()} == {0.0}
    assert score_documents(spark.createDataFrame([], DOCS), None).count() == 0
