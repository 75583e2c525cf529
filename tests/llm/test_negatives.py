"""Hard negatives against scores with all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from caregrid.llm import negatives
from caregrid.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, key string"


def brute_force(data: np.ndarray, labels: np.ndarray, anchors) -> set:
    values, ids, out = np.floor(256 * data).astype(np.int64), np.arange(len(data)), set()
    for a in anchors:
        score = values @ values[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(inside[:10])}
    return {tuple(map(int, row)) for row in out}


def sample(width: int = 20) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    data = rng.normal(size=(700, width)) + 2 * rng.normal(size=(12, width))[rng.integers(0, 12, 700)]
    data[100:160] = data[0]
    data[300] = 0
    return data, rng.integers(0, 3, 700)


def test_equals_brute_force_in_any_blocks(spark, monkeypatch):
    data, labels = sample()
    rows = [(i, row.tolist(), int(label), "x") for i, (row, label) in enumerate(zip(data, labels))]
    want = brute_force(data, labels, range(0, 700, 50))
    assert len(want) > 500
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA)
    for size in (1 << 15, 150):
        monkeypatch.setattr(negatives, "ROWS", size)
        monkeypatch.setattr(negatives, "ANCHORS", size // 10)
        found = [tuple(r) for r in hard_negatives(docs, F.col("vec_id") % 50 == 0).collect()]
        assert len(found) == len(want) and set(found) == want


def test_intervals_hold_every_score():
    data, _ = sample(70)
    values = np.zeros((len(data), 72))
    values[:, :70] = np.floor(256 * data)
    codes = negatives.Codes(*negatives.one_bit_codes(values), 72)
    for i in range(0, 700, 25):
        low, high = codes.intervals(values[i] @ negatives.rotation(72))
        score = values @ values[i]
        assert (low <= score).all() and (score <= high).all()
    assert np.median(high - low) < np.linalg.norm(values[i]) * np.median(np.linalg.norm(values, axis=1))


def test_rows_that_take_no_part(spark):
    good = [(0, [1.0, 0.0], 0, ""), (1, [1.0, 0.0], 0, ""), (2, [0.5], 1, ""), (3, [0.95, 0.0], 1, "")]
    bad = [
        (4, None, 1, ""),
        (5, [0.5, None], 1, ""),
        (6, [0.5, float("nan")], 1, ""),
        (7, [float("inf"), 0.0], 1, ""),
        (8, [0.5, 0.0], None, ""),
        (None, [0.5, 0.0], 1, ""),
    ]
    found = hard_negatives(spark.createDataFrame(good + bad, SCHEMA), F.col("vec_id") == 0).collect()
    # The shorter vector counts as [0.5, 0]; the other one scores too high.
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(bad, SCHEMA), F.col("vec_id") == 0).count() == 0
