"""Mined negatives against all pairs, on small made-up vectors with ties, repeats and odd values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank int"


@pytest.fixture(scope="module")
def rows():
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(6, 8))
    near = [(i, int(rnd.integers(3)), (centres[rnd.integers(6)] + rnd.normal(size=8) * 0.02).round(2).tolist(), 0) for i in range(600)]
    copies = [(i, i % 2, near[0][2], 0) for i in range(600, 640)]
    odd = [(700, None, near[1][2], 0), (705, 1, None, 0), (710, 1, [float("nan")] * 8, 0), (715, 1, [None] * 8, 0), (None, 1, near[2][2], 0), (720, 1, [1.0, 2.0], 0), (725, 9, near[3][2], 0)]
    return near + copies + odd


def mined_from_all_pairs(rows):
    fit = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    ids, labels = np.array([r[0] for r in fit]), np.array([r[1] for r in fit])
    x = np.array([np.floor(256 * np.float32(r[2] + [0] * (8 - len(r[2]))).astype(float)) for r in fit])
    for i in np.flatnonzero(ids % 5 == 0):
        scores = (x @ x[i]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fitting = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            yield from ((ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fitting[:3], 1))


def test_negatives_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCKS_AT_ONCE", 2)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(mined_from_all_pairs(rows))


def test_bounds_spare_rows(rows):
    x = np.floor(256 * np.array([r[2] for r in rows[:600]]))
    order, parents, lengths = hard_negatives.spanning_tree(x[:100])
    assert sorted(order) == list(range(100)) and all(p < k for k, p in enumerate(parents))
    assert np.allclose(lengths[1:], np.linalg.norm(x[order][1:] - x[order][parents[1:]], axis=1))
    packed = {"ids": np.arange(100), "labels": np.zeros(100, int), "vectors": x[order], "positives": np.zeros((100, 5), int),
              "scores": np.full((100, 5), 1e5), "parents": parents, "lengths": lengths}
    anchors = hard_negatives.Anchors({k: v.tobytes() for k, v in packed.items()})
    scored = [len(r) for _, r, _ in hard_negatives.scored_again(anchors, np.ones(600, int), x, hard_negatives.may_be_negative)]
    assert scored[0] == 600 and sum(scored) < 0.5 * 600 * 100


def test_no_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("id") % 5 == 0).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(False)).count() == 0
