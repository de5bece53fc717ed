"""The quality model on held-out texts.  All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import quality_model

WORDS = "the river of a town was seen and moved over it in light again stone north who paper garden".split()


def prose(rnd):
    return " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(8, 200))).capitalize() + "."


def junk(rnd):
    words = [rnd.choice(WORDS) for _ in range(rnd.randint(8, 200))]
    return rnd.choice([" | ".join(words), " ".join(f"{w}###" for w in words), " ".join(words).upper() + "!!", " ".join(words[:1] * len(words))])


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(8)
    bad = [rnd.random() < 0.3 for _ in range(3000)]
    return [junk(rnd) if b else prose(rnd) for b in bad], np.array(bad)


def test_held_out_texts_are_told_apart(texts):
    x, bad = quality_model.features(pa.array(texts[0])), texts[1]
    good = np.flatnonzero(~bad[:2000])[:500]
    model = quality_model.fit(x[good], x[:2000])
    assert model.prior == pytest.approx(0.7, abs=0.06)
    assert ((model.scores(x[2000:]) >= quality_model.GOOD) == ~bad[2000:]).mean() > 0.97


def test_documents_are_scored_the_same_each_time(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate([*texts[0][:600], None, "", " \n", "é" * 3_000_000])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string").repartition(4)
    good = spark.createDataFrame([(i,) for i in np.flatnonzero(~texts[1][:400]).tolist()], "doc_id long")
    first = quality_model.score(docs, quality_model.fit_on_documents(docs, good)).collect()
    again = quality_model.score(docs.repartition(2), quality_model.fit_on_documents(docs.repartition(3), good)).collect()
    assert {r["doc_id"]: round(r["score"], 6) for r in first} == {r["doc_id"]: round(r["score"], 6) for r in again}
    assert len(first) == len(rows) and all(0 <= r["score"] <= 1 for r in first)


def test_no_documents_or_no_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts[0][:20])), "doc_id long, text string")
    none = docs.limit(0)
    model = quality_model.fit_on_documents(docs, none)
    assert {r["score"] for r in quality_model.score(docs, model).collect()} == {0.5}
    assert quality_model.score(none, quality_model.fit_on_documents(none, docs)).count() == 0
