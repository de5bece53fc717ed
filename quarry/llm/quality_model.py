"""A learned quality score for texts, from trusted good texts and unlabelled ones alone.

Bad texts are rarely labelled, and seldom fairly.  So the model is fitted on good texts and on a
sample of all texts, of which an estimated share is good as well.  It minimises the non-negative
unbiased risk: the loss of calling unlabelled texts bad, less the part that good ones add to it,
which can't fall below zero.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import read_documents
from quarry.llm.tokens import text_slices

SAMPLE = 20_000         # at most so many good and so many unlabelled texts are used for the fit
GOOD = 0.7              # least score of a text that is predicted good

# Every byte of a text counts towards one class: a kind of letter, digits, white space, bytes of
# other alphabets, control characters, or one punctuation mark each.
KINDS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\n\v\f\r", *string.punctuation]
CLASS_OF = np.full(256, len(KINDS), np.uint8)
CLASS_OF[128:] = len(KINDS) + 1
for _number, _kind in enumerate(KINDS):
    CLASS_OF[[ord(c) for c in _kind]] = _number
CLASSES = len(KINDS) + 2


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: how its bytes, words and word repetitions are made up.

    Nothing but the text counts.  A null, empty or blank text has zeros in the places of words.
    """
    texts = pc.fill_null(texts, "")
    out = np.zeros((len(texts), CLASSES + 2))
    for start, part in text_slices(texts):
        words = pc.ascii_split_whitespace(part)
        codes = words.flatten().dictionary_encode().indices.to_numpy()
        sizes = pc.utf8_length(words.flatten()).to_numpy()
        for i, (text, a, b) in enumerate(zip(part, words.offsets[:-1].to_pylist(), words.offsets[1:].to_pylist())):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            row = out[start + i]
            for at in range(0, len(data), 1 << 20):
                row[:CLASSES] += np.bincount(CLASS_OF[data[at:at + (1 << 20)]], minlength=CLASSES)
            row[:CLASSES] = np.sqrt(row[:CLASSES] / max(1, len(data)))
            row[CLASSES] = np.sqrt((codes[a + 1:b] == codes[a:b - 1]).mean()) if b - a > 1 else 0.0
            row[CLASSES + 1] = np.log1p(sizes[a:b].mean()) if b > a else 0.0
    return out


@dataclass
class Model:
    """Weights of standardised features, and the share of good texts that they were fitted with."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How likely each row of ``x`` is a good text."""
        return sigmoid(standard(x, self.centre, self.scale) @ self.weights)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def standard(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, far values brought near, and a constant."""
    return np.hstack([np.clip((x - centre) / scale, -8, 8), np.ones((len(x), 1))])


def descend(gradient, size: int, steps: int = 1500, rate: float = 0.02) -> np.ndarray:
    """Weights after ``steps`` of gradient descent with adaptive step sizes."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w = w - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return w


def share_of_good(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from scores that tell the two sets apart.

    Above any score lies a share of the good texts and a share of the unlabelled ones.  The
    second can't be less than the first times the share of good texts, so the least ratio bounds
    it.  High scores have few texts, so the ratio is taken where its margin of error is least.
    """
    cuts = np.unique(good)
    q_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    q_all = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    margin = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((q_all + margin) / q_good)
    return float(np.clip(q_all[best] / q_good[best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Model:
    """The model for rows of features of good and of unlabelled texts; without either, all texts score 0.5."""
    width = unlabelled.shape[1] if unlabelled.ndim == 2 else CLASSES + 2
    if not len(good) or not len(unlabelled):
        return Model(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    centre, scale = unlabelled.mean(0), np.maximum(unlabelled.std(0), 1e-3)
    p, u = standard(good, centre, scale), standard(unlabelled, centre, scale)
    shrink = np.r_[np.full(width, 1e-4), 0.0]

    def told_apart(w):  # good from unlabelled, on every other row of each
        return -(1 - sigmoid(p[::2] @ w)) @ p[::2] / len(p[::2]) + sigmoid(u[::2] @ w) @ u[::2] / len(u[::2]) + shrink * w

    w = descend(told_apart, width + 1, steps=500)
    prior = share_of_good(p[1::2] @ w, u[1::2] @ w) if min(len(p), len(u)) > 1 else 0.5

    def risk(w):
        z_p, z_u = p @ w, u @ w
        bad = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        of_bad = sigmoid(z_u) @ u / len(u) - prior * (sigmoid(z_p) @ p) / len(p)
        if bad < 0:  # the good texts are fitted too closely: undo that first
            return -of_bad
        return -prior * ((1 - sigmoid(z_p)) @ p) / len(p) + of_bad + shrink * w

    return Model(centre, scale, descend(risk, width + 1), prior)


def sampled(ids: DataFrame, size: int) -> DataFrame:
    """At most ``size`` of the ids, the same ones each time."""
    return ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def fit_on_documents(docs: DataFrame, good: DataFrame, size: int = SAMPLE) -> Model:
    """The model fitted on up to ``size`` texts listed in ``good`` (doc_id) and as many of all ``docs``."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("is_good"), pa.array(list(features(batch.column("text"))))], ["doc_id", "is_good", "x"])

    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null")
    chosen = sampled(good.select(F.col("doc_id").cast("long")), size).withColumn("is_good", F.lit(True)).union(
        sampled(ids, size).withColumn("is_good", F.lit(False)))
    # Two times ``size`` short rows at most.
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        measured, "doc_id long, is_good boolean, x array<double>").toPandas().sort_values(["doc_id", "is_good"])
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, CLASSES + 2))
    is_good = rows["is_good"].to_numpy(bool)
    return fit(x[is_good], x[~is_good])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of each row: from 0 to 1, higher for texts that are likelier good."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(features(batch.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def in_held_out_part() -> F.Column:
    """Whether a row's labels are kept for evaluation: a fixed quarter of all documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a model fitted on documents that ``labels`` calls good.

    Labels of the held-out quarter are never read.  A document with different labels is not
    trusted.  Null and empty texts are scored like others.
    """
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~in_held_out_part())
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    return score(docs, fit_on_documents(docs, good)).select(
        "doc_id", in_held_out_part().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
