"""Hard negatives for contrastive training: rows of another label that score close to a positive.

All anchors are compared with all rows, block by block.  The anchors of a block form a spanning
tree of short edges.  A row's score with an anchor differs from its score with the anchor's parent
by at most the edge's length times the row's norm, so the parent's scores bound the child's.
Only rows whose bounds reach into the window that matters are scored again.

Scores are inner products of whole numbers, so they are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.ordered import with_running_total
from quarry.llm.stored import stored

SCALE = 256             # components are multiplied by this and rounded down
ROWS, ANCHORS = 4096, 512  # of one block
BLOCKS_AT_ONCE = 16     # blocks of anchors that are broadcast together: 4 MB for 64 components, 64 MB for 1000
POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)       # a negative's score in percent of the positive's

BLOCK_DDL = "block long, ids binary, labels binary, vectors binary, positives binary, scores binary, parents binary, lengths binary"
SCORES_DDL = "anchor_id long, positive_id long, positive_score long, id long, score long"


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of whole components, and which rows have a vector of finite numbers only."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), float)
    x = np.zeros((len(column), int(lengths.max(initial=0))))
    x[np.arange(x.shape[1]) < lengths[:, None]] = values
    usable = np.isfinite(x).all(1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * np.where(usable[:, None], x, 0.0)), usable


def usable_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows that take part."""
    x, usable = whole_vectors(batch.column("vector"))
    for name in ("id", "label"):
        usable &= batch.column(name).is_valid().to_numpy(zero_copy_only=False)
    ids, labels = (pc.fill_null(batch.column(name), 0).to_numpy() for name in ("id", "label"))
    return ids[usable], labels[usable], x[usable]


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which every row comes after its parent, the parents' places in it, and the edges' lengths."""
    square = (x * x).sum(1)
    order, parents, lengths = [0], [-1], [0.0]
    near, nearest = np.full(len(x), np.inf), np.zeros(len(x), int)
    for place in range(1, len(x)):
        at = order[-1]
        distance = square + square[at] - 2 * (x @ x[at])
        closer = distance < near
        near[closer], nearest[closer] = distance[closer], place - 1
        near[order] = np.inf
        order.append(int(near.argmin()))
        parents.append(int(nearest[order[-1]]))
        lengths.append(float(np.sqrt(max(0.0, near[order[-1]]))))
    return np.array(order), np.array(parents), np.array(lengths)


def anchor_blocks(anchors: DataFrame) -> DataFrame:
    """``anchors`` (id, label, vector, positives), packed with their spanning trees, ``ANCHORS`` to a block.

    ``positives`` lists pairs (id, score), none if they are not known yet.  Anchors of one label
    share blocks where they can, since they tend to be close.
    """
    def packed(table: pa.Table) -> pa.Table:
        part = table.combine_chunks().to_batches()[0]
        x, _ = whole_vectors(part.column("vector"))
        order, parents, lengths = spanning_tree(x)
        lists = part.column("positives").to_pylist()
        ids, scores = np.zeros((len(x), POSITIVES), np.int64), np.full((len(x), POSITIVES), -1.0)
        for place, i in enumerate(order):
            for k, pair in enumerate(lists[i] or []):
                ids[place, k], scores[place, k] = pair["id"], pair["score"]
        row = [part.column("id").to_numpy()[order], part.column("label").to_numpy()[order], x[order], ids, scores, parents, lengths]
        return pa.table([part.column("block").slice(0, 1), *(pa.array([a.tobytes()], pa.binary()) for a in row)], names_of(BLOCK_DDL))

    placed = with_running_total(anchors.withColumn("one", F.lit(1)), ["label", "id"], "one", "place")
    return stored(placed.withColumn("block", F.floor(F.col("place") / ANCHORS)).groupBy("block").applyInArrow(packed, BLOCK_DDL))


def names_of(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


class Anchors:
    """One unpacked block of anchors."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.labels, self.parents = read("ids", np.int64), read("labels", np.int64), read("parents", np.int64)
        self.lengths, self.vectors = read("lengths", float), read("vectors", float).reshape(len(self.ids), -1)
        self.positives, self.scores = (read(n, t).reshape(len(self.ids), POSITIVES) for n, t in (("positives", np.int64), ("scores", float)))


Wanted = Callable[[Anchors, int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def scored_again(anchors: Anchors, labels: np.ndarray, x: np.ndarray, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows of ``x`` that ``wanted`` chooses by their bounds, and their scores."""
    width = max(x.shape[1], anchors.vectors.shape[1])
    x, a = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, anchors.vectors))
    norms = np.sqrt((x * x).sum(1))
    low, high = np.empty((len(a), len(x))), np.empty((len(a), len(x)))
    for k, parent in enumerate(anchors.parents):
        if parent < 0:
            rows = np.arange(len(x))
        else:
            reach = anchors.lengths[k] * norms * (1 + 1e-9) + 0.01  # the lengths are rounded
            np.subtract(low[parent], reach, out=low[k])
            np.add(high[parent], reach, out=high[k])
            rows = np.flatnonzero(wanted(anchors, k, labels, low[k], high[k]))
        scores = x[rows] @ a[k] if len(rows) < len(x) else x @ a[k]
        low[k, rows] = high[k, rows] = scores
        yield k, rows, scores


def may_be_positive(anchors: Anchors, k: int, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows of the anchor's label that may be among its best."""
    same = labels == anchors.labels[k]
    least = np.partition(low[same], -POSITIVES - 1)[-POSITIVES - 1] if same.sum() > POSITIVES + 1 else -np.inf  # one may be itself
    return same & (high >= least)


def may_be_negative(anchors: Anchors, k: int, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows of other labels that may score within the window of one of the anchor's positives."""
    scores = anchors.scores[k][anchors.scores[k] >= 0]
    if not len(scores):
        return np.zeros(len(labels), bool)
    return (labels != anchors.labels[k]) & (100 * high >= WINDOW[0] * scores.min()) & (100 * low <= WINDOW[1] * scores.max())


def best_positives(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> Iterator[tuple]:
    for k, rows, scores in scored_again(anchors, labels, x, may_be_positive):
        fit = (labels[rows] == anchors.labels[k]) & (ids[rows] != anchors.ids[k])
        rows, scores = rows[fit], scores[fit]
        for i in np.lexsort((ids[rows], -scores))[:POSITIVES]:
            yield anchors.ids[k], None, None, ids[rows[i]], scores[i]


def best_negatives(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> Iterator[tuple]:
    for k, rows, scores in scored_again(anchors, labels, x, may_be_negative):
        fit = may_be_negative(anchors, k, labels[rows], scores, scores)
        rows, scores = rows[fit], scores[fit]
        order = np.lexsort((ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        for positive, reached in zip(anchors.positives[k], anchors.scores[k]):
            if reached >= 0:
                within = (100 * scores >= WINDOW[0] * reached) & (100 * scores <= WINDOW[1] * reached)
                for i in np.flatnonzero(within)[:NEGATIVES]:
                    yield anchors.ids[k], positive, reached, ids[rows[i]], scores[i]


def compared(rows: DataFrame, anchors: DataFrame, best: Callable) -> DataFrame:
    """What ``best`` finds for each block of ``anchors`` in each block of ``rows`` (id, label, vector).

    Rows stay where they are read.  Anchors come to them, so many blocks at once as a broadcast holds.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                ids, labels, x = usable_rows(batch.slice(start, ROWS))
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (ids, labels, x)], ["own_ids", "own_labels", "own_vectors"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = (np.frombuffer(row[name], np.int64) for name in ("own_ids", "own_labels"))
                hits = list(best(Anchors(row), ids, labels, np.frombuffer(row["own_vectors"], float).reshape(len(ids), -1)))
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array([None if v is None else int(v) for v in c], pa.int64()) for c in zip(*hits)],
                                                     names_of(SCORES_DDL))

    packed = rows.mapInArrow(blocks, "own_ids binary, own_labels binary, own_vectors binary")
    results, count = [], max(1, anchors.count())
    for first in range(0, count, BLOCKS_AT_ONCE):
        last = min(first + BLOCKS_AT_ONCE, count) - 1
        part = anchors.where(F.col("block").between(first, last))
        every = packed.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<long>")))
        results.append(stored(every.join(F.broadcast(part), "block").mapInArrow(found, SCORES_DDL)))
    return reduce(DataFrame.unionByName, results)


def first_of(scores: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: F.Column) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels in the window.

    ``rows`` has an id, a label and a vector.  An anchor's positives are the ``POSITIVES`` best
    other rows of its label; up to ``NEGATIVES`` negatives must reach 50 to 95 % of the positive's
    score.  Higher scores come first, then smaller ids.  Rows without id or label, or whose vector
    is null or holds a null or a number that is not finite, take no part.  A shorter vector counts
    as filled up with zeros.  Ids should be unique: of an anchor's repeated rows one is used.
    """
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    anchors = stored(rows.where(is_anchor & usable).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    unknown = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    positives = first_of(compared(rows, anchor_blocks(unknown), best_positives), ["anchor_id"], POSITIVES)
    lists = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    negatives = compared(rows, anchor_blocks(anchors.join(lists, "id")), best_negatives)
    return first_of(negatives, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
