"""Near-duplicate documents by bottom-k sketches of word shingles.

Every shingle, of two words unless asked otherwise, is hashed once, and a document's sketch is its ``SKETCH`` least hashes.
Documents with equal sets form one class and go on as one.  Inverted lists over the retained
hashes propose pairs.  A list belongs to ``RUN`` hashes that follow each other in a sketch.
Similar documents have such runs in common, since little of either lies between the hashes they
share; unrelated ones that share some common shingles or a passage hardly ever do.

A list of many near copies would hold pairs without number, of which a few suffice to connect
them.  So a list's members are first compared with one of them, its centre, and only members
that are still in different components are compared further: in a small group pair by pair,
in a large one by blocks that return no more links than are needed.  Pairs whose sketches are
too unlike are dropped, all others are decided by the exact Jaccard similarity of the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import likely_in, read_documents
from quarry.llm.components import connected_components
from quarry.llm.stored import stored
from quarry.llm.tokens import text_slices

PERCENT = 80            # least similarity of linked documents
SKETCH = 48
# Hashes that two linked documents' full sketches share, but for about one pair in a million:
# each of 48 is shared with a probability of 0.8.
SHARED = 24
# Linked documents have a run of so many retained hashes in common.  That is certain if their
# sets fit the sketches; of full sketches, about one pair in twenty million has none.
RUN = 3
FEW = 24                # members outside a list's main component that are compared with all
GROUP_BLOCK = 512       # members of a large group that are compared at once with as many others
COLUMNS = 4096          # values of their sets that are counted at once
CENTRE_ROUNDS = 4       # of lists with more; then they are compared with all as well

SKETCHES_DDL = "doc_id long, n_shingles long, set_key binary, sketch array<long>"
SETS_DDL = "doc_id long, shingles array<long>"


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int = 2) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words as ascending 64-bit hashes.

    Words are separated by ASCII white space, A-Z counts as a-z.  A text with fewer words has
    one shingle of them all, a null text or one without words has none.
    """
    import xxhash

    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    flat = hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    offsets = words.offsets.to_numpy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = flat[start:end]
        if len(own) and not (own[0] and own[-1]):  # white space at the ends leaves empty words
            own = own[own != 0]
        n = max(1, len(own) - size + 1) if len(own) else 0
        joined = np.zeros(n, np.uint64)
        for k in range(min(size, len(own))):
            joined = mix(joined * np.uint64(3) + own[k:k + n] + np.uint64(k + 1))
        yield np.unique(joined.view(np.int64))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, a key of the whole set and the sketch of each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                sets = list(shingle_sets(texts, size))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, len(texts)), pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SKETCHES_DDL)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles): the whole set of each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)),
                                                  pa.array(list(shingle_sets(texts, size)), pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(rows, SETS_DDL)


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, doc_id, weight): the documents that retain each run of hashes, if two or more do.

    Sets of four and five shingles may be linked by runs of two alone; smaller ones only equal others.
    """
    runs = lambda length: F.transform(
        F.sequence(F.lit(1), F.size("sketch") - length + 1), lambda start: F.xxhash64(F.slice("sketch", start, length)))
    m = F.size("sketch")
    retained = classes.where(m > RUN).select(
        "doc_id", F.explode(F.when(m > 5, runs(RUN)).otherwise(F.concat(runs(RUN), runs(2)))).alias("value"))
    common = retained.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    # Documents with common runs are like many others.
    return retained.join(common, "value").select(
        "value", "doc_id", F.sum("docs").over(Window.partitionBy("doc_id")).alias("weight"))


def sketch_likeness(a: Column, b: Column) -> Column:
    """The share of the least hashes of both sketches' union that lie in both sketches."""
    union = F.slice(F.array_sort(F.array_union(a, b)), F.lit(1), F.greatest(F.size(a), F.size(b)))
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The (doc_id, text) rows whose doc_id is in ``ids``, and perhaps a few others, which joins by doc_id drop."""
    return likely_in(docs, ids, "doc_id").select("doc_id", "text")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough; the sets are made from ``docs``."""
    side = lambda table, name: table.select(*(F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in table.columns))
    similar_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT
    about = classes.select("doc_id", F.col("n_shingles").alias("n"), "sketch")
    likely = stored(pairs.join(side(about, "a"), "a").join(side(about, "b"), "b").where(
        similar_size & (sketch_likeness(F.col("sketch_a"), F.col("sketch_b")) * SKETCH >= SHARED)).select("a", "b", "n_a", "n_b"))
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(full_sets(rows_of(docs, ids), size))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return likely.join(side(sets, "a"), "a").join(side(sets, "b"), "b").where(
        both * 100 >= (F.col("n_a") + F.col("n_b") - both) * PERCENT).select("a", "b").distinct()


def link(lists: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of all members that ``lists`` (value, doc_id) connect to others.

    ``confirm`` returns which of some pairs (a, b) are similar enough.  A list's centre is its least
    member; all others are compared with it once, at the start.
    """
    by_list = Window.partitionBy("value")
    centres = lists.groupBy("value").agg(F.min("doc_id").alias("centre"), F.count("*").alias("members"))
    lists = lists.join(centres, "value")
    pairs = lists.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    parts = stored(connected_components(stored(confirm(pairs))))
    lists = lists.where("members > 2").select("value", "doc_id", "centre")
    for turn in range(CENTRE_ROUNDS + 1):
        labelled = lists.join(parts, lists["doc_id"] == parts["id"], "left").select(
            "value", "doc_id", "centre", F.coalesce("component", "doc_id").alias("part"))
        sizes = labelled.groupBy("value", "part").agg(F.count("*").alias("size"))
        whole = sizes.groupBy("value").agg(F.max(F.struct("size", "part")).alias("main"), F.sum("size").alias("all"), F.count("*").alias("parts"))
        lists = stored(labelled.join(whole.where("parts > 1"), "value").select(
            "value", "doc_id", "centre", "part", (F.col("part") != F.col("main.part")).alias("outside"), (F.col("all") - F.col("main.size")).alias("n_outside")))
        if lists.isEmpty():
            break
        few = (F.col("n_outside") <= FEW) | F.lit(turn == CENTRE_ROUNDS)
        # Of many outsiders, a few are compared with all now; the next round sees what is left.
        outsiders = lists.where("outside").withColumn(
            "turn", F.row_number().over(by_list.orderBy(F.xxhash64(F.lit(turn), "doc_id")))).where(few | (F.col("turn") <= 4))
        pairs = outsiders.where("doc_id != centre").select("value", F.col("doc_id").alias("x"), F.col("part").alias("x_part")).join(
            lists.where("doc_id != centre").select("value", F.col("doc_id").alias("y"), F.col("part").alias("y_part")), "value").where("x_part != y_part").select(
            F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
        found = stored(confirm(pairs))
        if not found.isEmpty():
            parts = stored(connected_components(parts.select(F.col("id").alias("a"), F.col("component").alias("b")).union(found)))
        done = outsiders.select("value", "doc_id")
        lists = lists.where(~few).select("value", "doc_id", "centre").join(done, ["value", "doc_id"], "left_anti")
    return parts


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` has in common with each of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    both = np.zeros((len(a), len(b)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.minimum(np.searchsorted(shared, values), len(shared) - 1)
        found = shared[at] == values
        return rows[found], at[found]

    if len(shared):
        (rows_a, at_a), (rows_b, at_b) = places(a), places(b)
        for start in range(0, len(shared), COLUMNS):
            x, y = np.zeros((len(a), COLUMNS), np.float32), np.zeros((len(b), COLUMNS), np.float32)
            for table, rows, at in ((x, rows_a, at_a), (y, rows_b, at_b)):
                own = (at >= start) & (at < start + COLUMNS)
                table[rows[own], at[own] - start] = 1
            both += x @ y.T
    return both


def links_between(table: pa.Table) -> pa.Table:
    """Enough links (a, b) between the rows ``outside`` and the others to join all that are similar."""
    table = table.combine_chunks()
    ids, parts, outside = (table.column(c).to_numpy() for c in ("doc_id", "part", "outside"))
    values = table.column("shingles").combine_chunks()
    flat, offsets = values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(values).to_numpy())])
    sets = [flat[i:j] for i, j in zip(offsets[:-1], offsets[1:])]
    near, far, links = np.flatnonzero(~outside), np.flatnonzero(outside), []
    if len(near) and len(far):
        both = overlaps([sets[i] for i in far], [sets[i] for i in near])
        sizes = np.diff(offsets)
        similar = both * 100 >= (sizes[far][:, None] + sizes[near] - both) * PERCENT
        labels = parts.copy()
        for i, row in zip(far, similar):
            others, first = np.unique(labels[near[row]], return_index=True)
            new = others != labels[i]
            links += [(ids[i], ids[k]) for k in near[row][first[new]]]
            labels[np.isin(labels, others[new])] = labels[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_in_groups(groups: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Links between the different parts of each group (centre, doc_id, part, outside, n_outside, n).

    Members outside a group's main part meet all members block by block, with their full sets.  A
    task holds two blocks, however large the group, and only returns the links that it needs.
    """
    blocks = lambda count: F.ceil(F.col(count) / GROUP_BLOCK).cast("int")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    asking = groups.where("outside").withColumn("x", own("n_outside")).withColumn("y", every("n")).withColumn("outside", F.lit(True))
    asked = groups.withColumn("y", own("n")).withColumn("x", every("n_outside")).withColumn("outside", F.lit(False))
    ids = groups.select("doc_id").distinct()
    sets = stored(full_sets(rows_of(docs, ids), size).groupBy("doc_id").agg(F.first("shingles").alias("shingles")))
    return asking.unionByName(asked).select("centre", "x", "y", "doc_id", "part", "outside").join(sets, "doc_id").groupBy(
        "centre", "x", "y").applyInArrow(links_between, "a long, b long")


def components(lists: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(id, component) of all documents that similarity connects to others.

    ``lists`` (value, doc_id, weight) has every similar pair in a list.  Each list has a centre, the
    document most like others, and lists with one centre are one group.  Members are compared
    with their centre first, which connects most of a group of copies.  Only members that are
    still apart are compared further: with all others in a small group, by blocks in a large one.
    """
    centres = lists.groupBy("value").agg(F.max(F.struct("weight", F.bitwise_not("doc_id").alias("least"))).alias("best")).select(
        "value", F.bitwise_not("best.least").alias("centre"))
    members = stored(lists.join(centres, "value").select("centre", "doc_id").distinct())
    confirm = lambda pairs: stored(confirmed(pairs, classes, docs, size))
    found = confirm(members.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))
    parts = stored(connected_components(found))
    labelled = members.join(parts, members["doc_id"] == parts["id"], "left").select("centre", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    sizes = labelled.groupBy("centre", "part").agg(F.count("*").alias("size"))
    whole = sizes.groupBy("centre").agg(F.max(F.struct("size", "part")).alias("main"), F.sum("size").alias("n"), F.count("*").alias("parts"))
    apart = stored(labelled.join(whole.where("parts > 1"), "centre").select(
        "centre", "doc_id", "part", (F.col("part") != F.col("main.part")).alias("outside"), (F.col("n") - F.col("main.size")).alias("n_outside"), "n"))
    few = apart.where(F.col("n") <= FEW)
    side = lambda rows, name: rows.select("centre", F.col("doc_id").alias(name), F.col("part").alias(f"{name}_part"))
    pairs = side(few.where("outside"), "x").join(side(few, "y"), "centre").where("x_part != y_part and x != centre and y != centre").select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    more = confirm(pairs).union(links_in_groups(apart.where(F.col("n") > FEW), docs, size))
    return connected_components(found.union(more))


def near_duplicates(docs: DataFrame, size: int = 2) -> DataFrame:
    """Each row's n_shingles, component_id and whether it is kept, one document per component.

    Documents are compared by their shingles of ``size`` words.

    ``component_id`` is the least doc_id that links reach.  Documents without words are linked
    with nothing.  Rows with one doc_id count as one document with the links of them all; rows
    without doc_id stay by themselves and are kept.
    """
    rows = stored(sketches(docs, size))
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = stored(classes)
    lists = stored(inverted_lists(classes))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = stored(components(lists, classes, texts, size))
    named = classes.join(parts, classes["doc_id"] == parts["id"], "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "doc_id").alias("component"))
    joined = rows.select("doc_id", "n_shingles", "set_key").join(
        named, (F.col("set_key") == F.col("key")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame, size: int = 2) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they were."""
    kept = near_duplicates(docs, size).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and which document of each is kept."""
    return near_duplicates(read_documents(spark, folder))
