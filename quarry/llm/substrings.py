"""Exact removal of long byte strings that an earlier document already has.

Texts are parsed without fixed prefixes: the least rolling hash among the 24-byte strings
inside each 50-byte window is that window's trigger, and neighbouring windows with one trigger
form a phrase.  Equal strings have equal triggers wherever they stand, so copied text is cut
into the same phrases.  A phrase that an earlier document has is repeated as a whole.  Only
where different phrases of several documents share a trigger are their windows compared one by
one, to find strings that begin or end within them.  Highly repetitive text therefore costs
little more than one copy of it.

Phrases travel as arrays, one row for each receiving task.  A task first settles what its own
texts repeat among themselves, so of a phrase that millions of documents have, each task sends
one document's.  Triggers that many different phrases share are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import read_documents
from quarry.llm.near_duplicates import mix
from quarry.llm.stored import release_shuffles, stored, stored_by
from quarry.llm.tokens import text_slices

WINDOW = 50
TRIGGER = 24
SPAN = WINDOW - TRIGGER + 1       # trigger-long strings in a window, and the most windows in a phrase
SLICE = 1 << 18                   # bytes hashed at a time
BLOCK = 1 << 22                   # phrases or windows that a task settles and sends at a time
PART_BYTES = 1 << 27              # bytes of text whose phrases one task receives
CODES = mix(np.arange(1, 257, dtype=np.uint64))
FACTOR = 0x9E3779B97F4A7C15

DEALT_DDL = "part int, settled boolean, key array<long>, trigger array<int>, doc_id array<long>, start array<int>, n array<tinyint>"
RUNS_DDL = "doc_id long, open boolean, runs array<struct<start: int, n: tinyint>>"


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``TRIGGER`` bytes and one of the ``WINDOW`` bytes from each place on."""
    def join(a: np.ndarray, b: np.ndarray, ahead: int) -> np.ndarray:
        n = max(0, min(len(a), len(b) - ahead))
        return a[:n] * np.uint64(FACTOR * (2 * ahead + 1) % 2**64) + b[ahead:ahead + n]

    one = CODES[data]
    two = join(one, one, 1)
    four = join(two, two, 2)
    eight = join(four, four, 4)
    trigger = mix(join(join(eight, eight, 8), eight, 16))
    return trigger, mix(join(join(trigger, trigger, 24), two, 48))


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbouring values, from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def joined_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of some texts in a row, with the first text's row and the size of each."""
    for at, texts in text_slices(column, SLICE):
        parts = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
        yield at, np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, len(parts))


def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, trigger, doc_id, start, n) of the phrases: ``n`` windows from ``start`` on with one trigger."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, data, sizes in joined_texts(batch.column("text")):
            if len(data) < WINDOW:
                continue
            triggers, windows = rolling(data)
            row = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:])
            if not len(inside):
                continue
            least, windows, row = least_of_each(triggers, SPAN)[inside], windows[inside], row[inside]
            run = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])]))
            # A trigger that repeats at once can hold longer: such runs are cut.
            place = np.arange(len(least)) - np.repeat(run, np.diff(np.append(run, len(least))))
            first = np.flatnonzero(place % SPAN == 0)
            n = np.diff(np.append(first, len(least)))
            key = mix(windows[first] * np.uint64(3) + windows[first + n - 1] + n.astype(np.uint64))
            start = inside[first] - (np.cumsum(sizes) - sizes)[row[first]]
            yield key, least[first], ids[at + row[first]], start.astype(np.int32), n.astype(np.int8)


def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``phrases``, for each single window of the rows' ``runs``."""
    for batch in batches:
        ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
        for at, data, sizes in joined_texts(batch.column("text")):
            own = runs.slice(at, len(sizes))
            row = np.repeat(np.arange(len(sizes)), pc.list_value_length(own).to_numpy())
            start, n = (own.flatten().field(name).to_numpy().astype(np.int64) for name in ("start", "n"))
            n = np.minimum(n, sizes[row] - start - WINDOW + 1)  # rows with one doc_id share their runs
            row, start, n = row[n > 0], start[n > 0], n[n > 0]
            if not len(n):
                continue
            length = n + WINDOW - 1
            place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            windows = rolling(data[place + np.repeat((np.cumsum(sizes) - sizes)[row] + start, length)])[1]
            inside = np.flatnonzero(place < np.repeat(n, length))
            of = np.repeat(np.arange(len(n)), n)
            yield (windows[inside], windows[inside], ids[at + row[of]], (start[of] + place[inside]).astype(np.int32), np.ones(len(of), np.int8))


def blocks(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The ``pieces`` joined to blocks of about ``BLOCK`` entries."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[0])
        if size >= BLOCK:
            yield [np.concatenate(column) for column in zip(*held)]
            held, size = [], 0
    if held:
        yield [np.concatenate(column) for column in zip(*held)]


def bounds(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the least and the largest document with its key."""
    order = np.argsort(keys)
    ranked, docs = keys[order], docs[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(keys)])
    sizes, low, high = np.diff(np.append(first, len(keys))), np.empty_like(docs), np.empty_like(docs)
    if len(keys):
        low[order] = np.repeat(np.minimum.reduceat(docs, first), sizes)
        high[order] = np.repeat(np.maximum.reduceat(docs, first), sizes)
    return low, high


def grouped(by: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The distinct values of ``by``, the order that groups entries by them, and where each group begins."""
    order = np.argsort(by, kind="stable")
    values, first = np.unique(by[order], return_index=True)
    return values, order, pa.array(np.append(first, len(by)), pa.int32())


def crowded_triggers(texts: DataFrame, parts: int) -> np.ndarray:
    """The triggers of more than a ``1 / (4 * parts)`` share of all phrases; at most ``8 * parts``.

    Such a trigger has that share in at least one block, and blocks where it has less than half
    of it hold less than half of its phrases.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trigger, *_ in blocks(phrases(batches)):
            values, counts = np.unique(trigger.view(np.int64), return_counts=True)
            often = counts * 8 * parts > len(trigger)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(values[often], 0)), pa.array(np.append(counts[often], 0)),
                                              pa.array(np.append(np.zeros(often.sum(), np.int64), len(trigger)))], ["trigger", "n", "total"])

    counts = stored(texts.mapInArrow(rows, "trigger long, n long, total long").groupBy("trigger").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    total = counts.agg(F.sum("total")).first()[0] or 0
    return np.array([r["trigger"] for r in counts.where(F.col("n") * 8 * parts > total).select("trigger").collect()], np.int64).view(np.uint64)


def repeated(texts: DataFrame, found, parts: int, crowded: np.ndarray | None = None) -> DataFrame:
    """(doc_id, open, runs): the entries of ``found`` that an earlier document has.

    With ``crowded`` given, ``open`` rows have those that no earlier document has as a whole, but
    whose trigger several documents have.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, trigger, doc, start, n in blocks(found(batches)):
            again = doc > bounds(key, doc)[0]
            to = trigger if crowded is None else np.where(np.isin(trigger, crowded), key, trigger)
            part = np.where(again, doc.view(np.uint64), mix(to)) % np.uint64(parts)
            for settled in (True, False):
                chosen = again == settled
                values, order, offsets = grouped(part[chosen].astype(np.int32))
                columns = [c[chosen][order] for c in (key.view(np.int64), trigger.astype(np.uint32).view(np.int32), doc, start, n)]
                if crowded is None:
                    columns[1] = np.zeros_like(columns[1])
                if settled:  # only their places matter
                    columns[0], columns[1] = np.zeros_like(columns[0]), np.zeros_like(columns[1])
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.full(len(values), settled)), *(
                    pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns)], ["part", "settled", "key", "trigger", "doc_id", "start", "n"])

    def by_document(doc: np.ndarray, start: np.ndarray, n: np.ndarray, is_open: bool) -> pa.RecordBatch:
        values, order, offsets = grouped(doc)
        runs = pa.StructArray.from_arrays([pa.array(start[order]), pa.array(n[order])], ["start", "n"])
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.full(len(values), is_open)), pa.ListArray.from_arrays(offsets, runs)],
                                          ["doc_id", "open", "runs"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["key", "trigger", "doc_id", "start", "n"], []
        for batch in batches:
            done = batch.filter(batch.column("settled"))
            yield by_document(*(done.column(c).flatten().to_numpy() for c in names[2:]), False)
            rest = batch.filter(pc.invert(batch.column("settled")))
            held.append([rest.column(c).flatten().to_numpy() for c in names])
        if not held:
            return
        key, trigger, doc, start, n = (np.concatenate(column) for column in zip(*held))
        again = doc > bounds(key, doc)[0]
        yield by_document(doc[again], start[again], n[again], False)
        if crowded is not None:
            trigger, doc, start, n = trigger[~again], doc[~again], start[~again], n[~again]
            low, high = bounds(trigger, doc)
            is_open = (low < high) | np.isin(trigger, crowded.astype(np.uint32).view(np.int32))
            yield by_document(doc[is_open], start[is_open], n[is_open], True)

    return texts.mapInArrow(deal, DEALT_DDL).repartitionById(parts, F.col("part")).mapInArrow(settle, RUNS_DDL)


def without_runs(docs: DataFrame) -> DataFrame:
    """What is left of each text without the windows of its ``runs``, and how much was removed."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, text in enumerate(batch.column("text")):
                data = (text.as_py() or "").encode()
                runs = batch.column("runs")[i]
                if not runs.is_valid:
                    out.append((batch.column("doc_id")[i].as_py(), len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                start, n = (runs.values.field(name).to_numpy().astype(np.int64) for name in ("start", "n"))
                np.add.at(change, np.minimum(start, len(data)), 1)
                np.add.at(change, np.minimum(start + n - 1 + WINDOW, len(data)), -1)
                removed = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                spans = int(np.count_nonzero(np.diff(np.concatenate([[False], removed]).astype(np.int8)) == 1))
                out.append((batch.column("doc_id")[i].as_py(), len(data), int(removed.sum()), spans, kept))
            if out:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return docs.mapInArrow(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) without each byte of a 50-byte string that a smaller doc_id has.

    ``kept`` has the remaining UTF-8 bytes.  All strings are judged on the texts as given.  A
    null text counts as empty.  Rows with one doc_id count as one document: they do not remove
    each other's text, and a place found in one is removed from all.  Rows without doc_id stay
    as they are.
    """
    spark = docs.sparkSession
    # Two steps join the texts with what is known of them; dealt once, they stay in place.
    texts = stored_by(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    release_shuffles(spark)
    known = texts.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)

    places = stored(repeated(known, phrases, parts, crowded_triggers(known, parts)))
    release_shuffles(spark)
    runs = lambda rows: rows.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    within = stored(repeated(known.join(runs(places.where("open")), "doc_id"), open_windows, parts))
    release_shuffles(spark)
    removed = runs(places.where("not open").union(within))
    return without_runs(texts.join(removed, "doc_id", "left"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings takes from every document, and a checksum of the rest."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
