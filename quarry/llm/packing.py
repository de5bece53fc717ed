"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces are placed in sweeps, longest first.  In a sweep every unplaced piece of one length
asks for the smallest gap that holds it; where more pieces than gaps ask, the lower ranks win
and the others ask for the next larger gap; then the gaps shrink and the next sweep begins.

Pieces of one length are interchangeable, and so are sequences with equal gaps.  The sweeps
therefore run on how many there are of each length, a table no longer than a sequence however
large the corpus.  They yield runs: "ranks a to b of length n go to sequences from s on, at
offset o".  Spark ranks the pieces within their length and joins them with the runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quarry.llm.columns import read_documents
from quarry.llm.stored import stored
from quarry.llm.tokens import encode_batch, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0
RANK_PARTS = 64            # tasks that share the ranking of one length
BATCH_IDS = 1 << 20        # ids handed to Spark at once
SHORT_IDS = 1 << 16        # pieces whose ids are all below take two bytes an id, others four

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("ids", pa.binary())])
PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
RUNS_DDL = "length long, first_rank long, end_rank long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The documents' ids with ``end_id`` after each, cut into pieces of at most ``limit``.

    Only documents longer than ``limit`` are cut.  A null or empty text is the end id alone.
    ``ids`` holds a piece's ids as bytes, which ``token_ids`` turns into numbers.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, rows, size = batch.column("doc_id").to_pylist(), [], 0
            for i, ids in encode_batch(tokenizer, batch.column("text"), end_id):
                for piece, start in enumerate(range(0, len(ids), limit)):
                    own = np.ascontiguousarray(ids[start:start + limit], "<u4")
                    short = own.astype("<u2") if own.max() < SHORT_IDS else own
                    rows.append((doc_ids[i], piece, start, len(own), zlib.crc32(own), short.tobytes()))
                    size += len(own)
                    if size >= BATCH_IDS:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES_DDL)


@F.arrow_udf(ArrayType(IntegerType()))
def token_ids(parts: pa.Array, lengths: pa.Array) -> pa.Array:
    """The ids of several pieces in a row, from their bytes and their numbers of ids."""
    numbers = [np.frombuffer(part, f"<u{len(part) // length}").astype(np.int32)
               for part, length in zip(parts.flatten().to_pylist(), lengths.flatten().to_pylist())]
    pieces = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum([len(n) for n in numbers])])
    return pa.ListArray.from_arrays(pa.array(ends[pieces.astype(np.int64)], pa.int32()), pa.array(np.concatenate([*numbers, np.zeros(0, np.int32)])))


def sweeps(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, end rank, first sequence, offset) that place ``counts`` pieces per length."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]  # by size: (first sequence, how many)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[length], length
        while left:
            while gap <= limit and not gaps[gap]:
                gap += 1
            if gap > limit:  # no gap holds it: open as many sequences as these pieces fill
                each = min(limit // length, left)
                new = left // each
                gaps[limit].append((opened, new))
                opened, gap = opened + new, limit
            first, many = gaps[gap].pop()
            placed = min(many, left)
            if placed < many:
                gaps[gap].append((first + placed, many - placed))
            runs.append((length, rank, rank + placed, first, limit - gap))
            gaps[gap - length].append((first, placed))
            rank, left = rank + placed, left - placed
            # What is left of these gaps may be the smallest that fits now.
            gap = gap - length if gap - length >= length else gap
    return runs


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``limit``) with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` must give the same rows each time it is read.  Repeated rows are packed each.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    dealt = pieces.withColumn("_part", part)
    held = dealt.groupBy("length", "_part").count()
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``limit`` rows
    runs = F.broadcast(spark.createDataFrame(sweeps(counts, limit), RUNS_DDL))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("_place", place).join(offsets, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_place") - 1)
    return ranked.join(runs, "length").where("_rank >= first_rank and _rank < end_rank").select(
        *pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) tokenised, cut into pieces and packed into sequences.

    A row per piece: its document, its token ``ids`` and where they lie in which sequence.  Null
    texts and repeated rows are packed too, each by itself.
    """
    return pack(stored(token_pieces(docs, tokenizer))).withColumn("ids", token_ids(F.array("ids"), F.array("length")))


def training_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The sequences of ``packed_documents`` themselves, a row each.

    They have a sequence_id, all their token ``ids``, and the ``pieces`` they hold, in order.
    """
    place = ("offset", "length", "doc_id", "piece", "start")
    # Pieces travel as bytes, which take half the room of numbers or less.
    packed = pack(stored(token_pieces(docs, tokenizer))).repartition("sequence_id")
    held = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(*place, "ids"))).alias("held"))
    return held.select(
        "sequence_id", token_ids("held.ids", "held.length").alias("ids"),
        F.transform("held", lambda p: F.struct(*(p[name].alias(name) for name in place))).alias("pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's pieces lie in the packed training sequences."""
    return packed_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json")).drop("ids")
