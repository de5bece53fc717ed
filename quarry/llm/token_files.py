"""Token-id files: blocks of ids, split into byte planes and compressed plane by plane.

The id stream of a shard is cut into blocks of ``BLOCK_IDS``.  A block's 32-bit ids are
transposed into four planes of equal bytes, which compress far better than whole ids, and each
plane is compressed with zstandard.  A block carries its own index: its shard and number, and
which documents it holds ids of.  Blocks are the rows of a Parquet folder, so that Spark
writes, commits and reads them on any storage, also when tasks are retried.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import read_documents
from quarry.llm.tokens import encode_batch, tokenizer_file
from quarry.sources.storage import scratch_path

BLOCK_IDS = 1 << 16
LEVEL = 3
END_ID = 2

BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
    # Documents with ids in the block: id, number in the shard, ids here, and whether it ends here.
    ("doc_ids", pa.list_(pa.int64())), ("rows", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("ends", pa.list_(pa.bool_())),
])
BLOCKS_DDL = ("shard int, block int, n_ids int, planes array<binary>, doc_ids array<long>, rows array<long>, "
              "counts array<int>, ends array<boolean>")
PIECES = pa.schema([("shard", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                    ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = "shard int, row long, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"


def planes(ids: np.ndarray) -> list[bytes]:
    """The ids' lowest bytes, then the next ones, to the highest; each plane compressed."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return [compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(stored: list[bytes]) -> np.ndarray:
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(plane), np.uint8) for plane in stored], axis=1).reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to the new folder ``path``, by ascending doc_id.

    ``tokenizer`` is a tokenizers file of the kind ``Encoder`` takes, reachable on every
    executor.  Each document ends with ``end_id``; a null or empty text has no other id.  Rows
    with equal doc_id are kept as documents of their own, ordered by text; null ids come first.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, row = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        index: list[tuple] = []
        size = 0

        def full() -> pa.RecordBatch:
            doc_ids, rows, counts, ends = map(list, zip(*index))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "n_ids": size, "planes": planes(np.concatenate(held)),
                "doc_ids": doc_ids, "rows": rows, "counts": counts, "ends": ends}], BLOCKS)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for i, ids in encode_batch(tokenizer, batch.column("text"), end_id):
                at = 0
                while at < len(ids):
                    part = ids[at:at + BLOCK_IDS - size]
                    at += len(part)
                    size += len(part)
                    held.append(part)
                    index.append((doc_ids[i], row, len(part), at == len(ids)))
                    if size == BLOCK_IDS:
                        yield full()
                        held, index, size, block = [], [], 0, block + 1
                row += 1
        if size:
            yield full()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS_DDL).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What each document has in the files at ``path``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its
    ids as little-endian 32-bit numbers.  Documents that lie across blocks are put together.
    """
    stored = spark.read.schema(BLOCKS_DDL).parquet(path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, at, out = memoryview(from_planes(block["planes"])).cast("B"), 0, []
                start = block["block"] * BLOCK_IDS
                for k, (doc_id, row, n, ends) in enumerate(zip(block["doc_ids"], block["rows"], block["counts"], block["ends"])):
                    own = ids[4 * at:4 * (at + n)]
                    # Only the first document of a block can have begun before it.
                    whole = ends and (k > 0 or block["block"] == 0)
                    out.append((block["shard"], row, doc_id, start + at, n, zlib.crc32(own) if whole else None, None if whole else bytes(own)))
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)

    found = stored.select("shard", "block", "planes", "doc_ids", "rows", "counts", "ends").mapInArrow(pieces, PIECES_DDL)
    # A document's pieces share shard and row; only those of divided documents carry their ids.
    parts = F.sort_array(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("start", "ids"))))
    docs = found.groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.sum("n_tokens").alias("n_tokens"),
        F.max("ids_crc32").alias("crc"), parts.alias("parts"))
    joined = F.aggregate(F.transform("parts", lambda p: p["ids"]), F.lit(b""), lambda a, b: F.concat(a, b))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return docs.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", F.coalesce("crc", F.crc32(joined)).alias("ids_crc32"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files in the shared folder and read them back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)
