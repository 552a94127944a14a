"""Files of token ids in patched frame-of-reference blocks.

A file holds the ids of a run of documents, ends included, cut into blocks.  A
block subtracts its smallest id and packs the rest at the width that most of
them need; the few that need more are listed beside it.  The foot of a file
names where each block starts and which documents the ids belong to, so a
reader can fetch any document without decoding what comes before.

    file    = block* foot tail
    block   = count u32, smallest u32, width u8, exceptions u32,
              bit planes (lowest first, each count bits, padded to bytes),
              exception positions u32*, exception values u32*
    foot    = starts of blocks u64*, document ids i64*, has an id u8*, lengths u64*
    tail    = foot's start u64, ids u64, blocks u64, documents u64, number of the file u64, line end

All numbers are little-endian.  Spark's text writer puts the files in place, so
they work on any storage and count only once their task has committed; it ends
each written row with a line end, which is why there is one after each run of
blocks and at the end of the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.tokenizing import END_ID, encoder_of

BLOCK_IDS = 4096
PACKED_SHARE = 0.95  # of a block's ids, those that its width must hold
_HEAD = np.dtype([("count", "<u4"), ("smallest", "<u4"), ("width", "u1"), ("exceptions", "<u4")])
_TAIL = np.dtype([(n, "<u8") for n in ("foot", "ids", "blocks", "documents", "number")])


def encode_block(ids: np.ndarray, share: float = PACKED_SHARE) -> bytes:
    """One block from at least one unsigned 32-bit id."""
    rest = ids - ids.min()
    width = int(np.partition(rest, int(share * (len(rest) - 1)))[int(share * (len(rest) - 1))]).bit_length()
    large = np.flatnonzero(rest >> np.uint64(width)) if width < 32 else np.zeros(0, np.int64)
    planes = np.arange(width, dtype=np.uint32)[:, None]
    head = np.array((len(ids), ids.min(), width, len(large)), _HEAD)
    packed = np.packbits(((rest >> planes) & 1).astype(np.uint8), axis=1)
    return b"".join((head.tobytes(), packed.tobytes(), large.astype("<u4").tobytes(), rest[large].astype("<u4").tobytes()))


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    count, smallest, width, exceptions = np.frombuffer(data, _HEAD, 1, at)[0].tolist()
    at += _HEAD.itemsize
    row = (count + 7) // 8
    ids = np.zeros(count, np.uint32)
    for plane in range(width):
        bits = np.unpackbits(np.frombuffer(data, np.uint8, row, at + plane * row), count=count)
        ids |= bits.astype(np.uint32) << np.uint32(plane)
    at += width * row
    where = np.frombuffer(data, "<u4", exceptions, at)
    ids[where] = np.frombuffer(data, "<u4", exceptions, at + 4 * exceptions)
    return ids + np.uint32(smallest)


def write_token_blocks(docs: DataFrame, path: str, tokenizer: Broadcast, files: int,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write them to new folder ``path`` in ascending ``id_col`` order.

    NULL ids come first; a NULL or empty text is its end id alone; rows with the same
    id follow each other.  ``files`` range partitions become a file each, unless empty.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], "<u4").tobytes()
        left, size = b"", 0
        starts, ids, lengths = [], [], []

        def blocks(data: bytes) -> bytes:
            out, start = [], size
            for at in range(0, len(data), 4 * BLOCK_IDS):
                starts.append(start)
                out.append(encode_block(np.frombuffer(data[at:at + 4 * BLOCK_IDS], "<u4")))
                start += len(out[-1])
            return b"".join(out)

        def row(data: bytes) -> pa.RecordBatch:
            return pa.record_batch([pa.array([data], pa.binary())], names=["value"])

        for batch in batches:
            ids += batch.column(0).to_pylist()
            found = [t + end for t in encoder_of(tokenizer).encode(batch.column(1).to_pylist())]
            lengths += [len(t) // 4 for t in found]
            data = left + b"".join(found)
            whole = len(data) - len(data) % (4 * BLOCK_IDS)
            left = data[whole:]
            if whole:
                done = blocks(data[:whole])
                size += len(done) + 1
                yield row(done)
        if not ids:
            return
        done = blocks(left)
        foot = b"".join((np.array(starts, "<u8").tobytes(), np.array([i or 0 for i in ids], "<i8").tobytes(),
                         np.array([i is not None for i in ids], "u1").tobytes(), np.array(lengths, "<u8").tobytes()))
        tail = np.array((size + len(done), sum(lengths), len(starts), len(ids), TaskContext.get().partitionId()), _TAIL)
        yield row(done + foot + tail.tobytes())

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(files, "id").sortWithinPartitions("id").mapInArrow(encoded, "value binary")
     .select(F.col("value").cast("string")).write.text(path))


def read_token_blocks(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, ids) of each document in folder ``path``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit
    numbers.  Without ``with_ids``, ``ids`` is NULL.
    """
    tail = _TAIL.itemsize + 1
    files = spark.read.format("binaryFile").load(path).filter("length > 0")

    @F.arrow_udf("number long, ids long")
    def sizes(tails: pa.Array) -> pa.Array:
        found = np.concatenate([np.frombuffer(t, _TAIL, 1) for t in tails.to_pylist()] or [np.zeros(0, _TAIL)])
        return pa.StructArray.from_arrays([pa.array(found[n].astype(np.int64)) for n in ("number", "ids")], names=["number", "ids"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield from _documents(data.as_py(), with_ids)

    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.select(sizes(F.substring("content", -tail, tail)).alias("t")).select("t.*")
    starts = totals.select("number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    found = files.select("content").mapInArrow(
        documents, "number long, id long, start long, n_tokens long, ids_crc32 long, ids array<long>")
    return found.join(starts, "number").select(
        "id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids")


def _documents(data: bytes, with_ids: bool, batch: int = 2000) -> Iterator[pa.RecordBatch]:
    """The documents of one file; blocks are decoded as they are needed."""
    tail = np.frombuffer(data, _TAIL, 1, len(data) - 1 - _TAIL.itemsize)[0]
    foot, blocks, count = int(tail["foot"]), int(tail["blocks"]), int(tail["documents"])
    blocks_at = np.frombuffer(data, "<u8", blocks, foot).tolist()
    ids = np.frombuffer(data, "<i8", count, foot + 8 * blocks)
    known = np.frombuffer(data, "u1", count, foot + 8 * (blocks + count))
    lengths = np.frombuffer(data, "<u8", count, foot + 8 * (blocks + count) + count).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    block, have = 0, np.zeros(0, np.uint32)
    for at in range(0, count, batch):
        sums, values = [], []
        for length in lengths[at:at + batch].tolist():
            parts = [have]
            size = len(have)
            while size < length:
                parts.append(decode_block(data, blocks_at[block]))
                size += len(parts[-1])
                block += 1
            have = np.concatenate(parts) if len(parts) > 1 else have
            own, have = have[:length], have[length:]
            sums.append(zlib.crc32(own.astype("<u4").tobytes()))
            values.append(own.astype(np.int64) if with_ids else None)
        part = slice(at, at + len(sums))
        yield pa.record_batch(
            [pa.array(np.full(len(sums), int(tail["number"]))), pa.array(ids[part], mask=known[part] == 0), pa.array(starts[part]),
             pa.array(lengths[part]), pa.array(sums, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
            names=["number", "id", "start", "n_tokens", "ids_crc32", "ids"])
