"""Near-duplicate documents by 64-bit SimHash and multi-index hashing.

A fingerprint is cut into segments so short that two fingerprints within the
allowed distance differ by at most one bit in some segment.  Every fingerprint
is filed under each of its segment values and looked up under the values one
bit away; matches are confirmed on all 64 bits.  Links are then closed to
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.frames import given, stored

_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of UTF-8 ``text``; 0 for a text without words.

    A-Z is lower-cased, words are separated by ASCII white space, and each bit
    is set if it is set in over half of the shingles' hashes (XXH64, seed 42).
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        shingles = [xxhash.xxh64_intdigest(joined[s:e], 42)
                    for s, e in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])]
        octets = np.array(shingles, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(ends)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def simhash_column(text: str, shingle_words: int):
    """Fingerprints of column ``text`` as signed 64-bit numbers (NULL counts as empty)."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(F.col(text))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments for ``max_bits`` differing bits."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return list(zip(cuts, np.diff(cuts).tolist()))


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of ``fingerprints`` (distinct longs, column
    ``fingerprint``) within ``max_bits`` of each other.

    Among many fingerprints that share a segment only enough links to connect
    them are returned, not every pair.
    """
    filed = []
    for number, (first, width) in enumerate(_segments(max_bits)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        # Of two values one bit apart, the one with the 0 finds the other.
        near = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                           lambda b: F.when(F.expr("1L").bitwiseAND(F.call_function("shiftrightunsigned", value, b)) == 0,
                                            value.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), b))))
        entry = lambda v, probe: F.struct(F.lit(number).alias("segment"), v.alias("value"), F.lit(probe).alias("probe"))
        filed.append(F.array(entry(value, 0)))
        if max_bits:
            filed.append(F.transform(F.filter(near, lambda v: v.isNotNull()), lambda v: entry(v, 1)))
    entries = (fingerprints.select("fingerprint", F.explode(F.concat(*filed)).alias("e"))
               .select("e.segment", "e.value", "e.probe", "fingerprint"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            if not rows.shape[1]:
                continue
            # The last key may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = rows[:, cut:]
            yield _spanning_links(rows[:, :cut], max_bits)
        if rest is not None:
            yield _spanning_links(rest, max_bits)

    # Rows of one key meet in one task, sorted so that the filed ones precede the lookups.
    return (entries.repartition("segment", "value").sortWithinPartitions("segment", "value", "probe")
            .mapInArrow(links, "a long, b long"))


def _spanning_links(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within runs of equal (segment, value), without those that close a circle."""
    segment, value, probe, prints = rows
    size = len(value)
    key = np.concatenate([[0], np.cumsum((segment[1:] != segment[:-1]) | (value[1:] != value[:-1]))]) if size else value
    bits = prints.view(np.uint64)
    root = np.arange(size)
    found_a, found_b = [], []
    left, step = np.flatnonzero(probe == 0), 1
    while True:
        left = left[left + step < size]
        left = left[key[left] == key[left + step]]
        if not len(left):
            break
        right = left + step
        near = np.bitwise_count(bits[left] ^ bits[right]) <= max_bits
        near &= (prints[left] != prints[right]) & (root[left] != root[right])
        for i, j in zip(left[near].tolist(), right[near].tolist()):
            a, b = _top(root, i), _top(root, j)
            if a != b:
                root[max(a, b)] = min(a, b)
                found_a.append(i)
                found_b.append(j)
        if near.any():
            while not np.array_equal(up := root[root], root):
                root = up
        step += 1
    return pa.record_batch([pa.array(prints[found_a]), pa.array(prints[found_b])], names=["a", "b"])


def _top(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return int(i)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.  NULL and blank texts have fingerprint 0 and
    link like any other.  NULL ids get a group too but never name one, so a
    group of only NULL ids has the name NULL.  Repeated rows stay repeated.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                                simhash_column(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    names = prints.groupBy("fingerprint").agg(F.min("id").alias("name"))
    roots = connected_components(fingerprint_links(names.select("fingerprint"), max_bits))
    rooted = (names.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "name", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("name").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per group: that with the smallest id (NULL ids last).

    All columns stay.  Of rows with the same id and text one is left.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias("name")
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash"))
    chosen = groups.groupBy("root").agg(best.alias("best")).select("best.*").select(name("id"), "text_hash")
    return (docs.select(given(docs), name(id_col), F.xxhash64(F.col(text_col)).alias("text_hash"))
            .join(chosen, ["name", "text_hash"], "left_semi")
            .dropDuplicates(["name", "text_hash"]).select("given.*"))
