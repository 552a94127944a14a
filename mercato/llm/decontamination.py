"""Benchmark questions and answers inside training documents.

One Aho-Corasick automaton holds every window of benchmark words; a document is
scanned once, in normalised form, and what is found is mapped back to offsets
in the original text.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.frames import with_results

WINDOW_WORDS = 10
BLOCK_BYTES = 400_000  # of benchmark text in one automaton, which then takes some 200 MB at most
HELD_BYTES = 64_000_000  # of documents that pass through one automaton before the next is built

# A-Z to a-z; digits, a-z and all bytes of other scripts stay; the rest separates words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", _SPANS)])


class PassageFinder:
    """Finds windows of benchmark items, given as (id, text), in texts."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW_WORDS):
        owners = defaultdict(set)
        for item, text in items:
            words = text.translate(_NORMAL).split()
            for at in range(max(1, len(words) - window + 1) if words else 0):
                part = words[at:at + window]
                owners[b" " + b" ".join(part) + b" "].add((item, len(part)))
        self.automaton = ahocorasick.Automaton()
        for passage, found in owners.items():
            # One character for each byte, so that offsets count bytes.
            self.automaton.add_word(passage.decode("latin-1"), (tuple(sorted(i for i, _ in found)), next(iter(found))[1]))
        if owners:
            self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """(number of words, marks of the words that are hit, ids of the items found)."""
        words = text.translate(_NORMAL).split()
        hit, items = np.zeros(len(words), bool), set()
        if words and len(self.automaton):
            plain = b" " + b" ".join(words) + b" "
            found = list(self.automaton.iter(plain.decode("latin-1")))
            if found:
                gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
                for end, (owners, size) in found:
                    last = int(np.searchsorted(gaps, end))
                    hit[last - size:last] = True
                    items.update(owners)
        return len(words), hit, items


def hit_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as offsets in characters of the original text, end exclusive."""
    if not hit.any():
        return []
    raw = np.frombuffer(text, np.uint8)
    word = np.diff(np.concatenate([[0], np.frombuffer(text.translate(_NORMAL), np.uint8) != 32, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(word == 1), np.flatnonzero(word == -1)
    character = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    run = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    return [{"start": int(character[starts[a]]), "end": int(character[ends[b - 1]])}
            for a, b in zip(np.flatnonzero(run == 1), np.flatnonzero(run == -1))]


_finders: dict[str, PassageFinder] = {}


def _finder(name: str, passages: Broadcast, window: int) -> PassageFinder:
    """The automaton of a block, kept until another one is asked for, also for the tasks that follow in this worker."""
    if name not in _finders:
        _finders.clear()
        _finders[name] = PassageFinder(passages.value, window)
    return _finders[name]


def _held(batches: Iterator[pa.Array], size: int) -> Iterator[list[bytes]]:
    """Texts of batches in a row, at least ``size`` bytes at a time."""
    texts, held = [], 0
    for batch in batches:
        texts += [text or b"" for text in batch.cast(pa.binary()).to_pylist()]
        held += batch.nbytes
        if held >= size:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


def _scan(blocks: list[tuple[str, Broadcast]], window: int):
    """Column function of a text: what the automata of all blocks find in it."""

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _held(batches, HELD_BYTES if len(blocks) > 1 else 0):
            found = [None] * len(texts)
            for name, passages in blocks:
                finder = _finder(name, passages, window)
                for at, text in enumerate(texts):
                    size, hit, items = finder.find(text)
                    if found[at]:
                        hit, items = hit | found[at][1], items | found[at][2]
                    found[at] = size, hit, items
            yield pa.array([{"n_words": size, "n_hit": int(hit.sum()), "items": sorted(items), "spans": hit_spans(text, hit)}
                            for text, (size, hit, items) in zip(texts, found)], _FOUND)

    return scan


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` with n_words, n_hit, items and spans.

    ``n_hit`` counts words inside a passage of ``window`` words in a row that
    also stands in a benchmark item, or inside a whole item that is shorter.
    ``items`` are the ids of those items, sorted as text; ``spans`` where the hit
    words stand in the text, in characters.  NULL and empty texts have no words;
    items without words or without an id find nothing.  Columns of ``docs`` with
    the results' names are replaced.

    Repeated rows are each judged alike, and texts of any length are scanned whole.

    The documents are read once, whatever the size of the benchmark.  One of more
    than ``BLOCK_BYTES`` is cut into blocks with an automaton each, so that memory
    stays bounded; tasks then hold ``HELD_BYTES`` of text and pass it through one
    automaton after another.
    """
    spark = docs.sparkSession
    items = benchmark.filter(F.col(item_col).isNotNull() & F.col("text").isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    n_blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    blocks = []
    for block in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        blocks.append((uuid.uuid4().hex, spark.sparkContext.broadcast([(r.item, bytes(r.text)) for r in own])))
    found = docs.withColumn("_found", _scan(blocks, window)(F.col(text_col)))
    return with_results(found, "_found", ["n_words", "n_hit", "items", "spans"])
