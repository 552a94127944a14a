"""Byte-level byte-pair encoding of whole texts, and back."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text_pieces import character_classes, piece_starts

STEP = 250_000  # characters, and tokens, that are worked on at a time
KNOWN_PIECES = 150_000  # whose ids a worker keeps


class BytePairs:
    """Encodes and decodes with the ranks of a vocabulary: lines of a token in base64 and its rank, which is its id."""

    def __init__(self, ranks: bytes, classes: np.ndarray):
        self.ranks, self.classes = ranks, classes
        self.ids = lru_cache(KNOWN_PIECES)(self._ids)
        ranked = self._ranked()
        tokens = [b""] * (max(ranked.values()) + 1)
        for token, rank in ranked.items():
            tokens[rank] = token
        self.lengths = np.array([len(token) for token in tokens])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def _ranked(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines()) if token}

    @cached_property
    def merging(self) -> tiktoken.Encoding:
        """Merges bytes.  Its pattern takes each piece whole, as the pieces are cut here; workers that only decode do without."""
        return tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=self._ranked(), special_tokens={})

    def _ids(self, piece: str) -> bytes:
        """Ids of ``piece``: its neighbouring bytes are merged, lowest rank first, then leftmost."""
        return np.array(self.merging.encode_ordinary(piece), "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for NULL."""
        group, size, unfinished = [], 0, b""
        for text in texts:
            for part, last in _parts(text or ""):
                group.append((part, last))
                size += len(part)
                if size >= STEP:
                    *whole, unfinished = self._joined(group, unfinished)
                    yield from whole
                    group, size = [], 0
        yield from self._joined(group, unfinished)[:-1]

    def _joined(self, group: list[tuple[str, bool]], unfinished: bytes) -> list[bytes]:
        """Ids of the texts that end in ``group``, then those of the last text if it goes on."""
        text = "".join("\0" + part for part, _ in group)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        marks = np.cumsum([0] + [len(part) + 1 for part, _ in group])[:-1] if group else np.zeros(0, int)
        starts = piece_starts(points, marks, self.classes)
        first = np.searchsorted(starts, marks).tolist() + [len(starts)]
        ids = [self.ids(text[a:b]) for a, b in pairwise(starts.tolist() + [len(text)])]
        found = []
        for (_, last), (a, b) in zip(group, pairwise(first)):
            unfinished += b"".join(ids[a + 1:b])
            if last:
                found.append(unfinished)
                unfinished = b""
        return found + [unfinished]

    def ends(self, ids: bytes) -> bytes:
        """Where each token ends in the text's UTF-8 bytes, as little-endian unsigned 64-bit numbers."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]).astype("<u8").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """Bytes of the tokens, each put where it ends."""
        numbers, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u8").astype(np.int64)
        found = []
        for at in range(0, len(numbers), STEP):
            own, stop = numbers[at:at + STEP], stops[at:at + STEP]
            lengths = self.lengths[own]
            start = stop[0] - lengths[0]
            shift = self.places[own] - (stop - lengths - start)
            found.append(self.letters[np.repeat(shift, lengths) + np.arange(stop[-1] - start)].tobytes())
        return b"".join(found)


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts of about STEP characters, each with whether it is the last.

    Cuts stand before white space that follows something else, where a piece begins in any case.
    """
    at = 0
    while len(text) - at > STEP:
        end = text.find(" ", at + STEP)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[at:end], False
        at = end
    yield text[at:], True


def shared_byte_pairs(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path`` on the driver and the classes of characters, for all executors (2 MB)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast((file.read(), character_classes()))


_coders: dict[int, BytePairs] = {}


def _coder(vocabulary: Broadcast) -> BytePairs:
    """This Python worker's coder for a broadcast vocabulary; tasks that follow reuse it."""
    ranks, classes = vocabulary.value
    if hash(ranks) not in _coders:
        _coders.clear()
        _coders[hash(ranks)] = BytePairs(ranks, classes)
    return _coders[hash(ranks)]


def encoded(text: Column, vocabulary: Broadcast) -> Column:
    """Struct of ``ids`` and ``ends`` of column ``text``: the tokens and where each ends in the text's bytes.

    Both hold little-endian unsigned numbers, of 32 and 64 bits.  Strings of special tokens count as
    ordinary text.  NULL and empty texts have no tokens; repeated texts get the same ids each time.
    Texts may be of any length: they are worked on a piece at a time.
    """

    @F.arrow_udf("ids binary, ends binary")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        ids = list(coder.encode(texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.ends, ids), pa.binary())], names=["ids", "ends"])

    return encode(text)


def decoded(ids: Column, ends: Column, vocabulary: Broadcast) -> Column:
    """UTF-8 bytes of the text that ``encoded`` made ``ids`` and ``ends`` of; NULL gives none."""

    @F.arrow_udf("binary")
    def decode(all_ids: pa.Array, all_ends: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        return pa.array([coder.decode(a or b"", b or b"") for a, b in zip(all_ids.to_pylist(), all_ends.to_pylist())], pa.binary())

    return decode(ids, ends)
