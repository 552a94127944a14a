"""Phrases whose words occur together more often than chance has it.

Counting every word sequence by its text would shuffle the corpus several times
over.  So a first pass shuffles 64-bit fingerprints only.  A second pass
counts by their text the sequences whose fingerprint was frequent: what the
table of frequent phrases holds is exact, whichever fingerprints collide.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.frames import stored

STEP = 2_000_000  # characters that are worked on at a time
FILTER_BITS = 28  # 2**28 bits (32 MB) tell which fingerprints may be frequent
NO_LANGUAGE = "und"
_DELIMITER = re.compile(r"[.,;:!?\n-\r]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD, _SPACE, _END = range(3)
_KINDS = np.array([_END if _DELIMITER.match(chr(c)) else _SPACE if chr(c) in " \t" else _WORD for c in range(128)], np.uint8)


@dataclass
class Phrases:
    """The different phrases of one length in a block of text, each with an occurrence to read it from."""

    words: int
    first: np.ndarray  # number of the word that the occurrence begins with
    counts: np.ndarray
    fingerprints: np.ndarray


class Block:
    """Words of some texts, lower-cased (A to Z) and numbered."""

    def __init__(self, texts: list[str], languages: list[str]):
        points = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
        self.points = points + (points - np.uint32(65) < 26).astype(np.uint32) * np.uint32(32)
        self.points[points == ord("\t")] = ord(" ")
        self.lowered = self.points.tobytes().decode("utf-32-le")
        kinds = _KINDS.take(np.minimum(self.points, 127))
        inside = np.zeros(len(points) + 2, np.int8)
        inside[1:-1] = kinds == _WORD
        edges = np.diff(inside)
        self.starts, self.stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.pieces = np.cumsum(kinds == _END, dtype=np.int32)[self.starts]
        self.languages = sorted(set(languages))
        number = {language: n for n, language in enumerate(self.languages)}
        text_stops = np.cumsum([len(text) + 1 for text in texts])
        self.language = np.array([number[x] for x in languages], np.int64)[np.searchsorted(text_stops, self.starts, "right")]
        self.hashes = self._hashes()
        self.words = self._numbers()

    def _hashes(self) -> np.ndarray:
        """Rabin-Karp fingerprint of each word, from differences of one running polynomial."""
        powers = np.full(len(self.points) + 1, _BASE)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        sums = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum((self.points.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        back = np.full(len(self.points) + 1, _INVERSE)
        back[0] = 1
        return (sums[self.stops] - sums[self.starts]) * np.cumprod(back, dtype=np.uint64)[self.starts]

    def _numbers(self) -> np.ndarray:
        """A number for each word, the same for equal texts only.

        Words with the same fingerprint are compared letter by letter with the first of them.
        """
        _, first, same = np.unique(self.hashes, return_index=True, return_inverse=True)
        lengths = self.stops - self.starts
        model = first[same]
        differs = lengths != lengths[model]
        at = np.repeat(self.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        there = np.minimum(at + np.repeat(self.starts[model] - self.starts, lengths), len(self.points) - 1)
        unequal = self.points[at] != self.points[there]
        if unequal.any():
            differs |= np.bitwise_or.reduceat(unequal, np.cumsum(lengths) - lengths)
        if differs.any():
            seen: dict[str, int] = {}
            for word in np.flatnonzero(differs).tolist():
                same[word] = len(first) + seen.setdefault(self.lowered[self.starts[word]:self.stops[word]], len(seen))
        return same

    def phrases(self, longest: int) -> Iterator[Phrases]:
        """All phrases of 1 to ``longest`` words that stand in one piece of text, per language."""
        at = np.arange(len(self.words))
        width = int(self.words.max(initial=0)) + 1
        so_far = self.language
        own = np.array([zlib.crc32(language.encode()) for language in self.languages], np.uint64)[self.language]
        for words in range(1, longest + 1):
            last = at + words - 1
            at = at[:np.searchsorted(last, len(self.words))]
            at = at[self.pieces[at] == self.pieces[at + words - 1]]
            _, first, same, counts = np.unique(so_far[at] * width + self.words[at + words - 1],
                                               return_index=True, return_inverse=True, return_counts=True)
            so_far, own = _placed(same, at, so_far), _placed(own[at] * _BASE + self.hashes[at + words - 1], at, own)
            yield Phrases(words, at[first], counts, _mixed(own[at[first]]))

    def texts(self, first: np.ndarray, words: int) -> list[str]:
        """The ``words`` words from each number in ``first`` on, separated by one space each."""
        starts, stops = self.starts[first], self.stops[first + words - 1]
        found = [self.lowered[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        spaces = sum((self.starts[first + k] - self.stops[first + k - 1] for k in range(1, words)), np.zeros(len(first), int))
        for wide in np.flatnonzero(spaces >= words).tolist():
            found[wide] = re.sub("  +", " ", found[wide])
        return found


def _placed(values: np.ndarray, at: np.ndarray, like: np.ndarray) -> np.ndarray:
    out = np.zeros(len(like), values.dtype)
    out[at] = values
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Columns language and text in blocks; long texts are cut where a piece ends."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            at = 0
            while at < len(text):
                end = _DELIMITER.search(text, at + STEP)
                end = end.end() if end else len(text)
                texts.append(text[at:end])
                languages.append(language)
                size += end - at
                at = end
                if size >= STEP:
                    yield Block(texts, languages)
                    texts, languages, size = [], [], 0
    if texts:
        yield Block(texts, languages)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                     least: int = 10) -> DataFrame:
    """(lang, phrase, words, n) for phrases of up to ``longest`` words that occur ``least`` times or more.

    Words are joined by spaces.  The row of 0 words counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for found in block.phrases(longest):
                yield pa.record_batch([pa.array(found.fingerprints.view(np.int64)), pa.array(found.counts)], names=["fingerprint", "n"])

    often = (texts.mapInArrow(fingerprints, "fingerprint long, n long")
             .groupBy("fingerprint").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    cell = F.col("fingerprint").bitwiseAND(F.lit(2**FILTER_BITS - 1))
    # Of a size that does not depend on the corpus: more phrases make it let more through, never less.
    cells = (often.groupBy(F.shiftright(cell, 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(2**FILTER_BITS // 64, np.int64)
    bits[cells["at"].to_numpy()] = cells["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            n = np.bincount(block.language, minlength=len(block.languages))
            yield _phrase_rows(block.languages, [""] * len(n), 0, n)
            for found in block.phrases(longest):
                own = (found.fingerprints & np.uint64(2**FILTER_BITS - 1)).astype(np.int64)
                kept = np.flatnonzero(shared.value[own >> 6] >> (own & 63) & 1)
                first = found.first[kept]
                yield _phrase_rows([block.languages[x] for x in block.language[first].tolist()],
                                   block.texts(first, found.words), found.words, found.counts[kept])

    return (texts.mapInArrow(counted, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0)))


def _phrase_rows(languages: list[str], phrases: list[str], words: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(languages, pa.string()), pa.array(phrases, pa.string()),
                            pa.array(np.full(len(phrases), words, np.int32)), pa.array(counts.astype(np.int64))],
                           names=["lang", "phrase", "words", "n"])


def _part(first: str, length: str) -> F.Column:
    """Some of the words of column ``parts``, joined again."""
    return F.expr(f"array_join(slice(parts, {first}, {length}), ' ')")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at . , ; : ! ? and line ends, and words at spaces and tabs; A to Z count as lower case.
    A phrase that occurs ``a`` times, ``least`` or more, is cut in two parts that occur ``l`` and ``r`` times;
    its score is 1,000,000 a a / (l r), rounded down, for the cut where that is least.  ``n`` counts
    the words of the language.  A phrase goes if a longer one that holds it occurs at least half
    as often.  Ties in score are broken by ``a``, then by the phrase.

    NULL texts hold no words; a NULL language counts as "und"; repeated rows count each time; texts may be of
    any length.  An empty table gives no rows.
    """
    known = stored(frequent_phrases(docs, text_col, lang_col, longest, least), "phrases")
    phrases = known.filter("words > 1").withColumn("parts", F.split("phrase", " "))

    wide = "decimal(38,0)"
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "size(parts) - k").alias("right")))
    counts = lambda part, n: known.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    scored = (cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(1000000 as {wide}) * a * a div (cast(l as {wide}) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), size -> "
                             "transform(sequence(1, words - size + 1), at -> array_join(slice(parts, at, size), ' '))))"))
    held = (phrases.filter("words > 2").select("lang", inner.alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    left = scored.join(held, ["lang", "phrase"], "left").filter("longer is null or 2 * longer < a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return (ranked.join(known.filter("words = 0").select("lang", F.col("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
