"""Token ids of whole texts with a tokenizer file, word by word."""

from __future__ import annotations

import itertools
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

END_ID = 1  # closes each document
#: Letters of western languages, then punctuation or nothing.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch

_PACKERS = [struct.Struct(f"<{n}I").pack for n in range(32)]
_ACCENTED = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]


def _packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit numbers."""
    return _PACKERS[len(ids)](*ids) if len(ids) < len(_PACKERS) else struct.pack(f"<{len(ids)}I", *ids)


class _KnownWords(dict):
    """Ids by word.  Words that are new are looked up among ``older`` ones, then found with ``find``."""

    def __init__(self, find: Callable[[str], bytes], older: dict[str, bytes]):
        super().__init__({"": b""})
        self.find, self.older = find, older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        self[word] = ids = self.find(word) if ids is None else ids
        return ids


class WordEncoder:
    """Encodes texts by looking up the ids of each word that it has seen.

    Holds for tokenizers whose tokens never span white space and that drop
    it: then the ids of a text are those of its words in a row.  A word here is what
    stands between spaces and line ends; other white space is left to the tokenizer.
    At most twice ``max_words`` are kept, and those that recur stay.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 200_000, step: int = 500_000):
        # Spark has a task for each core already; the library reads this when it first encodes.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.max_words, self.step = max_words, step
        self.known = _KnownWords(self._ids, {})
        self.ends: dict[str, bytes] = {}
        self.spelling: dict[int, str] = {}
        self.fold: Callable[[str], str] | None = None
        self._find_plain_form()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for NULL."""
        for text in texts:
            yield b"".join(map(self._piece, self._pieces(text or "")))

    def _pieces(self, text: str) -> Iterator[str]:
        """``text`` cut at spaces into pieces of ``step`` characters, or longer ones where a word is.

        The words of a text take many times its memory.
        """
        at = 0
        while at < len(text):
            end = text.find(" ", at + self.step)
            end = len(text) if end < 0 else end
            yield text[at:end]
            at = end

    def _piece(self, text: str) -> bytes:
        if len(self.known) > self.max_words:
            self.known.older = {}
            self.known = _KnownWords(self._ids, dict(self.known))
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def _ids(self, word: str) -> bytes:
        plain = self.fold and _PLAIN(word)
        if not plain:
            return self._all_ids(word)
        letters, end = plain.groups()
        base = self.fold(letters)
        if base != word:
            if end not in self.ends:
                self.ends[end] = self._all_ids(end)
            return self.known[base] + self.ends[end]
        spelled = base if base.isascii() else base.translate(self.spelling)
        return _packed([token.id for token in self.model.tokenize(spelled)])

    def _all_ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _find_plain_form(self) -> None:
        """Set ``fold`` to what makes plain letters words of the vocabulary model.

        By itself that model is many times faster than the whole tokenizer.  ``fold``
        stays None if the tokenizer has rules of its own for such words: that is, if
        its ids differ from the model's for words of the vocabulary, in any case,
        with accents and with punctuation behind them.
        """
        if any(_PLAIN(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()):
            return
        split = self.tokenizer.pre_tokenizer
        if split:  # how the model's vocabulary spells each letter
            self.spelling = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) for c in _ACCENTED}
        letters = sorted({m[0] for word in self.tokenizer.get_vocab() if (m := re.match("[A-Za-z]+", word))})[::50]
        letters += [part + c for part, c in zip(itertools.cycle(letters), _ACCENTED)]
        words = {w + end for word in letters for w in (word, word.title(), word.upper()) for end in ("", ",", '.")', "'")}
        for self.fold in (str.lower, str, None):
            self.known = _KnownWords(self._ids, {})
            if all(self.known[word] == self._all_ids(word) for word in words):
                return


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path`` on the driver, for all executors (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_encoders: dict[int, WordEncoder] = {}


def encoder_of(tokenizer: Broadcast) -> WordEncoder:
    """This Python worker's encoder for a broadcast tokenizer; tasks that follow reuse it."""
    text = tokenizer.value
    if hash(text) not in _encoders:
        _encoders.clear()
        _encoders[hash(text)] = WordEncoder(text)
    return _encoders[hash(text)]


def token_count(text: str, tokenizer: Broadcast) -> Column:
    """Tokens of column ``text`` and the end id: 1 for empty and NULL texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 + 1 for ids in encoder_of(tokenizer).encode(texts.to_pylist())], pa.int64())

    return count(F.col(text))
