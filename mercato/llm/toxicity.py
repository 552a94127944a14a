"""Toxicity of texts, read through disguises such as 1d10t, i d i o t and idiiiot.

A disguised word is taken for a plain one sent through a noisy channel: letters
became look-alikes, were repeated or set apart.  Its plain letters are those that
a character model of the corpus and the channel together find likeliest (Viterbi).
A linear model then scores the words of the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.frames import given, stored

#: Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
#: Costs in nats: a look-alike; a letter repeated, a separator and another character that stand
#: for nothing.  The latter include what a letter costs on average, or leaving letters out would pay.
ALIKE_COST, REPEAT_COST, SEPARATOR_COST, FILLER_COST = 0.7, 2.5, 2.5, 10.0
LETTERS = 30  # that may follow two others, for contexts that the corpus hardly has
WORDS_PER_PART = 20_000  # decoded together, with the letter counts that they need
_EDGES = ".,;:?\"'()[]{}<>#%&_-~…»«“”„"
_LONG_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)
_TWICE, _THRICE = re.compile(r"(.)\1"), re.compile(r"(.)\1\1")
_READABLE = re.compile(r"[^\W\d_]|^[^\d\s]*[@$][^\d\s]*$")  # has a letter, or signs for letters and no digit
_END_SIGNS = "!*+|"  # stand after words more often than for a last letter
#: Words seen more often than this, and more than once in a million words, are usual ones.
USUAL = 5
#: A character set apart, and what may stand between two of them.
_APART, _GAP = r"(?:[^\W_]|[@$!|+€*])(?![^\s.,;:?!\-_*\"')\]])", r"(?:[.,;:?!\-_*]*\s+|[.\-_*])"
_SPACED = re.compile(rf"(?<![^\s\"'(\[]){_APART}(?>{_GAP}{_APART}){{2,}}+(?=[.,;:?!\-_*\"')\]]*(?!\S))")
_NEXT = re.compile(rf"({_APART})(?:{_GAP}|$)")
#: A text with a byte for each character, x for letters and digits: finds two of them that stand apart, and does so fast.
_BY_KIND = bytes(ord("x") if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256))
_CONTINUED = bytes(range(128, 192))  # all bytes of a character but its first
_TWO_APART, _ALL_APART = re.compile(b" x +x "), re.compile(b" +x(?: +x)+ +")
_WIDE_SPACES = [c for c in map(chr, range(128, 0x3001)) if c.isspace()]
HELD_LETTERS = 500_000  # letter counts that executors may hold (about 50 MB a worker); beyond it each part gets its own
DISGUISES = 1_000_000  # that executors may hold (about 150 MB); beyond it they are joined to the documents


def _shortened(text: str) -> str:
    """``text`` in lower case; more than three equal characters in a row become three."""
    text = text.lower()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    same = codes[1:] == codes[:-1]
    return _LONG_RUN.sub(r"\1\1\1", text) if (same[2:] & same[1:-1] & same[:-2]).any() else text


def _runs(text: str) -> list[str]:
    """Runs of characters set apart in ``text``, two of them letters or digits, with a space between any two."""
    for space in _WIDE_SPACES:
        if space in text:
            text = text.replace(space, " ")
    kinds = b" " + text.encode().translate(_BY_KIND, _CONTINUED) + b" "
    if not _TWO_APART.search(kinds):
        return []
    # Two more characters on either side tell whether what stands there is a longer word.
    places = [text[max(m.start() - 3, 0):m.end() + 1] for m in _ALL_APART.finditer(kinds)]
    return [" ".join(_NEXT.findall(run[0])) for place in places for run in _SPACED.finditer(place)]


def written_words(text: str) -> set[str]:
    """The different words of ``text`` as written, in lower case.  A run of characters set apart is also a word."""
    text = _shortened(text)
    return {*(word.strip(_EDGES) for word in set(text.split())), *_runs(text)} - {""}


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(seen, n): how often ``docs`` have each word as written."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_shortened(text or "") for text in batch.column(0).to_pylist()]
            words = pc.utf8_split_whitespace(pa.array(texts, pa.large_string())).flatten()
            words = pc.utf8_trim(words, characters=_EDGES).value_counts()
            runs = pa.array([run for text in texts for run in _runs(text)], pa.large_string()).value_counts()
            for found in (words, runs):
                yield pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], names=["seen", "n"])

    return (docs.select(text_col).mapInArrow(counted, "seen string, n long").filter("seen != ''")
            .groupBy("seen").agg(F.sum("n").alias("n")))


def letter_counts(words: DataFrame) -> DataFrame:
    """(letters, n): how often each letter, or a word's end, follows two others in ``words`` (seen, n).

    ``letters`` are three characters, with spaces before a word and after it, or the
    first two of them for the total.  The table grows with the corpus.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The characters of a run set apart are words of their own.
            batch = batch.filter(pc.invert(pc.match_substring(batch["seen"], " ")))
            text = "  " + "".join(f"{seen} " for seen in batch["seen"].to_pylist())
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
            different, which = np.unique(codes, return_inverse=True)
            letter = np.array([chr(c).isalpha() for c in different])[which]
            codes[~letter] = ord(" ")
            second = codes[1:-1]
            first = np.where(letter[1:-1], codes[:-2], ord(" "))  # of the same word
            counts = np.repeat(batch["n"].to_numpy(), pc.add(pc.utf8_length(batch["seen"]), 1).to_numpy())
            at = letter[2:] | letter[1:-1]
            threes = pa.table({"key": (first << 42 | second << 21 | codes[2:])[at], "n": counts[at]}).group_by("key").aggregate([("n", "sum")])
            keys, n = threes["key"].to_pylist(), threes["n_sum"]
            low = (1 << 21) - 1
            threes = [chr(key >> 42) + chr(key >> 21 & low) + chr(key & low) for key in keys]
            yield pa.record_batch([pa.array(threes, pa.string()), n.combine_chunks()], names=["letters", "n"])
            yield pa.record_batch([pa.array([t[:2] for t in threes], pa.string()), n.combine_chunks()], names=["letters", "n"])

    return words.mapInArrow(counted, "letters string, n long").groupBy("letters").agg(F.sum("n").alias("n"))


def decode(seen: str, count: Callable[[str], int]) -> str:
    """The likeliest plain text behind ``seen`` (lower case), where ``count`` tells how often letters follow each other.

    A space in ``seen`` is a gap between characters set apart: inside a word, or its end.
    """

    def cost(state: str, letter: str) -> float:
        return math.log((count(state) + 0.1 * LETTERS) / (count(state + letter) + 0.1))

    # The text so far is a chain of (text before, letter), as copies of long texts would cost too much.
    best: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
    last, end = "", len(seen.rstrip(_END_SIGNS + " "))
    for at, character in enumerate(seen):
        if character == " ":
            ends = [(paid + cost(state, " "), (text, " ")) for state, (paid, text) in best.items() if state[1] != " "]
            if ends:
                best = best | {"  ": min(ends, key=itemgetter(0))}
            continue
        options = [(c, ALIKE_COST) for c in LOOK_ALIKES.get(character, "")]
        if character.isalpha():
            options.append((character, 0.0))
        skip = REPEAT_COST if character == last else SEPARATOR_COST if character in ".-_" or at >= end else FILLER_COST
        after: dict[str, tuple[float, tuple | None]] = {}
        for state, (paid, text) in best.items():
            steps = [(state[1] + c, paid + more + cost(state, c), (text, c)) for c, more in options]
            if character == last or not character.isalpha():
                steps.append((state, paid + skip, text))
            for to, total, longer in steps:
                if to not in after or total < after[to][0]:
                    after[to] = (total, longer)
        best, last = after, character
    text = min(((paid + cost(state, " "), text) for state, (paid, text) in best.items()), key=itemgetter(0))[1]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def _letters_needed(seen: str) -> set[str]:
    """The letters whose counts ``decode`` may ask for, by the same steps without their costs."""
    states, last = {"  "}, ""
    asked = set(states)
    for character in seen:
        if character == " ":
            asked.update(state + " " for state in states)
            states.add("  ")
            continue
        options = LOOK_ALIKES.get(character, "") + (character if character.isalpha() else "")
        longer = {state + c for state in states for c in options}
        after = {letters[1:] for letters in longer}
        asked |= longer | after
        if character == last or not character.isalpha():
            after |= states
        states, last = after, character
    return asked.union(state + " " for state in states)


def _hidden(seen: str, rare: bool, bare_known: bool) -> bool:
    """Whether another word may stand behind ``seen``, which is ``rare``; ``bare_known``: it is a usual word with signs after it."""
    if " " in seen:
        return any(c.isalpha() for c in seen)
    if len(seen) < 3 or bare_known or not _READABLE.search(seen):
        return False
    # Of letters alone, only repeated ones can stand for nothing.
    return not seen.isalpha() or bool(_THRICE.search(seen)) or rare and bool(_TWICE.search(seen))


def restored_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(seen, words): the plain words behind each word of ``docs`` that is written otherwise.

    Executors hold the letter counts where these are few, as in alphabets.  Otherwise
    disguised words are dealt out in parts, and each part gets the counts that its words need.
    """
    counts = stored(word_counts(docs, text_col), "toxicity-words")

    @F.arrow_udf("boolean")
    def hidden_word(seen: pa.Array, rare: pa.Array, bare_known: pa.Array) -> pa.Array:
        return pa.array(map(_hidden, seen.to_pylist(), rare.to_pylist(), bare_known.to_pylist()), pa.bool_())

    different, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    usual = F.col("n") > max(USUAL, total / 1_000_000)
    bare = F.regexp_extract("seen", r"^(\p{L}{3,})[^\p{L}\p{N}\s]+$", 1)
    known = counts.filter(usual & F.col("seen").rlike(r"^\p{L}{3,}$")).select(F.col("seen").alias("bare"))
    signed = counts.select("seen", bare.alias("bare")).filter("bare != ''").join(known, "bare")
    plain = signed.select("seen", F.array("bare").alias("words"))
    judged = (counts.select("seen", (~usual).alias("rare")).join(plain.select("seen", F.lit(True).alias("known")), "seen", "left")
              .filter(hidden_word("seen", "rare", F.coalesce("known", F.lit(False)))))
    parts = max(math.ceil(different / WORDS_PER_PART), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hidden = judged.select("seen", F.pmod(F.xxhash64("seen"), F.lit(parts)).alias("part"))
    letters = stored(letter_counts(counts), "toxicity-letters")

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = {(part, letters) for seen, part in zip(*(c.to_pylist() for c in batch.columns)) for letters in _letters_needed(seen)}
            yield pa.record_batch([pa.array([a[0] for a in asked], pa.int64()), pa.array([a[1] for a in asked], pa.string())],
                                  names=["part", "letters"])

    def read(seen: pa.Array, known: dict[str, int]) -> pa.Array:
        return pa.array([decode(s, lambda of: known.get(of, 0)).split() for s in seen.to_pylist()], pa.list_(pa.string()))

    if letters.count() <= HELD_LETTERS:
        table = letters.select("letters", "n").toArrow()
        held = docs.sparkSession.sparkContext.broadcast(dict(zip(table["letters"].to_pylist(), table["n"].to_pylist())))

        @F.arrow_udf("array<string>")
        def words(seen: pa.Array) -> pa.Array:
            return read(seen, held.value)

        return plain.unionByName(hidden.repartition(parts, "seen").select("seen", words("seen").alias("words")))

    def decoded(words: pa.Table, letters: pa.Table) -> pa.Table:
        known = dict(zip(letters["letters"].to_pylist(), letters["n"].to_pylist()))
        seen = words["seen"].combine_chunks()
        return pa.table({"seen": seen, "words": read(seen, known)})

    own = hidden.mapInArrow(needed, "part long, letters string").distinct().join(letters, "letters")
    return plain.unionByName(hidden.groupBy("part").cogroup(own.groupBy("part")).applyInArrow(decoded, "seen string, words array<string>"))


def _by_writing(restored: DataFrame) -> dict[str, list[str]]:
    """``restored`` (seen, words) as a dictionary."""
    found = restored.select("seen", "words").toArrow()
    return dict(zip(found["seen"].to_pylist(), found["words"].to_pylist()))


def plain_words(seen: Iterable[str], restored: dict[str, list[str]]) -> set[str]:
    """The different plain words behind the words ``seen``."""
    return {word for s in seen for word in restored.get(s, (s,))}


def fit_linear(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, size: int,
               penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with few words: row ``rows[i]`` has word ``words[i]``.

    Accelerated proximal gradient steps on the mean loss plus ``penalty`` for each unit of weight.
    """
    n = max(len(toxic), 1)
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    weights, ahead, momentum = np.zeros(size), np.zeros(size), 1.0
    push = np.ones(size)
    for _ in range(20):  # the largest eigenvalue bounds the step
        push /= max(np.linalg.norm(push), 1e-12)
        push = np.bincount(words, np.bincount(rows, push[words], n)[rows], size) / n
    rate = 1 / (0.25 * np.linalg.norm(push) * 1.1 + 1e-3)
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, ahead[words], n)[:len(toxic)], -30, 30))) - toxic
        if len(toxic):
            bias -= 2 * float(wrong.mean())
        moved = ahead - rate * np.bincount(words, wrong[rows], size) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / faster * (new - weights), new, faster
    return weights, bias


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   fit_rows: int = 50_000, fit_words: int = 2_000) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1: the chance that ``labels`` (doc_id, toxic 1 or 0) would call a row toxic.

    The character model counts all of ``docs``, in tables.  The linear model is fitted on at most
    ``fit_rows`` labelled documents and the ``fit_words`` words that tell most about
    them.  Texts without words, NULL ones included, score the model's base rate;
    without labels that is a half.  Texts may be of any length, and repeated rows score the same.  A column ``toxicity`` of ``docs`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    restored = stored(restored_words(docs, text_col), "toxicity-restored")
    known = (labels.filter("toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("_toxic"))
             .orderBy(F.xxhash64("_id"), "_id").limit(fit_rows))

    @F.arrow_udf("array<string>")
    def written(texts: pa.Array) -> pa.Array:
        return pa.array([list(written_words(t or "")) for t in texts.to_pylist()], pa.list_(pa.string()))

    labelled = stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                      .join(F.broadcast(known), "_id")  # at most fit_rows rows
                      .select((F.col("_toxic") == 1).alias("toxic"), written("_text").alias("seen")), "toxicity-labelled")
    own = restored.join(labelled.select(F.explode("seen").alias("seen")).distinct(), "seen", "left_semi")
    own = context.broadcast(_by_writing(own))

    @F.arrow_udf("array<string>")
    def plain(texts: pa.Array) -> pa.Array:
        seen = iter(texts.flatten().to_pylist())
        return pa.array([list(plain_words(islice(seen, n), own.value)) for n in texts.value_lengths().to_pylist()], pa.list_(pa.string()))

    rows = stored(labelled.select("toxic", plain("seen").alias("words")), "toxicity-plain")
    toxic, clean = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    with_word = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c")).filter("t + c >= 5")
    usual = (F.col("t") + F.col("c")) / max(toxic + clean, 1)
    surprise = sum(F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (usual * max(of, 1)))).otherwise(0)
                   for n, of in (("t", toxic), ("c", clean)))
    chosen = [r.word for r in with_word.orderBy(F.desc(surprise), "word").limit(fit_words).collect()]
    number = {word: i for i, word in enumerate(chosen)}

    @F.arrow_udf("array<int>")
    def numbers(words: pa.Array) -> pa.Array:
        return pa.array([[number[w] for w in own if w in number] for own in words.to_pylist()], pa.list_(pa.int32()))

    table = rows.select(F.col("toxic").cast("int").alias("toxic"), numbers("words").alias("words")).toArrow().combine_chunks()
    own = table["words"].combine_chunks()
    sizes = own.value_lengths().to_numpy(zero_copy_only=False)
    row, word, toxic = np.repeat(np.arange(len(sizes)), sizes), own.flatten().to_numpy(), table["toxic"].to_numpy()
    weights, _ = fit_linear(row, word, toxic, len(chosen), penalty=5e-4)
    # The penalty picks few words but makes them count too little: weigh those again with hardly any.
    picked = np.abs(weights[word]) > 0.1
    weights, bias = fit_linear(row[picked], word[picked], toxic, len(chosen), penalty=3e-5)
    weight = {word: float(w) for word, w in zip(chosen, weights) if w}

    @F.arrow_udf("boolean")
    def weighs(seen: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([s in weight or any(w in weight for w in own) for s, own in zip(seen.to_pylist(), words.to_pylist())])

    # Only disguises of words that weigh something matter from here on.
    heavy = stored(restored.filter(weighs("seen", "words")), "toxicity-disguises")
    few = heavy.count() <= DISGUISES
    disguises = context.broadcast(_by_writing(heavy) if few else {})

    @F.arrow_udf("double")
    def score(texts: pa.Array, owns: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(texts.to_pylist(), owns.to_pylist()):
            known = disguises.value if own is None else {d["seen"]: d["words"] for d in own}
            seen = written_words(text or "")
            hidden = seen & known.keys()
            words = plain_words(hidden, known) & weight.keys() | (seen & weight.keys()) - hidden
            found.append(bias + sum(weight[w] for w in words))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(found, float), -30, 30))))

    disguise = "array<struct<seen:string,words:array<string>>>"
    if few:
        return docs.drop("toxicity").withColumn("toxicity", score(F.col(text_col), F.lit(None).cast(disguise)))
    rows = stored(docs.select(given(docs), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row")), "toxicity-rows")
    own = (rows.select("row", F.explode(written("text")).alias("seen")).join(heavy, "seen")
           .groupBy("row").agg(F.collect_list(F.struct("seen", "words")).alias("own")))
    scored = rows.join(own, "row", "left").select("given", score("text", F.coalesce("own", F.array().cast(disguise))).alias("toxicity"))
    return scored.select(*[F.col("given").getField(c).alias(c) for c in docs.columns if c != "toxicity"], "toxicity")
