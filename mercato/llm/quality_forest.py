"""Document quality: rule statistics judged by an isolation forest.

Each document is described by what common quality rules count.  Trees of random
splits part labelled documents from each other; a document that is parted from
the rest after few splits is an anomaly.  How few is read off the labelled rows.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.calibration import cutoff
from mercato.llm.frames import stored, with_results

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of UTF-8 ``text``.

    Words are separated by ASCII white space; ``word_chars`` their characters;
    ``n_symbols`` characters of markup and filler; ``n_dup_lines`` lines with a
    word that equal an earlier line; ``n_repeat_words`` words inside three-word
    windows that the text has at least twice.
    """
    words = text.split()
    n = len(words)
    letters = text.translate(None, _SPACES)
    word_chars = len(letters) if letters.isascii() else len(letters.decode())
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(set(windows := list(zip(words, words[1:], words[2:])))) < len(windows):
        seen = Counter(windows)
        often = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(n, bool)
        for shift in range(3):
            inside[shift:shift + len(windows)] |= often
        repeated = int(inside.sum())
    return n, word_chars, symbols, len(lines) - len(set(lines)), repeated


def rule_statistics(text: str) -> Column:
    """Struct of ``COUNTS`` for column ``text``; all 0 for NULL."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([rule_counts(t or b"") for t in texts.cast(pa.binary()).to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=COUNTS)

    return counts(F.col(text))


def features(counts: np.ndarray) -> np.ndarray:
    """What the trees split on, from rows of ``COUNTS``: shares that don't depend on length."""
    words, chars, symbols, lines, repeated = counts.astype(float).T
    some = np.maximum(words, 1)
    return np.stack([chars / some, symbols / some, lines / some, repeated / some], axis=1)


class IsolationForest:
    """Random trees as flat arrays: feature and value of each split, children, path lengths."""

    def __init__(self, rows: np.ndarray, trees: int, sample: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.trees = [self._grow(rows[random.permutation(len(rows))[:sample]], random) for _ in range(trees)]
        self.usual = _average_path(min(sample, len(rows)))

    @staticmethod
    def _grow(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        limit = int(np.ceil(np.log2(max(len(rows), 2)))) + 2
        nodes: list[list[float]] = []  # feature or -1, split value, left, right, path length

        def grow(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0, 0, 0, depth + _average_path(len(part))])
            low, high = part.min(axis=0), part.max(axis=0)
            open_features = np.flatnonzero(high > low)
            if depth < limit and len(open_features):
                feature = int(random.choice(open_features))
                value = random.uniform(low[feature], high[feature])
                left = part[:, feature] <= value
                nodes[at][:4] = [feature, value, grow(part[left], depth + 1), grow(part[~left], depth + 1)]
            return at

        grow(rows, 0)
        table = np.array(nodes)
        feature, left, right = (table[:, i].astype(np.int32) for i in (0, 2, 3))
        return feature, table[:, 1], left, right, table[:, 4].astype(np.float32)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1: the shorter a row's mean path, the higher."""
        total = np.zeros(len(rows))
        for feature, value, left, right, path in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := np.flatnonzero(feature[at] >= 0)).size:
                here = at[inner]
                at[inner] = np.where(rows[inner, feature[here]] <= value[here], left[here], right[here])
            total += path[at]
        return 2.0 ** (-total / len(self.trees) / max(self.usual, 1e-9))


def _average_path(n: int) -> float:
    """Mean depth at which a search in a random tree of ``n`` rows ends."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  trees: int = 100, sample: int = 1024, rare: float = 0.02, max_loss: float = 0.01,
                  fit_rows: int = 50_000) -> DataFrame:
    """``docs`` with ``COUNTS``, base_failed, anomaly (0 to 1) and kept.

    ``base_failed``: fewer than ``MIN_WORDS`` words or over half of them in repeated
    windows; NULL and blank texts are among these.  The rest is judged by the forest
    and kept unless its ``anomaly`` reaches a cutoff that costs at most ``max_loss``
    of the documents labelled good (``labels``: doc_id, quality 1 or 0).  The trees are
    grown on at most ``fit_rows`` labelled documents, the cutoff uses all.  Bad
    documents are thinned for the trees to a share of ``rare``: splits single out
    what is rare.  Without labels of both kinds only the base rules decide.
    Columns of ``docs`` with the results' names are replaced.
    """
    spark = docs.sparkSession
    known = labels.filter("quality is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("quality"))
    counted = docs.select(F.col(id_col).alias("id"), rule_statistics(text_col).alias("counts")).select("id", "counts.*")
    labelled = stored(counted.filter(~base_failed()).join(known, "id"), "labelled-quality")
    some = labelled.orderBy(F.xxhash64("id"), "id").limit(fit_rows).toPandas()
    good, bad = some[some["quality"] != 0], some[some["quality"] == 0]
    rows = features(np.concatenate([good[COUNTS].to_numpy(np.int64), bad[COUNTS].to_numpy(np.int64)[:int(rare * len(good))]]))
    if len(rows) < 2:
        rows = np.zeros((2, rows.shape[1]))
    forest = spark.sparkContext.broadcast(IsolationForest(rows, trees, sample))

    @F.arrow_udf("double")
    def anomaly(*counts: pa.Array) -> pa.Array:
        return pa.array(forest.value.score(features(np.stack([c.to_numpy(zero_copy_only=False) for c in counts], axis=1))))

    limit = cutoff(labelled, anomaly(*COUNTS), F.col("quality") == 0, max_loss)
    judged = docs.withColumn("_counts", rule_statistics(text_col))
    judged = with_results(judged, "_counts", COUNTS)
    judged = judged.withColumns({"base_failed": base_failed(), "anomaly": anomaly(*COUNTS)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
