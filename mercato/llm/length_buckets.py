"""Batches of documents of similar length, with as little padding as possible."""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.frames import numbered_within, stored
from mercato.llm.tokenizing import token_count

ROWS_PER_PIECE = 200_000


def best_lengths(steps: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths (ascending, at most ``buckets``) with the least padding in total.

    ``steps`` are the lengths that occur, ascending; ``counts`` and ``tokens`` tell the
    documents of each and their tokens.  Dynamic programming over the length that
    closes each bucket.  A bucket opened at i costs a line in the length that closes
    it; only lines that are lowest somewhere are kept, so time grows with the lengths.
    """
    size, steps = len(steps), steps.tolist()
    if not size:
        return []
    docs = [0, *np.cumsum(counts).tolist()]
    # best[j]: least padded tokens for the first j lengths, None if there are too few for the buckets.
    best: list[int | None] = [0] + [None] * size
    closed = []
    for _ in range(min(buckets, size)):
        after, opened = [None], np.zeros(size, np.int64)
        lines: deque[tuple[int, int, int]] = deque()  # (documents before i, best[i], i)
        for j, length in enumerate(steps):
            if best[j] is not None:
                n, paid = docs[j], best[j]
                while len(lines) > 1:
                    (n1, paid1, _), (n2, paid2, _) = lines[-2], lines[-1]
                    if (paid - paid1) * (n2 - n1) > (paid2 - paid1) * (n - n1):
                        break
                    lines.pop()
                lines.append((n, paid, j))
            while len(lines) > 1 and lines[1][1] - length * lines[1][0] <= lines[0][1] - length * lines[0][0]:
                lines.popleft()
            after.append(lines[0][1] + length * (docs[j + 1] - lines[0][0]) if lines else None)
            opened[j] = lines[0][2] if lines else 0
        closed.append(opened)
        best = after
    lengths, end = [], size
    for opened in reversed(closed):
        lengths.append(steps[end - 1])
        end = int(opened[end - 1])
    return lengths[::-1]


def pack_by_length(docs: DataFrame, tokenizer: Broadcast, buckets: int = 16, token_budget: int = 65_536,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, bucket, bucket_length, batch, slot) for each row of ``docs``.

    A document is padded to its bucket's length; a batch holds as many
    documents of one bucket as fit ``token_budget`` when padded, or a single one
    that is longer.  All batches of a bucket but the last are full.  Lengths count
    the end id, so a NULL or empty text has length 1.  No rows give no batches.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), token_count(text_col, tokenizer).alias("n_tokens")), "lengths")
    # Texts of n tokens in all have less than the root of 2n different lengths.
    seen = (rows.groupBy(F.col("n_tokens").cast("long").alias("step")).agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("tokens"))
            .orderBy("step").toPandas())
    lengths = best_lengths(*(seen[c].to_numpy(np.int64) for c in ("step", "n", "tokens")), buckets)
    edges = F.array(*[F.lit(n).cast("long") for n in lengths]) if lengths else F.array().cast("array<bigint>")
    fits = F.filter(edges, lambda edge: edge >= F.col("n_tokens"))
    placed = rows.withColumn("bucket", (F.size(edges) - F.size(fits)).cast("int")).withColumn("bucket_length", F.get(fits, F.lit(0)))
    pieces = max(64, int(seen["n"].sum()) // ROWS_PER_PIECE)
    numbered = numbered_within(placed, "bucket", ["id", "n_tokens"], "_at", pieces)
    held = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length"))).cast("long")
    return numbered.select("id", "n_tokens", "bucket", "bucket_length", F.floor(F.col("_at") / held).alias("batch"),
                           F.pmod(F.col("_at"), held).cast("int").alias("slot"))
