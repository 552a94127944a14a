"""Length buckets: least padding among all choices, and full batches."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np

from mercato.llm.length_buckets import best_lengths, pack_by_length


def test_best_lengths_beat_every_other_choice():
    rng = random.Random(7)
    for _ in range(40):
        steps = sorted(rng.sample(range(1, 100), rng.randint(1, 8)))
        counts = [rng.randint(1, 50) for _ in steps]
        buckets = rng.randint(1, 4)

        def padded(lengths):
            return sum(n * min(l for l in lengths if l >= s) for s, n in zip(steps, counts))

        choices = [c for k in range(1, buckets + 1) for c in itertools.combinations(steps, k) if c[-1] == steps[-1]]
        found = best_lengths(np.array(steps), np.array(counts), np.array(steps) * counts, buckets)
        assert len(found) <= buckets and found == sorted(found)
        assert padded(found) == min(map(padded, choices))


def test_no_padding_where_each_length_has_a_bucket(spark, tokenizer):
    texts = ["", "word " * 8, "word " * 21, "word " * 2999]
    docs = spark.createDataFrame([(i, texts[i % 4]) for i in range(40)], "doc_id long, text string")
    found = pack_by_length(docs, tokenizer, buckets=4).collect()
    assert len({r.n_tokens for r in found}) == 4
    assert all(r.bucket_length == r.n_tokens for r in found)


def _check(rows, budget):
    batches = defaultdict(list)
    for row in rows:
        assert row.n_tokens <= row.bucket_length
        batches[row.bucket, row.batch].append(row)
    last = {}
    for bucket, batch in batches:
        last[bucket] = max(last.get(bucket, 0), batch)
    for (bucket, batch), own in batches.items():
        held = max(1, budget // own[0].bucket_length)
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert len(own) == held if batch < last[bucket] else len(own) <= held
    for bucket, end in last.items():
        assert {b for k, b in batches if k == bucket} == set(range(end + 1))


def test_batches(spark, tokenizer):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, "word " * (5 if i % 3 else rng.randint(0, 900))) for i in range(3000)], "doc_id long, text string")
    found = pack_by_length(docs, tokenizer, buckets=5, token_budget=2000).collect()
    assert sorted(r.id for r in found) == list(range(3000))
    assert len({r.bucket for r in found}) == 5
    _check(found, 2000)


def test_odd_rows(spark, odd_documents, tokenizer):
    docs = odd_documents("bucket", "slot", "n_tokens")
    found = pack_by_length(docs, tokenizer, token_budget=100).collect()
    assert len(found) == docs.count()
    _check(found, 100)
    assert {r.n_tokens for r in found if r.id in (3, 4, 5)} == {1}
    assert pack_by_length(odd_documents(empty=True), tokenizer).collect() == []
