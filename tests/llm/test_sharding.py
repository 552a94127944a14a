"""Shards: near-equal sizes, gapless slots and hot groups."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercato.llm.sharding import shard_by_size, sort_key


def _shards(rows):
    held = defaultdict(list)
    for row in rows:
        held[row.shard].append(row)
    return held


@pytest.mark.parametrize("hot", [0.0, 0.4, 1.0])
def test_sizes_and_slots(spark, hot):
    rng = random.Random(1)
    rows = [(i, "copy" if rng.random() < hot else f"text {i}", rng.randint(16, 400)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, text string, size long").withColumn("key", sort_key(F.col("text"), F.col("id")))
    found = shard_by_size(df, "key", "size", 10).collect()
    assert sorted((r.id, r.text, r.size) for r in found) == rows
    shards = _shards(found)
    assert sorted(shards) == list(range(10))
    share = sum(r.size for r in found) / 10
    for own in shards.values():
        assert abs(sum(r.size for r in own) - share) <= 400
        assert sorted(r.slot for r in own) == list(range(len(own)))
        ordered = sorted(own, key=lambda r: r.slot)
    if hot == 0.4:  # a group stands in neighbouring shards, not in all of them
        assert len({r.shard for r in found if r.text == "copy"}) <= 6


def test_groups_that_fit_a_shard_stay_whole(spark):
    """Also those at a boundary, and those beside a row that is larger than a shard."""
    rows = [(i, f"text {i % 60}", 20) for i in range(3000)] + [(3000, "large", 4000)]
    df = spark.createDataFrame(rows, "id long, text string, size long").withColumn("key", sort_key(F.col("text"), F.col("id")))
    found = shard_by_size(df, "key", "size", 20).collect()
    homes = defaultdict(set)
    for row in found:
        homes[row.text].add(row.shard)
    assert len(found) == len(rows) and all(len(own) == 1 for own in homes.values())
    for own in _shards(found).values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert sum(r.size for r in own if r.text != "large") <= 64_000 / 20 + 1000


def test_odd_rows(spark):
    columns = "key long, size long, shard string, slot string, _range string, _row string, _spread string"
    same = [(5, 20) + ("made up",) * 5] * 40 + [(None, 20) + (None,) * 5] * 2
    found = shard_by_size(spark.createDataFrame(same, columns), "key", "size", 4).collect()
    assert sorted(len(own) for own in _shards(found).values()) in ([10, 10, 11, 11], [10, 10, 10, 12])
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in _shards(found).values())
    huge = spark.createDataFrame([(1, 10**12), (2, 16), (3, 16)], "key long, size long")
    assert len(shard_by_size(huge, "key", "size", 3).collect()) == 3
    assert shard_by_size(spark.createDataFrame([], columns), "key", "size", 4).collect() == []
