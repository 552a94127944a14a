"""Differences between two versions of a table, against counting each key's rows one by one."""

from __future__ import annotations

import random
from collections import Counter

from mercato.operators.differences import changed_keys

COLUMNS = ["name", "id", "state"]


def _plain(before, after):
    found = set()
    for key in {r[1] for r in before + after}:
        old, new = ([r for r in rows if r[1] == key] for rows in (before, after))
        if Counter(old) != Counter(new):
            change = "added" if not old else "removed" if not new else "changed"
            columns = [c for at, c in enumerate(COLUMNS) if Counter(r[at] for r in old) != Counter(r[at] for r in new)]
            found.add((key, change, len(old), len(new), ",".join(columns) if change == "changed" else None))
    return found


def test_equals_plain_comparison(spark):
    rng = random.Random(3)
    row = lambda: (rng.choice(["a", "b", "", None]), rng.choice([*"0123456789", "", None]), rng.choice(["x", "X", None]))
    before = [row() for _ in range(30)] + [("same", "kept", "x")] * 3 + [("a", "crossed", "x"), ("b", "crossed", "y"), ("a", "fewer", "x")] * 2
    after = before[10:30] + [row() for _ in range(6)] + [("same", "kept", "x")] * 3 + [("a", "crossed", "y"), ("b", "crossed", "x")] * 2 + [("a", "fewer", "x")]
    schema = "name string, id string, state string"
    frames = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    got = [tuple(r) for r in changed_keys(*frames, "id").collect()]
    assert set(got) == _plain(before, after) and len(got) == len(set(got))
    assert ("crossed", "changed", 4, 4, "") in got  # the same values, but in other rows
    none = spark.createDataFrame([], schema)
    assert changed_keys(none, none, "id").collect() == []
    assert {r.change for r in changed_keys(none, frames[1], "id").collect()} == {"added"}
