"""SimHash groups against fingerprints and links worked out pair by pair."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from mercato.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash


def _plain_fingerprint(text: str, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest id reachable over fingerprints within ``bits``."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "a b c d e a b c", "É É é\u00a0x y\x0bz " * 9, "w " * 70_000])
def test_fingerprint_equals_plain_one(text):
    assert simhash(text.encode(), 3) == _plain_fingerprint(text, 3)


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 5])
def test_links_connect_all_near_fingerprints(spark, bits):
    rng = random.Random(bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(8):  # a chain in which each differs a little from the one before
            prints.add(one)
            for b in rng.sample(range(64), rng.randint(1, bits + 1)):
                one ^= 1 << b
    numbered = dict(enumerate(sorted(prints)))
    links = fingerprint_links(spark.createDataFrame([(_signed(p),) for p in numbered.values()], "fingerprint long"), bits).collect()
    unsigned = lambda n: n % (1 << 64)
    assert all(0 < (unsigned(l.a) ^ unsigned(l.b)).bit_count() <= bits for l in links)
    number = {p: i for i, p in numbered.items()}
    group = {i: i for i in numbered}
    for _ in numbered:
        for link in links:
            a, b = number[unsigned(link.a)], number[unsigned(link.b)]
            group[a] = group[b] = min(group[a], group[b])
    assert group == _plain_groups(numbered, bits)


def test_groups_of_texts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(60):
        own = rng.choices(words, k=300)
        for copy in range(i % 4 + 1):
            changed = list(own)
            for at in rng.sample(range(300), copy):
                changed[at] = "new"
            rows.append((len(rows), " ".join(changed)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = _plain_groups({i: _plain_fingerprint(t, 3) for i, t in rows}, 3)
    assert {r.id: r.component_id for r in found} == groups
    assert 1 < len(set(groups.values())) < len(rows)


def test_odd_rows(spark, odd_documents):
    docs = odd_documents("root", "id", "component_id")
    found = near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.component_id for r in found if r.fingerprint == 0} == {3}  # blank texts belong together
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 2 and 2 not in ids and 3 in ids and 4 not in ids and 5 not in ids
    assert near_duplicate_groups(odd_documents(empty=True)).collect() == []
    assert drop_near_duplicates(odd_documents(empty=True)).collect() == []
