"""Communities against Louvain's method, one node at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from mercato import jobs
from mercato.operators import communities as module
from mercato.operators.communities import communities


def _modularity(links, community):
    total = sum(w for _, _, w in links)
    inside, degree = Counter(), Counter()
    for a, b, w in links:
        degree[community[a]] += w
        degree[community[b]] += w
        if community[a] == community[b]:
            inside[community[a]] += w
    return sum(inside[c] / total - (degree[c] / (2 * total)) ** 2 for c in degree)


def _louvain(links):
    """The community of each node, by moving single nodes in order until none gains."""
    total = sum(w for _, _, w in links)
    community = {n: n for a, b, _ in links for n in (a, b)}
    graph = [*links]
    while True:
        near, degree = defaultdict(Counter), Counter()
        for a, b, w in graph:
            degree[a] += w
            degree[b] += w
            if a != b:
                near[a][b] += w
                near[b][a] += w
        own, size = {n: n for n in degree}, Counter(degree)
        moving = True
        while moving:
            moving = False
            for n in sorted(own):
                to = Counter({own[n]: 0})
                for m, w in near[n].items():
                    to[own[m]] += w
                size[own[n]] -= degree[n]
                gain = lambda c: to[c] - degree[n] * size[c] / (2 * total)
                best = max(sorted(to), key=gain)
                if gain(best) > gain(own[n]) + 1e-9:
                    own[n], moving = best, True
                size[own[n]] += degree[n]
        if all(own[n] == n for n in own):
            return community
        community = {n: own[c] for n, c in community.items()}
        merged = Counter()
        for a, b, w in graph:
            merged[tuple(sorted((own[a], own[b])))] += w
        graph = [(a, b, w) for (a, b), w in merged.items()]


def _check(links, community):
    assert set(community) == {n for a, b, _ in links for n in (a, b)}
    reached = {n: n for n in community}
    changed = True
    while changed:
        changed = False
        for a, b, _ in links:
            if community[a] == community[b] and reached[a] != reached[b]:
                reached[a] = reached[b] = min(reached[a], reached[b])
                changed = True
    assert reached == community  # connected inside, and named by the smallest
    assert _modularity(links, community) >= 0.95 * _modularity(links, _louvain(links))


def test_cliques_with_few_links_between(spark):
    links = [(f"{g}{i}", f"{g}{j}", 3) for g in "abcd" for i in range(5) for j in range(i + 1, 5)]
    links += [("a0", "b0", 1), ("b1", "c1", 1), ("c2", "d2", 1), ("x", "y", 1)]
    find = lambda rows: {r.node: r.community for r in communities(spark.createDataFrame(rows, "a string, b string, weight long")).collect()}
    found = find(links)
    assert found == {n: "x" if n in "xy" else n[0] + "0" for n in found}
    assert find(links[::-1]) == found
    _check(links, found)


def test_nodes_do_not_pass_through_the_driver(spark, monkeypatch):
    plans, stored = [], module._stored
    monkeypatch.setattr(module, "_stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    communities(spark.createDataFrame([("a", "b", 2), ("b", "c", 1)], "a string, b string, weight long")).collect()
    joins = [line for plan in plans for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("_part" in line for line in joins)  # row counts of partitions, for numbering


def test_no_links(spark):
    assert communities(spark.createDataFrame([], "a string, b string, weight long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products(spark, data_root, folder):
    pairs = jobs.products_bought_together(spark, f"{data_root}/{folder}").collect()
    rows = jobs.product_communities(spark, f"{data_root}/{folder}").collect()
    sizes = Counter(r.community_id for r in rows)
    assert all(r.community_size == sizes[r.community_id] for r in rows)
    _check([(p.product_a, p.product_b, p.orders_together) for p in pairs], {r.product_id: r.community_id for r in rows})
