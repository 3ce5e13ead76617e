"""Graph algorithms against plain-Python versions on a random graph with a hub."""

import collections
import random

import pytest
from conftest import assert_matches_sql

from agora.operators import graph as g
from agora.operators import graph_algorithms as ga
from agora.sources import listed_edges, read_table


def _random_lists(seed=3, users=60):
    rnd = random.Random(seed)
    lists = collections.defaultdict(set)
    for u in range(1, users + 1):
        for _ in range(rnd.randint(0, 6)):
            lists[u].add(rnd.randint(1, users + 10))
    lists[1] |= set(range(2, users + 1))  # a hub listing everyone
    for u in range(70, 76):  # a clique of identical friend sets, plus a lone component
        lists[u] |= set(range(70, 76)) - {u}
    lists[90] = {91}
    lists[5].add(5)  # self-listing
    return {u: s for u, s in lists.items()}


@pytest.fixture(scope="module")
def graph(spark):
    lists = _random_lists()
    rows = [(u, ",".join(str(f) for f in sorted(fs))) for u, fs in lists.items()]
    edges = listed_edges(spark.createDataFrame(rows, "user_id bigint, friend_ids string"))
    nbrs = collections.defaultdict(set)
    for u, fs in lists.items():
        for f in fs:
            if f != u:
                nbrs[u].add(f)
                nbrs[f].add(u)
    return lists, nbrs, edges, g.friend_pairs(edges)


def test_triangles_and_clustering(graph):
    lists, nbrs, edges, pairs = graph
    got = {r.user_id: (r.degree, r.triangles, r.coefficient) for r in ga.clustering_coefficients(pairs).collect()}
    for v, ns in nbrs.items():
        t = sum(1 for a in ns for b in ns if a < b and b in nbrs[a])
        d = len(ns)
        coef = 2 * t / (d * (d - 1)) if d >= 2 else None
        assert got[v][:2] == (d, t)
        assert (got[v][2] is None and coef is None) or abs(got[v][2] - coef) < 1e-12
    assert sum(x[1] for x in got.values()) % 3 == 0


def test_clustering_works_out_pairs_and_degrees_once(spark, scratch, monkeypatch):
    lines = [(1, "2,3,4"), (2, "3,1,1"), (1, "2,3,4"), (3, None), (4, ""), (5, "5"), (None, "1,2"), (6, " x,7")]
    spark.createDataFrame(lines, "user_id bigint, friend_ids string").write.parquet(f"{scratch}/lists")
    counted = []
    count = ga.graph_degrees
    monkeypatch.setattr(ga, "graph_degrees", lambda pairs: counted.append(pairs) or count(pairs))
    lists = spark.read.parquet(f"{scratch}/lists")
    found = ga.clustering_coefficients(g.friend_pairs(listed_edges(lists)))
    assert {r.user_id: tuple(r)[1:] for r in found.collect()} == {
        1: (3, 1, 1 / 3), 2: (2, 1, 1.0), 3: (2, 1, 1.0), 4: (1, 0, None), 6: (1, 0, None), 7: (1, 0, None),
    }
    assert len(counted) == 1
    for df in (found, *counted):
        assert not set(df.inputFiles()) & set(lists.inputFiles())
    assert ga.clustering_coefficients(g.friend_pairs(listed_edges(lists.limit(0)))).collect() == []


def test_connected_components(graph, spark):
    lists, nbrs, edges, pairs = graph
    got = {r.user_id: r.component_id for r in ga.connected_components(pairs, edges.select("user_id").distinct()).collect()}
    seen, want = set(), {}
    for start in sorted(set(nbrs) | set(lists)):
        if start in seen:
            continue
        comp, stack = set(), [start]
        while stack:
            v = stack.pop()
            if v not in comp:
                comp.add(v)
                stack.extend(nbrs.get(v, ()))
        seen |= comp
        for v in comp:
            want[v] = min(comp)
    assert got == want


def test_label_propagation(graph):
    lists, nbrs, edges, pairs = graph
    labels = {v: v for v in nbrs}
    for _ in range(5):
        nxt = {}
        for v in nbrs:
            c = collections.Counter(labels[u] for u in nbrs[v])
            top = max(c.values())
            nxt[v] = min(lab for lab, k in c.items() if k == top)
        labels = nxt
    assert {r.user_id: r.label for r in ga.label_propagation(pairs, 5).collect()} == labels


def test_core_numbers(graph):
    lists, nbrs, edges, pairs = graph
    deg = {v: len(ns) for v, ns in nbrs.items()}
    alive, core, k = set(nbrs), {}, 0
    while alive:
        k = max(k, min(deg[v] for v in alive))
        stack = [v for v in alive if deg[v] <= k]
        while stack:
            v = stack.pop()
            if v in alive:
                alive.discard(v)
                core[v] = k
                for u in nbrs[v]:
                    if u in alive:
                        deg[u] -= 1
                        if deg[u] <= k:
                            stack.append(u)
    assert {r.user_id: r.core for r in ga.core_numbers(pairs).collect()} == core


def test_hop_distances(graph):
    lists, nbrs, edges, pairs = graph
    dist, frontier = {10: 0}, [10]
    while frontier:
        nxt = []
        for v in frontier:
            for u in nbrs[v]:
                if u not in dist:
                    dist[u] = dist[v] + 1
                    nxt.append(u)
        frontier = nxt
    assert {r.user_id: r.hops for r in ga.hop_distances(pairs, 10).collect()} == dist
    outside = ga.hop_distances(pairs, 123456).collect()
    assert [(r.user_id, r.hops) for r in outside] == [(123456, 0)]


def test_pagerank(graph):
    lists, nbrs, edges, pairs = graph
    nodes = set(lists) | {f for fs in lists.values() for f in fs}
    out = {v: [f for f in lists.get(v, ()) if f != v] for v in nodes}
    n = len(nodes)
    rank = {v: 1 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if not out[v])
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for v in nodes:
            for f in out[v]:
                nxt[f] += 0.85 * rank[v] / len(out[v])
        rank = nxt
    got = {r.user_id: r.rank for r in ga.pagerank(edges).collect()}
    assert set(got) == nodes
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[v] - rank[v]) / rank[v] for v in nodes) < 1e-3


def test_two_hop_reach_estimate(graph):
    lists, nbrs, edges, pairs = graph
    got = {r.user_id: r.reach for r in ga.approx_two_hop_reach(pairs).collect()}
    errors = []
    for v, ns in nbrs.items():
        reach = set(ns)
        for u in ns:
            reach |= nbrs[u]
        reach.discard(v)
        errors.append(abs(got[v] - len(reach)) / len(reach))
    errors.sort()
    assert errors[int(0.95 * len(errors))] <= 0.05
    assert errors[-1] <= 0.10


def test_two_hop_reach_is_close_without_hubs_and_holds_next_to_them(spark):
    rng = random.Random(6)
    ring = {(i, (i + rng.randrange(1, 1500)) % 1500) for i in range(1500) for _ in range(9)}
    star = {(2000, 2001 + i) for i in range(400)} | {(2001 + i, 2002 + i) for i in range(300)}
    edges = {(min(e), max(e)) for e in ring | star}
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    exact = {v: len(set().union(ns, *(around[n] for n in ns)) - {v}) for v, ns in around.items()}
    found = {r.user_id: r.reach for r in ga.approx_two_hop_reach(spark.createDataFrame(sorted(edges), "user_a long, user_b long")).collect()}
    assert set(found) == set(exact)
    errors = {v: abs(found[v] - n) / n for v, n in exact.items()}
    assert max(errors.values()) <= 0.1
    assert max(e for v, e in errors.items() if v < 2000 and len(around[v]) >= 10) < 0.02


def test_similar_users(graph):
    lists, nbrs, edges, pairs = graph
    got = {(r.user_a, r.user_b): r.similarity for r in ga.similar_users(edges).collect()}
    eligible = [u for u, fs in lists.items() if len(fs) >= 5]
    truth = {}
    for i, a in enumerate(eligible):
        for b in eligible[i + 1:]:
            j = len(lists[a] & lists[b]) / len(lists[a] | lists[b])
            truth[(min(a, b), max(a, b))] = j
    for pair, sim in got.items():
        assert truth[pair] >= 0.4
        assert abs(sim - truth[pair]) <= 0.1
    strong = [p for p, j in truth.items() if j >= 0.6]
    assert strong, "the graph has similar users"
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


SQL_CASES = {
    "triangles": (ga.triangle_counts, ga.TRIANGLE_COUNTS_SQL),
    "clustering": (ga.clustering_coefficients, ga.CLUSTERING_COEFFICIENTS_SQL),
    "hops": (lambda p: ga.hop_distances(p, 10), ga.FRIEND_HOP_DISTANCES_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
def test_matches_duckdb_sql(spark, sf001, case):
    pairs = g.friend_pairs(listed_edges(read_table(spark, sf001, "friend_lists")))
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(pairs), sql, sf001)


def test_components_match_duckdb_sql(spark, odd):
    edges = listed_edges(read_table(spark, odd, "friend_lists"))
    result = ga.connected_components(g.friend_pairs(edges), edges.select("user_id").distinct())
    assert_matches_sql(result, ga.CONNECTED_COMPONENTS_SQL, odd)


def test_similar_users_on_odd_table(spark, odd):
    edges = listed_edges(read_table(spark, odd, "friend_lists"))
    lists = {}
    for r in edges.collect():
        lists.setdefault(r.user_id, set()).add(r.friend_id)
    eligible = sorted(u for u, fs in lists.items() if len(fs) >= 5)
    truth = {}
    for i, a in enumerate(eligible):
        for b in eligible[i + 1:]:
            shared = len(lists[a] & lists[b])
            if shared:
                truth[(a, b)] = shared / len(lists[a] | lists[b])
    got = {(r.user_a, r.user_b): r.similarity for r in ga.similar_users(edges).collect()}
    assert all(truth.get(p, 0) >= 0.4 and abs(s - truth[p]) <= 0.1 for p, s in got.items())
    strong = [p for p, j in truth.items() if j >= 0.6]
    assert strong and sum(p in got for p in strong) >= 0.9 * len(strong)


def test_core_numbers_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id AS user_a", "id + 1 AS user_b")
    assert {r.core for r in ga.core_numbers(chain).collect()} == {1}


def test_edges_stay_in_place_when_joined(spark):
    from agora.operators.graph_algorithms import partitioned_edges

    edges = partitioned_edges(spark.range(1000).selectExpr("id % 50 AS src", "id AS dst"), "src")
    state = spark.range(50).selectExpr("id AS src", "id AS label").hint("shuffle_hash")
    plan = edges.join(state, "src")._jdf.queryExecution().executedPlan().toString()
    above_edges = plan.split("InMemoryRelation")[0]
    edges.unpersist()
    assert "InMemoryTableScan" in above_edges and "Exchange" not in above_edges
