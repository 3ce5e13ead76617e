"""Trusses, centrality and walks against plain-Python versions."""

import collections
import random

import pytest

from agora.operators import graph_closeness as gc
from agora.operators.graph import friend_pairs
from agora.sources import listed_edges, read_table


def neighbours(pairs):
    around = collections.defaultdict(set)
    for a, b in pairs:
        around[a].add(b)
        around[b].add(a)
    return around


def plain_trusses(pairs):
    """Take away edges with too few triangles, for one k after the other."""
    around, left, out, k = neighbours(pairs), set(pairs), {}, 2
    while left:
        weak = [(a, b) for a, b in left if len(around[a] & around[b]) < k - 1]
        for a, b in weak:
            out[a, b] = k
            left.remove((a, b))
            around[a].remove(b)
            around[b].remove(a)
        k += not weak
    return out


def distances(around, source):
    hops, line = {source: 0}, collections.deque([source])
    while line:
        at = line.popleft()
        for near in around[at]:
            if near not in hops:
                hops[near] = hops[at] + 1
                line.append(near)
    return hops


def visited_share(around, source, steps=200):
    share, total = {source: 1.0}, collections.Counter()
    for _ in range(steps):
        moved = collections.Counter({source: 0.15})
        for node, part in share.items():
            for near in around[node]:
                moved[near] += 0.85 * part / len(around[node])
        share = moved
    total.update(share)
    return total


def graphs():
    rng = random.Random(4)
    groups = [(20 * g + i, 20 * g + j) for g in range(4) for i in range(14) for j in range(i) if rng.random() < 0.25 + 0.2 * g]
    chain = [(i, i + 1) for i in range(500, 525)]
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(30)]
    return sorted({(min(p), max(p)) for p in groups + chain + links if p[0] != p[1]})


@pytest.fixture(scope="module")
def feed_pairs(spark, sf001):
    return friend_pairs(listed_edges(read_table(spark, sf001, "friend_lists"))).persist()


def made_up(spark):
    return spark.createDataFrame(graphs(), "user_a long, user_b long")


def test_trusses(spark, feed_pairs):
    for pairs in (made_up(spark), feed_pairs):
        found = {(r.user_a, r.user_b): r.truss for r in gc.truss_numbers(pairs).collect()}
        assert found == plain_trusses([tuple(r) for r in pairs.select("user_a", "user_b").collect()])
    assert gc.truss_numbers(made_up(spark).limit(0)).collect() == []


def test_trusses_leave_the_lists_of_triangles_in_place(spark, monkeypatch):
    written = []
    write = gc.materialize
    monkeypatch.setattr(gc, "materialize", lambda df, name: written.append(name) or write(df, name))
    assert {(r.user_a, r.user_b): r.truss for r in gc.truss_numbers(made_up(spark)).collect()} == plain_trusses(graphs())
    assert len(written) <= 3
    monkeypatch.setattr(gc, "ROUNDS_IN_PLACE", 2)
    assert {(r.user_a, r.user_b): r.truss for r in gc.truss_numbers(made_up(spark)).collect()} == plain_trusses(graphs())


def test_trusses_take_few_jobs_for_a_round(spark):
    def jobs_and_rounds(users):
        rng = random.Random(4)
        pairs = [(i, j) for j in range(users) for i in range(j) if rng.random() < 0.7]
        spark.sparkContext.setJobGroup(f"trusses of {users}", "")
        found = gc.truss_numbers(spark.createDataFrame(pairs, "user_a long, user_b long"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {(r.user_a, r.user_b): r.truss for r in found.collect()} == plain_trusses(pairs)
        written = {f.rpartition("/")[0] for f in found.inputFiles() if "/trusses-" in f}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trusses of {users}")), len(written)

    (few, short), (many, long) = jobs_and_rounds(6), jobs_and_rounds(12)
    assert long > short
    # one pass over the lists, one to send what is lost and one to put the new lists in place
    assert many - few <= 4 * (long - short)


def test_centrality(spark, feed_pairs):
    for pairs in (made_up(spark), feed_pairs):
        around = neighbours([tuple(r) for r in pairs.select("user_a", "user_b").collect()])
        found = {r.user_id: r.centrality for r in gc.harmonic_centrality(pairs).collect()}
        assert set(found) == set(around)
        errors = []
        for node, value in found.items():
            exact = sum(1 / h for h in distances(around, node).values() if h)
            errors.append(abs(value - exact) / exact)
        assert max(errors) < 0.2 and sorted(errors)[int(0.95 * len(errors))] < 0.1


def test_centrality_of_small_groups_is_exact_and_large_ones_take_more_draws(spark, monkeypatch):
    around = neighbours(graphs())
    exact = {node: sum(1 / h for h in distances(around, node).values() if h) for node in around}
    found = {r.user_id: r.centrality for r in gc.harmonic_centrality(made_up(spark)).collect()}
    assert found == pytest.approx(exact, rel=1e-9)
    monkeypatch.setattr(gc, "STARTS", 64)
    wheel = [(0, i) for i in range(1, 200)] + [(i, i + 200) for i in range(1, 200)]
    around = neighbours(wheel)
    found = {r.user_id: r.centrality for r in gc.harmonic_centrality(spark.createDataFrame(wheel, "user_a long, user_b long")).collect()}
    assert found == pytest.approx({node: sum(1 / h for h in distances(around, node).values() if h) for node in around}, rel=0.15)


def test_walks(spark, feed_pairs):
    for pairs, users in ((made_up(spark), [3, 45, 500, 999]), (feed_pairs, [10, 20, 50, 150])):
        around = neighbours([tuple(r) for r in pairs.select("user_a", "user_b").collect()])
        found = collections.defaultdict(list)
        for r in sorted(gc.suggest_by_walks(pairs, users, 10).collect()):
            found[r.user_id].append(r.candidate_id)
            assert r.position == len(found[r.user_id])
        assert set(found) == {u for u in users if u in around}
        for user, suggested in found.items():
            share = visited_share(around, user)
            others = {n: s for n, s in share.items() if n != user and n not in around[user]}
            assert set(suggested) <= set(others) and len(set(suggested)) == len(suggested) == min(10, len(others))
            assert sum(others[n] for n in suggested) >= 0.9 * sum(sorted(others.values())[-10:])


def test_walks_end_once_they_are_spread_evenly(spark, monkeypatch):
    rounds = []
    write = gc.materialize
    monkeypatch.setattr(gc, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    rng = random.Random(5)
    pairs = sorted({(a, b) for a in range(60) for b in range(a + 1, 60) if rng.random() < 0.4})
    assert gc.suggest_by_walks(spark.createDataFrame(pairs, "user_a long, user_b long"), [3], 5).count() == 5
    assert rounds.count("walks") < 15


def test_widest_reach(spark, feed_pairs):
    for pairs in (made_up(spark), feed_pairs):
        around = neighbours([tuple(r) for r in pairs.select("user_a", "user_b").collect()])
        missing, want = set(around), []
        while missing and len(want) < 10:
            gain, user = max((len((around[u] | {u}) & missing), -u) for u in around)
            missing -= around[-user] | {-user}
            want.append((len(want) + 1, -user, gain, len(around) - len(missing)))
        assert [tuple(r) for r in gc.widest_reach(pairs).orderBy("position").collect()] == want
    two = spark.createDataFrame([(1, 2)], "user_a long, user_b long")
    assert [tuple(r) for r in gc.widest_reach(two).collect()] == [(1, 1, 2, 2)]
    assert gc.widest_reach(two.limit(0)).collect() == []
