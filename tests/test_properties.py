"""Property tests on random friend lists: results equal plain-Python set arithmetic."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agora.operators import graph as g
from agora.operators import graph_algorithms as ga
from agora.sources import listed_edges

TOKENS = st.one_of(st.integers(1, 12).map(str), st.sampled_from(["", " 3 ", "x", "007"]))
LINES = st.lists(
    st.tuples(st.integers(1, 12), st.one_of(st.none(), st.lists(TOKENS, max_size=8).map(",".join))),
    max_size=25,
)


def _python_lists(lines):
    lists = {}
    for user, text in lines:
        if text is None:
            continue
        for tok in text.split(","):
            tok = tok.strip(" \t")
            if tok.isdigit():
                lists.setdefault(user, set()).add(int(tok))
    return lists


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_mutual_friends_match_set_arithmetic(spark, lines):
    df = spark.createDataFrame(lines, "user_id bigint, friend_ids string")
    got = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friend_lists(listed_edges(df)).collect()}
    lists = _python_lists(lines)
    want = {}
    for u, fs in lists.items():
        for f in fs:
            if f == u:
                continue
            a, b = min(u, f), max(u, f)
            both = a in lists.get(b, set()) and b in lists.get(a, set())
            want[(a, b)] = sorted(lists[a] & lists[b]) if both else []
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_triangles_sum_to_three_times_the_count(spark, lines):
    df = spark.createDataFrame(lines, "user_id bigint, friend_ids string")
    pairs = g.friend_pairs(listed_edges(df))
    edges = {(r.user_a, r.user_b) for r in pairs.collect()}
    nodes = sorted({v for e in edges for v in e})
    triangles = sum(
        1
        for a, b, c in itertools.combinations(nodes, 3)
        if (a, b) in edges and (a, c) in edges and (b, c) in edges
    )
    per_node = {r.user_id: r.triangles for r in ga.triangle_counts(pairs).collect()}
    assert set(per_node) == set(nodes)
    assert sum(per_node.values()) == 3 * triangles
