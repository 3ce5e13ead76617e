"""Friend-graph parsing, pairs and mutual friends."""

import pytest
from conftest import assert_matches_sql, rows_of

from agora.operators import graph as g
from agora.sources import listed_edges, load_adjacency, read_table
from agora.sources.parse import parse_adjacency_lines

# A small graph with the awkward cases: a self-listing (10), a one-way listing
# (10 lists 2, 2 does not list 10), an empty list (5), a listed id without a line (99),
# a null list (7) and junk tokens (8).
LINES = [
    (1, "2,3,4,10"),
    (2, "1,3,4"),
    (3, "1,2"),
    (4, "1,2"),
    (10, "1,2,10"),
    (5, ""),
    (6, "99"),
    (7, None),
    (8, " x ,,99999999999999999999,-3"),
]


@pytest.fixture()
def edges(spark):
    return listed_edges(spark.createDataFrame(LINES, "user_id bigint, friend_ids string"))


def test_load_adjacency_drops_junk_and_merges_lines(spark):
    rows = LINES + [(2, " 12\t,3"), (3, "1,2")]
    adj = load_adjacency(spark.createDataFrame(rows, "user_id bigint, friend_ids string"))
    got = {r.user_id: r.friends for r in adj.collect()}
    assert got == {1: [2, 3, 4, 10], 2: [1, 3, 4, 12], 3: [1, 2], 4: [1, 2], 10: [1, 2, 10], 6: [99]}


def test_mutual_friend_lists_small_graph(edges):
    got = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friend_lists(edges).collect()}
    assert got == {
        (1, 2): [3, 4],
        (1, 3): [2],
        (1, 4): [2],
        (2, 3): [1],
        (2, 4): [1],
        (1, 10): [2, 10],
        (2, 10): [],
        (6, 99): [],
    }


def test_counts_are_sorted_and_top_pairs_keep_ties(edges):
    counts = [tuple(r) for r in g.mutual_friend_counts(edges).collect()]
    assert counts == sorted(counts, key=lambda r: (r[2], r[0], r[1]))
    assert sorted(tuple(r) for r in g.top_mutual_pairs(edges).collect()) == [(1, 2, 2), (1, 10, 2)]


def test_top_pairs_when_everything_is_zero(spark):
    e = listed_edges(spark.createDataFrame([(1, "2"), (3, "4")], "user_id bigint, friend_ids string"))
    assert sorted(tuple(r) for r in g.top_mutual_pairs(e).collect()) == [(1, 2, 0), (3, 4, 0)]
    empty = listed_edges(spark.createDataFrame([(1, "")], "user_id bigint, friend_ids string"))
    assert g.top_mutual_pairs(empty).count() == 0


def test_audits(edges):
    assert sorted(tuple(r) for r in g.one_way_friendships(edges).collect()) == [(10, 2)]
    assert sorted(tuple(r) for r in g.dangling_friend_ids(edges).collect()) == [(99, 1)]
    hist = dict(tuple(r) for r in g.mutual_friend_count_histogram(edges).collect())
    assert hist == {2: 2, 1: 4, 0: 2}
    assert sum(hist.values()) == g.friend_pairs(edges).count()


def test_parse_adjacency_text_lines(spark):
    raw = spark.createDataFrame([("1\t2,3",), ("2",), ("garbage",), ("4\t",)], "value string")
    got = sorted((r.user_id, r.friend_ids) for r in parse_adjacency_lines(raw).collect())
    assert got == [(1, "2,3"), (2, None), (4, "")]


def test_result_does_not_depend_on_partitioning(edges):
    a = rows_of(g.mutual_friend_lists(edges))
    b = rows_of(g.mutual_friend_lists(edges.repartition(7)))
    assert a == b


SQL_CASES = {
    "load_adjacency": (lambda e, fl: load_adjacency(fl), g.LOAD_ADJACENCY_SQL),
    "friend_pairs": (lambda e, fl: g.friend_pairs(e), g.FRIEND_PAIRS_SQL),
    "mutual_friend_lists": (lambda e, fl: g.mutual_friend_lists(e), g.MUTUAL_FRIEND_LISTS_SQL),
    "mutual_friend_counts": (lambda e, fl: g.mutual_friend_counts(e), g.MUTUAL_FRIEND_COUNTS_SQL),
    "top_mutual_pairs": (lambda e, fl: g.top_mutual_pairs(e), g.TOP_MUTUAL_PAIRS_SQL),
    "histogram": (lambda e, fl: g.mutual_friend_count_histogram(e), g.MUTUAL_FRIEND_COUNT_HISTOGRAM_SQL),
    "degrees": (lambda e, fl: g.friend_degree_distribution(e), g.FRIEND_DEGREE_DISTRIBUTION_SQL),
    "one_way": (lambda e, fl: g.one_way_friendships(e), g.ONE_WAY_FRIENDSHIPS_SQL),
    "people_you_may_know": (lambda e, fl: g.people_you_may_know(e), g.PEOPLE_YOU_MAY_KNOW_SQL),
    "dangling": (lambda e, fl: g.dangling_friend_ids(e), g.DANGLING_FRIEND_IDS_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, case, which):
    data_dir = request.getfixturevalue(which)
    fl = read_table(spark, data_dir, "friend_lists")
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(listed_edges(fl), fl), sql, data_dir)


def test_sort_counts_orders_ties_by_key(spark):
    from agora.operators.ordering import sort_counts

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 10), ("d", 1)], "k string, n bigint")
    assert [r.k for r in sort_counts(df, "n", ["k"]).collect()] == ["d", "a", "b", "c"]
    assert [r.k for r in sort_counts(df, "n", ["k"], descending=True).collect()] == ["c", "a", "b", "d"]


def test_candidates_are_ranked_in_blocks_without_a_shuffle_of_pairs(spark, sf001, monkeypatch):
    monkeypatch.setattr(g, "IDS_PER_BLOCK", 20_000)
    found = g.people_you_may_know(listed_edges(read_table(spark, sf001, "friend_lists")))
    assert_matches_sql(found, g.PEOPLE_YOU_MAY_KNOW_SQL, sf001)
