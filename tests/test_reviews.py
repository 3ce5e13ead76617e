"""Business and review operators."""

import pytest
from conftest import assert_matches_sql
from pyspark.sql import functions as F

from agora.functions.format import shortest_double_text
from agora.operators import reviews as rv
from agora.sources import load_businesses, load_reviews, parse_delimited, read_table

# Made-up directory and review lines for the test.
BUSINESSES = [
    ("b1", "1 Elm St Stanford, CA", "List(Food, Diner (New))"),
    ("b1", "1 Elm St Stanford, CA", "List(Food, Diner (New))"),
    ("b2", "2 Oak St stanford, CA", "List(Food, Books, Mags)"),
    ("b3", "3 Ash St Stanford, CA", "List()"),
    ("b4", "4 Fir St Austin, TX", "List(Bars)"),
    ("b5", "5 Cut St Austin, TX", None),
    ("b6", None, "List(Bars)"),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0),
    ("r2", "u1", "b1", 5.0),
    ("r3", "u2", "b1", 2.0),
    ("r4", "u1", "b3", 5.0),
    ("r5", "u3", "b2", 5.0),
    ("r6", "u3", "b9", 5.0),
    ("r7", None, "b1", 1.0),
    ("r8", "u4", "b1", None),
]


@pytest.fixture()
def tables(spark):
    b = spark.createDataFrame(BUSINESSES, "business_id string, address string, categories string")
    r = spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars double")
    return b, load_businesses(b), r, load_reviews(r)


def test_validation(tables):
    raw_b, b, raw_r, r = tables
    assert b.count() == 5 and r.count() == 6


def test_reviewers_and_averages(tables):
    _, b, _, r = tables
    assert sorted(tuple(x) for x in rv.reviewers_at_place(b, r).collect()) == [("u1", 5.0), ("u2", 2.0)]
    avg = dict(tuple(x) for x in rv.business_average_rating(r).collect())
    assert avg == {"b1": 3.5, "b2": 5.0, "b3": 5.0, "b9": 5.0}


def test_top_businesses_and_report(tables):
    _, b, _, r = tables
    top = rv.top_rated_businesses(b, r, k=2).collect()
    assert [(x.position, x.business_id) for x in top] == [(1, "b3"), (2, "b2")]
    lines = [x.line for x in rv.top_businesses_report(rv.top_rated_businesses(b, r, k=3)).orderBy("position").collect()]
    assert lines[2] == "b1\t 1 Elm St Stanford, CA\t\t List(Food, Diner (New))\t\t\t 3.5"


def test_categories(tables):
    _, b, _, _ = tables
    counts = dict(tuple(x) for x in rv.category_counts(b).collect())
    assert counts == {"Food": 2, "Bars": 1, "Books": 1, "Diner (New)": 1, "Mags": 1}
    top = [(x.position, x.category) for x in rv.top_categories(b, k=2).collect()]
    assert top == [(1, "Food"), (2, "Mags")]
    cut = {x.category for x in rv.business_categories(b, strip_trailing_paren=True).collect()}
    assert "Diner (New" in cut


def test_shortest_double_text(spark):
    values = [5.0, 3.5, 11 / 3, 0.1 + 0.2, 1 / 7, 2.0 / 3.0, 123456.789]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(shortest_double_text(F.col("x")).alias("s"), "x")
    for row in df.collect():
        assert row.s == repr(row.x)


SQL_CASES = {
    "load_businesses": (lambda b, r, rb, rr: b, rv.LOAD_BUSINESSES_SQL),
    "load_reviews": (lambda b, r, rb, rr: r, rv.LOAD_REVIEWS_SQL),
    "distinct_businesses": (lambda b, r, rb, rr: rv.distinct_businesses(b), rv.DISTINCT_BUSINESSES_SQL),
    "triples": (lambda b, r, rb, rr: rv.distinct_review_triples(r), rv.DISTINCT_REVIEW_TRIPLES_SQL),
    "average": (lambda b, r, rb, rr: rv.business_average_rating(r), rv.BUSINESS_AVERAGE_RATING_SQL),
    "at_address": (lambda b, r, rb, rr: rv.businesses_at_address(b), rv.BUSINESSES_AT_ADDRESS_SQL),
    "reviewers_at_place": (lambda b, r, rb, rr: rv.reviewers_at_place(b, r), rv.REVIEWERS_AT_PLACE_SQL),
    "rated": (lambda b, r, rb, rr: rv.rated_businesses(b, r), rv.RATED_BUSINESSES_SQL),
    "top_rated": (lambda b, r, rb, rr: rv.top_rated_businesses(b, r), rv.TOP_RATED_BUSINESSES_SQL),
    "report": (lambda b, r, rb, rr: rv.top_businesses_report(rv.top_rated_businesses(b, r)), rv.TOP_BUSINESSES_REPORT_SQL),
    "categories": (lambda b, r, rb, rr: rv.business_categories(b), rv.BUSINESS_CATEGORIES_SQL),
    "category_counts": (lambda b, r, rb, rr: rv.category_counts(b), rv.CATEGORY_COUNTS_SQL),
    "top_categories": (lambda b, r, rb, rr: rv.top_categories(b), rv.TOP_CATEGORIES_SQL),
    "category_average": (lambda b, r, rb, rr: rv.category_average_rating(b, r), rv.CATEGORY_AVERAGE_RATING_SQL),
    "state_summary": (lambda b, r, rb, rr: rv.state_rating_summary(b, r), rv.STATE_RATING_SUMMARY_SQL),
    "top_per_category": (lambda b, r, rb, rr: rv.top_businesses_per_category(b, r), rv.TOP_BUSINESSES_PER_CATEGORY_SQL),
    "reviewer_stats": (lambda b, r, rb, rr: rv.reviewer_stats(r), rv.REVIEWER_STATS_SQL),
    "orphans": (lambda b, r, rb, rr: rv.orphan_reviews(r, rb), rv.ORPHAN_REVIEWS_SQL),
    "conflicts": (lambda b, r, rb, rr: rv.conflicting_review_ids(rr), rv.CONFLICTING_REVIEW_IDS_SQL),
    "bias": (lambda b, r, rb, rr: rv.reviewer_bias(r), rv.REVIEWER_BIAS_SQL),
    "category_pairs": (lambda b, r, rb, rr: rv.category_pairs(b), rv.CATEGORY_PAIRS_SQL),
    "star_histogram": (lambda b, r, rb, rr: rv.business_star_histogram(r), rv.BUSINESS_STAR_HISTOGRAM_SQL),
    "triple_ratings": (lambda b, r, rb, rr: rv.business_triple_ratings(r), rv.BUSINESS_TRIPLE_RATINGS_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, case, which):
    data_dir = request.getfixturevalue(which)
    rb, rr = read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "reviews")
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(load_businesses(rb), load_reviews(rr), rb, rr), sql, data_dir)


def test_approximate_aggregates(spark, sf001):
    r = load_reviews(read_table(spark, sf001, "reviews"))
    approx = {x.business_id: x.reviewers for x in rv.approx_distinct_reviewers(r).collect()}
    exact = {x.business_id: x.n for x in r.groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = sorted(abs(approx[k] - exact[k]) / exact[k] for k in exact)
    assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.10


def test_approximate_median_rank(spark, sf001):
    b = load_businesses(read_table(spark, sf001, "businesses"))
    r = load_reviews(read_table(spark, sf001, "reviews"))
    members = rv.category_membership(b).join(rv.distinct_review_triples(r), "business_id")
    stars = {}
    for row in members.select("category", "stars").collect():
        stars.setdefault(row.category, []).append(row.stars)
    got = {x.category: (x.triples, x.median_stars) for x in rv.approx_category_star_median(b, r).collect()}
    assert set(got) == set(stars)
    for category, values in stars.items():
        values.sort()
        n = len(values)
        triples, median = got[category]
        assert triples == n
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_parse_delimited_edge_cases(spark):
    # Made-up raw review lines: extra fields, a short line, a bad number, an empty line.
    raw = spark.createDataFrame(
        [("r1::u1::b1::4.0::extra",), ("r2::u2",), ("r3::u3::b3::x",), ("",), ("r5::u5::b5::5",)], "value string"
    )
    rows = parse_delimited(raw, ["review_id", "user_id", "business_id", "stars"], ["string", "string", "string", "double"])
    got = sorted((tuple(r) for r in rows.collect()), key=repr)
    assert got == sorted(
        [("r1", "u1", "b1", 4.0), ("r2", "u2", None, None), ("r3", "u3", "b3", None), ("", None, None, None), ("r5", "u5", "b5", 5.0)],
        key=repr,
    )
    assert load_reviews(rows).count() == 2
