"""Adjusted ratings and dense groups against exact solutions, and the erasure of users."""

import collections
import math
import random

import numpy as np
import pytest
from conftest import assert_matches_sql, rows_of

from agora.operators import erasure
from agora.operators.adjusted_ratings import adjusted_ratings
from agora.operators.review_groups import densest_group
from agora.plans.jobs import main
from agora.sources import load_reviews, read_table

REVIEW = "review_id string, user_id string, business_id string, stars double"


def exact_ratings(rows):
    """The least-squares problem as one dense system over all businesses and reviewers."""
    triples = sorted({(b, u, s) for _, u, b, s in rows})
    businesses, users = (sorted({t[i] for t in triples}) for i in (0, 1))
    at_b, at_u = {b: i for i, b in enumerate(businesses)}, {u: len(businesses) + i for i, u in enumerate(users)}
    mean = sum(s for *_, s in triples) / len(triples)
    system, off = 5.0 * np.eye(len(at_b) + len(at_u)), np.zeros(len(at_b) + len(at_u))
    for b, u, s in triples:
        both = [at_b[b], at_u[u]]
        system[np.ix_(both, both)] += 1
        off[both] += s - mean
    effects = np.linalg.solve(system, off)
    counts = collections.Counter(b for b, *_ in triples)
    return {b: (counts[b], mean + effects[at_b[b]]) for b in businesses}


def made_up_reviews(rng, users, businesses, n):
    return [("r", f"u{int(users * rng.random() ** 2)}", f"b{int(businesses * rng.random() ** 3)}", float(rng.randint(1, 5))) for _ in range(n)]


@pytest.mark.parametrize("which", ["made up", "sf001", "odd"])
def test_adjusted_ratings_match_the_dense_system(spark, request, which):
    if which == "made up":
        reviews = spark.createDataFrame(made_up_reviews(random.Random(1), 60, 12, 3000), REVIEW)
    else:
        reviews = load_reviews(read_table(spark, request.getfixturevalue(which), "reviews"))
    exact = exact_ratings([tuple(r) for r in reviews.collect()])
    found = adjusted_ratings(reviews.unionByName(reviews)).collect()
    assert len(found) == len(exact)
    for r in found:
        ratings, stars = exact[r.business_id]
        assert r.ratings == ratings and abs(r.adjusted_stars - stars) < 0.001


def test_adjusted_ratings_without_differences(spark):
    same = [("r1", "ann", "b1", 4.0), ("r2", "bo", "b2", 4.0)]
    assert rows_of(adjusted_ratings(spark.createDataFrame(same, REVIEW))) == [("b1", 1, 4.0), ("b2", 1, 4.0)]
    assert adjusted_ratings(spark.createDataFrame([], REVIEW)).count() == 0


def density(links, members):
    popular = collections.Counter(b for _, b in links)
    inside = [(u, b) for u, b in links if ("reviewer", u) in members and ("business", b) in members]
    return sum(1 / math.log(5 + popular[b]) for _, b in inside) / len(members), inside


def check_group(reviews, least):
    links = {(r.user_id, r.business_id) for r in reviews.collect()}
    found = {(r.kind, r.id): r.links for r in densest_group(reviews).collect()}
    value, inside = density(links, found)
    counts = collections.Counter(m for u, b in inside for m in (("reviewer", u), ("business", b)))
    assert found == dict(counts)
    assert value >= least
    return found


def test_densest_group_of_few_members(spark):
    """Compared with every possible group of up to 12 members."""
    rng = random.Random(3)
    for n in (1, 12, 25):
        # one id is a reviewer's and a business's
        rows = [("r", rng.choice("abcdef"), rng.choice("fghijk"), 3.0) for _ in range(n)]
        reviews = spark.createDataFrame(rows, REVIEW)
        links = {(u, b) for _, u, b, _ in rows}
        everyone = sorted({("reviewer", u) for u, _ in links} | {("business", b) for _, b in links})
        groups = ({m for i, m in enumerate(everyone) if chosen >> i & 1} for chosen in range(1, 2 ** len(everyone)))
        check_group(reviews, 0.9 * max(density(links, group)[0] for group in groups))
    assert densest_group(spark.createDataFrame([], REVIEW)).collect() == []


def test_densest_group_finds_bought_reviews(spark):
    """30 made-up accounts that all review the same 20 businesses, among others' reviews."""
    rows = made_up_reviews(random.Random(5), 900, 300, 4000)
    bought = [("r", f"fake{u}", f"paid{b}", 5.0) for u in range(30) for b in range(20)]
    found = check_group(spark.createDataFrame(rows + bought, REVIEW), 0)
    assert {("reviewer", f"fake{u}") for u in range(30)} | {("business", f"paid{b}") for b in range(20)} <= set(found)


def test_erasure_keeps_all_else(spark):
    lists = [(1, "50,2, 50 ,,x,2"), (1, "50,2, 50 ,,x,2"), (2, None), (3, "50"), (4, ""), (50, "1"), (5, "500,050,+50,50")]
    friends = spark.createDataFrame(lists, "user_id bigint, friend_ids string")
    requests = spark.createDataFrame([(50,), (50,), (7,)], "user_id bigint")
    want = sorted([(1, "2,,x,2")] * 2 + [(2, None), (3, ""), (4, ""), (5, "500,+50")], key=repr)
    once = erasure.without_friends(friends, requests)
    assert rows_of(once) == want == rows_of(erasure.without_friends(once, requests))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erasure_job(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    spark.range(0, 1_000_000, 50).withColumnRenamed("id", "user_id").write.parquet(f"{scratch}/requests")
    main(["erase-users", f"{data_dir}/friend_lists.parquet", f"{data_dir}/profile_lines.parquet", f"{scratch}/requests", f"{scratch}/out"])
    assert_matches_sql(spark.read.parquet(f"{scratch}/out/friend_lists"), erasure.ERASE_EVERY_50TH_SQL, data_dir)

    def stays(line):
        owner = line.split(",")[0].strip(" \t")
        return not (owner.isascii() and owner.isdigit() and int(owner) % 50 == 0)

    lines = read_table(spark, data_dir, "profile_lines").orderBy("line_no").collect()
    written = [r.value for r in spark.read.text(f"{scratch}/out/user_lines").collect()]
    assert sorted(written) == sorted(r.line for r in lines if stays(r.line))
