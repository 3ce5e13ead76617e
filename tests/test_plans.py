"""Physical plans: filters reach the Parquet scan, and no plan holds a Cartesian
product, a nested-loop join or a Python evaluation."""

import contextlib
import io

import pytest

from agora.plans import graph, posts, reviews, text

LAZY_QUERIES = [
    graph.mutual_friend_lists,
    graph.mutual_friend_counts,
    graph.friend_profiles,
    graph.mutual_friend_details,
    graph.max_friend_age,
    graph.triangle_counts,
    graph.approx_friends_of_friends,
    text.profile_inverted_index,
    posts.label_sentiment,
    posts.sentiment_by_tag,
    posts.post_token_index,
    posts.hashtag_pairs,
    reviews.reviewers_at_place,
    reviews.top_rated_businesses,
    reviews.category_average_rating,
    reviews.top_businesses_per_category,
    reviews.category_pairs,
    reviews.reviewer_bias,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_or_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_address_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reviews.reviewers_at_place(spark, sf001))
    assert "StringContains(address,Stanford)" in plan


def test_all_copies_of_a_post_are_read_and_only_needed_columns(spark, sf001):
    # a retweet that arrives first decides too, so no filter may drop it at the scan
    plan = _plan(posts.select_posts(spark, sf001))
    assert "EqualTo(is_retweet" not in plan
    assert "created_at" not in plan and "ReadSchema: struct<post_id:bigint,received_at:timestamp,is_retweet:boolean,text:string,full_text:string>" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reviews.business_average_rating(spark, sf001))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan
