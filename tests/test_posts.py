"""Post selection, cleaning, sentiment, topics, hashtags and arrival analysis."""

import re

import pytest
from conftest import assert_matches_sql
from pyspark.sql import functions as F

from agora.functions import sentiment as sent
from agora.functions.sentiment import lexicon_map
from agora.operators import posts as po
from agora.sources import read_table

# The fixed lexicon used by the small cases; the values are made up for the test.
TEST_LEXICON = [("good", 2.0), ("great", 3.0), ("bad", -2.0), ("awful", -3.0)]


def rule_by_rule_score(message: str, lexicon: dict) -> float:
    """The scoring rules written out word by word, as a plain-Python check."""
    words = message.split()
    keys = [re.sub(r"^[^A-Za-z0-9']+|[^A-Za-z0-9']+$", "", w).lower() for w in words]
    mixed = re.search("[a-z]", message) is not None
    but = keys.index("but") if "but" in keys else None
    total = 0.0
    for i, (word, key) in enumerate(zip(words, keys)):
        if key not in lexicon:
            continue
        v = lexicon[key]
        sign = 1 if v > 0 else -1
        letters = re.sub("[^A-Za-z]", "", word)
        if len(letters) >= 2 and letters.isupper() and mixed:
            v = sign * (abs(v) + sent.CAPS_BOOST)
        prev = keys[i - 1] if i else None
        if prev in sent.BOOSTERS:
            v = sign * (abs(v) + sent.DEGREE_STEP)
        elif prev in sent.DAMPENERS:
            v = sign * max(abs(v) - sent.DEGREE_STEP, 0.0)
        if any(k in sent.NEGATORS for k in keys[max(0, i - 3):i]):
            v *= sent.NEGATION_FACTOR
        if but is not None and i < but:
            v *= sent.BEFORE_BUT
        elif but is not None and i > but:
            v *= sent.AFTER_BUT
        total += v
    return round(total, 4)


def rule_by_rule_label(message: str, lexicon: dict) -> str:
    s = rule_by_rule_score(message, lexicon)
    return "positive" if s > 0 else "negative" if s < 0 else "neutral"


def _with_arrival(df):
    """Posts written at a fixed time and received in id order, one second apart."""
    created = F.lit("2023-03-01 00:00:00").cast("timestamp")
    return df.withColumn("created_at", created).withColumn(
        "received_at", created + F.make_interval(secs=F.col("post_id").cast("int"))
    )


@pytest.fixture()
def lexicon(spark):
    return lexicon_map(spark.createDataFrame(TEST_LEXICON, "token string, valence double"))


def test_small_cases(spark, lexicon):
    rows = [
        (1, "#Trump news is good", "#Trump news is good", "positive", "#trump"),
        (2, "café news is not good", "caf news is not good", "negative", "#corona"),
        (3, "trumpet news is out", "trumpet news is out", "neutral", "#trump"),
        (4, "great but bad", "great but bad", "negative", "#corona"),
        (5, "😀", "", "neutral", "#corona"),
        (6, "so GOOD", "so GOOD", "positive", "#corona"),
        (7, "never  really  awful!", "never  really  awful!", "positive", "#corona"),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "post_id bigint, text string")
    got = {r.post_id: (r.message, r.sentiment, r.hashTag) for r in po.labelled_messages(po.clean_messages(df), lexicon).collect()}
    assert got == {r[0]: r[2:] for r in rows}


def test_sentiment_matches_word_by_word_rules(spark, sf001, odd):
    for data_dir in (sf001, odd):
        lex_df = read_table(spark, data_dir, "lexicon")
        lex = {r.token: r.valence for r in lex_df.collect()}
        posts = read_table(spark, data_dir, "posts")
        labelled = po.label_sentiment(po.clean_messages(po.select_posts(posts)), lexicon_map(lex_df)).collect()
        assert labelled
        for r in labelled:
            assert r.sentiment == rule_by_rule_label(r.message, lex), r.message


def test_selection_rules(spark):
    rows = [
        (1, False, "we #corona now", None),
        (2, False, "we #CORONA", None),
        (3, False, "we #corona!", None),
        (4, True, "RT @x: #corona", None),
        (5, False, "short text", "long text with #Corona inside"),
        (5, False, "short text", "long text with #Corona inside"),
    ]
    df = _with_arrival(spark.createDataFrame(rows, "post_id bigint, is_retweet boolean, text string, full_text string"))
    got = {r.post_id: r.text for r in po.select_posts(df).collect()}
    assert got == {1: "we #corona now", 2: "we #CORONA", 5: "long text with #Corona inside"}


def test_first_arrival_alone_decides(spark):
    # Made-up copies that differ: only the earlier of each pair counts.
    rows = [
        (1, False, "no term", 1), (1, False, "we #corona", 2),
        (2, False, "we #corona", 1), (2, False, "no term", 2),
        (3, True, "we #corona", 1), (3, False, "we #corona", 2),
    ]
    df = spark.createDataFrame(rows, "post_id bigint, is_retweet boolean, text string, received_at int")
    got = po.select_posts(df.withColumn("full_text", F.lit(None).cast("string"))).collect()
    assert [tuple(r) for r in got] == [(2, "we #corona")]


def test_hashtags(spark):
    rows = [(1, False, "#Corona! and #corona #a_b1 # #", None), (2, True, "x #Corona", None)]
    df = _with_arrival(spark.createDataFrame(rows, "post_id bigint, is_retweet boolean, text string, full_text string"))
    got = {r.tag: (r.posts, r.uses) for r in po.hashtag_counts(df).collect()}
    assert got == {"#corona": (2, 3), "#a_b1": (1, 1)}


def test_delay_quantiles(spark, sf001):
    firsts = po.first_arrivals(read_table(spark, sf001, "posts"))
    delays = sorted(
        (r.received_at - r.created_at).total_seconds() for r in firsts.select("created_at", "received_at").collect()
    )
    n = len(delays)
    for r in po.delivery_delay_quantiles(firsts).collect():
        rank = delays.index(r.delay_seconds) + 1 if r.delay_seconds in delays else None
        assert rank is not None
        target = -(-r.quantile * n // 1)
        last_rank = n - delays[::-1].index(r.delay_seconds)
        assert min(abs(rank - target), abs(last_rank - target)) <= 0.005 * n + 1 or rank <= target <= last_rank


SQL_CASES = {
    "select_posts": (lambda p: po.select_posts(p), po.SELECT_POSTS_SQL),
    "clean_messages": (lambda p: po.clean_messages(po.select_posts(p)), po.CLEAN_MESSAGES_SQL),
    "tag_topic": (lambda p: po.tag_topic(po.clean_messages(po.select_posts(p))), po.TAG_TOPIC_SQL),
    "token_index": (lambda p: po.post_token_index(p), po.POST_TOKEN_INDEX_SQL),
    "hashtag_counts": (lambda p: po.hashtag_counts(p), po.HASHTAG_COUNTS_SQL),
    "heavy_hashtags": (lambda p: po.approx_heavy_hashtags(p), po.APPROX_HEAVY_HASHTAGS_SQL),
    "hashtag_pairs": (lambda p: po.hashtag_pairs(p), po.HASHTAG_PAIRS_SQL),
    "trending": (lambda p: po.trending_hashtags(po.first_arrivals(p)), po.TRENDING_HASHTAGS_WINDOW_SQL),
    "late_posts": (lambda p: po.late_posts(po.first_arrivals(p)), po.LATE_POSTS_SQL),
    "first_arrivals": (lambda p: po.first_arrivals(p), po.DEDUP_POSTS_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, case, which):
    data_dir = request.getfixturevalue(which)
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(read_table(spark, data_dir, "posts")), sql, data_dir)
