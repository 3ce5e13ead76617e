"""Reviews over time and similar reviewers: hand-worked cases and the reference SQL."""

import datetime as dt
import itertools

import pytest
from conftest import assert_matches_sql, rows_of

from agora.operators import review_log as rl
from agora.sources import load_businesses, read_table

LOG = "entry_no bigint, review_id string, user_id string, business_id string, stars double, reviewed_at timestamp"


def at(year, month, day=15):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


@pytest.fixture()
def log(spark):
    # Made-up entries: a repeat in a later month, one logged late, and missing values.
    rows = [
        (1, "r1", "ann", "b1", 4.0, at(2020, 2)),
        (2, "r2", "ann", "b1", 4.0, at(2020, 1, 31)),
        (3, "r3", "bo", "b1", 2.0, at(2020, 1)),
        (4, "r4", "bo", "b2", 5.0, at(2021, 1)),
        (5, "r5", None, "b1", 1.0, at(2020, 1)),
        (6, "r6", "cy", "b1", None, at(2020, 3)),
        (7, "r7", "cy", "b1", 3.0, None),
    ]
    return spark.createDataFrame(rows, LOG)


def test_trend_counts_a_rating_in_its_first_month(spark, log):
    businesses = spark.createDataFrame(
        [("b1", "x, CA", "List(Food, Bars, Food)"), ("b2", "y, CA", "List()")], "business_id string, address string, categories string"
    )
    january = dt.date(2020, 1, 1)
    assert rows_of(rl.category_rating_trend(businesses, log)) == [("Bars", january, 2, 3.0), ("Food", january, 2, 3.0)]


def test_retention_by_hand(log):
    first, march = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert rows_of(rl.reviewer_retention(log)) == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 12, 1, 0.5), (march, 0, 1, 1.0)]


def test_months_are_utc_in_any_session_time_zone(spark, log):
    want = rows_of(rl.reviewer_retention(log))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert rows_of(rl.reviewer_retention(log)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_time_queries_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    log = read_table(spark, data_dir, "review_log")
    businesses = load_businesses(read_table(spark, data_dir, "businesses"))
    assert_matches_sql(rl.category_rating_trend(businesses, log), rl.CATEGORY_RATING_TREND_SQL, data_dir)
    assert_matches_sql(rl.reviewer_retention(log), rl.REVIEWER_RETENTION_SQL, data_dir)
