"""Matching in time: earlier ratings, clicks before purchases and visits."""

import datetime as dt

import pytest
from conftest import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from agora.operators import review_log
from agora.sources import read_table

ONCE = {"availableNow": True}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_earlier_ratings_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = review_log.ratings_before_review(read_table(spark, data_dir, "review_log"), partitions=7)
    assert_matches_sql(found, review_log.RATINGS_BEFORE_REVIEW_SQL, data_dir)


def test_later_entries_change_no_earlier_row(spark, sf001):
    log = read_table(spark, sf001, "review_log")
    cut = F.col("reviewed_at") <= F.lit("2019-01-01").cast("timestamp")
    whole = review_log.ratings_before_review(log).where(cut)
    assert rows_of(whole) == rows_of(review_log.ratings_before_review(log.where(cut)))


def _lots(df, column, parts, folder):
    """Write ``df`` in lots, in the order of ``column``, and run after each what is yielded."""
    cuts = df.select(F.expr(f"percentile_approx({column}, array({', '.join(str(i / parts) for i in range(1, parts))}))")).first()[0]
    for low, high in zip([None, *cuts], [*cuts, None]):
        lot = df.where((F.lit(low is None) | (F.col(column) > F.lit(low))) & (F.lit(high is None) | (F.col(column) <= F.lit(high))))
        lot.write.mode("append").parquet(folder)
        yield
