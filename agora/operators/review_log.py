"""Reviews over time: rating trends, how long reviewers stay, and what was known before.

Inputs are rows of the review log, which carry the time a review was written. Entries can
be logged late and more than once, so every result depends on the set of reviews only, not
on the order or number of their rows. Months are calendar months in UTC, whatever the
session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.dates import utc_month
from agora.operators.reviews import VALID_ROWS_CTE, category_membership
from agora.runtime import cut_lineage

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

CATEGORY_RATING_TREND_SQL = f"""
WITH {VALID_ROWS_CTE},
first_given AS (
  SELECT business_id, user_id, stars, min(reviewed_at) AS given_at FROM review_log
  WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL AND reviewed_at IS NOT NULL
  GROUP BY ALL
)
SELECT category, CAST(date_trunc('month', given_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS ratings, avg(stars) AS avg_stars
FROM first_given JOIN membership USING (business_id) GROUP BY 1, 2
"""

REVIEWER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', reviewed_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM review_log WHERE user_id IS NOT NULL AND reviewed_at IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS reviewers, count(*) / any_value(size) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

RATINGS_BEFORE_REVIEW_SQL = """
WITH written AS (
  SELECT DISTINCT review_id, user_id, business_id, stars, reviewed_at FROM review_log
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars IS NOT NULL AND reviewed_at IS NOT NULL
),
given AS (SELECT business_id, user_id, stars, min(reviewed_at) AS given_at FROM written GROUP BY ALL)
SELECT w.*, count(g.stars) AS earlier_ratings, avg(g.stars) AS earlier_avg
FROM written w LEFT JOIN given g ON g.business_id = w.business_id AND g.given_at < w.reviewed_at
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Operators


def category_rating_trend(businesses: DataFrame, review_log: DataFrame) -> DataFrame:
    """``(category, month, ratings, avg_stars)`` over ratings with no missing column.

    A user's identical ratings of a business count once, in the month of the earliest.
    Ratings are summed per business and month before the join with the categories, so a
    business with a large share of the reviews brings one row per month to it.
    """
    known = review_log.dropna(subset=["business_id", "user_id", "stars", "reviewed_at"])
    given = known.groupBy("business_id", "user_id", "stars").agg(utc_month(F.min("reviewed_at")).alias("month"))
    monthly = given.groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    return (
        monthly.join(category_membership(businesses), "business_id")
        .groupBy("category", "month")
        .agg(F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("avg_stars"))
    )


def reviewer_retention(review_log: DataFrame) -> DataFrame:
    """``(cohort_month, months_later, reviewers, share)``: how many of the reviewers whose
    first review fell in a month wrote one in each later month.

    A reviewer is reduced to distinct months first, so the windows see at most one row per
    reviewer and month, and then one per pair of months.
    """
    known = review_log.dropna(subset=["user_id", "reviewed_at"])
    active = known.select("user_id", utc_month("reviewed_at").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month")
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = (
        active.select("month", cohort)
        .select("cohort_month", later)
        .groupBy("cohort_month", "months_later")
        .agg(F.count(F.lit(1)).alias("reviewers"))
    )
    started = F.max(F.when(F.col("months_later") == 0, F.col("reviewers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("reviewers") / started)


def ratings_before_review(review_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each review with the number and mean of its business's earlier ratings.

    Returns the distinct complete reviews with ``earlier_ratings`` and ``earlier_avg`` over
    ratings written strictly before them; a user's identical ratings of a business count
    once, from the earliest on.  ``earlier_avg`` is null where there are none.

    Reviews and ratings are merged in the order of business and time and summed up as they
    pass, so no review meets the ratings before it one by one.  Ranges of that order go to
    ``partitions`` tasks (by default as many as shuffles use), so a business with a large
    share of the reviews is split over several; each range then adds the sums of its first
    business from the ranges before.
    """
    columns = ["review_id", "user_id", "business_id", "stars", "reviewed_at"]
    reviews = review_log.select(*columns).dropna().distinct()
    given = reviews.groupBy("business_id", "user_id", "stars").agg(F.min("reviewed_at").alias("reviewed_at"))
    given = given.groupBy("business_id", "reviewed_at").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    merged = reviews.unionByName(given, allowMissingColumns=True)
    ranges = partitions or int(review_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(merged.repartitionByRange(ranges, "business_id", "reviewed_at")).withColumn("range", F.spark_partition_id())

    sums = ranged.groupBy("business_id", "range").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    ranges_before = Window.partitionBy("business_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("business_id", "range", *[F.sum(c).over(ranges_before).alias(f"{c}_before") for c in ("n", "total")])
    # a range continues at most one business of the ranges before it
    carried = F.broadcast(carried.where(F.col("n_before").isNotNull()))

    earlier = Window.partitionBy("range", "business_id").orderBy(F.unix_micros("reviewed_at")).rangeBetween(Window.unboundedPreceding, -1)
    passed = ranged.select("*", *[F.sum(c).over(earlier).alias(f"{c}_here") for c in ("n", "total")])
    known = passed.where(F.col("review_id").isNotNull()).join(carried, ["business_id", "range"], "left")
    n, total = (F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_here", F.lit(0)) for c in ("n", "total"))
    return known.select(*columns, n.cast("bigint").alias("earlier_ratings"), F.try_divide(total, n).alias("earlier_avg"))
