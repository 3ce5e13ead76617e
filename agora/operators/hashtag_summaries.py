"""Hashtags of any span of days, answered from small daily summaries.

A summary has a day's number of posts and its tags with their numbers of posts, without the
tags in less than a quarter of a percent of the day's posts.  Summaries add up: over any
days, a tag's share is never too high, and too low by less than that quarter of a percent.
As posts carry few tags, a summary has some thousand entries at most, however many posts
the day has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import hashtags, select_text
from agora.operators.posts import first_arrivals

LEAST_SHARE = 0.0025

#: A tag is reported from this share on: all tags with 1% are, and none with less than this.
REPORTED_SHARE = 0.0075


def write_daily_summaries(posts: DataFrame, path: str) -> None:
    """Write ``(day, posts, tags)``, a row for each UTC day of ``created_at``, to a new folder.

    Each post counts once, as its first arrival, on the day it was written.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int")).alias("day")
    tagged = first_arrivals(posts).select(day, F.array_distinct(hashtags(select_text())).alias("tags"))
    # a null tag stands for the post itself, so one pass counts posts and tags
    counts = tagged.select("day", F.explode(F.concat(F.array(F.lit(None).cast("string")), "tags")).alias("tag"))
    counts = counts.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.where(F.col("tag").isNull()).select("day", F.col("n").alias("posts"))
    common = counts.where(F.col("tag").isNotNull()).join(totals, "day").where(F.col("n") >= LEAST_SHARE * F.col("posts"))
    lists = common.groupBy("day").agg(F.collect_list(F.struct("tag", "n")).alias("tags"))
    totals.join(lists, "day", "left").write.parquet(path)


def rising_hashtags(spark: SparkSession, path: str, earlier: tuple[str, str], later: tuple[str, str]) -> DataFrame:
    """``(tag, earlier_share, later_share, rise)`` from the summaries in ``path``.

    Spans are first and last day, both included.  A tag's share of a span is that of the
    posts that use it, 0 in a span without posts.  Tags with a share of 1% of the later span
    are all there, those with less than 0.75% are not.
    """
    days = spark.read.parquet(path)
    within = lambda span: F.col("day").between(*(F.lit(d).cast("date") for d in span))
    total = lambda span: days.where(within(span)).agg(F.coalesce(F.sum("posts"), F.lit(0))).scalar()
    used = days.where(within(earlier) | within(later)).select("day", F.inline("tags"))

    def share(span: tuple[str, str]) -> Column:
        return F.coalesce(F.try_divide(F.sum(F.when(within(span), F.col("n")).otherwise(0)), total(span)), F.lit(0.0))

    shares = used.groupBy("tag").agg(share(earlier).alias("earlier_share"), share(later).alias("later_share"))
    return shares.where(F.col("later_share") >= REPORTED_SHARE).withColumn("rise", F.col("later_share") - F.col("earlier_share"))
