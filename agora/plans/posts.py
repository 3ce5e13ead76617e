"""Post queries over the ``posts`` and ``lexicon`` tables, batch and streaming.

The streaming queries run their stream over everything available
(``availableNow``) into a new folder under the checkpoint folder and return the
resulting table, so their output can be compared with the batch queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.functions.sentiment import lexicon_map
from agora.operators import hashtag_summaries, post_search
from agora.operators import posts as po
from agora.runtime import scratch_path
from agora.sources import read_table
from agora.streaming import jobs
from agora.streaming.sources import read_changelog, read_table_stream

RUN_ONCE = {"availableNow": True}
FIRST_WEEK, SECOND_WEEK = ("2023-03-01", "2023-03-07"), ("2023-03-08", "2023-03-14")
SEARCHED_PHRASES = ("the news", "corona update", "good news")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _lexicon(spark: SparkSession, data_dir: str):
    return lexicon_map(read_table(spark, data_dir, "lexicon"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.clean_messages(po.select_posts(_posts(spark, data_dir)))


def select_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original posts on #corona with their selected text."""
    return po.select_posts(_posts(spark, data_dir))


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected post texts with non-ASCII characters removed."""
    return _clean(spark, data_dir)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label of each cleaned message."""
    return po.label_sentiment(_clean(spark, data_dir), _lexicon(spark, data_dir))


def tag_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic tag of each cleaned message."""
    return po.tag_topic(_clean(spark, data_dir))


def sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked posts per topic tag and sentiment."""
    return po.sentiment_by_tag(po.labelled_messages(_clean(spark, data_dir), _lexicon(spark, data_dir)))


def post_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing each lower-cased word."""
    return po.post_token_index(_posts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and uses per hashtag."""
    return po.hashtag_counts(_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts using each pair of hashtags together."""
    return po.hashtag_pairs(_posts(spark, data_dir))


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used by at least 1% of posts."""
    return po.approx_heavy_hashtags(_posts(spark, data_dir))


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts arriving over an hour behind the stream's event time."""
    return po.late_posts(po.first_arrivals(_posts(spark, data_dir)))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery delay."""
    return po.delivery_delay_quantiles(po.first_arrivals(_posts(spark, data_dir)))


def trending_hashtags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three hashtags per hour, computed over the whole table."""
    return po.trending_hashtags(po.first_arrivals(_posts(spark, data_dir)))


def _first_arrivals(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The post stream with each post once."""
    return jobs.follow_first_arrivals(read_table_stream(spark, data_dir, "posts"), f"{out}/first-arrivals", RUN_ONCE)[0]


def publish_tracked_posts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Messages published for tracked posts, read back from a file-backed topic."""
    out = scratch_path(spark, "tweets-topic")
    firsts = _first_arrivals(spark, data_dir, out)
    query = jobs.publish_tracked_posts(firsts, f"{out}/_checkpoint", fmt=fmt, path=f"{out}/data", trigger=RUN_ONCE)
    query.awaitTermination()
    return spark.read.format(fmt).load(f"{out}/data")


def dedup_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every post, from the post stream."""
    out = scratch_path(spark, "first-arrivals")
    query = jobs.dedup_posts(read_table_stream(spark, data_dir, "posts"), f"{out}/_checkpoint", f"{out}/data", trigger=RUN_ONCE)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def sentiment_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked posts per ten-minute window, tag and sentiment, from the post stream."""
    out = scratch_path(spark, "sentiment-windows")
    firsts = _first_arrivals(spark, data_dir, out)
    query = jobs.sentiment_window_counts(firsts, _lexicon(spark, data_dir), f"{out}/_checkpoint", f"{out}/log", trigger=RUN_ONCE)
    query.awaitTermination()
    return read_changelog(spark, f"{out}/log", ["window_start", "hashTag", "sentiment"])


def trending_hashtags_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three hashtags per event-time hour, from the post stream."""
    out = scratch_path(spark, "hashtag-windows")
    query = jobs.hashtag_window_counts(_first_arrivals(spark, data_dir, out), f"{out}/_checkpoint", f"{out}/log", trigger=RUN_ONCE)
    query.awaitTermination()
    return po.top_tags_per_window(read_changelog(spark, f"{out}/log", ["window_start", "tag"]))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best posts for three phrases, from an index built first."""
    index = scratch_path(spark, "post-index")
    post_search.write_post_index(_posts(spark, data_dir), index)
    return post_search.search_posts(spark, index, list(SEARCHED_PHRASES))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hashtags of two weeks compare, from daily summaries written first."""
    days = scratch_path(spark, "hashtag-days")
    hashtag_summaries.write_daily_summaries(_posts(spark, data_dir), days)
    return hashtag_summaries.rising_hashtags(spark, days, FIRST_WEEK, SECOND_WEEK)
