"""Streaming jobs: results equal the batch operators, and restarts add nothing."""

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from agora.functions.ids import parse_id
from agora.sources import read_table
from agora.functions.hashing import md5_bucket
from agora.operators import posts as po
from agora.operators import reviews as rv
from agora.sources import load_reviews, read_table
from agora.streaming import jobs
from agora.streaming.rating_table import committed_versions, merge_reviews, read_ratings

ONCE = {"availableNow": True}


def _drop(spark, df, folder, part):
    df.write.mode("overwrite").parquet(f"{folder}/drop={part}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def _firsts(posts_stream, folder):
    return jobs.follow_first_arrivals(posts_stream, folder, ONCE)[0]


@pytest.fixture()
def posts(spark, sf001):
    return read_table(spark, sf001, "posts")


def test_publish_restart_and_incremental_input(spark, posts, scratch):
    src = f"{scratch}/in"
    cut = posts.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = posts.where(F.unix_micros("received_at") <= cut)
    _drop(spark, early, src, 1)
    out, ck = f"{scratch}/topic", f"{scratch}/ck"
    jobs.publish_tracked_posts(_firsts(_stream(spark, src, posts.schema), f"{scratch}/firsts"), ck, fmt="parquet", path=out, trigger=ONCE).awaitTermination()
    first = spark.read.parquet(out).count()
    jobs.publish_tracked_posts(_firsts(_stream(spark, src, posts.schema), f"{scratch}/firsts"), ck, fmt="parquet", path=out, trigger=ONCE).awaitTermination()
    assert spark.read.parquet(out).count() == first
    _drop(spark, posts.where(F.unix_micros("received_at") > cut), src, 2)
    jobs.publish_tracked_posts(_firsts(_stream(spark, src, posts.schema), f"{scratch}/firsts"), ck, fmt="parquet", path=out, trigger=ONCE).awaitTermination()
    topic = spark.read.parquet(out)
    got = topic.select(F.col("key").cast("string").cast("bigint").alias("post_id"), F.col("value").cast("string").alias("text"))
    assert rows_of(got) == rows_of(po.select_posts(posts))
    assert {r.topic for r in topic.select("topic").distinct().collect()} == {"tweets"}


def test_rating_table_upserts_are_idempotent(spark, sf001, scratch):
    reviews = read_table(spark, sf001, "reviews")
    batch = md5_bucket(F.col("review_id"), 4)
    table = f"{scratch}/table"
    for b in (0, 1, 2, 3):
        merge_reviews(spark, table, reviews.where(batch == b))
    before = rows_of(read_ratings(spark, table))
    merge_reviews(spark, table, reviews.where(batch == 3))
    assert committed_versions(spark, table) == [0, 1, 2, 3, 4]
    assert rows_of(read_ratings(spark, table)) == before
    assert before == rows_of(rv.business_triple_ratings(load_reviews(reviews)))
    partial = rows_of(read_ratings(spark, table, version=1))
    assert partial == rows_of(rv.business_triple_ratings(load_reviews(reviews.where(batch <= 1))))


def test_rating_table_ignores_an_interrupted_merge(spark, sf001, scratch):
    reviews = read_table(spark, sf001, "reviews")
    batch = md5_bucket(F.col("review_id"), 2)
    table = f"{scratch}/table"
    merge_reviews(spark, table, reviews.where(batch == 0))
    # A merge that died after writing its new triples but before its snapshot.
    load_reviews(reviews.where(batch == 1)).select("business_id", "user_id", "stars").distinct().write.parquet(
        f"{table}/triples/version=1"
    )
    assert committed_versions(spark, table) == [0]
    assert merge_reviews(spark, table, reviews.where(batch == 1)) == 1
    assert rows_of(read_ratings(spark, table)) == rows_of(rv.business_triple_ratings(load_reviews(reviews)))


def test_ids_with_a_line_break_are_invalid(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(parse_id("a"), parse_id("b")).first()
    assert tuple(row) == (None, 12)
