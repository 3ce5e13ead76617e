"""Streaming jobs over the post and review feeds.

Every job takes a streaming DataFrame and a checkpoint folder and returns a started
``StreamingQuery``.  Per-post work reuses the column expressions of
``agora.operators.posts``, so stream and table results agree.  Where copies of a post
must not count again, a job reads a stream of first arrivals.  Windowed and running
aggregations use Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.sentiment import with_sentiment
from agora.functions.text import hashtags, select_text, strip_non_ascii
from agora.operators.posts import TRACKED_TERM, first_arrivals, mentions_term, topic_tag, tracked_posts
from agora.sources.parse import load_reviews
from agora.streaming.sources import changelog_writer, topic_writer

DEFAULT_TRIGGER = {"processingTime": "20 seconds"}


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def dedup_posts(posts: DataFrame, checkpoint: str, path: str, fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Append each post once, as its earliest-received copy; later copies add nothing.

    Each micro-batch keeps the earliest copy per id and appends those that the output does
    not hold yet, so no state is kept, and a batch that runs again after a failure adds only
    what is missing.  Of the output, only the ids between the batch's smallest and largest
    are looked up; as ids grow with time, file statistics skip nearly all older files.
    """
    schema = posts.schema

    def append_new(batch: DataFrame, _: int) -> None:
        span = batch.agg(F.min("post_id").alias("low"), F.max("post_id").alias("high")).first()
        if span.low is None:
            return
        written = batch.sparkSession.read.format(fmt).schema(schema).load(path).select("post_id")
        near = written.where(F.col("post_id").between(span.low, span.high))
        first_arrivals(batch).join(near, "post_id", "left_anti").select(*schema.names).write.format(fmt).mode("append").save(path)

    posts.sparkSession.createDataFrame([], schema).write.format(fmt).mode("ignore").save(path)
    return _start(posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_new), trigger)


def follow_first_arrivals(posts: DataFrame, folder: str, trigger: dict | None = None) -> tuple[DataFrame, StreamingQuery]:
    """A stream that holds each post once, as its first arrival, and the query that feeds it.

    `dedup_posts` keeps its table and checkpoint under ``folder``; the stream reads that
    table, so a restart with the same folder goes on where it stopped.  With an
    ``availableNow`` trigger the table is complete when this returns.
    """
    query = dedup_posts(posts, f"{folder}/checkpoint", f"{folder}/posts", trigger=trigger)
    if trigger and trigger.get("availableNow"):
        query.awaitTermination()
    # by default a file much older than the newest one would be passed over
    firsts = posts.sparkSession.readStream.schema(posts.schema).option("maxFileAge", "36500d").parquet(f"{folder}/posts")
    return firsts, query


def publish_tracked_posts(
    firsts: DataFrame,
    checkpoint: str,
    term: str = TRACKED_TERM,
    topic: str = "tweets",
    fmt: str = "kafka",
    path: str | None = None,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Publish the text of every original post on ``term`` to ``topic``, keyed by post id.

    ``firsts`` holds each post once (see `follow_first_arrivals`), so a redelivered post
    publishes nothing new and this query keeps no state.  The extended text is used when
    present.
    """
    messages = tracked_posts(firsts, term).select(
        F.lit(topic).alias("topic"),
        F.col("post_id").cast("string").cast("binary").alias("key"),
        F.encode("text", "UTF-8").alias("value"),
    )
    return _start(topic_writer(messages, checkpoint, fmt, path, **options), trigger)


def message_documents(messages: DataFrame, lexicon: Column) -> DataFrame:
    """``(post_id, message, sentiment, hashTag)`` from ``(key, value)`` messages: the key is
    the decimal post id, the value the UTF-8 text, cleaned to ASCII before labelling."""
    text = strip_non_ascii(F.col("value").cast("string"))
    docs = messages.select(F.col("key").cast("string").cast("bigint").alias("post_id"), text.alias("message"))
    return with_sentiment(docs, "message", lexicon).withColumn("hashTag", topic_tag(F.col("message")))


def sentiment_documents(
    messages: DataFrame,
    lexicon: Column,
    checkpoint: str,
    fmt: str = "json",
    path: str | None = None,
    index: str = "hash_tags_sentiment_analysis",
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Append one labelled document per message, in micro-batches (20 seconds by default).

    ``fmt="json"`` writes JSON files under ``path``; a search-index connector format
    (for example ``"es"`` when its package is on the classpath) writes to ``index``.
    Labelling is stateless, and the checkpoint makes the sink exactly-once.
    """
    docs = message_documents(messages, lexicon)
    writer = docs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format(fmt)
    writer = writer.option("path", path) if path else writer.option("es.resource", index)
    return _start(writer.options(**options), trigger)


def sentiment_window_counts(
    firsts: DataFrame,
    lexicon: Column,
    checkpoint: str,
    path: str,
    term: str = TRACKED_TERM,
    window: str = "10 minutes",
    lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Counts of tracked posts per ``(window_start, hashTag, sentiment)`` in tumbling
    event-time windows, written as a changelog.

    ``firsts`` holds each post once (see `follow_first_arrivals`).  The watermark trails the
    largest ``created_at`` seen by ``lateness``; posts behind it are dropped, and the state
    of closed windows is freed as it advances.
    """
    text = select_text()
    kept = (
        firsts.withWatermark("created_at", lateness)
        .where(~F.col("is_retweet") & mentions_term(text, term))
        .select("created_at", strip_non_ascii(text).alias("message"))
    )
    labelled = with_sentiment(kept, "message", lexicon).select(
        "created_at", "sentiment", topic_tag(F.col("message")).alias("hashTag")
    )
    counts = labelled.groupBy(F.window("created_at", window).start.alias("window_start"), "hashTag", "sentiment").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return _start(changelog_writer(counts, checkpoint, path), trigger)


def hashtag_window_counts(firsts: DataFrame, checkpoint: str, path: str, window: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Posts per ``(window_start, tag)`` over a stream that holds each post once (see
    `follow_first_arrivals`), however late a post arrives, written as a changelog."""
    tags = firsts.select(
        F.window("created_at", window).start.alias("window_start"),
        F.explode(F.array_distinct(hashtags(select_text()))).alias("tag"),
    )
    counts = tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("posts"))
    return _start(changelog_writer(counts, checkpoint, path), trigger)


def running_business_ratings(reviews: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Running ``(business_id, triples, avg_stars)`` over distinct triples of valid reviews;
    each micro-batch's updated rows are appended to a changelog."""
    triples = load_reviews(reviews).select("business_id", "user_id", "stars").dropDuplicates()
    agg = triples.groupBy("business_id").agg(F.count(F.lit(1)).alias("triples"), F.avg("stars").alias("avg_stars"))
    return _start(changelog_writer(agg, checkpoint, path), trigger)
