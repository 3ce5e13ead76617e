"""Post operators: selection of tracked posts, cleaning, sentiment and topic labels,
hashtags, a word index and delivery-delay analysis.

Per-post work is a chain of column expressions (no shuffle, no Python), so the same
functions serve a table and a stream.  Counting is done with two-level aggregations
(distinct ``(key, post)`` pairs first), which stay exact and spread a very common tag
or word over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.sentiment import with_sentiment
from agora.functions.text import hashtags, select_text, strip_non_ascii, whitespace_words
from agora.runtime import cut_lineage

TRACKED_TERM = "#corona"
# Topic rule: a message mentioning the first text gets its tag; all others get the default.
TOPIC_RULES = (("trump", "#trump"),)
DEFAULT_TOPIC = "#corona"
LATENESS_SECONDS = 3600

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

SELECTED_POSTS_CTE = """
arrived AS (SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at),
selected AS (
  SELECT post_id, coalesce(full_text, text) AS text
  FROM arrived
  WHERE NOT is_retweet
    AND list_contains(list_transform(regexp_split_to_array(coalesce(full_text, text), '\\s+'), lambda w: lower(w)), '#corona')
),
cleaned AS (SELECT post_id, regexp_replace(text, '[^\\x00-\\x7F]', '', 'g') AS message FROM selected)
"""

SELECT_POSTS_SQL = f"WITH {SELECTED_POSTS_CTE} SELECT post_id, text FROM selected"
PUBLISH_TRACKED_POSTS_SQL = f"""
WITH {SELECTED_POSTS_CTE}
SELECT 'tweets' AS topic, encode(CAST(post_id AS VARCHAR)) AS key, encode(text) AS value FROM selected
"""
CLEAN_MESSAGES_SQL = f"WITH {SELECTED_POSTS_CTE} SELECT post_id, message FROM cleaned"
TAG_TOPIC_SQL = f"""
WITH {SELECTED_POSTS_CTE}
SELECT post_id, message, CASE WHEN contains(lower(message), 'trump') THEN '#trump' ELSE '#corona' END AS "hashTag"
FROM cleaned
"""

DISTINCT_POSTS_CTE = """
firsts AS (SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at),
doc AS (SELECT post_id, coalesce(full_text, text) AS text FROM firsts)
"""

DEDUP_POSTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT post_id, created_at, received_at, is_retweet, text, full_text FROM firsts
"""

POST_TOKEN_INDEX_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
words AS (
  SELECT DISTINCT post_id, lower(w) AS token
  FROM doc, unnest(regexp_split_to_array(text, '\\s+')) AS t(w)
  WHERE w <> ''
)
SELECT token, list_sort(list(post_id)) AS post_ids FROM words GROUP BY token
"""

HASHTAG_COUNTS_CTE = f"""
{DISTINCT_POSTS_CTE},
tags AS (
  SELECT post_id, lower(tag) AS tag
  FROM doc, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS t(tag)
),
tag_counts AS (SELECT tag, count(DISTINCT post_id) AS posts, count(*) AS uses FROM tags GROUP BY tag)
"""

HASHTAG_COUNTS_SQL = f"WITH {HASHTAG_COUNTS_CTE} SELECT tag, posts, uses FROM tag_counts"

APPROX_HEAVY_HASHTAGS_SQL = f"""
WITH {HASHTAG_COUNTS_CTE}
SELECT tag, posts FROM tag_counts WHERE posts >= 0.01 * (SELECT count(*) FROM firsts)
"""

HASHTAG_PAIRS_SQL = f"""
WITH {HASHTAG_COUNTS_CTE},
post_tags AS (SELECT DISTINCT post_id, tag FROM tags)
SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS posts
FROM post_tags x JOIN post_tags y ON x.post_id = y.post_id AND x.tag COLLATE "C" < y.tag COLLATE "C"
GROUP BY 1, 2
"""

TRENDING_HASHTAGS_WINDOW_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
tags AS (
  SELECT DISTINCT f.post_id, time_bucket(INTERVAL 1 HOUR, f.created_at) AS window_start, lower(t.tag) AS tag
  FROM firsts f, unnest(regexp_extract_all(coalesce(f.full_text, f.text), '#[A-Za-z0-9_]+')) AS t(tag)
),
counts AS (SELECT window_start, tag, count(*) AS posts FROM tags GROUP BY 1, 2),
ranked AS (
  SELECT window_start, tag, posts,
         row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag COLLATE "C") AS position
  FROM counts
)
SELECT window_start, CAST(position AS INTEGER) AS position, tag, posts FROM ranked WHERE position <= 3
"""

LATE_POSTS_SQL = """
WITH firsts AS (SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at),
arrivals AS (SELECT received_at, max(created_at) AS newest FROM firsts GROUP BY received_at),
fronts AS (
  SELECT received_at,
         max(newest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
  FROM arrivals
)
SELECT f.post_id, f.created_at, f.received_at,
       CAST(floor((epoch_us(x.front) - epoch_us(f.created_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM firsts f JOIN fronts x USING (received_at)
WHERE epoch_us(x.front) - epoch_us(f.created_at) > CAST(3600000000 AS BIGINT)
"""


# ---------------------------------------------------------------------------
# Operators


def mentions_term(text: Column, term: str) -> Column:
    """True when a white-space-separated word of ``text`` equals ``term``, ignoring case."""
    wanted = term.lower()
    return F.exists(whitespace_words(text), lambda w: F.lower(w) == F.lit(wanted))


def tracked_posts(posts: DataFrame, term: str = TRACKED_TERM) -> DataFrame:
    """``(post_id, text)`` of the original posts on ``term``; ``text`` is the extended text
    when present.  ``posts`` must hold each post once.  Row-local, so it runs unchanged on
    a stream."""
    text = select_text()
    return posts.where(~F.col("is_retweet") & mentions_term(text, term)).select(
        "post_id", text.alias("text")
    )


def select_posts(posts: DataFrame, term: str = TRACKED_TERM) -> DataFrame:
    """``(post_id, text)``: one row per original post carrying ``term``.

    Only a post's first arrival decides: a copy that comes later changes nothing, whether
    it carries the term or not.  Texts that are not selected stay out of the shuffle.
    """
    text = select_text()
    selected = F.when(~F.col("is_retweet") & mentions_term(text, term), text)
    firsts = posts.groupBy("post_id").agg(F.min_by(selected, F.col("received_at")).alias("text"))
    return firsts.where(F.col("text").isNotNull())


def clean_messages(selected: DataFrame) -> DataFrame:
    """``(post_id, message)``: the text with every non-ASCII character removed."""
    return selected.select("post_id", strip_non_ascii(F.col("text")).alias("message"))


def topic_tag(message: Column, rules=TOPIC_RULES, default: str = DEFAULT_TOPIC) -> Column:
    """The tag of the first rule whose text occurs in the lower-cased message, else
    ``default``."""
    lowered = F.lower(message)
    out = F.lit(default)
    for needle, tag in reversed(rules):
        out = F.when(lowered.contains(needle), tag).otherwise(out)
    return out


def label_sentiment(messages: DataFrame, lexicon: Column) -> DataFrame:
    """``(post_id, message, sentiment)`` from the lexicon map (see
    ``agora.functions.sentiment``)."""
    return with_sentiment(messages.select("post_id", "message"), "message", lexicon)


def tag_topic(messages: DataFrame, rules=TOPIC_RULES, default: str = DEFAULT_TOPIC) -> DataFrame:
    """``(post_id, message, hashTag)`` by the case-insensitive substring rules."""
    return messages.select("post_id", "message", topic_tag(F.col("message"), rules, default).alias("hashTag"))


def labelled_messages(messages: DataFrame, lexicon: Column) -> DataFrame:
    """``(post_id, message, sentiment, hashTag)``: both labels in one projection."""
    labelled = with_sentiment(messages.select("post_id", "message"), "message", lexicon)
    return labelled.withColumn("hashTag", topic_tag(F.col("message")))


def sentiment_by_tag(labelled: DataFrame) -> DataFrame:
    """``(hashTag, sentiment, posts)``: distinct posts per tag and label."""
    return labelled.groupBy("hashTag", "sentiment").agg(F.count_distinct("post_id").alias("posts"))


def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post: the copy with the earliest ``received_at``, columns unchanged."""
    cols = posts.columns
    firsts = posts.groupBy("post_id").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("p"))
    return firsts.select("p.*")


def distinct_post_texts(posts: DataFrame) -> DataFrame:
    """``(post_id, text)`` for every distinct post (its earliest received copy),
    retweets included, with the extended text when present."""
    return posts.groupBy("post_id").agg(F.min_by(select_text(), F.col("received_at")).alias("text"))


def post_token_index(posts: DataFrame) -> DataFrame:
    """``(token, post_ids)``: lower-cased words with the ascending ids of posts using them."""
    words = distinct_post_texts(posts).select(
        "post_id", F.explode(whitespace_words(F.col("text"))).alias("word")
    )
    pairs = words.select(F.lower("word").alias("token"), "post_id").distinct()
    return pairs.groupBy("token").agg(F.sort_array(F.collect_list("post_id")).alias("post_ids"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """``(post_id, tag)``: one row per hashtag occurrence in distinct posts."""
    return distinct_post_texts(posts).select("post_id", F.explode(hashtags(F.col("text"))).alias("tag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """``(tag, posts, uses)``: distinct posts and total occurrences per hashtag."""
    per_post = post_hashtags(posts).groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").cast("bigint").alias("uses")
    )


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, posts)``: distinct posts using both hashtags, ``tag_a < tag_b``.

    Pairs are formed inside each post's own set of tags, so the work is the sum of
    squared tag counts per post, which the post length bounds.
    """
    tags = post_hashtags(posts).distinct()
    a = tags.select("post_id", F.col("tag").alias("tag_a"))
    b = tags.select("post_id", F.col("tag").alias("tag_b"))
    return (
        a.join(b, "post_id")
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def approx_heavy_hashtags(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """``(tag, posts)`` for hashtags used by at least ``share`` of the distinct posts.

    Counts come from the exact two-level aggregation of ``hashtag_counts``; the total
    is a scalar subquery, so no row set is collected.
    """
    total = distinct_post_texts(posts).agg(F.count(F.lit(1))).scalar()
    counts = hashtag_counts(posts)
    return counts.where(F.col("posts") >= F.lit(share) * total).select("tag", "posts")


def trending_hashtags(posts: DataFrame, window: str = "1 hour", k: int = 3) -> DataFrame:
    """``(window_start, position, tag, posts)``: the ``k`` tags with most distinct posts in
    each tumbling event-time window; ties by tag."""
    counts = hashtag_window_counts(posts, window)
    return top_tags_per_window(counts, k)


def hashtag_window_counts(posts: DataFrame, window: str = "1 hour") -> DataFrame:
    """``(window_start, tag, posts)``: distinct posts per tag and event-time window."""
    tagged = posts.select(
        "post_id",
        F.window("created_at", window).start.alias("window_start"),
        F.explode(hashtags(select_text())).alias("tag"),
    ).distinct()
    return tagged.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("posts"))


def top_tags_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest ``(window_start, tag, posts)`` rows of each window."""
    w = Window.partitionBy("window_start").orderBy(F.desc("posts"), F.asc("tag"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("window_start", "position", "tag", "posts")
    )


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def late_posts(firsts: DataFrame, lateness_seconds: int = LATENESS_SECONDS, partitions: int | None = None) -> DataFrame:
    """``(post_id, created_at, received_at, behind_seconds)`` for posts written more than
    ``lateness_seconds`` before the stream's front when they arrived.

    The front of a post is the largest ``created_at`` among posts received strictly
    earlier.  Rows are range-partitioned by ``received_at`` (equal times share a
    partition) and checkpointed; each partition's maximum feeds a prefix maximum over
    the small per-partition table, and a windowed running maximum inside each
    partition completes it.  No step holds all rows in one task.
    """
    spark = firsts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = firsts.select(
        "post_id", "created_at", "received_at",
        _micros("created_at").alias("_c"), _micros("received_at").alias("_r"),
    )
    ranged = cut_lineage(base.repartitionByRange(n, "_r")).withColumn("_part", F.spark_partition_id())
    part_max = ranged.groupBy("_part").agg(F.max("_c").alias("_pmax"))
    before = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    within = Window.partitionBy("_part").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    scored = ranged.withColumn("_inner", F.max("_c").over(within)).join(F.broadcast(before), "_part")
    front = F.greatest("_inner", "_prior")
    gap = front - F.col("_c")
    return scored.where(gap > lateness_seconds * 1_000_000).select(
        "post_id",
        "created_at",
        "received_at",
        F.floor(gap / 1_000_000).cast("bigint").alias("behind_seconds"),
    )


def delivery_delay_quantiles(firsts: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``(quantile, delay_seconds)``: approximate quantiles of arrival minus writing time."""
    delay = (_micros("received_at") - _micros("created_at")) / 1e6
    approx = firsts.agg(F.percentile_approx(delay, list(quantiles), accuracy).alias("v"))
    return approx.select(
        F.posexplode("v").alias("i", "delay_seconds")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        "delay_seconds",
    )
