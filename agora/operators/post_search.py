"""Phrase search over posts from a saved index of word positions.

The index is a folder with two tables: ``postings``, a row for each word of each post with
the places where it stands, sorted by word so that a search reads only the parts that hold
its words; and ``totals``, the number of posts and their mean number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.operators.posts import distinct_post_texts


def text_words(text: Column) -> Column:
    """The longest runs of Unicode letters and digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def write_post_index(posts: DataFrame, path: str) -> None:
    """Index the first arrival of every post into the new folder ``path``."""
    texts = distinct_post_texts(posts).select("post_id", text_words(F.col("text")).alias("words"))
    texts = texts.select("post_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    found = texts.groupBy("word", "post_id", "length").agg(F.array_sort(F.collect_list("place")).alias("places"))
    found.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id").write.parquet(f"{path}/postings")
    sizes = distinct_post_texts(posts).select(F.size(text_words(F.col("text"))).alias("length"))
    sizes.agg(F.count(F.lit(1)).alias("posts"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search_posts(spark: SparkSession, path: str, phrases: list[str], k: int = 10) -> DataFrame:
    """``(phrase, position, post_id, score)``: the ``k`` best posts for each phrase.

    A post matches when it has the phrase's words side by side; it scores higher the more
    often it has them, the shorter it is and the fewer posts match (BM25 with the phrase as
    one term).  Equal scores by ascending id.  Only the index is read.
    """
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select("phrase", text_words(F.col("phrase")).alias("words"))
    words = sorted({w for row in given.collect() for w in row.words})
    asked = given.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(words))
    # each word tells where the phrase would begin; it stands where all of its words agree
    begins = postings.join(F.broadcast(asked), "word").select("phrase", "size", "post_id", "length", F.explode("places").alias("place"), "at")
    begins = begins.groupBy("phrase", "size", "post_id", "length", (F.col("place") - F.col("at")).alias("start")).agg(F.count(F.lit(1)).alias("agree"))
    matches = begins.where(F.col("agree") == F.col("size")).groupBy("phrase", "post_id", "length").agg(F.count(F.lit(1)).alias("f"))
    totals = spark.read.parquet(f"{path}/totals").first()
    n = F.count(F.lit(1)).over(Window.partitionBy("phrase"))
    rarity = F.log(1 + (totals.posts - n + 0.5) / (n + 0.5))
    f = F.col("f")
    scored = matches.withColumn("score", rarity * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(totals.mean_length)))
    place = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "post_id"))
    return scored.withColumn("position", place).where(F.col("position") <= k).select("phrase", "position", "post_id", "score")
