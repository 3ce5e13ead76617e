"""Readers for the feeds stored as files: a Parquet table, or the raw text lines the
feeds are exported as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.text_index import number_rows
from agora.sources.parse import parse_adjacency_lines, parse_delimited
from agora.sources.text_io import read_lines


def read_friend_lists(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """``(user_id, friend_ids)`` from a Parquet table or raw ``user<TAB>f1,f2`` lines."""
    return parse_adjacency_lines(spark.read.text(path)) if text else spark.read.parquet(path)


def read_profile_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """``(line_no, line)`` from a Parquet table or a text file numbered in file order."""
    if not text:
        return spark.read.parquet(path)
    numbered = number_rows(read_lines(spark, path), ["file", "block_start", "seq"], "line_no")
    return numbered.select("line_no", "line")


def read_delimited(spark: SparkSession, path: str, names: list[str], types: list[str], sep: str = "::") -> DataFrame:
    """Columns from raw text lines split on the literal ``sep``; extra fields ignored,
    missing or uncastable ones NULL."""
    return parse_delimited(spark.read.text(path), names, types, sep)


def read_businesses(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """``(business_id, address, categories)`` from Parquet or ``id::address::List(...)`` lines."""
    if not text:
        return spark.read.parquet(path)
    return read_delimited(spark, path, ["business_id", "address", "categories"], ["string"] * 3)


def read_reviews(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """``(review_id, user_id, business_id, stars)`` from Parquet or ``::`` lines."""
    if not text:
        return spark.read.parquet(path)
    return read_delimited(
        spark, path, ["review_id", "user_id", "business_id", "stars"], ["string", "string", "string", "double"]
    )


def read_ratings(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """``(user_id, item_id, rating, rated_at)`` from Parquet or ``user::item::rating::seconds``
    lines; lines without a user, item or rating are dropped."""
    if not text:
        return spark.read.parquet(path)
    parsed = read_delimited(
        spark, path, ["user_id", "item_id", "rating", "seconds"], ["int", "int", "double", "bigint"]
    ).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    return parsed.select(
        "user_id", "item_id", "rating", F.timestamp_seconds(F.coalesce("seconds", F.lit(0))).alias("rated_at")
    )
