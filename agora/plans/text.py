"""Line numbering and token index queries over the ``profile_lines`` table, read as
the lines of the user-data file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import text_index as ti
from agora.sources import read_table


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free line numbers in file order."""
    return ti.number_lines(read_table(spark, data_dir, "profile_lines"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field of each numbered line."""
    return ti.line_tokens(number_lines(spark, data_dir))


def profile_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line numbers of every token."""
    return ti.inverted_index(line_tokens(spark, data_dir))


def profile_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct lines of every token."""
    return ti.token_counts(line_tokens(spark, data_dir))
