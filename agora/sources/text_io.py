"""Text files in and out: reading lines with their file position, writing lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, with its position.

    Columns: ``line``, ``file``, ``block_start`` (byte offset of the split the line
    came from) and ``seq`` (increasing within a split).  Ordering by
    ``(file, block_start, seq)`` gives file order; ``number_lines`` turns that into
    gap-free line numbers.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
    )


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row into a new folder; fails if ``path`` exists."""
    c = F.col(line) if isinstance(line, str) else line
    df.select(c.alias("value")).write.mode("errorifexists").text(path)


def write_ordered_lines(df: DataFrame, line: Column | str, order: list[Column], path: str) -> None:
    """Write lines in a total order: part files follow the order, and so do the lines
    inside each part."""
    c = F.col(line) if isinstance(line, str) else line
    df.orderBy(*order).select(c.alias("value")).write.mode("errorifexists").text(path)
