"""Searching text files for lines that contain a text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.runtime import materialize


def search_text_files(spark: SparkSession, path: str, needle: str) -> DataFrame:
    """``(file, line_no, line)``: every line of the files under ``path`` that contains
    ``needle`` (case-sensitive), with the file's name and the line's number in it, from 1.

    A large file is read in several pieces. One pass writes a small table with a row per
    line, which holds the text of matching lines only; the number of lines in the pieces
    before then gives each match its place in the file.
    """
    value = F.col("value")
    marked = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("seq"),
            F.when(value.contains(needle), value).alias("line"),
        ),
        "marked-lines",
    )
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        marked.groupBy("path", "piece")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
        .select("path", "piece", "first_seq", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    )
    # Spark gives names as in a URL, though with a plus sign left as it is
    file_name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file")
    return (
        marked.where(F.col("line").isNotNull())
        .join(materialize(pieces, "file-pieces"), ["path", "piece"])
        .select(file_name, (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"), "line")
    )
