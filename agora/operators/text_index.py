"""Line numbering, field tokens and inverted indexes over text lines.

``number_lines`` gives gap-free numbers in a total order without sending every row
through one task: rows are range-partitioned and sorted, the result is written to the
checkpoint folder so partition contents stop depending on sampling, and each row's
number is its partition's offset (from a table with one row per partition) plus its
position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.runtime import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

NUMBER_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS line_no, line_no AS source_line_no, line
FROM profile_lines
"""

LINE_TOKENS_CTE = """
numbered AS (SELECT row_number() OVER (ORDER BY line_no) AS line_no, line FROM profile_lines),
split AS (SELECT line_no, string_split(line, ',') AS f FROM numbered),
tokens AS (
  SELECT line_no, CAST(unnest(generate_series(1, len(f))) AS INTEGER) AS field_no, unnest(f) AS token
  FROM split
)
"""

LINE_TOKENS_SQL = f"WITH {LINE_TOKENS_CTE} SELECT line_no, field_no, token FROM tokens"

PROFILE_INVERTED_INDEX_SQL = f"""
WITH {LINE_TOKENS_CTE}
SELECT token, list_sort(list(line_no)) AS line_nos FROM tokens GROUP BY token
"""

PROFILE_TOKEN_COUNTS_SQL = f"""
WITH {LINE_TOKENS_CTE}
SELECT token, count(*) AS occurrences, count(DISTINCT line_no) AS lines FROM tokens GROUP BY token
"""


# ---------------------------------------------------------------------------
# Operators


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """``df`` with a gap-free 1-based number ``name`` following ``order``.

    The numbering depends only on the order of the rows, never on how the input is
    split.  Ties in ``order`` get distinct numbers in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = cut_lineage(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    mid = F.monotonically_increasing_id()
    indexed = ordered.withColumn("_part", F.shiftright(mid, _POSITION_BITS)).withColumn(
        "_pos", mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a bounded table, safe to broadcast.
    numbered = indexed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")


def number_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, source_line_no, line)``: gap-free numbers in source order.

    ``lines`` has ``line_no`` (the source position, unique) and ``line``.  For text
    files read with ``agora.sources.read_lines`` use
    ``number_rows(df, ["file", "block_start", "seq"], "line_no")``.
    """
    src = lines.select(F.col("line_no").alias("source_line_no"), "line")
    return number_rows(src, ["source_line_no"], "line_no").select("line_no", "source_line_no", "line")


def line_tokens(numbered: DataFrame, sep: str = ",") -> DataFrame:
    """``(line_no, field_no, token)``: every field of every line, empty and trailing
    empty fields included, exactly as written."""
    return numbered.select(
        "line_no", F.posexplode(F.split("line", sep, -1)).alias("pos", "token")
    ).select("line_no", (F.col("pos") + 1).cast("int").alias("field_no"), "token")


def inverted_index(tokens: DataFrame) -> DataFrame:
    """``(token, line_nos)``: ascending line numbers per token, one entry per occurrence.

    Each postings list is one row, so it must fit in a task's memory; ``line_tokens``
    is the unbounded long form for tokens too frequent for that.
    """
    return tokens.groupBy("token").agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def token_counts(tokens: DataFrame) -> DataFrame:
    """``(token, occurrences, lines)``; distinct lines are counted in two exact levels."""
    per_line = tokens.groupBy("token", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("token").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("lines")
    )
