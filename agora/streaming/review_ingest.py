"""Following a folder of review files into a table partitioned by month.

Complete entries go to the table, each distinct review once; the others go unchanged to a
quarantine. Both are streams with a checkpoint of their own, so a restart takes up the
files that have arrived since. The table is safe to retry: a batch adds only reviews that
the table does not hold yet, so a batch that was cut off while writing completes itself
when it runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.dates import utc_month

ENTRY_SCHEMA = "entry_no bigint, review_id string, user_id string, business_id string, stars double, reviewed_at timestamp"
REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double, reviewed_at timestamp, month date"


def read_reviews_by_month(spark: SparkSession, table: str) -> DataFrame:
    """The ingested reviews with the month they were written in."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(table)


def add_new_reviews(reviews: DataFrame, table: str) -> None:
    """Append to ``table`` the distinct reviews that it lacks, reading only their months."""
    spark = reviews.sparkSession
    columns = read_reviews_by_month(spark, table).columns
    dated = reviews.withColumn("month", utc_month("reviewed_at")).select(*columns)
    months = [row.month for row in dated.select("month").distinct().collect()]
    if months:
        known = read_reviews_by_month(spark, table).where(F.col("month").isin(months))
        new = dated.distinct().join(known, columns, "left_anti")
        new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(table)


def ingest_review_files(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1000,
) -> list[StreamingQuery]:
    """Start the streams that keep ``table`` and ``quarantine`` up with the Parquet files in
    the folder ``source``; each batch takes at most ``max_files_per_trigger`` files."""
    spark.createDataFrame([], REVIEW_SCHEMA).write.mode("ignore").partitionBy("month").parquet(table)
    # by default a file much older than the newest one would be passed over
    reader = spark.readStream.schema(ENTRY_SCHEMA).option("maxFileAge", "36500d")
    entries = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in entries.columns])
    trigger = trigger or {"processingTime": "20 seconds"}
    kept = (
        entries.where(~incomplete)
        .writeStream.option("checkpointLocation", f"{checkpoint}/table")
        .foreachBatch(lambda batch, _: add_new_reviews(batch, table))
    )
    rejected = (
        entries.where(incomplete)
        .writeStream.option("checkpointLocation", f"{checkpoint}/quarantine")
        .format("parquet")
        .option("path", quarantine)
    )
    return [writer.trigger(**trigger).start() for writer in (kept, rejected)]
