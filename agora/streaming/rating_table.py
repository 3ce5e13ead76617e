"""A business rating table maintained by merging review batches as upserts.

The table lives in one folder:

* ``triples/version=N`` -- the distinct ``(business_id, user_id, stars)`` triples first
  seen by merge N (append-only, so a merge writes only what is new);
* ``ratings/version=N`` -- the table after merge N: ``(business_id, triples, stars_sum)``.

A version counts once its ratings folder holds Spark's ``_SUCCESS`` marker, which the
writer creates last; an interrupted merge leaves no marker and is ignored and redone.
Merging a batch removes triples the table already holds (a left anti join), so merging
the same batch again changes nothing, and the result always equals a full
recomputation over every batch merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.reviews import distinct_review_triples
from agora.sources.parse import load_reviews

TRIPLE_SCHEMA = "business_id string, user_id string, stars double"
RATING_SCHEMA = "business_id string, triples bigint, stars_sum double"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of the table whose merge completed, ascending."""
    root, fs = _fs_path(spark, f"{table}/ratings")
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def merge_reviews(spark: SparkSession, table: str, reviews: DataFrame) -> int:
    """Merge a batch of raw review rows into the table, creating it when missing.

    Returns the new version number.
    """
    versions = committed_versions(spark, table)
    current = versions[-1] if versions else None
    version = 0 if current is None else current + 1
    batch = distinct_review_triples(load_reviews(reviews))
    if versions:
        known = (
            spark.read.schema(f"{TRIPLE_SCHEMA}, version int")
            .option("basePath", f"{table}/triples")
            .parquet(f"{table}/triples")
            .where(F.col("version").isin(versions))
            .drop("version")
        )
        batch = batch.join(known, ["business_id", "user_id", "stars"], "left_anti")
    new_path = f"{table}/triples/version={version}"
    batch.write.mode("overwrite").parquet(new_path)
    new = spark.read.schema(TRIPLE_SCHEMA).parquet(new_path)
    delta = new.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("d_triples"), F.sum("stars").alias("d_sum")
    )
    if current is None:
        merged = delta.select(
            "business_id", F.col("d_triples").alias("triples"), F.col("d_sum").alias("stars_sum")
        )
    else:
        old = spark.read.schema(RATING_SCHEMA).parquet(f"{table}/ratings/version={current}")
        merged = old.join(delta, "business_id", "full_outer").select(
            "business_id",
            (F.coalesce("triples", F.lit(0)) + F.coalesce("d_triples", F.lit(0))).cast("bigint").alias("triples"),
            (F.coalesce("stars_sum", F.lit(0.0)) + F.coalesce("d_sum", F.lit(0.0))).alias("stars_sum"),
        )
    merged.write.mode("overwrite").parquet(f"{table}/ratings/version={version}")
    return version


def read_ratings(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """``(business_id, triples, avg_stars)`` at ``version`` (default: the latest)."""
    if version is None:
        versions = committed_versions(spark, table)
        if not versions:
            raise FileNotFoundError(f"no committed version in {table}")
        version = versions[-1]
    snap = spark.read.schema(RATING_SCHEMA).parquet(f"{table}/ratings/version={version}")
    return snap.select("business_id", "triples", (F.col("stars_sum") / F.col("triples")).alias("avg_stars"))
