"""Rating queries over the ``ratings`` table: split, factor model, errors and
recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import recommend as rc
from agora.runtime import materialize
from agora.sources import load_ratings as parse_ratings
from agora.sources import read_table

SEED = 0
RANK = 10


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(read_table(spark, data_dir, "ratings"))


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = rc.split_ratings(_current(spark, data_dir), SEED)
    return split.where(F.col("part") == "train"), split.where(F.col("part") == "test")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and item."""
    return _current(spark, data_dir)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with their train or test part."""
    return rc.split_ratings(_current(spark, data_dir), SEED)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of the rank-10 model on the training part."""
    train, _ = _split(spark, data_dir)
    return rc.als_factors(rc.train_als(train, rank=RANK))


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings beside the rank-10 model's predictions."""
    train, test = _split(spark, data_dir)
    return rc.predict_ratings(rc.train_als(train, rank=RANK), test)


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out root mean squared error of the rank-10 model."""
    return rc.rating_rmse(als_predictions(spark, data_dir))


def als_rank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error at ranks 4, 8, 10, 12 and 16, with the best marked."""
    train, test = _split(spark, data_dir)
    return rc.als_rank_search(train, test)


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of predicting the training mean."""
    train, test = _split(spark, data_dir)
    return rc.mean_baseline_rmse(train, test)


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per item."""
    return rc.item_rating_stats(_current(spark, data_dir))


def recommend_items_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated items per user from a model trained on all ratings."""
    current = materialize(_current(spark, data_dir), "current-ratings")
    return rc.recommend_unrated(rc.train_als(current, rank=RANK), current, k=10)


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar items to each item by factor cosine."""
    return rc.similar_items(rc.train_als(_current(spark, data_dir), rank=RANK), k=10)


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations per user from the training part, checked against the held-out one."""
    split = materialize(split_ratings(spark, data_dir), "split-ratings")
    return rc.recommendation_hits(split.where("part = 'train'"), split.where("part = 'test'"), k=10, rank=RANK)
