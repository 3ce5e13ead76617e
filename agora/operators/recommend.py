"""Rating prediction with alternating least squares (``pyspark.ml.recommendation.ALS``).

The split is a hash of ``user:item:seed``, so it is reproducible and does not depend on
partitioning (``randomSplit`` does).  Training, scoring and error computation are
distributed.  Recommendations pass the item factors through the driver, one bounded block
at a time, to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.hashing import md5_bucket
from agora.runtime import materialize

RANKS = (4, 8, 10, 12, 16)
BLOCK_ITEMS = 100_000
SCORES_AT_ONCE = 4_000_000

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

SPLIT_RATINGS_CTE = """
latest AS (
  SELECT user_id, item_id, max({'t': rated_at, 'r': rating}) AS m FROM ratings GROUP BY user_id, item_id
),
current AS (SELECT user_id, item_id, m.r AS rating, m.t AS rated_at FROM latest),
split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat(user_id, ':', item_id, ':0')), 1, 8)) AS UBIGINT) % 10 < 6
                 THEN 'train' ELSE 'test' END AS part
  FROM current
),
train AS (SELECT * FROM split WHERE part = 'train'),
scored AS (
  SELECT * FROM split
  WHERE part = 'test'
    AND user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)
)
"""

LOAD_RATINGS_SQL = f"WITH {SPLIT_RATINGS_CTE} SELECT user_id, item_id, rating, rated_at FROM current"
SPLIT_RATINGS_SQL = f"WITH {SPLIT_RATINGS_CTE} SELECT user_id, item_id, rating, rated_at, part FROM split"
ITEM_RATING_STATS_SQL = f"""
WITH {SPLIT_RATINGS_CTE}
SELECT item_id, count(*) AS ratings, avg(rating) AS avg_rating FROM current GROUP BY item_id
"""
MEAN_BASELINE_RMSE_SQL = f"""
WITH {SPLIT_RATINGS_CTE}
SELECT sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) AS rmse, count(*) AS n FROM scored
"""


# ---------------------------------------------------------------------------
# Operators


def split_ratings(ratings: DataFrame, seed: int = 0, train_buckets: int = 6, buckets: int = 10) -> DataFrame:
    """Adds ``part``: ``train`` when ``md5("user:item:seed")`` falls in the first
    ``train_buckets`` of ``buckets``, else ``test``."""
    key = F.concat_ws(":", F.col("user_id").cast("string"), F.col("item_id").cast("string"), F.lit(str(seed)))
    part = F.when(md5_bucket(key, buckets) < train_buckets, "train").otherwise("test")
    return ratings.withColumn("part", part)


def train_als(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 20,
    reg: float = 0.1,
    seed: int = 10,
    num_blocks: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS; factors may be negative.  Unknown users or items give no
    prediction rather than NaN."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
    )
    if num_blocks:
        als = als.setNumBlocks(num_blocks)
    return als.fit(train.select("user_id", "item_id", "rating"))


def als_factors(model: ALSModel) -> DataFrame:
    """``(kind, id, features)``: user and item factor vectors."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def predict_ratings(model: ALSModel, test: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, prediction)`` for test rows whose user and item were
    both trained; predictions are not clipped."""
    scored = model.transform(test.select("user_id", "item_id", "rating"))
    return scored.select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction")
    )


def rating_rmse(predictions: DataFrame, prediction: str = "prediction") -> DataFrame:
    """``(rmse, n)``: root mean squared error, each row counted once."""
    return predictions.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col(prediction), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


def scored_test_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user and item both occur among the training rows."""
    return test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi"
    )


def mean_baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(rmse, n)`` of predicting the global training mean on the scored test rows."""
    mean = train.agg(F.avg("rating")).scalar()
    return rating_rmse(scored_test_rows(train, test).withColumn("baseline", mean), "baseline")


def als_rank_search(train: DataFrame, test: DataFrame, ranks=RANKS, parallelism: int = 5, **als_args) -> DataFrame:
    """``(rank, rmse, n, is_best)``: one model per rank on the same split; the lowest
    error wins, the smaller rank on a tie.

    The split is persisted once and reused by every fit.  Up to ``parallelism`` ranks
    are fitted at once from separate driver threads (as ``CrossValidator`` does), so
    the cluster runs several fits side by side; each rank's one-row result is written
    as a table, and the persisted split is released before returning.
    """
    train = train.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    test = test.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)

    def score(rank: int) -> DataFrame:
        model = train_als(train, rank=rank, **als_args)
        row = rating_rmse(predict_ratings(model, test)).select(F.lit(rank).cast("int").alias("rank"), "rmse", "n")
        return materialize(row, f"rank-{rank}")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(score, ranks))
        results = reduce(DataFrame.unionByName, rows)
        best = Window.orderBy(F.asc("rmse"), F.asc("rank"))
        return results.withColumn("is_best", F.row_number().over(best) == 1).select("rank", "rmse", "n", "is_best")
    finally:
        train.unpersist()
        test.unpersist()


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """``(item_id, ratings, avg_rating)`` per item."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")
    )


def _score_block(block, k: int):
    """A function for ``mapInPandas`` that gives each query row its ``k`` best items of one
    block, ``(ids, factors)`` with ascending ids, leaving out the ids in its ``skip``."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, factors = block.value
        rows_at_once = max(1, SCORES_AT_ONCE // len(ids))
        best = min(k, len(ids))
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                part = batch.iloc[start : start + rows_at_once]
                scores = np.stack(part["features"].to_numpy()).astype("float64") @ factors.T
                skipped = np.concatenate(part["skip"].to_numpy())
                row = np.repeat(np.arange(len(part)), part["skip"].map(len))
                place = np.minimum(np.searchsorted(ids, skipped), len(ids) - 1)
                listed = ids[place] == skipped
                scores[row[listed], place[listed]] = -np.inf
                top = np.argpartition(-scores, best - 1, axis=1)[:, :best]
                found = pd.DataFrame(
                    {
                        "id": np.repeat(part["id"].to_numpy(), best),
                        "item_id": ids[top].ravel(),
                        "score": np.take_along_axis(scores, top, axis=1).ravel(),
                    }
                )
                yield found[np.isfinite(found["score"])]

    return score


def best_items(queries: DataFrame, items: DataFrame, k: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(id, position, item_id, score)``: for each row of ``queries`` the ``k`` items with the
    largest product of factors, exactly; ties go to the smaller item id.

    ``queries`` has ``id``, ``features`` and ``skip`` (item ids to leave out), ``items`` has
    ``id`` and ``features``. The catalogue is taken in blocks of about ``block_items`` items,
    so what is broadcast stays small at any size; each task multiplies its queries with a
    block and passes on ``k`` rows per query.
    """
    context = queries.sparkSession.sparkContext
    blocks = items.count() // block_items + 1
    found = []
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").select("id", "features").collect()
        if rows:
            block = (np.array([r.id for r in rows]), np.array([r.features for r in rows], dtype="float64"))
            score = _score_block(context.broadcast(block), k)
            found.append(queries.select("id", "features", "skip").mapInPandas(score, "id int, item_id int, score double"))
    w = Window.partitionBy("id").orderBy(F.desc("score"), F.asc("item_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select("id", "position", "item_id", "score")


def recommend_unrated(model: ALSModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, position, item_id, score)``: each user's ``k`` best items among those
    they have not rated."""
    rated = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("skip"))
    return best_items(model.userFactors.join(rated, "id"), model.itemFactors, k).withColumnRenamed("id", "user_id")


def recommendation_hits(train: DataFrame, test: DataFrame, k: int = 10, **als_args) -> DataFrame:
    """``(user_id, items, hits, hit_rating)``: the ``k`` best items for each user of ``train``
    that they have no rating for there, best first, and how many of them ``test`` holds a
    rating for, with its mean."""
    recommended = recommend_unrated(train_als(train, **als_args), train, k)
    checked = recommended.join(test.select("user_id", "item_id", "rating"), ["user_id", "item_id"], "left")
    ranked = F.array_sort(F.collect_list(F.struct("position", "item_id")))
    per_user = checked.groupBy("user_id").agg(
        F.transform(ranked, lambda r: r["item_id"]).alias("items"),
        F.count("rating").alias("hits"),
        F.avg("rating").alias("hit_rating"),
    )
    return train.select("user_id").distinct().join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("items", F.array().cast("array<int>")).alias("items"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        "hit_rating",
    )


def similar_items(model: ALSModel, k: int = 10) -> DataFrame:
    """``(item_id, position, similar_item_id, cosine)``: each item's ``k`` nearest items by
    cosine similarity of their factors."""
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = model.itemFactors.withColumn("norm", F.greatest(norm, F.lit(1e-12))).select(
        "id", F.transform("features", lambda x: x / F.col("norm")).alias("features"), F.array("id").alias("skip")
    )
    return best_items(unit, unit, k).select(
        F.col("id").alias("item_id"), "position", F.col("item_id").alias("similar_item_id"), F.col("score").alias("cosine")
    )
