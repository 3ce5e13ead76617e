"""Ratings of users who joined after the factor model was trained.

With the item factors fixed, a user's factors are the solution of a small least-squares
problem over their own ratings: the same step that training takes for every user.  So a
newcomer gets predictions at once, and nobody else's change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newcomer_factors(item_factors: DataFrame, ratings: DataFrame, rank: int, reg: float = 0.1) -> DataFrame:
    """``(user_id, features)`` for every user of ``ratings`` who rated an item of the model.

    ``item_factors`` is ``(id, features)`` as a trained model has it, ``rank`` and ``reg`` are
    those it was trained with.  Each user's equations are sums over their ratings, added up
    before the shuffle, so users with very many ratings cost no more than others; then they
    are solved many users at a time.  Of repeated ratings of an item, each counts.
    """
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = [F.sum(v[i] * v[j]) for i, j in upper] + [F.sum(v[i] * F.col("rating")) for i in range(rank)]
    known = ratings.dropna(subset=["user_id", "item_id", "rating"]).join(item_factors.withColumnRenamed("id", "item_id"), "item_id")
    equations = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(upper).T
        for batch in batches:
            if len(batch):
                values = np.vstack(batch["sums"])
                left = np.zeros((len(batch), rank, rank))
                left[:, rows, columns] = left[:, columns, rows] = values[:, : len(upper)]
                left += reg * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
                found = np.linalg.solve(left, values[:, len(upper) :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": batch["user_id"], "features": list(found)})

    kind = ratings.schema["user_id"].dataType.simpleString()
    return equations.mapInPandas(solve, f"user_id {kind}, features array<double>")


def predict_for_newcomers(item_factors: DataFrame, rated: DataFrame, asked: DataFrame, rank: int, reg: float = 0.1) -> DataFrame:
    """``(user_id, item_id, rating, prediction)`` for the rows of ``asked``.

    The users' factors come from ``rated`` alone.  Rows of items that the model does not know,
    or of users who rated none that it knows, give no row.  Predictions are not clipped.
    """
    users = newcomer_factors(item_factors, rated, rank, reg).withColumnRenamed("features", "u")
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("v"))
    both = asked.select("user_id", "item_id", "rating").join(users, "user_id").join(items, "item_id")
    product = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return both.select("user_id", "item_id", "rating", product.alias("prediction"))
