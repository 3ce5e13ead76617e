"""Factors of newcomers against direct solutions, and their predictions against the mean."""

import numpy as np
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from agora.operators import newcomers
from agora.operators.recommend import rating_rmse, split_ratings, train_als
from agora.sources import load_ratings, read_table


def test_factors_solve_each_users_equations(spark):
    # Made-up factors and ratings, with a repeated rating, an unknown item and nulls.
    rng = np.random.default_rng(2)
    items = {i: rng.normal(size=3) for i in range(12)}
    rows = [(u, i, float(rng.integers(1, 6))) for u in range(5) for i in items if rng.random() < 0.5] + [(0, 1, 4.0), (0, 1, 4.0)]
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id int, features array<double>")
    given = spark.createDataFrame([*rows, (0, 99, 5.0), (7, 99, 5.0), (None, 1, 5.0), (8, 1, None)], "user_id int, item_id int, rating double")
    found = {r.user_id: r.features for r in newcomers.newcomer_factors(factors, given, 3, 0.2).collect()}
    assert set(found) == {u for u, _, _ in rows}
    for user, features in found.items():
        v = np.array([items[i] for u, i, _ in rows if u == user])
        r = np.array([x for u, _, x in rows if u == user])
        assert np.allclose(features, np.linalg.solve(v.T @ v + 0.2 * len(r) * np.eye(3), v.T @ r))
    assert newcomers.predict_for_newcomers(factors, given.limit(0), given, 3).collect() == []


def test_saved_model_serves_users_it_has_not_seen(spark, data_root, scratch):
    split = split_ratings(load_ratings(read_table(spark, f"{data_root}/sf0.1", "ratings")), 0).persist()
    is_new = F.col("user_id") % 10 == 0
    train_als(split.where(~is_new), max_iter=10).save(f"{scratch}/model")
    model = ALSModel.load(f"{scratch}/model")
    new, old = split.where(is_new), split.where(~is_new)
    found = newcomers.predict_for_newcomers(model.itemFactors, new.where("part = 'train'"), new.where("part = 'test'"), model.rank)
    error = rating_rmse(found).first()
    mean = rating_rmse(found.withColumn("mean", F.lit(old.agg(F.avg("rating")).first()[0])), "mean").first()
    assert error.n > 1000 and error.rmse <= 0.85 * mean.rmse
    assert found.where("prediction is null or isnan(prediction)").isEmpty()
