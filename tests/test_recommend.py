"""Rating split, factor model, errors and recommendations."""

import hashlib
import math
import random

import pytest
from conftest import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from agora.functions.hashing import md5_bucket
from agora.operators import recommend as rc
from agora.sources import load_ratings, read_table


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings following a rank-2 taste pattern plus a little noise."""
    rnd = random.Random(5)
    users = {u: (rnd.uniform(-1, 1), rnd.uniform(-1, 1)) for u in range(1, 81)}
    items = {i: (rnd.uniform(-1, 1), rnd.uniform(-1, 1)) for i in range(1, 61)}
    rows = []
    for u, (a, b) in users.items():
        for i, (c, d) in items.items():
            if rnd.random() < 0.8:
                r = 3 + 1.6 * (a * c + b * d) + rnd.gauss(0, 0.2)
                rows.append((u, i, float(min(5, max(1, round(r))))))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    split = rc.split_ratings(df)
    return df, split.where("part = 'train'"), split.where("part = 'test'")


def test_split_is_stable_and_disjoint(spark, planted):
    df, train, test = planted
    again = rc.split_ratings(df.repartition(5))
    assert rows_of(again) == rows_of(rc.split_ratings(df))
    assert train.count() + test.count() == df.count()
    share = train.count() / df.count()
    assert 0.5 < share < 0.7


def test_model_beats_the_mean(planted):
    df, train, test = planted
    preds = rc.predict_ratings(rc.train_als(train, rank=4, max_iter=10), test)
    scored = rc.scored_test_rows(train, test)
    assert preds.count() == scored.count() >= 1000
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    model_rmse = rc.rating_rmse(preds).first().rmse
    base = rc.mean_baseline_rmse(train, test).first()
    assert base.n == preds.count()
    assert model_rmse <= 0.85 * base.rmse


def test_rmse_formula(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 2.0), (1, 2, 5.0, 5.0), (2, 1, 1.0, 3.0)], "user_id int, item_id int, rating double, prediction double")
    row = rc.rating_rmse(df).first()
    assert row.n == 3 and abs(row.rmse - math.sqrt(5 / 3)) < 1e-12


def test_rank_search(planted):
    df, train, test = planted
    result = rc.als_rank_search(train, test, ranks=(2, 4), max_iter=5).collect()
    assert sorted(r["rank"] for r in result) == [2, 4]
    assert len({r.n for r in result}) == 1
    best = [r for r in result if r.is_best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in result)


def test_recommendations_skip_rated_items(planted):
    df, train, test = planted
    model = rc.train_als(df, rank=4, max_iter=5)
    recs = rc.recommend_unrated(model, df, k=10)
    assert recs.join(df, ["user_id", "item_id"], "left_semi").count() == 0
    per_user = {r.user_id: r["count"] for r in recs.groupBy("user_id").count().collect()}
    rated = {r.user_id: r["count"] for r in df.groupBy("user_id").count().collect()}
    catalogue = df.select("item_id").distinct().count()
    assert all(n == min(10, catalogue - rated[u]) for u, n in per_user.items())


def test_similar_items(planted):
    df, _, _ = planted
    sims = rc.similar_items(rc.train_als(df, rank=4, max_iter=5), k=5).collect()
    assert sims and all(-1.0001 <= r.cosine <= 1.0001 and r.item_id != r.similar_item_id for r in sims)


SQL_CASES = {
    "load_ratings": (lambda r: load_ratings(r), rc.LOAD_RATINGS_SQL),
    "split_ratings": (lambda r: rc.split_ratings(load_ratings(r)), rc.SPLIT_RATINGS_SQL),
    "item_rating_stats": (lambda r: rc.item_rating_stats(load_ratings(r)), rc.ITEM_RATING_STATS_SQL),
    "mean_baseline": (
        lambda r: rc.mean_baseline_rmse(
            rc.split_ratings(load_ratings(r)).where("part = 'train'"), rc.split_ratings(load_ratings(r)).where("part = 'test'")
        ),
        rc.MEAN_BASELINE_RMSE_SQL,
    ),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, case, which):
    data_dir = request.getfixturevalue(which)
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(read_table(spark, data_dir, "ratings")), sql, data_dir)


def test_md5_bucket_matches_hashlib(spark):
    keys = [f"{u}:{i}:0" for u in range(1, 40) for i in (1, 7, 99, 12345)] + ["", "é:1:0"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").select("k", md5_bucket(F.col("k"), 10).alias("b"))
    for row in df.collect():
        assert row.b == int(hashlib.md5(row.k.encode("utf-8")).hexdigest()[:8], 16) % 10


def test_similar_items_find_the_nearest_neighbour(planted):
    df, _, _ = planted
    model = rc.train_als(df, rank=4, max_iter=5)
    factors = {r.id: r.features for r in model.itemFactors.collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    nearest = {i: max((j for j in factors if j != i), key=lambda j: cosine(factors[i], factors[j])) for i in factors}
    top = {r.item_id: (r.similar_item_id, r.cosine) for r in rc.similar_items(model, k=5).where("position = 1").collect()}
    hits = sum(1 for i, (j, _) in top.items() if j == nearest[i])
    assert hits >= 0.8 * len(factors)
    for i, (j, c) in top.items():
        assert abs(c - cosine(factors[i], factors[j])) < 1e-4


def test_recommendations_equal_brute_force_top_k(planted):
    df, _, _ = planted
    model = rc.train_als(df, rank=4, max_iter=5)
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    rated = {}
    for r in df.select("user_id", "item_id").collect():
        rated.setdefault(r.user_id, set()).add(r.item_id)
    got = {}
    for r in rc.recommend_unrated(model, df, k=10).collect():
        got.setdefault(r.user_id, []).append((r.position, r.item_id, r.score))
    for u, vec in users.items():
        scores = sorted(
            ((sum(a * b for a, b in zip(vec, items[i])), i) for i in items if i not in rated.get(u, set())),
            key=lambda t: (-t[0], t[1]),
        )[:10]
        mine = [i for _, i, _ in sorted(got.get(u, []))]
        assert len(mine) == len(scores)
        # Float32 factors can reorder near-equal scores; compare the score sequences.
        assert [round(s, 4) for s, _ in scores] == [round(sc, 4) for _, _, sc in sorted(got.get(u, []))]


def test_factor_rows_cover_training_ids(planted):
    _, train, _ = planted
    factors = rc.als_factors(rc.train_als(train, rank=10, max_iter=5)).collect()
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    items = {r.item_id for r in train.select("item_id").distinct().collect()}
    assert {r.id for r in factors if r.kind == "user"} == users
    assert {r.id for r in factors if r.kind == "item"} == items
    assert all(len(r.features) == 10 and all(math.isfinite(x) for x in r.features) for r in factors)


def test_blocks_of_the_catalogue_change_nothing(planted):
    df, _, _ = planted
    model = rc.train_als(df, rank=4, max_iter=5)
    queries = model.userFactors.withColumn("skip", F.array(F.lit(1), F.lit(999999)))
    whole = rc.best_items(queries, model.itemFactors, 5)
    assert rows_of(rc.best_items(queries, model.itemFactors, 5, block_items=7)) == rows_of(whole)
    assert whole.where("item_id = 1").count() == 0


def test_recommendation_hits_follow_from_the_items(planted):
    _, train, test = planted
    held_out = {(r.user_id, r.item_id): r.rating for r in test.collect()}
    trained = {(r.user_id, r.item_id) for r in train.collect()}
    rows = rc.recommendation_hits(train, test, k=10, rank=4, max_iter=5).collect()
    assert sorted(r.user_id for r in rows) == sorted({u for u, _ in trained})
    for r in rows:
        found = [held_out[r.user_id, i] for i in r["items"] if (r.user_id, i) in held_out]
        assert r.hits == len(found) and not any((r.user_id, i) in trained for i in r["items"])
        assert r.hit_rating == (pytest.approx(sum(found) / len(found)) if found else None)
