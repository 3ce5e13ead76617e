"""Business ratings that allow for lenient and harsh reviewers and for few ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.graph_algorithms import partitioned_edges
from agora.operators.reviews import distinct_review_triples
from agora.runtime import materialize


def adjusted_ratings(reviews: DataFrame, shrink: float = 5.0, tolerance: float = 5e-4) -> DataFrame:
    """``(business_id, ratings, adjusted_stars)`` over distinct business, user and stars.

    A rating is taken as the mean of all ratings plus an effect of its business plus one
    of its reviewer.  The effects are those with the least squared error plus ``shrink``
    times their own squares, so a business with few ratings stays near the mean.
    ``adjusted_stars`` is the mean plus the business's effect.

    The reviewers' effects follow from the businesses', which leaves one linear equation
    for each business.  Conjugate gradients solve them: each round passes the ratings once
    from businesses to reviewers and back, summed up on both ways.  An effect is wrong by
    at most the largest error left in any equation, divided by ``shrink``; rounds end when
    that is below ``tolerance``.
    """
    rated = distinct_review_triples(reviews).groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    rated = materialize(rated, "rated-pairs")
    # both copies stay where they are in all rounds, and only sums move between them
    by_business, by_reviewer = partitioned_edges(rated, "business_id"), partitioned_edges(rated, "user_id")
    mean = rated.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0

    def through_reviewers(pairs: DataFrame, value: Column) -> DataFrame:
        """What the reviewers' effects add up to at each business, if ratings are off by ``value``."""
        effects = pairs.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + shrink)).alias("effect"))
        met = by_reviewer.select("business_id", "user_id", "n").join(effects.hint("shuffle_hash"), "user_id")
        return met.groupBy("business_id").agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))

    off = F.col("stars") - mean * F.col("n")
    totals = rated.groupBy("business_id").agg(F.sum("n").alias("ratings"), F.sum(off).alias("off"))
    left = (F.col("off") - F.col("explained")).alias("left")
    start = totals.join(through_reviewers(by_reviewer, off), "business_id").select("business_id", "ratings", F.lit(0.0).alias("effect"), left)
    weight = F.col("ratings") + shrink
    state = materialize(start.withColumn("step", F.col("left") / weight), "business-effects")
    measures = [F.max(F.abs("left")), F.sum(F.col("left") ** 2 / weight)]
    worst, size = state.agg(*measures).first()
    while worst and worst > shrink * tolerance:
        stepped = by_business.join(state.select("business_id", "step").hint("shuffle_hash"), "business_id")
        moved = state.join(through_reviewers(stepped, F.col("n") * F.col("step")), "business_id")
        moved = materialize(moved.withColumn("change", weight * F.col("step") - F.col("explained")).drop("explained"), "business-effects")
        length = size / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumn("effect", F.col("effect") + length * F.col("step")).withColumn("left", F.col("left") - length * F.col("change"))
        before = size
        worst, size = moved.agg(*measures).first()
        state = moved.withColumn("step", F.col("left") / weight + size / before * F.col("step")).drop("change")
    by_business.unpersist()
    by_reviewer.unpersist()
    return state.select("business_id", "ratings", (mean + F.col("effect")).alias("adjusted_stars"))
