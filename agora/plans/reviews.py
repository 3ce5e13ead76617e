"""Business and review queries over the ``businesses`` and ``reviews`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import review_log as rl
from agora.operators import reviewer_similarity as rs
from agora.operators import reviews as rv
from agora.operators.adjusted_ratings import adjusted_ratings
from agora.operators.review_groups import densest_group
from agora.runtime import materialize, scratch_path
from agora.sources import load_businesses, load_reviews, read_table
from agora.streaming import events, jobs
from agora.streaming.sources import read_changelog, read_table_stream

NEEDLE = "Stanford"
TOP_K = 10
PER_CATEGORY = 3


def _biz(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_businesses(read_table(spark, data_dir, "businesses"))


def _rev(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reviews(read_table(spark, data_dir, "reviews"))


def load_businesses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business lines with an address and a well-formed category list."""
    return _biz(spark, data_dir)


def load_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows with a user, business and star value."""
    return _rev(spark, data_dir)


def reviewers_at_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, stars) over reviews of businesses in Stanford."""
    return rv.reviewers_at_place(_biz(spark, data_dir), _rev(spark, data_dir), NEEDLE)


def business_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stars per business over distinct triples."""
    return rv.business_average_rating(_rev(spark, data_dir))


def rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business descriptions with their average rating."""
    return rv.rated_businesses(_biz(spark, data_dir), _rev(spark, data_dir))


def top_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated businesses."""
    return rv.top_rated_businesses(_biz(spark, data_dir), _rev(spark, data_dir), TOP_K)


def top_businesses_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated businesses as report lines."""
    return rv.top_businesses_report(top_rated_businesses(spark, data_dir))


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed category of each business line."""
    return rv.business_categories(_biz(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per category, largest first."""
    return rv.category_counts(_biz(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest categories."""
    return rv.top_categories(_biz(spark, data_dir), TOP_K)


def businesses_at_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business lines whose address contains Stanford."""
    return rv.businesses_at_address(_biz(spark, data_dir), NEEDLE)


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business lines."""
    return rv.distinct_businesses(_biz(spark, data_dir))


def distinct_review_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (business, user, stars) triples."""
    return rv.distinct_review_triples(_rev(spark, data_dir))


def category_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business count, triple count and mean stars per category."""
    return rv.category_average_rating(_biz(spark, data_dir), _rev(spark, data_dir))


def state_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business count, triple count and mean stars per state."""
    return rv.state_rating_summary(_biz(spark, data_dir), _rev(spark, data_dir))


def top_businesses_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated businesses of each category."""
    return rv.top_businesses_per_category(_biz(spark, data_dir), _rev(spark, data_dir), PER_CATEGORY)


def reviewer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and mean stars per reviewer."""
    return rv.reviewer_stats(_rev(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming a business missing from the directory."""
    return rv.orphan_reviews(_rev(spark, data_dir), read_table(spark, data_dir, "businesses"))


def conflicting_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids reused for different reviews."""
    return rv.conflicting_review_ids(read_table(spark, data_dir, "reviews"))


def reviewer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deviation of each reviewer from business averages."""
    return rv.reviewer_bias(_rev(spark, data_dir))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses listing each pair of categories."""
    return rv.category_pairs(_biz(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return rv.approx_distinct_reviewers(_rev(spark, data_dir))


def approx_category_star_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median stars per category."""
    return rv.approx_category_star_median(_biz(spark, data_dir), _rev(spark, data_dir))


def business_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples per star value of each business."""
    return rv.business_star_histogram(_rev(spark, data_dir))


def business_triple_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-triple count and mean stars per business."""
    return rv.business_triple_ratings(_rev(spark, data_dir))


def streaming_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running average per business over reviews read as a stream."""
    out = scratch_path(spark, "running-ratings")
    query = jobs.running_business_ratings(
        read_table_stream(spark, data_dir, "reviews"), f"{out}/_checkpoint", f"{out}/log", trigger={"availableNow": True}
    )
    query.awaitTermination()
    return read_changelog(spark, f"{out}/log", ["business_id"])


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per category and month."""
    return rl.category_rating_trend(_biz(spark, data_dir), read_table(spark, data_dir, "review_log"))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers of each starting month who write again in later months."""
    return rl.reviewer_retention(read_table(spark, data_dir, "review_log"))


def similar_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviewers with nearly the same reviewed businesses."""
    return rs.similar_reviewers(_rev(spark, data_dir))


def ratings_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review beside its business's earlier ratings, written as a table."""
    return materialize(rl.ratings_before_review(read_table(spark, data_dir, "review_log")), "ratings-before-review")


def reviewer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of reviewers, a week apart, from the review log read as a stream."""
    out = scratch_path(spark, "reviewer-visits")
    log = read_table_stream(spark, data_dir, "review_log")
    events.follow_visits(log, f"{out}/checkpoint", f"{out}/visits", trigger={"availableNow": True}).awaitTermination()
    return events.read_visits(spark, f"{out}/visits")


def clicks_before_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the click that led to it, from the event stream."""
    out = scratch_path(spark, "clicks-before-purchases")
    stream = read_table_stream(spark, data_dir, "events")
    events.match_clicks(stream, f"{out}/checkpoint", f"{out}/matches", trigger={"availableNow": True}).awaitTermination()
    return events.read_matches(spark, f"{out}/matches")


def adjusted_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ratings that allow for lenient reviewers and few ratings."""
    return adjusted_ratings(_rev(spark, data_dir))


def suspicious_review_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewers and businesses most densely linked by reviews."""
    return densest_group(_rev(spark, data_dir))
