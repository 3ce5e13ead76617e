"""Business and review operators: ratings, categories, places and audits.

Inputs are the validated tables of ``agora.sources`` (``load_businesses`` and
``load_reviews``).  The unit of every rating average is the distinct
``(business_id, user_id, stars)`` triple, so one user's identical ratings of a business
count once.  Averages are computed before joining descriptions, and all aggregations
are algebraic, so a business holding a large share of the reviews is combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.format import shortest_double_text
from agora.operators.ordering import sort_counts
from agora.runtime import materialize

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

VALID_ROWS_CTE = """
biz AS (
  SELECT business_id, address, categories FROM businesses
  WHERE address IS NOT NULL AND categories IS NOT NULL
    AND starts_with(categories, 'List(') AND ends_with(categories, ')')
),
rev AS (
  SELECT review_id, user_id, business_id, stars FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
triples AS (SELECT DISTINCT business_id, user_id, stars FROM rev),
avg_rating AS (SELECT business_id, avg(stars) AS avg_stars FROM triples GROUP BY business_id),
cats AS (
  SELECT b.business_id, trim(c.piece, ' ' || chr(9)) AS category
  FROM biz b,
       unnest(string_split(substr(b.categories, 6, length(b.categories) - 6), ',')) AS c(piece)
),
membership AS (SELECT DISTINCT business_id, category FROM cats WHERE category <> '')
"""

LOAD_BUSINESSES_SQL = f"WITH {VALID_ROWS_CTE} SELECT * FROM biz"
LOAD_REVIEWS_SQL = f"WITH {VALID_ROWS_CTE} SELECT * FROM rev"
DISTINCT_BUSINESSES_SQL = f"WITH {VALID_ROWS_CTE} SELECT DISTINCT * FROM biz"
DISTINCT_REVIEW_TRIPLES_SQL = f"WITH {VALID_ROWS_CTE} SELECT * FROM triples"
BUSINESS_AVERAGE_RATING_SQL = f"WITH {VALID_ROWS_CTE} SELECT * FROM avg_rating"
BUSINESSES_AT_ADDRESS_SQL = f"WITH {VALID_ROWS_CTE} SELECT * FROM biz WHERE contains(address, 'Stanford')"

REVIEWERS_AT_PLACE_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT DISTINCT user_id, stars FROM rev
WHERE business_id IN (SELECT business_id FROM biz WHERE contains(address, 'Stanford'))
"""

RATED_BUSINESSES_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT d.business_id, d.address, d.categories, a.avg_stars
FROM (SELECT DISTINCT * FROM biz) d JOIN avg_rating a USING (business_id)
"""

TOP_RATED_BUSINESSES_SQL = f"""
WITH {VALID_ROWS_CTE},
rated AS (
  SELECT d.business_id, d.address, d.categories, a.avg_stars
  FROM (SELECT DISTINCT * FROM biz) d JOIN avg_rating a USING (business_id)
)
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, address COLLATE "C" DESC,
            categories COLLATE "C" DESC, business_id COLLATE "C" DESC) AS INTEGER) AS position,
       business_id, address, categories, avg_stars
FROM rated
ORDER BY position LIMIT 10
"""

TOP_BUSINESSES_REPORT_SQL = f"""
WITH {VALID_ROWS_CTE},
rated AS (
  SELECT d.business_id, d.address, d.categories, a.avg_stars
  FROM (SELECT DISTINCT * FROM biz) d JOIN avg_rating a USING (business_id)
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, address COLLATE "C" DESC,
              categories COLLATE "C" DESC, business_id COLLATE "C" DESC) AS INTEGER) AS position, *
  FROM rated
)
SELECT position,
       business_id || chr(9) || ' ' || address || chr(9) || chr(9) || ' ' || categories
         || chr(9) || chr(9) || chr(9) || ' ' || CAST(avg_stars AS VARCHAR) AS line
FROM top WHERE position <= 10
"""

BUSINESS_CATEGORIES_SQL = f"WITH {VALID_ROWS_CTE} SELECT business_id, category FROM cats WHERE category <> ''"

CATEGORY_COUNTS_SQL = f"""
WITH {VALID_ROWS_CTE},
dcats AS (
  SELECT trim(c.piece, ' ' || chr(9)) AS category
  FROM (SELECT DISTINCT * FROM biz) b,
       unnest(string_split(substr(b.categories, 6, length(b.categories) - 6), ',')) AS c(piece)
)
SELECT category, count(*) AS n FROM dcats WHERE category <> ''
GROUP BY category ORDER BY n DESC, category COLLATE "C"
"""

TOP_CATEGORIES_SQL = f"""
WITH {VALID_ROWS_CTE},
dcats AS (
  SELECT trim(c.piece, ' ' || chr(9)) AS category
  FROM (SELECT DISTINCT * FROM biz) b,
       unnest(string_split(substr(b.categories, 6, length(b.categories) - 6), ',')) AS c(piece)
),
counts AS (SELECT category, count(*) AS n FROM dcats WHERE category <> '' GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category COLLATE "C" DESC) AS INTEGER) AS position,
       category, n
FROM counts ORDER BY position LIMIT 10
"""

CATEGORY_AVERAGE_RATING_SQL = f"""
WITH {VALID_ROWS_CTE},
sizes AS (SELECT category, count(*) AS businesses FROM membership GROUP BY category),
rated AS (
  SELECT m.category, count(*) AS triples, avg(t.stars) AS avg_stars
  FROM membership m JOIN triples t USING (business_id) GROUP BY m.category
)
SELECT s.category, s.businesses, CAST(coalesce(r.triples, 0) AS BIGINT) AS triples, r.avg_stars
FROM sizes s LEFT JOIN rated r USING (category)
"""

STATE_RATING_SUMMARY_SQL = f"""
WITH {VALID_ROWS_CTE},
states AS (
  SELECT DISTINCT business_id,
         CASE WHEN contains(address, ',') THEN trim(regexp_extract(address, ',([^,]*)$', 1), ' ') END AS state
  FROM biz
),
sizes AS (SELECT state, count(*) AS businesses FROM states GROUP BY state),
rated AS (
  SELECT s.state, count(*) AS triples, avg(t.stars) AS avg_stars
  FROM states s JOIN triples t USING (business_id) GROUP BY s.state
)
SELECT z.state, z.businesses, CAST(coalesce(r.triples, 0) AS BIGINT) AS triples, r.avg_stars
FROM sizes z LEFT JOIN rated r ON z.state IS NOT DISTINCT FROM r.state
"""

TOP_BUSINESSES_PER_CATEGORY_SQL = f"""
WITH {VALID_ROWS_CTE},
ranked AS (
  SELECT m.category, m.business_id, a.avg_stars,
         row_number() OVER (PARTITION BY m.category
                            ORDER BY a.avg_stars DESC, m.business_id COLLATE "C") AS position
  FROM membership m JOIN avg_rating a USING (business_id)
)
SELECT category, CAST(position AS INTEGER) AS position, business_id, avg_stars
FROM ranked WHERE position <= 3
"""

REVIEWER_STATS_SQL = f"""
WITH {VALID_ROWS_CTE},
activity AS (SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses
             FROM rev GROUP BY user_id),
means AS (SELECT user_id, avg(stars) AS avg_stars FROM triples GROUP BY user_id)
SELECT a.user_id, a.reviews, a.businesses, m.avg_stars FROM activity a JOIN means m USING (user_id)
"""

ORPHAN_REVIEWS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT * FROM rev r
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
"""

CONFLICTING_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT (user_id, business_id, stars)) AS versions, count(*) AS rows
FROM reviews WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT (user_id, business_id, stars)) >= 2
"""

REVIEWER_BIAS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT t.user_id, count(*) AS triples, avg(t.stars - a.avg_stars) AS bias
FROM triples t JOIN avg_rating a USING (business_id) GROUP BY t.user_id
"""

CATEGORY_PAIRS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT x.category AS category_a, y.category AS category_b, count(*) AS businesses
FROM membership x JOIN membership y
  ON x.business_id = y.business_id AND x.category COLLATE "C" < y.category COLLATE "C"
GROUP BY 1, 2
"""

BUSINESS_STAR_HISTOGRAM_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT business_id, stars, count(*) AS triples FROM triples GROUP BY business_id, stars
"""

BUSINESS_TRIPLE_RATINGS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT business_id, count(*) AS triples, avg(stars) AS avg_stars FROM triples GROUP BY business_id
"""


# ---------------------------------------------------------------------------
# Operators


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows of ``df``, whole or after projecting to ``columns``."""
    return (df.select(*columns) if columns else df).distinct()


def distinct_businesses(businesses: DataFrame) -> DataFrame:
    """One row per distinct ``(business_id, address, categories)`` line."""
    return distinct_records(businesses, ["business_id", "address", "categories"])


def distinct_review_triples(reviews: DataFrame) -> DataFrame:
    """One row per distinct ``(business_id, user_id, stars)``; the review id is ignored."""
    return distinct_records(reviews, ["business_id", "user_id", "stars"])


def businesses_at_address(businesses: DataFrame, needle: str = "Stanford") -> DataFrame:
    """Business lines whose address contains ``needle`` (case-sensitive); repeats kept."""
    return businesses.where(F.col("address").contains(needle))


def reviewers_at_place(businesses: DataFrame, reviews: DataFrame, needle: str = "Stanford") -> DataFrame:
    """Distinct ``(user_id, stars)`` over reviews of businesses at a matching address.

    The matching ids are applied as a semi-join, so reviews are filtered where they
    are read and only surviving rows reach the ``distinct`` shuffle.
    """
    places = businesses_at_address(businesses, needle).select("business_id")
    return reviews.join(places, "business_id", "left_semi").select("user_id", "stars").distinct()


def business_average_rating(reviews: DataFrame) -> DataFrame:
    """``(business_id, avg_stars)`` over distinct triples, with no minimum count."""
    return distinct_review_triples(reviews).groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))


def business_triple_ratings(reviews: DataFrame) -> DataFrame:
    """``(business_id, triples, avg_stars)``: the distinct-triple count beside the average."""
    return distinct_review_triples(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("triples"), F.avg("stars").alias("avg_stars")
    )


def rated_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct business descriptions joined with their average rating.

    Averages are taken first, so the join sees one row per reviewed business.
    """
    return distinct_businesses(businesses).join(business_average_rating(reviews), "business_id").select(
        "business_id", "address", "categories", "avg_stars"
    )


def top_rated_businesses(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated businesses, ordered by rating, then address, categories and
    id, all descending; ``position`` is 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small merge,
    so only k rows per partition move.
    """
    order = [F.desc("avg_stars"), F.desc("address"), F.desc("categories"), F.desc("business_id")]
    top = rated_businesses(businesses, reviews).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "business_id",
        "address",
        "categories",
        "avg_stars",
    )


def top_businesses_report(top: DataFrame) -> DataFrame:
    """Report lines for ranked businesses: id, tab and space, address, two tabs and a
    space, categories, three tabs and a space, the average."""
    line = F.concat(
        F.col("business_id"),
        F.lit("\t "),
        F.col("address"),
        F.lit("\t\t "),
        F.col("categories"),
        F.lit("\t\t\t "),
        shortest_double_text(F.col("avg_stars")),
    )
    return top.select("position", line.alias("line"))


def business_categories(businesses: DataFrame, strip_trailing_paren: bool = False) -> DataFrame:
    """``(business_id, category)``: one row per listed category, repeats kept.

    ``List(`` and the final ``)`` are removed, the rest is split on commas and each
    piece trimmed of spaces and tabs; empty pieces are dropped.  With
    ``strip_trailing_paren`` a category's own closing parenthesis is cut as well.
    """
    inner = F.expr("substring(categories, 6, length(categories) - 6)")
    pieces = businesses.select("business_id", F.explode(F.split(inner, ",")).alias("piece"))
    category = F.trim(F.col("piece"), F.lit(" \t"))
    if strip_trailing_paren:
        category = F.regexp_replace(category, r"\)$", "")
    return pieces.select("business_id", category.alias("category")).where(F.col("category") != "")


def category_membership(businesses: DataFrame) -> DataFrame:
    """Distinct ``(business_id, category)``: a business belongs to every category any
    of its lines lists."""
    return business_categories(businesses).distinct()


def category_counts(businesses: DataFrame, ordered: bool = True) -> DataFrame:
    """``(category, n)`` over distinct business lines, largest first, then by name."""
    counts = business_categories(distinct_businesses(businesses)).groupBy("category").agg(
        F.count(F.lit(1)).alias("n")
    )
    return sort_counts(counts, "n", ["category"], descending=True) if ordered else counts


def top_categories(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest categories; ties go to the larger name. ``position`` is 1..k."""
    order = [F.desc("n"), F.desc("category")]
    top = category_counts(businesses, ordered=False).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "category", "n"
    )


def _group_summary(members: DataFrame, key: str, reviews: DataFrame) -> DataFrame:
    """Business count, triple count and mean stars per group of ``members``."""
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("businesses"))
    rated = (
        members.join(distinct_review_triples(reviews), "business_id")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("triples"), F.avg("stars").alias("avg_stars"))
    )
    return sizes.join(rated, sizes[key].eqNullSafe(rated[key]), "left").select(
        sizes[key],
        "businesses",
        F.coalesce("triples", F.lit(0)).cast("bigint").alias("triples"),
        "avg_stars",
    )


def category_average_rating(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(category, businesses, triples, avg_stars)`` per category."""
    return _group_summary(category_membership(businesses), "category", reviews)


def address_state(address: str = "address"):
    """The text after the last comma of an address, trimmed; NULL without a comma."""
    a = F.col(address)
    return F.when(a.contains(","), F.trim(F.substring_index(a, ",", -1), F.lit(" ")))


def state_rating_summary(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(state, businesses, triples, avg_stars)`` per state of the address."""
    members = businesses.select("business_id", address_state().alias("state")).distinct()
    return _group_summary(members, "state", reviews)


def top_businesses_per_category(businesses: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-rated businesses of each category, ties by id ascending.

    ``row_number() <= k`` lets Spark cut each partition to k rows per category before
    the shuffle, so a large category does not move all its members.
    """
    rated = category_membership(businesses).join(business_average_rating(reviews), "business_id")
    w = Window.partitionBy("category").orderBy(F.desc("avg_stars"), F.asc("business_id"))
    return (
        rated.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("category", "position", "business_id", "avg_stars")
    )


def reviewer_stats(reviews: DataFrame) -> DataFrame:
    """``(user_id, reviews, businesses, avg_stars)`` per reviewer.

    ``businesses`` is a two-level distinct count (distinct pairs first), which stays
    exact and spreads a very active reviewer over many tasks.
    """
    activity = reviews.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("rows"))
    activity = activity.groupBy("user_id").agg(
        F.sum("rows").alias("reviews"), F.count(F.lit(1)).alias("businesses")
    )
    means = distinct_review_triples(reviews).groupBy("user_id").agg(F.avg("stars").alias("avg_stars"))
    return activity.join(means, "user_id").select(
        "user_id", F.col("reviews").cast("bigint").alias("reviews"), "businesses", "avg_stars"
    )


def orphan_reviews(reviews: DataFrame, all_businesses: DataFrame) -> DataFrame:
    """Reviews naming a business id absent from the directory; repeats kept."""
    return reviews.join(all_businesses.select("business_id"), "business_id", "left_anti").select(
        "review_id", "user_id", "business_id", "stars"
    )


def conflicting_review_ids(raw_reviews: DataFrame) -> DataFrame:
    """``(review_id, versions, rows)`` for review ids used with two or more different
    ``(user_id, business_id, stars)``; nulls compare equal."""
    per_version = (
        raw_reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id", "user_id", "business_id", "stars")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_version.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("rows").cast("bigint").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def reviewer_bias(reviews: DataFrame) -> DataFrame:
    """``(user_id, triples, bias)``: mean of stars minus the business average."""
    triples = materialize(distinct_review_triples(reviews), "triples")
    # a written table, unlike an aggregation, lets the join split a hot business
    avg = materialize(triples.groupBy("business_id").agg(F.avg("stars").alias("avg_stars")), "averages")
    return (
        triples.join(avg, "business_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("triples"),
            F.avg(F.col("stars") - F.col("avg_stars")).alias("bias"),
        )
    )


def category_pairs(businesses: DataFrame) -> DataFrame:
    """``(category_a, category_b, businesses)``: businesses listing both categories.

    Pairs are formed inside each business's own category set, so the work is the sum
    of squared list lengths, which the list format keeps small.
    """
    m = category_membership(businesses)
    a = m.select("business_id", F.col("category").alias("category_a"))
    b = m.select("business_id", F.col("category").alias("category_b"))
    return (
        a.join(b, "business_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("businesses"))
    )


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(business_id, reviewers)``: HyperLogLog++ estimate of distinct reviewers.

    Each business keeps a fixed-size sketch, merged map-side, so a business with a
    large share of the reviews costs one sketch per partition rather than its rows.
    """
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reviewers")
    )


def approx_category_star_median(businesses: DataFrame, reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(category, triples, median_stars)``: approximate median of stars over each
    category's distinct triples (rank error at most ``1/accuracy``)."""
    joined = category_membership(businesses).join(distinct_review_triples(reviews), "business_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("triples"),
        F.percentile_approx("stars", 0.5, accuracy).alias("median_stars"),
    )


def business_star_histogram(reviews: DataFrame) -> DataFrame:
    """``(business_id, stars, triples)``: distinct triples per star value of a business."""
    return (
        distinct_review_triples(reviews)
        .groupBy("business_id", "stars")
        .agg(F.count(F.lit(1)).alias("triples"))
    )
