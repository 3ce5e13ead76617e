"""Parsing and validation of the raw feed tables.

Each loader keeps the rows a job can use and drops the rest, so that every operator
downstream sees typed, validated columns.  All of them are narrow transformations or
algebraic aggregations (partial aggregation runs before the shuffle), so a key holding
a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ids import parse_id

PROFILE_FIELDS = (
    "user_id",
    "first_name",
    "last_name",
    "street",
    "city",
    "state",
    "zip",
    "country",
    "login",
    "dob",
)


# ---------------------------------------------------------------------------
# Friend graph


def listed_edges(friend_lists: DataFrame) -> DataFrame:
    """The friend listings as distinct directed edges ``(user_id, friend_id)``.

    ``friend_ids`` is split on commas; a token is an id when, without surrounding
    spaces and tabs, it is an ASCII-digit string within bigint range.  Rows with a
    null list and tokens that are not ids are dropped.  A user's own id stays when
    listed.  This long form is what the graph operators work on: it has no per-user
    arrays, so a user with a huge list is spread over many rows and tasks.
    """
    tokens = friend_lists.where(F.col("friend_ids").isNotNull()).select(
        "user_id", F.explode(F.split("friend_ids", ",")).alias("token")
    )
    return (
        tokens.select("user_id", parse_id("token").alias("friend_id"))
        .where(F.col("friend_id").isNotNull())
        .distinct()
    )


def adjacency_from_edges(edges: DataFrame) -> DataFrame:
    """One row per user with the ascending array of its distinct listed friends."""
    return edges.groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))


def load_adjacency(friend_lists: DataFrame) -> DataFrame:
    """``(user_id, friends array<bigint>)``: one validated friend set per user.

    All of a user's lines are merged; users without a single valid id get no row.
    """
    return adjacency_from_edges(listed_edges(friend_lists))


def parse_adjacency_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """``(user_id, friend_ids)`` from raw ``user<TAB>f1,f2,...`` text lines.

    Lines whose user field is not an id are dropped; a line without a tab has a
    null friend list.
    """
    parts = F.split(F.col(line), "\t", 2)
    return lines.select(
        parse_id(F.get(parts, 0)).alias("user_id"),
        F.get(parts, 1).alias("friend_ids"),
    ).where(F.col("user_id").isNotNull())


# ---------------------------------------------------------------------------
# Profiles


def profile_fields(line: Column) -> Column:
    """The comma-separated fields of a profile line, trailing empty fields removed."""
    return F.split(F.regexp_replace(line, ",+$", ""), ",", -1)


def profile_candidates(profile_lines: DataFrame) -> DataFrame:
    """Profile lines with their parsed fields and validation flags.

    Columns: ``line_no, line, fields, field_count_ok, user_id`` (``user_id`` is null
    when the first field is not an id).
    """
    fields = profile_fields(F.col("line"))
    return profile_lines.select(
        "line_no",
        "line",
        fields.alias("fields"),
    ).select(
        "line_no",
        "line",
        "fields",
        (F.size("fields") == len(PROFILE_FIELDS)).alias("field_count_ok"),
        parse_id(F.get("fields", 0), strip=" ").alias("user_id"),
    )


def load_profiles(profile_lines: DataFrame) -> DataFrame:
    """One current profile per user from the profile lines.

    A line is a candidate when it has exactly ten fields (after dropping trailing
    empty ones) and its first field is an id.  The candidate with the largest
    ``line_no`` wins.  Fields are kept exactly as written, except ``user_id``.
    """
    candidates = profile_candidates(profile_lines).where(
        F.col("field_count_ok") & F.col("user_id").isNotNull()
    )
    latest = candidates.groupBy("user_id").agg(
        F.max_by(F.col("fields"), F.col("line_no")).alias("fields")
    )
    return latest.select(
        "user_id",
        *[F.get("fields", i).alias(name) for i, name in enumerate(PROFILE_FIELDS) if i > 0],
    )


def rejected_profile_lines(profile_lines: DataFrame) -> DataFrame:
    """Every profile line that does not yield a current profile, with the reason:
    ``field_count``, ``bad_id`` or ``superseded``."""
    candidates = profile_candidates(profile_lines)
    valid = candidates.where(F.col("field_count_ok") & F.col("user_id").isNotNull())
    winners = valid.groupBy("user_id").agg(F.max("line_no").alias("winning_line_no"))
    superseded = (
        valid.join(winners, "user_id")
        .where(F.col("line_no") != F.col("winning_line_no"))
        .select("line_no", "line", F.lit("superseded").alias("reason"))
    )
    # lines without an id stay out of the join, where they would all meet in one task
    reason = F.when(~F.col("field_count_ok"), "field_count").when(F.col("user_id").isNull(), "bad_id")
    malformed = candidates.select("line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
    return malformed.unionByName(superseded)


# ---------------------------------------------------------------------------
# Businesses, reviews and ratings


def load_businesses(businesses: DataFrame) -> DataFrame:
    """Business lines with an address and a well-formed ``List(...)``; repeats kept."""
    cats = F.col("categories")
    return businesses.where(
        F.col("address").isNotNull() & cats.isNotNull() & cats.startswith("List(") & cats.endswith(")")
    ).select("business_id", "address", "categories")


def load_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with a user, a business and a star value; repeats kept."""
    return reviews.where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").isNotNull()
    ).select("review_id", "user_id", "business_id", "stars")


def load_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per ``(user_id, item_id)``: the latest ``rated_at``, and on
    a tie the largest rating."""
    latest = ratings.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("r")
    )
    return latest.select("user_id", "item_id", "r.rating", "r.rated_at")


def parse_delimited(lines: DataFrame, names: list[str], types: list[str], sep: str = "::", line: str = "value") -> DataFrame:
    """Columns from raw text lines split on the literal ``sep``.

    Extra fields are ignored; short lines and values that do not cast give NULLs
    (use the table loaders to drop them).
    """
    import re

    parts = F.split(F.col(line), re.escape(sep), -1)
    return lines.select(
        *[F.get(parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))]
    )
