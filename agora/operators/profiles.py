"""Profile operators: ages, friend profiles, mutual-friend details and age statistics.

Profiles come from ``agora.sources.load_profiles`` (one current row per user).  Friend
listings are joined to profiles by id with plain equi-joins. The profile side is written out
first: Spark then picks a broadcast or a shuffle join by its measured size, and adaptive
execution can split a friend id listed by a very large number of users, which it cannot
where that side is still an aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.dates import completed_years, parse_mdy_date
from agora.operators.graph import LISTED_EDGES_CTE, friend_pairs, mutual_friend_rows
from agora.runtime import materialize
from agora.sources.parse import PROFILE_FIELDS, profile_candidates

AS_OF = dt.date(2024, 6, 30)

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

PROFILES_CTE = """
cand AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profile_lines
),
valid AS (
  SELECT line_no, f, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS uid FROM cand
  WHERE len(f) = 10 AND regexp_full_match(trim(f[1], ' '), '[0-9]+')
),
winner AS (SELECT uid, arg_max(f, line_no) AS f, max(line_no) AS line_no FROM valid WHERE uid IS NOT NULL GROUP BY uid),
profiles AS (
  SELECT uid AS user_id, f[2] AS first_name, f[3] AS last_name, f[4] AS street, f[5] AS city,
         f[6] AS state, f[7] AS zip, f[8] AS country, f[9] AS login, f[10] AS dob
  FROM winner
),
born AS (
  SELECT user_id, first_name, dob,
         CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(TRY_STRPTIME(dob, '%m/%d/%Y') AS DATE) END AS birth_date
  FROM profiles
),
ages AS (
  SELECT user_id, birth_date,
         CASE WHEN birth_date <= DATE '2024-06-30'
              THEN CAST((20240630 - (year(birth_date) * 10000 + month(birth_date) * 100 + day(birth_date))) // 10000 AS INTEGER)
         END AS age
  FROM born
)
"""

LOAD_PROFILES_SQL = f"""
WITH {PROFILES_CTE}
SELECT * FROM profiles
"""

REJECTED_PROFILE_LINES_SQL = f"""
WITH {PROFILES_CTE}
SELECT c.line_no, c.line,
       CASE WHEN len(c.f) <> 10 THEN 'field_count'
            WHEN NOT regexp_full_match(trim(c.f[1], ' '), '[0-9]+') OR TRY_CAST(trim(c.f[1], ' ') AS BIGINT) IS NULL THEN 'bad_id'
            ELSE 'superseded' END AS reason
FROM cand c
WHERE c.line_no NOT IN (SELECT line_no FROM winner)
"""

PROFILE_AGES_SQL = f"""
WITH {PROFILES_CTE}
SELECT user_id, birth_date, age FROM ages
"""

AGE_DISTRIBUTION_SQL = f"""
WITH {PROFILES_CTE}
SELECT age, count(*) AS users FROM ages GROUP BY age
"""

FRIEND_PROFILES_SQL = f"""
WITH {LISTED_EDGES_CTE}, {PROFILES_CTE}
SELECT e.user_id, e.friend_id, p.first_name, p.dob
FROM edges e LEFT JOIN profiles p ON p.user_id = e.friend_id
"""

MUTUAL_FRIEND_DETAILS_SQL = f"""
WITH {LISTED_EDGES_CTE}, {PROFILES_CTE},
details AS (
  SELECT m.user_a, m.user_b,
         list_sort(list({{'user_id': m.w, 'first_name': p.first_name, 'dob': p.dob}})) AS mutual
  FROM mutual m LEFT JOIN profiles p ON p.user_id = m.w
  GROUP BY m.user_a, m.user_b
)
SELECT q.user_a, q.user_b, coalesce(d.mutual, []) AS mutual
FROM pairs q LEFT JOIN details d USING (user_a, user_b)
"""

FRIEND_AGE_STATS_SQL = f"""
WITH {LISTED_EDGES_CTE}, {PROFILES_CTE}
SELECT e.user_id, count(a.age) AS aged_friends, min(a.age) AS min_age, avg(a.age) AS avg_age, max(a.age) AS max_age
FROM edges e LEFT JOIN ages a ON a.user_id = e.friend_id
GROUP BY e.user_id
"""

FRIEND_AGE_GAP_DISTRIBUTION_SQL = f"""
WITH {LISTED_EDGES_CTE}, {PROFILES_CTE}
SELECT CAST(abs(x.age - y.age) AS INTEGER) AS age_gap, count(*) AS pairs
FROM pairs p JOIN ages x ON x.user_id = p.user_a JOIN ages y ON y.user_id = p.user_b
WHERE x.age IS NOT NULL AND y.age IS NOT NULL
GROUP BY 1
"""

MAX_FRIEND_AGE_SQL = f"""
WITH {LISTED_EDGES_CTE}, {PROFILES_CTE}
SELECT e.user_id, max(a.age) AS max_age
FROM edges e LEFT JOIN ages a ON a.user_id = e.friend_id
GROUP BY e.user_id
"""

PROFILE_HISTORY_SQL = f"""
WITH {PROFILES_CTE},
changes AS (
  SELECT uid, line_no, f, lag(f[2:10]) OVER (PARTITION BY uid ORDER BY line_no) IS DISTINCT FROM f[2:10] AS changed
  FROM valid WHERE uid IS NOT NULL
)
SELECT uid AS user_id, CAST(row_number() OVER versions AS INTEGER) AS version, line_no AS from_line,
       lead(line_no) OVER versions AS to_line, f[2] AS first_name, f[3] AS last_name, f[4] AS street, f[5] AS city,
       f[6] AS state, f[7] AS zip, f[8] AS country, f[9] AS login, f[10] AS dob
FROM changes WHERE changed WINDOW versions AS (PARTITION BY uid ORDER BY line_no)
"""


# ---------------------------------------------------------------------------
# Operators


def profile_history(profile_lines: DataFrame) -> DataFrame:
    """``(user_id, version, from_line, to_line, first_name, ...)``: every version of each
    profile, in file order.

    A valid line opens a new version unless it repeats the user's details exactly as they
    stood. ``to_line`` is the line that opened the next version, NULL for the current one.
    """
    details = F.slice("fields", 2, len(PROFILE_FIELDS) - 1)
    w = Window.partitionBy("user_id").orderBy("line_no")
    valid = profile_candidates(profile_lines).where(F.col("field_count_ok") & F.col("user_id").isNotNull())
    opened = valid.withColumn("repeats", details.eqNullSafe(F.lag(details).over(w))).where(~F.col("repeats"))
    return opened.select(
        "user_id",
        F.row_number().over(w).alias("version"),
        F.col("line_no").alias("from_line"),
        F.lead("line_no").over(w).alias("to_line"),
        *[F.get("fields", i).alias(name) for i, name in enumerate(PROFILE_FIELDS) if i > 0],
    )


def profile_ages(profiles: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """``(user_id, birth_date, age)``: strict ``M/d/yyyy`` birth dates and completed
    years at ``as_of``; NULL for a bad date or one after ``as_of``."""
    born = profiles.select("user_id", parse_mdy_date("dob").alias("birth_date"))
    return born.select("user_id", "birth_date", completed_years("birth_date", as_of).alias("age"))


def friend_profiles(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(user_id, friend_id, first_name, dob)`` for every listing; NULL details when
    the friend has no profile."""
    details = materialize(profiles.select(F.col("user_id").alias("friend_id"), "first_name", "dob"), "profiles")
    return edges.join(details, "friend_id", "left").select("user_id", "friend_id", "first_name", "dob")


def mutual_friend_details(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual array<struct<user_id, first_name, dob>>)`` for every
    friend pair, ordered by id; shared friends match by id, so namesakes stay apart."""
    details = materialize(profiles.select(F.col("user_id").alias("friend_id"), "first_name", "dob"), "profiles")
    rows = mutual_friend_rows(edges).join(details, "friend_id", "left")
    lists = rows.groupBy("user_a", "user_b").agg(
        F.array_sort(
            F.collect_list(
                F.struct(F.col("friend_id").alias("user_id"), "first_name", "dob")
            )
        ).alias("mutual")
    )
    empty = F.array().cast("array<struct<user_id:bigint,first_name:string,dob:string>>")
    return friend_pairs(edges).join(lists, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("mutual", empty).alias("mutual")
    )


def _friend_ages(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """Listings with the friend's age (NULL when unknown), one row per listing."""
    known = materialize(ages.where(F.col("age").isNotNull()).select(F.col("user_id").alias("friend_id"), "age"), "ages")
    return edges.join(known, "friend_id", "left")


def max_friend_age(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """``(user_id, max_age)``: age of each user's oldest listed friend, NULL if none
    has a known age."""
    return _friend_ages(edges, ages).groupBy("user_id").agg(F.max("age").alias("max_age"))


def friend_age_stats(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """``(user_id, aged_friends, min_age, avg_age, max_age)`` over friends with a known age."""
    return _friend_ages(edges, ages).groupBy("user_id").agg(
        F.count("age").alias("aged_friends"),
        F.min("age").alias("min_age"),
        F.avg("age").alias("avg_age"),
        F.max("age").alias("max_age"),
    )


def friend_age_gap_distribution(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """``(age_gap, pairs)``: friend pairs per absolute age difference, over pairs where
    both users have a known age."""
    known = materialize(ages.where(F.col("age").isNotNull()).select("user_id", "age"), "ages")
    a = known.select(F.col("user_id").alias("user_a"), F.col("age").alias("age_a"))
    b = known.select(F.col("user_id").alias("user_b"), F.col("age").alias("age_b"))
    gaps = friend_pairs(edges).join(a, "user_a").join(b, "user_b")
    return gaps.groupBy(F.abs(F.col("age_a") - F.col("age_b")).cast("int").alias("age_gap")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


def age_distribution(ages: DataFrame) -> DataFrame:
    """``(age, users)``: profiles per age, with one row for unknown ages."""
    return ages.groupBy("age").agg(F.count(F.lit(1)).alias("users"))
