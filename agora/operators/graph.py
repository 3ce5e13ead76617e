"""Friend-graph operators: friend pairs, mutual friends and graph audits.

All operators take the directed listings ``(user_id, friend_id)`` from
``agora.sources.listed_edges`` (distinct, a self-listing kept) and never build a
per-user array unless the result itself is one.

Mutual friends are found without shipping friend lists: for each pair listed both
ways, the user with fewer listings is expanded into its listed ids, and each candidate
id is kept when the other user lists it too (a semi-join on ``(user, friend)``, a key
without skew).  Expanding the smaller side bounds the work by the sum over pairs of
the smaller degree, O(m^1.5) for m listings, instead of the sum of squared degrees a
per-user pair expansion costs on hub users.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.ordering import sort_counts
from agora.runtime import materialize

#: Ids that a block of users gets at most on average when candidates are counted, 64 MB.
IDS_PER_BLOCK = 8_000_000
ROWS_PER_BATCH = 100_000

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

LISTED_EDGES_CTE = """
tokens AS (
  SELECT l.user_id, trim(t.tok, ' ' || chr(9)) AS tok
  FROM friend_lists l, unnest(string_split(l.friend_ids, ',')) AS t(tok)
  WHERE l.friend_ids IS NOT NULL
),
edges AS (
  SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
  FROM tokens
  WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
),
pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) = 2 AS reciprocal
  FROM edges WHERE user_id <> friend_id
  GROUP BY 1, 2
),
mutual AS (
  SELECT p.user_a, p.user_b, ea.friend_id AS w
  FROM pairs p
  JOIN edges ea ON ea.user_id = p.user_a
  JOIN edges eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.reciprocal
)
"""

LOAD_ADJACENCY_SQL = f"""
WITH {LISTED_EDGES_CTE}
SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id
"""

FRIEND_PAIRS_SQL = f"""
WITH {LISTED_EDGES_CTE}
SELECT user_a, user_b FROM pairs
"""

MUTUAL_FRIEND_LISTS_SQL = f"""
WITH {LISTED_EDGES_CTE}
SELECT p.user_a, p.user_b,
       coalesce((SELECT list_sort(list(m.w)) FROM mutual m
                 WHERE m.user_a = p.user_a AND m.user_b = p.user_b), []::BIGINT[]) AS mutual
FROM pairs p
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {LISTED_EDGES_CTE},
counts AS (SELECT user_a, user_b, count(*) AS n FROM mutual GROUP BY 1, 2)
SELECT p.user_a, p.user_b, CAST(coalesce(c.n, 0) AS BIGINT) AS mutual_count
FROM pairs p LEFT JOIN counts c USING (user_a, user_b)
ORDER BY mutual_count, user_a, user_b
"""

TOP_MUTUAL_PAIRS_SQL = f"""
WITH {LISTED_EDGES_CTE},
counts AS (SELECT user_a, user_b, count(*) AS n FROM mutual GROUP BY 1, 2),
scored AS (
  SELECT p.user_a, p.user_b, CAST(coalesce(c.n, 0) AS BIGINT) AS mutual_count
  FROM pairs p LEFT JOIN counts c USING (user_a, user_b)
)
SELECT * FROM scored WHERE mutual_count = (SELECT max(mutual_count) FROM scored)
"""

MUTUAL_FRIEND_COUNT_HISTOGRAM_SQL = f"""
WITH {LISTED_EDGES_CTE},
counts AS (SELECT user_a, user_b, count(*) AS n FROM mutual GROUP BY 1, 2),
scored AS (
  SELECT CAST(coalesce(c.n, 0) AS BIGINT) AS mutual_count
  FROM pairs p LEFT JOIN counts c USING (user_a, user_b)
)
SELECT mutual_count, count(*) AS pairs FROM scored GROUP BY mutual_count
"""

FRIEND_DEGREE_DISTRIBUTION_SQL = f"""
WITH {LISTED_EDGES_CTE},
deg AS (SELECT user_id, count(*) AS degree FROM edges GROUP BY user_id)
SELECT CAST(degree AS BIGINT) AS degree, count(*) AS users FROM deg GROUP BY degree
"""

ONE_WAY_FRIENDSHIPS_SQL = f"""
WITH {LISTED_EDGES_CTE}
SELECT e.user_id, e.friend_id FROM edges e
WHERE e.user_id <> e.friend_id
  AND e.friend_id IN (SELECT user_id FROM edges)
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
"""

DANGLING_FRIEND_IDS_SQL = f"""
WITH {LISTED_EDGES_CTE}
SELECT friend_id, count(DISTINCT user_id) AS listed_by FROM edges
WHERE friend_id <> user_id AND friend_id NOT IN (SELECT user_id FROM edges)
GROUP BY friend_id
"""

PEOPLE_YOU_MAY_KNOW_SQL = f"""
WITH {LISTED_EDGES_CTE},
shared AS (
  SELECT x.user_id, y.user_id AS candidate_id, count(*) AS shared_friends
  FROM edges x JOIN edges y ON x.friend_id = y.friend_id AND x.user_id <> y.user_id GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY shared_friends DESC, candidate_id) AS INTEGER) AS position
FROM shared s
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_a = least(s.user_id, s.candidate_id)
                                          AND p.user_b = greatest(s.user_id, s.candidate_id))
"""


# ---------------------------------------------------------------------------
# Operators


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, degree)``: number of distinct ids each user lists (a self-listing counts)."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def pair_listings(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, reciprocal)``: one row per unordered pair of distinct users
    where at least one lists the other; ``reciprocal`` when both do."""
    e = edges.where(F.col("user_id") != F.col("friend_id"))
    return e.groupBy(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
    ).agg((F.count(F.lit(1)) == 2).alias("reciprocal"))


def friend_pairs(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b)`` with ``user_a < user_b``: one row per listed friendship."""
    return pair_listings(edges).select("user_a", "user_b")


def mutual_friend_rows(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, friend_id)``: one row per shared friend of each pair whose
    users list each other.  Self-listed ids count as friends."""
    pairs = pair_listings(edges).where("reciprocal").select("user_a", "user_b")
    # a written table, unlike an aggregation, lets a join on it split a hot user
    deg = materialize(out_degrees(edges), "degrees")
    with_deg = pairs.join(
        deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a")), "user_a"
    ).join(deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b")), "user_b")
    a_smaller = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") < F.col("user_b"))
    )
    oriented = with_deg.select(
        "user_a",
        "user_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("expand_id"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("check_id"),
    )
    candidates = oriented.join(
        edges.select(F.col("user_id").alias("expand_id"), "friend_id"), "expand_id"
    )
    shared = candidates.join(
        edges.select(F.col("user_id").alias("check_id"), "friend_id"),
        ["check_id", "friend_id"],
        "left_semi",
    )
    return shared.select("user_a", "user_b", "friend_id")


def mutual_friend_lists(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual array<bigint>)`` for every friend pair; pairs listed
    one way only, or sharing nobody, have an empty array."""
    lists = mutual_friend_rows(edges).groupBy("user_a", "user_b").agg(
        F.array_sort(F.collect_list("friend_id")).alias("mutual")
    )
    return friend_pairs(edges).join(lists, ["user_a", "user_b"], "left").select(
        "user_a",
        "user_b",
        F.coalesce("mutual", F.array().cast("array<bigint>")).alias("mutual"),
    )


def mutual_friend_counts(edges: DataFrame, ordered: bool = True) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` for every friend pair, zeros included.

    With ``ordered`` the rows are sorted by count, then ``user_a``, then ``user_b``
    (a range-partitioned sort, no single-task funnel).
    """
    counts = mutual_friend_rows(edges).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = friend_pairs(edges).join(counts, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("mutual_count")
    )
    return sort_counts(out, "mutual_count", ["user_a", "user_b"]) if ordered else out


def top_mutual_pairs(edges: DataFrame) -> DataFrame:
    """Every friend pair tied at the largest mutual-friend count.

    The counts are computed once and written as a table; the maximum is a scalar
    subquery over it, so the filter runs in parallel and no partition has to hold all
    pairs.
    """
    counts = materialize(mutual_friend_counts(edges, ordered=False), "mutual-counts")
    top = counts.agg(F.max("mutual_count")).scalar()
    return counts.where(F.col("mutual_count") == top)


def people_you_may_know(edges: DataFrame) -> DataFrame:
    """``(user_id, candidate_id, shared_friends, position)``: for each user everyone who has a
    friend in common with them but is not their friend, most shared friends first.

    The work grows with the square of a friend's popularity, as does the result.  So pairs of
    users are never shuffled: users are dealt into blocks, each block gets the users who list
    the friends of its own users, and a user's candidates are counted and ranked there.
    """
    listers = edges.groupBy("friend_id").agg(F.collect_list(F.col("user_id").cast("bigint")).alias("others"))
    listers = materialize(listers, "listers")
    sent = listers.agg(F.sum(F.pow(F.size("others"), F.lit(2)))).first()[0] or 0
    blocks = max(edges.sparkSession.sparkContext.defaultParallelism, int(sent // IDS_PER_BLOCK) + 1)
    block = F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block")
    members = edges.groupBy("friend_id", block).agg(F.collect_list(F.col("user_id").cast("bigint")).alias("members"))
    shared = members.join(listers, "friend_id").select("block", "members", "others", F.lit(False).alias("known"))
    pairs = friend_pairs(edges)
    both_ways = pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("other")).unionByName(
        pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("other"))
    )
    friends = both_ways.groupBy("user_id").agg(F.collect_list(F.col("other").cast("bigint")).alias("others"))
    known = friends.select(block, F.array(F.col("user_id").cast("bigint")).alias("members"), "others", F.lit(True).alias("known"))
    schema = "user_id bigint, candidate_id bigint, shared_friends bigint, position int"
    return shared.unionByName(known).groupBy("block").applyInArrow(_ranked_candidates, schema)


def _ranked_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and rank the candidates of a block's users.

    Each of a row's ``members`` shares one friend with each of its ``others``, or is a friend
    of theirs where ``known`` is set.
    """
    shared, friends = defaultdict(list), {}
    for batch in batches:
        columns = (batch.column(batch.schema.get_field_index(name)) for name in ("members", "others", "known"))
        for members, others, known in zip(*columns, strict=True):
            ids = others.values.to_numpy()
            for user in members.as_py():
                if known.as_py():
                    friends[user] = ids
                else:
                    shared[user].append(ids)
    done, rows = [], 0
    for user, lists in shared.items():
        ids, counts = np.unique(np.concatenate(lists), return_counts=True)
        stranger = ids != user
        if user in friends:
            at = np.searchsorted(ids, friends[user])
            at = at[at < len(ids)]
            stranger[at[np.isin(ids[at], friends[user])]] = False
        ids, counts = ids[stranger], counts[stranger]
        best = np.argsort(-counts, kind="stable")
        done.append((np.full(len(ids), user), ids[best], counts[best], np.arange(1, len(ids) + 1, dtype=np.int32)))
        rows += len(ids)
        if rows >= ROWS_PER_BATCH:
            yield _candidate_rows(done)
            done, rows = [], 0
    if done:
        yield _candidate_rows(done)


def _candidate_rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["user_id", "candidate_id", "shared_friends", "position"])


def mutual_friend_count_histogram(edges: DataFrame) -> DataFrame:
    """``(mutual_count, pairs)``: how many friend pairs share each number of friends."""
    return (
        mutual_friend_counts(edges, ordered=False)
        .groupBy("mutual_count")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def friend_degree_distribution(edges: DataFrame) -> DataFrame:
    """``(degree, users)``: how many users list each number of distinct ids."""
    return (
        out_degrees(edges)
        .groupBy(F.col("degree").cast("bigint").alias("degree"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def one_way_friendships(edges: DataFrame) -> DataFrame:
    """``(user_id, friend_id)`` listings whose friend has a list that omits the user."""
    users = edges.select(F.col("user_id").alias("friend_id")).distinct()
    reverse = edges.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")
    )
    return (
        edges.where(F.col("user_id") != F.col("friend_id"))
        .join(users, "friend_id", "left_semi")
        .join(reverse, ["user_id", "friend_id"], "left_anti")
        .select("user_id", "friend_id")
    )


def dangling_friend_ids(edges: DataFrame) -> DataFrame:
    """``(friend_id, listed_by)``: listed ids that have no friend list of their own."""
    users = edges.select(F.col("user_id").alias("friend_id")).distinct()
    return (
        edges.where(F.col("user_id") != F.col("friend_id"))
        .join(users, "friend_id", "left_anti")
        .groupBy("friend_id")
        .agg(F.count(F.lit(1)).alias("listed_by"))
    )
