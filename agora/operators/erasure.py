"""Taking users who asked to be forgotten out of the friend lists and the user-data file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ids import parse_id
from agora.runtime import materialize
from agora.sources.text_io import write_ordered_lines

ERASE_EVERY_50TH_SQL = r"""
SELECT user_id, array_to_string(list_filter(string_split(friend_ids, ','), lambda t: NOT coalesce(
         regexp_full_match(trim(t, E' \t'), '[0-9]+') AND TRY_CAST(trim(t, E' \t') AS BIGINT) % 50 = 0, false)), ',') AS friend_ids
FROM friend_lists WHERE user_id % 50 <> 0
"""


def named_users(friend_lists: DataFrame, lines: DataFrame, line: str = "line") -> DataFrame:
    """``(user_id)``: every id that the friend lists or the first fields of ``lines`` name."""
    listed = friend_lists.select(F.explode(F.split("friend_ids", ",")).alias("token"))
    tokens = listed.unionByName(lines.select(F.substring_index(line, ",", 1).alias("token")))
    return friend_lists.select("user_id").unionByName(tokens.select(parse_id("token").alias("user_id")))


def without_friends(friend_lists: DataFrame, requests: DataFrame) -> DataFrame:
    """``(user_id, friend_ids)`` without the lists of the users in ``requests`` (``user_id``,
    repeats allowed) and without their ids in the lists of others.

    Everything else stays as written and in order: repeated rows, repeated and empty
    tokens, and tokens that are no ids.  A null list stays null; one that loses all its
    tokens becomes empty.  Only the places of erased ids are shuffled, not whole lists'
    tokens, and each list is put together again from the stretches between them.
    """
    erased = requests.select("user_id").distinct()
    staying = friend_lists.join(erased, "user_id", "left_anti")
    rows = materialize(staying.select(F.monotonically_increasing_id().alias("row"), "user_id", F.split("friend_ids", ",").alias("tokens")), "friend-rows")
    tokens = rows.select("row", F.posexplode("tokens").alias("place", "token")).select("row", "place", parse_id("token").alias("user_id"))
    found = tokens.where(F.col("user_id").isNotNull()).join(erased, "user_id", "left_semi")
    places = found.groupBy("row").agg(F.array_sort(F.collect_list("place")).alias("places"))

    cuts = F.concat(F.array(F.lit(-1)), F.coalesce("places", F.array().cast("array<int>")), F.array(F.size("tokens")))
    between = lambda i: F.slice("tokens", F.get("cuts", i) + 2, F.get("cuts", i + 1) - F.get("cuts", i) - 1)
    stretches = F.transform(F.sequence(F.lit(0), F.size("cuts") - 2), between)
    friend_ids = F.when(F.col("tokens").isNotNull(), F.array_join(F.flatten(stretches), ","))
    return rows.join(places, "row", "left").withColumn("cuts", cuts).select("user_id", friend_ids.alias("friend_ids"))


def without_lines(profile_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``profile_lines`` without the lines, valid or not, whose first field is the id of a
    user in ``requests``."""
    owner = parse_id(F.substring_index("line", ",", 1))
    erased = requests.select(F.col("user_id").alias("_owner")).distinct()
    return profile_lines.withColumn("_owner", owner).join(erased, "_owner", "left_anti").drop("_owner")


def erase_users(friend_lists: DataFrame, profile_lines: DataFrame, requests: DataFrame, friends_path: str, lines_path: str) -> None:
    """Write the cleaned friend lists as a table and the cleaned user data as text lines in
    file order, each into a new folder, and fail if an erased id is left in either."""
    spark = friend_lists.sparkSession
    without_friends(friend_lists, requests).write.mode("errorifexists").parquet(friends_path)
    write_ordered_lines(without_lines(profile_lines, requests), "line", [F.col("line_no")], lines_path)

    left = named_users(spark.read.parquet(friends_path), spark.read.text(lines_path), "value")
    if not left.join(requests, "user_id", "left_semi").isEmpty():
        raise ValueError(f"{friends_path} or {lines_path} still names erased users")
