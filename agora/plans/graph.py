"""Friend-graph queries over the ``friend_lists`` and ``profile_lines`` tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame, except the
iterative algorithms, which run their rounds before returning the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import graph as g
from agora.operators import graph_algorithms as ga
from agora.operators import graph_closeness as gc
from agora.operators import profiles as pr
from agora.sources import listed_edges, load_profiles, read_table
from agora.sources import load_adjacency as parse_adjacency
from agora.sources.parse import rejected_profile_lines as quarantine_profile_lines
from agora.runtime import materialize

HOP_SOURCE = 10
SUGGEST_FOR = (10, 20, 50, 150)


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_edges(read_table(spark, data_dir, "friend_lists"))


def _shared_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed listings written once as a compact table, for queries that read them
    several times (the raw lists are split and validated once, and later joins are
    planned from the table's real size)."""
    return materialize(_edges(spark, data_dir), "listed-edges")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_profiles(read_table(spark, data_dir, "profile_lines"))


def _ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_ages(_profiles(spark, data_dir))


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated friend set per user."""
    return parse_adjacency(read_table(spark, data_dir, "friend_lists"))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed friendship, smaller id first."""
    return g.friend_pairs(_edges(spark, data_dir))


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared friends of every friend pair."""
    return g.mutual_friend_lists(_shared_edges(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shared friends per pair, ascending."""
    return g.mutual_friend_counts(_shared_edges(spark, data_dir))


def top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs tied at the most shared friends."""
    return g.top_mutual_pairs(_shared_edges(spark, data_dir))


def mutual_friend_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per shared-friend count."""
    return g.mutual_friend_count_histogram(_shared_edges(spark, data_dir))


def friend_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per friend-list size."""
    return g.friend_degree_distribution(_edges(spark, data_dir))


def one_way_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings the listed user does not return."""
    return g.one_way_friendships(_shared_edges(spark, data_dir))


def dangling_friend_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids without a list of their own."""
    return g.dangling_friend_ids(_shared_edges(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each user."""
    return ga.triangle_counts(g.friend_pairs(_edges(spark, data_dir)))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient of each user."""
    return ga.clustering_coefficients(g.friend_pairs(_edges(spark, data_dir)))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of each user, labelled by its smallest id."""
    edges = _shared_edges(spark, data_dir)
    return ga.connected_components(g.friend_pairs(edges), edges.select("user_id").distinct())


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over directed listings."""
    return ga.pagerank(_shared_edges(spark, data_dir))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community labels after five label-propagation rounds."""
    return ga.label_propagation(g.friend_pairs(_edges(spark, data_dir)), rounds=5)


def k_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every user."""
    return ga.core_numbers(g.friend_pairs(_edges(spark, data_dir)))


def friend_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest hops from user 10 to every reachable user."""
    return ga.hop_distances(g.friend_pairs(_edges(spark, data_dir)), HOP_SOURCE)


def approx_friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users within two hops."""
    return ga.approx_two_hop_reach(g.friend_pairs(_edges(spark, data_dir)))


def similar_users_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users with highly similar friend sets."""
    return ga.similar_users(_shared_edges(spark, data_dir))


def load_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per user."""
    return _profiles(spark, data_dir)


def rejected_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines that yield no current profile, with the reason."""
    return quarantine_profile_lines(read_table(spark, data_dir, "profile_lines"))


def profile_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date and age of each profiled user."""
    return _ages(spark, data_dir)


def friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the friend's name and birth date."""
    return pr.friend_profiles(_edges(spark, data_dir), _profiles(spark, data_dir))


def mutual_friend_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and birth date of each shared friend of every pair."""
    return pr.mutual_friend_details(_shared_edges(spark, data_dir), _profiles(spark, data_dir))


def max_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each user's oldest listed friend."""
    return pr.max_friend_age(_edges(spark, data_dir), _ages(spark, data_dir))


def friend_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest, mean and oldest friend age per user."""
    return pr.friend_age_stats(_edges(spark, data_dir), _ages(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled users per age."""
    return pr.age_distribution(_ages(spark, data_dir))


def friend_age_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend pairs per age difference."""
    return pr.friend_age_gap_distribution(_edges(spark, data_dir), _ages(spark, data_dir))


def people_you_may_know(spark: SparkSession, data_dir: str) -> DataFrame:
    """People each user shares friends with but is not friends with, best first."""
    return g.people_you_may_know(_shared_edges(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's profile."""
    return pr.profile_history(read_table(spark, data_dir, "profile_lines"))


def _written_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friend pairs, written once for queries that read them in every round."""
    return materialize(g.friend_pairs(_edges(spark, data_dir)), "friend-pairs")


def friendship_truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firmly common friends hold each friendship together."""
    return gc.truss_numbers(_written_pairs(spark, data_dir))


def harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each user is to all others."""
    return gc.harmonic_centrality(_written_pairs(spark, data_dir))


def suggest_friends_by_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new friends for four users, by random walks."""
    return gc.suggest_by_walks(_written_pairs(spark, data_dir), list(SUGGEST_FOR))


def widest_reach_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten users who together reach as many people as possible."""
    return gc.widest_reach(g.friend_pairs(_edges(spark, data_dir)))
