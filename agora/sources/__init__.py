"""Sources and sinks: the raw feed tables, their parsers, and text files."""

from agora.sources.parse import (
    adjacency_from_edges,
    listed_edges,
    load_adjacency,
    load_businesses,
    load_profiles,
    load_ratings,
    load_reviews,
    parse_adjacency_lines,
    parse_delimited,
    rejected_profile_lines,
)
from agora.sources.readers import (
    read_businesses,
    read_delimited,
    read_friend_lists,
    read_profile_lines,
    read_ratings,
    read_reviews,
)
from agora.sources.tables import FEED_TABLES, read_table
from agora.sources.text_io import read_lines, write_lines, write_ordered_lines

__all__ = [
    "FEED_TABLES",
    "adjacency_from_edges",
    "listed_edges",
    "load_adjacency",
    "load_businesses",
    "load_profiles",
    "load_ratings",
    "load_reviews",
    "parse_adjacency_lines",
    "parse_delimited",
    "read_businesses",
    "read_delimited",
    "read_friend_lists",
    "read_lines",
    "read_profile_lines",
    "read_ratings",
    "read_reviews",
    "read_table",
    "rejected_profile_lines",
    "write_lines",
    "write_ordered_lines",
]
