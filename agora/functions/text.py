"""Text expressions for posts and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_text(full_text: str = "full_text", text: str = "text") -> Column:
    """The extended text of a post when present, else its short text."""
    return F.coalesce(F.col(full_text), F.col(text))


def strip_non_ascii(text: Column) -> Column:
    """``text`` with every character outside U+0000..U+007F removed, nothing else changed."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def whitespace_words(text: Column) -> Column:
    """The white-space-separated words of ``text`` as an array, without empty pieces."""
    return F.filter(F.split(text, r"\s+"), lambda w: w != F.lit(""))


def hashtags(text: Column) -> Column:
    """Every hashtag in ``text``, lower-cased and in order of occurrence.

    A hashtag is ``#`` followed by the longest run of ASCII letters, digits and
    underscores (at least one), so ``#Corona!`` gives ``#corona``.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"(#[A-Za-z0-9_]+)"), 1), lambda t: F.lower(t)
    )
