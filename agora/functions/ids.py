"""Parsing of numeric ids written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id(token: Column | str, strip: str = " \t") -> Column:
    """A bigint id from text, or NULL.

    The token is valid when, after removing the characters in ``strip`` from both
    ends, it is a non-empty run of ASCII digits whose value fits a bigint.
    """
    c = F.col(token) if isinstance(token, str) else token
    trimmed = F.trim(c, F.lit(strip))
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))
