"""Rendering of values as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trim_fraction(text: Column) -> Column:
    # '5.00000000000000' -> '5.0', '3.50000000000000' -> '3.5'
    no_zeros = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(no_zeros, r"\.$", ".0")


def shortest_double_text(x: Column) -> Column:
    """The shortest decimal text that reads back as the same double, with at least one
    digit after the point (``5.0``, ``3.5``, ``3.6666666666666665``).

    Tries 15, 16 and 17 significant digits and keeps the first that round-trips, so the
    result does not depend on the JVM's ``Double.toString``.  Meant for values written
    without an exponent, such as ratings.
    """
    candidates = [_trim_fraction(F.format_string(f"%.{p}g", x)) for p in (15, 16, 17)]
    out = candidates[2]
    for cand in reversed(candidates[:2]):
        out = F.when(cand.try_cast("double") == x, cand).otherwise(out)
    return F.when(x.isNotNull(), out)


def bracket_list(items: Column) -> Column:
    """An array rendered as ``[a, b, c]``, or ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(items.cast("array<string>"), ", "), F.lit("]"))
