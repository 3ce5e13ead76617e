"""Total orders over counted results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_counts(df: DataFrame, count: str, keys: list[str], descending: bool = False) -> DataFrame:
    """``df`` ordered by ``count`` (numerically, ascending or descending), then by
    ``keys`` ascending, so ties have one fixed order.

    ``orderBy`` samples the keys and range-partitions the rows, so the sort runs in
    parallel and the partitions come out in order.
    """
    first = F.desc(count) if descending else F.asc(count)
    return df.orderBy(first, *[F.asc(k) for k in keys])
