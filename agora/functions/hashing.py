"""Deterministic hash buckets, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(text: Column, buckets: int) -> Column:
    """The integer value of the first 8 hex digits of ``md5(text)``, modulo ``buckets``."""
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
