"""Birth-date parsing and ages in completed years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_mdy_date(text: Column | str) -> Column:
    """A date from strict ``M/d/yyyy`` text, else NULL.

    Month and day have one or two digits, the year four, with nothing else around
    them; the date must exist in the calendar (``2/30/1988`` and ``2/29/1990`` give
    NULL).
    """
    c = F.col(text) if isinstance(text, str) else text
    shaped = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, "M/d/yyyy"))


def completed_years(birth: Column | str, as_of: dt.date | str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; NULL when either is NULL or birth is later.

    Compares ``yyyymmdd`` integers, so a 29 February birthday is reached on 1 March
    in other years.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    if isinstance(as_of, Column):
        a = as_of
    else:
        a = F.lit(str(as_of)).cast("date")

    def ymd(d: Column) -> Column:
        return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)

    years = F.floor((ymd(a) - ymd(b)) / 10000).cast("int")
    return F.when(b <= a, years)


def utc_month(at: Column | str) -> Column:
    """First day of the calendar month of a timestamp in UTC, in any session time zone."""
    day = F.floor(F.unix_seconds(at) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")
