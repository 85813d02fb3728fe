"""Calendar helpers for ``yymmdd`` integers and UTC time buckets.

Banking dates are stored as ``yymmdd`` integers with no century; the century is
always an explicit argument. Time buckets use epoch arithmetic so that they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yymmdd_to_date(c: Column, century: int = 1900) -> Column:
    """Date of a ``yymmdd`` integer (or its leading six characters of text) in ``century``.

    Impossible dates give NULL.
    """
    n = F.substring(F.lpad(c.cast("string"), 6, "0"), 1, 6).try_cast("int")
    text = F.format_string(
        "%04d-%02d-%02d",
        F.lit(century) + F.floor(n / 10000).cast("int"),
        F.pmod(F.floor(n / 100), F.lit(100)).cast("int"),
        F.pmod(n, F.lit(100)).cast("int"),
    )
    return F.when(n.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def date_to_iso(c: Column) -> Column:
    """``yyyy-mm-dd`` text of a date."""
    return F.date_format(c, "yyyy-MM-dd")


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")
