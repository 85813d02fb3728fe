"""Decoding of ``yymmdd`` birth numbers, where women's months carry +50.

``706213`` is a woman born on 13 December of year 70; ``450204`` a man born on
4 February of year 45. The century is unknown, so the year stays as written.
All functions are built-in column expressions: they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_number_parts(n: Column) -> tuple[Column, Column, Column]:
    """Split a ``yymmdd`` number into (yy, mm, dd) by integer division."""
    n = n.cast("bigint")
    yy = F.floor(n / 10000)
    mm = F.pmod(F.floor(n / 100), F.lit(100))
    dd = F.pmod(n, F.lit(100))
    return yy, mm, dd


def _valid(mm: Column, dd: Column) -> Column:
    month_ok = mm.between(1, 12) | mm.between(51, 62)
    return month_ok & dd.between(1, 31)


def birth_number_gender(n: Column) -> Column:
    """``F`` when the month carries the +50 marker, ``M`` otherwise; NULL when invalid."""
    _, mm, dd = birth_number_parts(n)
    return F.when(_valid(mm, dd), F.when(mm > 50, F.lit("F")).otherwise(F.lit("M")))


def birth_number_dob(n: Column) -> Column:
    """``yy-mm-dd`` text with an unpadded year and no century; NULL when invalid."""
    yy, mm, dd = birth_number_parts(n)
    month = F.when(mm > 50, mm - 50).otherwise(mm)
    text = F.format_string("%d-%02d-%02d", yy.cast("bigint"), month.cast("int"), dd.cast("int"))
    return F.when(_valid(mm, dd), text)
