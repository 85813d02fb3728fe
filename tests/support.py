"""Row comparison between Spark results and the rows a DuckDB statement expects."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("",)
    return ("v", v)


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, columns: list[str] | None = None) -> None:
    """Same multiset of rows (order ignored, numbers compared to 6 decimals)."""
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: got {g}, expected {w}"


def schema_of(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
