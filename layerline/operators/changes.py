"""What changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.operators.merge import require_keys


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``after`` that are new or differ from ``before``: the keys, ``change``, ``changed``, the other columns.

    ``change`` is ``insert`` or ``update``, ``changed`` names the columns that
    differ, in table order; nulls equal nulls. Rows that are gone are not
    reported. Both versions have one row for each key and no null keys.
    """
    keys = require_keys(keys)
    others = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.struct(*others).alias("_before"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in others]
    new = F.col("_before").isNull()
    changed = F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return after.join(old, keys, "left").select(
        *keys, F.when(new, "insert").otherwise("update").alias("change"), changed.alias("changed"), *others
    ).where("change = 'insert' OR size(changed) > 0")
