"""Keyed merge (type-1 upsert) of a batch into a target table.

Incoming rows replace every target row with the same key, new keys are added,
and target rows the batch does not name are kept; nothing is deleted. A NULL
key matches nothing, so batch rows with a NULL key are always added.

The merged table is ``batch UNION ALL (target ANTI JOIN batch keys)``: one
anti-join, because the updated and inserted parts together are the batch
itself. Spark broadcasts the batch keys when the batch is small and falls back
to a shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("a keyed merge needs at least one key column")
    if len(set(keys)) != len(keys):
        raise ValueError(f"repeated key columns in {keys}")
    return keys


def key_set(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL key tuples of ``df`` (NULL keys can never match)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.select(*keys).where(not_null).distinct()


def _aligned(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch columns in target order, cast to the target's types."""
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    return batch.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])


@dataclass(frozen=True)
class MergeParts:
    updated: DataFrame   # batch rows whose key exists in the target
    inserted: DataFrame  # batch rows whose key is new or NULL
    retained: DataFrame  # target rows the batch does not name


def merge_parts(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> MergeParts:
    """The three parts of a keyed merge, each a lazy DataFrame."""
    keys = require_keys(keys)
    batch = _aligned(batch, target)
    target_keys = key_set(target, keys)
    batch_keys = key_set(batch, keys)
    return MergeParts(
        updated=batch.join(target_keys, keys, "left_semi"),
        inserted=batch.join(target_keys, keys, "left_anti"),
        retained=target.join(batch_keys, keys, "left_anti"),
    )


def keyed_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The merged table: every batch row, plus the target rows whose key the batch does not name."""
    keys = require_keys(keys)
    batch = _aligned(batch, target)
    retained = target.join(key_set(batch, keys), keys, "left_anti").select(*target.columns)
    return batch.unionByName(retained)


def _best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], pick,
                  drop_null_keys: bool) -> DataFrame:
    keys = require_keys(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(f"`{c}`").alias(c) for c in others],
    )
    best = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (lexicographic, NULL smallest).

    Implemented as ``max(struct(order..., row))`` per key. Spark runs it as a
    sort aggregate with a partial aggregation in every map task, so a hot key
    is reduced to one row per task before the shuffle and never lands whole in
    one task. Ties on ``order`` fall back to the remaining columns, which makes
    the choice deterministic.
    """
    return _best_per_key(df, keys, order, F.max, drop_null_keys)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     drop_null_keys: bool = True) -> DataFrame:
    """Like :func:`latest_per_key` with the smallest ``order`` tuple."""
    return _best_per_key(df, keys, order, F.min, drop_null_keys)
