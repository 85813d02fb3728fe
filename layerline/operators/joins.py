"""Join helpers: size-checked broadcast of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast explicitly. Above it
# the join is left to the planner (sort-merge, or a broadcast that adaptive
# execution chooses from measured sizes).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check is a row count with a limit, so it stops reading as soon as the
    bound is exceeded; on Parquet it mostly reads footers.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
