"""Telling the rows of a table apart, whatever their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.sources.staging import staged


def numbered(docs: DataFrame) -> DataFrame:
    """``row``, a number that no other row has, and ``doc``, the row of ``docs`` as a struct.

    Ids may be missing or shared, and rows may repeat; a decision about one of
    them holds for its number alone. The table is written once, so that the
    numbers stay the same however often it is read, also after an executor is lost.
    """
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
