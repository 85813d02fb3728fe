"""Per-table clean-up applied to landing data before it is mapped to silver.

Clean-ups are plain ``DataFrame -> DataFrame`` functions registered by silver
table name; a table without one passes through unchanged. They are lazy
projections, so Catalyst folds them into the load's single scan-and-write stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.birth_number import birth_number_dob, birth_number_gender
from layerline.functions.conform import int_from_text

Cleanup = Callable[[DataFrame], DataFrame]


def clean_clients(df: DataFrame) -> DataFrame:
    """Replace ``birth_number`` by ``gender`` and ``dob``; invalid numbers give NULL for both."""
    n = F.col("birth_number")
    return df.withColumns({"gender": birth_number_gender(n), "dob": birth_number_dob(n)}).drop("birth_number")


def clean_transactions(df: DataFrame) -> DataFrame:
    """Turn the account text into an integer; text that is not an integer becomes NULL."""
    if isinstance(df.schema["account_id"].dataType, T.StringType):
        return df.withColumn("account_id", int_from_text(F.col("account_id")))
    return df


def null_markers(df: DataFrame, markers: Iterable[str]) -> DataFrame:
    """NULL in place of any text value that is exactly one of ``markers``."""
    marks = list(markers)
    if not marks:
        return df
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(marks), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


CLEANUPS: dict[str, Cleanup] = {
    "clients": clean_clients,
    "transactions": clean_transactions,
}


def preprocess(table: str, df: DataFrame, registry: dict[str, Cleanup] | None = None) -> DataFrame:
    """Apply the clean-up registered for silver table ``table``, if any."""
    fn = (CLEANUPS if registry is None else registry).get(table)
    return df if fn is None else df.transform(fn)
