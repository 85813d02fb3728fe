"""Mapped projection: select, order, rename and type landing columns by a table spec."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.functions.conform import conform
from layerline.mapping import MappingError, TableSpec


@dataclass(frozen=True)
class ColumnIssue:
    dataset: str
    column: str
    issue: str  # "missing" (mapped, absent) or "unmapped" (present, not mapped)


def column_issues(dataset: str, columns: list[str], spec: TableSpec) -> list[ColumnIssue]:
    """Compare a dataset's columns with the spec's source columns (exact, case-sensitive)."""
    present = list(columns)
    mapped = spec.source_columns
    issues = [ColumnIssue(dataset, c, "missing") for c in mapped if c not in present]
    issues += [ColumnIssue(dataset, c, "unmapped") for c in present if c not in mapped]
    return issues


def mapped_projection(df: DataFrame, spec: TableSpec, conform_types: bool = True,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Silver columns in ordinal order, renamed and, by default, conformed to their types.

    Unmapped columns are dropped, except those named in ``keep``, which follow
    the mapped ones unchanged. A missing mapped column is an error that names
    every missing column.
    """
    missing = [c for c in spec.source_columns if c not in df.columns]
    if missing:
        raise MappingError(f"{spec.name}: landing data lacks mapped columns {missing}")
    cols = []
    for c in spec.columns:
        src = F.col(f"`{c.source}`")
        if conform_types:
            src = conform(src, df.schema[c.source].dataType, c.data_type, c.max_length, f"{spec.name}.{c.target}")
        cols.append(src.alias(c.target))
    return df.select(*cols, *[F.col(f"`{k}`") for k in keep])
