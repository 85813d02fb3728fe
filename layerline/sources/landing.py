"""The landing folder: discovering datasets and reading them.

A landing folder holds one entry per dataset: a file or a folder of part files.
The dataset name is the entry's base name up to its first dot, and the reader
follows the extension: ``.csv`` is CSV with a header row, ``.parquet`` or no
extension is Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.sources.files import entries_of

LANDING_SCAN_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("path", T.StringType()),
])


def dataset_name(entry: Column) -> Column:
    """Base name up to the first dot (``accounts.parquet`` gives ``accounts``)."""
    return F.substring_index(entry, ".", 1)


def reader_format(entry: Column) -> Column:
    """``csv``, ``parquet`` or NULL for an entry name, by its extension (case-sensitive)."""
    return (
        F.when(entry.endswith(".csv"), F.lit("csv"))
        .when(entry.endswith(".parquet") | ~entry.contains("."), F.lit("parquet"))
    )


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dataset entry of ``folder``: ``name``, ``format``, ``path``.

    Entries starting with a dot or underscore are hidden. An entry with an
    unknown extension gets a NULL format instead of failing. A folder of part
    files is one entry, whose files are not listed.
    """
    found = [entry for entry in entries_of(spark, folder) if not entry[0].startswith((".", "_"))]
    entry = F.col("entry")
    return spark.createDataFrame(found, "entry string, path string").select(
        dataset_name(entry).alias("name"), reader_format(entry).alias("format"), "path")


def read_landing(spark: SparkSession, path: str, fmt: str | None = None,
                 schema: T.StructType | str | None = None, null_value: str | None = None) -> DataFrame:
    """Read one landing dataset.

    ``fmt`` defaults to the format implied by the name. CSV is read with its
    header row and inferred types unless ``schema`` is given (inference costs an
    extra pass over the file). ``null_value`` is the text that marks a missing
    value in CSV.
    """
    entry = path.rstrip("/").split("/")[-1]
    if fmt is None:
        if entry.endswith(".csv"):
            fmt = "csv"
        elif entry.endswith(".parquet") or "." not in entry:
            fmt = "parquet"
        else:
            raise ValueError(f"no reader for landing entry {entry!r}")
    if fmt == "csv":
        reader = spark.read.option("header", "true")
        if schema is not None:
            reader = reader.schema(schema)
        else:
            reader = reader.option("inferSchema", "true")
        if null_value is not None:
            reader = reader.option("nullValue", null_value)
        return reader.csv(path)
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    raise ValueError(f"unsupported landing format {fmt!r}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` from a folder of ``<name>.parquet`` entries."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
