"""JSON encoding and decoding of transaction messages.

Decoding is permissive: a value that does not fit its field's type becomes NULL
while the other fields are kept, and a message that is not a JSON object gives a
row of NULLs. Both directions are built-in expressions (``from_json`` /
``to_json``), so they stay in the JVM and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed schema of a transaction message, field by field.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("k_symbol", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("account", T.LongType()),
])
TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]


def value_text(value: Column) -> Column:
    """Message bytes decoded as UTF-8 text."""
    return value.cast("string")


def decode_json(text: Column, schema: T.StructType = TRANSACTION_SCHEMA) -> Column:
    """Parse JSON text into a struct of ``schema``; see the module notes for bad input."""
    # The parser alone would also fill fields from a text that breaks off or goes on after its first object.
    return F.from_json(F.when(is_json_object(text), text), schema, {"mode": "PERMISSIVE"})


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object, false for anything else (NULL text included).

    As the only element of an array the text must be valid to its last
    character; its keys tell an object from other values. A text that closes the
    array itself, such as ``{}] x``, hides what follows it, and so has no room for
    another element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    open_ended = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & open_ended & F.json_object_keys(text).isNotNull(), F.lit(False))


def sent_numbers(text: Column, *fields: str) -> Column:
    """A struct of ``fields``, each the value of a number in the text's one JSON object, else NULL."""
    return F.from_json(F.when(is_json_object(text), text), ", ".join(f"`{field}` DOUBLE" for field in fields))


def encode_json(*cols: Column | str) -> Column:
    """One JSON object per row, with NULL fields written as ``null`` instead of omitted."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
