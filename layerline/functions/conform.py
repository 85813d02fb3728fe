"""Type conformance of landing values to declared silver types.

Every check is an expression, so a bad value fails the write job that produces
it (and with it the whole table refresh) without a separate validation pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FRACTIONAL = (T.DoubleType, T.FloatType)


def int_from_text(text: Column) -> Column:
    """Integer held in text, surrounding spaces ignored; any other text gives NULL."""
    return F.trim(text.cast("string")).try_cast(T.IntegerType())


def nan_to_null(c: Column) -> Column:
    """NULL in place of NaN; other values unchanged."""
    return F.when(~F.isnan(c), c)


_INTEGRAL_RANGES = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}


def check_range(c: Column, target: T.DataType, label: str, fractional_source: bool = False) -> Column:
    """``c`` unchanged, or an error when it cannot be stored in ``target`` (any ANSI setting).

    Integral targets fail outside their range; decimal targets fail when the
    value rounded to the scale needs more digits than the precision allows.
    """
    if isinstance(target, T.DecimalType):
        limit = 10 ** (target.precision - target.scale)
        bound = F.lit(limit - 0.5 * 10 ** (-target.scale)) if fractional_source else F.lit(limit)
        bad = F.abs(c) >= bound
    else:
        lo, hi = _INTEGRAL_RANGES[type(target)]
        bad = (c < F.lit(lo)) | (c > F.lit(hi))
    message = f"value of {label} does not fit {target.simpleString()}"
    return F.when(c.isNotNull() & bad, F.raise_error(F.lit(message))).otherwise(c)


def check_length(c: Column, max_length: int, label: str) -> Column:
    """The text itself, or an error naming ``label`` when it exceeds ``max_length``."""
    message = F.concat(
        F.lit(f"value of {label} exceeds {max_length} characters: length "),
        F.length(c).cast("string"),
    )
    return F.when(F.length(c) > max_length, F.raise_error(message).cast("string")).otherwise(c)


def conform(c: Column, source_type: T.DataType, target_type: T.DataType,
            max_length: int | None = None, label: str = "column") -> Column:
    """Cast one landing column to its declared silver type with explicit checks.

    - decimals round halves away from zero, NaN becomes NULL, overflow fails;
    - integers narrow with an overflow error;
    - text keeps its value and fails when longer than its declared length.
    """
    numeric_source = isinstance(source_type, T.NumericType)
    if isinstance(target_type, T.DecimalType):
        fractional = isinstance(source_type, _FRACTIONAL)
        value = nan_to_null(c) if fractional else c
        checked = check_range(value, target_type, label, fractional) if numeric_source else value
        out = checked.cast(target_type)
    elif isinstance(target_type, T.StringType):
        out = c if isinstance(source_type, T.StringType) else c.cast("string")
    elif source_type == target_type:
        out = c
    elif type(target_type) in _INTEGRAL_RANGES and numeric_source:
        out = check_range(c, target_type, label).cast(target_type)
    else:
        out = c.cast(target_type)
    if max_length is not None:
        out = check_length(out, max_length, label)
    return out
