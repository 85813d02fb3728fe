"""Scalar column functions: decoding, conformance, JSON and calendar helpers."""

from layerline.functions.birth_number import birth_number_dob, birth_number_gender, birth_number_parts
from layerline.functions.conform import check_length, conform, int_from_text, nan_to_null
from layerline.functions.dates import date_to_iso, month_start, yymmdd_to_date
from layerline.functions.json_codec import (
    TRANSACTION_FIELDS,
    TRANSACTION_SCHEMA,
    decode_json,
    encode_json,
    is_json_object,
    value_text,
)

__all__ = [
    "TRANSACTION_FIELDS",
    "TRANSACTION_SCHEMA",
    "birth_number_dob",
    "birth_number_gender",
    "birth_number_parts",
    "check_length",
    "conform",
    "date_to_iso",
    "decode_json",
    "encode_json",
    "int_from_text",
    "is_json_object",
    "month_start",
    "nan_to_null",
    "value_text",
    "yymmdd_to_date",
]
