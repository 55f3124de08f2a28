"""Column expressions shared by every model: cleaning, safe casts and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from beatbook.functions.casts import (
    parse_decimal_text,
    parse_iso_date,
    parse_timestamp_text,
    parse_utc_text,
    safe_divide,
    zero_to_null,
)
from beatbook.functions.keys import (
    NULL_KEY_TOKEN,
    date_key,
    surrogate_key,
    surrogate_key_custom,
)
from beatbook.functions.text import clean_text, strip_space_separators

__all__ = [
    "NULL_KEY_TOKEN",
    "clean_text",
    "date_key",
    "parse_decimal_text",
    "parse_iso_date",
    "parse_timestamp_text",
    "parse_utc_text",
    "safe_divide",
    "strip_space_separators",
    "surrogate_key",
    "surrogate_key_custom",
    "zero_to_null",
]
