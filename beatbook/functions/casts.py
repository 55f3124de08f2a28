"""Safe casts: text that does not parse becomes NULL and the row is kept.

The grammars are explicit regular expressions rather than Spark's lenient
``try_cast``, which would accept ``2021`` as a date or ``1.5d`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.text import strip_space_separators

# YYYY-MM-DD or YYYY/MM/DD (one separator throughout), then optionally 'T' or
# one space and HH:MM, optional :SS, optional '.' with 1 to 6 fraction digits.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,6}))?)?\z"
)

# A plain decimal: optional sign, digits with an optional point, optional
# exponent. Words, suffixes such as 'd' or 'f', and '1_000' do not match.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_EDGE_WHITESPACE = r"^[\s\p{Zs}]+|[\s\p{Zs}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: Column | str) -> Column:
    """Read a wall-clock timestamp (no zone) from text, else NULL.

    Surrounding space separators are ignored and a date alone means
    midnight. The text must match :data:`TIMESTAMP_PATTERN` exactly; it is
    then rewritten as ``YYYY-MM-DDTHH:MM:SS.ffffff`` and read by Spark's own
    cast, which rejects impossible dates and times (Feb 30, hour 24, second 60).
    """
    s = strip_space_separators(_col(c))
    ok = s.rlike(TIMESTAMP_PATTERN) & ~s.startswith("0000")
    day = F.translate(F.substring(s, 1, 10), "/", "-")
    hhmm = F.substring(s, 12, 5)
    tail = F.substring(s, 17, 20)
    time = F.when(tail.startswith("."), F.concat(hhmm, F.lit(":00"), tail)).otherwise(F.concat(hhmm, tail))
    text = F.when(F.length(s) == 10, day).otherwise(F.concat(day, F.lit("T"), time))
    return F.when(ok, text.try_cast("timestamp_ntz"))


def parse_utc_text(c: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SS[.fff]Z`` as a zone-less timestamp (drop the Z)."""
    return parse_timestamp_text(F.regexp_replace(_col(c), r"[zZ]\z", ""))


def parse_iso_date(c: Column | str) -> Column:
    """Read text that is exactly ``YYYY-MM-DD`` as a real date, else NULL."""
    s = _col(c)
    ok = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~s.startswith("0000")
    return F.when(ok, s.try_cast("date"))


def parse_decimal_text(c: Column | str) -> Column:
    """Read trimmed text written as a plain decimal number as a double, else NULL."""
    s = F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def zero_to_null(c: Column | str) -> Column:
    """Treat 0 (the source's 'unknown' sentinel) as NULL; -0.0 counts as 0."""
    return F.nullif(_col(c), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))
