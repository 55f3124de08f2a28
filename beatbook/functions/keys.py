"""Hashed surrogate keys and the integer calendar key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token that stands for NULL inside a hashed key, and the separator between
# key parts. Both must stay exactly as they are so that keys computed here
# equal keys computed by the warehouse's earlier SQL models.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# The older hand-written form: pipe separator and a shorter NULL token.
CUSTOM_NULL_TOKEN = "__null__"
CUSTOM_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(
    cols: Sequence[Column | str],
    sep: str = KEY_SEPARATOR,
    null_token: str = NULL_KEY_TOKEN,
) -> Column:
    """Order-sensitive, NULL-safe md5 over the text of ``cols``.

    Each value is cast to text, NULL becomes ``null_token``, and the parts are
    joined with ``sep`` before hashing. The separator is not escaped, so
    ``('a-b', 'c')`` and ``('a', 'b-c')`` share a key; the dimension's
    uniqueness check is what catches that.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def surrogate_key_custom(cols: Sequence[Column | str]) -> Column:
    """The hand-written key form: ``'|'`` separator, ``'__null__'`` for NULL."""
    return surrogate_key(cols, sep=CUSTOM_SEPARATOR, null_token=CUSTOM_NULL_TOKEN)


def date_key(d: Column | str) -> Column:
    """YYYYMMDD as an integer; NULL for a NULL date."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
