"""Text cleaning applied to free-text and code columns of the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, the eleven spaces U+2000 to U+200A, narrow no-break space,
# medium mathematical space and ideographic space. Tabs and newlines are not
# separators and are kept, so a value with a trailing tab stays distinct.
SPACE_SEPARATORS = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space_separators(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators (a character scan, no regex)."""
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def clean_text(c: Column | str) -> Column:
    """Trim space separators, lower-case, and turn empty text into NULL.

    Idempotent and case-blind: ``' Theft '``, ``'THEFT'`` and ``'theft'`` all
    clean to ``'theft'``; a blank value becomes NULL.
    """
    return F.nullif(F.lower(strip_space_separators(c)), F.lit(""))
