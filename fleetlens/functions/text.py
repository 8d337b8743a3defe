"""Text cleaning expressions for hand-typed field data.

Field workbooks are typed by people: serials arrive padded with tabs, no-break spaces or
ideographic spaces and in mixed case. Everything here is a built-in Spark expression, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 code points: the ASCII controls
# \t \n \v \f \r and \x1c-\x1f, space, NEL, no-break space, the Unicode space separators,
# line and paragraph separators). Stripping removes exactly these from both ends.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
# The same characters for use inside a regular expression's brackets. Ranges match several times
# faster than a list of all characters.
WHITESPACE_RANGES = r"\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Unlike ``F.trim(col)``, which removes only the ASCII space, this removes tabs,
    no-break spaces, U+3000 and the rest of the set above.
    """
    return F.trim(_col(col), F.lit(WHITESPACE))


def normalize_key(col: Column | str) -> Column:
    """A serial number as a join key: stripped, then upper-cased; NULL stays NULL."""
    return F.upper(strip(col))


def normalize_name(col: Column | str) -> Column:
    """A typed name for comparison: stripped, upper-cased, each inner run of white space one space."""
    return F.upper(F.regexp_replace(strip(col), f"[{WHITESPACE_RANGES}]+", " "))


def clean_text(col: Column | str, default: str | None = None) -> Column:
    """Fill a missing value with ``default``, then strip.

    The order matters: an all-space value becomes ``''``, not the default.
    """
    c = _col(col)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return strip(c)


def status_flag(col: Column | str, value: str = "Deployed") -> Column:
    """True exactly when the (already stripped) value equals ``value``, case-sensitive.

    A missing value gives false rather than NULL.
    """
    return _col(col).eqNullSafe(F.lit(value))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    c = _col(col)
    return c.isNull() | (strip(c) == F.lit(""))
