"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that extract senders use for "no value"; a cell exactly equal to one becomes null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")

# Characters with the Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """The value, or null when it is exactly one of NULL_TOKENS (no trimming, case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_category(c: Column | str) -> Column:
    """Trim Unicode white space and lower-case; null stays null."""
    return F.lower(strip_ws(c))
