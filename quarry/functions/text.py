"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def rstrip_whitespace(col: Column) -> Column:
    """Remove all trailing Unicode white space; leading and inner spaces stay."""
    return F.rtrim(col, F.lit(UNICODE_WHITESPACE))
