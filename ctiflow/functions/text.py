"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: Unicode whitespace plus the
# information separators U+001C..U+001F.  In code-point order: TAB, LF, VT,
# FF, CR, FS, GS, RS, US, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD .. HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK
# SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column) -> Column:
    """Remove all Unicode whitespace from both ends; NULL stays NULL.

    ``btrim`` with the explicit character set works inward from both ends,
    so its cost does not grow with the length of the text.
    """
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))
