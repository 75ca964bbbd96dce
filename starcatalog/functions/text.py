"""Text cleanup expressions that behave like Python's ``str.strip`` / ``str.title``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 code points):
# TAB, LF, VT, FF, CR, the four information separators U+001C..U+001F, SPACE, NEL,
# NO-BREAK SPACE, OGHAM SPACE MARK, U+2000..U+200A, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class, as few ranges, which match faster.
_STARTS = [c for c in WHITESPACE if chr(ord(c) - 1) not in WHITESPACE]
_ENDS = [c for c in WHITESPACE if chr(ord(c) + 1) not in WHITESPACE]
WS_CLASS = "[" + "".join(f"\\u{ord(a):04x}-\\u{ord(b):04x}" for a, b in zip(_STARTS, _ENDS)) + "]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def title_case(c: str | Column) -> Column:
    """First letter of every space-separated word upper case, the rest lower case."""
    return F.initcap(col_of(c))


def upper_case(c: str | Column) -> Column:
    return F.upper(col_of(c))


def single_spaced(c: str | Column) -> Column:
    """Text without outer white space, each inner run of it as one space."""
    return strip_ws(F.regexp_replace(col_of(c), WS_CLASS + "+", " "))


def same_text(c: str | Column) -> Column:
    """What texts have in common that differ only in case and white space."""
    return F.lower(single_spaced(c))
