"""Text predicates and clean-ups used across the loaders and the silver layer.

Three notions of "blank" coexist on purpose:

* validation treats only the empty string as missing (:func:`empty_to_null`);
* the narrative flag ignores every kind of Unicode white space (:func:`has_real_text`);
* the silver split trims only the plain space U+0020 (:func:`has_nonspace_text`).

Everything here is a native Column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and str.isspace() define it: tab, LF, VT, FF, CR,
# the information separators U+001C..U+001F, space, NEL U+0085, every Unicode space
# separator (U+00A0, U+1680, U+2000..U+200A, U+202F, U+205F, U+3000) and the line and
# paragraph separators U+2028, U+2029. Written as a Java regex character class.
WHITESPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WHITESPACE = "[" + WHITESPACE_CHARS + "]"
NON_WHITESPACE = "[^" + WHITESPACE_CHARS + "]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same set as literal characters, for btrim (no regex needed to strip the ends).
WHITESPACE_LITERAL = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.btrim(col_(c), F.lit(WHITESPACE_LITERAL))


def empty_to_null(c: Column | str) -> Column:
    """Only the empty string becomes null; nothing is trimmed."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def has_real_text(c: Column | str) -> Column:
    """True when the value is not null and keeps a character once white space is ignored."""
    return F.coalesce(col_(c).rlike(NON_WHITESPACE), F.lit(False))


def has_nonspace_text(c: Column | str) -> Column:
    """True when the value is not null and is not empty after trimming U+0020 only."""
    return F.coalesce(col_(c).rlike("[^ ]"), F.lit(False))
