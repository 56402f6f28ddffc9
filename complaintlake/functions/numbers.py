"""Lenient number reading for the optional rating field.

A value is read the way a decimal float literal is: after stripping white space, an optional
sign, digits with an optional point and fraction (or a fraction alone), an optional exponent,
single underscores between digits, or ``nan``/``inf``/``infinity`` in any case. Anything else
becomes null instead of failing the record. A regex guard is needed because Spark's own cast
accepts ``4d``, ``4f`` and hexadecimal floats and rejects underscores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlake.functions.text import col_, strip_whitespace

_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_LITERAL = (
    r"^[+-]?(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:[eE][+-]?" + _DIGITS + r")?$"
)
_NAN = r"^[+-]?(?i:nan)$"
_POS_INF = r"^\+?(?i:inf|infinity)$"
_NEG_INF = r"^-(?i:inf|infinity)$"


def lenient_double(c: Column | str) -> Column:
    """Text to double, null when it is not a decimal literal."""
    s = strip_whitespace(col_(c))
    return (
        F.when(s.rlike(DECIMAL_LITERAL), F.regexp_replace(s, "_", "").try_cast("double"))
        .when(s.rlike(_NAN), F.lit(float("nan")))
        .when(s.rlike(_POS_INF), F.lit(float("inf")))
        .when(s.rlike(_NEG_INF), F.lit(float("-inf")))
    )
