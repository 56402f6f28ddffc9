"""Free-form date parsing for the ``Date received`` field.

The text is stripped of white space and every ``Z`` is removed; then six layouts are tried
in order (all numbers may be unpadded, the year has four digits, the whole text must match):

1. ``year-month-day hour:minute:second``
2. ``year-month-day``
3. ``month/day/year hour:minute``
4. ``month/day/year``
5. ``year-month-day'T'hour:minute:second``
6. the same with a fraction of one to six digits

Failing all, the stripped original (``Z`` kept) is read as ISO 8601: ``YYYY-MM-DD``,
optionally one separator character and ``HH[:MM[:SS[.fraction]]]`` with an optional
``+HH:MM``/``-HH:MM`` offset. Values without an offset are UTC.

Each layout is matched with a regex and rewritten into Spark's canonical timestamp text with
an explicit zone, then cast with ``try_cast``; the cast rejects impossible dates such as
``2024-02-30``. The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlake.functions.text import WHITESPACE, col_, strip_whitespace

_YEAR = r"([0-9]{4})"
_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_DAY = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_HOUR = r"(2[0-3]|[01][0-9]|[0-9])"
_MINUTE = r"([0-5][0-9]|[0-9])"
_SECOND = r"(6[01]|[0-5][0-9]|[0-9])"
_ISO_DATE = _YEAR + "-" + _MONTH + "-" + _DAY
_US_DATE = _MONTH + "/" + _DAY + "/" + _YEAR
_GAP = WHITESPACE + "+"

# (pattern, replacement into "y-m-d h:m:s[.f]") for the six layouts, in trial order.
LAYOUTS = [
    ("^" + _ISO_DATE + _GAP + _HOUR + ":" + _MINUTE + ":" + _SECOND + "$", "$1-$2-$3 $4:$5:$6"),
    ("^" + _ISO_DATE + "$", "$1-$2-$3 0:0:0"),
    ("^" + _US_DATE + _GAP + _HOUR + ":" + _MINUTE + "$", "$3-$1-$2 $4:$5:0"),
    ("^" + _US_DATE + "$", "$3-$1-$2 0:0:0"),
    ("^" + _ISO_DATE + "[Tt]" + _HOUR + ":" + _MINUTE + ":" + _SECOND + "$", "$1-$2-$3 $4:$5:$6"),
    (
        "^" + _ISO_DATE + "[Tt]" + _HOUR + ":" + _MINUTE + ":" + _SECOND + r"\.([0-9]{1,6})$",
        "$1-$2-$3 $4:$5:$6.$7",
    ),
]

ISO_FALLBACK = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[\s\S]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
    r"([+-][0-9]{2}:[0-9]{2})?)?$"
)


def _iso_local_and_offset(s: Column) -> tuple[Column, Column]:
    """The written date and time as a UTC timestamp, and the written offset in seconds; null where impossible.

    Offsets reach up to a day, which is more than the zones that a cast can read.
    """
    def g(i: int) -> Column:
        return F.regexp_extract(s, ISO_FALLBACK, i)

    def or_zero(c: Column) -> Column:
        return F.when(c == "", F.lit("0")).otherwise(c)

    frac, offset = g(7), g(8)
    local = F.concat(
        g(1), F.lit("-"), g(2), F.lit("-"), g(3), F.lit(" "),
        or_zero(g(4)), F.lit(":"), or_zero(g(5)), F.lit(":"), or_zero(g(6)),
        F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z"),
    )
    hours, minutes = F.substring(offset, 2, 2).try_cast("int"), F.substring(offset, 5, 2).try_cast("int")
    seconds = F.when((hours < 24) & (minutes < 60), (hours * 3600 + minutes * 60) * F.when(offset.startswith("-"), -1).otherwise(1))
    return local.try_cast("timestamp"), F.when(offset == "", F.lit(0)).otherwise(seconds)


def _layout_tries(z: Column, write) -> Column:
    """Try the six layouts on ``z``, routed by cheap character tests to the one or two that can match."""
    def attempt(i: int) -> Column:
        p, r = LAYOUTS[i]
        return F.when(z.rlike(p), write(F.regexp_replace(z, p, r)))

    has_slash = F.instr(z, "/") > 0
    has_t = (F.instr(z, "T") > 0) | (F.instr(z, "t") > 0)
    return (
        F.when(has_slash, F.coalesce(attempt(2), attempt(3)))
        .when(has_t, F.coalesce(attempt(4), attempt(5)))
        .otherwise(F.coalesce(attempt(0), attempt(1)))
    )


def normalise_parts(s: Column, z: Column) -> Column:
    """:func:`normalise_timestamp` from the stripped text ``s`` and ``z`` (``s`` without any Z)."""
    layout = _layout_tries(z, lambda local: F.concat(local, F.lit("Z")).try_cast("timestamp"))
    local, offset = _iso_local_and_offset(s)
    iso = F.when(s.rlike(ISO_FALLBACK), F.timestamp_micros(F.unix_micros(local) - offset.cast("long") * 1_000_000))
    return F.coalesce(layout, iso)


def normalise_timestamp(c: Column | str) -> Column:
    """Free-form date text to a UTC timestamp, or null when it cannot be read.

    A layout whose regex matches but whose date is impossible falls through to the ISO
    reading, as a trial-and-error parser would.
    """
    s = strip_whitespace(col_(c))
    return normalise_parts(s, F.replace(s, F.lit("Z"), F.lit("")))


def written_date_midnight(c: Column | str) -> Column:
    """Midnight UTC of the calendar date as written in the text (an offset does not move it).

    Null when :func:`normalise_timestamp` cannot read the text.
    """
    s = strip_whitespace(col_(c))
    z = F.replace(s, F.lit("Z"), F.lit(""))

    def day_if_valid(local: Column) -> Column:
        ok = F.concat(local, F.lit("Z")).try_cast("timestamp").isNotNull()
        return F.when(ok, F.concat(F.substring_index(local, " ", 1), F.lit(" 0:0:0Z")).try_cast("timestamp"))

    layout = _layout_tries(z, day_if_valid)
    local, offset = _iso_local_and_offset(s)
    midnight = F.unix_micros(local) - F.pmod(F.unix_micros(local), F.lit(86_400_000_000))
    return F.coalesce(layout, F.when(s.rlike(ISO_FALLBACK) & offset.isNotNull(), F.timestamp_micros(midnight)))
