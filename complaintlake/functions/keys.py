"""Deterministic content keys of the silver tables.

A key is the lower-case hex SHA-256 of its parts joined by ``|`` with no escaping and null
parts written as ``''``. Timestamps enter as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` in UTC, the
fraction without trailing zeros and left out when it is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlake.functions.text import col_


def utc_timestamp_text(ts: Column | str) -> Column:
    """``2024-03-05 01:02:10.5+00``; needs the session time zone set to UTC."""
    ts = col_(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
            F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
            F.lit("+00"),
        ),
    )


def content_key(*parts: Column) -> Column:
    """SHA-256 hex of the parts joined by ``|``, nulls as empty strings."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)


def textual_key(text, created_at, user_id, feedback_id, company) -> Column:
    """Key of a complaint with a narrative: text|ts|user_id|feedback_id|company."""
    return content_key(col_(text), utc_timestamp_text(created_at), col_(user_id), col_(feedback_id), col_(company))


def nontextual_key(created_at, user_id, feedback_id, company, product_raw) -> Column:
    """Key of a complaint without a narrative: ts|user_id|feedback_id|company|product."""
    return content_key(utc_timestamp_text(created_at), col_(user_id), col_(feedback_id), col_(company), col_(product_raw))
