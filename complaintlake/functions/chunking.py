"""Overlapping character windows over narratives.

Windows of ``size`` code points start every ``size - overlap`` characters; the last window
is the first one that reaches the end of the text, so 1,480 characters give two windows of
800 and not a redundant third. Null or empty text gives no window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlake.functions.text import col_

DEFAULT_SIZE = 800
DEFAULT_OVERLAP = 120


def check_window(size: int, overlap: int) -> int:
    if size <= 0 or overlap < 0 or overlap >= size:
        raise ValueError(f"need 0 <= overlap < size, got size={size}, overlap={overlap}")
    return size - overlap


def window_starts(text: Column | str, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> Column:
    """0-based window starts, empty for null or empty text."""
    stride = check_window(size, overlap)
    n = F.length(col_(text))
    extra = F.greatest(F.ceil((n - F.lit(size)) / F.lit(stride)), F.lit(0)).cast("int")
    return F.when(
        n > 0, F.sequence(F.lit(0), extra * F.lit(stride), F.lit(stride))
    ).otherwise(F.array().cast("array<int>"))
