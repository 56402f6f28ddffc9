"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side up to this many rows is shipped to every task; beyond it the join shuffles and
# adaptive execution picks the strategy and splits skewed partitions.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    bounded_by: DataFrame | int | None = None,
) -> DataFrame:
    """Join ``big`` with a side expected to be small: broadcast it when the bound holds.

    ``bounded_by`` is a cheap frame with at least as many rows as ``small`` can have (for
    example the load table for a per-load result); counting it instead of ``small`` avoids
    evaluating ``small``'s whole plan twice. It can also be that number of rows.
    """
    probe = small if bounded_by is None else bounded_by
    fits = probe <= max_rows if isinstance(probe, int) else is_small(probe, max_rows)
    side = F.broadcast(small) if fits else small
    return big.join(side, on, how)
