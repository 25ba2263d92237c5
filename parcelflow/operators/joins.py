"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only when it is small.

    The row count of ``small`` is measured first (a cheap job over a lookup);
    beyond ``max_rows`` the join is left to the planner (sort-merge with
    adaptive skew handling) instead of being broadcast.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition where NULL equals NULL on every column."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
