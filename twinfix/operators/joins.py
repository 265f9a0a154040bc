"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count is taken first (``df`` should be a small, derived dimension such
    as a roster), so the broadcast side has a proven size. Larger inputs are
    returned as they are and join by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
