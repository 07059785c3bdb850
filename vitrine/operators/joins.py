"""Joins against small lookup tables, broadcast only behind a size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the table has at most `limit` rows; reads at most limit + 1 rows."""
    return small.limit(limit + 1).count() <= limit


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is within the limit.

    Beyond the limit the join is left to Spark's planner (a shuffle join),
    so a lookup that grows with the data never floods executor memory.
    """
    side = F.broadcast(small) if fits_broadcast(small, limit) else small
    return big.join(side, on, how)
