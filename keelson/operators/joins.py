"""Joining a small per-group table onto a large one."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side (in rows) that is broadcast; per-vessel tables stay far below it.
BROADCAST_MAX_ROWS = 1_000_000


def attach_small(big: DataFrame, small: DataFrame, on, how: str = "left",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a table of at most one row per key (e.g. per-vessel statistics) onto ``big``.

    The small side is materialised and counted first; it is broadcast only when
    its row count is within ``max_rows``, so a busy vessel's rows never need to
    be shuffled onto one task.  Beyond the bound the join falls back to a shuffle
    join, where adaptive execution splits skewed partitions.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=list(on), how=how)
