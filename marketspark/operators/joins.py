"""Joins of a large table to a table that is expected to be small.

A broadcast join copies its small side to every executor, so it is only safe
when that side's size is known. Here the small side is materialised with a
reliable checkpoint (in ``spark.checkpoint.dir``, which survives the loss of
an executor), its exact row count is read, and it is broadcast only under a
row bound; beyond the bound the join is left to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.session import shared_dir

# At most this many rows are broadcast. One row per calendar date stays far
# below it (a century of dates is under 37,000 rows).
MAX_BROADCAST_ROWS = 500_000


def join_checked_small(big: DataFrame, small: DataFrame, on, how: str = "left",
                       max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it only when its counted size
    is at most ``max_rows``."""
    shared_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, on, how)
