"""Join helpers: broadcast a side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast. Rule and itemset rows are a few
# hundred bytes, so this keeps a broadcast well under a gigabyte. A session may
# lower or raise it with ``spark.cartlens.broadcastMaxRows``.
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.cartlens.broadcastMaxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def sized_broadcast(small: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint ``small`` for broadcast when its row count is within the limit.

    Pass ``n_rows`` when it is already known; otherwise ``small`` is counted
    (persist it first). Beyond the limit the join stays a shuffle join, where
    adaptive execution splits skewed keys.
    """
    if n_rows is None:
        n_rows = small.count()
    return F.broadcast(small) if n_rows <= broadcast_limit(small) else small
