"""Joins against small side tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_work_dir

# Largest side table, in rows and in bytes of text, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_TEXT_BYTES = 256 << 20


def checked_broadcast(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """side marked for broadcast when it is small enough, else left to a shuffle join, where
    adaptive execution splits skewed partitions.

    The side is written to the shared folder once, measured there and joined from there. So it
    is computed once whatever its size, and no cached table stays behind in a long-running job.
    """
    if side.isStreaming:
        return side
    folder = new_work_dir(side.sparkSession, "join-side")
    side.write.parquet(folder)
    side = side.sparkSession.read.schema(side.schema).parquet(folder)
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in side.dtypes if kind in ("string", "binary")]
    rows, size = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(sum(text, F.lit(0))), F.lit(0))).first()
    return F.broadcast(side) if rows <= limit and size <= BROADCAST_TEXT_BYTES else side
