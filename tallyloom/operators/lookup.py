"""Broadcast a lookup table only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes under which a lookup table is shipped whole to every task.
BROADCAST_BYTES = 64 * 1024 * 1024


def table_bytes(df: DataFrame) -> int:
    """Size of all values as text, plus eight bytes for each."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8 for c in df.columns]
    return df.agg(F.sum(sum(sizes, F.lit(0)).cast("long"))).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` hinted for broadcast when its values take at most ``max_bytes``.

    The size is measured by a job over ``df``; a larger table is returned
    unhinted, and the join falls back to a shuffle (which adaptive execution
    may still turn into a broadcast from runtime sizes).
    """
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df
