"""Size-checked broadcast of dimension tables.

Dimension tables (catalog, lexicon, families, aliases) do not grow with
recipes or pantries.  A join side is broadcast only after the rows that would
be sent are counted and measured; a larger side is left to the planner, which
then shuffles both sides.  The check stops early on a large table.  Its answer
is never kept, since a table may have grown by the next job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG


def fits(
    df: DataFrame,
    max_rows: int = DEFAULT_CONFIG.max_broadcast_rows,
    max_bytes: int = DEFAULT_CONFIG.max_broadcast_bytes,
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and, written as JSON, ``max_bytes`` bytes."""
    size = F.octet_length(F.to_json(F.struct("*"))).alias("size")
    seen = df.limit(max_rows + 1).select(size).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    return seen["rows"] <= max_rows and (seen["bytes"] or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = DEFAULT_CONFIG.max_broadcast_rows) -> DataFrame:
    """``df`` with a broadcast hint when it ``fits``.  Pass the side as it is sent, after any explode."""
    return F.broadcast(df) if fits(df, max_rows) else df
