"""Size-checked broadcast of lookup tables.

A lookup is broadcast only after counting that it holds at most ``max_rows``
rows; beyond that bound the join falls back to Spark's shuffle strategies.
When the lookup is derived from a small raw table (a projection, filter or
de-duplication of it, never a join that could multiply rows), the raw table
is counted instead: it bounds the derived rows and its count is a metadata
read, so the derived plan is not run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` when the counted frame holds at most ``max_rows`` rows, else leave the join to Spark."""
    counted = bound_by if bound_by is not None else df
    # Only one number a task is gathered. The count is taken anew, as the table may have grown.
    return F.broadcast(df) if counted.count() <= max_rows else df
