"""Writing tables: replace or append in Parquet, or export a headed CSV.

Atomic replacement of published tables lives in ``plans.publish``; this is
the plain writer for exports and scratch outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

FORMATS = ("parquet", "csv")
MODES = ("overwrite", "append", "errorifexists")


def write_table(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` to ``target``. CSV gets a header row and empty fields for nulls."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt}")
    if mode not in MODES:
        raise ValueError(f"unsupported mode {mode}")
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).option("nullValue", "").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSS").csv(target)
    else:
        w.parquet(target)
