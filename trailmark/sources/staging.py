"""Staging of full-reload extracts and the load audit log.

A staged table is Parquet partitioned by ``batch_id``. Writes use dynamic
partition overwrite, so rerunning a batch replaces exactly that batch's
partition and leaves the others untouched. Rows without the lineage a load
needs are kept aside in a quarantine table with the reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.sources.schemas import schema


def stamp_lineage(df: DataFrame, batch_id: int, source_file: str, loaded_at: dt.datetime) -> DataFrame:
    """Adds batch_id, loaded_at and source_file to an extract read without them."""
    return df.withColumns(
        {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "loaded_at": F.lit(loaded_at).cast("timestamp_ntz"),
            "source_file": F.lit(source_file),
        }
    )


def quarantine_reason():
    """Why a row cannot be staged, or null when it can."""
    return (
        F.when(F.col("batch_id").isNull() & F.col("loaded_at").isNull(), "missing batch_id and loaded_at")
        .when(F.col("batch_id").isNull(), "missing batch_id")
        .when(F.col("loaded_at").isNull(), "missing loaded_at")
    )


def stage_extract(df: DataFrame, staged_path: str, quarantine_path: str) -> None:
    """Write every valid row to its batch partition and the rest to quarantine.

    The extract is read once: a reason column splits it, and both writes run
    from the same projection.
    """
    tagged = df.withColumn("quarantine_reason", quarantine_reason())
    valid = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    bad = tagged.where(F.col("quarantine_reason").isNotNull()).withColumn("quarantined_at", F.current_timestamp())
    (
        valid.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(staged_path)
    )
    bad.write.mode("append").parquet(quarantine_path)


def read_staged(spark: SparkSession, staged_path: str, name: str) -> DataFrame:
    """The staged table with its declared column order."""
    s = schema(name)
    return spark.read.schema(s).parquet(staged_path).select(*s.fieldNames())


def load_log_rows(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One audit row per (table, batch, source file) of the staged tables."""
    out = None
    for name, df in staged.items():
        g = df.groupBy("batch_id", "source_file").agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.min("loaded_at").alias("load_started_at"),
            F.max("loaded_at").alias("load_completed_at"),
        )
        g = g.select(
            F.lit(name.lower()).alias("table_name"),
            "batch_id",
            "source_file",
            "rows_loaded",
            "load_started_at",
            "load_completed_at",
            F.lit("SUCCESS").alias("load_status"),
        )
        out = g if out is None else out.unionByName(g)
    return out


LOG_COLUMNS = ("table_name", "batch_id", "source_file", "rows_loaded", "load_started_at", "load_completed_at", "load_status")


def append_load_log(spark: SparkSession, staged: Mapping[str, DataFrame], log_path: str, exists: bool) -> None:
    """Append log rows for groups not yet logged; a rerun appends nothing.

    Keys compare null-safely, so a null source file is its own group.
    """
    rows = load_log_rows(staged)
    if exists:
        logged = spark.read.schema(rows.schema).parquet(log_path).select("table_name", "batch_id", "source_file")
        cond = (
            (rows.table_name == logged.table_name)
            & (rows.batch_id == logged.batch_id)
            & rows.source_file.eqNullSafe(logged.source_file)
        )
        rows = rows.join(logged, cond, "left_anti")
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)
