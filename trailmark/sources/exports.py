"""Import of the daily CSV exports into a typed table, with a log of every file.

All files of a delivery are read by one Spark job. A value that does not fit its declared
type spoils its file: the file is logged as FAILED with the first bad row, and none of its
rows enter the table, while the other files load. Rows are written to a folder of their
own first; then one log file names them, so readers see a whole delivery or nothing of it.
A file that comes again replaces its earlier rows, but only if it loads.

Exports have a header row, quoted text with doubled quotes, and empty fields for nulls.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.functions.lookup import bounded_broadcast
from trailmark.sources.folders import file_names, plain_path
from trailmark.sources.schemas import schema
from trailmark.sources.tables import TEST_FLAG

LOG_SCHEMA = (
    "load string, file string, rows_loaded bigint, load_started_at timestamp_ntz, load_completed_at timestamp_ntz, "
    "load_status string, error_message string, loaded_by string"
)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
BAD_ROW = "_bad_row"


def read_exports(spark: SparkSession, folder: str, files: list[str], name: str) -> DataFrame:
    """Rows of the CSV ``files`` in ``folder`` with the declared types, their file, and the raw text of a row that does not fit."""
    declared = schema(name)
    as_text = [T.StructField(f.name, T.StringType()) if f.name == TEST_FLAG else f for f in declared]
    reader = spark.read.schema(T.StructType([*as_text, T.StructField(BAD_ROW, T.StringType())]))
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "timestampNTZFormat": TIME_FORMAT, "columnNameOfCorruptRecord": BAD_ROW}
    raw = reader.options(**options).csv([f"{folder}/{f}" for f in files])
    flag = F.lower(F.trim(TEST_FLAG))
    known = {"1": 1, "true": 1, "0": 0, "false": 0}
    values = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))

    def value(f: T.StructField):
        if f.name == TEST_FLAG:
            return values[flag].cast(f.dataType).alias(f.name)
        return F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)

    bad = F.when((flag != "") & ~flag.isin(*known), F.concat(F.lit(f"{TEST_FLAG}: "), TEST_FLAG))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    start = F.lit(f"{plain_path(spark, folder)}/")
    file = F.substring(path, F.instr(path, start) + F.length(start), F.length(path))
    return raw.select(*map(value, declared), F.coalesce(BAD_ROW, bad).alias(BAD_ROW), file.alias("file"))


def _log_rows(spark: SparkSession, written: str, names: list[str]) -> DataFrame:
    """For each file its rows, and the first of those that do not fit."""
    named = spark.createDataFrame([(n,) for n in names], "file string")
    rows = spark.read.schema(f"{BAD_ROW} string, file string").parquet(written)
    counts = rows.groupBy("file").agg(F.count("*").alias("n"), F.min(BAD_ROW).alias("bad"))
    return named.join(counts, "file", "left")  # a file may hold nothing but its header


def import_exports(
    spark: SparkSession, folder: str, target: str, name: str = "product_events", files: list[str] | None = None, user: str | None = None
) -> None:
    """Load ``files`` of ``folder`` (default all) into the table under ``target`` and log each.

    ``name`` is that of the declared schema. A file is known by its path within ``folder``.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    load = f"{started:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    names = sorted(files if files is not None else file_names(spark, folder))
    if not names:
        return
    written = f"{target}/rows/load={load}"
    read_exports(spark, folder.rstrip("/"), names, name).write.parquet(written)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    good = F.col("bad").isNull()
    log = _log_rows(spark, written, names).select(
        F.lit(load).alias("load"),
        "file",
        F.when(good, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.lit(started).cast("timestamp_ntz").alias("load_started_at"),
        F.lit(ended).cast("timestamp_ntz").alias("load_completed_at"),
        F.when(good, "SUCCESS").otherwise("FAILED").alias("load_status"),
        F.concat(F.lit("row does not fit the declared types: "), "bad").alias("error_message"),
        F.lit(user or spark.sparkContext.sparkUser()).alias("loaded_by"),
    )
    log.coalesce(1).write.mode("append").parquet(f"{target}/log")


def read_import_log(spark: SparkSession, target: str) -> DataFrame:
    """One row for each load of a file."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log")


def read_imported(spark: SparkSession, target: str, name: str = "product_events") -> DataFrame:
    """The table: of each file the rows that its latest successful load wrote."""
    latest = read_import_log(spark, target).where("load_status = 'SUCCESS'").groupBy("file").agg(F.max("load").alias("load"))
    declared = schema(name)
    stored = T.StructType([*declared, T.StructField("file", T.StringType()), T.StructField("load", T.StringType())])
    return spark.read.schema(stored).parquet(f"{target}/rows").join(bounded_broadcast(latest), ["file", "load"], "left_semi").select(*declared.names)
