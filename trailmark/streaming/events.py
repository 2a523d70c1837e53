"""Streaming ingest and cleaning of the product event log, and weekly active users.

Sinks are exactly-once: the ingest uses the file sink (its commit log lists
the files of finished batches), and the two ``foreachBatch`` jobs overwrite
folders named after the micro-batch id, so replaying a batch after a restart
rewrites the same rows instead of adding them again.

What these two jobs must remember is kept in tables beside their results, not
in state with a watermark: no event, however late or wrongly dated, closes a
week or is dropped. Each micro-batch reads back only the load batches or weeks
that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.clean import clean_events, copies_without_id, drop_test_events
from trailmark.operators.metrics import non_login_user_events
from trailmark.sources.schemas import schema

CLEAN_STREAM_COLUMNS = (
    "event_id",
    "event_name_canonical",
    "feature_category",
    "is_core_event",
    "user_id",
    "account_id",
    "deal_id",
    "event_timestamp",
    "event_date",
    "batch_id",
)

# Parts in which the rows of one load batch are dealt out to the tasks that store them.
BATCH_SHARES = 4


def event_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Product event files as a stream, read with the declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (headed extracts, empty fields as null,
    timestamps as ``yyyy-MM-dd HH:mm:ss[.SSS]``).
    """
    s = schema("product_events")
    r = spark.readStream.schema(s)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        src = r.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSS]").csv(landing_dir)
    elif fmt == "parquet":
        src = r.parquet(landing_dir)
    else:
        raise ValueError(f"unsupported landing format {fmt}")
    return src.select(*s.fieldNames())


def _run(writer, checkpoint_dir: str, path: str | None = None) -> None:
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    q = q.start(path) if path else q.start()
    q.awaitTermination()


def append_events(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Append every newly arrived event row, unchanged, to the event store partitioned by batch.

    A task holds and sorts all its rows before it writes them by batch, so rows are first dealt out to tasks
    of bounded size. Rows of one batch go by shares, since a large file may hold nothing else.
    """
    share = F.pmod(F.hash("event_timestamp", "user_id"), F.lit(BATCH_SHARES))
    s = event_stream(spark, landing_dir, max_files_per_trigger, fmt).withColumn("_share", share)
    s = s.hint("rebalance", F.col("batch_id"), F.col("_share")).drop("_share")
    _run(s.writeStream.format("parquet").partitionBy("batch_id").outputMode("append"), checkpoint_dir, store_dir)


def read_event_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The event store with its declared column order and types."""
    s = schema("product_events")
    return spark.read.schema(s).parquet(store_dir).select(*s.fieldNames())


def _epoch_path(table_dir: str, epoch_id: int) -> str:
    return f"{table_dir}/epoch={epoch_id}"


def _remembered(spark: SparkSession, table_dir: str, epoch_id: int, fields: str, part: str, touched: DataFrame) -> DataFrame:
    """Rows that earlier micro-batches wrote to the partitions ``part`` that ``touched`` has too.

    A micro-batch touches a few load batches or weeks, so their names are a short list.
    """
    if epoch_id == 0:
        return spark.createDataFrame([], f"{fields}, epoch long")
    parts = [row[0] for row in touched.select(part).distinct().collect()]
    return spark.read.schema(f"{fields}, epoch long").parquet(table_dir).where((F.col("epoch") < epoch_id) & F.col(part).isin(parts))


def stream_clean_events(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Clean each micro-batch with the batch cleaning rules and append it to the clean events.

    Surrogate ids depend only on row content and the ordinal among rows of equal
    content. Such rows may arrive in several files of a load batch, so the number
    seen of each is kept, and later ones are counted on from it.
    """
    lookup = aliases.cache()
    counts_dir = f"{out_dir.rstrip('/')}/copies"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        counts = copies_without_id(drop_test_events(batch)).withColumn("load", F.coalesce("batch_id", F.lit(-1))).drop("batch_id")
        counts.write.mode("overwrite").partitionBy("load").parquet(_epoch_path(counts_dir, epoch_id))
        fields = "content string, copies long, load long"
        now = session.read.schema(fields).parquet(_epoch_path(counts_dir, epoch_id))
        seen = _remembered(session, counts_dir, epoch_id, fields, "load", now)
        cleaned = clean_events(batch, lookup, seen).select(*CLEAN_STREAM_COLUMNS)
        cleaned.write.mode("overwrite").parquet(_epoch_path(f"{out_dir.rstrip('/')}/events", epoch_id))

    _run(event_stream(spark, landing_dir, max_files_per_trigger, fmt).writeStream.foreachBatch(write_batch), checkpoint_dir)


def read_clean_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean event table kept by the stream."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/events").select(*CLEAN_STREAM_COLUMNS)


def stream_weekly_active_users(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Keep distinct non-login users per account and ISO week as batches arrive.

    Each micro-batch writes the (account, week, user) triples that no earlier one
    had, and their number per account and week; the result sums the numbers.
    Re-delivered and repeated rows never count twice, and late ones count in their week.
    """
    users_dir = f"{out_dir.rstrip('/')}/users"
    triple = ["account_id", "iso_week", "user_id"]

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        found = non_login_user_events(batch).select(*triple).distinct().persist()
        fields = "account_id string, user_id string, iso_week string"
        seen = _remembered(session, users_dir, epoch_id, fields, "iso_week", found)
        new = found.join(seen, triple, "left_anti")
        new.write.mode("overwrite").partitionBy("iso_week").parquet(_epoch_path(users_dir, epoch_id))
        found.unpersist()
        counted = session.read.schema(fields).parquet(_epoch_path(users_dir, epoch_id)).groupBy("account_id", "iso_week")
        counted.agg(F.count(F.lit(1)).alias("new_users")).write.mode("overwrite").parquet(
            _epoch_path(f"{out_dir.rstrip('/')}/counts", epoch_id)
        )

    _run(event_stream(spark, landing_dir, max_files_per_trigger, fmt).writeStream.foreachBatch(write_batch), checkpoint_dir)


def read_weekly_active_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Weekly active users per account, summed from the per-batch counts."""
    return (
        spark.read.parquet(f"{out_dir.rstrip('/')}/counts")
        .groupBy("account_id", "iso_week")
        .agg(F.sum("new_users").cast("bigint").alias("weekly_active_users"))
    )
