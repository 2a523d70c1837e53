"""Publishing a set of tables together.

Each run writes every table to a new version folder under the root. Only
when all writes succeed is one row appended to the root's ``publish_log``
log, so readers either see the whole new version or the previous one; a
failure names the step and leaves the published version unchanged. Nothing
is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmark.sources.folders import path_exists


class RefreshError(RuntimeError):
    """A refresh step failed; the message names it."""


LOG_SCHEMA = "version string, published_at timestamp_ntz, tables string"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/publish_log"


def _log(spark: SparkSession, root: str) -> DataFrame:
    """The log's rows. With its declared schema, a log whose first write was interrupted reads as empty."""
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))


class Publication:
    """One version being written under ``root``; visible to readers only after ``commit``.

    Tables written earlier in the version can be read back with ``read``,
    so later tables start their lineage at a written table instead of
    recomputing it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self.names: list[str] = []
        self.rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{self.version}/{name}"

    def write(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        try:
            # The row count is observed while the table is written, so the
            # summary needs no second scan.
            obs = Observation(f"rows_{name}_{self.version}")
            w = build().observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(self.path(name))
            if check is not None:
                check(self.read(name))
        except Exception as exc:
            raise RefreshError(f"refresh step '{name}' failed: {exc}") from exc
        self.names.append(name)
        self.rows[name] = int(obs.get["rows"])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def summary(self) -> DataFrame:
        """(table_name, rows, version) of every table written in this version."""
        return self.spark.createDataFrame(
            [(n, self.rows[n], self.version) for n in self.names], "table_name string, rows bigint, version string"
        )

    def commit(self) -> str:
        self.spark.createDataFrame(
            [(self.version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ",".join(self.names))],
            LOG_SCHEMA,
        ).write.mode("append").parquet(_log_path(self.root))
        return self.version


def publish(
    spark: SparkSession,
    root: str,
    steps: Sequence[tuple[str, Callable[[], DataFrame]]],
    partition_by: Mapping[str, Sequence[str]] | None = None,
    checks: Mapping[str, Callable[[DataFrame], None]] | None = None,
) -> str:
    """Build and write each named table in order, then publish them as one version."""
    return publish_tables(spark, root, steps, partition_by, checks).version


def publish_tables(
    spark: SparkSession,
    root: str,
    steps: Sequence[tuple[str, Callable[[], DataFrame]]],
    partition_by: Mapping[str, Sequence[str]] | None = None,
    checks: Mapping[str, Callable[[DataFrame], None]] | None = None,
) -> Publication:
    """As ``publish``, returning the committed publication (version and row counts)."""
    pub = Publication(spark, root)
    partition_by = partition_by or {}
    checks = checks or {}
    for name, build in steps:
        pub.write(name, build, partition_by.get(name), checks.get(name))
    pub.commit()
    return pub


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest published version under ``root``, or None before the first publish."""
    if not path_exists(spark, _log_path(root)):
        return None
    row = _log(spark, root).orderBy(F.col("published_at").desc(), F.col("version").desc()).select("version").first()
    return row[0] if row else None


def published_versions(spark: SparkSession, root: str) -> dict[str, dt.datetime]:
    """When each version under ``root`` was published."""
    return {r.version: r.published_at for r in _log(spark, root).collect()} if path_exists(spark, _log_path(root)) else {}


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """One table of a published version (the current one by default)."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{version}/{name}")


def published_tables(spark: SparkSession, root: str, version: str) -> list[str]:
    """Names of the tables a version published."""
    row = _log(spark, root).where(F.col("version") == version).select("tables").first()
    return row[0].split(",") if row and row[0] else []


def replace_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Atomically replace one published table and return it as written.

    Columns keep their order and types: a partition column, which Parquet
    discovery would move to the end and retype, is restored.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    pub = Publication(spark, root)
    pub.write(name, lambda: df, partition_by, check)
    pub.commit()
    back = pub.read(name)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in fields])


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str], exists: bool = True) -> DataFrame:
    """Append the rows whose keys are not yet in the table at ``path``; return the whole table.

    Keys compare null-safely, so rerunning with the same input appends nothing.
    Pass ``exists=False`` for a path this run has just chosen.
    """
    spark = df.sparkSession
    existing = spark.read.schema(df.schema).parquet(path) if exists else None
    new = df
    if existing is not None:
        cond = None
        for k in keys:
            c = df[k].eqNullSafe(existing[k])
            cond = c if cond is None else cond & c
        new = df.join(existing.select(*keys), cond, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])
