"""Nightly refresh that works off only new and reloaded event batches.

Events are cleaned once per batch and stored with a rollup by account, user, day and name.
A published version names the stored load of every batch, next to the small tables that
are built anew: the snapshots, dimensions, deal facts and account activation, which reads
the rollups. So a night costs its own batches and not the history, and the tables equal a
full rebuild. Everything is visible at once when the version is published; a run that fails
leaves the last one in place, and a run without news publishes nothing.

A batch counts as reloaded when its number of rows or latest ``loaded_at`` has changed. When
the event aliases change, all batches are cleaned anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF
from trailmark.functions.lookup import bounded_broadcast
from trailmark.operators import activation as ac
from trailmark.operators import clean as cl
from trailmark.operators import marts as dm
from trailmark.plans.crm_jobs import one_row_per_account
from trailmark.plans.publish import Publication, current_version, published_versions, read_published
from trailmark.plans.refresh import clean_layer_steps, mart_steps
from trailmark.sources.schemas import CRM_SNAPSHOTS
from trailmark.sources.tables import Tables

EVENT_TABLES = ("clean_events", "fact_events")
BATCHES = "batch_id bigint, rows bigint, loaded_at timestamp_ntz, load string"
ALIASES = "event_aliases"


def input_marks(t: Tables, as_of: dt.datetime) -> dict[str, str]:
    """A short mark for each input but the events, which changes when the input does."""
    marks = {"as_of": as_of.isoformat()}
    for name in ("geography", *CRM_SNAPSHOTS, "currency_rates", ALIASES):
        df = t.get(name)
        # Lookups without lineage are small and compared by their content.
        seen = F.max(F.struct("batch_id", "loaded_at")) if "batch_id" in df.columns else F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        marks[name] = str(df.agg(F.count("*"), seen).first())
    return marks


def stored_events(spark: SparkSession, root: str, kind: str, batches: DataFrame) -> DataFrame:
    """Rows of a kind (``clean`` or ``rollup``) that the named load of each batch wrote."""
    rows = spark.read.parquet(f"{root}/events/{kind}")
    current = batches.select(F.col("batch_id").alias("_batch"), F.col("load").alias("_load"))
    return rows.join(bounded_broadcast(current), (F.col("load") == F.col("_load")) & (F.col("batch_id") == F.col("_batch")), "left_semi").drop("load")


def refresh_changes(spark: SparkSession, t: Tables, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """Take in what changed since the version published under ``root``; returns the current version."""
    root = root.rstrip("/")
    before = current_version(spark, root)
    marks = input_marks(t, as_of)
    old_marks, known = {}, {}
    if before:
        old_marks = {r.name: r.mark for r in read_published(spark, root, "inputs", before).collect()}
        known = {r.batch_id: r for r in read_published(spark, root, "event_batches", before).collect()}
    # One row for each day of the log; only two of its columns are read.
    staged = t.product_events.groupBy("batch_id").agg(F.count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")).collect()
    same_names = old_marks.get(ALIASES) == marks[ALIASES]
    kept = {r.batch_id for r in staged if same_names and r.batch_id in known and (r.rows, r.loaded_at) == known[r.batch_id][1:3]}
    changed = [r.batch_id for r in staged if r.batch_id not in kept]
    if before and not changed and len(staged) == len(known) and marks == old_marks:
        return before

    pub = Publication(spark, root)
    if changed:
        events = cl.clean_events(t.product_events.where(F.col("batch_id").isin(changed)), t.event_aliases)
        events.write.parquet(f"{root}/events/clean/load={pub.version}")
        written = spark.read.parquet(f"{root}/events/clean/load={pub.version}")
        ac.event_rollup(written).write.parquet(f"{root}/events/rollup/load={pub.version}")
    rows = [(r.batch_id, r.rows, r.loaded_at, known[r.batch_id].load if r.batch_id in kept else pub.version) for r in staged]
    pub.write("event_batches", lambda: spark.createDataFrame(rows, BATCHES))
    pub.write("inputs", lambda: spark.createDataFrame(sorted(marks.items()), "name string, mark string"))

    def usage() -> tuple[DataFrame, DataFrame]:
        rollup = stored_events(spark, root, "rollup", pub.read("event_batches"))
        return ac.milestones_from_rollup(rollup), ac.active_users_in(rollup, as_of)

    for name, build in clean_layer_steps(t, as_of):
        if name not in EVENT_TABLES:
            pub.write(name, build)
    clean = {name: (lambda n=name: pub.read(n)) for name in pub.names}
    for name, build in mart_steps(clean, as_of, usage):
        if name not in EVENT_TABLES:
            pub.write(name, build, check=one_row_per_account if name == "fact_account_activation" else None)
    return pub.commit()


def read_refreshed(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """A table of the current version (or an earlier one), the event tables included."""
    root = root.rstrip("/")
    if name not in EVENT_TABLES:
        return read_published(spark, root, name, version)
    events = stored_events(spark, root, "clean", read_published(spark, root, "event_batches", version))
    return dm.facts_from_clean(events).select(*dm.FACT_EVENT_COLUMNS) if name == "fact_events" else events


def expired_versions(spark: SparkSession, root: str, now: dt.datetime, keep: dt.timedelta) -> list[str]:
    """Folders that no reader needs any more, for the storage's own clean-up to delete.

    These are the versions published before ``now - keep``, except the current one, and the event
    loads that none of the other versions names.
    """
    root = root.rstrip("/")
    current = current_version(spark, root)
    versions = published_versions(spark, root)
    old = [v for v, at in versions.items() if v != current and at < now - keep]
    needed = {r.load for v in versions if v not in old for r in read_published(spark, root, "event_batches", v).select("load").distinct().collect()}
    loads = {r.load for v in old for r in read_published(spark, root, "event_batches", v).select("load").distinct().collect()} - needed
    return sorted([f"{root}/{v}" for v in old] + [f"{root}/events/{kind}/load={x}" for x in loads for kind in ("clean", "rollup")])
