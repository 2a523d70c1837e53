"""Batch jobs that write: staging, the load log, the warehouse refreshes,
the incremental event fact and the funnel report.

Every job writes under a folder given by the caller, or by default a fresh
folder under the shared work root (``spark.checkpoint.dir``). Written tables
also cut lineage: later steps read them back instead of recomputing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF
from trailmark.operators import activation as ac
from trailmark.operators import clean as cl
from trailmark.operators import distributions as ds
from trailmark.operators import friction as rc
from trailmark.operators import funnel as fn
from trailmark.operators import marts as dm
from trailmark.operators import quality as dq
from trailmark.operators import segments as sg
from trailmark.functions.lookup import bounded_broadcast
from trailmark.plans.crm_jobs import one_row_per_account
from trailmark.plans.publish import Publication, current_version, publish_tables, read_published
from trailmark.session import new_work_dir
from trailmark.sources.folders import path_exists
from trailmark.sources.schemas import CRM_SNAPSHOTS, KYC_TABLES, STAGED_TABLES, schema
from trailmark.sources.staging import append_load_log, read_staged, stage_extract
from trailmark.sources.tables import Tables


def stage_crm_extract_job(spark: SparkSession, tables_dir: str, table: str = "accounts", out_dir: str | None = None) -> DataFrame:
    """Stage a full-reload extract by batch; a rerun replaces only the batches it carries."""
    if table not in CRM_SNAPSHOTS:
        raise ValueError(f"not a snapshot extract: {table}")
    root = out_dir or new_work_dir(spark, f"staged-{table}")
    stage_extract(Tables(spark, tables_dir).get(table), f"{root}/{table}", f"{root}/{table}_quarantine")
    return read_staged(spark, f"{root}/{table}", table)


def load_audit_log_job(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append audit rows for every staged (table, batch, source file) not yet logged."""
    t = Tables(spark, tables_dir)
    path = log_path or f"{new_work_dir(spark, 'load-log')}/load_log"
    exists = log_path is not None and path_exists(spark, path)
    append_load_log(spark, {name: t.get(name) for name in STAGED_TABLES}, path, exists)
    return spark.read.parquet(path)


CLEAN_TABLES = ("clean_geography", "clean_accounts", "clean_users", "clean_deals", "clean_events")


def clean_layer_steps(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF):
    """The five clean tables in dependency order."""
    return [
        ("clean_geography", lambda: cl.clean_geography(t.geography)),
        ("clean_accounts", lambda: cl.clean_accounts(t.accounts, t.geography, as_of)),
        ("clean_users", lambda: cl.clean_users(t.crm_users, t.accounts)),
        ("clean_deals", lambda: cl.clean_deals(t.deals, t.currency_rates, t.accounts, as_of)),
        ("clean_events", lambda: cl.clean_events(t.product_events, t.event_aliases)),
    ]


def refresh_clean_layer_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the five clean tables in dependency order and publish them together."""
    root = root or new_work_dir(spark, "clean-layer")
    pub = publish_tables(
        spark, root, clean_layer_steps(Tables(spark, tables_dir), as_of), partition_by={"clean_events": ["event_year_month"]}
    )
    return pub.summary()


def clean_inputs_from_raw(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The clean layer as lazy builders over the staged loads."""
    return dict(clean_layer_steps(t, as_of))


def clean_inputs_from_published(spark: SparkSession, clean_root: str) -> dict[str, Callable[[], DataFrame]]:
    """The clean layer as the tables of its current published version."""
    version = current_version(spark, clean_root)

    def reader(name: str) -> Callable[[], DataFrame]:
        def read() -> DataFrame:
            df = read_published(spark, clean_root, name, version)
            if name == "clean_events":
                df = df.withColumn("event_year_month", F.col("event_year_month").cast("int"))
            return df

        return read

    return {name: reader(name) for name in CLEAN_TABLES}


def mart_steps(
    clean: Mapping[str, Callable[[], DataFrame]], as_of: dt.datetime = DEFAULT_AS_OF, usage: Callable[[], tuple[DataFrame, DataFrame]] | None = None
):
    """Dimensions and facts built from the clean layer.

    ``usage`` gives the accounts' event milestones and active users where they are known already.
    """

    def usage_from_events() -> tuple[DataFrame, DataFrame]:
        ce = clean["clean_events"]()
        milestones = ac.event_milestones(ac.account_events_from_clean(ce))
        return milestones, ac.active_users_in(ce.select("account_id", "user_id", F.col("event_date").alias("event_day")), as_of)

    def geo_lookup() -> DataFrame:
        g = clean["clean_geography"]()
        return bounded_broadcast(g.select(F.col("country_code").alias("_gc"), *dm.GEO_ATTRS), bound_by=g)

    def dims() -> DataFrame:
        return dm.dim_account_from_clean(clean["clean_accounts"](), geo_lookup(), as_of)

    def users() -> DataFrame:
        a = bounded_broadcast(dims(), bound_by=clean["clean_accounts"]())
        return dm.dim_user_from_clean(clean["clean_users"](), a, as_of)

    def activation() -> DataFrame:
        milestones, active = (usage or usage_from_events)()
        deals = ac.deal_activity_from_clean(clean["clean_deals"]())
        seats = ac.seat_utilisation_in(clean["clean_users"]().select("account_id", "user_status", "is_admin"), active)
        accts = ac.current_accounts_from_clean(clean["clean_accounts"]())
        return ac.fact_account_activation(dims(), accts, milestones, active, deals, seats, as_of)

    return [
        ("dim_geography", lambda: dm.dim_geography_from_clean(clean["clean_geography"]())),
        ("dim_account", dims),
        ("dim_user", users),
        ("fact_deals", lambda: dm.fact_deals_from_clean(clean["clean_deals"]())),
        ("fact_events", lambda: dm.facts_from_clean(clean["clean_events"]()).select(*dm.FACT_EVENT_COLUMNS)),
        ("fact_account_activation", activation),
    ]


def seed_once(spark: SparkSession, root: str, t: Tables) -> None:
    """Publish the calendar and event types the first time only. A run that stopped halfway has published nothing."""
    seeds = f"{root.rstrip('/')}/seed"
    if current_version(spark, seeds) is None:
        steps = [
            ("dim_date", lambda: dm.dim_date(spark, cover=dm.fact_date_cover(t.product_events, t.deals))),
            ("dim_event_type", lambda: dm.dim_event_type(t.event_aliases)),
        ]
        publish_tables(spark, seeds, steps)


def refresh_marts_job(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    clean_root: str | None = None,
) -> DataFrame:
    """Rebuild and publish the dimensions and facts.

    With ``clean_root`` the marts read the published clean layer, so nothing
    is cleaned twice and each mart's lineage starts at a written table;
    otherwise the clean layer is computed from the staged loads on the fly.
    """
    root = root or new_work_dir(spark, "marts")
    t = Tables(spark, tables_dir)
    seed_once(spark, root, t)
    clean = clean_inputs_from_published(spark, clean_root) if clean_root else clean_inputs_from_raw(t, as_of)
    pub = publish_tables(
        spark,
        root,
        mart_steps(clean, as_of),
        partition_by={"fact_events": ["event_year_month"]},
        checks={"fact_account_activation": one_row_per_account},
    )
    return pub.summary()


def nightly_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean-layer refresh, then the marts from the published clean layer, in one application."""
    root = root or new_work_dir(spark, "nightly")
    clean = refresh_clean_layer_job(spark, tables_dir, f"{root}/clean", as_of).withColumn("layer", F.lit("clean"))
    marts = refresh_marts_job(spark, tables_dir, f"{root}/marts", as_of, clean_root=f"{root}/clean").withColumn(
        "layer", F.lit("marts")
    )
    return clean.unionByName(marts).select("layer", "table_name", "rows", "version")


INCREMENTAL_FACT_COLUMNS = (
    "event_id",
    "event_name",
    "account_id",
    "user_id",
    "event_timestamp",
    "date_key",
    "event_year_month",
    "batch_id",
    "event_count",
)


def load_fact_batches(events: DataFrame, aliases: DataFrame, target: str, batch_ids: Sequence[int] | None = None) -> None:
    """(Re)load the named batches of the event fact (default all), replacing exactly those.

    The rows go to a new folder. The load log then gets one file that names the
    folder for each batch, also for a batch that has no rows any more. Readers
    follow the log, so they see the whole load or nothing of it. Surrogate ids
    depend only on row content, so reloading a batch gives the same ids.
    """
    spark = events.sparkSession
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    log = f"{target}/loads"
    if batch_ids is None:
        src, named = events, events.select("batch_id")
        if path_exists(spark, log):
            named = named.unionAll(spark.read.schema("batch_id bigint, load string").parquet(log).select("batch_id"))
    else:
        src = events.where(F.col("batch_id").isin(list(batch_ids)))
        named = spark.createDataFrame([(b,) for b in batch_ids], "batch_id bigint")
    facts = dm.facts_from_clean(cl.clean_events(src, aliases)).select(*INCREMENTAL_FACT_COLUMNS)
    facts.write.partitionBy("batch_id").parquet(f"{target}/facts/load={load}")
    named.distinct().select("batch_id", F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(log)


def read_fact_batches(spark: SparkSession, target: str) -> DataFrame:
    """The event fact: the rows that the latest load of each batch wrote."""
    latest = spark.read.parquet(f"{target}/loads").groupBy(F.col("batch_id").alias("_batch")).agg(F.max("load").alias("_load"))
    types = {f.name: f.dataType.simpleString() for f in schema("product_events")}
    fields = ", ".join(f"{c} {types.get(c, 'int')}" for c in INCREMENTAL_FACT_COLUMNS)
    facts = spark.read.schema(f"{fields}, load string").parquet(f"{target}/facts")
    current = (F.col("load") == F.col("_load")) & F.col("batch_id").eqNullSafe(F.col("_batch"))
    return facts.join(latest, current, "left_semi").select(*INCREMENTAL_FACT_COLUMNS)


def incremental_fact_events_job(
    spark: SparkSession, tables_dir: str, batch_ids: Sequence[int] | None = None, target: str | None = None
) -> DataFrame:
    """Load the named batches (default all) into the batch-partitioned event fact and return it."""
    t = Tables(spark, tables_dir)
    target = target or f"{new_work_dir(spark, 'fact-events')}/fact_events"
    load_fact_batches(t.product_events, t.event_aliases, target, batch_ids)
    return read_fact_batches(spark, target)


def kyc_funnel_report_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The whole funnel analysis, written as one published set of report tables.

    The two per-user frames (step flags and last event) are written first;
    the funnel, drop-off and segment tables are built from the written copies,
    so the raw events are aggregated by user only once.
    """
    root = root or new_work_dir(spark, "kyc-report")
    t = Tables(spark, tables_dir)
    ev, users, sessions, devices, network = t.kyc_events, t.kyc_users, t.kyc_sessions, t.kyc_devices, t.kyc_network
    pub = Publication(spark, root)
    pub.write("audit_kyc_events", lambda: dq.audit_table(ev))
    pub.write("key_coverage", lambda: dq.key_coverage({n: t.get(n) for n in KYC_TABLES}))
    pub.write("orphan_keys", lambda: dq.orphan_keys(users, sessions, ev))
    pub.write("user_step_flags", lambda: fn.user_step_flags(ev))
    pub.write("last_event", lambda: fn.last_event(ev, sessions))
    flags, last = pub.read("user_step_flags"), pub.read("last_event")
    pub.write("funnel_steps", lambda: fn.funnel_steps(ev, flags=flags))
    steps = pub.read("funnel_steps")
    pub.write("funnel_rates", lambda: fn.funnel_rates(steps, users))
    pub.write("step_conversion", lambda: fn.step_conversion(steps))
    pub.write("funnel_drop_steps", lambda: fn.drop_steps(last, steps))
    pub.write("outcome_summary", lambda: fn.outcome_summary(last, users))
    pub.write("status_mix", lambda: ds.status_mix(ev))
    pub.write("friction_summary", lambda: rc.friction_summary(ev))
    pub.write("technical_friction", lambda: rc.technical_friction(ev, devices, network))
    pub.write("completion_by_segment", lambda: sg.completion_by_segment(users, last))
    pub.write(
        "worst_segments",
        lambda: sg.worst_segments(
            pub.read("completion_by_segment"),
            sg.completion_by_device(devices, last),
            sg.completion_by_network(network, last),
            sg.completion_by_fraud_risk(users, last),
        ),
    )
    pub.write("drop_rate_by_segment", lambda: sg.drop_rate_by_segment(last, flags, network))
    pub.commit()
    return pub.summary()
