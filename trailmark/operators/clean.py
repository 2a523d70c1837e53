"""Cleaning and conforming of the staged CRM loads and the product event log.

Snapshots (accounts, users, deals) are full reloads: only the highest
``batch_id`` is current. The product event log is append-only: every batch
counts. Lookups (geography, rates, aliases) are small and broadcast after a
size check; the large tables are only projected and filtered here, so each
cleaning step is a single scan with no shuffle except where noted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF, days_between, event_day, iso_week_label, ts_lit, year_month_key
from trailmark.functions.lookup import bounded_broadcast
from trailmark.functions.numeric import round_days
from trailmark.functions.text import clean, flag, lower_clean, raw_missing, upper_clean

AUTH_NAMES = ("login", "user_login")


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the table's highest batch_id (a one-row broadcast semi join)."""
    top = df.agg(F.max("batch_id").alias("_top_batch"))
    return df.join(F.broadcast(top), F.col("batch_id") == F.col("_top_batch"), "left_semi")


def clean_geography(geo: DataFrame) -> DataFrame:
    """Normalised codes, one newest row per code across all loads, market default."""
    text = ["country_name", "region", "market", "currency", "sales_region"]
    g = geo.select(
        upper_clean("country_code").alias("country_code"),
        *[clean(c).alias(c) for c in text],
        "batch_id",
        "loaded_at",
    ).where(F.col("country_code").isNotNull())
    w = Window.partitionBy("country_code").orderBy(
        F.col("loaded_at").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in text],
    )
    return (
        g.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "country_code",
            "country_name",
            "region",
            F.coalesce("market", F.lit("UK & Ireland")).alias("market"),
            "currency",
            "sales_region",
            "batch_id",
            "loaded_at",
        )
    )


def account_attributes() -> dict[str, Column]:
    """The account attributes that reports group by, cleaned."""
    return {
        "account_status": lower_clean("account_status"),
        "segment": lower_clean("segment"),
        "industry": F.coalesce(clean("industry"), F.lit("Unknown")),
        "country_code": upper_clean("country_code"),
        "employee_band": clean("employee_band"),
        "acquisition_channel": F.lower(clean(F.regexp_replace("acquisition_channel", "-", "_"))),
    }


def clean_accounts(accounts: DataFrame, geo: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current accounts with normalised text, defaults, quality flags, age and trial length."""
    codes = bounded_broadcast(clean_geography(geo).select(F.col("country_code").alias("_geo_code")).distinct(), bound_by=geo)
    text = account_attributes()
    a = latest_batch(accounts).select(
        clean("account_id").alias("account_id"),
        clean("account_name").alias("account_name"),
        text["country_code"].alias("country_code"),
        clean("city").alias("city"),
        text["industry"].alias("industry"),
        text["employee_band"].alias("employee_band"),
        text["segment"].alias("segment"),
        "created_at",
        "trial_start_date",
        "trial_end_date",
        text["account_status"].alias("account_status"),
        text["acquisition_channel"].alias("acquisition_channel"),
        "batch_id",
        "loaded_at",
        flag(F.col("trial_start_date").isNull()).alias("is_trial_date_missing"),
        flag(F.col("trial_end_date").isNull()).alias("is_trial_end_missing"),
        raw_missing("industry").alias("is_industry_imputed"),
    )
    return a.join(codes, F.col("country_code") == F.col("_geo_code"), "left").select(
        *[c for c in a.columns],
        flag(F.col("_geo_code").isNull()).alias("is_country_unmapped"),
        round_days(days_between(F.col("created_at"), ts_lit(as_of))).alias("account_age_days"),
        round_days(days_between(F.col("trial_start_date"), F.col("trial_end_date"))).alias("trial_duration_days"),
    )


def current_account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct trimmed ids of the current accounts extract, as ``_acct``."""
    return latest_batch(accounts).select(clean("account_id").alias("_acct")).where("_acct is not null").distinct()


def clean_users(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current CRM users: normalised text, role default, orphan and unmapped flags."""
    u = latest_batch(users).select(
        clean("user_id").alias("user_id"),
        clean("account_id").alias("account_id"),
        clean("full_name").alias("full_name"),
        lower_clean("email").alias("email"),
        F.coalesce(lower_clean("job_role"), F.lit("unknown")).alias("job_role"),
        lower_clean("user_status").alias("user_status"),
        "created_at",
        "last_seen_at",
        clean("timezone").alias("timezone"),
        lower_clean("locale").alias("locale"),
        "is_admin",
        "batch_id",
        "loaded_at",
        raw_missing("account_id").alias("is_orphaned_user"),
        raw_missing("job_role").alias("is_role_imputed"),
        flag(F.col("last_seen_at").isNull()).alias("is_never_seen"),
    )
    ids = bounded_broadcast(current_account_ids(accounts), bound_by=accounts)
    return u.join(ids, F.col("account_id") == F.col("_acct"), "left").select(
        *u.columns,
        flag(F.col("account_id").isNotNull() & F.col("_acct").isNull()).alias("is_account_unmapped"),
    )


def recency_band(days: Column) -> Column:
    """Band on unrounded days since last seen."""
    return (
        F.when(days.isNull(), "Never")
        .when(days <= 7, "Active (0-7d)")
        .when(days <= 14, "Recent (8-14d)")
        .when(days <= 30, "Fading (15-30d)")
        .otherwise("Dormant (30d+)")
    )


RECENCY_BANDS = ("Never", "Active (0-7d)", "Recent (8-14d)", "Fading (15-30d)", "Dormant (30d+)")


def user_recency(users: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days since each current user was last seen, and the recency band."""
    d = days_between(F.col("last_seen_at"), ts_lit(as_of))
    return latest_batch(users).select(
        clean("user_id").alias("user_id"),
        round_days(d).alias("days_since_last_seen"),
        recency_band(d).alias("recency_band"),
    )


def open_rates(rates: DataFrame) -> DataFrame:
    """One open rate per currency code: the latest effective_from among open rows."""
    return (
        rates.where(F.col("effective_to").isNull())
        .select("currency_code", "rate_to_eur", "effective_from")
        .distinct()
        .groupBy("currency_code")
        .agg(F.max_by("rate_to_eur", F.struct("effective_from", "rate_to_eur")).alias("rate_to_eur"))
    )


def with_eur_amount(deals: DataFrame, rates: DataFrame, currency: Column) -> DataFrame:
    """Adds rate_to_eur, amount_eur and is_currency_unmapped for the given currency expression."""
    r = bounded_broadcast(open_rates(rates).select(F.col("currency_code").alias("_rate_code"), F.col("rate_to_eur")), bound_by=rates)
    d = deals.withColumn("_ccy", currency)
    return (
        d.join(r, F.col("_ccy") == F.col("_rate_code"), "left")
        .withColumn("amount_eur", F.round(F.col("amount") * F.col("rate_to_eur"), 2).cast("decimal(18,2)"))
        .withColumn("is_currency_unmapped", flag(F.col("_rate_code").isNull()))
        .drop("_ccy", "_rate_code")
    )


def convert_currency(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Current deal amounts in EUR at each currency's open rate."""
    d = latest_batch(deals).select(clean("deal_id").alias("deal_id"), upper_clean("currency").alias("currency"), "amount")
    return with_eur_amount(d, rates, F.col("currency")).select(
        "deal_id", "currency", "amount", "rate_to_eur", "amount_eur", "is_currency_unmapped"
    )


def clean_deals(
    deals: DataFrame, rates: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Current deals with normalised text, EUR value, date parts, durations and flags."""
    d = latest_batch(deals).select(
        clean("deal_id").alias("deal_id"),
        clean("account_id").alias("account_id"),
        clean("owner_user_id").alias("owner_user_id"),
        clean("pipeline_id").alias("pipeline_id"),
        clean("current_stage_id").alias("current_stage_id"),
        lower_clean("status").alias("status"),
        "created_at",
        "closed_at",
        "last_stage_changed_at",
        "amount",
        upper_clean("currency").alias("currency"),
        upper_clean("country_code").alias("country_code"),
        lower_clean("source_system").alias("source_system"),
        "batch_id",
        raw_missing("current_stage_id").alias("is_stage_missing"),
    )
    d = with_eur_amount(d, rates, F.col("currency"))
    ids = bounded_broadcast(current_account_ids(accounts), bound_by=accounts)
    d = d.join(ids, F.col("account_id") == F.col("_acct"), "left")
    created = F.to_date("created_at")
    return d.select(
        "deal_id",
        "account_id",
        "owner_user_id",
        "pipeline_id",
        "current_stage_id",
        "status",
        "created_at",
        "closed_at",
        "last_stage_changed_at",
        "amount",
        "currency",
        "country_code",
        "source_system",
        "batch_id",
        "amount_eur",
        created.alias("created_date"),
        F.to_date("closed_at").alias("closed_date"),
        year_month_key(created).alias("created_year_month"),
        F.year(created).cast("int").alias("created_year"),
        F.concat(F.year(created).cast("string"), F.lit("-"), F.quarter(created).cast("string"), F.lit("Q")).alias(
            "created_quarter"
        ),
        round_days(days_between(F.col("created_at"), F.col("closed_at"))).alias("days_to_close"),
        round_days(days_between(F.col("last_stage_changed_at"), ts_lit(as_of))).alias("days_since_stage_change"),
        flag(F.col("amount").isNull()).alias("is_amount_missing"),
        "is_stage_missing",
        flag(F.col("closed_at").isNotNull()).alias("is_closed"),
        flag(F.col("status") == "won").alias("is_won"),
        flag(F.col("status") == "lost").alias("is_lost"),
        flag(F.col("status") == "open").alias("is_open"),
        flag(F.col("_acct").isNull()).alias("is_account_unmapped"),
        "is_currency_unmapped",
    )


def canonical_names(events: DataFrame, aliases: DataFrame, name_col: str = "event_name") -> DataFrame:
    """Adds event_name_raw, event_name_canonical, feature_category, is_core_event, is_event_unmapped.

    The trimmed raw name is matched exactly (case-sensitive) against the alias
    lookup; a miss keeps the lower-cased name, category 'Unmapped', not core.
    """
    lk = bounded_broadcast(
        aliases.select(
            F.col("raw_event_name").alias("_alias"),
            F.col("canonical_name").alias("_canon"),
            F.col("feature_category").alias("_cat"),
            F.col("is_core_event").alias("_core"),
        ),
        bound_by=aliases,
    )
    e = events.withColumn("event_name_raw", clean(name_col))
    hit = F.col("_alias").isNotNull()
    return (
        e.join(lk, F.col("event_name_raw") == F.col("_alias"), "left")
        .withColumn("event_name_canonical", F.when(hit, F.col("_canon")).otherwise(F.lower("event_name_raw")))
        .withColumn("feature_category", F.when(hit, F.col("_cat")).otherwise(F.lit("Unmapped")))
        .withColumn("is_core_event", F.when(hit, F.col("_core")).otherwise(F.lit(0)).cast("int"))
        .withColumn("is_event_unmapped", flag(~hit))
        .drop("_alias", "_canon", "_cat", "_core")
    )


def canonicalize_events(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw, canonical name, category, core and unmapped flags of every event row."""
    return canonical_names(events, aliases).select(
        "event_id", "event_name_raw", "event_name_canonical", "feature_category", "is_core_event", "is_event_unmapped"
    )


def drop_test_events(events: DataFrame) -> DataFrame:
    """Keep rows whose test flag is 0 or null.

    Written as ``flag IS NULL OR flag = 0`` so the predicate is pushed into the
    Parquet scan.
    """
    return events.where(F.col("is_test_event").isNull() | (F.col("is_test_event") == 0))


LINEAGE = ("loaded_at", "source_file")
COPY_CHUNK = 100_000


def _content_key(columns: Sequence[str]) -> Column:
    """Digest of a row's content, which a reload of its batch does not change.

    Lineage columns are left out. Columns are taken in name order, so the key
    does not depend on how a reader ordered them (a partitioned folder puts the
    partition column last). JSON leaves nulls out, so no text looks like one.
    """
    parts = [F.col(c).cast("string").alias(c) for c in sorted(columns) if c not in LINEAGE]
    return F.md5(F.to_json(F.struct(*parts), {"ignoreNullFields": "true"}))


def copies_without_id(events: DataFrame) -> DataFrame:
    """(content, batch_id, copies): how often each content occurs among the rows without an id."""
    missing = events.where(clean("event_id").isNull())
    return missing.groupBy(_content_key(events.columns).alias("content"), "batch_id").agg(F.count(F.lit(1)).alias("copies"))


def fill_event_ids(events: DataFrame, chunk: int = COPY_CHUNK, seen: DataFrame | None = None) -> DataFrame:
    """Trimmed raw ids, or a stable 'SYS-' surrogate for rows without one.

    A surrogate is the md5 of the row's content and its ordinal among rows of
    equal content, so ids do not depend on partitioning, row order or load time.
    Identical id-less rows are collapsed to (row, copies) by an aggregate
    with a partial phase; rows that differ only in lineage are counted on from
    one another. The copies are regenerated in chunks of at most
    ``chunk`` ordinals, and the chunks are spread over tasks before they are
    expanded, so even a group holding a large share of all rows is neither
    sorted nor emitted by a single task. Adds ``id_filled``.

    ``seen`` (content, copies) tells how many rows of a content have ids from
    earlier calls, as ``copies_without_id`` counts them; the ordinals go on from there.
    """
    cols = events.columns
    rid = clean("event_id")
    with_id = events.where(rid.isNotNull()).withColumn("event_id", rid).withColumn("id_filled", F.lit(0))
    groups = events.where(rid.isNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_content", _content_key(cols))
    earlier = Window.partitionBy("_content").orderBy(*[c for c in LINEAGE if c in cols], "_copies").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
    if seen is not None:
        known = seen.groupBy(F.col("content").alias("_content")).agg(F.sum("copies").alias("_seen"))
        groups = groups.join(known, "_content", "left").withColumn("_before", F.col("_before") + F.coalesce("_seen", F.lit(0)))
    chunks = groups.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / chunk).cast("int")))
    ).repartition("_content", "_chunk")
    first = F.col("_before") + F.col("_chunk") * chunk + 1
    last = F.col("_before") + F.least(F.col("_chunk") * chunk + chunk, F.col("_copies"))
    regenerated = (
        chunks.withColumn("_ordinal", F.explode(F.sequence(first, last)))
        .withColumn("event_id", F.concat(F.lit("SYS-"), F.md5(F.concat_ws("#", "_content", F.col("_ordinal").cast("string")))))
        .withColumn("id_filled", F.lit(1))
        .select(*cols, "id_filled")
    )
    return with_id.select(*cols, "id_filled").unionByName(regenerated)


def clean_events(events: DataFrame, aliases: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Non-test events with stable ids, canonical names, event date, ISO week and flags.

    ``seen`` is as for ``fill_event_ids``.
    """
    return conform_events(fill_event_ids(drop_test_events(events), seen=seen), aliases)


def conform_events(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical names, event date, ISO week and flags of events whose ids are settled or not needed."""
    e = canonical_names(events, aliases)
    day = event_day(F.col("event_date"), F.col("event_timestamp"))
    return e.select(
        "event_id",
        "event_name_raw",
        "event_name_canonical",
        "feature_category",
        "is_core_event",
        clean("user_id").alias("user_id"),
        clean("account_id").alias("account_id"),
        clean("deal_id").alias("deal_id"),
        "event_timestamp",
        "ingested_at",
        day.alias("event_date"),
        iso_week_label(day).alias("iso_week"),
        year_month_key(day).alias("event_year_month"),
        lower_clean("platform").alias("platform"),
        lower_clean("device_type").alias("device_type"),
        clean("app_version").alias("app_version"),
        upper_clean("country_code").alias("country_code"),
        lower_clean("source_system").alias("source_system"),
        "batch_id",
        raw_missing("user_id").alias("is_anonymous_event"),
        raw_missing("account_id").alias("is_account_missing"),
        raw_missing("deal_id").alias("is_deal_unlinked"),
        "is_event_unmapped",
        flag(F.lower(F.trim("event_name")).isin(*AUTH_NAMES)).alias("is_auth_event"),
    )


def roll_rates(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new rates into the effective-dated history.

    ``updates`` has (currency_code, rate_to_eur, effective_from). Each update
    adds an open row, or corrects the rate of the row that its currency has for
    that date, and closes the currency's open rows that began before it at the earliest
    later update. Applying the same updates again changes nothing.
    """
    hist = rates.select("currency_code", "rate_to_eur", "effective_from", "effective_to", "notes").distinct()
    upd = updates.select(
        "currency_code",
        F.col("rate_to_eur").cast("decimal(12,6)").alias("rate_to_eur"),
        F.col("effective_from").cast("date").alias("effective_from"),
    ).distinct()
    new_rows = upd.join(hist, ["currency_code", "effective_from"], "left_anti").select(
        "currency_code",
        "rate_to_eur",
        "effective_from",
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(None).cast("string").alias("notes"),
    )
    fixed = upd.groupBy("currency_code", "effective_from").agg(F.max("rate_to_eur").alias("_rate"))
    hist = (
        hist.join(fixed, ["currency_code", "effective_from"], "left")
        .withColumn("rate_to_eur", F.coalesce("_rate", "rate_to_eur"))
        .select("currency_code", "rate_to_eur", "effective_from", "effective_to", "notes")
    )
    merged = hist.unionByName(new_rows)
    keys = bounded_broadcast(upd.select("currency_code", F.col("effective_from").alias("_upd_from")), bound_by=updates)
    closing = (
        merged.where(F.col("effective_to").isNull())
        .join(keys, "currency_code")
        .where(F.col("_upd_from") > F.col("effective_from"))
        .groupBy("currency_code", "effective_from", "rate_to_eur")
        .agg(F.min("_upd_from").alias("_close_at"))
    )
    return (
        merged.join(closing, ["currency_code", "effective_from", "rate_to_eur"], "left")
        .withColumn(
            "effective_to",
            F.when(F.col("effective_to").isNull(), F.col("_close_at")).otherwise(F.col("effective_to")),
        )
        .select("currency_code", "rate_to_eur", "effective_from", "effective_to", "notes")
    )
