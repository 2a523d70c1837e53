"""Star schema: calendar and rolling calendar, geography, account, user and
event-type dimensions, and the deal and event facts.

Facts are projections of the clean tables (no shuffle). Dimensions are small
and joined many-to-one; a dimension is broadcast only after a row-count check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.dates import (
    DEFAULT_AS_OF,
    date_key,
    days_between,
    date_lit,
    event_day,
    iso_week_label,
    iso_weekday,
    iso_year,
    ts_lit,
)
from trailmark.functions.lookup import bounded_broadcast
from trailmark.functions.text import flag
from trailmark.operators.clean import (
    clean_accounts,
    clean_deals,
    clean_events,
    clean_geography,
    clean_users,
    drop_test_events,
    recency_band,
)

GEO_ATTRS = ("country_name", "region", "market", "currency", "sales_region")


def _calendar_columns(d: Column) -> list[Column]:
    q = F.quarter(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        iso_weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        iso_week_label(d).alias("iso_week_label"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("month_label"),
        q.cast("int").alias("quarter_number"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), q.cast("string")).alias("quarter_label"),
        F.year(d).cast("int").alias("year_number"),
        flag(F.weekday(d) >= 5).alias("is_weekend"),
        flag(F.weekday(d) < 5).alias("is_weekday"),
        F.year(d).cast("int").alias("fiscal_year"),
        q.cast("int").alias("fiscal_quarter"),
    ]


def dim_date(
    spark: SparkSession,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2030, 12, 31),
    cover: DataFrame | None = None,
) -> DataFrame:
    """One row per day from start to end; ``cover`` (one ``d`` date column) widens the range to whole years."""
    if cover is None:
        bounds = spark.range(1).select(date_lit(start).alias("_s"), date_lit(end).alias("_e"))
    else:
        b = cover.agg(F.min("d").alias("_lo"), F.max("d").alias("_hi"))
        bounds = b.select(
            F.least(date_lit(start), F.make_date(F.year("_lo"), F.lit(1), F.lit(1))).alias("_s"),
            F.greatest(date_lit(end), F.make_date(F.year("_hi"), F.lit(12), F.lit(31))).alias("_e"),
        ).select(F.coalesce("_s", date_lit(start)).alias("_s"), F.coalesce("_e", date_lit(end)).alias("_e"))
    days = bounds.select(F.explode(F.sequence("_s", "_e", F.expr("interval 1 day"))).alias("d"))
    return days.select(*_calendar_columns(F.col("d")))


def fact_date_cover(events: DataFrame, deals: DataFrame) -> DataFrame:
    """All non-null fact dates, as a one-column frame ``d``, for widening the calendar."""
    e = events.select(F.stack(F.lit(2), F.to_date("event_date"), F.to_date("event_timestamp")).alias("d"))
    d = deals.select(F.stack(F.lit(2), F.to_date("created_at"), F.to_date("closed_at")).alias("d"))
    return e.unionByName(d).where(F.col("d").isNotNull())


def _shift_years(d: Column, years: int) -> Column:
    """Same month and day ``years`` later; 29 February rolls to 1 March."""
    return F.date_add(F.make_date(F.year(d) + years, F.month(d), F.lit(1)), F.dayofmonth(d) - 1)


def rolling_calendar(spark: SparkSession, as_of: dt.date | None = None, events: DataFrame | None = None) -> DataFrame:
    """Two years back to one year ahead of ``as_of`` (default: day after the latest event)."""
    if as_of is not None:
        ref = spark.range(1).select(date_lit(as_of).alias("_ref"))
    else:
        ref = events.agg(F.date_add(F.max(F.to_date("event_timestamp")), 1).alias("_ref"))
    d0 = _shift_years(F.col("_ref"), -2)
    days = ref.select(
        F.explode(F.sequence(d0, _shift_years(F.col("_ref"), 1), F.expr("interval 1 day"))).alias("date"),
        F.year(d0).alias("_y0"),
        (F.year(d0) * 12 + F.month(d0)).alias("_m0"),
        F.date_sub(d0, F.weekday(d0)).alias("_w0"),
    )
    d = F.col("date")
    week_start = F.date_sub(d, F.weekday(d))
    return days.select(
        "date",
        F.year(d).cast("int").alias("year"),
        (F.year(d) - F.col("_y0") + 1).cast("int").alias("year_index"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("year_month_key"),
        (F.year(d) * 12 + F.month(d) - F.col("_m0") + 1).cast("int").alias("month_index"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_weekday(d).alias("weekday_number"),
        F.date_format(d, "EEE").alias("weekday_short"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        iso_year(d).alias("iso_year"),
        iso_week_label(d, "-W").alias("iso_week_label"),
        (iso_year(d) * 100 + F.weekofyear(d)).cast("int").alias("iso_week_key"),
        (F.datediff(week_start, F.col("_w0")) / 7 + 1).cast("int").alias("week_index"),
    )


def period_flags(events: DataFrame, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Per distinct non-test event date: events and rolling-period and to-date flags."""
    day = event_day(F.col("event_date"), F.col("event_timestamp"))
    per_day = (
        drop_test_events(events).select(day.alias("event_date")).where("event_date is not null").groupBy("event_date").count()
    )
    ref = date_lit(as_of)
    m = F.year("event_date") * 12 + F.month("event_date")
    m_ref = F.year(ref) * 12 + F.month(ref)
    upto = F.col("event_date") <= ref
    same_year = F.year("event_date") == F.year(ref)
    return per_day.select(
        "event_date",
        F.col("count").cast("bigint").alias("events"),
        ((m_ref - m >= 0) & (m_ref - m < 3)).alias("in_last_3_months"),
        ((m_ref - m >= 0) & (m_ref - m < 6)).alias("in_last_6_months"),
        ((m_ref - m >= 0) & (m_ref - m < 12)).alias("in_last_12_months"),
        (same_year & (F.month("event_date") == F.month(ref)) & upto).alias("in_mtd"),
        (same_year & (F.quarter("event_date") == F.quarter(ref)) & upto).alias("in_qtd"),
        (same_year & upto).alias("in_ytd"),
    )


def dim_geography(geo: DataFrame) -> DataFrame:
    """Geography dimension from the raw lookup: clean countries plus the 'ZZ' row."""
    return dim_geography_from_clean(clean_geography(geo))


def dim_geography_from_clean(clean_geo: DataFrame) -> DataFrame:
    """Clean countries plus a 'ZZ' unknown-country row (kept once if already present)."""
    g = clean_geo.select("country_code", *GEO_ATTRS)
    unknown = clean_geo.sparkSession.createDataFrame(
        [("ZZ", "Unknown", "Unknown", "Unknown", "EUR", "Unknown")],
        "country_code string, country_name string, region string, market string, currency string, sales_region string",
    ).join(g.select("country_code"), "country_code", "left_anti")
    return g.unionByName(unknown)


def _unknown(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("Unknown")).alias(c)


def dim_account(accounts: DataFrame, geo: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account dimension from the raw extracts."""
    g = bounded_broadcast(clean_geography(geo).select(F.col("country_code").alias("_gc"), *GEO_ATTRS), bound_by=geo)
    return dim_account_from_clean(clean_accounts(accounts, geo, as_of), g, as_of)


def dim_account_from_clean(clean_accts: DataFrame, geo_lookup: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account dimension from clean accounts and a (_gc, geography attributes) lookup."""
    a = clean_accts
    g = geo_lookup
    j = a.withColumn("country_code", F.coalesce("country_code", F.lit("ZZ"))).join(
        g, F.col("country_code") == F.col("_gc"), "left"
    )
    now = ts_lit(as_of)
    created = F.col("created_at")
    return j.select(
        "account_id",
        "account_name",
        "country_code",
        _unknown("country_name"),
        _unknown("region"),
        _unknown("market"),
        _unknown("sales_region"),
        "industry",
        "segment",
        "acquisition_channel",
        "account_status",
        "created_at",
        date_key(created).alias("created_date_key"),
        "trial_start_date",
        "trial_end_date",
        flag(F.col("account_status").isin("churned", "cancelled")).alias("is_churned"),
        flag((F.col("trial_start_date") <= now) & (now <= F.col("trial_end_date"))).alias("is_in_trial"),
        F.date_format(created, "yyyy-MM").alias("cohort_month"),
        F.year(created).cast("int").alias("cohort_year"),
        F.quarter(created).cast("int").alias("cohort_quarter"),
    )


def dim_user(users: DataFrame, accounts: DataFrame, geo: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """User dimension from the raw extracts."""
    a = bounded_broadcast(dim_account(accounts, geo, as_of), bound_by=accounts)
    return dim_user_from_clean(clean_users(users, accounts), a, as_of)


def dim_user_from_clean(clean_usrs: DataFrame, dim_accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """User dimension from clean users and the account dimension (many-to-one on account_id)."""
    a = dim_accounts.select(
        F.col("account_id").alias("_aid"), "segment", "acquisition_channel", F.col("country_code").alias("_acc"), "region"
    )
    return clean_usrs.join(a, F.col("account_id") == F.col("_aid"), "left").select(
        "user_id",
        "account_id",
        "full_name",
        "email",
        "job_role",
        "user_status",
        "is_admin",
        recency_band(days_between(F.col("last_seen_at"), ts_lit(as_of))).alias("recency_band"),
        "segment",
        "acquisition_channel",
        F.col("_acc").alias("country_code"),
        "region",
    )


def dim_event_type(aliases: DataFrame) -> DataFrame:
    """Canonical events of the alias lookup plus 'unmapped', with category, flags, label and sort order."""
    self_rows = aliases.where(F.col("raw_event_name") == F.col("canonical_name")).select(
        F.col("canonical_name").alias("event_name"), "feature_category", "is_core_event"
    )
    names = aliases.select(F.col("canonical_name").alias("event_name")).distinct()
    d = names.join(self_rows, "event_name", "left").where(F.col("event_name") != "unmapped")
    unmapped = aliases.sparkSession.createDataFrame(
        [("unmapped", "Unmapped", 0)], "event_name string, feature_category string, is_core_event int"
    )
    d = d.select("event_name", "feature_category", F.col("is_core_event").cast("int")).unionByName(unmapped)
    w = Window.orderBy((F.col("event_name") == "unmapped").cast("int"), F.col("is_core_event").desc(), "event_name")
    return d.select(
        "event_name",
        "feature_category",
        "is_core_event",
        flag(F.col("event_name") == "login").alias("is_auth_event"),
        F.initcap(F.regexp_replace("event_name", "_", " ")).alias("event_label"),
        F.row_number().over(w).cast("int").alias("sort_order"),
    )


def fact_deals(deals: DataFrame, rates: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Deal fact from the raw extracts."""
    return fact_deals_from_clean(clean_deals(deals, rates, accounts, as_of))


def fact_deals_from_clean(d: DataFrame) -> DataFrame:
    """Deal fact rows from clean deals: conformed keys, date keys, flags and a unit count."""
    return d.select(
        "deal_id",
        F.coalesce("account_id", F.lit("UNKNOWN")).alias("account_id"),
        "owner_user_id",
        "pipeline_id",
        "current_stage_id",
        "status",
        F.coalesce("country_code", F.lit("ZZ")).alias("country_code"),
        "source_system",
        "currency",
        "amount_eur",
        date_key(F.col("created_date")).alias("created_date_key"),
        date_key(F.col("closed_date")).alias("closed_date_key"),
        "days_to_close",
        "days_since_stage_change",
        "is_won",
        "is_lost",
        "is_open",
        "is_closed",
        "is_amount_missing",
        "is_currency_unmapped",
        F.lit(1).alias("deal_count"),
    )


def facts_from_clean(e: DataFrame) -> DataFrame:
    """Event fact rows from clean events."""
    return e.select(
        "event_id",
        F.coalesce("event_name_canonical", F.lit("unmapped")).alias("event_name"),
        "feature_category",
        "is_core_event",
        "user_id",
        "account_id",
        "deal_id",
        "event_timestamp",
        date_key(F.col("event_date")).alias("date_key"),
        "event_year_month",
        "platform",
        "device_type",
        F.coalesce("country_code", F.lit("ZZ")).alias("country_code"),
        "source_system",
        "is_anonymous_event",
        "is_auth_event",
        F.lit(1).alias("event_count"),
        "batch_id",
    )


FACT_EVENT_COLUMNS = (
    "event_id",
    "event_name",
    "feature_category",
    "is_core_event",
    "user_id",
    "account_id",
    "deal_id",
    "event_timestamp",
    "date_key",
    "event_year_month",
    "platform",
    "device_type",
    "country_code",
    "source_system",
    "is_anonymous_event",
    "is_auth_event",
    "event_count",
)


def fact_events(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Event fact from the raw event log."""
    return facts_from_clean(clean_events(events, aliases)).select(*FACT_EVENT_COLUMNS)


def events_by_dimensions(facts: DataFrame, accounts_dim: DataFrame, event_types: DataFrame) -> DataFrame:
    """Event counts sliced by month, region, segment and feature category.

    Fact rows are first counted per (month, account, user, event), so the
    dimension joins see those counts rather than every event. The calendar is many-to-one on date_key and contributes no column here, so
    joining it would not change any count; the month comes from the fact.
    """
    a = bounded_broadcast(accounts_dim.select(F.col("account_id").alias("_aid"), "region", "segment"))
    t = bounded_broadcast(event_types.select(F.col("event_name").alias("_en"), F.col("feature_category").alias("_cat")))
    pre = facts.groupBy("event_year_month", "account_id", "user_id", "event_name").agg(F.count(F.lit(1)).alias("_n"))
    j = pre.join(a, F.col("account_id") == F.col("_aid"), "left").join(t, F.col("event_name") == F.col("_en"), "left")
    return j.groupBy("event_year_month", "region", "segment", F.col("_cat").alias("feature_category")).agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.countDistinct("account_id").alias("active_accounts"),
        F.countDistinct("user_id").alias("active_users"),
    )
