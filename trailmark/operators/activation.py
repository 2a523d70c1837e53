"""Account activation and health.

Per-account facts are computed as aggregates keyed by ``account_id`` first
(milestones, 30-day users, deals, seats) and only then joined, so each join
is between per-account summaries that Spark hash-partitions once on the same
key. Aggregates have partial phases, so the enterprise account that owns a
large share of events is pre-combined on every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF, MICROS_PER_DAY, days_between, event_day, hours_between, ts_lit
from trailmark.functions.numeric import round_days
from trailmark.functions.text import clean, flag, lower_clean
from trailmark.operators.clean import canonical_names, drop_test_events, latest_batch, with_eur_amount

# Canonical names behind the six feature-use flags, in flag order.
FEATURE_FLAGS = (
    ("has_created_deal", "create_deal"),
    ("has_logged_activity", "log_activity"),
    ("has_moved_stage", "move_deal_stage"),
    ("has_enabled_automation", "enable_automation"),
    ("has_viewed_dashboard", "view_dashboard"),
    ("has_invited_user", "invite_user"),
)

STAGE_LABELS = (
    (5, "5 — Full Adoption"),
    (4, "4 — Pipeline Active"),
    (3, "3 — Activity Logged"),
    (2, "2 — Deal Created"),
    (1, "1 — Logged In"),
    (0, "0 — No Activity"),
)


def account_events(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Non-test events with canonical names and a non-null trimmed account id.

    Only the columns the account measures use are kept, so the scan reads
    just those.
    """
    # A null raw id stays null after trimming, so this pre-filter reaches the scan.
    e = drop_test_events(events).where(F.col("account_id").isNotNull()).select(
        clean("account_id").alias("account_id"),
        clean("user_id").alias("user_id"),
        "event_name",
        "event_timestamp",
        event_day(F.col("event_date"), F.col("event_timestamp")).alias("event_day"),
    )
    e = e.where(F.col("account_id").isNotNull())
    return canonical_names(e, aliases)


def event_milestones(acct_events: DataFrame) -> DataFrame:
    """First login, first/last core event, last event, counts, feature flags and breadth per account."""
    name = F.col("event_name_canonical")
    ts = F.col("event_timestamp")
    core = F.col("is_core_event") == 1
    return acct_events.groupBy("account_id").agg(
        F.min(F.when(name == "login", ts)).alias("first_login_at"),
        F.min(F.when(core, ts)).alias("first_core_event_at"),
        F.max(F.when(core, ts)).alias("last_core_event_at"),
        F.max(ts).alias("last_event_at"),
        F.count(F.lit(1)).alias("event_count"),
        *[F.max(flag(name == n)).cast("int").alias(a) for a, n in FEATURE_FLAGS],
        F.countDistinct(F.when(name != "login", name)).alias("distinct_features"),
    )


def event_rollup(clean_evts: DataFrame) -> DataFrame:
    """Account events of a batch with the same user, day and name as one row. The rollups of all batches serve for the whole log."""
    ts = F.col("event_timestamp")
    keys = ["batch_id", "account_id", "user_id", F.col("event_date").alias("event_day"), "event_name_canonical", "is_core_event"]
    rows = clean_evts.where(F.col("account_id").isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))


def milestones_from_rollup(rollup: DataFrame) -> DataFrame:
    """As ``event_milestones``, from rollups of the events."""
    name, core = F.col("event_name_canonical"), F.col("is_core_event") == 1
    return rollup.groupBy("account_id").agg(
        F.min(F.when(name == "login", F.col("first_at"))).alias("first_login_at"),
        F.min(F.when(core, F.col("first_at"))).alias("first_core_event_at"),
        F.max(F.when(core, F.col("last_at"))).alias("last_core_event_at"),
        F.max("last_at").alias("last_event_at"),
        F.sum("events").alias("event_count"),
        *[F.max(flag(name == n)).cast("int").alias(a) for a, n in FEATURE_FLAGS],
        F.countDistinct(F.when(name != "login", name)).alias("distinct_features"),
    )


def first_core_event(acct_events: DataFrame) -> DataFrame:
    """Name of the first core event, by the warehouse rule and ranking core events only.

    The warehouse rule ranks all events: at the earliest timestamp the
    smallest core name wins, and a non-core event strictly first gives null.
    """
    e = acct_events.where(F.col("event_timestamp").isNotNull())
    core = F.col("is_core_event") == 1
    g = e.groupBy("account_id").agg(
        F.min(F.struct("event_timestamp", F.when(core, 0).otherwise(1).alias("nc"), "event_name_canonical")).alias("_all"),
        F.min(F.when(core, F.struct("event_timestamp", "event_name_canonical"))).alias("_core"),
    )
    return g.select(
        "account_id",
        F.when(F.col("_all.nc") == 0, F.col("_all.event_name_canonical")).alias("first_core_event_name"),
        F.col("_core.event_name_canonical").alias("first_core_event_name_core_only"),
    )


def active_users(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Distinct users per account with an event on or after date(as_of - days); no upper limit."""
    e = drop_test_events(events).where(F.col("account_id").isNotNull() & F.col("user_id").isNotNull()).select(
        clean("account_id").alias("account_id"),
        clean("user_id").alias("user_id"),
        event_day(F.col("event_date"), F.col("event_timestamp")).alias("event_day"),
    )
    return active_users_in(e, as_of, days)


def active_users_in(e: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """As ``active_users`` over non-test events with trimmed account_id, user_id and event_day."""
    since = F.to_date(ts_lit(as_of) - F.expr(f"interval {days} days"))
    return (
        e.where(F.col("account_id").isNotNull() & F.col("user_id").isNotNull() & (F.col("event_day") >= since))
        .groupBy("account_id")
        .agg(F.countDistinct("user_id").alias("active_users_30d"))
    )


def account_events_from_clean(clean_evts: DataFrame) -> DataFrame:
    """The account measures' view of the clean event table (non-test, canonical names)."""
    return clean_evts.where(F.col("account_id").isNotNull()).select(
        "account_id",
        "user_id",
        "event_timestamp",
        F.col("event_date").alias("event_day"),
        "event_name_canonical",
        "feature_category",
        "is_core_event",
        "is_event_unmapped",
    )


def deal_activity_from_clean(clean_dls: DataFrame) -> DataFrame:
    """Deal totals per account from clean deals (their EUR value and stage age are already computed)."""
    return clean_dls.groupBy(F.coalesce("account_id", F.lit("UNKNOWN")).alias("account_id")).agg(
        F.count(F.lit(1)).alias("total_deals"),
        F.count_if(F.col("status") == "open").alias("open_deals"),
        F.count_if(F.col("status") == "won").alias("won_deals"),
        F.sum("amount_eur").cast("decimal(28,2)").alias("total_pipeline_eur"),
        F.max("days_since_stage_change").alias("max_days_since_stage_change"),
    )


def current_accounts_from_clean(clean_accts: DataFrame) -> DataFrame:
    """The account columns the activation measures use, taken from clean accounts."""
    return clean_accts.select(
        "account_id", "created_at", "trial_start_date", "trial_end_date", "segment", "account_status", "acquisition_channel"
    )


def deal_activity(deals: DataFrame, rates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Deal totals per account over the current deals, null accounts as 'UNKNOWN'."""
    d = latest_batch(deals).select(
        F.coalesce(clean("account_id"), F.lit("UNKNOWN")).alias("account_id"),
        lower_clean("status").alias("status"),
        "amount",
        "last_stage_changed_at",
        F.upper(clean("currency")).alias("currency"),
    )
    d = with_eur_amount(d, rates, F.col("currency"))
    return d.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_deals"),
        F.count_if(F.col("status") == "open").alias("open_deals"),
        F.count_if(F.col("status") == "won").alias("won_deals"),
        F.sum("amount_eur").cast("decimal(28,2)").alias("total_pipeline_eur"),
        F.max(round_days(days_between(F.col("last_stage_changed_at"), ts_lit(as_of)))).alias("max_days_since_stage_change"),
    )


def seat_utilisation(users: DataFrame, active: DataFrame) -> DataFrame:
    """Provisioned, active-status and admin users per account, and the 30-day seat share."""
    u = latest_batch(users).select(
        clean("account_id").alias("account_id"), lower_clean("user_status").alias("user_status"), "is_admin"
    )
    return seat_utilisation_in(u, active)


def seat_utilisation_in(u: DataFrame, active: DataFrame) -> DataFrame:
    """As ``seat_utilisation`` over current users with trimmed account_id and lower-cased user_status."""
    seats = (
        u.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("users_provisioned"),
            F.count_if(F.col("user_status") == "active").alias("users_active_status"),
            F.sum("is_admin").cast("bigint").alias("admin_users"),
        )
    )
    j = seats.join(active, "account_id", "left").withColumn(
        "active_users_30d", F.coalesce("active_users_30d", F.lit(0)).cast("bigint")
    )
    return j.select(
        "account_id",
        "users_provisioned",
        "users_active_status",
        "admin_users",
        "active_users_30d",
        F.round(F.try_divide(F.col("active_users_30d") * 100.0, F.col("users_provisioned")), 1).alias(
            "seat_utilisation_rate"
        ),
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Current accounts with trimmed id, trial dates, and cleaned segment, status and channel."""
    return latest_batch(accounts).select(
        clean("account_id").alias("account_id"),
        "created_at",
        "trial_start_date",
        "trial_end_date",
        lower_clean("segment").alias("segment"),
        lower_clean("account_status").alias("account_status"),
        F.lower(clean(F.regexp_replace("acquisition_channel", "-", "_"))).alias("acquisition_channel"),
    )


def _within(start: Column, end: Column, days: int) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) <= F.lit(int(days * MICROS_PER_DAY))


def activation_timing(accts: DataFrame, milestones: DataFrame, windows: tuple[int, int] = (7, 14)) -> DataFrame:
    """Hours from trial start to first login and first core event, and the activation flags."""
    j = accts.select("account_id", "trial_start_date").join(
        milestones.select("account_id", "first_login_at", "first_core_event_at"), "account_id", "left"
    )
    start, core = F.col("trial_start_date"), F.col("first_core_event_at")
    both = start.isNotNull() & core.isNotNull()
    return j.select(
        "account_id",
        "trial_start_date",
        "first_login_at",
        "first_core_event_at",
        F.round(hours_between(start, F.col("first_login_at")), 1).alias("hours_to_first_login"),
        F.round(hours_between(start, core), 1).alias("hours_to_first_core_event"),
        flag(both & _within(start, core, windows[0])).alias(f"is_activated_{windows[0]}d"),
        flag(both & _within(start, core, windows[1])).alias(f"is_activated_{windows[1]}d"),
    )


def score_expr(active: Column, features: Column, open_deals: Column, last_event: Column, as_of: dt.datetime) -> Column:
    """Engagement score in 0..100 from users, breadth, open deals and recency; missing inputs count as 0."""
    a = F.least(F.coalesce(active, F.lit(0)), F.lit(5)) / 5.0 * 25.0
    f = F.least(F.coalesce(features, F.lit(0)), F.lit(6)) / 6.0 * 25.0
    o = F.when(F.coalesce(open_deals, F.lit(0)) > 0, 25.0).otherwise(0.0)
    idle = days_between(last_event, ts_lit(as_of))
    r = F.when(idle <= 7, 25.0).when(idle <= 30, 12.0).otherwise(0.0)
    return (a + f + o + r).cast("double")


def engagement_score(
    accts: DataFrame, milestones: DataFrame, active: DataFrame, deals_acc: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Engagement score of every current account with its inputs; missing inputs count as 0 in the score."""
    j = (
        accts.select("account_id")
        .join(active, "account_id", "left")
        .join(milestones.select("account_id", "distinct_features", "last_event_at"), "account_id", "left")
        .join(deals_acc.select("account_id", "open_deals"), "account_id", "left")
    )
    return j.select(
        "account_id",
        F.coalesce("active_users_30d", F.lit(0)).cast("bigint").alias("active_users_30d"),
        "distinct_features",
        "open_deals",
        "last_event_at",
        score_expr(F.col("active_users_30d"), F.col("distinct_features"), F.col("open_deals"), F.col("last_event_at"), as_of).alias(
            "engagement_score"
        ),
    )


def health_band(status: Column, score: Column) -> Column:
    """'Churned' for churned or cancelled accounts, else Green (>= 70), Amber (>= 40) or Red by score."""
    return (
        F.when(status.isin("churned", "cancelled"), "Churned")
        .when(score >= 70, "Green")
        .when(score >= 40, "Amber")
        .otherwise("Red")
    )


def risk_band(days: Column) -> Column:
    """Activity-risk band on whole days since the last core event."""
    return (
        F.when(days.isNull(), "No Activity")
        .when(days <= 13, "Active (<14d)")
        .when(days <= 30, "At Risk (14-30d)")
        .otherwise("Churning (30d+)")
    )


def health_bands(accts: DataFrame, scores: DataFrame, milestones: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Health band from status and score, and activity-risk band from rounded days since the last core event."""
    j = (
        accts.select("account_id", "account_status")
        .join(scores.select("account_id", "engagement_score"), "account_id", "left")
        .join(milestones.select("account_id", "last_core_event_at"), "account_id", "left")
    )
    days = round_days(days_between(F.col("last_core_event_at"), ts_lit(as_of)))
    return j.select(
        "account_id",
        "engagement_score",
        health_band(F.col("account_status"), F.col("engagement_score")).alias("health_band"),
        days.alias("days_since_last_core_event"),
        risk_band(days).alias("activity_risk_band"),
    )


def _used(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)) == 1


def stage_expr() -> Column:
    """Highest adoption stage reached; earlier stages are not required."""
    return (
        F.when(_used("has_enabled_automation"), 5)
        .when(_used("has_moved_stage"), 4)
        .when(_used("has_logged_activity"), 3)
        .when(_used("has_created_deal"), 2)
        .when(F.col("first_login_at").isNotNull(), 1)
        .otherwise(0)
        .cast("int")
    )


def stage_label(stage: Column) -> Column:
    """Display label of an adoption stage, such as '5 — Full Adoption'."""
    out = None
    for n, label in STAGE_LABELS:
        out = F.when(stage == n, label) if out is None else out.when(stage == n, label)
    return out


def activation_stage(accts: DataFrame, milestones: DataFrame) -> DataFrame:
    """Highest product adoption stage of every current account."""
    j = accts.select("account_id").join(milestones, "account_id", "left")
    return j.select("account_id", stage_expr().alias("activation_stage")).withColumn(
        "stage_label", stage_label(F.col("activation_stage"))
    )


def fact_account_activation(
    dim_accounts: DataFrame,
    accts: DataFrame,
    milestones: DataFrame,
    active: DataFrame,
    deals_acc: DataFrame,
    seats: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per account dimension row; only 30-day users are zero-filled after the joins."""
    timing = activation_timing(accts, milestones)
    base = dim_accounts.select("account_id", "segment", "region", "is_churned", "account_status")
    j = (
        base.join(milestones, "account_id", "left")
        .join(active, "account_id", "left")
        .join(deals_acc.select("account_id", "total_deals", "open_deals", "total_pipeline_eur"), "account_id", "left")
        .join(seats.select("account_id", "users_provisioned", "seat_utilisation_rate"), "account_id", "left")
        .join(timing.select("account_id", "hours_to_first_core_event", "is_activated_7d", "is_activated_14d"), "account_id", "left")
    )
    score = score_expr(F.col("active_users_30d"), F.col("distinct_features"), F.col("open_deals"), F.col("last_event_at"), as_of)
    days = round_days(days_between(F.col("last_core_event_at"), ts_lit(as_of)))
    return j.select(
        "account_id",
        "segment",
        "region",
        "is_churned",
        "event_count",
        "distinct_features",
        F.coalesce("active_users_30d", F.lit(0)).cast("bigint").alias("active_users_30d"),
        "total_deals",
        "open_deals",
        "total_pipeline_eur",
        "users_provisioned",
        "seat_utilisation_rate",
        "hours_to_first_core_event",
        "is_activated_7d",
        "is_activated_14d",
        score.alias("engagement_score"),
        health_band(F.col("account_status"), score).alias("health_band"),
        risk_band(days).alias("activity_risk_band"),
        stage_expr().alias("activation_stage"),
    )


def two_signal_activation(
    accounts: DataFrame, events: DataFrame, deals: DataFrame, days: int = 14
) -> DataFrame:
    """Activation when a deal-linked event and a deal both fall within ``days`` of account creation.

    Events and deals are first combined per (account, day), which the partial
    aggregate does on every task before the shuffle; the date-range condition
    then applies to those daily counts after an equi join on the account.
    """
    a = latest_batch(accounts).select(clean("account_id").alias("account_id"), F.to_date("created_at").alias("created_date"))
    ev = (
        drop_test_events(events)
        .where(F.col("deal_id").isNotNull() & F.col("account_id").isNotNull() & clean("deal_id").isNotNull())
        .select(clean("account_id").alias("account_id"), event_day(F.col("event_date"), F.col("event_timestamp")).alias("d"))
        .where(F.col("account_id").isNotNull() & F.col("d").isNotNull())
        .groupBy("account_id", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dl = (
        latest_batch(deals)
        .select(clean("account_id").alias("account_id"), F.to_date("created_at").alias("d"))
        .where(F.col("account_id").isNotNull() & F.col("d").isNotNull())
        .groupBy("account_id", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def window_agg(daily: DataFrame, first: str, count: str) -> DataFrame:
        keys = a.select(F.col("account_id").alias("_aid"), F.col("created_date").alias("_cd")).where("_cd is not null")
        return (
            daily.join(keys, F.col("account_id") == F.col("_aid"))
            .where((F.col("d") >= F.col("_cd")) & (F.col("d") <= F.date_add(F.col("_cd"), days)))
            .groupBy("account_id")
            .agg(F.min("d").alias(first), F.sum("n").alias(count))
        )

    e_agg = window_agg(ev, "first_core_event_date", "core_events_14d")
    d_agg = window_agg(dl, "first_deal_date", "deals_14d")
    j = a.join(e_agg, "account_id", "left").join(d_agg, "account_id", "left")
    both = F.col("first_core_event_date").isNotNull() & F.col("first_deal_date").isNotNull()
    act = F.when(both, F.greatest("first_core_event_date", "first_deal_date"))
    return j.select(
        "account_id",
        "created_date",
        "first_core_event_date",
        "first_deal_date",
        act.alias("activation_date"),
        both.alias("is_activated"),
        F.datediff(act, F.col("created_date")).cast("int").alias("time_to_value_days"),
        F.coalesce("core_events_14d", F.lit(0)).cast("bigint").alias("core_events_14d"),
        F.coalesce("deals_14d", F.lit(0)).cast("bigint").alias("deals_14d"),
    )
