"""Business KPIs of the CRM warehouse.

Each rate comes with its numerator and denominator. Grouping keys that may
be null form their own group. Percentages are unrounded doubles; an empty
denominator gives null rather than an error.

Where the source data lacks history (churn dates, stage moves) the choice
made is stated in the docstring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF, days_between, event_day, iso_week_label, ts_lit
from trailmark.functions.lookup import bounded_broadcast
from trailmark.functions.numeric import pct, ratio, round_days, zero_filled
from trailmark.functions.text import clean, lower_clean, upper_clean
from trailmark.operators.activation import FEATURE_FLAGS
from trailmark.operators.clean import (
    AUTH_NAMES,
    RECENCY_BANDS,
    canonical_names,
    clean_geography,
    drop_test_events,
    latest_batch,
    recency_band,
    with_eur_amount,
)

ACTIVATION_STEPS = ("login", "create_deal", "log_activity", "move_deal_stage", "enable_automation")
FEATURES = tuple(n for _, n in FEATURE_FLAGS)
PIPELINE_STAGES = ("STG-01", "STG-02", "STG-03", "STG-04", "STG-05", "STG-06")


def trial_activation_rate(accts: DataFrame, timing: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Trial accounts activated within 7 days over trial accounts, per group of account columns."""
    j = accts.select("account_id", *by).join(timing.select("account_id", "trial_start_date", "is_activated_7d"), "account_id", "left")
    g = j.groupBy(*by).agg(
        F.count_if(F.col("trial_start_date").isNotNull()).alias("trial_accounts"),
        F.count_if((F.col("is_activated_7d") == 1) & F.col("trial_start_date").isNotNull()).alias("activated_7d"),
    )
    return g.select(*by, "trial_accounts", "activated_7d", pct(F.col("activated_7d"), F.col("trial_accounts")).alias("activation_rate_pct"))


def time_to_first_core_action(accts: DataFrame, timing: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Exact median hours to the first core event among 7-day activated accounts, per group.

    Choice: "activated" means the 7-day flag.
    """
    j = accts.select("account_id", *by).join(timing, "account_id").where(F.col("is_activated_7d") == 1)
    return j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("activated_accounts"),
        F.median("hours_to_first_core_event").cast("double").alias("median_hours"),
    )


def activation_funnel(accts: DataFrame, milestones: DataFrame) -> DataFrame:
    """Share of trial accounts that ever performed each activation step; steps are independent."""
    flags = {
        "login": F.col("first_login_at").isNotNull(),
        "create_deal": F.col("has_created_deal") == 1,
        "log_activity": F.col("has_logged_activity") == 1,
        "move_deal_stage": F.col("has_moved_stage") == 1,
        "enable_automation": F.col("has_enabled_automation") == 1,
    }
    trials = accts.where(F.col("trial_start_date").isNotNull()).select("account_id").join(milestones, "account_id", "left")
    wide = trials.agg(F.count(F.lit(1)).alias("trial_accounts"), *[F.count_if(flags[s]).alias(s) for s in ACTIVATION_STEPS])
    steps = F.array(
        *[F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("step_order"), F.col(s).alias("accounts")) for i, s in enumerate(ACTIVATION_STEPS)]
    )
    return wide.select(F.explode(steps).alias("s"), "trial_accounts").select(
        "s.step",
        "s.step_order",
        F.col("s.accounts").cast("bigint").alias("accounts"),
        F.col("trial_accounts").cast("bigint").alias("trial_accounts"),
        pct(F.col("s.accounts"), F.col("trial_accounts")).alias("share_pct"),
    )


def non_login_user_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-test events with trimmed account, user, event day, ISO week and the raw columns ``by``; logins removed."""
    day = event_day(F.col("event_date"), F.col("event_timestamp"))
    e = drop_test_events(events).where(F.col("account_id").isNotNull() & F.col("user_id").isNotNull()).select(
        clean("account_id").alias("account_id"),
        clean("user_id").alias("user_id"),
        *by,
        day.alias("event_day"),
        F.coalesce(F.lower(F.trim("event_name")).isin(*AUTH_NAMES), F.lit(False)).alias("_login"),
    )
    return (
        e.where(F.col("account_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_day").isNotNull() & ~F.col("_login"))
        .withColumn("iso_week", iso_week_label(F.col("event_day")))
        .drop("_login")
    )


def weekly_active_users(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users with a non-login event per account and ISO week (and raw event columns)."""
    return (
        non_login_user_events(events, by)
        .groupBy("account_id", "iso_week", *by)
        .agg(F.countDistinct("user_id").alias("weekly_active_users"))
    )


def _counted(df: DataFrame, by: Sequence[str], kind: str, kinds: Sequence[str], holds: Callable[[str], Column], total: str, count: str) -> DataFrame:
    """For each group and each of ``kinds``: all rows of the group (``total``), and those for which the kind ``holds``."""
    g = df.groupBy(*by).agg(F.count("*").alias(total), F.array(*(F.struct(F.lit(k).alias(kind), F.count_if(holds(k)).alias(count)) for k in kinds)).alias("_kinds"))
    return g.select(*by, total, F.inline("_kinds"))


def feature_adoption(accts: DataFrame, acct_events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """Active-status accounts using each feature in the last 30 days over all active-status accounts, per group of account columns."""
    since = F.to_date(ts_lit(as_of) - F.expr("interval 30 days"))
    recent = acct_events.where((F.col("event_day") >= since) & F.col("event_name_canonical").isin(*FEATURES))
    used = recent.groupBy("account_id").agg(F.collect_set("event_name_canonical").alias("_used"))  # six names at most
    active = accts.where(F.col("account_status") == "active").select("account_id", *by).join(used, "account_id", "left")
    counts = _counted(active, by, "feature", FEATURES, lambda f: F.array_contains("_used", f), "active_accounts", "adopting_accounts")
    return counts.select(*by, "feature", "adopting_accounts", "active_accounts", pct(F.col("adopting_accounts"), F.col("active_accounts")).alias("adoption_pct"))


def health_distribution(health: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accounts, share and mean score per health band (within each group of ``by`` columns)."""
    g = health.groupBy(*by, "health_band").agg(F.count(F.lit(1)).alias("accounts"), F.avg("engagement_score").alias("mean_engagement_score"))
    total = F.sum("accounts").over(Window.partitionBy(*by))
    return g.select(*by, "health_band", "accounts", pct(F.col("accounts"), total).alias("share_pct"), "mean_engagement_score")


def days_since_core_activity(accts: DataFrame, acct_events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Calendar days from the last core event date to ``as_of`` with a traffic-light status."""
    last = acct_events.where(F.col("is_core_event") == 1).groupBy("account_id").agg(F.max("event_day").alias("last_core_event_date"))
    j = accts.select("account_id").join(last, "account_id", "left")
    days = F.datediff(F.to_date(ts_lit(as_of)), F.col("last_core_event_date")).cast("int")
    return j.select(
        "account_id",
        "last_core_event_date",
        days.alias("days_since_core"),
        F.when(days.isNull(), F.lit(None).cast("string")).when(days < 14, "green").when(days <= 30, "amber").otherwise("red").alias(
            "core_activity_status"
        ),
    )


def trial_conversion(accts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, by: Sequence[str] = ("acquisition_channel",)) -> DataFrame:
    """Ended trials whose account is active over ended trials, per channel. Choice: ended means end < as_of."""
    ended = F.col("trial_start_date").isNotNull() & F.col("trial_end_date").isNotNull() & (F.col("trial_end_date") < ts_lit(as_of))
    g = accts.groupBy(*by).agg(
        F.count_if(ended).alias("ended_trials"),
        F.count_if(ended & (F.col("account_status") == "active")).alias("converted"),
    )
    return g.select(*by, "ended_trials", "converted", pct(F.col("converted"), F.col("ended_trials")).alias("conversion_pct"))


def _every_month(counts: DataFrame, by: Sequence[str], first: Column, last: Column) -> DataFrame:
    """``counts`` per group and month index (year * 12 + month - 1), with zeros for the months from ``first`` to ``last`` that a group lacks."""
    numbers = [c for c in counts.columns if c not in ("_m", *by)]
    months = counts.groupBy(*by).agg(F.count("*").alias("_n")).select(*by, F.explode(F.sequence(first, last)).alias("_m"))
    filled = counts.unionByName(months, allowMissingColumns=True).groupBy(*by, "_m").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in numbers))
    return filled.where(F.col("_m") <= last).withColumn(
        "year_month", F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"))
    )


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def account_growth(accts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """New accounts per creation month over a gap-free month list, with change on the month before (within each group)."""
    a = accts.where(F.col("created_at").isNotNull()).select(*by, _month_index(F.col("created_at")).alias("_m"))
    counts = a.groupBy(*by, "_m").agg(F.count("*").alias("new_accounts"))
    months = _every_month(counts, by, a.agg(F.min("_m")).scalar(), a.agg(F.max("_m")).scalar())
    prev = F.lag("new_accounts").over(Window.partitionBy(*by).orderBy("_m"))
    return months.select(*by, "year_month", "new_accounts", prev.alias("prev_accounts"), pct(F.col("new_accounts") - prev, prev).alias("pct_change"))


def monthly_churn(
    accts: DataFrame,
    events: DataFrame,
    first_month: dt.date = dt.date(2025, 7, 1),
    last_month: dt.date = dt.date(2026, 6, 1),
    churned_at: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Accounts churned in a month over accounts active at its start, per group of account columns.

    A churned account's churn time is that in the column ``churned_at`` of ``accts``, if named
    and filled, else the account's last non-test event, else its creation. Per-account month indexes are
    reduced to monthly add / remove / churn counts, and running sums over a
    month list give the active base, so no account is paired with every month.
    """
    last = (
        drop_test_events(events)
        .select(clean("account_id").alias("account_id"), "event_timestamp")
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("event_timestamp").alias("_last"))
    )
    given = F.col(churned_at) if churned_at else F.lit(None).cast("timestamp_ntz")
    a = accts.select("account_id", *by, "created_at", given.alias("_given"), F.col("account_status").isin("churned", "cancelled").alias("_churned")).join(
        last, "account_id", "left"
    )
    churn_at = F.when(F.col("_churned"), F.coalesce("_given", "_last", "created_at"))
    per = a.select(
        *by,
        _month_index(F.col("created_at")).alias("_add"),
        F.when(F.col("created_at").isNotNull() & churn_at.isNotNull(), F.greatest(_month_index(F.col("created_at")), _month_index(churn_at))).alias(
            "_remove"
        ),
        _month_index(churn_at).alias("_churn"),
    )
    moves = per.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("_add").alias("_m"), F.lit("add").alias("_kind")),
                F.struct(F.col("_remove").alias("_m"), F.lit("remove").alias("_kind")),
                F.struct(F.col("_churn").alias("_m"), F.lit("churn").alias("_kind")),
            )
        ).alias("x")
    ).select(*by, "x.*").where(F.col("_m").isNotNull())
    monthly = moves.groupBy(*by, "_m").agg(
        F.count_if(F.col("_kind") == "add").alias("_adds"),
        F.count_if(F.col("_kind") == "remove").alias("_removes"),
        F.count_if(F.col("_kind") == "churn").alias("_churns"),
    )
    m0 = first_month.year * 12 + first_month.month - 1
    m1 = last_month.year * 12 + last_month.month - 1
    months = _every_month(monthly, by, F.coalesce(F.least(moves.agg(F.min("_m")).scalar(), F.lit(m0)), F.lit(m0)), F.lit(m1))
    before = Window.partitionBy(*by).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    run = months.select(
        *by,
        "_m",
        "year_month",
        (F.coalesce(F.sum("_adds").over(before), F.lit(0)) - F.coalesce(F.sum("_removes").over(before), F.lit(0))).cast("bigint").alias(
            "active_at_start"
        ),
        zero_filled("_churns").alias("churned_in_month"),
    )
    return run.where(F.col("_m") >= m0).select(
        *by, "year_month", "active_at_start", "churned_in_month", pct(F.col("churned_in_month"), F.col("active_at_start")).alias("churn_rate_pct")
    )


def current_deals(deals: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Current deals with trimmed keys, cleaned status, source and stage; EUR amounts when rates are given."""
    d = latest_batch(deals).select(
        clean("deal_id").alias("deal_id"),
        clean("owner_user_id").alias("owner_user_id"),
        clean("pipeline_id").alias("pipeline_id"),
        clean("current_stage_id").alias("current_stage_id"),
        lower_clean("status").alias("status"),
        lower_clean("source_system").alias("source_system"),
        upper_clean("country_code").alias("country_code"),
        upper_clean("currency").alias("currency"),
        "amount",
        "created_at",
        "closed_at",
    )
    return with_eur_amount(d, rates, F.col("currency")) if rates is not None else d


def win_rate(deals: DataFrame, by: Sequence[str] = ("pipeline_id",)) -> DataFrame:
    """Won over won plus lost deals; open deals are ignored."""
    g = deals.groupBy(*by).agg(F.count_if(F.col("status") == "won").alias("won"), F.count_if(F.col("status") == "lost").alias("lost"))
    return g.select(*by, "won", "lost", pct(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate_pct"))


def average_deal_value(deals: DataFrame, by: Sequence[str] = ("pipeline_id",)) -> DataFrame:
    """Mean EUR value of won deals; deals without a value leave both sum and count."""
    g = (
        deals.where((F.col("status") == "won") & F.col("amount_eur").isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("valued_won_deals"), F.sum("amount_eur").cast("decimal(28,2)").alias("won_value_eur"))
    )
    return g.select(*by, "valued_won_deals", "won_value_eur", ratio(F.col("won_value_eur"), F.col("valued_won_deals")).alias("avg_deal_value_eur"))


def deal_velocity(deals: DataFrame, by: Sequence[str] = ("pipeline_id",)) -> DataFrame:
    """Mean rounded days from creation to close of won and lost deals. Choice: the fact's rounded days."""
    d = deals.where(F.col("status").isin("won", "lost") & F.col("closed_at").isNotNull() & F.col("created_at").isNotNull())
    days = round_days(days_between(F.col("created_at"), F.col("closed_at")))
    return d.groupBy(*by).agg(F.count(F.lit(1)).alias("closed_deals"), F.avg(days).alias("avg_days_to_close"))


def open_deal_value(deals: DataFrame, by: Sequence[str] = ("current_stage_id",)) -> DataFrame:
    """EUR value of open deals; deals without a value are counted apart."""
    return (
        deals.where(F.col("status") == "open")
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("open_deals"),
            F.count_if(F.col("amount_eur").isNull()).alias("unvalued_deals"),
            F.sum("amount_eur").cast("decimal(28,2)").alias("open_value_eur"),
        )
    )


def seat_utilisation_rate(accts: DataFrame, seats: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Ratio of summed 30-day users to summed seats per group of account columns."""
    j = seats.join(accts.select("account_id", *by), "account_id")
    g = j.groupBy(*by).agg(
        F.sum("users_provisioned").cast("bigint").alias("users_provisioned"), F.sum("active_users_30d").cast("bigint").alias("active_users_30d")
    )
    return g.select(*by, "users_provisioned", "active_users_30d", pct(F.col("active_users_30d"), F.col("users_provisioned")).alias("utilisation_pct"))


def current_users(users: DataFrame) -> DataFrame:
    """Current CRM users with trimmed ids, cleaned status, admin flag and last-seen time."""
    return latest_batch(users).select(
        clean("user_id").alias("user_id"),
        clean("account_id").alias("account_id"),
        lower_clean("user_status").alias("user_status"),
        "is_admin",
        "last_seen_at",
    )


def invite_acceptance(cur_users: DataFrame, accts: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Active-status users over provisioned users per group. Choice: every provisioned user was invited."""
    j = cur_users.where(F.col("account_id").isNotNull()).join(accts.select("account_id", *by), "account_id")
    g = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("invited_users"), F.count_if(F.col("user_status") == "active").alias("accepted_users")
    )
    return g.select(*by, "invited_users", "accepted_users", pct(F.col("accepted_users"), F.col("invited_users")).alias("acceptance_pct"))


def multi_feature_adoption(accts: DataFrame, milestones: DataFrame, n: int = 3, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Accounts using at least n distinct features (all time, non-login names), per group."""
    j = accts.select("account_id", *by).join(milestones.select("account_id", "distinct_features"), "account_id", "left")
    g = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.coalesce(F.col("distinct_features"), F.lit(0)) >= n).alias("multi_feature_accounts"),
    )
    return g.select(*by, "accounts", "multi_feature_accounts", pct(F.col("multi_feature_accounts"), F.col("accounts")).alias("multi_feature_pct"))


def stage_conversion(deals: DataFrame, stages: Sequence[str] = PIPELINE_STAGES) -> DataFrame:
    """Share of deals advancing from each stage to the next.

    No stage history exists. Choice: a deal at stage i has passed stages 1..i,
    so reached(i) is a reverse running sum of current-stage counts.
    """
    counts = deals.where(F.col("current_stage_id").isin(*stages)).groupBy("current_stage_id").agg(F.count(F.lit(1)).alias("_n"))
    st = deals.sparkSession.createDataFrame([(s, i + 1) for i, s in enumerate(stages)], "stage_id string, stage_order int")
    j = st.join(counts, F.col("stage_id") == F.col("current_stage_id"), "left").select("stage_id", "stage_order", zero_filled("_n").alias("deals_at_stage"))
    later = Window.orderBy("stage_order").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    r = j.withColumn("reached", F.sum("deals_at_stage").over(later).cast("bigint"))
    adv = F.lead("reached").over(Window.orderBy("stage_order"))
    return r.select("stage_id", "stage_order", "deals_at_stage", "reached", adv.alias("advanced"), pct(adv, F.col("reached")).alias("conversion_pct"))


def platform_split(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events, distinct users and event share per platform (within each group of raw event columns)."""
    e = drop_test_events(events).select(*by, lower_clean("platform").alias("platform"), clean("user_id").alias("user_id"))
    g = e.groupBy(*by, "platform").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    return g.select(*by, "platform", "events", "users", pct(F.col("events"), F.sum("events").over(Window.partitionBy(*by))).alias("event_share_pct"))


def admin_engagement(cur_users: DataFrame, events: DataFrame, aliases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of admins with any event in the pipeline and automation categories, per group of user columns."""
    cats = ("Pipeline Management", "Workflow Automation")
    admins = cur_users.where((F.col("is_admin") == 1) & F.col("user_id").isNotNull()).select("user_id", *by).distinct()
    ev = canonical_names(drop_test_events(events).select(clean("user_id").alias("user_id"), "event_name"), aliases)
    used = ev.where(F.col("feature_category").isin(*cats)).groupBy("user_id").agg(F.collect_set("feature_category").alias("_used"))
    counts = _counted(admins.join(used, "user_id", "left"), by, "feature_category", cats, lambda c: F.array_contains("_used", c), "admins", "engaged_admins")
    return counts.select(*by, "feature_category", "admins", "engaged_admins", pct(F.col("engaged_admins"), F.col("admins")).alias("engaged_pct"))


def cohort_retention(accts: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each creation cohort active in each later week. Choice: week = floor(days since creation / 7)."""
    days = (
        drop_test_events(events)
        .where(F.col("account_id").isNotNull())
        .select(clean("account_id").alias("account_id"), event_day(F.col("event_date"), F.col("event_timestamp")).alias("d"))
        .where(F.col("account_id").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    a = accts.where(F.col("created_at").isNotNull()).select(
        "account_id", F.to_date("created_at").alias("_cd"), F.date_format("created_at", "yyyy-MM").alias("cohort_month")
    )
    sizes = a.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    weeks = (
        days.join(bounded_broadcast(a), "account_id")
        .select("account_id", "cohort_month", F.floor(F.datediff("d", "_cd") / 7).cast("int").alias("week_number"))
        .where(F.col("week_number") >= 0)
        .distinct()
        .groupBy("cohort_month", "week_number")
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    return weeks.join(sizes, "cohort_month").select(
        "cohort_month", "week_number", "active_accounts", "cohort_accounts", pct(F.col("active_accounts"), F.col("cohort_accounts")).alias("retention_pct")
    )


def revenue_by_region(deals: DataFrame, geo: DataFrame) -> DataFrame:
    """Deals and EUR value by sales region and status. Unknown countries count as Unknown, known ones without a region as null."""
    g = bounded_broadcast(clean_geography(geo).select(F.col("country_code").alias("_gc"), "sales_region"), bound_by=geo)
    j = deals.join(g, F.col("country_code") == F.col("_gc"), "left").withColumn("sales_region", F.when(F.col("_gc").isNull(), "Unknown").otherwise(F.col("sales_region")))
    return j.groupBy("sales_region", "status").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount_eur").cast("decimal(28,2)").alias("value_eur")
    )


def deal_source_attribution(deals: DataFrame, by: Sequence[str] = ("source_system",)) -> DataFrame:
    """Win rate and mean won-deal value per deal source (or other deal columns)."""
    won = F.col("status") == "won"
    g = deals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(won).alias("won"),
        F.count_if(F.col("status") == "lost").alias("lost"),
        F.count_if(won & F.col("amount_eur").isNotNull()).alias("valued_won_deals"),
        F.avg(F.when(won, F.col("amount_eur"))).cast("double").alias("avg_won_value_eur"),
    )
    return g.select(
        *by, "deals", "won", "lost", pct(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate_pct"), "valued_won_deals", "avg_won_value_eur"
    )


def recency_distribution(cur_users: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """Users and share in each of the five recency bands, zero-filled, per group of user columns."""
    band = recency_band(days_between(F.col("last_seen_at"), ts_lit(as_of)))
    counts = _counted(cur_users, by, "recency_band", RECENCY_BANDS, lambda b: band == b, "_total", "users")
    return counts.select(*by, "recency_band", "users", pct(F.col("users"), F.col("_total")).alias("share_pct"))


def usage_events(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Non-test events with canonical core flag, trimmed user and account, event day and ISO week."""
    e = drop_test_events(events).select(
        clean("account_id").alias("account_id"),
        clean("user_id").alias("user_id"),
        "event_name",
        event_day(F.col("event_date"), F.col("event_timestamp")).alias("event_date"),
    )
    return canonical_names(e.where(F.col("event_date").isNotNull()), aliases)


def daily_user_usage(ue: DataFrame) -> DataFrame:
    """Core, surface and total events per user and day."""
    core = F.col("is_core_event") == 1
    return (
        ue.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(F.count_if(core).alias("core_events"), F.count_if(~core).alias("surface_events"), F.count(F.lit(1)).alias("total_events"))
    )


def weekly_account_usage(ue: DataFrame) -> DataFrame:
    """Events, active users, value users (with a core event) and their ratio per account and ISO week.

    Two-level aggregate: (account, week, user) first, then (account, week), so
    the two distinct counts need no row expansion.
    """
    per_user = (
        ue.where(F.col("account_id").isNotNull())
        .withColumn("iso_week", iso_week_label(F.col("event_date")))
        .groupBy("account_id", "iso_week", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("is_core_event")).alias("_core"))
    )
    g = per_user.groupBy("account_id", "iso_week").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("_core") == 1)).alias("value_users"),
    )
    return g.select("account_id", "iso_week", "events", "active_users", "value_users", ratio(F.col("value_users"), F.col("active_users")).alias("value_user_ratio"))


def churn_risk_ranking(health: DataFrame, milestones: DataFrame, k: int = 20, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The k non-churned accounts with the lowest score, then longest idle (never active first)."""
    j = health.where(F.col("health_band") != "Churned").join(milestones.select("account_id", "last_event_at"), "account_id", "left")
    idle = round_days(days_between(F.col("last_event_at"), ts_lit(as_of)))
    top = j.select("account_id", "engagement_score", idle.alias("days_idle"), "health_band").orderBy(
        F.col("engagement_score").asc(), F.col("days_idle").desc_nulls_first(), F.col("account_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("engagement_score").asc(), F.col("days_idle").desc_nulls_first(), F.col("account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("risk_rank"), "account_id", "engagement_score", "days_idle", "health_band")


def account_summary(dims: DataFrame, cur_users: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Accounts, active accounts and provisioned users per region; users are counted per account first."""
    per_acct = cur_users.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("_users"))
    j = dims.select("account_id", *by, (F.col("account_status") == "active").alias("_active")).join(per_acct, "account_id", "left")
    return j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("_active")).alias("active_accounts"),
        F.coalesce(F.sum("_users"), F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(F.sum(F.when(F.col("_active"), F.col("_users"))), F.lit(0)).cast("bigint").alias("users_in_active_accounts"),
    )
