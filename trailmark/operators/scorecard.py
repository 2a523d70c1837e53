"""KPIs side by side: the executive scorecard, and the activation definition against its alternatives.

Both first bring every account down to one row of counts. All breakdowns and all variants are
then sums over these rows, so the events, users and deals are each read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF, days_between, ts_lit
from trailmark.functions.lookup import bounded_broadcast
from trailmark.functions.numeric import pct, ratio, round_days
from trailmark.functions.text import clean, lower_clean
from trailmark.operators.clean import account_attributes, latest_batch, with_eur_amount

DIMENSIONS = ("segment", "acquisition_channel", "country_code", "industry")
# KPI and whether its result is a percentage.
KPIS = {
    "trial_activation_rate": True,
    "trial_conversion": True,
    "seat_utilisation_rate": True,
    "invite_acceptance": True,
    "multi_feature_adoption": True,
    "win_rate": True,
    "average_deal_value": False,
    "deal_velocity": False,
}


def _ended_trial(as_of: dt.datetime) -> Column:
    return F.col("trial_start_date").isNotNull() & F.coalesce(F.col("trial_end_date") < ts_lit(as_of), F.lit(False))


def deal_parts(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Per account of the current deals: won, decided, valued and closed deals with their EUR value and days."""
    d = latest_batch(deals).select(
        clean("account_id").alias("account_id"), lower_clean("status").alias("status"), "amount", F.upper(clean("currency")).alias("currency"), "created_at", "closed_at"
    )
    d = with_eur_amount(d, rates, F.col("currency"))
    won, decided = F.col("status") == "won", F.col("status").isin("won", "lost")
    valued = won & F.col("amount_eur").isNotNull()
    days = F.when(decided, round_days(days_between(F.col("created_at"), F.col("closed_at"))))
    return d.groupBy("account_id").agg(
        F.count_if(won).alias("won"),
        F.count_if(decided).alias("decided"),
        F.sum(F.when(valued, F.col("amount_eur"))).alias("won_eur"),
        F.count_if(valued).alias("valued"),
        F.sum(days).alias("days"),
        F.count(days).alias("closed"),
    )


def kpi_scorecard(
    accounts: DataFrame,
    timing: DataFrame,
    milestones: DataFrame,
    seats: DataFrame,
    cur_users: DataFrame,
    deal_sums: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    features: int = 3,
) -> DataFrame:
    """Eight KPIs for all current accounts and for every value of their segment, channel, country and industry.

    Each has the two parts of its ratio, which add up over the values of a dimension. A null value is a group.
    """
    text = account_attributes()
    accts = latest_batch(accounts).select(
        clean("account_id").alias("account_id"), "trial_start_date", "trial_end_date", text["account_status"].alias("account_status"), *(text[d].alias(d) for d in DIMENSIONS)
    )
    invited = cur_users.groupBy("account_id").agg(F.count(F.lit(1)).alias("invited"), F.count_if(F.col("user_status") == "active").alias("accepted"))
    j = accts.join(timing.select("account_id", "is_activated_7d"), "account_id", "left").join(milestones.select("account_id", "distinct_features"), "account_id", "left")
    for part in (seats.select("account_id", "users_provisioned", "active_users_30d"), invited, deal_sums):
        j = j.join(part, "account_id", "left")
    trial, ended = F.col("trial_start_date").isNotNull(), _ended_trial(as_of)
    parts = {
        "trial_activation_rate": (trial & (F.col("is_activated_7d") == 1), trial),
        "trial_conversion": (ended & (F.col("account_status") == "active"), ended),
        "seat_utilisation_rate": ("active_users_30d", "users_provisioned"),
        "invite_acceptance": ("accepted", "invited"),
        "multi_feature_adoption": (F.col("distinct_features") >= features, F.lit(True)),
        "win_rate": ("won", "decided"),
        "average_deal_value": ("won_eur", "valued"),
        "deal_velocity": ("days", "closed"),
    }

    def number(part: str | Column) -> Column:
        return F.col(part) if isinstance(part, str) else part.cast("int")

    every = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")), *(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS)
    )
    rows = j.select(F.explode(every).alias("of"), *(number(p).alias(f"{k}_{i}") for k, pair in parts.items() for i, p in enumerate(pair)))
    sums = rows.groupBy("of").agg(*(F.coalesce(F.sum(f"{k}_{i}"), F.lit(0)).alias(f"{k}_{i}") for k in KPIS for i in (0, 1)))
    kpis = F.array(
        *(
            F.struct(F.lit(k).alias("kpi"), F.col(f"{k}_0").cast("double").alias("numerator"), F.col(f"{k}_1").cast("bigint").alias("denominator"), F.lit(percent).alias("percent"))
            for k, percent in KPIS.items()
        )
    )
    result = ratio(F.col("numerator"), F.col("denominator")) * F.when(F.col("percent"), 100.0).otherwise(1.0)
    return sums.select("of.*", F.inline(kpis)).select("kpi", "dimension", "value", "numerator", "denominator", result.alias("result"))


def activation_definition_check(
    accts: DataFrame,
    acct_events: DataFrame,
    windows: Sequence[int] = (1, 3, 7, 14),
    counts: Sequence[int] = (1, 3, 5, 10),
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Trial conversion of the accounts with enough core events soon enough after their trial began, and of the others.

    One row for each number of days and of events. Events before the trial count.
    """
    ended = accts.where(_ended_trial(as_of)).select("account_id", "trial_start_date", (F.col("account_status") == "active").alias("_converted"))
    starts = bounded_broadcast(ended.select("account_id", "trial_start_date").where("account_id is not null").distinct(), bound_by=accts)
    core = acct_events.where("is_core_event = 1").select("account_id", "event_timestamp")

    def within(days: int) -> Column:
        return F.count_if(F.col("event_timestamp") <= F.col("trial_start_date") + F.expr(f"interval {days * 24} hours"))

    per_account = core.join(starts, "account_id").groupBy("account_id", "trial_start_date").agg(F.array(*map(within, windows)).alias("_events"))
    grid = F.array(
        *(
            F.struct(F.lit(w).alias("window_days"), F.lit(n).alias("min_core_events"), (F.coalesce(F.col("_events")[i], F.lit(0)) >= n).alias("_meets"))
            for i, w in enumerate(windows)
            for n in counts
        )
    )
    rows = ended.join(per_account, ["account_id", "trial_start_date"], "left").select("_converted", F.inline(grid))
    meets, converted = F.col("_meets"), F.coalesce("_converted", F.lit(False))
    sums = rows.groupBy("window_days", "min_core_events").agg(
        F.count_if(meets).alias("activated"),
        F.count_if(meets & converted).alias("activated_converted"),
        F.count_if(~meets).alias("others"),
        F.count_if(~meets & converted).alias("others_converted"),
    )
    # Without an ended trial every pair still has its row.
    pairs = accts.sparkSession.createDataFrame([(w, n) for w in windows for n in counts], "window_days int, min_core_events int")
    names = ("activated", "activated_converted", "others", "others_converted")
    filled = pairs.join(sums, ["window_days", "min_core_events"], "left").fillna(0, list(names))
    share = {side: pct(F.col(f"{side}_converted"), F.col(side)).alias(f"{side}_pct") for side in ("activated", "others")}
    return filled.select("window_days", "min_core_events", *names[:2], share["activated"], *names[2:], share["others"])
