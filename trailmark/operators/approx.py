"""Approximate versions of distinct counts and quantiles for very large inputs.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), which
are exact in their list mode for small groups and keep bounded memory per
group; quantiles use ``percentile_approx``. Both have partial aggregates, so
a hot key is pre-combined on every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.dates import event_day
from trailmark.functions.text import clean
from trailmark.operators.clean import drop_test_events
from trailmark.operators.features import KYC_STEPS, funnel_events
from trailmark.operators.metrics import non_login_user_events

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated distinct count of a column from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_weekly_active_users(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-login users per account and ISO week."""
    return non_login_user_events(events).groupBy("account_id", "iso_week").agg(approx_distinct("user_id", lg_k).alias("approx_users"))


def approx_daily_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact event count and estimated distinct users and accounts per event date."""
    e = drop_test_events(events).select(
        clean("user_id").alias("user_id"),
        clean("account_id").alias("account_id"),
        event_day(F.col("event_date"), F.col("event_timestamp")).alias("event_date"),
    )
    return (
        e.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            approx_distinct("user_id", lg_k).alias("approx_users"),
            approx_distinct("account_id", lg_k).alias("approx_accounts"),
        )
    )


def approx_duration_quartiles(events: DataFrame, steps: Sequence[str] = KYC_STEPS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact event count and approximate duration quartiles per funnel step."""
    fe = funnel_events(events, steps)
    g = fe.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("duration_seconds").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("step", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_median_time_to_core(accts: DataFrame, timing: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median hours to the first core event among 7-day activated accounts, per segment."""
    j = accts.select("account_id", "segment").join(timing, "account_id").where(F.col("is_activated_7d") == 1)
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("activated_accounts"),
        F.percentile_approx("hours_to_first_core_event", 0.5, accuracy).cast("double").alias("approx_median_hours"),
    )
