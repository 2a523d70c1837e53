"""Deal revenue: who wins it, what open deals will bring, and what exchange rates do to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.dates import days_between
from trailmark.functions.lookup import bounded_broadcast
from trailmark.functions.numeric import pct, ratio, round_days
from trailmark.functions.text import clean


def _euros(value: Column) -> Column:
    return F.sum(value).cast("decimal(28,2)")


def deal_owner_performance(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Deals, win rate, value and days to close per owner, with the name and role that ``users`` give.

    Deals without an owner form a group, and owners that are no current user stay. Deals
    without a value count in the win rate but in no value.
    """
    won, is_open = F.col("status") == "won", F.col("status") == "open"
    decided = F.col("status").isin("won", "lost")
    days = round_days(days_between(F.col("created_at"), F.col("closed_at")))
    owners = deals.groupBy("owner_user_id").agg(
        F.count("*").alias("deals"),
        F.count_if(won).alias("won"),
        F.count_if(F.col("status") == "lost").alias("lost"),
        _euros(F.when(won, F.col("amount_eur"))).alias("won_value_eur"),
        F.count(F.when(won, F.col("amount_eur"))).alias("_valued"),
        _euros(F.when(is_open, F.col("amount_eur"))).alias("open_value_eur"),
        F.avg(F.when(decided, days)).alias("avg_days_to_close"),
    )
    people = users.select(F.col("user_id").alias("owner_user_id"), "full_name", "job_role", "account_id")
    return owners.join(people, "owner_user_id", "left").select(
        "owner_user_id",
        "full_name",
        "job_role",
        "account_id",
        "deals",
        "won",
        "lost",
        pct(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate_pct"),
        "won_value_eur",
        ratio(F.col("won_value_eur"), F.col("_valued")).alias("avg_deal_value_eur"),
        "open_value_eur",
        "avg_days_to_close",
    )


def pipeline_forecast(deals: DataFrame, changes: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Value of the open deals at each pipeline's stages, weighted by how often earlier deals seen there were won.

    Every pipeline has a row for each of ``stages``. A decided deal counts once at every stage it was ever at.
    """
    visits = changes.select(clean("deal_id").alias("deal_id"), clean("stage_id").alias("stage_id")).where(F.col("stage_id").isin(*stages)).distinct()
    past = deals.where(F.col("status").isin("won", "lost")).join(visits, "deal_id").select("pipeline_id", "stage_id", F.col("status").alias("past"))
    waiting = deals.where((F.col("status") == "open") & F.col("current_stage_id").isin(*stages)).select(
        "pipeline_id", F.col("current_stage_id").alias("stage_id"), F.lit(True).alias("open"), "amount_eur"
    )
    grid = deals.select("pipeline_id").distinct().select("pipeline_id", F.explode(F.array(*map(F.lit, stages))).alias("stage_id"))
    rows = grid.unionByName(past, allowMissingColumns=True).unionByName(waiting, allowMissingColumns=True)
    g = rows.groupBy("pipeline_id", "stage_id").agg(
        F.count("past").alias("past_deals"),
        F.count_if(F.col("past") == "won").alias("past_won"),
        F.count("open").alias("open_deals"),
        _euros(F.col("amount_eur")).alias("open_value_eur"),
    )
    share = ratio(F.col("past_won"), F.col("past_deals"))
    return g.select(
        "pipeline_id",
        "stage_id",
        "past_deals",
        "past_won",
        share.alias("win_share"),
        "open_deals",
        "open_value_eur",
        (F.col("open_value_eur").cast("double") * share).alias("expected_value_eur"),
    )


def currency_effect(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Won revenue per closing month and currency at the rate in force then, beside its value at today's rate.

    Only deals with an amount and both rates are valued. The rates of a currency are few, so a deal
    finds its own in an array and no deal is joined with several rates.
    """
    periods = rates.groupBy(F.col("currency_code").alias("currency")).agg(F.collect_set(F.struct("effective_from", "rate_to_eur", "effective_to")).alias("_rates"))
    closed = F.to_date("closed_at")

    def in_force(rate: Column) -> Column:
        return (rate["effective_from"] <= closed) & (rate["effective_to"].isNull() | (rate["effective_to"] > closed))

    then = F.array_max(F.filter("_rates", in_force))["rate_to_eur"]
    won = (
        deals.where("status = 'won' and closed_at is not null")
        .join(bounded_broadcast(periods, bound_by=rates), "currency", "left")
        .select(
            F.date_format("closed_at", "yyyy-MM").alias("year_month"),
            "currency",
            F.round(F.col("amount") * then, 2).cast("decimal(18,2)").alias("_then"),
            F.col("amount_eur").alias("_now"),
        )
    )
    valued = F.col("_then").isNotNull() & F.col("_now").isNotNull()
    g = won.groupBy("year_month", "currency").agg(
        F.count("*").alias("won_deals"),
        F.count_if(valued).alias("valued_deals"),
        _euros(F.when(valued, F.col("_then"))).alias("value_at_close_eur"),
        _euros(F.when(valued, F.col("_now"))).alias("value_today_eur"),
    )
    return g.withColumn("currency_effect_eur", (F.col("value_today_eur") - F.col("value_at_close_eur")).cast("decimal(28,2)"))
