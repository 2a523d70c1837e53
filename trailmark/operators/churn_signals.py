"""How engaged accounts were at past moments, and what that said about churn.

A past engagement score needs, for every moment, the users of the month before it, the
features used until then, the last event and the deals open at the time. One pass over the
events serves all moments: a bit of a mask stands for each, so an event sets the bits of
the moments that it counts for, and masks are joined by OR per user, feature and account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.dates import days_between, ts_lit
from trailmark.functions.text import clean
from trailmark.operators.clean import latest_batch
from trailmark.operators.history import FIRST_MONTH, LAST_MONTH, active_account_months, is_churn, month_starts, months_frame

SIGNALS = ("active_users", "feature_breadth", "open_deals", "recency")
MOST_MOMENTS = 63  # a mask is one long


def _mask(moments: Sequence[dt.datetime], counts: Callable[[Column], Column]) -> Column:
    """A number with bit i set where ``counts`` holds for moment i."""
    bits = [F.when(counts(ts_lit(m)), F.lit(1 << i)).otherwise(F.lit(0)) for i, m in enumerate(moments)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")


def _has(mask: str, i: int) -> Column:
    return F.col(mask).bitwiseAND(F.lit(1 << i)) != 0


def engagement_at(acct_events: DataFrame, deals: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """(account_id, month, active_users, features, open_deals, recency) at each of ``moments``, numbered by ``month``.

    ``acct_events`` are non-test events with canonical names, ``deals`` all loaded deals. Only
    events before a moment count for it. ``open_deals`` is 1 if some current deal had been created
    and not closed by then; ``recency`` is 2 with an event in the last 7 days, 1 in the last 30.
    """
    if len(moments) > MOST_MOMENTS:
        raise ValueError(f"at most {MOST_MOMENTS} moments at a time")
    at, day = F.col("event_timestamp"), F.col("event_day")

    def since(days: int):
        return lambda m: (at < m) & (at >= m - F.expr(f"interval {days} days"))

    by_user_and_name = (
        acct_events.where(at.isNotNull())
        .groupBy("account_id", "user_id", F.nullif("event_name_canonical", F.lit("login")).alias("feature"))
        .agg(
            F.bit_or(_mask(moments, lambda m: (at < m) & (day >= F.to_date(m - F.expr("interval 30 days"))))).alias("active"),
            F.bit_or(_mask(moments, since(7))).alias("last_week"),
            F.bit_or(_mask(moments, since(30))).alias("last_month"),
            F.min(at).alias("first_at"),
        )
    )
    each = range(len(moments))

    def counted(conditions: list[Column], name: str) -> Column:
        return F.array(*map(F.count_if, conditions)).alias(name)

    users = by_user_and_name.where("user_id is not null").groupBy("account_id", "user_id").agg(F.bit_or("active").alias("active"))
    users = users.groupBy("account_id").agg(counted([_has("active", i) for i in each], "active_users"))
    features = by_user_and_name.where("feature is not null").groupBy("account_id", "feature").agg(F.min("first_at").alias("first_at"))
    features = features.groupBy("account_id").agg(counted([F.col("first_at") < ts_lit(m) for m in moments], "features"))
    recent = by_user_and_name.groupBy("account_id").agg(F.bit_or("last_week").alias("last_week"), F.bit_or("last_month").alias("last_month"))
    recent = recent.select("account_id", F.array(*(F.when(_has("last_week", i), 2).when(_has("last_month", i), 1).otherwise(0) for i in each)).alias("recency"))
    was_open = _mask(moments, lambda m: (F.col("created_at") < m) & (F.col("closed_at").isNull() | (F.col("closed_at") >= m)))
    opened = latest_batch(deals).groupBy(clean("account_id").alias("account_id")).agg(F.bit_or(was_open).alias("open")).where("account_id is not null")
    opened = opened.select("account_id", F.array(*(_has("open", i).cast("int") for i in each)).alias("open_deals"))
    joined = recent.join(users, "account_id", "left").join(features, "account_id", "left").join(opened, "account_id", "full")
    names = ("active_users", "features", "open_deals", "recency")
    return joined.select("account_id", F.explode(F.sequence(F.lit(0), F.lit(len(moments) - 1))).alias("month"), *names).select(
        "account_id", "month", *(F.coalesce(F.get(c, F.col("month")), F.lit(0)).cast("int").alias(c) for c in names)
    )


def _observations(accts: DataFrame, changes: DataFrame, acct_events: DataFrame, deals: DataFrame, starts: Sequence[dt.datetime]) -> DataFrame:
    """Accounts active at the start of each month, how engaged they were then, and whether they churned in it."""
    names = ("active_users", "features", "open_deals", "recency")
    active = active_account_months(accts, changes, starts)
    joined = active.join(engagement_at(acct_events, deals, starts[:-1]), ["account_id", "month"], "left")
    return joined.select("account_id", "month", F.col("churned").cast("int").alias("churned"), *(F.coalesce(c, F.lit(0)).alias(c) for c in names))


def churn_signal_strength(
    accts: DataFrame, changes: DataFrame, acct_events: DataFrame, deals: DataFrame, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Mean points of each part of the engagement score for accounts that churned in a month and others, and the correlation."""
    seen = _observations(accts, changes, acct_events, deals, month_starts(first_month, last_month))
    points = {
        "active_users": F.least("active_users", F.lit(5)) / 5.0 * 25.0,
        "feature_breadth": F.least("features", F.lit(6)) / 6.0 * 25.0,
        "open_deals": F.col("open_deals") * 25.0,
        "recency": F.when(F.col("recency") == 2, 25.0).when(F.col("recency") == 1, 12.0).otherwise(0.0),
    }
    scored = seen.select("churned", *(p.alias(s) for s, p in points.items())).withColumn("total", sum((F.col(s) for s in SIGNALS[1:]), F.col(SIGNALS[0])))

    def strength(signal: str) -> Column:
        varies = (F.min(signal) < F.max(signal)) & (F.min("churned") < F.max("churned"))
        return F.struct(
            F.lit(signal).alias("signal"),
            F.count("*").alias("observations"),
            F.avg(F.when(F.col("churned") == 1, F.col(signal))).alias("churned_mean"),
            F.avg(F.when(F.col("churned") == 0, F.col(signal))).alias("retained_mean"),
            F.when(varies, F.corr(signal, "churned")).alias("correlation"),
        )

    return scored.agg(F.array(*map(strength, (*SIGNALS, "total"))).alias("s")).select(F.inline("s"))


def churn_inputs(
    accts: DataFrame, changes: DataFrame, acct_events: DataFrame, deals: DataFrame, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """One row per month and account active at its start, with what was known then and whether it churned.

    The month after ``last_month`` is there too; its outcome is not known yet, so ``churned`` is null.
    """
    now = (last_month + dt.timedelta(days=31)).replace(day=1)
    starts = month_starts(first_month, now)
    seen = _observations(accts, changes, acct_events, deals, starts)
    left = changes.where(is_churn("status")).groupBy(clean("account_id").alias("account_id")).agg(F.min("changed_at").alias("first_left"))
    about = accts.groupBy("account_id").agg(F.min("segment").alias("segment"), F.min("created_at").alias("created_at")).join(left, "account_id", "left")
    start = F.col("month_start")
    return (
        seen.join(F.broadcast(months_frame(accts.sparkSession, starts)), "month")
        .join(about, "account_id")
        .select(
            "year_month",
            "account_id",
            "month",
            F.when(start < ts_lit(dt.datetime(now.year, now.month, 1)), F.col("churned")).alias("churned"),
            F.log1p("active_users").alias("users"),
            F.col("features").cast("double").alias("features"),
            F.col("open_deals").cast("double").alias("open_deals"),
            F.col("recency").cast("double").alias("recency"),
            F.log1p(F.greatest(F.coalesce(days_between(F.col("created_at"), start), F.lit(0.0)), F.lit(0.0))).alias("age"),
            F.coalesce((F.col("first_left") < start).cast("double"), F.lit(0.0)).alias("returned"),
            F.coalesce("segment", F.lit("unknown")).alias("segment"),
        )
    )


INPUTS = ("users", "features", "open_deals", "recency", "age", "returned", "segment")
SURE = 1e-6  # no probability is closer to 0 or 1


def fit_churn_model(inputs: DataFrame, path: str) -> PipelineModel:
    """Logistic regression on the rows of ``churn_inputs`` whose outcome is known, stored at ``path``. There must be one."""
    formula = RFormula(formula=f"churned ~ {' + '.join(INPUTS)}", handleInvalid="keep", featuresCol="inputs", labelCol="outcome", forceIndexLabel=False)
    model = LogisticRegression(featuresCol="inputs", labelCol="outcome", probabilityCol="chances", regParam=0.01)
    known = inputs.where("churned is not null").withColumn("churned", F.col("churned").cast("double"))
    Pipeline(stages=[formula, model]).fit(known).save(path)
    return PipelineModel.load(path)


def churn_probability(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """``inputs`` with ``churn_probability``, strictly between 0 and 1."""
    # The last digits depend on the order in which tasks finish.
    rows = model.transform(inputs.withColumnRenamed("churned", "known"))
    chance = F.round(vector_to_array("chances")[1], 9)
    return rows.select("year_month", "account_id", "month", F.col("known").alias("churned"), F.least(F.greatest(chance, F.lit(SURE)), F.lit(1 - SURE)).alias("churn_probability"))


def log_loss(predicted: DataFrame) -> DataFrame:
    """Per month: accounts, churned ones, mean probability, and the mean log loss beside that of the month's own churn rate."""
    p = F.col("churn_probability")
    known = predicted.where("churned is not null")
    months = known.groupBy("year_month").agg(
        F.count("*").alias("accounts"),
        F.sum("churned").alias("churned"),
        F.avg(p).alias("mean_probability"),
        F.avg(-F.ln(F.when(F.col("churned") == 1, p).otherwise(1 - p))).alias("log_loss"),
    )
    rate = F.col("churned") / F.col("accounts")
    return months.withColumn("log_loss_of_rate", F.when(rate.isin(0.0, 1.0), 0.0).otherwise(-(rate * F.ln(rate) + (1 - rate) * F.ln(1 - rate))))
