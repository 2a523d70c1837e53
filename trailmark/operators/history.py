"""Results that need to know how things were at a past moment.

Two append-only logs hold the dated changes of account statuses and deal stages. A state
as of some moment is that of the latest change before it, so a single aggregate per
account or deal answers for all moments at once, without a row for every day.

Accounts also arrive as full extracts, one a batch. Their history holds one row per
version, the longest run of batches in which an account looked the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF, days_between, ts_lit
from trailmark.functions.numeric import pct, zero_filled
from trailmark.functions.quantiles import exact_quantiles
from trailmark.functions.text import clean, lower_clean
from trailmark.operators.clean import account_attributes, latest_batch

FIRST_MONTH, LAST_MONTH = dt.date(2025, 7, 1), dt.date(2026, 6, 1)
CHURNED = ("churned", "cancelled")


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """The first midnight of every month from ``first`` to ``last``, and that of the month after."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month + 1)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def months_frame(spark: SparkSession, starts: Sequence[dt.datetime]) -> DataFrame:
    """(month, year_month, month_start) for the months that start at all but the last of ``starts``."""
    start = F.add_months(F.lit(starts[0].date()), F.col("month"))
    return spark.range(len(starts) - 1).select(F.col("id").cast("int").alias("month")).select(
        "month", F.date_format(start, "yyyy-MM").alias("year_month"), start.cast("timestamp_ntz").alias("month_start")
    )


def is_churn(status: str) -> Column:
    """Whether a status in any spelling means that the account has left; null for none."""
    return lower_clean(status).isin(*CHURNED)


def churned_at(changes: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """(account_id, churned): for each moment whether the account had churned, null before its first change.

    Of changes with the same time a churn wins.
    """
    known = changes.select(
        clean("account_id").alias("account_id"), "changed_at", is_churn("status").alias("churned")
    ).where("account_id is not null and churned is not null")

    def state(moment: dt.datetime) -> Column:
        return F.max(F.when(F.col("changed_at") < ts_lit(moment), F.struct("changed_at", "churned")))["churned"]

    return known.groupBy("account_id").agg(F.array(*map(state, moments)).alias("churned"))


def active_account_months(accts: DataFrame, changes: DataFrame, starts: Sequence[dt.datetime]) -> DataFrame:
    """One row (account_id, month, churned) for each of ``accts`` and month at whose start it was active.

    ``churned`` says whether it had churned when the next month began.
    """
    states = churned_at(changes, starts).join(accts.select("account_id").distinct(), "account_id", "left_semi")
    months = states.select("account_id", F.posexplode(F.arrays_zip(F.slice("churned", 1, len(starts) - 1).alias("before"), F.slice("churned", 2, len(starts)).alias("after"))))
    return months.where(~F.col("col.before")).select("account_id", F.col("pos").alias("month"), F.col("col.after").alias("churned"))


def account_status_churn(
    accts: DataFrame, changes: DataFrame, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH, by: Sequence[str] = ()
) -> DataFrame:
    """Accounts churned when a month was over, out of those active at its start, from dated status changes.

    An account that churns and returns within the month is not counted. Every month has a row;
    with ``by``, attributes of ``accts``, every month and group that had an active account.
    """
    starts = month_starts(first_month, last_month)
    active = active_account_months(accts, changes, starts)
    if by:
        active = active.join(accts.select("account_id", *by), "account_id")
    counts = active.groupBy("month", *by).agg(F.count("*").alias("_active"), F.count_if("churned").alias("_churned"))
    return (
        months_frame(accts.sparkSession, starts)
        .join(counts, "month", "inner" if by else "left")
        .select("year_month", *by, zero_filled("_active").alias("active_at_start"), zero_filled("_churned").alias("churned_in_month"))
        .withColumn("churn_rate_pct", pct(F.col("churned_in_month"), F.col("active_at_start")))
    )


def current_deal_ids(deals: DataFrame) -> DataFrame:
    """Distinct trimmed ids of the current deals."""
    return latest_batch(deals).select(clean("deal_id").alias("deal_id")).distinct()


def stage_history_conversion(changes: DataFrame, deals: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Share of the deals at each stage that later were at the next one of ``stages``, from the log of stage changes.

    A deal that skips the next stage has not advanced to it; one that returns counts once.
    """
    stage = F.trim("stage_id")

    def entries(name: str) -> Column:
        return F.when(stage == name, F.col("changed_at"))

    per_deal = (
        changes.where(stage.isin(*stages))
        .groupBy(clean("deal_id").alias("deal_id"))
        .agg(*(F.min(entries(s)).alias(f"first_{i}") for i, s in enumerate(stages)), *(F.max(entries(s)).alias(f"last_{i}") for i, s in enumerate(stages)))
        .join(current_deal_ids(deals), "deal_id", "left_semi")
    )
    counted = per_deal.agg(
        F.array(
            *(
                F.struct(
                    F.lit(s).alias("stage_id"),
                    F.lit(i + 1).alias("stage_order"),
                    F.count(f"first_{i}").alias("entered"),
                    (F.count_if(F.col(f"last_{i + 1}") >= F.col(f"first_{i}")) if i + 1 < len(stages) else F.lit(None).cast("bigint")).alias("advanced"),
                )
                for i, s in enumerate(stages)
            )
        ).alias("stages")
    )
    return counted.select(F.inline("stages")).withColumn("conversion_pct", pct(F.col("advanced"), F.col("entered")))


def stage_durations(changes: DataFrame, deals: DataFrame, stages: Sequence[str], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long deals stay at each of ``stages``, and how many open ones are waiting there, with median days.

    Successive entries at one stage are one stay. A decided deal's last stay ends when it closes, and
    an open deal's is measured up to ``as_of``. ``deals`` are current ones, with cleaned ids and status.
    """
    order = F.array_position(F.array(*map(F.lit, stages)), F.trim("stage_id"))
    w = Window.partitionBy("deal_id").orderBy("changed_at", "stage_order")
    entered = (
        changes.select(clean("deal_id").alias("deal_id"), "changed_at", order.cast("int").alias("stage_order"))
        .where("stage_order > 0 and changed_at is not null")
        .withColumn("_earlier", F.lag("stage_order").over(w))
        .where("_earlier is null or _earlier != stage_order")
        .withColumn("_next", F.lead("changed_at").over(w))
    )
    start, closed, status = F.col("changed_at"), F.col("closed_at"), F.col("status")
    end = F.coalesce("_next", F.when(status.isin("won", "lost") & (closed >= start), closed))
    waits = F.col("_next").isNull() & (status == "open") & (start < ts_lit(as_of))
    stays = entered.join(deals.select("deal_id", "status", "closed_at"), "deal_id").select(
        "stage_order",
        F.when(waits, "waiting").when(end.isNotNull(), "ended").alias("_kind"),
        days_between(start, F.when(waits, ts_lit(as_of)).otherwise(end)).alias("_days"),
    ).where("_kind is not null")
    counts = stays.groupBy("stage_order").pivot("_kind", ["ended", "waiting"]).agg(F.count("_days"))
    medians = exact_quantiles(stays, ["stage_order", "_kind"], "_days", [0.5]).groupBy("stage_order").pivot("_kind", ["ended", "waiting"]).agg(F.first(F.col("quantiles")[0]))
    listed = changes.sparkSession.createDataFrame([(s, i + 1) for i, s in enumerate(stages)], "stage_id string, stage_order int")
    counts, medians = counts.toDF("stage_order", "_ended", "_waiting"), medians.toDF("stage_order", "median_days", "median_waiting_days")
    return listed.join(counts, "stage_order", "left").join(medians, "stage_order", "left").select(
        "stage_id", "stage_order", zero_filled("_ended").alias("ended_stays"), "median_days", zero_filled("_waiting").alias("waiting_deals"), "median_waiting_days"
    )


def account_survival(accts: DataFrame, changes: DataFrame, by: Sequence[str], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier survival curve of each group of ``accts``: a row for every lifetime at which an account left.

    A life runs from an account's first change to its first churn; accounts that have not churned by
    ``as_of`` are at risk up to then. Returns after a churn are ignored.
    """
    known = changes.where(F.col("changed_at") < ts_lit(as_of)).select(
        clean("account_id").alias("account_id"), "changed_at", is_churn("status").alias("_churn")
    ).where("_churn is not null")
    lives = known.groupBy("account_id").agg(F.min("changed_at").alias("_start"), F.min(F.when(F.col("_churn"), F.col("changed_at"))).alias("_end"))
    days = F.timestamp_diff("DAY", F.col("_start"), F.coalesce("_end", ts_lit(as_of))).cast("int")
    per_day = (
        accts.join(lives, "account_id")
        .groupBy(*by, days.alias("lifetime_days"))
        .agg(F.count("*").alias("_lives"), F.count("_end").alias("churned"))
    )
    group = Window.partitionBy(*by).orderBy("lifetime_days")
    onwards = group.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum("_lives").over(onwards)).where("churned > 0")
    return at_risk.select(*by, "lifetime_days", "at_risk", "churned", (100 * F.product(1 - F.col("churned") / F.col("at_risk")).over(group)).alias("survival_pct"))


VERSION_COLUMNS = ("account_status", "segment", "industry", "country_code", "employee_band", "acquisition_channel")
OPEN = 2**63 - 1  # the end of a version that still holds, within this module


def _joined_versions(pieces: DataFrame) -> DataFrame:
    """Versions from pieces that do not overlap: those that meet and look the same become one."""
    look = F.struct(*VERSION_COLUMNS)
    w = Window.partitionBy("account_id").orderBy("valid_from")
    goes_on = F.lag("valid_to").over(w).eqNullSafe(F.col("valid_from")) & F.lag(look).over(w).eqNullSafe(look)
    runs = pieces.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(w))
    versions = runs.groupBy("account_id", "_run", *VERSION_COLUMNS).agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("_end"))
    return versions.select(
        "account_id",
        "valid_from",
        F.nullif("_end", F.lit(OPEN)).alias("valid_to"),
        (F.col("_end") == OPEN).cast("int").alias("is_current"),
        *VERSION_COLUMNS,
    )


def add_account_batches(extracts: DataFrame, added: Sequence[int], history: DataFrame | None = None, known: Sequence[int] = ()) -> DataFrame:
    """The versions of all accounts after the batches ``added`` of ``extracts`` were taken in.

    ``history`` holds the versions over the batches ``known``. A version says in which of them an
    account looked so, hence batches may come singly, in any order and again with other rows: a
    known batch is first cut out of the versions. valid_to is the first batch after the version.
    """
    batches = sorted({*known, *added})
    after = dict(zip(batches, [*batches[1:], OPEN]))
    spark = extracts.sparkSession
    ends = spark.createDataFrame([(b, after[b]) for b in set(added)], "batch_id bigint, valid_to bigint")
    text = account_attributes()
    # Rows of one account and batch are copies; should they differ, the smallest stands for all.
    pieces = (
        extracts.select(clean("account_id").alias("account_id"), F.col("batch_id").alias("valid_from"), F.struct(*(text[c].alias(c) for c in VERSION_COLUMNS)).alias("_look"))
        .where("account_id is not null")
        .join(F.broadcast(ends.withColumnRenamed("batch_id", "valid_from")), "valid_from")
        .groupBy("account_id", "valid_from", "valid_to")
        .agg(F.min("_look").alias("_look"))
        .select("account_id", "valid_from", "valid_to", "_look.*")
    )
    kept = [(b, after[b]) for b in batches if b not in set(added)]
    if history is not None and kept:
        spans: list[tuple[int, int]] = []
        for start, end in kept:
            spans = [*spans[:-1], (spans[-1][0], end)] if spans and spans[-1][1] == start else [*spans, (start, end)]
        stays = spark.createDataFrame([([*spans],)], "spans array<struct<start: bigint, stop: bigint>>")
        cut = "transform(spans, s -> struct(greatest(valid_from, s.start) valid_from, least(coalesce(valid_to, {0}), s.stop) valid_to))".format(OPEN)
        before = history.withColumn("spans", stays.scalar()).select("account_id", F.inline(F.expr(f"filter({cut}, p -> p.valid_from < p.valid_to)")), *VERSION_COLUMNS)
        pieces = pieces.unionByName(before)
    return _joined_versions(pieces)
