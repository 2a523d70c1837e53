"""Funnel analysis over the de-duplicated funnel events.

Two reusable frames carry most results: ``user_step_flags`` (one row per user
and step) and ``last_event`` (one row per user). Both are aggregates keyed by
user, so the raw events are shuffled once by user and everything after works
on per-step summaries of at most a few dozen rows. Windows without a
partition appear only over those step summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.numeric import pct, ratio, rint_1dp, zero_filled
from trailmark.operators.features import FINAL_STEP, KYC_STEPS, funnel_events, steps_frame, unique_events
from trailmark.sources.kyc_times import parse_time


def _step_window():
    """Order over a per-step summary (ten rows), never over raw events."""
    return Window.orderBy("step_order")


def _steps(df: DataFrame, steps: Sequence[str]) -> DataFrame:
    return steps_frame(df.sparkSession, steps)


def funnel_reach(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Distinct users with any event at each step, all steps present."""
    per_user = funnel_events(events, steps, unique=False).select("step", "user_id").distinct()
    counts = per_user.groupBy("step").agg(F.count(F.lit(1)).alias("users_reached"))
    return (
        _steps(events, steps)
        .join(counts, "step", "left")
        .select(
            "step",
            "step_order",
            F.coalesce("users_reached", F.lit(0)).cast("bigint").alias("users_reached"),
            (F.coalesce("users_reached", F.lit(0)) / F.lit(1000.0)).alias("users_thousands"),
        )
    )


def user_step_flags(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Reached, succeeded, failed and abandoned flags per (user, step)."""
    fe = funnel_events(events, steps, unique=False)
    return fe.groupBy("user_id", "step", "step_order").agg(
        F.lit(1).alias("reached"),
        F.max(F.when(F.col("status") == "success", 1).otherwise(0)).cast("int").alias("succeeded"),
        F.max(F.when(F.col("status") == "fail", 1).otherwise(0)).cast("int").alias("failed"),
        F.max(F.when(F.col("status") == "abandon", 1).otherwise(0)).cast("int").alias("abandoned"),
    ).select("user_id", "step", "step_order", F.col("reached").cast("int"), "succeeded", "failed", "abandoned")


def funnel_steps(events: DataFrame, steps: Sequence[str] = KYC_STEPS, flags: DataFrame | None = None) -> DataFrame:
    """Distinct users per step and outcome; outcomes overlap."""
    flags = flags if flags is not None else user_step_flags(events, steps)
    sums = flags.groupBy("step").agg(
        F.sum("reached").alias("r"), F.sum("succeeded").alias("s"), F.sum("failed").alias("f"), F.sum("abandoned").alias("a")
    )
    return (
        _steps(events, steps)
        .join(sums, "step", "left")
        .select(
            "step",
            "step_order",
            zero_filled("r").alias("users_reached"),
            zero_filled("s").alias("users_succeeded"),
            zero_filled("f").alias("users_failed"),
            zero_filled("a").alias("users_abandoned"),
        )
    )


def funnel_long(funnel: DataFrame) -> DataFrame:
    """The four outcome counts of ``funnel_steps`` as (step, outcome) rows."""
    long = funnel.select(
        "step",
        "step_order",
        F.stack(
            F.lit(4),
            F.lit("reached"),
            "users_reached",
            F.lit("succeeded"),
            "users_succeeded",
            F.lit("failed"),
            "users_failed",
            F.lit("abandoned"),
            "users_abandoned",
        ).alias("outcome", "users"),
    )
    return long.select("step", "step_order", "outcome", "users", (F.col("users") / F.lit(1000.0)).alias("users_thousands"))


def funnel_rates(funnel: DataFrame, users: DataFrame) -> DataFrame:
    """Reach and success over all registered users, step drop-off and users lost."""
    f = funnel.withColumn("_total", _total_users(users))
    prev_succ = F.lag("users_succeeded").over(_step_window())
    next_reach = F.lead("users_reached").over(_step_window())
    drop = F.when(prev_succ.isNull(), F.lit(0)).otherwise(F.col("users_reached") - prev_succ)
    return f.select(
        "step",
        "step_order",
        "users_reached",
        "users_succeeded",
        rint_1dp(pct(F.col("users_reached"), F.col("_total"))).alias("reach_pct"),
        rint_1dp(pct(F.col("users_succeeded"), F.col("_total"))).alias("success_pct"),
        drop.cast("bigint").alias("drop_off"),
        rint_1dp(pct(drop, F.col("users_reached"))).alias("drop_off_pct"),
        (F.col("users_reached") - next_reach).cast("bigint").alias("users_lost"),
    )


def funnel_conditional_rates(funnel: DataFrame) -> DataFrame:
    """Reach relative to the first step and success relative to own reach, as fractions."""
    first = F.first("users_reached").over(_step_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return funnel.select(
        "step",
        "step_order",
        ratio(F.col("users_reached"), first).alias("reach_from_start"),
        ratio(F.col("users_succeeded"), F.col("users_reached")).alias("success_given_reach"),
    )


def step_conversion(funnel: DataFrame) -> DataFrame:
    """Users reaching the next step over users succeeding at this one, x 100."""
    nxt = funnel.select(
        "step",
        "step_order",
        "users_succeeded",
        F.lead("step").over(_step_window()).alias("to_step"),
        F.lead("users_reached").over(_step_window()).alias("reached_to"),
    ).where(F.col("to_step").isNotNull())
    return nxt.select(
        F.col("step").alias("from_step"),
        "to_step",
        F.col("users_succeeded").alias("succeeded_from"),
        "reached_to",
        rint_1dp(pct(F.col("reached_to"), F.col("users_succeeded"))).alias("conversion_pct"),
    )


def _user_masks(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per user, bit masks of the steps reached and succeeded (bit i-1 for step_order i)."""
    fe = funnel_events(events, steps, unique=False)
    bit = F.expr("shiftleft(1L, step_order - 1)")
    return fe.groupBy("user_id").agg(
        F.bit_or(bit).alias("_reached"),
        F.bit_or(F.when(F.col("status") == "success", bit).otherwise(F.lit(0).cast("bigint"))).alias("_succeeded"),
    )


def step_bypassers(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Per adjacent pair: users succeeding at the first, reaching the second, and bypassers."""
    masks = _user_masks(events, steps)

    def has(mask: str, order: int):
        return (F.col(mask).bitwiseAND(F.lit(1 << (order - 1))) != 0).cast("int")

    aggs = []
    for i in range(1, len(steps)):
        aggs += [
            F.sum(has("_succeeded", i)).alias(f"s{i}"),
            F.sum(has("_reached", i + 1)).alias(f"r{i}"),
            F.sum(has("_reached", i + 1) * (1 - has("_succeeded", i))).alias(f"b{i}"),
        ]
    wide = masks.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(steps[i - 1]).alias("from_step"),
            F.lit(steps[i]).alias("to_step"),
            F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("succeeded_from"),
            F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("reached_to"),
            F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("bigint").alias("bypassers"),
        )
        for i in range(1, len(steps))
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def bypasser_users(events: DataFrame, from_step: str, to_step: str, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Users who reached ``to_step`` without ever succeeding at ``from_step``."""
    masks = _user_masks(events, steps)
    i, j = steps.index(from_step) + 1, steps.index(to_step) + 1
    return masks.where(
        (F.col("_reached").bitwiseAND(F.lit(1 << (j - 1))) != 0)
        & (F.col("_succeeded").bitwiseAND(F.lit(1 << (i - 1))) == 0)
    ).select("user_id")


def user_journeys(
    events: DataFrame,
    from_step: str = "start_kyc",
    to_step: str = "phone_verification",
    n: int = 5,
    steps: Sequence[str] = KYC_STEPS,
) -> DataFrame:
    """Full ordered event history of the n smallest-id bypassers of a step pair.

    ``seq`` numbers each user's events by (session_id, event_id), events without
    a session last: events are numbered within their session, after all events
    of the user's earlier sessions.
    """
    sample = bypasser_users(events, from_step, to_step, steps).orderBy("user_id").limit(n)
    ev = unique_events(events).join(F.broadcast(sample), "user_id", "left_semi")
    sessions = ev.groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy(F.col("session_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = sessions.select(
        F.col("user_id").alias("_user"), F.col("session_id").alias("_session"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("user_id", "session_id").orderBy("event_id"))
    return (
        ev.withColumn("_within", within)
        .join(before, (F.col("user_id") == F.col("_user")) & F.col("session_id").eqNullSafe(F.col("_session")))
        .select("user_id", (F.col("_before") + F.col("_within")).cast("int").alias("seq"), "session_id", "event_id", "kyc_step", "status")
        .orderBy("user_id", "seq")
    )


def last_event(events: DataFrame, sessions: DataFrame | None = None, steps: Sequence[str] = KYC_STEPS, require_success: bool = False) -> DataFrame:
    """Each user's last funnel event by event id, and (with sessions) by (session start, event id).

    ``approved`` is 1 when the last step is the final step, whatever its status;
    with ``require_success`` only when that event is a success.
    The per-user maximum is an aggregate with a partial phase, so a user with a
    huge history never has to be sorted. Copies of an event are identical, so
    the maximum needs no de-duplication first.
    """
    fe = funnel_events(events, steps, unique=False)
    last_row = F.struct("event_id", "step", "status", "session_id")
    if sessions is None:
        g = fe.groupBy("user_id").agg(F.max(last_row).alias("_by_id"))
    else:
        # Within one session every event has the same start, so the last event
        # by (start, event id) is the session's last event by id: reduce to one
        # row per (user, session) before joining the session starts.
        s = sessions.select(F.col("session_id").alias("_sid"), parse_time("session_start").alias("_start")).dropDuplicates(
            ["_sid"]
        )
        per_session = fe.groupBy("user_id", "session_id").agg(F.max(last_row).alias("_last"))
        g = (
            per_session.join(s, F.col("session_id") == F.col("_sid"), "left")
            .groupBy("user_id")
            .agg(
                F.max("_last").alias("_by_id"),
                F.max(F.struct("_start", F.col("_last.event_id").alias("event_id"), F.col("_last.step").alias("step"))).alias(
                    "_by_session"
                ),
            )
        )
    final = F.col("_by_id.step") == FINAL_STEP
    if require_success:
        final &= F.coalesce(F.col("_by_id.status") == "success", F.lit(False))
    approved = final.cast("int")
    cols = [
        "user_id",
        F.col("_by_id.event_id").alias("last_event_id"),
        F.col("_by_id.step").alias("last_step"),
        F.col("_by_id.status").alias("last_status"),
        F.col("_by_id.session_id").alias("last_session_id"),
        approved.alias("approved"),
        F.when(approved == 0, F.col("_by_id.step")).alias("drop_step"),
    ]
    if sessions is not None:
        cols += [
            F.col("_by_session.event_id").alias("session_last_event_id"),
            F.col("_by_session.step").alias("session_last_step"),
        ]
    return g.select(*cols)


def _total_users(users: DataFrame) -> Column:
    """Distinct registered users, as a scalar subquery computed once."""
    return users.where(F.col("user_id").isNotNull()).agg(F.countDistinct("user_id")).scalar()


def last_step_distribution(
    last: DataFrame, users: DataFrame, steps: Sequence[str] = KYC_STEPS, step_col: str = "last_step"
) -> DataFrame:
    """Unapproved users per final step of their journey, as a rounded share of all registered users.

    ``step_col`` picks the last-event rule: ``last_step`` (event order) or
    ``session_last_step`` (session-start order); a journey ending at the final
    step counts as approved either way.
    """
    counts = (
        last.where(F.col(step_col) != steps[-1])
        .groupBy(F.col(step_col).alias("last_step"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    st = steps_frame(last.sparkSession, steps).withColumnRenamed("step", "last_step")
    return (
        counts.join(st, "last_step")
        .withColumn("_total", _total_users(users))
        .select(
            F.col("last_step").alias("step"),
            "step_order",
            F.col("users").cast("bigint"),
            rint_1dp(pct(F.col("users"), F.col("_total"))).alias("pct_of_all_users"),
        )
    )


def drop_steps(last: DataFrame, funnel: DataFrame) -> DataFrame:
    """Users whose journey ends at each non-final step over users reaching it."""
    drops = last.where(F.col("approved") == 0).groupBy(F.col("last_step").alias("step")).agg(
        F.count(F.lit(1)).alias("_drops")
    )
    return (
        funnel.where(F.col("step") != FINAL_STEP)
        .join(drops, "step", "left")
        .select(
            F.col("step").alias("drop_step"),
            "step_order",
            F.coalesce("_drops", F.lit(0)).cast("bigint").alias("drop_users"),
            F.col("users_reached").alias("users_reached_step"),
            ratio(F.coalesce("_drops", F.lit(0)), F.col("users_reached")).alias("drop_rate"),
        )
    )


def outcome_summary(last: DataFrame, users: DataFrame) -> DataFrame:
    """Completed, failed and abandoned users by their last event, as shares of all registered users."""
    agg = last.agg(
        F.count_if(F.col("last_step") == FINAL_STEP).alias("completed_users"),
        F.count_if(F.col("last_status") == "fail").alias("failed_users"),
        F.count_if(F.col("last_status") == "abandon").alias("abandoned_users"),
    ).withColumn("_total", _total_users(users))
    j = agg
    return j.select(
        F.col("_total").cast("bigint").alias("total_users"),
        zero_filled("completed_users").alias("completed_users"),
        pct(zero_filled("completed_users"), F.col("_total")).alias("completed_pct"),
        zero_filled("failed_users").alias("failed_users"),
        pct(zero_filled("failed_users"), F.col("_total")).alias("failed_pct"),
        zero_filled("abandoned_users").alias("abandoned_users"),
        pct(zero_filled("abandoned_users"), F.col("_total")).alias("abandoned_pct"),
    )


def step_status_rates(flags: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Distinct users per step and status over the sum of the three counts, and distinct users per step."""
    sums = flags.groupBy("step").agg(
        F.sum("succeeded").alias("s"), F.sum("failed").alias("f"), F.sum("abandoned").alias("a"), F.sum("reached").alias("d")
    )
    j = steps_frame(flags.sparkSession, steps).join(sums, "step", "left")
    total = zero_filled("s") + zero_filled("f") + zero_filled("a")
    return j.select(
        "step",
        "step_order",
        zero_filled("s").alias("success_users"),
        zero_filled("f").alias("fail_users"),
        zero_filled("a").alias("abandon_users"),
        total.alias("status_total"),
        zero_filled("d").alias("distinct_users"),
        ratio(zero_filled("s"), total).alias("success_rate"),
        ratio(zero_filled("f"), total).alias("fail_rate"),
        ratio(zero_filled("a"), total).alias("abandon_rate"),
    )


def approval_summary(last: DataFrame) -> DataFrame:
    """Users whose last step is the final step over users with funnel events."""
    return last.agg(
        F.count(F.lit(1)).alias("users_with_events"),
        F.count_if(F.col("approved") == 1).alias("approved_users"),
    ).select("users_with_events", "approved_users", ratio(F.col("approved_users"), F.col("users_with_events")).alias("approval_rate"))


def top_drop_offs(rates: DataFrame, drops: DataFrame, k_funnel: int = 3, k_stops: int = 5, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Top steps by funnel drop-off (first and last step excluded) and by users stopping."""
    inner = rates.where((F.col("step_order") > 1) & (F.col("step_order") < len(steps)))
    a = inner.orderBy(F.col("drop_off").desc(), "step_order").limit(k_funnel).select(
        F.lit("funnel_drop_off").alias("list_name"), "step", "step_order", F.col("drop_off").alias("value")
    )
    b = drops.orderBy(F.col("drop_users").desc(), "step_order").limit(k_stops).select(
        F.lit("last_step_stops").alias("list_name"), F.col("drop_step").alias("step"), "step_order", F.col("drop_users").alias("value")
    )
    w = Window.partitionBy("list_name").orderBy(F.col("value").desc(), "step_order")
    return a.unionByName(b).select(
        "list_name", F.row_number().over(w).cast("int").alias("rank"), "step", F.col("value").cast("bigint")
    )


def verification_metrics(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Events and seconds up to each approved user's first successful approval."""
    fe = funnel_events(events, steps)
    first = (
        fe.where((F.col("step") == FINAL_STEP) & (F.col("status") == "success"))
        .groupBy("user_id")
        .agg(F.min("event_id").alias("_first"))
    )
    per_user = (
        fe.join(first, "user_id")
        .where(F.col("event_id") <= F.col("_first"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("duration_seconds", F.lit(0))).alias("_secs"))
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("approved_users"),
        F.avg("_n").alias("mean_events_to_approval"),
        F.avg("_secs").alias("mean_seconds_to_approval"),
        F.median("_secs").cast("double").alias("median_seconds_to_approval"),
    )


def retry_rate_by_step(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Events, retried events and mean retries per step."""
    fe = funnel_events(events, steps)
    g = fe.groupBy("step").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("retry_count") > 0).alias("_r"),
        F.avg("retry_count").alias("mean_retries"),
    )
    return steps_frame(events.sparkSession, steps).join(g, "step", "left").select(
        "step",
        "step_order",
        zero_filled("_n").alias("events"),
        zero_filled("_r").alias("retry_events"),
        pct(zero_filled("_r"), zero_filled("_n")).alias("retry_rate_pct"),
        "mean_retries",
    )


def user_step_matrix(flags: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """One row per user with reached and succeeded 0/1 columns per step, in step order.

    The pivot values are given explicitly, so Spark needs no extra pass to
    discover them, and the aggregate keyed by user has a partial phase.
    """
    cols = []
    for s in steps:
        cols.append(F.max(F.when(F.col("step") == s, F.col("reached"))).alias(f"reached_{s}"))
        cols.append(F.max(F.when(F.col("step") == s, F.col("succeeded"))).alias(f"succeeded_{s}"))
    wide = flags.groupBy("user_id").agg(*cols)
    return wide.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in wide.columns if c != "user_id"])


def session_paths(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Every route of steps that sessions took, with how many took it and were approved or abandoned.

    A session is one user's session_id. A step that directly follows itself is a retry and
    written once; one that returns later is written again. Copies of an event change nothing.
    """
    fe = funnel_events(events, steps, unique=False).where(F.col("session_id").isNotNull())
    per_session = fe.groupBy("user_id", "session_id").agg(
        F.array_sort(F.collect_set(F.struct("event_id", "step"))).alias("_events"),
        F.max((F.col("step") == FINAL_STEP) & (F.col("status") == "success")).alias("_approved"),
        F.max(F.struct("event_id", "status"))["status"].alias("_last_status"),
    )
    walked = F.expr("transform(filter(_events, (e, i) -> i = 0 or e.step <> _events[i - 1].step), e -> e.step)")
    paths = (
        per_session.select(F.array_join(walked, " > ").alias("path"), "_approved", "_last_status")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_approved").alias("approved_sessions"),
            F.count_if(F.col("_last_status") == "abandon").alias("abandoned_sessions"),
        )
    )
    total = paths.agg(F.sum("sessions")).scalar()
    return paths.select("path", "sessions", pct(F.col("sessions"), total).alias("share_pct"), "approved_sessions", "abandoned_sessions")


def improvement_priorities(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """The steps before the last in the order in which mending them would bring the most approved users.

    Users lost at a step are expected to fare as those did who got past it. Copies of an event change
    nothing, since each user is reduced to the last event and the furthest step.
    """
    last = F.max(F.struct("event_id", "step_order", "status", "error_code"))
    users = funnel_events(events, steps, unique=False).groupBy("user_id").agg(last.alias("_last"), F.max("step_order").alias("_furthest"))
    # A few rows: one for each way in which users ended.
    ways = users.groupBy("_last.step_order", "_last.status", "_last.error_code", "_furthest").agg(F.count("*").alias("_users"))
    approved = F.col("step_order") == len(steps)
    past = ways.select(F.explode(F.sequence(F.lit(0), F.col("_furthest") - 1)).alias("step_order"), "_users", F.when(approved, F.col("_users")).alias("_approved"))
    past = past.groupBy("step_order").agg(F.sum("_users").alias("_past"), F.sum("_approved").alias("_approved"))

    def lost(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col("_users")))

    ends = ways.groupBy("step_order").agg(F.sum("_users").alias("_lost"), lost("fail").alias("_fail"), lost("abandon").alias("_abandon"))
    codes = ways.where("status = 'fail' and error_code is not null").groupBy("step_order", "error_code").agg(F.sum("_users").alias("_n"))
    top = codes.groupBy("step_order").agg(F.min(F.struct(-F.col("_n"), "error_code"))["error_code"].alias("top_error_code"))
    j = _steps(events, steps[:-1])
    for part in (ends, top, past):
        j = j.join(part, "step_order", "left")
    counted = j.select(
        "step",
        "step_order",
        zero_filled("_lost").alias("lost_users"),
        zero_filled("_fail").alias("lost_after_fail"),
        zero_filled("_abandon").alias("lost_after_abandon"),
        "top_error_code",
        zero_filled("_past").alias("users_past"),
        zero_filled("_approved").alias("approved_past"),
    ).withColumn("expected_gain", ratio(F.col("lost_users") * F.col("approved_past"), F.col("users_past")))
    order = Window.orderBy(F.round("expected_gain", 6).desc_nulls_last(), "step_order")
    return counted.withColumn("priority", F.row_number().over(order))
