"""Invariants on the sf0.01 tables: grain, bounds, monotone flags and partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailmark.plans import crm_jobs, kyc_jobs
from trailmark.sources.tables import Tables


def test_activation_grain_and_bounds(spark, sf001):
    fact = crm_jobs.fact_account_activation_job(spark, sf001)
    accounts = crm_jobs.dim_account_job(spark, sf001)
    assert fact.count() == accounts.count() == fact.select("account_id").distinct().count()
    assert fact.where("is_activated_7d = 1 and is_activated_14d = 0").count() == 0
    assert fact.where("engagement_score < 0 or engagement_score > 100").count() == 0
    assert fact.where("active_users_30d is null").count() == 0


def test_funnel_counts_are_consistent(spark, sf001):
    steps = kyc_jobs.funnel_steps_job(spark, sf001)
    assert steps.where("users_succeeded > users_reached or users_failed > users_reached").count() == 0
    drops = kyc_jobs.funnel_drop_steps_job(spark, sf001).agg(F.sum("drop_users")).first()[0]
    summary = kyc_jobs.approval_summary_job(spark, sf001).first()
    assert drops + summary.approved_users == summary.users_with_events


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from trailmark.operators import activation as ac
    from trailmark.operators import funnel as fn

    t = Tables(spark, sf001)
    ev = t.kyc_events
    a = fn.last_event(ev).collect()
    b = fn.last_event(ev.repartition(13, "event_id").orderBy(F.rand(3))).collect()
    assert sorted(a) == sorted(b)
    e1 = ac.event_milestones(ac.account_events(t.product_events, t.event_aliases)).collect()
    e2 = ac.event_milestones(ac.account_events(t.product_events.repartition(11), t.event_aliases)).collect()
    assert sorted(e1) == sorted(e2)


def test_refresh_publishes_every_table_once(spark, sf001):
    from trailmark.plans import refresh

    summary = {r.table_name: r.rows for r in refresh.refresh_marts_job(spark, sf001).collect()}
    assert set(summary) == {"dim_geography", "dim_account", "dim_user", "fact_deals", "fact_events", "fact_account_activation"}
    assert summary["fact_account_activation"] == summary["dim_account"]
