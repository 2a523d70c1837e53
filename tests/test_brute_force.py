"""Queries without a SQL twin, checked against brute-force computations on sf0.01."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import duck, mismatches
from trailmark.plans import crm_jobs, kyc_jobs

CLEAN_EVENTS_SQL = """
SELECT nullif(trim(e.event_name), '') AS event_name_raw,
       CASE WHEN a.raw_event_name IS NOT NULL THEN a.canonical_name ELSE lower(nullif(trim(e.event_name), '')) END AS event_name_canonical,
       CASE WHEN a.raw_event_name IS NOT NULL THEN a.feature_category ELSE 'Unmapped' END AS feature_category,
       CASE WHEN a.raw_event_name IS NOT NULL THEN a.is_core_event ELSE 0 END AS is_core_event,
       nullif(trim(user_id), '') AS user_id, nullif(trim(account_id), '') AS account_id, nullif(trim(deal_id), '') AS deal_id,
       event_timestamp, ingested_at, coalesce(CAST(event_date AS DATE), CAST(event_timestamp AS DATE)) AS event_date,
       lower(nullif(trim(platform), '')) AS platform, upper(nullif(trim(country_code), '')) AS country_code, batch_id,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 1 ELSE 0 END AS is_anonymous_event,
       CASE WHEN a.raw_event_name IS NULL THEN 1 ELSE 0 END AS is_event_unmapped,
       CASE WHEN lower(trim(e.event_name)) IN ('login', 'user_login') THEN 1 ELSE 0 END AS is_auth_event
FROM product_events e LEFT JOIN event_aliases a ON a.raw_event_name = nullif(trim(e.event_name), '')
WHERE coalesce(is_test_event, 0) = 0
"""


def test_clean_events_match_brute_force_on_every_non_id_column(spark, sf001):
    got = crm_jobs.clean_events_job(spark, sf001)
    want = duck(sf001, CLEAN_EVENTS_SQL)
    cols = [c for c in want.columns]
    assert not mismatches(got.select(*cols), want)
    ids = got.select("event_id")
    assert ids.where(F.col("event_id").isNull()).count() == 0


def test_fact_events_follow_clean_events(spark, sf001):
    facts = crm_jobs.fact_events_job(spark, sf001)
    clean = crm_jobs.clean_events_job(spark, sf001)
    left = facts.select("event_id", "event_name", "account_id", "date_key")
    right = clean.select(
        "event_id",
        F.coalesce("event_name_canonical", F.lit("unmapped")).alias("event_name"),
        "account_id",
        (F.year("event_date") * 10000 + F.month("event_date") * 100 + F.dayofmonth("event_date")).cast("int").alias("date_key"),
    )
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_approx_weekly_users_within_bounds(spark, sf001):
    approx = crm_jobs.approx_weekly_active_users_job(spark, sf001)
    exact = crm_jobs.weekly_active_users_job(spark, sf001)
    j = approx.join(exact, ["account_id", "iso_week"], "full").toPandas()
    assert j["approx_users"].notna().all() and j["weekly_active_users"].notna().all()
    err = (j["approx_users"] - j["weekly_active_users"]).abs() / j["weekly_active_users"]
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.99
    small = j[j["weekly_active_users"] <= 20]
    assert (small["approx_users"] == small["weekly_active_users"]).all()


def test_approx_daily_users_within_five_percent(spark, sf001):
    from trailmark.operators.clean import drop_test_events
    from trailmark.sources.tables import Tables

    e = drop_test_events(Tables(spark, sf001).product_events).select(
        F.coalesce(F.to_date("event_date"), F.to_date("event_timestamp")).alias("event_date"),
        F.nullif(F.trim("user_id"), F.lit("")).alias("u"),
        F.nullif(F.trim("account_id"), F.lit("")).alias("a"),
    ).where("event_date is not null")
    exact = e.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("u").alias("eu"), F.countDistinct("a").alias("ea"))
    j = crm_jobs.approx_daily_active_users_job(spark, sf001).join(exact, "event_date").toPandas()
    assert (j["events"] == j["n"]).all()
    for a, b in (("approx_users", "eu"), ("approx_accounts", "ea")):
        assert ((j[a] - j[b]).abs() <= 0.05 * j[b]).all()


def test_approx_quartiles_are_data_values_near_the_exact_rank(spark, sf001):
    from trailmark.operators.features import funnel_events
    from trailmark.sources.tables import Tables

    approx = {r.step: r for r in kyc_jobs.approx_duration_quartiles_job(spark, sf001).collect()}
    fe = funnel_events(Tables(spark, sf001).kyc_events).select("step", "duration_seconds").toPandas()
    for step, g in fe.groupby("step"):
        vals = sorted(g["duration_seconds"].dropna())
        n = len(vals)
        row = approx[step]
        assert row.n == len(g)
        for q, p in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert q in vals
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_segment_significance_matches_direct_formula(spark, sf001):
    got = kyc_jobs.segment_significance_job(spark, sf001).toPandas()
    base = kyc_jobs.completion_by_segment_job(spark, sf001).toPandas()
    for _, r in got.iterrows():
        dim = base[base["dimension"] == r["dimension"]]
        me = dim[dim["value"] == r["value"]].iloc[0]
        n1, x1 = me["users"], me["completed"]
        n2, x2 = dim["users"].sum() - n1, dim["completed"].sum() - x1
        assert (r["rest_users"], r["rest_completed"]) == (n2, x2)
        p = (x1 + x2) / (n1 + n2)
        den = math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) if n2 > 0 else 0.0
        if n2 == 0 or den == 0:
            assert pd.isna(r["z"]) and pd.isna(r["p_value"])
            continue
        z = (x1 / n1 - x2 / n2) / den
        assert math.isclose(r["z"], z, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9, abs_tol=1e-12)
