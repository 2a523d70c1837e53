"""Deal owners, forecast, exchange-rate effect, stage durations, survival and step priorities, by hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import frame, ts
from trailmark.operators import funnel as fn
from trailmark.operators import history as hs
from trailmark.operators import metrics as kp
from trailmark.operators import revenue as rv

RATES = [
    {"currency_code": "EUR", "rate_to_eur": Decimal(1), "effective_from": dt.date(2024, 1, 1)},
    {"currency_code": "GBP", "rate_to_eur": Decimal("1.10"), "effective_from": dt.date(2024, 1, 1), "effective_to": dt.date(2026, 2, 1)},
    {"currency_code": "GBP", "rate_to_eur": Decimal("1.25"), "effective_from": dt.date(2026, 2, 1)},
]


def deals(spark, *rows):
    return kp.current_deals(frame(spark, "deals", list(rows), {"currency": "eur"}), frame(spark, "currency_rates", RATES * 2))


def test_owner_performance(spark):
    opened, closed = ts("2026-01-01 00:00:00"), ts("2026-01-05 00:00:00")
    d = deals(
        spark,
        {"deal_id": "1", "owner_user_id": " U1", "status": "Won ", "amount": Decimal(100), "created_at": opened, "closed_at": closed},
        {"deal_id": "2", "owner_user_id": "U1", "status": "won", "created_at": opened},
        {"deal_id": "3", "owner_user_id": "U1", "status": "lost", "amount": Decimal(9), "created_at": opened, "closed_at": ts("2026-01-03 00:00:00")},
        {"deal_id": "4", "owner_user_id": "left", "status": "open", "amount": Decimal(7)},
        {"deal_id": "5", "status": None},
    )
    users = spark.createDataFrame([("U1", "Ann", "sales", "A"), ("U2", "Bo", "admin", "A")], "user_id string, full_name string, job_role string, account_id string")
    got = {r[0]: tuple(r)[1:] for r in rv.deal_owner_performance(d, users).collect()}
    assert got == {
        "U1": ("Ann", "sales", "A", 3, 2, 1, pytest.approx(200 / 3), Decimal(100), 100.0, None, 3.0),
        "left": (None, None, None, 1, 0, 0, None, None, None, Decimal(7), None),
        None: (None, None, None, 1, 0, 0, None, None, None, None, None),
    }


def test_forecast_weights_open_value_by_past_wins(spark):
    d = deals(
        spark,
        {"deal_id": "w", "pipeline_id": "P", "status": "won"},
        {"deal_id": "l", "pipeline_id": "P", "status": "lost"},
        {"deal_id": "o", "pipeline_id": "P", "status": "open", "current_stage_id": " S1", "amount": Decimal(50)},
        {"deal_id": "n", "status": "open", "current_stage_id": "S9", "amount": Decimal(50)},
    )
    at = ts("2026-01-01 00:00:00")
    seen = [("w", "S1"), ("w", "S1 "), ("w", "S2"), (" l", "S1"), ("o", "S1"), ("gone", "S1")]
    changes = frame(spark, "deal_stage_history", [{"deal_id": i, "stage_id": s, "changed_at": at} for i, s in seen])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rv.pipeline_forecast(d, changes, ["S1", "S2"]).collect()}
    assert got == {
        ("P", "S1"): (2, 1, 0.5, 1, Decimal(50), 25.0),
        ("P", "S2"): (1, 1, 1.0, 0, None, None),
        (None, "S1"): (0, 0, None, 0, None, None),
        (None, "S2"): (0, 0, None, 0, None, None),
    }


def test_currency_effect_uses_the_rate_at_closing(spark):
    won = {"status": "won", "currency": " gbp", "amount": Decimal(100)}
    d = deals(
        spark,
        {**won, "closed_at": ts("2026-01-31 23:59:59")},
        {**won, "closed_at": ts("2026-02-01 00:00:00")},
        {**won, "closed_at": ts("2023-12-31 00:00:00")},  # before the first rate
        {**won, "closed_at": ts("2026-02-02 00:00:00"), "currency": None},
        {**won, "closed_at": None},
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rv.currency_effect(d, frame(spark, "currency_rates", RATES * 2)).collect()}
    assert got == {
        ("2026-01", "GBP"): (1, 1, Decimal(110), Decimal(125), Decimal(15)),
        ("2026-02", "GBP"): (1, 1, Decimal(125), Decimal(125), Decimal(0)),
        ("2023-12", "GBP"): (1, 0, None, None, None),
        ("2026-02", None): (1, 0, None, None, None),
    }


def test_stage_durations(spark):
    d = deals(
        spark,
        {"deal_id": "won", "status": "won", "closed_at": ts("2026-01-10 00:00:00")},
        {"deal_id": "open", "status": "open"},
        {"deal_id": "early", "status": "lost", "closed_at": ts("2025-01-01 00:00:00")},
    )
    log = [("won", "S1", 1), ("won", "S1", 2), ("won", "S2", 3), ("won", " S1", 5), ("won", "other", 6), ("open", "S1", 1), ("open", "S2", 11), ("early", "S2", 1), ("gone", "S1", 1)]
    changes = frame(spark, "deal_stage_history", [{"deal_id": i, "stage_id": s, "changed_at": dt.datetime(2026, 1, n)} for i, s, n in log])
    got = hs.stage_durations(changes, d, ["S1", "S2", "S3"], dt.datetime(2026, 1, 13)).orderBy("stage_order").collect()
    # At S1: 2 days, then 5 until closing, and 10 of the open deal.
    assert [tuple(r) for r in got] == [("S1", 1, 3, 5.0, 0, None), ("S2", 2, 1, 2.0, 1, 2.0), ("S3", 3, 0, None, 0, None)]


def test_survival_counts_running_accounts(spark):
    accts = spark.createDataFrame([(a, "smb") for a in "ABCD"] + [("E", None), ("F", None)], "account_id string, segment string")
    log = [("A", "active", 1), ("A", "churned", 3), ("A", "active", 4), ("B", "active", 1), ("B", "cancelled", 5), ("C", " Active", 1), ("D", "active", 10), ("D", "churned", 30), ("D", "", 11), ("E", "churned", 2)]
    changes = frame(spark, "account_status_history", [{"account_id": a, "status": s, "changed_at": dt.datetime(2026, 1, n)} for a, s, n in log * 2])
    got = hs.account_survival(accts, changes, ["segment"], dt.datetime(2026, 1, 13)).collect()
    # D, which leaves only later, is at risk for its first 3 days; on day 4 only B and C are.
    assert sorted(map(tuple, got), key=str) == [("smb", 2, 4, 1, 75.0), ("smb", 4, 2, 1, 37.5), (None, 0, 1, 1, 0.0)]


def test_step_priorities(spark):
    steps = ("s1", "s2", "done")
    log = [("a", "s1", "success", None), ("a", "s2", "success", None), ("a", "done", "success", None), ("b", "s1", "fail", "x"), ("c", "s1", "Fail", "w"), ("d", "s1", "abandon", "z"), ("e", "s1", "success", None), ("e", "s2", "fail", None)]
    events = frame(spark, "kyc_events", [{"event_id": i, "user_id": u, "kyc_step": s, "status": st, "error_code": e} for i, (u, s, st, e) in enumerate(log)] * 2)
    got = [tuple(r) for r in fn.improvement_priorities(events, steps).orderBy("step_order").collect()]
    assert got == [("s1", 1, 3, 2, 1, "w", 2, 1, 1.5, 1), ("s2", 2, 1, 1, 0, None, 1, 1, 1.0, 2)]
    approved = fn.last_event(frame(spark, "kyc_events", [{"event_id": 1, "user_id": "a", "kyc_step": "kyc_approved", "status": "fail"}]), require_success=True).first()
    assert (approved.approved, approved.drop_step) == (0, "kyc_approved")


def test_groups_of_a_kpi_add_up(spark):
    at = ts("2026-06-20 00:00:00")
    accts = spark.createDataFrame(
        [("A", "smb", "active", ts("2026-01-05 00:00:00"), None), ("B", None, "active", ts("2026-03-05 00:00:00"), None), ("C", None, "churned", ts("2026-03-06 00:00:00"), ts("2026-05-02 00:00:00"))],
        "account_id string, segment string, account_status string, created_at timestamp_ntz, left_at timestamp_ntz",
    )
    used = spark.createDataFrame([("B", "create_deal", at.date()), ("C", "create_deal", at.date())], "account_id string, event_name_canonical string, event_day date")
    adopted = {(r.segment, r.adopting_accounts, r.active_accounts) for r in kp.feature_adoption(accts, used, by=["segment"]).where("feature = 'create_deal'").collect()}
    assert adopted == {("smb", 0, 1), (None, 1, 1)}
    growth = kp.account_growth(accts, by=["segment"]).orderBy("segment", "year_month").collect()
    assert [(r.segment, r.new_accounts) for r in growth] == [(None, 0), (None, 0), (None, 2), ("smb", 1), ("smb", 0), ("smb", 0)]
    churn = kp.monthly_churn(accts, frame(spark, "product_events", []), dt.date(2026, 5, 1), dt.date(2026, 6, 1), "left_at", ["segment"]).collect()
    assert {tuple(r) for r in churn} == {("smb", "2026-05", 1, 0, 0.0), ("smb", "2026-06", 1, 0, 0.0), (None, "2026-05", 2, 1, 50.0), (None, "2026-06", 1, 0, 0.0)}
    users = spark.createDataFrame([("U", "A", 1, at), ("V", "B", 1, None), ("W", "B", 0, None)], "user_id string, account_id string, is_admin int, last_seen_at timestamp_ntz")
    bands = kp.recency_distribution(users, by=["account_id"]).where("users > 0").collect()
    assert {tuple(r) for r in bands} == {("A", "Recent (8-14d)", 1, 100.0), ("B", "Never", 2, 100.0)}
    assert kp.account_growth(accts.limit(0)).collect() == [] and len(kp.recency_distribution(users.limit(0)).collect()) == 5
