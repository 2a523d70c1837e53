"""Engagement at past moments and the churn model, by hand-computed cases and by what they may not know."""

from __future__ import annotations

import datetime as dt

from tests.rows import aliases, frame, ts
from trailmark.operators import activation as ac
from trailmark.operators import churn_signals as cs
from trailmark.plans import crm_jobs
from trailmark.plans.publish import read_published
from trailmark.sources.tables import Tables

JULY, AUGUST = dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 1)


def test_engagement_counts_only_what_came_before(spark):
    seen = [
        ("A", "u1", "create_deal", "2025-05-01 00:00:00"),
        ("A", "u1", "login", "2025-06-01 12:00:00"),  # the first day that counts as active for July
        ("A", "u2", "Login", "2025-07-01 00:00:00"),  # at the first midnight: not before July
        ("A", "u2", "other", "2025-07-26 00:00:00"),
        ("A", None, "invite_user", "2025-07-02 00:00:00"),
        ("B", "u3", "login", "2025-06-30 23:59:59"),
    ]
    events = frame(spark, "product_events", [{"account_id": a, "user_id": u, "event_name": n, "event_timestamp": ts(t)} for a, u, n, t in seen])
    deals = frame(
        spark,
        "deals",
        [
            {"deal_id": "1", "account_id": " A ", "status": "won", "created_at": ts("2025-06-01 00:00:00"), "closed_at": ts("2025-07-01 00:00:00")},
            {"deal_id": "2", "account_id": "C", "status": "open", "created_at": ts("2025-07-15 00:00:00")},
        ],
    )
    got = cs.engagement_at(ac.account_events(events, aliases(spark)), deals, [JULY, AUGUST]).collect()
    assert {(r.account_id, r.month): tuple(r)[2:] for r in got} == {
        ("A", 0): (1, 1, 1, 1),
        ("A", 1): (1, 3, 0, 2),
        ("B", 0): (1, 0, 0, 2),
        ("B", 1): (0, 0, 0, 0),
        ("C", 0): (0, 0, 0, 0),
        ("C", 1): (0, 0, 1, 0),
    }


def test_inputs_of_a_month_ignore_all_that_came_later(spark, sf0001):
    t = Tables(spark, sf0001)

    def inputs(until: str):
        seen = ac.account_events(t.product_events.where(f"event_timestamp < timestamp_ntz'{until}'"), t.event_aliases)
        changes = t.account_status_history.where(f"changed_at < timestamp_ntz'{until}'")
        rows = cs.churn_inputs(ac.current_accounts(t.accounts), changes, seen, t.deals).where("year_month <= '2025-12'").drop("churned")
        return {tuple(r) for r in rows.collect()}

    assert inputs("2025-12-01") == inputs("2027-01-01") != set()


def test_probabilities_fit_the_known_outcomes(spark, sf001, tmp_path):
    root = str(tmp_path / "risk")
    risk = crm_jobs.churn_risk_model_job(spark, sf001, root).collect()
    known = [r for r in risk if r.churned is not None]
    share = sum(r.churned for r in known) / len(known)
    assert {r.year_month for r in risk if r.churned is None} == {"2026-07"}
    assert all(0 < r.churn_probability < 1 for r in risk)
    assert abs(sum(r.churn_probability for r in known) / len(known) - share) < 0.1 * share
    assert read_published(spark, root, "churn_risk_test").count() == crm_jobs.TEST_MONTHS
    assert sorted(p.name for p in next((tmp_path / "risk" / "models").iterdir()).iterdir()) == ["all_months", "earlier_months"]


def test_outcomes_that_are_all_alike(spark, tmp_path):
    accounts = frame(spark, "accounts", [{"account_id": a, "created_at": JULY} for a in "AB"])
    changes = frame(spark, "account_status_history", [{"account_id": a, "status": "active", "changed_at": ts("2025-01-01 00:00:00")} for a in "AB"])
    none = ac.account_events(frame(spark, "product_events", []), aliases(spark))
    inputs = cs.churn_inputs(ac.current_accounts(accounts), changes, none, frame(spark, "deals", []), dt.date(2025, 7, 1), dt.date(2025, 8, 1))
    model = cs.fit_churn_model(inputs, str(tmp_path / "model"))
    assert [0 < r.churn_probability < 0.01 for r in cs.churn_probability(model, inputs).collect()] == [True] * 6
