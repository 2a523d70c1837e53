"""The scorecard against the KPIs' own queries, and the activation definitions by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import aliases, frame, ts
from trailmark.operators import activation as ac
from trailmark.operators import scorecard as sc
from trailmark.plans import crm_jobs


def test_scorecard_agrees_with_each_kpi_and_adds_up(spark, sf0001):
    card = {(r.kpi, r.dimension, r.value): r for r in crm_jobs.kpi_scorecard_job(spark, sf0001).collect()}
    for kpi, dimension in [("trial_activation_rate", "segment"), ("trial_conversion", "acquisition_channel"), ("seat_utilisation_rate", "segment"), ("invite_acceptance", "segment"), ("multi_feature_adoption", "segment")]:
        # Their columns are the group, the two parts in either order, and the percentage.
        for value, *parts, result in getattr(crm_jobs, f"{kpi}_job")(spark, sf0001).collect():
            row = card[kpi, dimension, value]
            assert sorted(parts) == sorted([row.numerator, row.denominator]) and row.result == (pytest.approx(result) if result is not None else None)
    for kpi in sc.KPIS:
        whole = card[kpi, "all", "all"]
        for dimension in sc.DIMENSIONS:
            rows = [r for (k, d, _), r in card.items() if (k, d) == (kpi, dimension)]
            assert sum(r.numerator for r in rows) == pytest.approx(whole.numerator) and sum(r.denominator for r in rows) == whole.denominator


def test_deal_parts_of_an_account(spark):
    opened, closed = ts("2026-01-01 00:00:00"), ts("2026-01-03 12:00:00")
    deal = {"account_id": " A", "currency": "eur", "created_at": opened, "closed_at": closed}
    deals = [{**deal, "deal_id": "1", "status": " Won", "amount": Decimal(100)}, {**deal, "deal_id": "2", "status": "won"}, {**deal, "deal_id": "3", "status": "lost", "closed_at": None}, {**deal, "deal_id": "4", "status": "open"}]
    rates = frame(spark, "currency_rates", [{"currency_code": "EUR", "rate_to_eur": Decimal(1), "effective_from": dt.date(2024, 1, 1)}])
    got = sc.deal_parts(frame(spark, "deals", deals), rates).first()
    assert (got.account_id, got.won, got.decided, float(got.won_eur), got.valued, got.days, got.closed) == ("A", 2, 3, 100.0, 1, 6, 2)


def test_activation_definitions(spark):
    start, end = ts("2026-01-10 00:00:00"), ts("2026-02-01 00:00:00")
    trial = {"trial_start_date": start, "trial_end_date": end}
    accounts = [{"account_id": "A", "account_status": "Active", **trial}, {"account_id": "B", "account_status": "churned", **trial}, {"account_id": "C", "account_status": None, **trial}, {"account_id": "D", "account_status": "active", "trial_start_date": start}]
    times = {"A": ["2026-01-01 00:00:00", "2026-01-11 00:00:00", "2026-01-11 00:00:01"], "B": ["2026-01-12 00:00:00"], "D": ["2026-01-10 00:00:00"]}
    events = [{"account_id": a, "event_name": "create_deal", "event_timestamp": ts(t)} for a, at in times.items() for t in at] + [{"account_id": "C", "event_name": "login", "event_timestamp": start}]
    seen = ac.account_events(frame(spark, "product_events", events), aliases(spark))
    got = sc.activation_definition_check(ac.current_accounts(frame(spark, "accounts", accounts)), seen, (1, 3), (2, 3)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        (1, 2): (1, 1, 100.0, 2, 0, 0.0),
        (1, 3): (0, 0, None, 3, 1, pytest.approx(100 / 3)),
        (3, 2): (1, 1, 100.0, 2, 0, 0.0),
        (3, 3): (1, 1, 100.0, 2, 0, 0.0),
    }
    none = sc.activation_definition_check(ac.current_accounts(frame(spark, "accounts", [])), seen)
    assert [(r.activated, r.others, r.others_pct) for r in none.collect()] == [(0, 0, None)] * 16
