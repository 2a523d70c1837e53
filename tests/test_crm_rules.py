"""Hand-computed cases for the warehouse cleaning, activation and scoring rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import aliases, frame, ts
from trailmark.operators import activation as ac
from trailmark.operators import clean as cl
from trailmark.operators import marts as dm
from trailmark.operators import metrics as kp

AS_OF = dt.datetime(2026, 7, 1)


def geo(spark):
    return frame(
        spark,
        "geography",
        [
            {"country_code": "fr", "country_name": "France", "market": "France & Benelux", "batch_id": 1, "loaded_at": ts("2026-01-05 03:00:00")},
            {"country_code": " FR ", "country_name": " France ", "market": None, "batch_id": 2, "loaded_at": ts("2026-03-02 03:00:00")},
            {"country_code": "SE", "country_name": "Sweden", "region": "Northern Europe", "market": "Scandinavia", "sales_region": "North"},
            {"country_code": None, "country_name": "Unassigned"},
        ],
    )


def test_geography_newest_row_wins_and_market_defaults(spark):
    rows = {r.country_code: r for r in cl.clean_geography(geo(spark)).collect()}
    assert set(rows) == {"FR", "SE"}
    assert rows["FR"].market == "UK & Ireland"
    assert rows["FR"].country_name == "France"
    assert rows["FR"].batch_id == 2


def test_blank_industry_is_unknown_but_not_imputed(spark):
    acc = frame(
        spark,
        "accounts",
        [
            {"account_id": " A1 ", "industry": "  ", "country_code": "xx", "created_at": ts("2026-06-01 12:00:00")},
            {"account_id": "A2", "industry": None, "country_code": None, "acquisition_channel": "Paid-Search "},
            {"account_id": "A3", "industry": "", "country_code": "se", "account_status": " ACTIVE"},
            {"account_id": "OLD", "batch_id": 20260629},
        ],
    )
    out = {r.account_id: r for r in cl.clean_accounts(acc, geo(spark), AS_OF).collect()}
    assert set(out) == {"A1", "A2", "A3"}
    assert (out["A1"].industry, out["A1"].is_industry_imputed) == ("Unknown", 0)
    assert (out["A2"].industry, out["A2"].is_industry_imputed) == ("Unknown", 1)
    assert out["A3"].is_industry_imputed == 1
    assert out["A1"].is_country_unmapped == 1 and out["A2"].is_country_unmapped == 1 and out["A3"].is_country_unmapped == 0
    assert out["A2"].acquisition_channel == "paid_search"
    assert out["A3"].account_status == "active"
    assert out["A1"].account_age_days == 30


def test_recency_band_uses_unrounded_days(spark):
    users = frame(spark, "crm_users", [{"user_id": "U1", "last_seen_at": AS_OF - dt.timedelta(days=7, hours=6)}, {"user_id": "U2"}])
    out = {r.user_id: r for r in cl.user_recency(users, AS_OF).collect()}
    assert (out["U1"].days_since_last_seen, out["U1"].recency_band) == (7, "Recent (8-14d)")
    assert (out["U2"].days_since_last_seen, out["U2"].recency_band) == (None, "Never")


def rates(spark):
    return frame(
        spark,
        "currency_rates",
        [
            {"currency_code": "GBP", "rate_to_eur": Decimal("1.170000"), "effective_from": dt.date(2024, 1, 1)},
            {"currency_code": "GBP", "rate_to_eur": Decimal("1.100000"), "effective_from": dt.date(2023, 1, 1), "effective_to": dt.date(2024, 1, 1)},
            {"currency_code": "GBP", "rate_to_eur": Decimal("1.100000"), "effective_from": dt.date(2023, 1, 1), "effective_to": dt.date(2024, 1, 1)},
            {"currency_code": "EUR", "rate_to_eur": Decimal("1.000000"), "effective_from": dt.date(2024, 1, 1)},
        ],
    )


def test_currency_conversion_at_open_rate(spark):
    deals = frame(
        spark,
        "deals",
        [
            {"deal_id": "D1", "amount": Decimal("100.5000"), "currency": " gbp"},
            {"deal_id": "D2", "amount": Decimal("10.0000"), "currency": "USD"},
            {"deal_id": "D3", "amount": None, "currency": "EUR"},
        ],
    )
    out = {r.deal_id: r for r in cl.convert_currency(deals, rates(spark)).collect()}
    assert out["D1"].amount_eur == Decimal("117.59") and out["D1"].is_currency_unmapped == 0
    assert out["D2"].amount_eur is None and out["D2"].is_currency_unmapped == 1
    assert out["D3"].amount_eur is None and out["D3"].is_currency_unmapped == 0


def test_roll_rates_closes_open_rate_and_is_idempotent(spark):
    from trailmark.plans.crm_jobs import rate_updates_frame

    upd = rate_updates_frame(spark, (("GBP", "1.200000", dt.date(2026, 7, 1)),))
    once = cl.roll_rates(rates(spark), upd)
    twice = cl.roll_rates(once, upd)
    assert sorted(once.collect()) == sorted(twice.collect())
    gbp = {r.effective_from: r for r in once.where("currency_code = 'GBP'").collect()}
    assert len(gbp) == 3
    assert gbp[dt.date(2024, 1, 1)].effective_to == dt.date(2026, 7, 1)
    assert gbp[dt.date(2026, 7, 1)].effective_to is None


def ev(**kw):
    base = {"is_test_event": 0, "event_timestamp": ts("2026-06-01 09:00:00")}
    base.update(kw)
    return base


def test_alias_match_is_case_sensitive(spark):
    events = frame(spark, "product_events", [ev(event_id="E1", event_name="Create_deal"), ev(event_id="E2", event_name=" Login "), ev(event_id="E3")])
    out = {r.event_id: r for r in cl.canonicalize_events(events, aliases(spark)).collect()}
    assert (out["E1"].event_name_canonical, out["E1"].feature_category, out["E1"].is_core_event, out["E1"].is_event_unmapped) == (
        "create_deal",
        "Unmapped",
        0,
        1,
    )
    assert (out["E2"].event_name_canonical, out["E2"].is_event_unmapped) == ("login", 0)
    assert (out["E3"].event_name_canonical, out["E3"].feature_category) == (None, "Unmapped")


def test_test_events_dropped_but_null_flag_kept(spark):
    events = frame(spark, "product_events", [ev(event_id="A"), ev(event_id="B", is_test_event=1), ev(event_id="C", is_test_event=None)])
    assert sorted(r.event_id for r in cl.drop_test_events(events).collect()) == ["A", "C"]


def test_surrogate_ids_are_distinct_and_stable(spark):
    # Two identical id-less rows, one blank id, one real id.
    rows = [ev(event_name="login", user_id="U1"), ev(event_name="login", user_id="U1"), ev(event_id="  ", user_id="U2"), ev(event_id=" E9 ")]
    events = frame(spark, "product_events", rows)
    a = cl.fill_event_ids(events).collect()
    b = cl.fill_event_ids(events.repartition(3).orderBy(F.rand(7))).collect()
    ids_a = sorted(r.event_id for r in a)
    assert ids_a == sorted(r.event_id for r in b)
    assert len(set(ids_a)) == 4
    assert "E9" in ids_a
    assert sum(1 for i in ids_a if i.startswith("SYS-")) == 3
    assert {r.event_id: r.id_filled for r in a}["E9"] == 0


def test_iso_week_and_calendar_labels(spark):
    cal = dm.dim_date(spark, dt.date(2026, 12, 31), dt.date(2027, 1, 2))
    row = {r.full_date: r for r in cal.collect()}[dt.date(2027, 1, 1)]
    assert (row.date_key, row.day_of_week, row.day_name, row.iso_week_label, row.quarter_label) == (20270101, 5, "Friday", "2026-53", "2027-Q1")
    roll = {r.date: r for r in dm.rolling_calendar(spark, dt.date(2024, 2, 29)).collect()}
    assert min(roll) == dt.date(2022, 3, 1) and max(roll) == dt.date(2025, 3, 1)
    first = roll[min(roll)]
    assert (first.year_index, first.month_index, first.week_index) == (1, 1, 1)


def account_inputs(spark, events, accounts=None):
    accounts = accounts or frame(spark, "accounts", [{"account_id": "A", "trial_start_date": ts("2026-06-01 00:00:00"), "account_status": "active"}])
    acct_events = ac.account_events(frame(spark, "product_events", events), aliases(spark))
    return ac.current_accounts(accounts), ac.event_milestones(acct_events), acct_events


def test_activation_seven_day_boundary(spark):
    start = ts("2026-06-01 00:00:00")
    accounts = frame(
        spark,
        "accounts",
        [{"account_id": a, "trial_start_date": start} for a in ("EXACT", "LATE", "EARLY")],
    )
    events = [
        ev(account_id="EXACT", event_name="create_deal", event_timestamp=start + dt.timedelta(days=7)),
        ev(account_id="LATE", event_name="create_deal", event_timestamp=start + dt.timedelta(days=7, seconds=1)),
        ev(account_id="EARLY", event_name="log_activity", event_timestamp=start - dt.timedelta(days=1)),
    ]
    accts, ms, _ = account_inputs(spark, events, accounts)
    out = {r.account_id: r for r in ac.activation_timing(accts, ms).collect()}
    assert (out["EXACT"].is_activated_7d, out["EXACT"].is_activated_14d) == (1, 1)
    assert (out["LATE"].is_activated_7d, out["LATE"].is_activated_14d) == (0, 1)
    assert (out["EARLY"].hours_to_first_core_event, out["EARLY"].is_activated_7d) == (-24.0, 1)


def test_first_core_event_rule(spark):
    events = [
        ev(account_id="A", event_name="login", event_timestamp=ts("2026-06-01 09:00:00")),
        ev(account_id="A", event_name="create_deal", event_timestamp=ts("2026-06-01 10:00:00")),
        ev(account_id="B", event_name="move_deal_stage", event_timestamp=ts("2026-06-01 09:00:00")),
        ev(account_id="B", event_name="create_deal", event_timestamp=ts("2026-06-01 09:00:00")),
    ]
    _, _, acct_events = account_inputs(spark, events)
    out = {r.account_id: r for r in ac.first_core_event(acct_events).collect()}
    assert (out["A"].first_core_event_name, out["A"].first_core_event_name_core_only) == (None, "create_deal")
    assert out["B"].first_core_event_name == "create_deal"


def test_engagement_score_example(spark):
    events = [ev(account_id="A", user_id=f"U{i}", event_name=n, event_timestamp=AS_OF - dt.timedelta(days=10)) for i, n in enumerate(["create_deal", "log_activity", "view_dashboard", "login"])]
    deals = frame(spark, "deals", [{"deal_id": "D", "account_id": "A", "status": "open"}])
    accts, ms, _ = account_inputs(spark, events)
    active = ac.active_users(frame(spark, "product_events", events), AS_OF)
    da = ac.deal_activity(deals, rates(spark), AS_OF)
    score = ac.engagement_score(accts, ms, active, da, AS_OF).collect()[0]
    assert score.engagement_score == pytest.approx(69.5)
    band = ac.health_bands(accts, ac.engagement_score(accts, ms, active, da, AS_OF), ms, AS_OF).collect()[0]
    assert (band.health_band, band.activity_risk_band) == ("Amber", "Active (<14d)")


def test_empty_account_keeps_nulls_and_scores_zero(spark):
    accounts = frame(spark, "accounts", [{"account_id": "Z", "country_code": "XX"}])
    accts, ms, acct_events = account_inputs(spark, [ev(account_id="OTHER", event_name="login")], accounts)
    empty_deals = frame(spark, "deals", [{"deal_id": "D", "account_id": "OTHER"}])
    active = ac.active_users(frame(spark, "product_events", [ev(account_id="OTHER")]), AS_OF)
    seats = ac.seat_utilisation(frame(spark, "crm_users", [{"user_id": "U", "account_id": "OTHER"}]), active)
    dims = dm.dim_account(accounts, geo(spark), AS_OF)
    row = ac.fact_account_activation(dims, accts, ms, active, ac.deal_activity(empty_deals, rates(spark), AS_OF), seats, AS_OF).collect()[0]
    assert (row.event_count, row.total_deals, row.active_users_30d, row.engagement_score) == (None, None, 0, 0.0)
    assert (row.health_band, row.activity_risk_band, row.region, row.seat_utilisation_rate) == ("Red", "No Activity", "Unknown", None)


def test_two_signal_window_is_inclusive(spark):
    created = ts("2026-06-01 08:00:00")
    accounts = frame(spark, "accounts", [{"account_id": "IN", "created_at": created}, {"account_id": "OUT", "created_at": created}])
    events = frame(
        spark,
        "product_events",
        [ev(account_id=a, deal_id="D", event_timestamp=created + dt.timedelta(days=3)) for a in ("IN", "OUT")],
    )
    deals = frame(
        spark,
        "deals",
        [
            {"deal_id": "D1", "account_id": "IN", "created_at": created + dt.timedelta(days=14)},
            {"deal_id": "D2", "account_id": "OUT", "created_at": created + dt.timedelta(days=15)},
        ],
    )
    out = {r.account_id: r for r in ac.two_signal_activation(accounts, events, deals).collect()}
    assert (out["IN"].is_activated, out["IN"].time_to_value_days, out["IN"].deals_14d) == (True, 14, 1)
    assert (out["OUT"].is_activated, out["OUT"].activation_date, out["OUT"].deals_14d) == (False, None, 0)


def test_stage_conversion_reverse_running_sum(spark):
    deals = frame(spark, "deals", [{"deal_id": f"D{i}", "current_stage_id": s} for i, s in enumerate(["STG-01", "STG-01", "STG-02", "STG-06", None, "X"])])
    out = {r.stage_id: r for r in kp.stage_conversion(kp.current_deals(deals)).collect()}
    assert (out["STG-01"].reached, out["STG-01"].advanced, out["STG-01"].conversion_pct) == (4, 2, 50.0)
    assert (out["STG-06"].reached, out["STG-06"].advanced, out["STG-06"].conversion_pct) == (1, None, None)


def test_monthly_churn_running_base(spark):
    accounts = frame(
        spark,
        "accounts",
        [
            {"account_id": "A", "created_at": ts("2025-05-10 00:00:00"), "account_status": "churned"},
            {"account_id": "B", "created_at": ts("2025-06-10 00:00:00"), "account_status": "active"},
            {"account_id": "C", "created_at": ts("2025-07-10 00:00:00"), "account_status": "active"},
        ],
    )
    events = frame(spark, "product_events", [ev(account_id="A", event_timestamp=ts("2025-08-03 00:00:00"))])
    out = {r.year_month: r for r in kp.monthly_churn(ac.current_accounts(accounts), events).collect()}
    assert (out["2025-07"].active_at_start, out["2025-07"].churned_in_month) == (2, 0)
    assert (out["2025-08"].active_at_start, out["2025-08"].churned_in_month, out["2025-08"].churn_rate_pct) == (3, 1, pytest.approx(100 / 3))
    assert out["2025-09"].active_at_start == 2


def test_hot_group_of_copies_is_regenerated_in_chunks(spark):
    # 25 identical id-less rows regenerated in chunks of 4 ordinals.
    events = frame(spark, "product_events", [ev(event_name="login", user_id="HOT")] * 25 + [ev(event_id="E1")])
    out = cl.fill_event_ids(events, chunk=4)
    ids = [r.event_id for r in out.collect()]
    assert len(ids) == 26 and len(set(ids)) == 26
    assert sorted(ids) == sorted(r.event_id for r in cl.fill_event_ids(events).collect())


def test_kpis_group_by_other_columns(spark):
    deals = frame(
        spark,
        "deals",
        [
            {"deal_id": "1", "status": "won", "source_system": "HubSpot", "pipeline_id": "P1"},
            {"deal_id": "2", "status": "lost", "source_system": "hubspot ", "pipeline_id": "P2"},
            {"deal_id": "3", "status": "open", "source_system": "manual", "pipeline_id": "P1"},
        ],
    )
    cur = kp.current_deals(deals)
    by_source = {r.source_system: (r.won, r.lost, r.win_rate_pct) for r in kp.win_rate(cur, by=("source_system",)).collect()}
    assert by_source == {"hubspot": (1, 1, 50.0), "manual": (0, 0, None)}
    both = kp.win_rate(cur, by=("pipeline_id", "source_system")).collect()
    assert len(both) == 3
