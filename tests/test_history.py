"""Dated status and stage changes and account versions, by hand-computed cases."""

from __future__ import annotations

import datetime as dt
import random

from tests.rows import frame, ts
from trailmark.operators import history as hs
from trailmark.plans import crm_jobs

STAGES = ("STG-01", "STG-02", "STG-03")


def accounts(spark):
    return spark.createDataFrame([("A", "smb"), ("B", "smb"), ("C", "mid")], "account_id string, segment string")


def changes(spark):
    rows = [
        ("A", "active", "2025-06-10 00:00:00"),
        ("A", " Churned", "2025-07-05 00:00:00"),
        ("A", "active", "2025-07-20 00:00:00"),  # back within the month: not counted
        ("A", "cancelled", "2025-08-02 00:00:00"),
        (" B ", "Active", "2025-07-01 00:00:00"),  # dated at the first midnight, so July does not know it yet
        ("B", None, "2025-07-02 00:00:00"),
        ("B", "churned", "2025-09-01 00:00:00"),
        ("C", "active", "2025-06-01 00:00:00"),
        ("C", "churned", "2025-06-01 00:00:00"),  # at the same time: churned
        ("gone", "active", "2025-01-01 00:00:00"),
    ]
    return frame(spark, "account_status_history", [{"account_id": a, "status": s, "changed_at": ts(t)} for a, s, t in rows * 2])


def test_churn_from_dated_changes(spark):
    got = hs.account_status_churn(accounts(spark), changes(spark), dt.date(2025, 6, 1), dt.date(2025, 9, 1)).orderBy("year_month").collect()
    assert [tuple(r) for r in got] == [("2025-06", 0, 0, None), ("2025-07", 1, 0, 0.0), ("2025-08", 2, 1, 50.0), ("2025-09", 1, 1, 100.0)]


def test_churn_by_segment_adds_up(spark):
    got = hs.account_status_churn(accounts(spark), changes(spark), dt.date(2025, 6, 1), dt.date(2025, 9, 1), by=["segment"]).collect()
    assert {(r.year_month, r.segment, r.active_at_start, r.churned_in_month) for r in got} == {("2025-07", "smb", 1, 0), ("2025-08", "smb", 2, 1), ("2025-09", "smb", 1, 1)}


def test_stage_conversion_needs_the_next_stage_afterwards(spark):
    steps = {
        "straight": ["STG-01", "STG-02", "STG-03"],
        "skips": ["STG-01", "STG-03"],
        "back": ["STG-02", "STG-01"],  # was at the second stage only before the first
        "returns": ["STG-01", "STG-02", "STG-01", " STG-02 "],
        "other": ["STG-99", None],
        "deleted": ["STG-01", "STG-02"],
    }
    rows = [{"deal_id": f" {d}", "stage_id": s, "changed_at": ts(f"2026-01-01 00:00:0{i}")} for d, stages in steps.items() for i, s in enumerate(stages)]
    deals = frame(spark, "deals", [{"deal_id": d, "batch_id": 1 if d == "deleted" else 2} for d in steps])
    got = hs.stage_history_conversion(frame(spark, "deal_stage_history", rows * 2), deals, STAGES).collect()
    assert [tuple(r) for r in got] == [("STG-01", 1, 4, 2, 50.0), ("STG-02", 2, 3, 1, 1 / 3 * 100), ("STG-03", 3, 2, None, None)]
    none = hs.stage_history_conversion(frame(spark, "deal_stage_history", []), deals, STAGES).collect()
    assert [(r.entered, r.advanced, r.conversion_pct) for r in none] == [(0, 0, None), (0, 0, None), (0, None, None)]


def extracts(spark, batches: dict[int, dict[str, str]]):
    return frame(spark, "accounts", [{"account_id": a, "segment": s, "batch_id": b} for b, rows in batches.items() for a, s in rows.items()])


def versions(df) -> set[tuple]:
    return {(r.account_id, r.segment, r.valid_from, r.valid_to, r.is_current) for r in df.collect()}


def test_account_versions(spark):
    batches = {1: {"A": "SMB", "B": "x", "C": "y"}, 3: {"A": " smb", "B": "z"}, 7: {"A": "smb", "B": "x", "C": "y"}}
    want = {("A", "smb", 1, None, 1), ("B", "x", 1, 3, 0), ("B", "z", 3, 7, 0), ("B", "x", 7, None, 1), ("C", "y", 1, 3, 0), ("C", "y", 7, None, 1)}
    assert versions(hs.add_account_batches(extracts(spark, batches), list(batches))) == want


def test_batches_may_come_singly_in_any_order_and_again(spark):
    rng = random.Random(4)
    batches = {b: {a: rng.choice("xy") for a in "ABCDEF" if rng.random() < 0.7} | {"Z": "x"} for b in (2, 3, 5, 8)}
    want = versions(hs.add_account_batches(extracts(spark, batches), list(batches)))
    wrong = {5: {"A": "wrong", "Z": "wrong"}}
    history, known = None, []
    for loaded, added in ((wrong, [5]), (batches, [2]), (batches, [8, 3]), (batches, [5]), (batches, [2])):
        new = hs.add_account_batches(extracts(spark, loaded), added, history, known)
        history, known = spark.createDataFrame(new.collect(), new.schema), sorted({*known, *added})
    assert versions(history) == want


def test_stored_history_takes_in_only_what_is_new(spark, sf0001, tmp_path):
    root = str(tmp_path / "history")
    at_once = crm_jobs.account_history_job(spark, sf0001)
    first, *others = [r.batch_id for r in crm_jobs.Tables(spark, sf0001).accounts.select("batch_id").distinct().orderBy("batch_id").collect()]
    crm_jobs.account_history_job(spark, sf0001, root, [first])
    crm_jobs.account_history_job(spark, sf0001, root)
    version = crm_jobs.current_version(spark, root)
    again = crm_jobs.account_history_job(spark, sf0001, root)
    assert others and crm_jobs.current_version(spark, root) == version
    assert again.exceptAll(at_once).count() == 0 and at_once.exceptAll(again).count() == 0
