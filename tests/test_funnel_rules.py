"""Hand-computed cases for the funnel, bins, quartiles and segment denominators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import frame
from trailmark.functions.bands import AGE_BANDS, AGE_BANDS_ALT, preset
from trailmark.functions.numeric import rint_1dp
from trailmark.operators import features as fe
from trailmark.operators import funnel as fn
from trailmark.sources.kyc_times import parse_kyc_times


def events(spark, rows):
    """rows: (event_id, user, session, step, status[, duration])."""
    out = []
    for r in rows:
        d = {"event_id": r[0], "user_id": r[1], "session_id": r[2], "kyc_step": r[3], "status": r[4]}
        if len(r) > 5:
            d["duration_seconds"] = r[5]
        out.append(d)
    return frame(spark, "kyc_events", out)


def test_rint_rounding_matches_numpy(spark):
    got = spark.range(1).select(rint_1dp(F.lit(1 / 16 * 100)).alias("a"), rint_1dp(F.lit(0.25)).alias("b"), rint_1dp(F.lit(0.35)).alias("c")).first()
    assert (got.a, got.b, got.c) == (6.2, 0.2, 0.4)


def test_conversion_can_exceed_100_and_drop_off_sign(spark):
    rows = []
    eid = 0
    for u in range(4):
        eid += 1
        rows.append((eid, f"u{u}", "s", "start_kyc", "success" if u < 2 else "fail"))
    for u in range(3):
        eid += 1
        rows.append((eid, f"u{u}", "s", "phone_verification", "success"))
    ev = events(spark, rows)
    steps = fn.funnel_steps(ev)
    conv = {r.from_step: r for r in fn.step_conversion(steps).collect()}
    assert conv["start_kyc"].conversion_pct == 150.0
    users = frame(spark, "kyc_users", [{"user_id": f"u{u}"} for u in range(5)])
    rates = {r.step: r for r in fn.funnel_rates(steps, users).collect()}
    assert rates["phone_verification"].drop_off == 1
    assert rates["start_kyc"].drop_off == 0 and rates["start_kyc"].users_lost == 1
    assert rates["kyc_approved"].users_lost is None


def test_fail_then_success_counts_in_both_outcomes(spark):
    ev = events(spark, [(1, "u", "s", "selfie_capture", "fail"), (2, "u", "s", "selfie_capture", "success"), (2, "u", "s", "selfie_capture", "success")])
    steps = {r.step: r for r in fn.funnel_steps(ev).collect()}
    assert (steps["selfie_capture"].users_reached, steps["selfie_capture"].users_succeeded, steps["selfie_capture"].users_failed) == (1, 1, 1)
    ssr = {r.step: r for r in fn.step_status_rates(fn.user_step_flags(ev)).collect()}
    assert (ssr["selfie_capture"].status_total, ssr["selfie_capture"].distinct_users) == (2, 1)


def test_unknown_and_padded_steps(spark):
    ev = events(spark, [(1, "u", "s", " Face_Match", "Fail "), (2, "u", "s", "liveness_check", "success")])
    out = {r.event_id: r for r in fe.order_steps(ev).collect()}
    assert (out[1].kyc_step_clean, out[1].step_order, out[1].status_clean) == ("face_match", 7, "fail")
    assert out[2].step_order is None


def test_last_event_orders_differ_and_approved_fail_counts_both(spark):
    sessions = frame(
        spark,
        "kyc_sessions",
        [
            {"session_id": "late", "user_id": "u", "session_start": "2026-01-01 10:00:00"},
            {"session_id": "early", "user_id": "u", "session_start": "2025-12-01 10:00:00"},
        ],
    )
    ev = events(spark, [(1, "u", "late", "start_kyc", "success"), (2, "u", "early", "start_kyc", "success"), (3, "u", "early", "kyc_approved", "fail")])
    last = fn.last_event(ev, sessions).collect()[0]
    assert (last.last_event_id, last.last_step, last.approved, last.drop_step) == (3, "kyc_approved", 1, None)
    assert (last.session_last_event_id, last.session_last_step) == (1, "start_kyc")
    users = frame(spark, "kyc_users", [{"user_id": "u"}, {"user_id": "v"}])
    s = fn.outcome_summary(fn.last_event(ev), users).collect()[0]
    assert (s.total_users, s.completed_users, s.failed_users, s.abandoned_users) == (2, 1, 1, 0)


def test_drop_steps_law(spark):
    ev = events(
        spark,
        [(1, "a", "s", "start_kyc", "success"), (2, "a", "s", "phone_verification", "abandon"), (3, "b", "s", "start_kyc", "success"), (4, "b", "s", "kyc_approved", "success"), (5, "c", "s", "start_kyc", "fail")],
    )
    last = fn.last_event(ev)
    drops = fn.drop_steps(last, fn.funnel_steps(ev)).collect()
    approved = last.where("approved = 1").count()
    assert sum(r.drop_users for r in drops) + approved == last.count() == 3
    assert {r.drop_step: r.drop_rate for r in drops}["start_kyc"] == pytest.approx(1 / 3)


def test_bins_follow_the_first_definitions(spark):
    df = spark.createDataFrame([(17,), (24,), (25,)], "age int")
    got = [(r.a, r.b) for r in df.select(preset(F.col("age"), AGE_BANDS).alias("a"), preset(F.col("age"), AGE_BANDS_ALT).alias("b")).orderBy("age").collect()]
    assert got == [(None, "18-25"), ("18-24", "18-25"), ("25-34", "26-35")]


def test_quartile_edges_interpolate(spark):
    net = frame(spark, "kyc_network", [{"user_id": f"u{i}", "latency_ms": float(v), "upload_speed_mbps": float(v)} for i, v in enumerate([1, 2, 4, 10])])
    out = {r.latency_ms: r.latency_quartile for r in fe.quantile_buckets(net).collect()}
    # edges 1.75, 3.0, 5.5
    assert out == {1.0: "low", 2.0: "mid_low", 4.0: "mid_high", 10.0: "high"}


def test_time_parsing_forms_and_strict_mode(spark):
    sessions = frame(
        spark,
        "kyc_sessions",
        [
            {"session_id": "a", "user_id": "u", "session_start": " 2026-01-02 03:04:05 "},
            {"session_id": "b", "user_id": "u", "session_start": "2026-01-02T03:04:05"},
            {"session_id": "c", "user_id": "u", "session_start": "2026-01-02"},
            {"session_id": "d", "user_id": "u", "session_start": "2026-02-30"},
            {"session_id": "e", "user_id": "u", "session_start": "not available"},
            {"session_id": "f", "user_id": "u", "session_start": ""},
        ],
    )
    users = frame(spark, "kyc_users", [{"user_id": "u", "signup_time": "2025-12-31"}])
    out = {r.session_id: r for r in parse_kyc_times(sessions, users).collect()}
    assert out["a"].session_start == out["b"].session_start and out["a"].session_start.hour == 3
    assert out["c"].session_start.hour == 0
    assert out["d"].session_start is None and out["e"].session_start is None and out["f"].session_start is None
    assert str(out["a"].signup_date) == "2025-12-31"
    with pytest.raises(Exception):
        parse_kyc_times(sessions, users, strict=True).collect()
    ok = sessions.where("session_id in ('a', 'b', 'c', 'f')")
    assert parse_kyc_times(ok, users, strict=True).count() == 4


def test_bypassers(spark):
    ev = events(spark, [(1, "a", "s", "start_kyc", "fail"), (2, "a", "s", "phone_verification", "success"), (3, "b", "s", "start_kyc", "success"), (4, "b", "s", "phone_verification", "success")])
    row = {r.from_step: r for r in fn.step_bypassers(ev).collect()}["start_kyc"]
    assert (row.succeeded_from, row.reached_to, row.bypassers) == (1, 2, 1)
    j = fn.user_journeys(ev).collect()
    assert [(r.user_id, r.seq, r.event_id) for r in j] == [("a", 1, 1), ("a", 2, 2)]


def test_journey_numbering_spans_partitions(spark):
    # One bypasser with many events over several sessions, spread over many partitions.
    rows = [(1, "hot", "s0", "start_kyc", "fail")]
    eid = 1
    for s in range(6):
        for k in range(40):
            eid += 1
            rows.append((eid, "hot", f"s{s}", "phone_verification", "success"))
    rows.append((eid + 1, "hot", None, "face_match", "success"))
    ev = events(spark, rows).repartition(7)
    got = sorted((r.seq, r.session_id or "~", r.event_id) for r in fn.user_journeys(ev).collect())
    want = sorted(rows, key=lambda r: ((r[2] is None), r[2] or "", r[0]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[2] for g in got] == [w[0] for w in want]


def test_session_paths_collapse_retries_only(spark):
    walks = {
        ("u1", "s1"): [("start_kyc", "success"), ("face_match", "fail"), (" Face_Match", "fail"), ("start_kyc", "abandon")],
        ("u2", "s1"): [("start_kyc", "success"), ("face_match", "success"), ("start_kyc", "success")],
        ("u1", "s2"): [("liveness_check", "fail"), ("kyc_approved", "success"), ("kyc_approved", "fail")],
        ("u3", None): [("start_kyc", "success")],
        ("u3", "s9"): [("liveness_check", "success")],
    }
    rows = [(100 * i + j, *key, *event) for i, (key, walk) in enumerate(walks.items()) for j, event in enumerate(walk)]
    got = {r.path: tuple(r)[1:] for r in fn.session_paths(events(spark, (rows + rows[:3])[::-1])).collect()}
    assert got == {"start_kyc > face_match > start_kyc": (2, 2 / 3 * 100, 0, 1), "kyc_approved": (1, 1 / 3 * 100, 1, 0)}
    assert fn.session_paths(events(spark, [])).count() == 0
