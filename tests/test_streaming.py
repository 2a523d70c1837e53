"""The streaming jobs equal their batch versions after deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.rows import aliases, frame
from trailmark.operators import clean as cl
from trailmark.operators import metrics as kp
from trailmark.streaming import events as st


def deliveries(spark):
    """Three daily loads; the last re-delivers a row and carries events 20 days late."""
    def ev(batch, day, user, name="create_deal", eid=None):
        return {
            "event_id": eid,
            "event_name": name,
            "user_id": user,
            "account_id": "A",
            "event_timestamp": dt.datetime(2026, 1, day, 12),
            "is_test_event": 0,
            "batch_id": batch,
            "loaded_at": dt.datetime(2026, 2, 1) + dt.timedelta(days=batch),
        }

    return [
        [ev(1, 5, "u1", eid="E1"), ev(1, 5, "u2"), ev(1, 5, "u2")],
        [ev(2, 12, "u1", eid="E2"), ev(2, 13, "u3", name="login", eid="E3")],
        [ev(3, 26, "u4", eid="E4"), ev(3, 6, "u3", eid="E5"), ev(3, 5, "u1", eid="E1")],
    ]


def land(spark, landing, rows):
    frame(spark, "product_events", rows).repartition("batch_id").write.mode("append").partitionBy("batch_id").parquet(landing)


def run(spark, job):
    root = tempfile.mkdtemp(prefix="trailmark-stream-")
    all_rows = []
    for rows in deliveries(spark):
        land(spark, f"{root}/landing", rows)
        all_rows += rows
        job(f"{root}/landing", root)
        job(f"{root}/landing", root)  # a restart with nothing new changes nothing
    return root, frame(spark, "product_events", all_rows)


def test_append_equals_batch_read(spark):
    root, full = run(spark, lambda landing, r: st.append_events(spark, landing, f"{r}/store", f"{r}/ckpt"))
    store = st.read_event_store(spark, f"{root}/store")
    assert store.count() == full.count() == 8
    assert store.exceptAll(full).count() == 0 and full.exceptAll(store).count() == 0


def test_a_large_batch_is_stored_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="trailmark-stream-")
    start = dt.datetime(2026, 1, 5)
    rows = [{"event_id": f"E{i}", "user_id": f"u{i % 50}", "event_timestamp": start + dt.timedelta(seconds=i), "batch_id": 1} for i in range(2000)]
    full = frame(spark, "product_events", rows)
    full.coalesce(1).write.parquet(f"{root}/landing")
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name in sizes:
            spark.conf.set(name, "4k")
        st.append_events(spark, f"{root}/landing", f"{root}/store", f"{root}/ckpt")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    store = st.read_event_store(spark, f"{root}/store")
    assert len(store.inputFiles()) > 1
    assert store.count() == 2000 and store.exceptAll(full).count() == 0


def test_clean_stream_equals_clean_events(spark):
    lk = aliases(spark)
    root, full = run(spark, lambda landing, r: st.stream_clean_events(spark, landing, lk, f"{r}/clean", f"{r}/ckpt"))
    got = st.read_clean_stream(spark, f"{root}/clean")
    want = cl.clean_events(full, lk).select(*got.columns)
    assert got.count() == want.count() == 8
    assert got.exceptAll(want).count() == 0


def test_weekly_active_users_stream_counts_late_and_redelivered_rows_once(spark):
    root, full = run(spark, lambda landing, r: st.stream_weekly_active_users(spark, landing, f"{r}/wau", f"{r}/ckpt"))
    got = {(r.account_id, r.iso_week): r.weekly_active_users for r in st.read_weekly_active_users(spark, f"{root}/wau").collect()}
    want = {(r.account_id, r.iso_week): r.weekly_active_users for r in kp.weekly_active_users(full).collect()}
    assert got == want
    assert got[("A", "2026-02")] == 3


def test_a_load_batch_in_several_files_and_runs(spark):
    """Equal rows without ids that arrive apart get different ids; an event dated far ahead makes no later one late."""
    def ev(year, user, file, loaded=1):
        return {"event_name": "create_deal", "user_id": user, "account_id": "A", "event_timestamp": dt.datetime(year, 1, 5), "batch_id": 1, "source_file": file, "loaded_at": dt.datetime(2026, 2, loaded)}

    runs = [[ev(2026, "u1", "a"), ev(2026, "u1", "a"), ev(2030, "u2", "a")], [ev(2026, "u1", "b", 2), ev(2026, "u3", "b")], [ev(2026, "u1", "a"), ev(2026, "u4", "b")]]
    root = tempfile.mkdtemp(prefix="trailmark-stream-")
    lk = aliases(spark)
    for rows in runs:
        frame(spark, "product_events", rows).repartition(2).write.mode("append").parquet(f"{root}/landing")
        st.stream_clean_events(spark, f"{root}/landing", lk, f"{root}/clean", f"{root}/ckpt", max_files_per_trigger=1)
        st.stream_weekly_active_users(spark, f"{root}/landing", f"{root}/wau", f"{root}/ckpt-wau", max_files_per_trigger=1)
    full = frame(spark, "product_events", [row for rows in runs for row in rows])
    got = st.read_clean_stream(spark, f"{root}/clean")
    want = cl.clean_events(full, lk).select(*got.columns)
    assert got.select("event_id").distinct().count() == 7
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    weeks = st.read_weekly_active_users(spark, f"{root}/wau")
    assert sorted(weeks.collect()) == sorted(kp.weekly_active_users(full).select(*weeks.columns).collect())


def test_append_reads_csv_landing_files(spark):
    from trailmark.sources.sinks import write_table

    root = tempfile.mkdtemp(prefix="trailmark-stream-csv-")
    rows = [r for delivery in deliveries(spark) for r in delivery]
    full = frame(spark, "product_events", rows)
    for batch in (1, 2, 3):
        write_table(full.where(f"batch_id = {batch}"), f"{root}/landing", fmt="csv", mode="append", partition_by=["batch_id"])
        st.append_events(spark, f"{root}/landing", f"{root}/store", f"{root}/ckpt", fmt="csv")
    store = st.read_event_store(spark, f"{root}/store")
    assert store.exceptAll(full).count() == 0 and full.exceptAll(store).count() == 0
