"""Staging reruns, the load log, atomic publishing and the incremental event fact."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.rows import aliases, frame, ts
from trailmark.operators import clean as cl
from trailmark.operators import marts as dm
from trailmark.plans.publish import RefreshError, append_new_keys, current_version, publish, read_published, replace_table
from trailmark.plans.refresh import load_fact_batches, read_fact_batches
from trailmark.sources.staging import append_load_log, read_staged, stage_extract


def scratch() -> str:
    return tempfile.mkdtemp(prefix="trailmark-io-")


def test_stage_rerun_replaces_only_its_batch(spark):
    root = scratch()
    first = frame(
        spark,
        "accounts",
        [
            {"account_id": "A", "batch_id": 1, "account_name": "old"},
            {"account_id": "B", "batch_id": 2, "account_name": "b"},
            {"account_id": "Q", "batch_id": None},
            {"account_id": "R", "loaded_at": None, "batch_id": 2},
        ],
    )
    stage_extract(first, f"{root}/accounts", f"{root}/quarantine")
    rerun = frame(spark, "accounts", [{"account_id": "B", "batch_id": 2, "account_name": "b2"}, {"account_id": "C", "batch_id": 2}])
    stage_extract(rerun, f"{root}/accounts", f"{root}/quarantine")
    staged = {(r.batch_id, r.account_id): r.account_name for r in read_staged(spark, f"{root}/accounts", "accounts").collect()}
    assert staged == {(1, "A"): "old", (2, "B"): "b2", (2, "C"): None}
    reasons = {r.account_id: r.quarantine_reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert reasons == {"Q": "missing batch_id", "R": "missing loaded_at"}


def test_load_log_rerun_adds_nothing(spark):
    path = f"{scratch()}/log"
    acc = frame(spark, "accounts", [{"account_id": "A", "source_file": "a.csv"}, {"account_id": "B", "source_file": None}, {"account_id": "C", "source_file": None}])
    append_load_log(spark, {"accounts": acc}, path, exists=False)
    append_load_log(spark, {"accounts": acc}, path, exists=True)
    rows = spark.read.parquet(path).collect()
    assert sorted((r.source_file or "", r.rows_loaded) for r in rows) == [("", 2), ("a.csv", 1)]
    assert {r.load_status for r in rows} == {"SUCCESS"}


def test_publish_is_all_or_nothing(spark):
    root = scratch()
    ok = publish(spark, root, [("t", lambda: spark.range(3))])
    assert current_version(spark, root) == ok

    def broken():
        raise ValueError("bad input")

    with pytest.raises(RefreshError, match="'second'"):
        publish(spark, root, [("first", lambda: spark.range(1)), ("second", broken)])
    assert current_version(spark, root) == ok
    assert read_published(spark, root, "t").count() == 3


def ev(batch, **kw):
    base = {"batch_id": batch, "loaded_at": dt.datetime(2026, 1, batch + 1, 3), "is_test_event": 0, "event_name": "login", "event_timestamp": ts("2026-01-01 10:00:00")}
    base.update(kw)
    return base


def test_incremental_fact_reload_is_idempotent(spark):
    rows = [ev(1, event_id="E1"), ev(1), ev(1), ev(2, event_id="E2"), ev(2, event_id="E2"), ev(3, is_test_event=1, event_id="T")]
    events = frame(spark, "product_events", rows)
    target = f"{scratch()}/fact"
    load_fact_batches(events, aliases(spark), target, [1])
    load_fact_batches(events, aliases(spark), target, [2, 3])
    load_fact_batches(events, aliases(spark), target, [1])
    got = read_fact_batches(spark, target)
    full = dm.facts_from_clean(cl.clean_events(events, aliases(spark))).select(*got.columns)
    assert got.count() == 5
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert got.schema["batch_id"].dataType.simpleString() == "bigint"


def test_reloaded_batches_replace_their_rows_and_keep_ids(spark, monkeypatch):
    target, lk = f"{scratch()}/fact", aliases(spark)

    def load(rows, batches=None):
        load_fact_batches(frame(spark, "product_events", rows), lk, target, batches)
        return sorted((r.batch_id, r.event_id) for r in read_fact_batches(spark, target).collect())

    before = load([ev(1), ev(1), ev(2)])
    later = dt.datetime(2026, 5, 1)
    assert load([ev(1, loaded_at=later, source_file="again"), ev(1)], [1]) == before
    only_two = [row for row in before if row[0] == 2]
    assert load([ev(1, is_test_event=1)], [1]) == only_two

    # A load that stops before it is logged leaves the earlier rows in place.
    with monkeypatch.context() as m:
        m.setattr("pyspark.sql.DataFrame.coalesce", lambda *_: 1 / 0)
        m.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_fact_batches(frame(spark, "product_events", [ev(2, event_id="new")]), lk, target, [2])
    assert sorted((r.batch_id, r.event_id) for r in read_fact_batches(spark, target).collect()) == only_two


def test_replace_table_keeps_order_and_types(spark):
    root = scratch()
    df = spark.createDataFrame([(202601, "a", 1.5), (202602, "b", None)], "m int, k string, v double")
    back = replace_table(df, root, "t", ["m"])
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    again = replace_table(df.where("m = 202601"), root, "t", ["m"])
    assert again.count() == 1 and read_published(spark, root, "t").count() == 1


def test_monitor_append_skips_known_batches(spark):
    path = f"{scratch()}/monitor"
    first = spark.createDataFrame([(1, 10), (2, 20)], "batch_id bigint, rows bigint")
    append_new_keys(first, path, ["batch_id"], exists=False)
    both = spark.createDataFrame([(1, 99), (2, 20), (3, 30)], "batch_id bigint, rows bigint")
    out = append_new_keys(both, path, ["batch_id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10), (2, 20), (3, 30)]


def test_csv_export_reads_with_declared_types(spark):
    import os

    folder = scratch()
    # A made-up two-row export with a quoted header, an empty field for null and CRLF line ends.
    text = '"user_id","signup_time","age","country","acquisition_source","fraud_risk_score"\r\nu1,2026-01-02 03:04:05,31,IN,ads,0.25\r\nu2,,,NG,,\r\n'
    with open(os.path.join(folder, "kyc_users.csv"), "w", newline="") as fh:
        fh.write(text)
    from trailmark.sources.tables import read_source

    df = read_source(spark, os.path.join(folder, "kyc_users.csv"), "kyc_users", fmt="csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string", "int", "string", "string", "double"]
    rows = {r.user_id: r for r in df.collect()}
    assert rows["u1"].age == 31 and rows["u1"].fraud_risk_score == 0.25
    assert rows["u2"].signup_time is None and rows["u2"].age is None


def test_lineage_stamp(spark):
    from trailmark.sources.staging import stamp_lineage

    df = stamp_lineage(spark.createDataFrame([("A",)], "account_id string"), 20260701, "crm/a.csv", dt.datetime(2026, 7, 1, 3))
    row = df.first()
    assert (row.batch_id, row.source_file, row.loaded_at) == (20260701, "crm/a.csv", dt.datetime(2026, 7, 1, 3))
    assert df.schema["loaded_at"].dataType.simpleString() == "timestamp_ntz"


def test_csv_export_round_trip(spark):
    from trailmark.sources.sinks import write_table
    from trailmark.sources.tables import read_source

    users = frame(spark, "kyc_users", [{"user_id": "u1", "age": 30, "fraud_risk_score": 0.5}, {"user_id": "u2", "country": "IN"}])
    path = f"{scratch()}/export"
    write_table(users, path, fmt="csv")
    back = read_source(spark, path, "kyc_users", fmt="csv")
    assert sorted(back.collect()) == sorted(users.collect())
    with pytest.raises(ValueError):
        write_table(users, path, fmt="xml")
