"""Jobs that keep state, run more than once on the same target; and inputs that grow past one partition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailmark.operators import funnel
from trailmark.plans import crm_jobs, kyc_jobs, refresh
from trailmark.plans.publish import read_published
from trailmark.sources.tables import Tables, read_source


def test_journeys_of_a_long_history_are_complete(spark):
    n = 60_000
    events = spark.range(n, numPartitions=12).select(
        (F.lit(n) - F.col("id")).alias("event_id"),
        F.lit("u").alias("user_id"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 7)).alias("session_id"),
        F.lit("phone_verification").alias("kyc_step"),
        F.lit("fail").alias("status"),
    )
    rows = funnel.user_journeys(events).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, n + 1))
    keys = [(r.session_id is None, r.session_id or "", r.event_id) for r in rows]
    assert keys == sorted(keys)


def test_rates_of_earlier_runs_stay(spark, sf0001, tmp_path):
    target = str(tmp_path / "rates")
    crm_jobs.roll_currency_rates_job(spark, sf0001, [("GBP", "1.171", dt.date(2027, 1, 1))], target)
    crm_jobs.roll_currency_rates_job(spark, sf0001, [("SEK", "0.09", dt.date(2027, 2, 1))], target)
    last = crm_jobs.roll_currency_rates_job(spark, sf0001, [("GBP", "1.18", dt.date(2027, 1, 1))], target)
    got = {(r.currency_code, float(r.rate_to_eur)) for r in last.filter("effective_from >= '2027-01-01'").collect()}
    assert got == {("GBP", 1.18), ("SEK", 0.09)}


def test_monitor_starts_and_continues_a_table(spark, sf0001, tmp_path):
    path = str(tmp_path / "monitor")
    first = crm_jobs.quality_monitor_job(spark, sf0001, path).count()
    assert first > 0 and crm_jobs.quality_monitor_job(spark, sf0001, path).count() == first


def test_inventory_sees_every_table(spark, tmp_path):
    for name in ("alpha", "beta"):
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [tuple(r) for r in kyc_jobs.table_inventory_job(spark, str(tmp_path), "%").orderBy("table_name").collect()] == [("alpha", 3, 1), ("beta", 3, 1)]
    assert kyc_jobs.table_inventory_job(spark, str(tmp_path), "z%").count() == 0


def test_seeds_are_written_after_a_crash(spark, sf0001, tmp_path):
    (tmp_path / "seed" / "dim_date").mkdir(parents=True)
    refresh.seed_once(spark, str(tmp_path), Tables(spark, sf0001))
    assert read_published(spark, str(tmp_path / "seed"), "dim_date").count() > 365


def test_both_spellings_of_the_test_flag(spark, tmp_path):
    # Made-up export rows; only the flag matters.
    names = read_source(spark, str(tmp_path), "product_events").columns
    rows = ["TRUE", "1", "false", "0", ""]
    lines = [",".join(names)] + [",".join(flag if c == "is_test_event" else "" if c != "event_id" else f"e{i}" for c in names) for i, flag in enumerate(rows)]
    (tmp_path / "events.csv").write_text("\n".join(lines))
    read = read_source(spark, str(tmp_path / "events.csv"), "product_events", "csv").orderBy("event_id")
    assert [r.is_test_event for r in read.collect()] == [1, 1, 0, 0, None]


@pytest.mark.parametrize(
    "log,job",
    [
        ("publish_log", lambda s, d, at: crm_jobs.roll_currency_rates_job(s, d, target=at)),
        ("publish_log", lambda s, d, at: crm_jobs.account_history_job(s, d, at)),
        ("publish_log", lambda s, d, at: refresh.refresh_marts_job(s, d, at)),
        ("clean/publish_log", lambda s, d, at: refresh.nightly_refresh_job(s, d, at)),
        ("monitor", lambda s, d, at: crm_jobs.quality_monitor_job(s, d, f"{at}/monitor")),
        ("log", lambda s, d, at: refresh.load_audit_log_job(s, d, f"{at}/log")),
        ("loads", lambda s, d, at: refresh.incremental_fact_events_job(s, d, target=at)),
    ],
)
def test_an_interrupted_first_write_is_no_obstacle(spark, sf0001, tmp_path, log, job):
    (tmp_path / log / "_temporary" / "0").mkdir(parents=True)
    assert job(spark, sf0001, str(tmp_path)).count() > 0
