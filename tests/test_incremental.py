"""The incremental refresh equals a full rebuild, whatever came in which order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailmark.plans import refresh
from trailmark.plans.incremental import expired_versions, read_refreshed, refresh_changes
from trailmark.plans.publish import current_version, read_published
from trailmark.sources.schemas import DDL
from trailmark.sources.tables import Tables


class Staged(Tables):
    """Tables of a folder with some of them replaced."""

    def __init__(self, spark, folder, **other):
        super().__init__(spark, folder)
        self.other = other

    def get(self, name):
        return self.other[name] if name in self.other else super().get(name)

    def __getattr__(self, name):
        if name not in DDL:
            raise AttributeError(name)
        return self.get(name)


def rebuilt(spark, t: Tables, root: str) -> str:
    """All tables built at once by the full refresh."""
    refresh.publish_tables(spark, f"{root}/clean", refresh.clean_layer_steps(t))
    refresh.publish_tables(spark, f"{root}/marts", refresh.mart_steps(refresh.clean_inputs_from_published(spark, f"{root}/clean")))
    return root


def differing(spark, root: str, full: str) -> list[str]:
    layers = {"clean": refresh.CLEAN_TABLES, "marts": ("dim_account", "dim_user", "dim_geography", "fact_deals", "fact_events", "fact_account_activation")}
    wrong = []
    for layer, names in layers.items():
        for name in names:
            got, want = read_refreshed(spark, root, name), read_published(spark, f"{full}/{layer}", name)
            if got.exceptAll(want.select(*got.columns)).count() or want.exceptAll(got.select(*want.columns)).count():
                wrong.append(name)
    return wrong


def test_nights_add_up_to_a_full_rebuild(spark, sf0001, tmp_path):
    events = Tables(spark, sf0001).product_events
    high = events.agg(F.max("batch_id")).first()[0]
    half = F.pmod(F.xxhash64("event_timestamp"), F.lit(2)) == 0
    halved = events.where(F.col("batch_id") < high).groupBy("batch_id").agg(F.count_if(half).alias("n"), F.count_if(~half).alias("rest"))
    low = halved.where("n > 0 and rest > 0").agg(F.min("batch_id")).first()[0]
    root = str(tmp_path / "nightly")
    # The newest batch comes first, one batch comes with a part of its rows, and the rates change in the end.
    part = events.where((F.col("batch_id") == high) | (F.col("batch_id") == low) & half)
    refresh_changes(spark, Staged(spark, sf0001, product_events=part), root)
    refresh_changes(spark, Staged(spark, sf0001), root)
    rates = Tables(spark, sf0001).currency_rates.withColumn("rate_to_eur", F.expr("cast(rate_to_eur * 2 as decimal(12,6))"))
    last = Staged(spark, sf0001, currency_rates=rates)
    version = refresh_changes(spark, last, root)
    assert differing(spark, root, rebuilt(spark, last, str(tmp_path / "full"))) == []
    loads = {r.batch_id: r.load for r in read_published(spark, root, "event_batches").collect()}
    assert len(set(loads.values())) == 2 and [b for b, load in loads.items() if load == min(loads.values())] == [high]
    assert refresh_changes(spark, last, root) == version == current_version(spark, root)


def test_a_failed_night_changes_nothing_and_old_versions_expire(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = refresh_changes(spark, Staged(spark, sf0001), root)
    broken = Tables(spark, sf0001).deals.withColumn("status", F.raise_error(F.lit("unreadable")).cast("string")).withColumn("batch_id", F.col("batch_id") + 1)
    with pytest.raises(Exception, match="unreadable"):
        refresh_changes(spark, Staged(spark, sf0001, deals=broken), root)
    assert current_version(spark, root) == first
    second = refresh_changes(spark, Staged(spark, sf0001), root, dt.datetime(2026, 7, 2))
    later = dt.datetime(2100, 1, 1)
    assert second != first and expired_versions(spark, root, later, dt.timedelta(days=1)) == [f"{root}/{first}"]  # its event loads are still in use
    assert expired_versions(spark, root, dt.datetime(2000, 1, 1), dt.timedelta()) == []
