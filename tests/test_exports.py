"""Import of CSV exports: faithful values, faulty files and repeated loads."""

from __future__ import annotations

import pytest

from tests.rows import ts
from trailmark.sources.exports import import_exports, read_import_log, read_imported
from trailmark.sources.schemas import DDL, schema

NAMES = [column.split()[0] for column in DDL["product_events"].split(", ")]


def export(folder, file: str, *rows: dict) -> None:
    lines = [",".join(NAMES)] + [",".join(r.get(n, "") for n in NAMES) for r in rows]
    folder.mkdir(exist_ok=True, parents=True)
    (folder / file).write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.fixture
def place(tmp_path):
    return tmp_path / "ex ports+", str(tmp_path / "table")


def row(event_id: str, **more: str) -> dict:
    return {"event_id": event_id, "batch_id": "7", "loaded_at": "2026-01-02 03:04:05", **more}


def status(spark, target) -> list[tuple]:
    return [(r.file, r.rows_loaded, r.load_status) for r in read_import_log(spark, target).orderBy("load", "file").collect()]


def test_values_come_back_unchanged(spark, place):
    folder, target = place
    odd = '"a, ""b""\nc "'
    export(folder, "one.csv", row(odd, event_name=" Å ", user_id='""', event_timestamp="2026-01-01 00:00:00.123456", is_test_event="TRUE"), row("2", is_test_event=" false"))
    export(folder, "two.csv", row("3", is_test_event="1"), row("3", is_test_event="1"), row("4"))
    import_exports(spark, str(folder), target)
    got = read_imported(spark, target)
    assert got.schema == schema("product_events")
    rows = sorted(got.collect(), key=lambda r: r.event_id)
    assert [(r.event_id, r.is_test_event) for r in rows] == [("2", 0), ("3", 1), ("3", 1), ("4", None), ('a, "b"\nc ', 1)]
    assert (rows[-1].event_name, rows[-1].user_id, rows[-1].event_timestamp) == (" Å ", None, ts("2026-01-01 00:00:00.123456"))


def test_a_faulty_file_adds_nothing_and_stops_no_other(spark, place):
    folder, target = place
    export(folder / "day=1", "part.csv", row("1"))
    export(folder / "day=2", "part.csv", row("2"), row("3", event_timestamp="yesterday"))
    export(folder / "day=3", "part.csv", row("4", is_test_event="perhaps"))
    export(folder / "day=4", "part.csv")
    import_exports(spark, str(folder), target, user="loader")
    assert [r.event_id for r in read_imported(spark, target).collect()] == ["1"]
    assert status(spark, target) == [("day=1/part.csv", 1, "SUCCESS"), ("day=2/part.csv", 0, "FAILED"), ("day=3/part.csv", 0, "FAILED"), ("day=4/part.csv", 0, "SUCCESS")]
    log = {r.file: r for r in read_import_log(spark, target).collect()}
    assert "yesterday" in log["day=2/part.csv"].error_message and "perhaps" in log["day=3/part.csv"].error_message
    assert log["day=1/part.csv"].error_message is None and log["day=1/part.csv"].loaded_by == "loader"
    assert log["day=1/part.csv"].load_started_at <= log["day=1/part.csv"].load_completed_at


def test_a_file_that_comes_again_replaces_its_rows_if_it_loads(spark, place):
    folder, target = place
    export(folder, "a.csv", row("1"), row("2"))
    export(folder, "b.csv", row("3"))
    import_exports(spark, str(folder), target)
    export(folder, "a.csv", row("9"))
    export(folder, "b.csv", row("8", loaded_at="never"))
    import_exports(spark, str(folder), target, files=["a.csv", "b.csv"])
    assert sorted(r.event_id for r in read_imported(spark, target).collect()) == ["3", "9"]
    export(folder, "a.csv")
    import_exports(spark, str(folder), target, files=["a.csv"])
    assert [r.event_id for r in read_imported(spark, target).collect()] == ["3"]
    assert len(status(spark, target)) == 5
