"""Builders of small input tables with the declared schemas; unspecified columns are null."""

from __future__ import annotations

import datetime as dt

from trailmark.sources.schemas import schema

LOADED = dt.datetime(2026, 7, 1, 3, 0, 0)


def frame(spark, name: str, rows: list[dict], defaults: dict | None = None):
    s = schema(name)
    base = dict(defaults or {})
    if "batch_id" in s.fieldNames():
        base.setdefault("batch_id", 20260630)
        base.setdefault("loaded_at", LOADED)
    data = [tuple({**base, **r}.get(f) for f in s.fieldNames()) for r in rows]
    return spark.createDataFrame(data, s)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ALIASES = [
    # The alias lookup: raw spelling, canonical name, category, core flag.
    ("login", "login", "Authentication", 0),
    ("user_login", "login", "Authentication", 0),
    ("Login", "login", "Authentication", 0),
    ("create_deal", "create_deal", "Pipeline Management", 1),
    ("Create_Deal", "create_deal", "Pipeline Management", 1),
    ("log_activity", "log_activity", "Activity Logging", 1),
    ("move_deal_stage", "move_deal_stage", "Pipeline Management", 1),
    ("enable_automation", "enable_automation", "Workflow Automation", 1),
    ("view_dashboard", "view_dashboard", "Reporting", 0),
    ("invite_user", "invite_user", "Collaboration", 0),
]


def aliases(spark):
    return spark.createDataFrame(ALIASES, schema("event_aliases"))
