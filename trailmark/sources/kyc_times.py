"""Parsing of the funnel exports' text times.

Exports write times as text. Accepted, after trimming: 'yyyy-MM-dd HH:mm:ss',
'yyyy-MM-ddTHH:mm:ss' and 'yyyy-MM-dd' (midnight). The parts are matched by a
strict pattern and assembled with ``try_make_timestamp_ntz``, so impossible
dates (30 February, hour 25) become null rather than rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.text import col_of

TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"


def parse_time(c: str | Column) -> Column:
    """Lenient parse: text outside the accepted forms gives null."""
    s = F.trim(col_of(c))
    ok = s.rlike(TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(s, TIME_PATTERN, i)

    def num(i: int, default: int = 0) -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p.cast("int"))

    made = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), num(4), num(5), num(6).cast("decimal(8,6)")
    )
    return F.when(ok, made)


def parse_time_strict(c: str | Column, label: str) -> Column:
    """As ``parse_time`` but the query fails on non-empty text that does not parse."""
    raw = col_of(c)
    parsed = parse_time(raw)
    bad = parsed.isNull() & raw.isNotNull() & (F.trim(raw) != "")
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {label}: "), raw))).otherwise(parsed)


def parse_kyc_times(sessions: DataFrame, users: DataFrame, strict: bool = False) -> DataFrame:
    """Sessions with parsed session_start and their user's signup time and date."""
    parse = (lambda c, n: parse_time_strict(c, n)) if strict else (lambda c, n: parse_time(c))
    u = users.select(F.col("user_id").alias("_uid"), parse("signup_time", "signup_time").alias("signup_time"))
    s = sessions.select("session_id", "user_id", parse("session_start", "session_start").alias("session_start"))
    return s.join(u, F.col("user_id") == F.col("_uid"), "left").select(
        "session_id", "user_id", "session_start", "signup_time", F.to_date("signup_time").alias("signup_date")
    )
