"""Funnel preparation: time features, bins, step order and the wide event table.

Funnel events are de-duplicated on ``event_id`` (rows sharing an id are copies
of one delivery), and steps and statuses are compared trimmed and lower-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.bands import (
    AGE_BANDS,
    AGE_BANDS_ALT,
    CAMERA_BANDS,
    FRAUD_BANDS,
    LATENCY_BANDS,
    UPLOAD_BANDS,
    preset,
)
from trailmark.functions.quantiles import exact_quantiles
from trailmark.sources.kyc_times import parse_time

# The ten onboarding steps in funnel order.
KYC_STEPS = (
    "start_kyc",
    "phone_verification",
    "personal_information",
    "document_upload",
    "document_validation",
    "selfie_capture",
    "face_match",
    "address_verification",
    "manual_review",
    "kyc_approved",
)
FINAL_STEP = "kyc_approved"
DOCUMENT_STEPS = ("document_upload", "document_validation")
TECHNICAL_STEPS = ("document_upload", "document_validation", "selfie_capture", "face_match")
PROCESS_STEPS = ("phone_verification", "personal_information", "address_verification")


def norm(c: str) -> Column:
    """Trimmed, lower-cased text of a column."""
    return F.lower(F.trim(F.col(c)))


def step_order(step: Column, steps: Sequence[str] = KYC_STEPS) -> Column:
    """1-based position of the step in the list, null when unknown."""
    pos = F.array_position(F.array(*[F.lit(s) for s in steps]), step)
    return F.when(pos > 0, pos.cast("int"))


def steps_frame(spark, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """The step list as (step, step_order) rows."""
    return spark.createDataFrame([(s, i + 1) for i, s in enumerate(steps)], "step string, step_order int")


def time_of_day(hour: Column) -> Column:
    """Morning [5,12), afternoon [12,17), evening [17,21) or night from an hour."""
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when((hour >= 5) & (hour < 12), "morning")
        .when((hour >= 12) & (hour < 17), "afternoon")
        .when((hour >= 17) & (hour < 21), "evening")
        .otherwise("night")
    )


def time_features(sessions: DataFrame) -> DataFrame:
    """Parsed start, weekday, hour and derived time of day of each session."""
    start = parse_time("session_start")
    return (
        sessions.select("session_id", start.alias("session_start"), "time_of_day")
        .withColumn("weekday", F.date_format("session_start", "EEEE"))
        .withColumn("hour", F.hour("session_start").cast("int"))
        .withColumn("derived_time_of_day", time_of_day(F.col("hour")))
        .select("session_id", "session_start", "weekday", "hour", "derived_time_of_day", "time_of_day")
    )


def user_buckets(users: DataFrame) -> DataFrame:
    """Age bands (default and later preset) and fraud-risk band of each user."""
    return users.select(
        "user_id",
        "age",
        preset(F.col("age"), AGE_BANDS).alias("age_band"),
        preset(F.col("age"), AGE_BANDS_ALT).alias("age_band_alt"),
        "fraud_risk_score",
        preset(F.col("fraud_risk_score"), FRAUD_BANDS).alias("fraud_band"),
    )


def connection_buckets(network: DataFrame, devices: DataFrame) -> DataFrame:
    """Latency and upload bands of each network row, with the camera band of the user's devices."""
    cams = devices.distinct().select(F.col("user_id").alias("_duid"), "camera_quality_score")
    return network.join(cams, F.col("user_id") == F.col("_duid"), "left").select(
        "user_id",
        "latency_ms",
        preset(F.col("latency_ms"), LATENCY_BANDS).alias("latency_band"),
        "upload_speed_mbps",
        preset(F.col("upload_speed_mbps"), UPLOAD_BANDS).alias("upload_band"),
        "camera_quality_score",
        preset(F.col("camera_quality_score"), CAMERA_BANDS).alias("camera_band"),
    )


def quartile_band(x: Column, edges: Column, labels: Sequence[str]) -> Column:
    """Right-closed band from three quartile edges; null values give null."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x <= edges[0], labels[0])
        .when(x <= edges[1], labels[1])
        .when(x <= edges[2], labels[2])
        .otherwise(labels[3])
    )


def quantile_buckets(network: DataFrame) -> DataFrame:
    """Quartile bands with data-driven edges.

    Edges are exact percentiles over distinct (user, value) pairs, attached to
    every network row as scalar subqueries computed once. Right-closed comparisons keep
    equal values in one band and give the lowest band when edges repeat.
    """
    qs = [0.25, 0.5, 0.75]
    pairs = (
        network.select(
            "user_id",
            F.stack(F.lit(2), F.lit("lat"), "latency_ms", F.lit("up"), "upload_speed_mbps").alias("_m", "_v"),
        )
        .where(F.col("_v").isNotNull())
        .distinct()
    )
    edges = exact_quantiles(pairs, ["_m"], "_v", qs)
    both = edges.agg(F.map_from_entries(F.collect_list(F.struct("_m", "quantiles")))).scalar()
    lat_q, up_q = F.try_element_at(both, F.lit("lat")), F.try_element_at(both, F.lit("up"))
    return (
        network.select(
            "user_id",
            "latency_ms",
            quartile_band(F.col("latency_ms"), lat_q, ("low", "mid_low", "mid_high", "high")).alias(
                "latency_quartile"
            ),
            "upload_speed_mbps",
            quartile_band(F.col("upload_speed_mbps"), up_q, ("slow", "mid_slow", "mid_fast", "fast")).alias(
                "upload_quartile"
            ),
        )
    )


def order_steps(events: DataFrame, steps: Sequence[str] = KYC_STEPS) -> DataFrame:
    """Normalised step, its position in the funnel (null when unknown) and normalised status of each event."""
    return events.select(
        "event_id",
        "user_id",
        norm("kyc_step").alias("kyc_step_clean"),
        step_order(norm("kyc_step"), steps).alias("step_order"),
        norm("status").alias("status_clean"),
    )


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id."""
    return events.dropDuplicates(["event_id"])


def funnel_events(events: DataFrame, steps: Sequence[str] = KYC_STEPS, unique: bool = True) -> DataFrame:
    """Events at known steps with normalised step, status and step_order.

    Rows sharing an event_id are copies. Counting needs one row per id;
    aggregates that copies cannot change (max, min, distinct users) pass
    ``unique=False`` and skip the de-duplication shuffle, leaving their own
    partially aggregated shuffle as the only one.
    """
    known = (
        events.withColumn("step", norm("kyc_step"))
        .withColumn("status", norm("status"))
        .withColumn("step_order", step_order(F.col("step"), steps))
        .where(F.col("step_order").isNotNull())
    )
    # Copies of an event are identical, so filtering before de-duplicating
    # keeps the same rows and shuffles only events at known steps.
    return unique_events(known) if unique else known


def enrich_events(
    events: DataFrame, sessions: DataFrame, users: DataFrame, devices: DataFrame, network: DataFrame
) -> DataFrame:
    """Events with session start, user, device and network attributes (left joins, null keys never match)."""
    e = unique_events(events).withColumn("step", norm("kyc_step"))
    s = sessions.select(
        F.col("session_id").alias("_sid"), F.col("user_id").alias("_suid"), parse_time("session_start").alias("session_start")
    )
    u = users.select(F.col("user_id").alias("_uuid"), "age", "country", "fraud_risk_score")
    d = devices.distinct().select(F.col("user_id").alias("_duid"), "device_type", "os", "camera_quality_score")
    n = network.distinct().select(F.col("user_id").alias("_nuid"), "network_type", "latency_ms", "upload_speed_mbps")
    out = (
        e.join(s, (F.col("session_id") == F.col("_sid")) & (F.col("user_id") == F.col("_suid")), "left")
        .join(u, F.col("user_id") == F.col("_uuid"), "left")
        .join(d, F.col("user_id") == F.col("_duid"), "left")
        .join(n, F.col("user_id") == F.col("_nuid"), "left")
    )
    return out.select(
        "event_id",
        "user_id",
        "session_id",
        "step",
        "status",
        "duration_seconds",
        "retry_count",
        "error_code",
        "session_start",
        "age",
        "country",
        "fraud_risk_score",
        "device_type",
        "os",
        "camera_quality_score",
        "network_type",
        "latency_ms",
        "upload_speed_mbps",
    )
