"""Declared schemas of the raw inputs.

Reading with a declared schema keeps types stable whatever the files say and
lets Spark skip schema inference. Timestamps are wall-clock times without a
time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

LINEAGE = "batch_id bigint, loaded_at timestamp_ntz, source_file string"

DDL = {
    "geography": "country_code string, country_name string, region string, market string, currency string, "
    "sales_region string, " + LINEAGE,
    "currency_rates": "currency_code string, rate_to_eur decimal(12,6), effective_from date, effective_to date, "
    "notes string",
    "event_aliases": "raw_event_name string, canonical_name string, feature_category string, is_core_event int",
    "accounts": "account_id string, account_name string, country_code string, city string, industry string, "
    "employee_band string, segment string, created_at timestamp_ntz, trial_start_date timestamp_ntz, "
    "trial_end_date timestamp_ntz, account_status string, acquisition_channel string, " + LINEAGE,
    "crm_users": "user_id string, account_id string, full_name string, email string, job_role string, "
    "user_status string, created_at timestamp_ntz, last_seen_at timestamp_ntz, timezone string, locale string, "
    "is_admin int, " + LINEAGE,
    "deals": "deal_id string, account_id string, owner_user_id string, pipeline_id string, "
    "current_stage_id string, status string, created_at timestamp_ntz, closed_at timestamp_ntz, "
    "last_stage_changed_at timestamp_ntz, amount decimal(18,4), currency string, country_code string, "
    "source_system string, " + LINEAGE,
    "product_events": "event_id string, event_name string, user_id string, account_id string, deal_id string, "
    "event_timestamp timestamp_ntz, ingested_at timestamp_ntz, event_date timestamp_ntz, platform string, "
    "device_type string, app_version string, country_code string, is_test_event int, source_system string, "
    + LINEAGE,
    "deal_stage_history": "deal_id string, stage_id string, changed_at timestamp_ntz",
    "account_status_history": "account_id string, status string, changed_at timestamp_ntz",
    "kyc_users": "user_id string, signup_time string, age int, country string, acquisition_source string, "
    "fraud_risk_score double",
    "kyc_devices": "user_id string, device_type string, os string, device_model string, camera_quality_score int",
    "kyc_network": "user_id string, network_type string, latency_ms double, packet_loss double, "
    "upload_speed_mbps double",
    "kyc_sessions": "session_id string, user_id string, session_start string, time_of_day string",
    "kyc_events": "event_id bigint, user_id string, session_id string, kyc_step string, status string, "
    "duration_seconds int, retry_count int, error_code string",
}

CRM_SNAPSHOTS = ("accounts", "crm_users", "deals")
STAGED_TABLES = ("geography", "accounts", "crm_users", "deals", "product_events")
KYC_TABLES = ("kyc_users", "kyc_devices", "kyc_network", "kyc_sessions", "kyc_events")


def schema(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(DDL[name])
