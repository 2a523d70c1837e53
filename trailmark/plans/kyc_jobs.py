"""Onboarding funnel jobs over a folder holding the five funnel exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import approx as apx
from trailmark.operators import distributions as ds
from trailmark.operators import features as fe
from trailmark.operators import friction as rc
from trailmark.operators import funnel as fn
from trailmark.operators import quality as dq
from trailmark.operators import segments as sg
from trailmark.sources.kyc_times import parse_kyc_times
from trailmark.plans.publish import replace_table
from trailmark.session import new_work_dir
from trailmark.sources.folders import table_names
from trailmark.sources.schemas import KYC_TABLES
from trailmark.sources.tables import Tables


def parse_kyc_times_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Parsed session starts with the user signup time and date."""
    t = Tables(spark, tables_dir)
    return parse_kyc_times(t.kyc_sessions, t.kyc_users, strict=strict)


def time_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and derived time of day of each session start."""
    return fe.time_features(Tables(spark, tables_dir).kyc_sessions)


def user_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and fraud-risk bands of each user."""
    return fe.user_buckets(Tables(spark, tables_dir).kyc_users)


def connection_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency, upload and camera bands of each network row."""
    t = Tables(spark, tables_dir)
    return fe.connection_buckets(t.kyc_network, t.kyc_devices)


def quantile_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-driven quartile bands of latency and upload speed."""
    return fe.quantile_buckets(Tables(spark, tables_dir).kyc_network)


def order_steps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel position of every event step."""
    return fe.order_steps(Tables(spark, tables_dir).kyc_events)


def enrich_kyc_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide funnel event table with session, user, device and network attributes."""
    t = Tables(spark, tables_dir)
    return fe.enrich_events(t.kyc_events, t.kyc_sessions, t.kyc_users, t.kyc_devices, t.kyc_network)


def funnel_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users reaching each funnel step."""
    return fn.funnel_reach(Tables(spark, tables_dir).kyc_events)


def user_step_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached, succeeded, failed and abandoned flags per user and step."""
    return fn.user_step_flags(Tables(spark, tables_dir).kyc_events)


def funnel_steps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per step and outcome."""
    return fn.funnel_steps(Tables(spark, tables_dir).kyc_events)


def funnel_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel outcome counts in long form."""
    return fn.funnel_long(funnel_steps_job(spark, tables_dir))


def funnel_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach and success over all registered users, drop-off and users lost."""
    t = Tables(spark, tables_dir)
    return fn.funnel_rates(fn.funnel_steps(t.kyc_events), t.kyc_users)


def funnel_conditional_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach from the first step and success given reach."""
    return fn.funnel_conditional_rates(funnel_steps_job(spark, tables_dir))


def step_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reaching the next step over users succeeding at this one."""
    return fn.step_conversion(funnel_steps_job(spark, tables_dir))


def step_bypassers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reaching a step without succeeding at the one before."""
    return fn.step_bypassers(Tables(spark, tables_dir).kyc_events)


def user_journeys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered event history of sample bypassers."""
    return fn.user_journeys(Tables(spark, tables_dir).kyc_events)


def last_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last funnel event by event order and by session start."""
    t = Tables(spark, tables_dir)
    return fn.last_event(t.kyc_events, t.kyc_sessions).select(
        "user_id",
        "last_event_id",
        "last_step",
        "last_status",
        "approved",
        "drop_step",
        "session_last_event_id",
        "session_last_step",
    )


def last_step_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unapproved users by the step where their journey ended."""
    t = Tables(spark, tables_dir)
    return fn.last_step_distribution(fn.last_event(t.kyc_events), t.kyc_users)


def funnel_drop_steps_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Where users leave the funnel: users stopping at each step over users reaching it.

    The funnel export is read with its declared schema; the drop-step table is
    written (replacing the published one) and returned as written.
    """
    ev = Tables(spark, tables_dir).kyc_events
    out = fn.drop_steps(fn.last_event(ev), fn.funnel_steps(ev))
    return replace_table(out, target or new_work_dir(spark, "funnel-drop-steps"), "funnel_drop_steps")


def outcome_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed, failed and abandoned users as shares of all registered users."""
    t = Tables(spark, tables_dir)
    return fn.outcome_summary(fn.last_event(t.kyc_events), t.kyc_users)


def step_status_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step, users with each status over the sum of the status counts."""
    return fn.step_status_rates(fn.user_step_flags(Tables(spark, tables_dir).kyc_events))


def approval_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved users over users with funnel events."""
    return fn.approval_summary(fn.last_event(Tables(spark, tables_dir).kyc_events))


def top_drop_offs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps with the largest drop-off by two measures."""
    t = Tables(spark, tables_dir)
    steps = fn.funnel_steps(t.kyc_events)
    return fn.top_drop_offs(fn.funnel_rates(steps, t.kyc_users), fn.drop_steps(fn.last_event(t.kyc_events), steps)).drop(
        "step_order"
    ).select("list_name", "rank", "step", "value")


def verification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and seconds spent up to each first approval."""
    return fn.verification_metrics(Tables(spark, tables_dir).kyc_events)


def retry_rate_by_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of retried events per step."""
    return fn.retry_rate_by_step(Tables(spark, tables_dir).kyc_events)


def document_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error codes of failed document-step events."""
    return rc.document_errors(Tables(spark, tables_dir).kyc_events)


def document_friction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries and durations at the document steps."""
    return rc.document_friction(Tables(spark, tables_dir).kyc_events)


def technical_friction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate of technical steps by network, camera, latency and upload band."""
    t = Tables(spark, tables_dir)
    return rc.technical_friction(t.kyc_events, t.kyc_devices, t.kyc_network)


def process_friction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations and abandonment at the form-filling steps."""
    return rc.process_friction(Tables(spark, tables_dir).kyc_events)


def session_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each session by its longest event and by summed durations."""
    t = Tables(spark, tables_dir)
    return rc.session_durations(t.kyc_sessions, t.kyc_events)


def duration_by_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-session length of completed against dropped users."""
    t = Tables(spark, tables_dir)
    return rc.duration_by_outcome(fn.last_event(t.kyc_events), rc.session_durations(t.kyc_sessions, t.kyc_events))


def success_by_time_of_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event success rate by derived time of day."""
    t = Tables(spark, tables_dir)
    return rc.success_by_time_of_day(t.kyc_events, t.kyc_sessions)


def friction_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline document, technical and process friction rates."""
    return rc.friction_summary(Tables(spark, tables_dir).kyc_events)


def completion_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion by country, age band and acquisition source."""
    t = Tables(spark, tables_dir)
    return sg.completion_by_segment(t.kyc_users, fn.last_event(t.kyc_events))


def completion_by_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion by device type, OS and camera band."""
    t = Tables(spark, tables_dir)
    return sg.completion_by_device(t.kyc_devices, fn.last_event(t.kyc_events))


def completion_by_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion by network type, latency and upload band."""
    t = Tables(spark, tables_dir)
    return sg.completion_by_network(t.kyc_network, fn.last_event(t.kyc_events))


def completion_by_fraud_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion by fraud-risk band."""
    t = Tables(spark, tables_dir)
    return sg.completion_by_fraud_risk(t.kyc_users, fn.last_event(t.kyc_events))


def worst_segments_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k segments with the lowest completion rates."""
    t = Tables(spark, tables_dir)
    last = fn.last_event(t.kyc_events)
    return sg.worst_segments(
        sg.completion_by_segment(t.kyc_users, last),
        sg.completion_by_device(t.kyc_devices, last),
        sg.completion_by_network(t.kyc_network, last),
        sg.completion_by_fraud_risk(t.kyc_users, last),
        k,
    )


def drop_rate_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rate per network type and technical step."""
    t = Tables(spark, tables_dir)
    return sg.drop_rate_by_segment(fn.last_event(t.kyc_events), fn.user_step_flags(t.kyc_events), t.kyc_network)


def approval_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate of users with events by segment, highest first."""
    t = Tables(spark, tables_dir)
    return sg.approval_by_segment(fn.last_event(t.kyc_events), t.kyc_users, t.kyc_devices, t.kyc_network)


def segment_significance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z test of each segment against the rest."""
    t = Tables(spark, tables_dir)
    return sg.segment_significance(sg.completion_by_segment(t.kyc_users, fn.last_event(t.kyc_events)))


def frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of the main categorical funnel columns."""
    t = Tables(spark, tables_dir)
    return ds.frequencies(
        {
            "kyc_users": (t.kyc_users, ["country", "acquisition_source"]),
            "kyc_devices": (t.kyc_devices, ["device_type", "os"]),
            "kyc_network": (t.kyc_network, ["network_type"]),
            "kyc_events": (t.kyc_events, ["status", "kyc_step", "error_code", "retry_count"]),
        }
    )


def histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms of event duration and network latency."""
    t = Tables(spark, tables_dir)
    return ds.histogram(t.kyc_events, "duration_seconds", 40).unionByName(ds.histogram(t.kyc_network, "latency_ms", 50))


def grouped_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network measures weighted by funnel events: events are counted per user before the join."""
    t = Tables(spark, tables_dir)
    per_user = fe.unique_events(t.kyc_events).groupBy("user_id").agg(F.count(F.lit(1)).alias("_events"))
    rows = per_user.join(t.kyc_network, "user_id")
    return ds.grouped_distribution(rows, "network_type", ["latency_ms", "packet_loss", "upload_speed_mbps"], weight="_events")


def status_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-by-status event counts and shares."""
    return ds.status_mix(Tables(spark, tables_dir).kyc_events)


def loss_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and abandoned events per step."""
    return ds.loss_counts(Tables(spark, tables_dir).kyc_events)


def errors_by_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-code counts of failed events per step."""
    return ds.errors_by_step(Tables(spark, tables_dir).kyc_events)


def audit_table_job(spark: SparkSession, tables_dir: str, table: str = "kyc_events") -> DataFrame:
    """Column-by-column audit of a raw table (the funnel events by default)."""
    return dq.audit_table(Tables(spark, tables_dir).get(table))


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the network measures per network type."""
    return dq.describe_numeric(Tables(spark, tables_dir).kyc_network, ["latency_ms", "packet_loss", "upload_speed_mbps"], "network_type")


def column_profile_job(spark: SparkSession, tables_dir: str, table: str = "product_events", k: int = 15) -> DataFrame:
    """The most-missing columns of a table (the event log by default)."""
    return dq.column_profile(Tables(spark, tables_dir).get(table), k)


def kyc_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five funnel tables of a folder, by name."""
    t = Tables(spark, tables_dir)
    return {name: t.get(name) for name in KYC_TABLES}


def key_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user keys per funnel table and in all of them."""
    return dq.key_coverage(kyc_tables(spark, tables_dir))


def orphan_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referential checks between the funnel tables."""
    t = Tables(spark, tables_dir)
    return dq.orphan_keys(t.kyc_users, t.kyc_sessions, t.kyc_events)


def restrict_to_core_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network rows of users registered and with funnel events."""
    t = Tables(spark, tables_dir)
    return dq.restrict_to_keys(t.kyc_network, dq.core_users(t.kyc_users, t.kyc_events))


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations of the warehouse and funnel tables."""
    t = Tables(spark, tables_dir)
    return dq.constraint_violations(t.accounts, t.crm_users, t.deals, t.product_events, t.kyc_users, t.kyc_sessions, t.kyc_events)


def table_inventory_job(spark: SparkSession, tables_dir: str, pattern: str = "kyc_%") -> DataFrame:
    """Row and column counts of all tables in the folder whose names match the pattern."""
    t = Tables(spark, tables_dir)
    names = [name for name in table_names(spark, tables_dir) if dq.like_match(name, pattern)]
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    return dq.table_inventory({name: t.get(name) for name in names}, pattern)


def approx_duration_quartiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quartiles per step, for very large tables."""
    return apx.approx_duration_quartiles(Tables(spark, tables_dir).kyc_events)


def user_step_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with reached and succeeded flags for every step."""
    return fn.user_step_matrix(fn.user_step_flags(Tables(spark, tables_dir).kyc_events))


def last_step_distribution_by_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where unapproved journeys end when the last event is taken by session start, not event order."""
    t = Tables(spark, tables_dir)
    return fn.last_step_distribution(fn.last_event(t.kyc_events, t.kyc_sessions), t.kyc_users, step_col="session_last_step")


def session_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes that users really take through onboarding."""
    return fn.session_paths(Tables(spark, tables_dir).kyc_events)


def improvement_priorities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which onboarding step to improve first, by the approvals it would bring."""
    return fn.improvement_priorities(Tables(spark, tables_dir).kyc_events)
