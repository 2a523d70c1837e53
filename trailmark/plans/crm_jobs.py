"""CRM warehouse jobs over a folder of staged loads and lookups.

``as_of`` replaces the wall clock everywhere, so reruns give the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.dates import DEFAULT_AS_OF
from trailmark.operators import activation as ac
from trailmark.operators import approx as apx
from trailmark.operators import churn_signals as cs
from trailmark.operators import clean as cl
from trailmark.operators import history as hs
from trailmark.operators import marts as dm
from trailmark.operators import metrics as kp
from trailmark.operators import quality as dq
from trailmark.operators import revenue as rv
from trailmark.operators import scorecard as sc
from trailmark.plans.publish import Publication, append_new_keys, current_version, publish, read_published, replace_table
from trailmark.session import new_work_dir
from trailmark.sources.folders import path_exists
from trailmark.sources.tables import Tables

DEFAULT_RATE_UPDATES = (("GBP", "1.171000", dt.date(2026, 7, 1)), ("USD", "0.921000", dt.date(2026, 7, 1)))


def latest_snapshot_job(spark: SparkSession, tables_dir: str, table: str = "accounts") -> DataFrame:
    """Rows of the highest batch of a full-reload snapshot (accounts by default)."""
    return cl.latest_batch(Tables(spark, tables_dir).get(table))


def clean_geography_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed country lookup: one newest row per upper-cased code."""
    return cl.clean_geography(Tables(spark, tables_dir).geography)


def clean_accounts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current accounts cleaned, with quality flags, age and trial length."""
    t = Tables(spark, tables_dir)
    return cl.clean_accounts(t.accounts, t.geography, as_of)


def clean_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current CRM users cleaned, with role default and orphan, never-seen and unmapped flags."""
    t = Tables(spark, tables_dir)
    return cl.clean_users(t.crm_users, t.accounts)


def user_recency_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days since each current user was last seen and the recency band."""
    return cl.user_recency(Tables(spark, tables_dir).crm_users, as_of)


def convert_deal_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current deal amounts in EUR at each currency's open rate."""
    t = Tables(spark, tables_dir)
    return cl.convert_currency(t.deals, t.currency_rates)


def clean_deals_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current deals cleaned, with EUR value, date parts, durations and flags."""
    t = Tables(spark, tables_dir)
    return cl.clean_deals(t.deals, t.currency_rates, t.accounts, as_of)


def canonicalize_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical event names, categories and core flags by exact alias match."""
    t = Tables(spark, tables_dir)
    return cl.canonicalize_events(t.product_events, t.event_aliases)


def drop_test_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log without test traffic."""
    return cl.drop_test_events(Tables(spark, tables_dir).product_events)


def fill_event_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with stable surrogate ids where the raw id is missing."""
    return cl.fill_event_ids(Tables(spark, tables_dir).product_events).select(
        "event_id", "id_filled", "event_name", "user_id", "account_id", "event_timestamp", "batch_id"
    )


def clean_events_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean the event log and replace the clean event table, partitioned by event month."""
    t = Tables(spark, tables_dir)
    out = cl.clean_events(t.product_events, t.event_aliases)
    return replace_table(out, target or new_work_dir(spark, "clean-events"), "clean_events", ["event_year_month"])


def rate_updates_frame(spark: SparkSession, updates=DEFAULT_RATE_UPDATES) -> DataFrame:
    """Rate updates as a frame of (currency_code, rate_to_eur, effective_from)."""
    return spark.createDataFrame(
        [(c, r, d) for c, r, d in updates], "currency_code string, rate_to_eur string, effective_from date"
    ).select("currency_code", F.col("rate_to_eur").cast("decimal(12,6)").alias("rate_to_eur"), "effective_from")


def roll_currency_rates_job(
    spark: SparkSession, tables_dir: str, updates=DEFAULT_RATE_UPDATES, target: str | None = None
) -> DataFrame:
    """Merge rate updates into the history and replace the rate table atomically; reruns change nothing.

    The history is the table last published under ``target``, or the raw one before the first run.
    """
    published = target is not None and current_version(spark, target) is not None
    history = read_published(spark, target, "currency_rates") if published else Tables(spark, tables_dir).currency_rates
    out = cl.roll_rates(history, rate_updates_frame(spark, updates))
    return replace_table(out, target or new_work_dir(spark, "currency-rates"), "currency_rates")


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed calendar, widened to whole years covering every fact date."""
    t = Tables(spark, tables_dir)
    return dm.dim_date(spark, cover=dm.fact_date_cover(t.product_events, t.deals))


def rolling_calendar_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Report calendar from two years before to one year after the reference date."""
    return dm.rolling_calendar(spark, as_of, events=Tables(spark, tables_dir).product_events)


def period_flags_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Rolling-period and to-date flags of each non-test event date."""
    return dm.period_flags(Tables(spark, tables_dir).product_events, as_of)


def dim_geography_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography dimension with the unknown-country row."""
    return dm.dim_geography(Tables(spark, tables_dir).geography)


def dim_account_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account dimension with geography, churn, trial and cohort attributes."""
    t = Tables(spark, tables_dir)
    return dm.dim_account(t.accounts, t.geography, as_of)


def dim_user_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """User dimension with the account's segment, channel, country and region."""
    t = Tables(spark, tables_dir)
    return dm.dim_user(t.crm_users, t.accounts, t.geography, as_of)


def dim_event_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type dimension from the alias lookup."""
    return dm.dim_event_type(Tables(spark, tables_dir).event_aliases)


def fact_deals_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Build the deal fact and replace the published table."""
    t = Tables(spark, tables_dir)
    out = dm.fact_deals(t.deals, t.currency_rates, t.accounts, as_of)
    return replace_table(out, target or new_work_dir(spark, "fact-deals"), "fact_deals")


def fact_events_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the event fact and replace the published table, partitioned by event month."""
    t = Tables(spark, tables_dir)
    out = dm.fact_events(t.product_events, t.event_aliases)
    return replace_table(out, target or new_work_dir(spark, "fact-events"), "fact_events", ["event_year_month"])


def events_by_dimensions_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Event counts by month, region, segment and feature category."""
    t = Tables(spark, tables_dir)
    facts = dm.facts_from_clean(cl.conform_events(cl.drop_test_events(t.product_events), t.event_aliases))
    return dm.events_by_dimensions(
        facts,
        dm.dim_account(t.accounts, t.geography, as_of),
        dm.dim_event_type(t.event_aliases),
    )


def one_row_per_account(df: DataFrame) -> None:
    """Fails when an account has more than one row."""
    if df.groupBy("account_id").count().where("count > 1").limit(1).count():
        raise ValueError("more than one row for an account")


class AccountInputs:
    """The per-account summaries shared by the activation jobs, built lazily once."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.t = Tables(spark, tables_dir)
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def events(self) -> DataFrame:
        return self._get("events", lambda: ac.account_events(self.t.product_events, self.t.event_aliases))

    @property
    def milestones(self) -> DataFrame:
        return self._get("milestones", lambda: ac.event_milestones(self.events))

    @property
    def active(self) -> DataFrame:
        return self._get("active", lambda: ac.active_users(self.t.product_events, self.as_of))

    @property
    def deals(self) -> DataFrame:
        return self._get("deals", lambda: ac.deal_activity(self.t.deals, self.t.currency_rates, self.as_of))

    @property
    def accounts(self) -> DataFrame:
        return self._get("accounts", lambda: ac.current_accounts(self.t.accounts))

    @property
    def seats(self) -> DataFrame:
        return self._get("seats", lambda: ac.seat_utilisation(self.t.crm_users, self.active))

    @property
    def timing(self) -> DataFrame:
        return self._get("timing", lambda: ac.activation_timing(self.accounts, self.milestones))

    @property
    def scores(self) -> DataFrame:
        return self._get(
            "scores", lambda: ac.engagement_score(self.accounts, self.milestones, self.active, self.deals, self.as_of)
        )

    @property
    def health(self) -> DataFrame:
        return self._get("health", lambda: ac.health_bands(self.accounts, self.scores, self.milestones, self.as_of))


def event_milestones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account event milestones, feature flags and breadth."""
    return AccountInputs(spark, tables_dir).milestones


def first_core_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's first core event by both ranking rules."""
    return ac.first_core_event(AccountInputs(spark, tables_dir).events)


def active_users_30d_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct users active in each account in the last 30 days."""
    return AccountInputs(spark, tables_dir, as_of).active


def deal_activity_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-account deal totals, pipeline value and stage age."""
    return AccountInputs(spark, tables_dir, as_of).deals


def seat_utilisation_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-account seats and the share active in 30 days."""
    return AccountInputs(spark, tables_dir, as_of).seats


def activation_timing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours to first login and first core event and the activation flags."""
    return AccountInputs(spark, tables_dir).timing


def engagement_score_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Engagement score of every current account."""
    return AccountInputs(spark, tables_dir, as_of).scores


def health_bands_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Health and activity-risk bands of every current account."""
    return AccountInputs(spark, tables_dir, as_of).health


def activation_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest adoption stage of every current account."""
    x = AccountInputs(spark, tables_dir)
    return ac.activation_stage(x.accounts, x.milestones)


def fact_account_activation_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Assemble the activation fact, check one row per account, and replace the published table."""
    x = AccountInputs(spark, tables_dir, as_of)
    dims = dm.dim_account(x.t.accounts, x.t.geography, as_of)
    out = ac.fact_account_activation(dims, x.accounts, x.milestones, x.active, x.deals, x.seats, as_of)
    return replace_table(out, target or new_work_dir(spark, "account-activation"), "fact_account_activation", check=one_row_per_account)


def two_signal_activation_job(spark: SparkSession, tables_dir: str, days: int = 14, target: str | None = None) -> DataFrame:
    """Two-signal activation per account, replacing the published output table."""
    t = Tables(spark, tables_dir)
    out = ac.two_signal_activation(t.accounts, t.product_events, t.deals, days)
    return replace_table(out, target or new_work_dir(spark, "two-signal-activation"), "two_signal_activation")


# Business KPIs.


def trial_activation_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trial accounts activated within 7 days, per segment."""
    x = AccountInputs(spark, tables_dir)
    return kp.trial_activation_rate(x.accounts, x.timing)


def time_to_first_core_action_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median hours to the first core event of activated accounts, per segment."""
    x = AccountInputs(spark, tables_dir)
    return kp.time_to_first_core_action(x.accounts, x.timing)


def activation_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trial accounts that performed each activation step."""
    x = AccountInputs(spark, tables_dir)
    return kp.activation_funnel(x.accounts, x.milestones)


def weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-login users per account and ISO week."""
    return kp.weekly_active_users(Tables(spark, tables_dir).product_events)


def feature_adoption_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of active accounts using each feature in the last 30 days."""
    x = AccountInputs(spark, tables_dir, as_of)
    return kp.feature_adoption(x.accounts, x.events, as_of)


def health_distribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts, share and mean score per health band."""
    return kp.health_distribution(AccountInputs(spark, tables_dir, as_of).health)


def days_since_core_activity_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days since the last core event date with a traffic-light status."""
    x = AccountInputs(spark, tables_dir, as_of)
    return kp.days_since_core_activity(x.accounts, x.events, as_of)


def trial_conversion_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of ended trials whose account is active, per channel."""
    return kp.trial_conversion(AccountInputs(spark, tables_dir, as_of).accounts, as_of)


def account_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New accounts per month over a gap-free month list, with change on the month before."""
    return kp.account_growth(AccountInputs(spark, tables_dir).accounts)


def monthly_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn rate over the accounts active at each month start."""
    x = AccountInputs(spark, tables_dir)
    return kp.monthly_churn(x.accounts, x.t.product_events)


def win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won over decided deals, per pipeline."""
    return kp.win_rate(kp.current_deals(Tables(spark, tables_dir).deals))


def average_deal_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean EUR value of valued won deals, per pipeline."""
    t = Tables(spark, tables_dir)
    return kp.average_deal_value(kp.current_deals(t.deals, t.currency_rates))


def deal_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to close of decided deals, per pipeline."""
    return kp.deal_velocity(kp.current_deals(Tables(spark, tables_dir).deals))


def open_deal_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR value of open deals by current stage."""
    t = Tables(spark, tables_dir)
    return kp.open_deal_value(kp.current_deals(t.deals, t.currency_rates))


def seat_utilisation_rate_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active users over provisioned seats, per segment."""
    x = AccountInputs(spark, tables_dir, as_of)
    return kp.seat_utilisation_rate(x.accounts, x.seats)


def invite_acceptance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of provisioned users who are active, per segment."""
    x = AccountInputs(spark, tables_dir)
    return kp.invite_acceptance(kp.current_users(x.t.crm_users), x.accounts)


def multi_feature_adoption_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Accounts using at least n features, per segment."""
    x = AccountInputs(spark, tables_dir)
    return kp.multi_feature_adoption(x.accounts, x.milestones, n)


def stage_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of deals advancing from each pipeline stage to the next."""
    return kp.stage_conversion(kp.current_deals(Tables(spark, tables_dir).deals))


def platform_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, users and event share per platform."""
    return kp.platform_split(Tables(spark, tables_dir).product_events)


def admin_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of admins using pipeline and automation features."""
    t = Tables(spark, tables_dir)
    return kp.admin_engagement(kp.current_users(t.crm_users), t.product_events, t.event_aliases)


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each creation cohort active in each later week."""
    x = AccountInputs(spark, tables_dir)
    return kp.cohort_retention(x.accounts, x.t.product_events)


def revenue_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR deal value by sales region and status."""
    t = Tables(spark, tables_dir)
    return kp.revenue_by_region(kp.current_deals(t.deals, t.currency_rates), t.geography)


def deal_source_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate and mean won value per deal source."""
    t = Tables(spark, tables_dir)
    return kp.deal_source_attribution(kp.current_deals(t.deals, t.currency_rates))


def recency_distribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Users and share per recency band."""
    return kp.recency_distribution(kp.current_users(Tables(spark, tables_dir).crm_users), as_of)


def daily_user_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core and surface events per user and day."""
    t = Tables(spark, tables_dir)
    return kp.daily_user_usage(kp.usage_events(t.product_events, t.event_aliases))


def weekly_account_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, active and value users per account and ISO week."""
    t = Tables(spark, tables_dir)
    return kp.weekly_account_usage(kp.usage_events(t.product_events, t.event_aliases))


def churn_risk_ranking_job(spark: SparkSession, tables_dir: str, k: int = 20, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The k most at-risk accounts that have not churned."""
    x = AccountInputs(spark, tables_dir, as_of)
    return kp.churn_risk_ranking(x.health, x.milestones, k, as_of)


def account_summary_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts, active accounts and users per region."""
    t = Tables(spark, tables_dir)
    return kp.account_summary(dm.dim_account(t.accounts, t.geography, as_of), kp.current_users(t.crm_users))


def approx_weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated weekly active users per account, for very large logs."""
    return apx.approx_weekly_active_users(Tables(spark, tables_dir).product_events)


def approx_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and estimated daily active users and accounts."""
    return apx.approx_daily_active_users(Tables(spark, tables_dir).product_events)


def approx_median_time_to_core_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median hours to the first core event, per segment."""
    x = AccountInputs(spark, tables_dir)
    return apx.approx_median_time_to_core(x.accounts, x.timing)


def quality_monitor_job(spark: SparkSession, tables_dir: str, monitor_path: str | None = None) -> DataFrame:
    """Append one monitor row per event batch not yet monitored; return the whole monitor table."""
    t = Tables(spark, tables_dir)
    path = monitor_path or f"{new_work_dir(spark, 'quality-monitor')}/quality_monitor"
    return append_new_keys(dq.quality_monitor(t.product_events, t.event_aliases), path, ["batch_id"], exists=path_exists(spark, path))


def account_status_churn_job(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Monthly churn rate from dated status changes, for all accounts or by their attributes."""
    t = Tables(spark, tables_dir)
    return hs.account_status_churn(ac.current_accounts(t.accounts), t.account_status_history, by=by)


def stage_history_conversion_job(spark: SparkSession, tables_dir: str, stages: Sequence[str] = kp.PIPELINE_STAGES) -> DataFrame:
    """Conversion from each pipeline stage to the next, from the log of stage changes."""
    t = Tables(spark, tables_dir)
    return hs.stage_history_conversion(t.deal_stage_history, t.deals, stages)


def account_history_job(spark: SparkSession, tables_dir: str, target: str | None = None, batch_ids: Sequence[int] | None = None) -> DataFrame:
    """Take the account batches that the history under ``target`` lacks into it, and return it.

    ``batch_ids`` names batches to take in, also ones that were reloaded. Without news nothing is written.
    """
    root = target or new_work_dir(spark, "account-history")
    accounts = Tables(spark, tables_dir).accounts
    known, history = [], None
    if current_version(spark, root) is not None:
        history = read_published(spark, root, "account_history")
        known = [r.batch_id for r in read_published(spark, root, "account_history_batches").collect()]
    staged = {r.batch_id for r in accounts.select("batch_id").distinct().collect()}  # one number for each day
    added = sorted(staged.intersection(batch_ids) if batch_ids is not None else staged.difference(known))
    if history is None or added:
        batches = spark.createDataFrame([(b,) for b in sorted({*known, *added})], "batch_id bigint")
        steps = [("account_history", lambda: hs.add_account_batches(accounts, added, history, known)), ("account_history_batches", lambda: batches)]
        publish(spark, root, steps)
    return read_published(spark, root, "account_history")


def churn_signal_strength_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each part of the engagement score went with churn in the past months."""
    t = Tables(spark, tables_dir)
    events = ac.account_events(t.product_events, t.event_aliases)
    return cs.churn_signal_strength(ac.current_accounts(t.accounts), t.account_status_history, events, t.deals)


TEST_MONTHS = 3


def churn_risk_model_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Probability of churning within the month, for every past month and account active at its start and for now.

    Under ``target`` it publishes the probabilities (``churn_risk``) and, from a model fitted on earlier
    months, the log loss of the last three known ones (``churn_risk_test``). The fitted models are stored
    beside them, in ``models`` under the published version.
    """
    root = target or new_work_dir(spark, "churn-risk")
    t = Tables(spark, tables_dir)
    events = ac.account_events(t.product_events, t.event_aliases)
    pub = Publication(spark, root)
    pub.write("churn_inputs", lambda: cs.churn_inputs(ac.current_accounts(t.accounts), t.account_status_history, events, t.deals))
    inputs = pub.read("churn_inputs")
    last = inputs.where("churned is not null").agg(F.max("month")).first()[0]
    if last is None:  # nothing to learn from
        pub.write("churn_risk", lambda: inputs.select("year_month", "account_id", "churned", F.lit(0.5).alias("churn_probability")))
    else:
        model = cs.fit_churn_model(inputs, f"{root}/models/{pub.version}/all_months")
        pub.write("churn_risk", lambda: cs.churn_probability(model, inputs).drop("month"))
        earlier, tested = inputs.where(F.col("month") <= last - TEST_MONTHS), inputs.where(F.col("month") > last - TEST_MONTHS)
        if earlier.where("churned is not null").limit(1).count():
            pub.write("churn_risk_test", lambda: cs.log_loss(cs.churn_probability(cs.fit_churn_model(earlier, f"{root}/models/{pub.version}/earlier_months"), tested)))
    pub.commit()
    return pub.read("churn_risk")


def kpi_scorecard_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Compute the executive scorecard and replace the published one."""
    x = AccountInputs(spark, tables_dir, as_of)
    deals = sc.deal_parts(x.t.deals, x.t.currency_rates)
    out = sc.kpi_scorecard(x.t.accounts, x.timing, x.milestones, x.seats, kp.current_users(x.t.crm_users), deals, as_of)
    return replace_table(out, target or new_work_dir(spark, "scorecard"), "kpi_scorecard")


def activation_definition_check_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Trial conversion under sixteen definitions of an activated account."""
    x = AccountInputs(spark, tables_dir, as_of)
    return sc.activation_definition_check(x.accounts, x.events, as_of=as_of)


def deal_owner_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate, deal value and velocity per deal owner."""
    t = Tables(spark, tables_dir)
    return rv.deal_owner_performance(kp.current_deals(t.deals, t.currency_rates), cl.clean_users(t.crm_users, t.accounts))


def pipeline_forecast_job(spark: SparkSession, tables_dir: str, stages: Sequence[str] = kp.PIPELINE_STAGES) -> DataFrame:
    """Revenue to expect from open deals, per pipeline and stage."""
    t = Tables(spark, tables_dir)
    return rv.pipeline_forecast(kp.current_deals(t.deals, t.currency_rates), t.deal_stage_history, stages)


def currency_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won revenue at the exchange rates in force when deals closed, against today's."""
    t = Tables(spark, tables_dir)
    return rv.currency_effect(kp.current_deals(t.deals, t.currency_rates), t.currency_rates)


def stage_durations_job(spark: SparkSession, tables_dir: str, stages: Sequence[str] = kp.PIPELINE_STAGES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long deals stay in each pipeline stage, and how many are waiting there."""
    t = Tables(spark, tables_dir)
    return hs.stage_durations(t.deal_stage_history, kp.current_deals(t.deals), stages, as_of)


def account_survival_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survival curves of accounts per segment and activation in the first week."""
    x = AccountInputs(spark, tables_dir, as_of)
    groups = x.accounts.select("account_id", "segment").join(x.timing.select("account_id", "is_activated_7d"), "account_id")
    return hs.account_survival(groups, x.t.account_status_history, ["segment", "is_activated_7d"], as_of)
