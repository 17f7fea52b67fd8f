"""Read-only reports over a source folder.

Each function takes a SparkSession and the folder holding the source tables
(``customer_extract``, ``product_events``, ``invoices``, ``tickets``,
``etl_run_log``) and returns a lazy DataFrame. Those that validate keys run
the check first and raise on a violation, as the loading job would.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import (acceptance, backtest, churn_model, incremental, kpis, normalize,
                                 quality, revenue, scoring, staging, star)
from churnwise.plans.layers import Layers
from churnwise.plans.settings import RunSettings
from churnwise.session import checkpoint_dir
from churnwise.sources.inputs import SourceTables

DEFAULTS = RunSettings()


def layers(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULTS) -> Layers:
    return Layers.from_sources(SourceTables(spark, source_dir), settings)


def first_run_window(settings: RunSettings = DEFAULTS):
    """The window a loading job without a watermark processes: lookback days before as_of, to as_of."""
    return settings.as_of - dt.timedelta(days=settings.lookback_days), settings.as_of


# customer extract and raw entities
def typed_customer_extract(spark, source_dir):
    """The extract typed: NA tokens to NULL, strict signup dates and churn flags, lenient renewal dates, money in cents-exact decimals, integers as written."""
    return normalize.typed_extract(SourceTables(spark, source_dir).extract())


def raw_users(spark, source_dir):
    """One user per extract row: customer_id as user_id, signup date as created_at, profile columns carried over."""
    return layers(spark, source_dir).raw_users


def raw_plans(spark, source_dir):
    """One monthly plan per exact plan type, priced at the exact median revenue of its customers."""
    return layers(spark, source_dir).raw_plans


def raw_subscriptions(spark, source_dir):
    """One subscription per customer from its signup; canceled with an end date only when churned is 1."""
    return layers(spark, source_dir).raw_subscriptions


def raw_nps(spark, source_dir):
    """One NPS survey per customer, dated at the renewal date or else the signup date."""
    return layers(spark, source_dir).raw_nps


def raw_user_attributes(spark, source_dir):
    """Usage score, NPS and base revenue per user, stamped with the load time."""
    return layers(spark, source_dir).raw_user_attributes


# staging
def stg_subscriptions(spark, source_dir):
    """Subscriptions with their plan's price; a subscription without a plan is dropped."""
    return layers(spark, source_dir).stg_subscriptions


def stg_events(spark, source_dir):
    """Accepted events with their calendar date and the JSON property ``feature``."""
    return layers(spark, source_dir).stg_events


def stg_invoices(spark, source_dir):
    """Accepted invoices with issue date, issue month and status (paid, failed or open)."""
    return layers(spark, source_dir).stg_invoices


def stg_tickets(spark, source_dir):
    """Accepted tickets with creation date and wall-clock resolution hours."""
    return layers(spark, source_dir).stg_tickets


# star schema
def dim_user(spark, source_dir):
    """Current-state user dimension: users with scores and base revenue, nothing imputed."""
    return layers(spark, source_dir).dim_user


def dim_date(spark, source_dir):
    """Every day from the first to the last signup or accepted event, with calendar and ISO attributes."""
    return layers(spark, source_dir).dim_date


def fact_daily_activity(spark, source_dir):
    """Per user and event day: accepted events, active flag and feature_used events."""
    return layers(spark, source_dir).fact_daily_activity


def fact_daily_support(spark, source_dir):
    """Per user and ticket day: tickets created, mean resolution hours, mean CSAT."""
    return layers(spark, source_dir).fact_daily_support


def fact_monthly_billing(spark, source_dir):
    """Per subscription and invoiced month: plan MRR, invoice counts, paid and failed amounts."""
    return layers(spark, source_dir).fact_monthly_billing


def fact_churn(spark, source_dir):
    """Canceled subscriptions that have an end date, dated at that end date."""
    return layers(spark, source_dir).fact_churn


# KPIs
def daily_active_users(spark, source_dir):
    """Exact distinct active users per day."""
    return layers(spark, source_dir).daily_active_users


def monthly_active_users(spark, source_dir):
    """Exact distinct active users per calendar month."""
    return layers(spark, source_dir).monthly_active_users


def reactivated_users_monthly(spark, source_dir):
    """Users active in a month after at least one whole calendar month without activity."""
    return layers(spark, source_dir).reactivated_users_monthly


def onboarding_funnel_monthly(spark, source_dir):
    """How far each month's new customers get in their first 30 days: login, first feature, first exported report."""
    return layers(spark, source_dir).onboarding_funnel_monthly


def approx_daily_active_users(spark, source_dir):
    """HyperLogLog estimate of distinct active users per day, for very large event volumes."""
    return kpis.approx_daily_active_users(layers(spark, source_dir).active_days)


def approx_monthly_active_users(spark, source_dir):
    """HyperLogLog estimate of distinct active users per calendar month."""
    return kpis.approx_monthly_active_users(layers(spark, source_dir).active_days)


def active_customers(spark, source_dir):
    """Per spine day, distinct users holding a subscription that covers the day."""
    return layers(spark, source_dir).active_customers


def daily_signups(spark, source_dir):
    """Users signing up on each date."""
    return layers(spark, source_dir).daily_signups


def daily_churned_users(spark, source_dir):
    """Distinct users churning on each date."""
    return layers(spark, source_dir).daily_churned_users


def daily_tickets(spark, source_dir):
    """Support tickets created per day."""
    return layers(spark, source_dir).daily_tickets


def daily_billing(spark, source_dir):
    """Failed invoices and paid revenue per invoice issue date."""
    return layers(spark, source_dir).daily_billing


def kpi_daily(spark, source_dir):
    """The daily KPI table on the date spine, zero-filled, with churn rate."""
    return layers(spark, source_dir).kpi_daily


def cohort_retention(spark, source_dir):
    """Monthly signup-cohort retention: cohort size, active members and rate per later month."""
    return layers(spark, source_dir).cohort_retention


# marts and reports
def user_daily(spark, source_dir):
    """Dense user-by-day panel of the recent spine days with attributes, activity and support."""
    return layers(spark, source_dir).user_daily


def subscription_monthly(spark, source_dir):
    """Billing months with plan name and price, flagging the month a subscription churned."""
    return layers(spark, source_dir).subscription_monthly


def customer_churn_summary(spark, source_dir):
    """One wide row per subscribed customer; a repeated user_id fails before the result is returned."""
    summary = layers(spark, source_dir).customer_churn_summary
    quality.require_unique(summary, ["user_id"], "customer_churn_summary")
    return summary


def mrr_by_plan_month(spark, source_dir):
    """MRR, billed subscriptions and collected amounts per plan and month."""
    return layers(spark, source_dir).mrr_by_plan_month


def payment_failure_summary(spark, source_dir):
    """Failed and later-recovered invoices and amounts per issue month and failure reason."""
    return layers(spark, source_dir).payment_failure_summary


def support_sla_daily(spark, source_dir):
    """Share of support tickets resolved within 24 hours, per creation day and category."""
    return revenue.support_sla_daily(layers(spark, source_dir).stg_tickets)


def churn_risk_by_segment(spark, source_dir):
    """Churn rate and mean churn probability per industry, region and plan, for account managers."""
    return revenue.churn_risk_by_segment(customer_churn_summary(spark, source_dir),
                                         churn_propensity_model(spark, source_dir))


def feature_adoption_monthly(spark, source_dir):
    """Distinct users and events per product feature and month."""
    return layers(spark, source_dir).feature_adoption_monthly


# scoring
def user_profile(spark, source_dir):
    """The user dimension with missing scores imputed (usage 50, NPS 7, revenue 0) for scoring."""
    return layers(spark, source_dir).user_profile


def activity_score(spark, source_dir):
    """Expected daily activity rate per user from the usage score."""
    return scoring.activity_score(layers(spark, source_dir).user_profile)


def billing_schedule(spark, source_dir, start=None, end=None):
    """Invoices due per subscription and month of a billing window (the first-run window by default)."""
    if start is None or end is None:
        start, end = first_run_window()
    return incremental.billing_schedule(layers(spark, source_dir).stg_subscriptions, start, end,
                                        incremental=False)


def billing_schedule_incremental(spark, source_dir, start=dt.date(2025, 12, 15), end=DEFAULTS.as_of):
    """Invoices due in an incremental run whose window starts mid-month, so billing starts the next month."""
    return incremental.billing_schedule(layers(spark, source_dir).stg_subscriptions, start, end,
                                        incremental=True)


def payment_risk(spark, source_dir):
    """Failure probability of each invoice due in the first-run billing window."""
    lay = layers(spark, source_dir)
    start, end = first_run_window()
    schedule = incremental.billing_schedule(lay.stg_subscriptions, start, end, incremental=False)
    return scoring.payment_risk(schedule, lay.user_profile)


def support_risk(spark, source_dir):
    """Daily ticket probability and baseline CSAT per user."""
    return scoring.support_risk(layers(spark, source_dir).user_profile)


# incremental loading helpers
def incremental_window(spark, source_dir, pipelines=("generate", "first_run")):
    """Days each loading job still has to process, from its watermark or a first-run lookback."""
    run_log = SourceTables(spark, source_dir).run_log()
    names = spark.createDataFrame([(p,) for p in pipelines], "pipeline string")
    return incremental.incremental_window(run_log, names, DEFAULTS.as_of, DEFAULTS.lookback_days)


def sample_users(spark, source_dir):
    """A repeatable sample of the run's sample size, ordered by a seeded hash."""
    return incremental.sample_users(layers(spark, source_dir).raw_users, DEFAULTS.sample_size, DEFAULTS.seed)


def sampled_subscriptions(spark, source_dir):
    """Subscriptions of the sampled users."""
    lay = layers(spark, source_dir)
    sample = incremental.sample_users(lay.raw_users, DEFAULTS.sample_size, DEFAULTS.seed)
    return incremental.restrict_to_users(lay.raw_subscriptions, sample)


def user_day_grid(spark, source_dir):
    """Sampled users by the days of the first-run window."""
    sample = incremental.sample_users(layers(spark, source_dir).raw_users, DEFAULTS.sample_size, DEFAULTS.seed)
    start, end = first_run_window()
    return incremental.user_day_grid(sample, start, end)


def event_keys(spark, source_dir):
    """A repeatable key per distinct event from user, minute, name and position within the day."""
    return incremental.event_keys(SourceTables(spark, source_dir).events())


def pack_event_properties(spark, source_dir):
    """Each accepted event's properties rebuilt as clean JSON: source, usage score, feature."""
    lay = layers(spark, source_dir)
    return incremental.pack_event_properties(lay.stg_events, lay.user_profile)


# data quality
def feed_duplicate_keys(spark, source_dir):
    """Keys of the extract and feeds held by several rows, with copies and distinct versions."""
    src = SourceTables(spark, source_dir)
    parts = [
        quality.duplicate_keys(src.extract(), "customer_extract", "customer_id"),
        quality.duplicate_keys(src.events().drop("arrival"), "product_events", "event_id"),
        quality.duplicate_keys(src.invoices().drop("arrival"), "invoices", "invoice_id"),
        quality.duplicate_keys(src.tickets().drop("arrival"), "tickets", "ticket_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def column_violations(spark, source_dir):
    """NULL required values and values that do not fit their type, per table, column and rule."""
    src = SourceTables(spark, source_dir)
    return quality.column_violations(src.extract(), src.events(), src.invoices(), src.tickets())


def orphan_rows(spark, source_dir):
    """Child values without a parent row, for the six references between raw tables and feeds."""
    src = SourceTables(spark, source_dir)
    lay = layers(spark, source_dir)
    customers = acceptance.known_customers(src.extract())
    parts = [
        quality.orphan_rows(lay.raw_subscriptions, lay.raw_users, "raw_subscriptions", "user_id"),
        quality.orphan_rows(lay.raw_nps, lay.raw_users, "raw_nps", "user_id"),
        quality.orphan_rows(lay.raw_subscriptions, lay.raw_plans, "raw_subscriptions", "plan_id"),
        quality.orphan_rows(src.events(), customers, "product_events", "user_id"),
        quality.orphan_rows(src.tickets(), customers, "tickets", "user_id"),
        quality.orphan_rows(src.invoices(), lay.raw_subscriptions, "invoices", "subscription_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def required_columns_report(extract: DataFrame) -> DataFrame:
    """Missing required columns of an extract, ranked by name."""
    return normalize.missing_column_report(extract)


def churn_propensity_model(spark, source_dir):
    """Churn probability of every active customer from a model fitted on all customers."""
    lay = layers(spark, source_dir)
    return churn_model.churn_propensity(lay.user_profile, lay.raw_subscriptions, lay.fact_daily_activity,
                                        lay.fact_monthly_billing, lay.fact_daily_support, DEFAULTS.as_of)


def stg_users(spark, source_dir):
    """Users with their usage score, NPS and base revenue, NULL where attributes are absent."""
    return layers(spark, source_dir).stg_users


def stg_plans(spark, source_dir):
    """Plans with their price as decimal(10,2)."""
    return layers(spark, source_dir).stg_plans


def dim_plan(spark, source_dir):
    """The plan dimension."""
    return layers(spark, source_dir).dim_plan


def ticket_keys(spark, source_dir):
    """A repeatable key per distinct ticket from user and creation minute."""
    return incremental.ticket_keys(SourceTables(spark, source_dir).tickets())


def raw_layer_row_counts(spark, source_dir):
    """Row count of every raw table as built from the source folder."""
    lay = layers(spark, source_dir)
    return quality.row_counts({
        "raw_users": lay.raw_users, "raw_plans": lay.raw_plans, "raw_subscriptions": lay.raw_subscriptions,
        "raw_nps": lay.raw_nps, "raw_user_attributes": lay.raw_user_attributes, "raw_events": lay.raw_events,
        "raw_invoices": lay.raw_invoices, "raw_tickets": lay.raw_tickets})


def _with_history(spark, source_dir) -> Layers:
    checkpoint_dir(spark)
    src = SourceTables(spark, source_dir)
    return Layers.from_sources(src).with_changes(src.subscription_changes(), src.extract())


def mrr_movements_monthly(spark, source_dir):
    """Each month's opening and closing recurring revenue, and the new, reactivated, expanded, contracted and lost between."""
    return _with_history(spark, source_dir).mrr_movements_monthly


def revenue_retention_monthly(spark, source_dir):
    """Net and gross revenue retention per signup cohort and month."""
    return _with_history(spark, source_dir).revenue_retention_monthly


def revenue_reconciliation_monthly(spark, source_dir):
    """Paid revenue by the recorded and by the latest copy of each invoice, per month."""
    src = SourceTables(spark, source_dir)
    return revenue.revenue_reconciliation(acceptance.accepted_invoice_copies(src.invoices(), src.extract()))


def churn_model_backtest(spark, source_dir, cutoff: dt.date = dt.date(2025, 11, 2), horizon: int = 90):
    """Customers of a past date by tenths of churn risk as scored on that date, with who left in the ``horizon`` days after."""
    checkpoint_dir(spark)
    src = SourceTables(spark, source_dir)
    extract = src.extract()
    # Later rows are left out before copies are told apart, so they can't stand in for what was known.
    until = F.lit(cutoff + dt.timedelta(days=1)).cast("timestamp_ntz")
    lay = _with_history(spark, source_dir).with_changes(src.subscription_changes().where(F.col("changed_at") < until), extract)
    events = acceptance.accepted_events(src.events().where(F.col("event_time") < until), extract)
    invoices = acceptance.accepted_invoices(src.invoices().where(F.col("issued_at") < until), extract)
    tickets = acceptance.accepted_tickets(src.tickets().where(F.col("created_at") < until), extract)
    activity = star.fact_daily_activity(staging.stg_events(events)).checkpoint()
    scored = backtest.score_past_customers(lay.user_profile, lay.stg_subscriptions, lay.subscription_history.checkpoint(),
                                           activity, invoices.checkpoint(), tickets.checkpoint(), cutoff, horizon)
    return backtest.risk_deciles(scored)
