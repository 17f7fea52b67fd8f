"""Rebuilding the star schema, KPIs and BI marts from the raw layer.

Each table is staged, its key checked on the written files, and only when
every table of the job has passed are they published together. Later tables
read the staged facts, not the raw layer again, so each fact is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnwise.operators import kpis, marts, quality
from churnwise.plans.concurrency import run_all
from churnwise.plans.layers import Layers
from churnwise.plans.loading import counts_frame, store_violations
from churnwise.plans.settings import RunSettings
from churnwise.sources.warehouse import Warehouse

STAR_KEYS = {
    "dim_user": ["user_id"],
    "dim_plan": ["plan_id"],
    "dim_date": ["date_day"],
    "fact_daily_activity": ["activity_date", "user_id"],
    "fact_daily_support": ["support_date", "user_id"],
    "fact_monthly_billing": ["month_start", "subscription_id"],
    "fact_churn": ["churn_date", "subscription_id"],
    "kpi_daily": ["date_day"],
    "retention_cohort_monthly": ["cohort_month", "active_month"],
}

MART_KEYS = {
    "bi_user_daily": ["date_day", "user_id"],
    "bi_subscription_monthly": ["month_start", "subscription_id"],
    "bi_kpi_daily": ["date_day"],
    "bi_cohort_retention": ["cohort_month", "active_month"],
}


def _stage_checked(wh: Warehouse, table: str, df: DataFrame, keys, sort_within=None):
    staged = wh.stage(table, df, sort_within=sort_within)
    _check_staged(wh, {table: staged}, {table: keys})
    return staged


def _check_staged(wh: Warehouse, staged: dict, keys: dict) -> None:
    """Key checks of all staged tables, run as one job before anything is published."""
    quality.require_none([quality.unique_violations(wh.read_staged(staged[t]), keys[t], t) for t in keys],
                         lambda found: store_violations(wh, found))


def build_star_schema(wh: Warehouse, settings: RunSettings = RunSettings()) -> DataFrame:
    """Replace the dimensions, facts, kpi_daily and retention_cohort_monthly."""
    lay = Layers.from_warehouse(wh, settings)
    staged = {}

    first = {
        "dim_user": (lay.dim_user, ["user_id"]),
        "dim_plan": (lay.dim_plan, None),
        "dim_date": (lay.dim_date, None),
        "fact_daily_activity": (lay.fact_daily_activity, ["activity_date", "user_id"]),
        "fact_daily_support": (lay.fact_daily_support, ["support_date", "user_id"]),
        "fact_monthly_billing": (lay.fact_monthly_billing, ["month_start", "subscription_id"]),
        "fact_churn": (lay.fact_churn, None),
    }
    staged.update(run_all({t: (lambda t=t, df=df, s=s: wh.stage(t, df, sort_within=s))
                           for t, (df, s) in first.items()}))
    dim_date = wh.read_staged(staged["dim_date"])
    activity = wh.read_staged(staged["fact_daily_activity"])
    support = wh.read_staged(staged["fact_daily_support"])
    churn = wh.read_staged(staged["fact_churn"])
    kpi = kpis.kpi_daily(
        dim_date, kpis.daily_active_users(activity), kpis.active_customers(dim_date, lay.stg_subscriptions),
        kpis.daily_signups(lay.raw_users), kpis.daily_churned_users(churn), kpis.daily_tickets(support),
        kpis.daily_billing(lay.stg_invoices))
    second = {"kpi_daily": kpi, "retention_cohort_monthly": kpis.cohort_retention(lay.raw_users, activity)}
    staged.update(run_all({t: (lambda t=t, df=df: wh.stage(t, df)) for t, df in second.items()}))
    _check_staged(wh, staged, STAR_KEYS)
    wh.publish(*[staged[t] for t in STAR_KEYS])
    return counts_frame(wh.spark, [(t, staged[t].rows) for t in STAR_KEYS])


def build_bi_report(wh: Warehouse, settings: RunSettings = RunSettings()) -> DataFrame:
    """Replace the four BI marts from the stored star schema."""
    spine, users = wh.read("dim_date"), wh.read("dim_user")
    activity, support = wh.read("fact_daily_activity"), wh.read("fact_daily_support")
    panel = marts.user_daily(spine, users, activity, support, settings.as_of, settings.days_back)
    months = marts.subscription_monthly(wh.read("fact_monthly_billing"), wh.read("dim_plan"),
                                        wh.read("fact_churn"))
    marts_to_write = {
        "bi_user_daily": (panel, ["date_day", "user_id"]),
        "bi_subscription_monthly": (months, None),
        "bi_kpi_daily": (wh.read("kpi_daily"), None),
        "bi_cohort_retention": (wh.read("retention_cohort_monthly"), None),
    }
    staged = run_all({t: (lambda t=t, df=df, s=s: wh.stage(t, df, sort_within=s))
                      for t, (df, s) in marts_to_write.items()})
    _check_staged(wh, staged, MART_KEYS)
    wh.publish(*[staged[t] for t in MART_KEYS])
    return counts_frame(wh.spark, [(t, staged[t].rows) for t in MART_KEYS])


def write_churn_summary(wh: Warehouse) -> DataFrame:
    """Replace customer_churn_summary; a repeated user_id fails the job before publishing."""
    summary = marts.customer_churn_summary(wh.read("raw_users"), wh.read("raw_subscriptions"),
                                           wh.read("raw_plans"), wh.read("raw_nps"))
    staged = _stage_checked(wh, "customer_churn_summary", summary, ["user_id"], ["user_id"])
    wh.publish(staged)
    return counts_frame(wh.spark, [("customer_churn_summary", staged.rows)])
