"""The warehouse's layers as lazily built DataFrames.

:class:`Layers` starts from the raw tables (built from a source folder, or
read from a warehouse) and derives staging, dimensions, facts, KPIs and marts
on demand. Nothing runs until a result is written or collected, so Catalyst
sees each query whole and prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators import (acceptance, history, kpis, marts, normalize, revenue, scoring,
                                 staging, star)
from churnwise.plans.settings import RunSettings
from churnwise.sources.inputs import SourceTables
from churnwise.sources.warehouse import Warehouse


@dataclass
class Layers:
    """Raw tables in, every derived layer out."""

    raw_users: DataFrame
    raw_plans: DataFrame
    raw_subscriptions: DataFrame
    raw_nps: DataFrame
    raw_user_attributes: DataFrame
    raw_events: DataFrame
    raw_invoices: DataFrame
    raw_tickets: DataFrame
    settings: RunSettings = RunSettings()
    #: Accepted events with their repeated copies; without it, ``raw_events`` serves.
    event_copies: DataFrame | None = None
    #: Accepted subscription changes, for the reports that follow plans over time.
    subscription_changes: DataFrame | None = None

    @classmethod
    def from_sources(cls, src: SourceTables, settings: RunSettings = RunSettings()) -> "Layers":
        """Raw layer computed straight from a source folder, with the whole feeds accepted."""
        extract = src.extract()
        typed = normalize.typed_extract(extract)
        return cls(
            raw_users=normalize.raw_users(typed),
            raw_plans=normalize.raw_plans(typed),
            raw_subscriptions=normalize.raw_subscriptions(typed),
            raw_nps=normalize.raw_nps(typed),
            raw_user_attributes=normalize.raw_user_attributes(typed, settings.loaded_at),
            raw_events=acceptance.accepted_events(src.events(), extract),
            raw_invoices=acceptance.accepted_invoices(src.invoices(), extract),
            raw_tickets=acceptance.accepted_tickets(src.tickets(), extract),
            settings=settings,
            event_copies=acceptance.accepted_event_copies(src.events(), extract),
        )

    def with_changes(self, changes: DataFrame, extract: DataFrame) -> "Layers":
        """These layers with the accepted ones of a feed of subscription changes."""
        tagged = history.tag_changes(changes, extract, self.raw_plans)
        return replace(self, subscription_changes=tagged.where(F.col(acceptance.RULE).isNull()))

    @classmethod
    def from_warehouse(cls, wh: Warehouse, settings: RunSettings = RunSettings()) -> "Layers":
        return cls(*(wh.read(t) for t in (
            "raw_users", "raw_plans", "raw_subscriptions", "raw_nps", "raw_user_attributes",
            "raw_events", "raw_invoices", "raw_tickets")), settings=settings)

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw_users, self.raw_user_attributes)

    @cached_property
    def stg_plans(self) -> DataFrame:
        return staging.stg_plans(self.raw_plans)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.raw_subscriptions, self.raw_plans)

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw_events)

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw_invoices)

    @cached_property
    def stg_tickets(self) -> DataFrame:
        return staging.stg_tickets(self.raw_tickets)

    @cached_property
    def active_days(self) -> DataFrame:
        """User and day of each event. Copies stay: no first or last day and no distinct count changes by them."""
        events = self.raw_events if self.event_copies is None else self.event_copies
        day = F.to_date("event_time")
        return events.select("user_id", day.alias("event_date"), day.alias("activity_date"), F.lit(1).alias("active_flag"))

    # dimensions and facts
    @cached_property
    def dim_user(self) -> DataFrame:
        return star.dim_user(self.stg_users)

    @cached_property
    def dim_plan(self) -> DataFrame:
        return star.dim_plan(self.stg_plans)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.stg_users, self.active_days)

    @cached_property
    def fact_daily_activity(self) -> DataFrame:
        return star.fact_daily_activity(self.stg_events)

    @cached_property
    def fact_daily_support(self) -> DataFrame:
        return star.fact_daily_support(self.stg_tickets)

    @cached_property
    def fact_monthly_billing(self) -> DataFrame:
        return star.fact_monthly_billing(self.stg_invoices, self.stg_subscriptions)

    @cached_property
    def fact_churn(self) -> DataFrame:
        return star.fact_churn(self.stg_subscriptions)

    @cached_property
    def subscription_history(self) -> DataFrame:
        return history.subscription_history(self.subscription_changes)

    # KPIs
    @cached_property
    def daily_active_users(self) -> DataFrame:
        return kpis.daily_active_users(self.active_days)

    @cached_property
    def monthly_active_users(self) -> DataFrame:
        return kpis.monthly_active_users(self.active_days)

    @cached_property
    def active_customers(self) -> DataFrame:
        return kpis.active_customers(self.dim_date, self.stg_subscriptions)

    @cached_property
    def daily_signups(self) -> DataFrame:
        return kpis.daily_signups(self.raw_users)

    @cached_property
    def daily_churned_users(self) -> DataFrame:
        return kpis.daily_churned_users(self.fact_churn)

    @cached_property
    def daily_tickets(self) -> DataFrame:
        return kpis.daily_tickets(self.fact_daily_support)

    @cached_property
    def daily_billing(self) -> DataFrame:
        return kpis.daily_billing(self.stg_invoices)

    @cached_property
    def kpi_daily(self) -> DataFrame:
        return kpis.kpi_daily(self.dim_date, self.daily_active_users, self.active_customers,
                              self.daily_signups, self.daily_churned_users, self.daily_tickets,
                              self.daily_billing)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return kpis.cohort_retention(self.raw_users, self.active_days)

    @cached_property
    def reactivated_users_monthly(self) -> DataFrame:
        return kpis.reactivated_users_monthly(self.active_days)

    @cached_property
    def onboarding_funnel_monthly(self) -> DataFrame:
        return kpis.onboarding_funnel_monthly(self.raw_users, self.raw_events)

    # marts
    @cached_property
    def user_daily(self) -> DataFrame:
        return marts.user_daily(self.dim_date, self.dim_user, self.fact_daily_activity,
                                self.fact_daily_support, self.settings.as_of, self.settings.days_back)

    @cached_property
    def subscription_monthly(self) -> DataFrame:
        return marts.subscription_monthly(self.fact_monthly_billing, self.raw_plans, self.fact_churn)

    @cached_property
    def customer_churn_summary(self) -> DataFrame:
        return marts.customer_churn_summary(self.raw_users, self.raw_subscriptions, self.raw_plans,
                                            self.raw_nps)

    # scoring and reports
    @cached_property
    def user_profile(self) -> DataFrame:
        return scoring.user_profile(self.dim_user)

    @cached_property
    def mrr_by_plan_month(self) -> DataFrame:
        return revenue.mrr_by_plan_month(self.fact_monthly_billing)

    @cached_property
    def mrr_movements_monthly(self) -> DataFrame:
        return history.mrr_movements(self.subscription_history, self.raw_plans, self.settings.as_of)

    @cached_property
    def revenue_retention_monthly(self) -> DataFrame:
        billed = history.billed_mrr(self.fact_monthly_billing, self.subscription_history, self.raw_plans)
        return history.revenue_retention(billed.checkpoint(), self.raw_users)

    @cached_property
    def payment_failure_summary(self) -> DataFrame:
        return revenue.payment_failure_summary(self.stg_invoices)

    @cached_property
    def feature_adoption_monthly(self) -> DataFrame:
        return revenue.feature_adoption_monthly(self.stg_events)
