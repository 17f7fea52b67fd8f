"""Dimensions and facts of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar


def dim_user(stg_users: DataFrame) -> DataFrame:
    """Current-state user dimension, no history."""
    return stg_users.select("user_id", "signup_date", "industry", "region", "sales_rep",
                            "usage_score", "nps_score", "base_mrr")


def dim_plan(stg_plans: DataFrame) -> DataFrame:
    return stg_plans.select("plan_id", "plan_name", "price_usd", "billing_period")


def spine_bounds(signup_dates: DataFrame, event_dates: DataFrame) -> DataFrame:
    """One row (lo, hi): the least and greatest signup or event date.

    Both inputs hold one date column ``d``. Each side is reduced to its own
    min and max first, so only two rows meet.
    """
    def minmax(df):
        return df.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))

    both = minmax(signup_dates).unionByName(minmax(event_dates))
    return both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar_days(bounds: DataFrame) -> DataFrame:
    """Every day of the one-row ``bounds`` (lo, hi), with calendar and ISO attributes."""
    days = bounds.select(F.explode(calendar.day_range(F.col("lo"), F.col("hi"))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"),
        calendar.month_start(d).alias("month_start"),
        F.weekofyear(d).alias("week"), calendar.iso_day_of_week(d).alias("day_of_week"))


def dim_date(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Every day from the first to the last signup or event, both included.

    Churn, invoice and ticket dates do not widen it. With no events the
    signups alone bound it; with neither it is empty.
    """
    bounds = spine_bounds(stg_users.select(F.col("signup_date").alias("d")),
                          stg_events.select(F.col("event_date").alias("d")))
    return calendar_days(bounds)


def fact_daily_activity(stg_events: DataFrame) -> DataFrame:
    """Per user and event day: event count, active flag and feature_used count."""
    return (stg_events.groupBy(F.col("event_date").alias("activity_date"), "user_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("event_name") == F.lit("feature_used")).alias("feature_used_count"))
            .select("activity_date", "user_id", "event_count",
                    F.lit(1).cast("int").alias("active_flag"), "feature_used_count"))


def fact_daily_support(stg_tickets: DataFrame) -> DataFrame:
    """Per user and creation day: tickets created, mean resolution hours, mean CSAT."""
    return (stg_tickets.groupBy(F.col("created_date").alias("support_date"), "user_id")
            .agg(F.count(F.lit(1)).alias("tickets_created"),
                 F.avg("resolution_hours").cast("double").alias("avg_resolution_hours"),
                 F.avg(F.col("csat").cast("double")).alias("avg_csat")))


def fact_monthly_billing(stg_invoices: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Per subscription and invoiced month: plan MRR, invoice counts and amounts.

    Invoices are rolled up to (month, subscription) before the join, so the
    join sees at most one row per subscription and month.
    """
    status = F.col("invoice_status")
    amount = F.col("amount_usd")
    zero = F.lit(0).cast("decimal(10,2)")
    monthly = (stg_invoices.groupBy("month_start", "subscription_id")
               .agg(F.count(F.lit(1)).alias("invoices_issued"),
                    F.count_if(status == F.lit("paid")).alias("invoices_paid"),
                    F.count_if(status == F.lit("failed")).alias("invoices_failed"),
                    F.sum(F.when(status == F.lit("paid"), amount).otherwise(zero)).alias("amount_paid_usd"),
                    F.sum(F.when(status == F.lit("failed"), amount).otherwise(zero)).alias("amount_failed_usd")))
    subs = stg_subscriptions.select("subscription_id", "user_id", "plan_id",
                                    F.col("plan_price_usd").alias("mrr_usd"))
    return monthly.join(subs, on="subscription_id", how="inner").select(
        "month_start", "subscription_id", "user_id", "plan_id",
        F.col("mrr_usd").cast("decimal(10,2)"), "invoices_issued", "invoices_paid", "invoices_failed",
        F.coalesce(F.col("amount_paid_usd"), F.lit(0)).cast("decimal(20,2)").alias("amount_paid_usd"),
        F.coalesce(F.col("amount_failed_usd"), F.lit(0)).cast("decimal(20,2)").alias("amount_failed_usd"))


def fact_churn(stg_subscriptions: DataFrame) -> DataFrame:
    """Canceled subscriptions that have an end date, dated at that end date."""
    return stg_subscriptions.where(
        (F.col("status") == F.lit("canceled")) & F.col("end_date").isNotNull()).select(
        F.col("end_date").alias("churn_date"), "subscription_id", "user_id", "plan_id")
