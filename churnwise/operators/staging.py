"""Staging views: typed, joined and derived columns over the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar
from churnwise.functions.json import string_field


def stg_users(users: DataFrame, attributes: DataFrame) -> DataFrame:
    """Users with their scores and base revenue; NULL where attributes are absent."""
    attrs = attributes.select("user_id", "usage_score", "nps_score", "base_mrr")
    return users.join(attrs, on="user_id", how="left").select(
        "user_id", F.col("created_at").alias("signup_date"), "industry", "region", "sales_rep",
        F.col("usage_score").cast("int"), F.col("nps_score").cast("int"),
        F.col("base_mrr").cast("decimal(10,2)"))


def stg_plans(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name", F.col("price_usd").cast("decimal(10,2)"),
                        "billing_period")


def stg_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions with their plan price; a subscription without a plan is dropped."""
    prices = plans.select("plan_id", F.col("price_usd").cast("decimal(10,2)").alias("plan_price_usd"))
    return subscriptions.join(prices, on="plan_id", how="inner").select(
        "subscription_id", "user_id", "plan_id",
        F.col("start_at").alias("start_date"), F.col("end_at").alias("end_date"),
        "status", "cancel_reason", "plan_price_usd")


def stg_events(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id", "user_id", "event_time", "event_name", "properties_json",
        F.to_date("event_time").alias("event_date"),
        string_field(F.col("properties_json"), "feature").alias("feature"))


def invoice_status():
    """``paid`` when paid_at is set, else ``failed`` when failed_at is set, else ``open``."""
    return (F.when(F.col("paid_at").isNotNull(), F.lit("paid"))
            .when(F.col("failed_at").isNotNull(), F.lit("failed"))
            .otherwise(F.lit("open")))


def stg_invoices(invoices: DataFrame) -> DataFrame:
    issued = F.to_date("issued_at")
    return invoices.select(
        "invoice_id", "subscription_id", "amount_usd", "issued_at", "paid_at", "failed_at",
        "failure_reason", issued.alias("issued_date"),
        calendar.month_start(issued).alias("month_start"),
        invoice_status().alias("invoice_status"))


def stg_tickets(tickets: DataFrame) -> DataFrame:
    hours = calendar.seconds_between(F.col("created_at"), F.col("resolved_at")) / F.lit(3600.0)
    return tickets.select(
        "ticket_id", "user_id", "created_at", "category", "resolved_at", "csat",
        F.to_date("created_at").alias("created_date"),
        F.when(F.col("resolved_at").isNotNull(), hours).cast("double").alias("resolution_hours"))
