"""Revenue, payment, support, churn-risk and product-adoption reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar
from churnwise.sources.inputs import ARRIVAL


def mrr_by_plan_month(billing: DataFrame) -> DataFrame:
    """Billed subscriptions, MRR and collected amounts per plan and month."""
    return billing.groupBy("month_start", "plan_id").agg(
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.sum("mrr_usd").cast("decimal(20,2)").alias("mrr_usd"),
        F.sum("amount_paid_usd").cast("decimal(20,2)").alias("amount_paid_usd"),
        F.sum("amount_failed_usd").cast("decimal(20,2)").alias("amount_failed_usd"))


def payment_failure_summary(stg_invoices: DataFrame) -> DataFrame:
    """Per issue month and failure reason: invoices still failed, their amount, and
    failed invoices that were paid later (recovered)."""
    failed = stg_invoices.where(F.col("failed_at").isNotNull() & F.col("failure_reason").isNotNull())
    status = F.col("invoice_status")
    amount = F.when(status == F.lit("failed"), F.col("amount_usd")).otherwise(F.lit(0).cast("decimal(10,2)"))
    return failed.groupBy("month_start", "failure_reason").agg(
        F.count_if(status == F.lit("failed")).alias("failed_invoices"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)").alias("failed_amount_usd"),
        F.count_if(F.col("paid_at").isNotNull()).alias("recovered_invoices"))


def revenue_reconciliation(copies: DataFrame) -> DataFrame:
    """Per month: paid revenue by the first and by the last delivered copy of each invoice.

    The warehouse keeps the first copy, so what a later one settles is missing from its reports.
    """
    status = (F.when(F.col("paid_at").isNotNull(), "paid").when(F.col("failed_at").isNotNull(), "failed").otherwise("open"))
    state = F.struct("issued_at", status.alias("status"), "amount_usd")
    ends = copies.groupBy("invoice_id").agg(F.min_by(state, ARRIVAL).alias("recorded"), F.max_by(state, ARRIVAL).alias("latest"))
    changed = (F.col("recorded.status") != F.col("latest.status")) | (F.col("recorded.amount_usd") != F.col("latest.amount_usd"))
    paid = lambda copy: F.coalesce(F.sum(F.when(F.col(f"{copy}.status") == "paid", F.col(f"{copy}.amount_usd"))),
                                   F.lit(0)).cast("decimal(20,2)")
    return (ends.groupBy(calendar.month_start(F.to_date("recorded.issued_at")).alias("month_start"))
            .agg(F.count("*").alias("invoices"), F.count_if(changed).alias("changed_invoices"),
                 paid("recorded").alias("recorded_paid_usd"), paid("latest").alias("latest_paid_usd"))
            .withColumn("missing_usd", (F.col("latest_paid_usd") - F.col("recorded_paid_usd")).cast("decimal(20,2)")))


def feature_adoption_monthly(stg: DataFrame) -> DataFrame:
    """Distinct users and events per feature and month, from feature_used events."""
    used = stg.where((F.col("event_name") == F.lit("feature_used")) & F.col("feature").isNotNull())
    return used.groupBy(calendar.month_start(F.col("event_date")).alias("month_start"), "feature").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))


def support_sla_daily(stg_tickets: DataFrame, hours: float = 24) -> DataFrame:
    """Per creation day and category: tickets, those resolved within ``hours``, and their share.

    Unresolved tickets count as late, however young they are.
    """
    return (stg_tickets.groupBy("created_date", "category")
            .agg(F.count("*").alias("tickets"), F.count_if(F.col("resolution_hours") <= hours).alias("resolved_24h"))
            .withColumn("sla_share", F.col("resolved_24h") / F.col("tickets")))


def churn_risk_by_segment(summary: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Per industry, region and plan: customers, how many churned, and the mean churn probability of the others."""
    active = probabilities.groupBy("user_id").agg(F.first("churn_probability").alias("churn_probability"))
    risk = F.when(F.col("is_churned") == 0, F.col("churn_probability"))
    return (summary.join(active, "user_id", "left").groupBy("industry", "region", "plan_name")
            .agg(F.count("*").alias("customers"), F.sum("is_churned").alias("churned_customers"),
                 F.avg("is_churned").alias("churn_rate"), F.avg(risk).alias("mean_churn_probability")))
