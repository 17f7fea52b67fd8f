"""BI marts built on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar

#: Rows of the user-day panel that one task makes and sorts.
PANEL_ROWS = 1_000_000


def recent_days(spine: DataFrame, as_of, days_back: int = 90) -> DataFrame:
    """Spine days on or after ``as_of - days_back``, with no upper bound."""
    first = F.date_sub(calendar.as_date_literal(as_of), int(days_back))
    return spine.where(F.col("date_day") >= first).select("date_day")


def _by_day(facts: DataFrame, day: str, columns: list[str], name: str) -> DataFrame:
    """One row per user: a map ``name`` from day to the ``columns`` of that day's fact."""
    entry = F.struct(F.col(day), F.struct(*columns))
    return facts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def user_daily(spine: DataFrame, users: DataFrame, activity: DataFrame, support: DataFrame,
               as_of, days_back: int = 90) -> DataFrame:
    """Dense user-by-day panel of the recent spine days.

    The spine is a contiguous range between two dates computed once. Both facts are filtered to
    the same days, so their scans prune by date, and joined to the users before each user expands to its
    days with ``explode(sequence(...))``: users and facts are shuffled, the many times larger panel never is.
    The facts have one row per user and day.
    """
    first_day, last_day = recent_days(spine, as_of, days_back).agg(
        F.min("date_day"), F.max("date_day")).first()
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    first = F.date_sub(calendar.as_date_literal(as_of), int(days_back))
    act = _by_day(activity.where(F.col("activity_date") >= first), "activity_date",
                  ["event_count", "active_flag", "feature_used_count"], "activity")
    sup = _by_day(support.where(F.col("support_date") >= first), "support_date",
                  ["tickets_created", "avg_resolution_hours", "avg_csat"], "support")
    days = (last_day - first_day).days + 1 if first_day else 0
    # Spark sizes partitions by what is shuffled, not by the panel that a task makes of it. A join would undo an earlier repartition.
    parts = users.count() * days // PANEL_ROWS + 1
    grid = (users.join(act, on="user_id", how="left").join(sup, on="user_id", how="left").repartition(parts, "user_id")
            .withColumn("date_day", F.explode(calendar.day_range(lo, hi))))
    joined = grid.withColumns({"activity": F.try_element_at("activity", "date_day"),
                               "support": F.try_element_at("support", "date_day")})
    return joined.select(
        "date_day", "user_id", "industry", "region", "sales_rep", "signup_date",
        "usage_score", "nps_score", "base_mrr",
        F.coalesce(F.col("activity.event_count"), F.lit(0)).cast("long").alias("event_count"),
        F.coalesce(F.col("activity.active_flag"), F.lit(0)).cast("int").alias("active_flag"),
        F.coalesce(F.col("activity.feature_used_count"), F.lit(0)).cast("long").alias("feature_used_count"),
        F.coalesce(F.col("support.tickets_created"), F.lit(0)).cast("long").alias("tickets_created"),
        F.col("support.avg_resolution_hours").cast("double").alias("avg_resolution_hours"),
        F.col("support.avg_csat").cast("double").alias("avg_csat"))


def subscription_monthly(billing: DataFrame, plans: DataFrame, churn: DataFrame) -> DataFrame:
    """Billing months with plan name and price, flagging the month of the churn.

    A churn in a month without invoices appears nowhere.
    """
    plan_cols = plans.select("plan_id", "plan_name", F.col("price_usd").alias("plan_price_usd"))
    churn_months = churn.select(
        "subscription_id", calendar.month_start(F.col("churn_date")).alias("month_start"),
        "churn_date").groupBy("subscription_id", "month_start").agg(F.min("churn_date").alias("churn_date"))
    joined = (billing.join(plan_cols, on="plan_id", how="inner")
              .join(churn_months, on=["subscription_id", "month_start"], how="left"))
    return joined.select(
        "month_start", "subscription_id", "user_id", "plan_id", "plan_name",
        F.col("plan_price_usd").cast("decimal(10,2)"), F.col("mrr_usd").cast("decimal(10,2)"),
        "invoices_issued", "invoices_paid", "invoices_failed", "amount_paid_usd", "amount_failed_usd",
        F.when(F.col("churn_date").isNotNull(), 1).otherwise(0).cast("int").alias("churned_flag"),
        "churn_date")


def customer_churn_summary(users: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                           nps: DataFrame) -> DataFrame:
    """One wide row per subscribed customer: profile, plan, price, status, NPS.

    ``monthly_revenue`` is the plan's price. A canceled customer without an end
    date is still churned. The caller checks that ``user_id`` stays unique.
    """
    subs = subscriptions.select("user_id", "plan_id", "status",
                                F.col("start_at").alias("subscription_start"),
                                F.col("end_at").alias("subscription_end"))
    plan_cols = plans.select("plan_id", "plan_name", F.col("price_usd").alias("monthly_revenue"))
    scores = nps.select("user_id", "nps_score")
    joined = (users.join(subs, on="user_id", how="inner")
              .join(plan_cols, on="plan_id", how="inner")
              .join(scores, on="user_id", how="left"))
    return joined.select(
        "user_id", "industry", "region", F.col("created_at").alias("signup_date"), "sales_rep",
        "plan_name", F.col("monthly_revenue").cast("decimal(10,2)"), "status",
        F.when(F.col("status") == F.lit("canceled"), 1).otherwise(0).cast("int").alias("is_churned"),
        "subscription_start", "subscription_end", F.col("nps_score").cast("int"))
