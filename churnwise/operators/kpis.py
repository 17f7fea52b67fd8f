"""Daily KPIs and monthly cohort retention.

Every daily measure is first reduced to one row per day; the KPI table is the
date spine left-joined to those small day-grain results. Day and month
tables are bounded by the calendar, not by the data, which is why they are
the only inputs broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import calendar


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Exact distinct active users per activity day."""
    return (activity.where(F.col("active_flag") == F.lit(1))
            .groupBy(F.col("activity_date").alias("date_day"))
            .agg(F.count_distinct("user_id").alias("dau")))


def monthly_active_users(activity: DataFrame) -> DataFrame:
    """Exact distinct active users per calendar month."""
    return (activity.where(F.col("active_flag") == F.lit(1))
            .groupBy(calendar.month_start(F.col("activity_date")).alias("month_start"))
            .agg(F.count_distinct("user_id").alias("mau")))


def approx_daily_active_users(stg_events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per event day.

    The sketch is built per task and merged, so repeated events and a very
    busy account cost one register update each and cannot bias the count.
    """
    return (stg_events.groupBy(F.col("event_date").alias("date_day"))
            .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("dau_estimate")))


def approx_monthly_active_users(stg_events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    return (stg_events.groupBy(calendar.month_start(F.col("event_date")).alias("month_start"))
            .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("mau_estimate")))


def reactivated_users_monthly(activity: DataFrame) -> DataFrame:
    """Per month with an active user: users who are back after at least one whole month without activity.

    Each user has at most one row per month before the months are put in order.
    """
    months = activity.select("user_id", calendar.month_start(F.col("activity_date")).alias("month_start")).distinct()
    before = F.lag("month_start").over(Window.partitionBy("user_id").orderBy("month_start"))
    return (months.withColumn("back", F.coalesce(before < F.add_months("month_start", -1), F.lit(False)))
            .groupBy("month_start").agg(F.count_if("back").alias("reactivated_users")))


def onboarding_funnel_monthly(users: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Per signup month: signups, and how many of them logged in, then used a feature, then exported a report.

    Only events from the signup date through the ``days``-th day count, each step at or after the one before it.
    Nothing puts a user's events in order, so an account with very many of them needs no task of its own: the first
    login and the last export enclose a feature's use exactly if all three steps were taken.
    """
    since_signup = F.date_diff(F.to_date("event_time"), "created_at")
    steps = (events.where(F.col("event_name").isin("login", "feature_used", "export_report"))
             .select("user_id", "event_name", "event_time")
             .join(users.select("user_id", "created_at"), "user_id")
             .where((since_signup >= 0) & (since_signup < days)).select("user_id", "event_name", "event_time"))
    when = lambda name: F.when(F.col("event_name") == name, F.col("event_time"))
    ends = (steps.groupBy("user_id").agg(F.min(when("login")).alias("first_login"), F.max(when("feature_used")).alias("last_use"),
                                         F.max(when("export_report")).alias("last_export"))
            .where("first_login is not null"))
    exported = (steps.where("event_name = 'feature_used'").join(ends.where("first_login <= last_export"), "user_id")
                .where("event_time between first_login and last_export")
                .groupBy("user_id").agg(F.lit(True).alias("exported")))
    return (users.select("user_id", calendar.month_start(F.col("created_at")).alias("cohort_month"))
            .join(ends, "user_id", "left").join(exported, "user_id", "left")
            .groupBy("cohort_month").agg(
                F.count("*").alias("signups"), F.count("first_login").alias("logged_in"),
                F.count_if(F.col("last_use") >= F.col("first_login")).alias("used_feature"),
                F.count("exported").alias("exported_report")))


def active_customers(spine: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Per spine day, distinct users with a subscription covering it.

    A subscription covers day d when start_date <= d and (end_date is NULL or
    end_date > d). Instead of joining every subscription to every day, each
    subscription contributes +1 at its start and -1 at its end. Deltas are
    summed per (user, day) first, so a user has at most one row per calendar
    day however many subscriptions it holds; a running sum per user finds the
    days on which the user becomes covered or uncovered, and those changes,
    summed per day, are bounded by the calendar. One running sum over the
    spine days and the change days then gives the distinct count; it reads the
    spine once and needs no bounds.
    """
    intervals = stg_subscriptions.select(
        "user_id", F.col("start_date").alias("s"), F.col("end_date").alias("e"),
    ).where(F.col("s").isNotNull() & (F.col("e").isNull() | (F.col("s") < F.col("e"))))
    deltas = (intervals.select("user_id", F.col("s").alias("d"), F.lit(1).alias("delta"))
              .unionByName(intervals.where(F.col("e").isNotNull())
                           .select("user_id", F.col("e").alias("d"), F.lit(-1).alias("delta")))
              .groupBy("user_id", "d").agg(F.sum("delta").alias("delta"))
              .where(F.col("delta") != F.lit(0)))
    per_user = Window.partitionBy("user_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    covered = deltas.withColumn("after", F.sum("delta").over(per_user))
    before = F.col("after") - F.col("delta")
    changes = covered.select(
        "d", F.when((before <= 0) & (F.col("after") > 0), 1)
        .when((before > 0) & (F.col("after") <= 0), -1).otherwise(0).alias("change"))
    per_day = (changes.groupBy(F.col("d").alias("date_day")).agg(F.sum("change").alias("change"))
               .select("date_day", "change", F.lit(False).alias("on_spine")))
    days = spine.select("date_day", F.lit(0).cast("long").alias("change"), F.lit(True).alias("on_spine"))
    merged = (days.unionByName(per_day).groupBy("date_day")
              .agg(F.sum("change").alias("change"), F.max("on_spine").alias("on_spine")))
    in_order = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    running = merged.select("date_day", "on_spine",
                            F.sum("change").over(in_order).cast("long").alias("active_customers"))
    return running.where(F.col("on_spine") & (F.col("active_customers") > 0)).select(
        "date_day", "active_customers")


def daily_signups(users: DataFrame) -> DataFrame:
    """Users per signup date (``created_at`` of raw users)."""
    return users.groupBy(F.col("created_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("new_signups"))


def daily_churned_users(churn: DataFrame) -> DataFrame:
    return churn.groupBy(F.col("churn_date").alias("date_day")).agg(
        F.count_distinct("user_id").alias("churned_users"))


def daily_tickets(support: DataFrame) -> DataFrame:
    return support.groupBy(F.col("support_date").alias("date_day")).agg(
        F.sum("tickets_created").cast("long").alias("tickets_created"))


def daily_billing(stg_invoices: DataFrame) -> DataFrame:
    """Failed invoices and paid revenue per issue date (money belongs to the issue date)."""
    status = F.col("invoice_status")
    paid = F.sum(F.when(status == F.lit("paid"), F.col("amount_usd"))
                 .otherwise(F.lit(0).cast("decimal(10,2)")))
    return (stg_invoices.groupBy(F.col("issued_date").alias("date_day"))
            .agg(F.count_if(status == F.lit("failed")).alias("invoices_failed"),
                 F.coalesce(paid, F.lit(0)).cast("decimal(20,2)").alias("paid_revenue_usd")))


def _zero_filled(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def kpi_daily(spine: DataFrame, dau: DataFrame, customers: DataFrame, signups: DataFrame,
              churned: DataFrame, tickets: DataFrame, billing: DataFrame) -> DataFrame:
    """The day-grain measures on the spine, zero-filled; values off the spine vanish."""
    out = spine.select("date_day")
    for part in (dau, customers, signups, churned, tickets, billing):
        out = out.join(part, on="date_day", how="left")
    active = F.coalesce(F.col("active_customers"), F.lit(0))
    churned_n = F.coalesce(F.col("churned_users"), F.lit(0))
    return out.select(
        "date_day", _zero_filled("dau"), _zero_filled("active_customers"),
        _zero_filled("new_signups"), _zero_filled("churned_users"),
        F.when(active > 0, churned_n.cast("double") / active.cast("double")).alias("churn_rate"),
        _zero_filled("tickets_created"), _zero_filled("invoices_failed"),
        F.coalesce(F.col("paid_revenue_usd"), F.lit(0)).cast("decimal(20,2)").alias("paid_revenue_usd"))


def cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per signup month and later active month: cohort size, active users, rate.

    Activity is reduced to distinct (user, month) before it meets the distinct
    (user, cohort) pairs, so the busiest account contributes one row per month
    and a plain count per (cohort, month) is the distinct count. Cohort sizes are one
    row per signup month, bounded by the calendar, and broadcast.
    """
    cohorts = users.select("user_id", calendar.month_start(F.col("created_at")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = activity.select("user_id", calendar.month_start(F.col("activity_date")).alias("active_month")
                             ).distinct()
    members = cohorts.where(F.col("cohort_month").isNotNull()).distinct()
    active = (months.join(members, on="user_id", how="inner")
              .where(F.col("active_month") >= F.col("cohort_month"))
              .groupBy("cohort_month", "active_month")
              .agg(F.count(F.lit(1)).alias("active_users")))
    out = active.join(F.broadcast(sizes), on="cohort_month", how="inner")
    return out.select(
        "cohort_month", "active_month",
        F.months_between(F.col("active_month"), F.col("cohort_month")).cast("int").alias("months_since_signup"),
        F.col("cohort_size").cast("long"), F.col("active_users").cast("long"),
        (F.col("active_users").cast("double") / F.col("cohort_size").cast("double")).alias("retention_rate"))
