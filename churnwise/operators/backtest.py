"""How well the churn model would have done: scores as of a past date against who left afterwards.

The model is fitted on the customers of one horizon before the cutoff, whose fate
was known by then, and scores the customers of the cutoff. Both are described by what
was known on their date: feed rows up to it, payments and answers made by then,
the plan held then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar
from churnwise.operators import staging, star
from churnwise.operators.churn_model import churn_features, fit_churn_model, score_customers
from churnwise.operators.history import plan_held_on
from churnwise.operators.ranking import with_place
from churnwise.session import checkpoint_dir


def customers_on(subscriptions: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Subscriptions live after ``day``, with ``left``: whether they end within ``horizon`` days of it."""
    date = calendar.as_date_literal(day)
    live = (F.col("end_date") > date) | (F.col("end_date").isNull() & (F.col("status") != "canceled"))
    return subscriptions.where((F.col("start_date") <= date) & live).withColumn(
        "left", F.coalesce(F.col("end_date") <= F.date_add(date, horizon), F.lit(False)).cast("double"))


def known_invoices(invoices: DataFrame, day: dt.date) -> DataFrame:
    """Invoices issued by the end of ``day``, without payments and failures that came later."""
    known = lambda name: F.when(F.to_date(name) <= calendar.as_date_literal(day), F.col(name)).alias(name)
    failed = F.when(F.to_date("failed_at") <= calendar.as_date_literal(day), F.col("failure_reason")).alias("failure_reason")
    return invoices.where(F.to_date("issued_at") <= calendar.as_date_literal(day)).select(
        *[known(c) if c in ("paid_at", "failed_at") else failed if c == "failure_reason" else F.col(c) for c in invoices.columns])


def known_tickets(tickets: DataFrame, day: dt.date) -> DataFrame:
    """Tickets opened by the end of ``day``; what was resolved later is still open and without a rating."""
    done = F.to_date("resolved_at") <= calendar.as_date_literal(day)
    return tickets.where(F.to_date("created_at") <= calendar.as_date_literal(day)).select(
        *[F.when(done, F.col(c)).alias(c) if c in ("resolved_at", "csat") else F.col(c) for c in tickets.columns])


def features_on(day: dt.date, customers: DataFrame, profile: DataFrame, history: DataFrame, subscriptions: DataFrame,
                activity: DataFrame, invoices: DataFrame, tickets: DataFrame) -> DataFrame:
    """The churn model's features of ``customers`` as known at the end of ``day``, and ``label``, who left later."""
    held = plan_held_on(history, day)
    then = customers.select("subscription_id", "user_id").join(held, "subscription_id", "left").select(
        "user_id", "plan_id", F.lit("active").alias("status"), F.lit(None).cast("date").alias("end_at"))
    # The billing fact takes a subscription's user from here; its plan and price come from today and aren't features.
    billing = star.fact_monthly_billing(staging.stg_invoices(known_invoices(invoices, day)), subscriptions)
    support = star.fact_daily_support(staging.stg_tickets(known_tickets(tickets, day)))
    found = churn_features(profile, then, activity.where(F.col("activity_date") <= calendar.as_date_literal(day)),
                           billing, support, day)
    return found.drop("label").join(customers.select("user_id", F.col("left").alias("label")), "user_id")


def risk_deciles(scored: DataFrame) -> DataFrame:
    """Tenths of the customers by falling ``churn_probability`` with their true churn; sizes differ by one at most."""
    placed = with_place(scored, F.desc("churn_probability"), "user_id")
    total = scored.count()
    small, larger = total // 10, total % 10
    in_larger = larger * (small + 1)
    place = F.col("place") - 1
    rest = F.lit(larger) + F.floor((place - in_larger) / max(small, 1))
    decile = F.when(place < in_larger, F.floor(place / (small + 1))).otherwise(rest) + 1
    return placed.groupBy(decile.cast("int").alias("risk_decile")).agg(
        F.count("*").alias("customers"), F.sum("label").cast("bigint").alias("churned_customers"),
        F.avg("label").alias("churn_rate"), F.avg("churn_probability").alias("mean_churn_probability"))


def score_past_customers(profile: DataFrame, subscriptions: DataFrame, history: DataFrame, activity: DataFrame,
                         invoices: DataFrame, tickets: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """``user_id``, ``churn_probability`` and ``label`` of all customers of the ``cutoff``."""
    checkpoint_dir(profile.sparkSession)
    facts = profile, history, subscriptions, activity, invoices, tickets
    earlier = cutoff - dt.timedelta(days=horizon)
    known = customers_on(subscriptions, earlier, horizon)
    model = fit_churn_model(features_on(earlier, known, *facts).checkpoint())
    found = features_on(cutoff, customers_on(subscriptions, cutoff, horizon), *facts).checkpoint()
    return score_customers(model, found).join(found.select("user_id", "label"), "user_id").checkpoint()
