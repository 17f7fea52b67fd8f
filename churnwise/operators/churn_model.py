"""Churn propensity: a logistic regression over per-user history, trained and
scored with Spark ML.

Features are one row per user, each history rolled up with a partial
aggregate before it meets the user dimension: profile (usage, NPS, base
revenue, plan, tenure), recent activity (events, active days and feature use
over the last 30 and 90 days), billing (invoices, failures, failed amount)
and support (tickets, mean CSAT, mean resolution hours). The label is whether
the subscription is canceled. A canceled customer's history ends the day before
the end date, so that the model learns what comes before a churn and not the
silence after it. The model then scores the active customers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar
from churnwise.session import checkpoint_dir

NUMERIC_FEATURES = (
    "usage_score", "nps_score", "base_mrr", "tenure_days",
    "events_30d", "active_days_30d", "events_90d", "active_days_90d", "feature_used_90d",
    "days_since_active", "invoices", "invoices_failed", "failed_amount",
    "tickets", "avg_csat", "avg_resolution_hours",
)


def churn_features(profile: DataFrame, subscriptions: DataFrame, activity: DataFrame,
                   billing: DataFrame, support: DataFrame, as_of) -> DataFrame:
    """One row per subscribed user: ``label`` (1 canceled), ``plan_id`` and the numeric features.

    Each user is measured up to ``as_of`` or, if canceled, the day before the end
    date. Canceled customers are left out if they have no end date or if it comes
    before the activity log holds 90 days: their last weeks are unknown.
    """
    day = calendar.as_date_literal(as_of)
    logged_from = activity.agg(F.min("activity_date")).first()[0]
    canceled = F.col("status") == F.lit("canceled")
    subs = (subscriptions.groupBy("user_id").agg(
                F.max(F.when(canceled, 1).otherwise(0)).alias("label"),
                F.min(F.when(canceled, F.least(F.date_sub("end_at", 1), day)).otherwise(day)).alias("until"),
                F.first("plan_id", ignorenulls=True).alias("plan_id"))
            .where((F.col("label") == 0) | (F.col("until") >= F.date_add(F.lit(logged_from).cast("date"), 90))))
    until = subs.select("user_id", "until")
    day = F.col("until")
    in_30 = F.col("activity_date") > F.date_sub(day, 30)
    in_90 = F.col("activity_date") > F.date_sub(day, 90)
    recent = activity.join(until, "user_id").where(F.col("activity_date") <= day)
    act = recent.groupBy("user_id").agg(
        F.sum(F.when(in_30, F.col("event_count")).otherwise(0)).alias("events_30d"),
        F.count_if(in_30).alias("active_days_30d"),
        F.sum(F.when(in_90, F.col("event_count")).otherwise(0)).alias("events_90d"),
        F.count_if(in_90).alias("active_days_90d"),
        F.sum(F.when(in_90, F.col("feature_used_count")).otherwise(0)).alias("feature_used_90d"),
        F.min(F.datediff(day, "activity_date")).alias("days_since_active"))
    billed = billing.join(until, "user_id").where(F.last_day("month_start") <= day)
    bill = billed.groupBy("user_id").agg(
        F.sum("invoices_issued").alias("invoices"), F.sum("invoices_failed").alias("invoices_failed"),
        F.sum("amount_failed_usd").cast("double").alias("failed_amount"))
    asked = support.join(until, "user_id").where(F.col("support_date") <= day)
    sup = asked.groupBy("user_id").agg(
        F.sum("tickets_created").alias("tickets"), F.avg("avg_csat").alias("avg_csat"),
        F.avg("avg_resolution_hours").alias("avg_resolution_hours"))
    base = profile.select("user_id", "usage_score", "nps_score", F.col("base_mrr").cast("double"), "signup_date")
    joined = (base.join(subs, "user_id", "inner").join(act, "user_id", "left")
              .join(bill, "user_id", "left").join(sup, "user_id", "left")
              .withColumn("tenure_days", F.datediff(day, F.col("signup_date")))
              .withColumn("days_since_active", F.coalesce("days_since_active", "tenure_days")))
    fills = {c: 0 for c in NUMERIC_FEATURES}
    fills["avg_csat"] = 3.0
    out = joined.select("user_id", F.col("label").cast("double"), "plan_id",
                        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
    return out.fillna(fills)


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCol="plan_id", outputCol="plan_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["plan_index"], outputCols=["plan_vec"])
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + ["plan_vec"], outputCol="raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, model])


def fit_churn_model(features: DataFrame, reg_param: float = 0.01):
    return churn_pipeline(reg_param).fit(features)


def score_customers(model, features: DataFrame) -> DataFrame:
    """Churn probability of each user in ``features``."""
    scored = model.transform(features)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_propensity(profile, subscriptions, activity, billing, support, as_of) -> DataFrame:
    """Fit on every customer whose history is known, score the ones whose subscription is still active."""
    checkpoint_dir(profile.sparkSession)
    features = churn_features(profile, subscriptions, activity, billing, support, as_of).checkpoint()
    model = fit_churn_model(features)
    active = features.where(F.col("label") == F.lit(0.0))
    return score_customers(model, active)
