"""Per-user scores of the usage model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import scores

DEFAULT_USAGE = 50
DEFAULT_NPS = 7


def user_profile(dim_users: DataFrame) -> DataFrame:
    """The user dimension with missing scores imputed: usage 50, NPS 7, revenue 0."""
    return dim_users.select(
        "user_id", "signup_date", "industry", "region", "sales_rep",
        F.coalesce(F.col("usage_score"), F.lit(DEFAULT_USAGE)).cast("int").alias("usage_score"),
        F.coalesce(F.col("nps_score"), F.lit(DEFAULT_NPS)).cast("int").alias("nps_score"),
        F.coalesce(F.col("base_mrr"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("base_mrr"))


def activity_score(profile: DataFrame) -> DataFrame:
    return profile.select("user_id", scores.activity_rate(F.col("usage_score")).alias("activity_rate"))


def payment_risk(schedule: DataFrame, profile: DataFrame) -> DataFrame:
    """Failure probability of each due invoice; unknown users take usage 50 and NPS 7."""
    prof = profile.select("user_id", "usage_score", "nps_score")
    joined = schedule.join(prof, on="user_id", how="left")
    u = F.coalesce(F.col("usage_score"), F.lit(DEFAULT_USAGE))
    n = F.coalesce(F.col("nps_score"), F.lit(DEFAULT_NPS))
    return joined.select("invoice_id", "user_id",
                         scores.payment_failure_probability(u, n).alias("failure_probability"))


def support_risk(profile: DataFrame) -> DataFrame:
    u, n = F.col("usage_score"), F.col("nps_score")
    return profile.select("user_id", scores.ticket_probability(u, n).alias("ticket_probability"),
                          scores.baseline_csat(n).alias("baseline_csat"))
