"""Typing the customer extract and splitting it into the raw entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions import calendar, values

REQUIRED_COLUMNS = (
    "customer_id", "industry", "region", "signup_date", "plan_type", "monthly_revenue",
    "churned", "renewal_date", "sales_rep", "usage_score", "nps_score",
)


class MissingColumnsError(ValueError):
    """The extract lacks required columns; ``missing`` lists them in name order."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("customer extract lacks required columns: " + ", ".join(self.missing))


def missing_columns(columns, required=REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """The required columns of ``df``; raises :class:`MissingColumnsError` if any is absent."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*required)


def missing_column_report(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per missing required column with its 1-based rank in name order."""
    spark = df.sparkSession
    rows = [(name, rank) for rank, name in enumerate(missing_columns(df.columns, required), start=1)]
    return spark.createDataFrame(rows, "column_name string, column_rank int")


def typed_extract(extract: DataFrame, na_values=values.NA_TOKENS,
                  date_format: str = values.DATE_FORMAT) -> DataFrame:
    """Type the text extract: NA tokens to NULL, strict signup dates and churn flags,
    lenient renewal dates, money rounded to cents, integers without range checks."""
    src = require_columns(extract)
    text = {c: values.null_if_na(F.col(c).cast("string"), na_values) for c in REQUIRED_COLUMNS}
    return src.select(
        text["customer_id"].alias("customer_id"),
        text["industry"].alias("industry"),
        text["region"].alias("region"),
        values.strict_date(text["signup_date"], "signup_date", date_format).alias("signup_date"),
        text["plan_type"].alias("plan_type"),
        values.parse_money(text["monthly_revenue"]).alias("monthly_revenue"),
        values.strict_int(text["churned"], "churned").alias("churned"),
        values.parse_date(text["renewal_date"], date_format).alias("renewal_date"),
        text["sales_rep"].alias("sales_rep"),
        values.parse_int(text["usage_score"]).alias("usage_score"),
        values.parse_int(text["nps_score"]).alias("nps_score"),
    )


def plan_id_of(plan_type: Column) -> Column:
    """Stripped, lower-cased plan type plus ``_m``."""
    return F.concat(F.lower(values.strip_whitespace(plan_type)), F.lit("_m"))


def raw_users(typed: DataFrame) -> DataFrame:
    return typed.select(
        F.col("customer_id").alias("user_id"),
        F.col("signup_date").alias("created_at"),
        "industry", "region", "sales_rep")


def raw_plans(typed: DataFrame) -> DataFrame:
    """One monthly plan per exact plan type, priced at the exact median revenue.

    The median is taken over whole cents, so an even count averages two
    integers exactly before rounding half up to the cent.
    """
    cents = (F.col("monthly_revenue") * F.lit(100)).cast("long")
    priced = (typed.filter(F.col("plan_type").isNotNull())
              .groupBy("plan_type")
              .agg(F.median(cents).alias("median_cents")))
    return priced.select(
        plan_id_of(F.col("plan_type")).alias("plan_id"),
        F.col("plan_type").alias("plan_name"),
        values.money_from_cents(F.round(F.col("median_cents"), 0)).alias("price_usd"),
        F.lit("monthly").alias("billing_period"))


def raw_subscriptions(typed: DataFrame) -> DataFrame:
    canceled = F.col("churned") == F.lit(1)
    return typed.select(
        F.concat(F.lit("sub_"), F.col("customer_id")).alias("subscription_id"),
        F.col("customer_id").alias("user_id"),
        plan_id_of(F.col("plan_type")).alias("plan_id"),
        F.col("signup_date").alias("start_at"),
        F.when(canceled, F.col("renewal_date")).cast("date").alias("end_at"),
        F.when(canceled, F.lit("canceled")).otherwise(F.lit("active")).alias("status"),
        F.lit(None).cast("string").alias("cancel_reason"))


def raw_nps(typed: DataFrame) -> DataFrame:
    return typed.select(
        F.concat(F.lit("nps_"), F.col("customer_id")).alias("nps_id"),
        F.col("customer_id").alias("user_id"),
        F.coalesce(F.col("renewal_date"), F.col("signup_date")).alias("survey_at"),
        F.col("nps_score").cast("int").alias("nps_score"))


def raw_user_attributes(typed: DataFrame, loaded_at) -> DataFrame:
    return typed.select(
        F.col("customer_id").alias("user_id"),
        F.col("usage_score").cast("int").alias("usage_score"),
        F.col("monthly_revenue").cast("decimal(10,2)").alias("base_mrr"),
        F.col("nps_score").cast("int").alias("nps_score"),
        calendar.as_timestamp_literal(loaded_at).alias("updated_at"))
