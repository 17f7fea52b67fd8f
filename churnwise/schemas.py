"""Declared schemas of the warehouse tables, in column order."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Column types by the names used below.
TYPES = {
    "string": StringType(),
    "date": DateType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(10,2)": DecimalType(10, 2),
    "decimal(20,2)": DecimalType(20, 2),
}


def columns_schema(columns: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` with the type names of ``TYPES``."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(StructField(name, TYPES[type_name], True))
    return StructType(fields)


TYPED_EXTRACT = columns_schema(
    "customer_id string, industry string, region string, signup_date date, plan_type string, "
    "monthly_revenue decimal(10,2), churned int, renewal_date date, sales_rep string, "
    "usage_score int, nps_score int")

RAW_USERS = columns_schema("user_id string, created_at date, industry string, region string, sales_rep string")
RAW_PLANS = columns_schema("plan_id string, plan_name string, price_usd decimal(10,2), billing_period string")
RAW_SUBSCRIPTIONS = columns_schema(
    "subscription_id string, user_id string, plan_id string, start_at date, end_at date, "
    "status string, cancel_reason string")
RAW_NPS = columns_schema("nps_id string, user_id string, survey_at date, nps_score int")
RAW_USER_ATTRIBUTES = columns_schema(
    "user_id string, usage_score int, base_mrr decimal(10,2), nps_score int, updated_at timestamp_ntz")
RAW_EVENTS = columns_schema(
    "event_id string, user_id string, event_time timestamp_ntz, event_name string, properties_json string")
RAW_INVOICES = columns_schema(
    "invoice_id string, subscription_id string, amount_usd decimal(10,2), issued_at timestamp_ntz, "
    "paid_at timestamp_ntz, failed_at timestamp_ntz, failure_reason string")
RAW_TICKETS = columns_schema(
    "ticket_id string, user_id string, created_at timestamp_ntz, category string, "
    "resolved_at timestamp_ntz, csat int")
RUN_LOG = columns_schema("pipeline string, last_run_at timestamp_ntz")
REJECTS = columns_schema("source string, rule string, record_key string, record string")

DIM_USER = columns_schema(
    "user_id string, signup_date date, industry string, region string, sales_rep string, "
    "usage_score int, nps_score int, base_mrr decimal(10,2)")
DIM_DATE = columns_schema("date_day date, year int, month int, month_start date, week int, day_of_week int")
FACT_DAILY_ACTIVITY = columns_schema(
    "activity_date date, user_id string, event_count bigint, active_flag int, feature_used_count bigint")
FACT_DAILY_SUPPORT = columns_schema(
    "support_date date, user_id string, tickets_created bigint, avg_resolution_hours double, avg_csat double")
FACT_MONTHLY_BILLING = columns_schema(
    "month_start date, subscription_id string, user_id string, plan_id string, mrr_usd decimal(10,2), "
    "invoices_issued bigint, invoices_paid bigint, invoices_failed bigint, "
    "amount_paid_usd decimal(20,2), amount_failed_usd decimal(20,2)")
FACT_CHURN = columns_schema("churn_date date, subscription_id string, user_id string, plan_id string")
KPI_DAILY = columns_schema(
    "date_day date, dau bigint, active_customers bigint, new_signups bigint, churned_users bigint, "
    "churn_rate double, tickets_created bigint, invoices_failed bigint, paid_revenue_usd decimal(20,2)")
COHORT_RETENTION = columns_schema(
    "cohort_month date, active_month date, months_since_signup int, cohort_size bigint, "
    "active_users bigint, retention_rate double")
USER_DAILY = columns_schema(
    "date_day date, user_id string, industry string, region string, sales_rep string, signup_date date, "
    "usage_score int, nps_score int, base_mrr decimal(10,2), event_count bigint, active_flag int, "
    "feature_used_count bigint, tickets_created bigint, avg_resolution_hours double, avg_csat double")
SUBSCRIPTION_MONTHLY = columns_schema(
    "month_start date, subscription_id string, user_id string, plan_id string, plan_name string, "
    "plan_price_usd decimal(10,2), mrr_usd decimal(10,2), invoices_issued bigint, invoices_paid bigint, "
    "invoices_failed bigint, amount_paid_usd decimal(20,2), amount_failed_usd decimal(20,2), "
    "churned_flag int, churn_date date")
CUSTOMER_CHURN_SUMMARY = columns_schema(
    "user_id string, industry string, region string, signup_date date, sales_rep string, plan_name string, "
    "monthly_revenue decimal(10,2), status string, is_churned int, subscription_start date, "
    "subscription_end date, nps_score int")
SUBSCRIPTION_HISTORY = columns_schema(
    "subscription_id string, user_id string, plan_id string, valid_from date, valid_to date")
ERASED_CUSTOMERS = columns_schema("user_hash string")
TABLE_COUNTS = columns_schema("table_name string, row_count bigint")
INGEST_COUNTS = columns_schema("table_name string, inserted bigint, rejected bigint")

# Stored tables of the warehouse and their schemas.
WAREHOUSE_TABLES = {
    "raw_users": RAW_USERS,
    "raw_plans": RAW_PLANS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "raw_nps": RAW_NPS,
    "raw_user_attributes": RAW_USER_ATTRIBUTES,
    "raw_events": RAW_EVENTS,
    "raw_invoices": RAW_INVOICES,
    "raw_tickets": RAW_TICKETS,
    "etl_run_log": RUN_LOG,
    "raw_events_rejects": REJECTS,
    "raw_invoices_rejects": REJECTS,
    "raw_tickets_rejects": REJECTS,
    "dim_user": DIM_USER,
    "dim_plan": RAW_PLANS,
    "dim_date": DIM_DATE,
    "fact_daily_activity": FACT_DAILY_ACTIVITY,
    "fact_daily_support": FACT_DAILY_SUPPORT,
    "fact_monthly_billing": FACT_MONTHLY_BILLING,
    "fact_churn": FACT_CHURN,
    "kpi_daily": KPI_DAILY,
    "retention_cohort_monthly": COHORT_RETENTION,
    "bi_user_daily": USER_DAILY,
    "bi_subscription_monthly": SUBSCRIPTION_MONTHLY,
    "bi_kpi_daily": KPI_DAILY,
    "bi_cohort_retention": COHORT_RETENTION,
    "customer_churn_summary": CUSTOMER_CHURN_SUMMARY,
    "subscription_history": SUBSCRIPTION_HISTORY,
    "subscription_events_rejects": REJECTS,
    "erased_customers": ERASED_CUSTOMERS,
}
