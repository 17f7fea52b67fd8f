"""Writing small source folders for tests, one Parquet file per table in row order."""

import datetime as dt
import os
import tempfile

from churnwise.schemas import RAW_EVENTS, RAW_INVOICES, RAW_TICKETS, RUN_LOG

EXTRACT_COLUMNS = ["customer_id", "industry", "region", "signup_date", "plan_type", "monthly_revenue",
                   "churned", "renewal_date", "sales_rep", "usage_score", "nps_score"]
EXTRACT_DDL = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)


def ts(text):
    return dt.datetime.fromisoformat(text)


def write_sources(spark, extract=(), events=(), invoices=(), tickets=(), run_log=(), folder=None,
                  extract_ddl=EXTRACT_DDL):
    folder = folder or tempfile.mkdtemp(prefix="churnwise-src-")
    tables = {
        "customer_extract": (list(extract), extract_ddl),
        "product_events": (list(events), RAW_EVENTS),
        "invoices": (list(invoices), RAW_INVOICES),
        "tickets": (list(tickets), RAW_TICKETS),
        "etl_run_log": (list(run_log), RUN_LOG),
    }
    for name, (rows, schema) in tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)
    return folder


# A worked example of five customers, made up for the tests.
EXAMPLE_EXTRACT = [
    ("A", "Retail", "EU", "2024-01-30", "Basic", "10.00", "0", "2025-01-30", "r1", "80", "9"),
    ("B", "Retail", "US", "2024-01-30", "Basic", "20.00", "1", "2024-02-01", "r1", "20", "3"),
    ("C", "Health", "EU", "2024-01-31", "Pro", "50.00", "1", "not-a-date", "r2", "", ""),
    ("D", "Health", "US", "2024-02-01", "Pro", "70.00", "1", "2024-03-15", "r2", "45", "7"),
    ("E", "Energy", "US", "2024-02-02", "Pro", "200.00", "1", "2024-02-02", "r2", "100", "5"),
]
EXAMPLE_EVENTS = [
    ("e1", "A", ts("2024-01-30 10:00:00"), "login", None),
    ("e2", "A", ts("2024-01-30 23:59:59"), "feature_used", '{"feature":"alerts"}'),
    ("e3", "B", ts("2024-01-31 00:00:00"), "login", "{}"),
    ("e4", "D", ts("2024-01-31 12:00:00"), "login", "{}"),
    ("e5", "A", ts("2024-02-01 08:00:00"), "login", "{}"),
    ("e6", "E", ts("2024-02-01 09:00:00"), "feature_used", '{"feature":null}'),
    ("e7", "B", ts("2024-02-03 09:00:00"), "login", "{}"),
]
EXAMPLE_INVOICES = [
    ("i1", "sub_A", 15, ts("2024-01-01 09:00:00"), ts("2024-01-01 10:00:00"), None, None),
    ("i2", "sub_A", 15, ts("2024-02-01 09:00:00"), ts("2024-02-02 09:00:00"), ts("2024-02-01 11:00:00"), "expired_card"),
    ("i3", "sub_B", 15, ts("2024-02-01 09:00:00"), None, ts("2024-02-01 12:00:00"), "bank_declined"),
    ("i4", "sub_D", 70, ts("2024-02-01 09:00:00"), None, None, None),
]
EXAMPLE_TICKETS = [
    ("t1", "B", ts("2024-01-31 10:00:00"), "billing", ts("2024-01-31 11:30:00"), 2),
    ("t2", "B", ts("2024-01-31 12:00:00"), "bug", None, None),
    ("t3", "C", ts("2024-02-02 00:00:00"), "how_to", None, None),
]


def example_invoices():
    import decimal
    return [(a, b, decimal.Decimal(c).quantize(decimal.Decimal("0.01")), d, e, f, g)
            for a, b, c, d, e, f, g in EXAMPLE_INVOICES]


def write_example(spark, **overrides):
    args = dict(extract=EXAMPLE_EXTRACT, events=EXAMPLE_EVENTS, invoices=example_invoices(),
                tickets=EXAMPLE_TICKETS)
    args.update(overrides)
    return write_sources(spark, **args)
