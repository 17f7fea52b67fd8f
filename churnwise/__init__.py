"""churnwise: subscription analytics on Spark.

From a customer extract and three append-only feeds (product events, invoices,
support tickets) the package builds validated raw tables, a star schema, daily
KPIs, monthly cohort retention, billing schedules, risk scores and BI marts.
Every operator is a function from DataFrames to a DataFrame; the jobs in
``churnwise.plans`` compose them and store each layer as Parquet snapshots.
"""

__version__ = "0.1.0"
