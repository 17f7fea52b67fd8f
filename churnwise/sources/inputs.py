"""Reading the source tables of a warehouse run.

A source folder holds one Parquet table per input, ``<name>.parquet`` (a file
or a folder of files). Feeds are append-only logs whose stored order is their
arrival order; ``arrival`` records it as (file path within the table, row index
within the file), taken from Parquet's hidden ``_metadata`` column. It orders rows the
same way however the scan is split into tasks, so "first copy wins" is
deterministic on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARRIVAL = "arrival"

EXTRACT = "customer_extract"
EVENTS = "product_events"
INVOICES = "invoices"
TICKETS = "tickets"
SUBSCRIPTION_CHANGES = "subscription_events"
RUN_LOG = "etl_run_log"

EVENT_COLUMNS = ["event_id", "user_id", "event_time", "event_name", "properties_json"]
INVOICE_COLUMNS = ["invoice_id", "subscription_id", "amount_usd", "issued_at",
                   "paid_at", "failed_at", "failure_reason"]
TICKET_COLUMNS = ["ticket_id", "user_id", "created_at", "category", "resolved_at", "csat"]
SUBSCRIPTION_CHANGE_COLUMNS = ["change_id", "subscription_id", "changed_at", "change_type", "plan_type"]
RUN_LOG_COLUMNS = ["pipeline", "last_run_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_within(name: str) -> Column:
    """A row's file path behind the folder or file of table ``name``.

    It orders files like the whole path, but every sorted and shuffled row carries it, and the table's own path can be
    longer than the rest of the row.
    """
    path, table = F.col("_metadata.file_path"), f"/{name}.parquet"
    return F.substr(path, F.locate(table, path) + F.lit(len(table)))


def with_arrival(df: DataFrame, name: str) -> DataFrame:
    """Add the ``arrival`` order of a DataFrame read straight from the Parquet files of table ``name``."""
    return df.withColumn(ARRIVAL, F.struct(file_within(name).alias("file"), F.col("_metadata.row_index").alias("pos")))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = read_table(spark, folder, name)
    if columns is not None:
        df = df.select(*columns)
    return with_arrival(df, name)


@dataclass(frozen=True)
class SourceTables:
    """The input tables of one source folder."""

    spark: SparkSession
    folder: str

    def extract(self) -> DataFrame:
        return read_table(self.spark, self.folder, EXTRACT)

    def events(self) -> DataFrame:
        return read_feed(self.spark, self.folder, EVENTS, EVENT_COLUMNS)

    def invoices(self) -> DataFrame:
        return read_feed(self.spark, self.folder, INVOICES, INVOICE_COLUMNS)

    def tickets(self) -> DataFrame:
        return read_feed(self.spark, self.folder, TICKETS, TICKET_COLUMNS)

    def subscription_changes(self) -> DataFrame:
        return read_table(self.spark, self.folder, SUBSCRIPTION_CHANGES).select(*SUBSCRIPTION_CHANGE_COLUMNS)

    def run_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, RUN_LOG).select(*RUN_LOG_COLUMNS)
