"""Streaming ingestion of the feeds and continuously maintained aggregates.

A feed is read with ``readStream`` as a folder of arriving Parquet files.
Each micro-batch goes through ``foreachBatch``:

1. rows are tagged accepted or rejected, accepted rows reduced to the first
   copy per key in arrival order (file time, file, row index), and keys already in the
   raw log are skipped, so replays and late files insert nothing twice;
2. the new rows, a delta of each aggregate that they feed, and the rejects are
   written aside;
3. all of them become visible at once.

A batch stopped anywhere has changed nothing, and one that is replayed finds its
keys stored and adds nothing. No event-time watermark is used, so no row is
ever dropped for lateness. Aggregates are read back as the sum of their deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise import schemas
from churnwise.operators import kpis, staging, star
from churnwise.plans.loading import append_new
from churnwise.sources.files import file_system
from churnwise.sources.inputs import ARRIVAL, file_within, table_path
from churnwise.sources.warehouse import Warehouse

DELTA_SCHEMAS = {
    "activity_deltas": schemas.columns_schema(
        "activity_date date, user_id string, event_count bigint, feature_used_count bigint"),
    "ticket_deltas": schemas.columns_schema("date_day date, tickets_created bigint"),
    "billing_deltas": schemas.columns_schema(
        "date_day date, invoices_failed bigint, paid_revenue_usd decimal(20,2)"),
}

FEED_SCHEMAS = {"raw_events": schemas.RAW_EVENTS, "raw_invoices": schemas.RAW_INVOICES,
                "raw_tickets": schemas.RAW_TICKETS}


def stream_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, schemas={**schemas.WAREHOUSE_TABLES, **DELTA_SCHEMAS})


def read_feed_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder`` (a folder of files, or one file)."""
    path = table_path(folder, name)
    fs, jpath = file_system(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.getFileStatus(jpath).isDirectory():
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return df.select(*[F.col(f.name) for f in schema.fields]).withColumn(ARRIVAL, F.struct(
        F.col("_metadata.file_modification_time").alias("arrived"), file_within(name).alias("file"), F.col("_metadata.row_index").alias("pos")))


def _activity_delta(fresh: DataFrame) -> DataFrame:
    return star.fact_daily_activity(staging.stg_events(fresh)).select(
        "activity_date", "user_id", "event_count", "feature_used_count")


def _ticket_delta(fresh: DataFrame) -> DataFrame:
    return staging.stg_tickets(fresh).groupBy(F.col("created_date").alias("date_day")).agg(
        F.count(F.lit(1)).alias("tickets_created"))


def _billing_delta(fresh: DataFrame) -> DataFrame:
    return kpis.daily_billing(staging.stg_invoices(fresh))


DELTAS = {"raw_events": [("activity_deltas", _activity_delta)],
          "raw_tickets": [("ticket_deltas", _ticket_delta)],
          "raw_invoices": [("billing_deltas", _billing_delta)]}


def run_feed_stream(spark: SparkSession, wh: Warehouse, source_dir: str, feed_name: str, table: str,
                    extract: DataFrame, checkpoint: str, maintain=(), max_files_per_trigger=None) -> None:
    """Process every file that has arrived (``availableNow``) and stop; rerun to resume."""
    stream = read_feed_stream(spark, source_dir, feed_name, FEED_SCHEMAS[table], max_files_per_trigger)

    def apply(batch_df, batch_id):
        append_new(wh, table, batch_df, extract, f"stream:{batch_id}", maintain)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def merged_activity(wh: Warehouse) -> DataFrame:
    """fact_daily_activity as the sum of its per-batch deltas."""
    return (wh.read("activity_deltas").groupBy("activity_date", "user_id")
            .agg(F.sum("event_count").cast("long").alias("event_count"),
                 F.sum("feature_used_count").cast("long").alias("feature_used_count"))
            .select("activity_date", "user_id", "event_count", F.lit(1).cast("int").alias("active_flag"),
                    "feature_used_count"))


def merged_tickets(wh: Warehouse) -> DataFrame:
    return wh.read("ticket_deltas").groupBy("date_day").agg(
        F.sum("tickets_created").cast("long").alias("tickets_created"))


def merged_billing(wh: Warehouse) -> DataFrame:
    return wh.read("billing_deltas").groupBy("date_day").agg(
        F.sum("invoices_failed").cast("long").alias("invoices_failed"),
        F.sum("paid_revenue_usd").cast("decimal(20,2)").alias("paid_revenue_usd"))
