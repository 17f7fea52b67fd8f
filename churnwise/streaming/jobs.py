"""Streaming jobs over a source folder, each resumable from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import kpis, normalize, staging, star
from churnwise.plans.concurrency import run_all
from churnwise.plans.settings import RunSettings
from churnwise.session import new_work_dir
from churnwise.sources.inputs import EVENTS, INVOICES, TICKETS, SourceTables
from churnwise.streaming import feeds

FEED_SOURCES = {"raw_events": EVENTS, "raw_invoices": INVOICES, "raw_tickets": TICKETS}


def stream_ingest(spark: SparkSession, source_dir: str, table: str, root: str, maintain=(),
                  max_files_per_trigger=None) -> DataFrame:
    """Ingest one feed of ``source_dir`` as a stream into ``root``'s raw log; returns the log.

    The checkpoint lives under ``root``, so calling this again resumes where
    the last run stopped.
    """
    wh = feeds.stream_warehouse(spark, root)
    extract = SourceTables(spark, source_dir).extract()
    feeds.run_feed_stream(spark, wh, source_dir, FEED_SOURCES[table], table, extract,
                          f"{root.rstrip('/')}/_checkpoints/{table}", maintain, max_files_per_trigger)
    return wh.read(table)


def stream_ingest_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the events feed into a fresh raw events log; returns the log."""
    return stream_ingest(spark, source_dir, "raw_events", new_work_dir(spark, "stream-events"))


def stream_ingest_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the invoices feed into a fresh raw invoices log; returns the log."""
    return stream_ingest(spark, source_dir, "raw_invoices", new_work_dir(spark, "stream-invoices"))


def stream_ingest_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the tickets feed into a fresh raw tickets log; returns the log."""
    return stream_ingest(spark, source_dir, "raw_tickets", new_work_dir(spark, "stream-tickets"))


def maintain_daily_activity(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Keep fact_daily_activity current from the event stream; returns the fact."""
    stream_ingest(spark, source_dir, "raw_events", root, feeds.DELTAS["raw_events"], max_files_per_trigger)
    return feeds.merged_activity(feeds.stream_warehouse(spark, root))


def streaming_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity fact maintained from the event stream in a fresh folder."""
    return maintain_daily_activity(spark, source_dir, new_work_dir(spark, "stream-activity"))


def maintain_kpi_daily(spark: SparkSession, source_dir: str, root: str, settings: RunSettings = RunSettings(),
                       max_files_per_trigger=None) -> DataFrame:
    """Keep kpi_daily current while events, invoices and tickets arrive.

    The three streams run side by side, each maintaining its day-grain deltas
    in tables of its own; the KPI table is then put
    together from those small aggregates and the once-loaded extract. The
    spine is widened by every event date seen so far.
    """
    run_all({table: (lambda t=table: stream_ingest(spark, source_dir, t, root, feeds.DELTAS[t],
                                                   max_files_per_trigger))
             for table in ("raw_events", "raw_invoices", "raw_tickets")})
    wh = feeds.stream_warehouse(spark, root)
    typed = normalize.typed_extract(SourceTables(spark, source_dir).extract())
    users = normalize.raw_users(typed)
    subs = staging.stg_subscriptions(normalize.raw_subscriptions(typed), normalize.raw_plans(typed))
    activity = feeds.merged_activity(wh)
    spine = star.calendar_days(star.spine_bounds(
        users.select(F.col("created_at").alias("d")), activity.select(F.col("activity_date").alias("d"))))
    return kpis.kpi_daily(
        spine, kpis.daily_active_users(activity), kpis.active_customers(spine, subs), kpis.daily_signups(users),
        kpis.daily_churned_users(star.fact_churn(subs)), feeds.merged_tickets(wh), feeds.merged_billing(wh))


def streaming_kpi_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI table maintained from the three feed streams in a fresh folder."""
    return maintain_kpi_daily(spark, source_dir, new_work_dir(spark, "stream-kpi"))
