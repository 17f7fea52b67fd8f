"""The end-to-end warehouse job and the jobs it is made of, run over a source folder.

Each ``*_job`` function takes a SparkSession and a folder of source tables,
builds a fresh warehouse under the session's checkpoint folder (see
:mod:`churnwise.session`), runs the job and returns its report. ``run_warehouse``
is the daily entry point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.plans import erasure, loading, star_build
from churnwise.plans.settings import RunSettings
from churnwise.session import checkpoint_dir, new_work_dir
from churnwise.sources import export
from churnwise.sources.csv_extract import csv_scan
from churnwise.sources.inputs import SourceTables
from churnwise.sources.warehouse import Warehouse

DEFAULTS = RunSettings()

RAW_TABLES = ("raw_users", "raw_plans", "raw_subscriptions", "raw_nps", "raw_user_attributes",
              "raw_events", "raw_invoices", "raw_tickets", "etl_run_log")


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return loading.open_warehouse(spark, new_work_dir(spark, purpose))


def loaded_with_history(spark: SparkSession, source_dir: str, purpose: str,
                        settings: RunSettings = DEFAULTS) -> Warehouse:
    """A warehouse holding the loaded extract and the whole history of the feeds."""
    wh = fresh_warehouse(spark, purpose)
    src = SourceTables(spark, source_dir)
    loading.load_customer_extract(wh, src.extract(), settings.loaded_at)
    loading.backfill_feeds(wh, src)
    return wh


def mart_frames(wh: Warehouse) -> dict:
    return {"subscription_monthly": wh.read("bi_subscription_monthly"), "kpi_daily": wh.read("bi_kpi_daily"),
            "cohort_retention": wh.read("bi_cohort_retention"), "user_daily": wh.read("bi_user_daily")}


def export_marts(wh: Warehouse, out_dir: str, include_user_daily: bool = False,
                 user_daily_limit=None) -> DataFrame:
    counts = export.csv_export(mart_frames(wh), out_dir, include_user_daily, user_daily_limit)
    return wh.spark.createDataFrame(sorted(counts.items()), "mart string, row_count bigint")


def run_warehouse(spark: SparkSession, source_dir: str, root: str, out_dir: str,
                  settings: RunSettings = DEFAULTS, extract_csv: str | None = None, force_reload: bool = False,
                  include_user_daily: bool = False, user_daily_limit: int | None = None) -> DataFrame:
    """Load, ingest, rebuild the star schema and marts, write the churn summary,
    export the marts and report every table's row count.

    Each run replaces the exports of the one before in ``out_dir``. ``extract_csv``
    names a headed CSV extract to load instead of the source folder's table.
    ``force_reload`` first empties the raw tables and drops the job's watermark.
    The last two arguments export the user-day panel too.

    A warehouse without a run log starts from the source folder's. The
    watermark is saved only after every step has succeeded, so a failing step
    raises and leaves it unchanged; the rerun skips the rows already appended.
    """
    checkpoint_dir(spark)
    wh = loading.open_warehouse(spark, root)
    src = SourceTables(spark, source_dir)
    if not wh.exists("etl_run_log"):
        loading.seed_run_log(wh, src.run_log())
    extract = csv_scan(spark, extract_csv) if extract_csv else src.extract()
    loading.load_customer_extract(wh, extract, settings.loaded_at, force_reload, settings.pipeline)
    loading.ingest_feeds(wh, src, settings, save_mark=False, extract=extract)
    star_build.build_star_schema(wh, settings)
    star_build.build_bi_report(wh, settings)
    star_build.write_churn_summary(wh)
    export_marts(wh, out_dir, include_user_daily, user_daily_limit)
    loading.advance_watermark(wh, settings)
    tables = RAW_TABLES + tuple(star_build.STAR_KEYS) + tuple(star_build.MART_KEYS) + ("customer_churn_summary",)
    return loading.counts_frame(spark, [(t, wh.row_count(t)) for t in tables])


# Jobs over a fresh warehouse, one per step.
def load_customer_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract into an empty warehouse; report each raw table's rows."""
    wh = fresh_warehouse(spark, "load")
    return loading.load_customer_extract(wh, SourceTables(spark, source_dir).extract(), DEFAULTS.loaded_at)


def refresh_user_attributes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load an extract on two days; the second load skips the entities but replaces the user attributes."""
    wh = fresh_warehouse(spark, "attributes")
    extract = SourceTables(spark, source_dir).extract()
    for loaded_at in (DEFAULTS.loaded_at - dt.timedelta(days=1), DEFAULTS.loaded_at):
        loading.load_customer_extract(wh, extract, loaded_at)
    return wh.read("raw_user_attributes")


def ingest_feeds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the feeds' rows after the watermark into empty logs and advance it."""
    wh = fresh_warehouse(spark, "ingest")
    src = SourceTables(spark, source_dir)
    loading.seed_run_log(wh, src.run_log())
    return loading.ingest_feeds(wh, src, DEFAULTS)


def backfill_feeds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole history of the three feeds into empty logs, ignoring the watermark."""
    wh = fresh_warehouse(spark, "backfill")
    return loading.backfill_feeds(wh, SourceTables(spark, source_dir))


def reset_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty the logs of a filled warehouse and drop only the daily job's watermark."""
    wh = fresh_warehouse(spark, "reset")
    src = SourceTables(spark, source_dir)
    loading.seed_run_log(wh, src.run_log())
    loading.backfill_feeds(wh, src)
    return loading.reset_pipeline(wh, DEFAULTS.pipeline)


def forced_reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and ingest once, then rebuild from scratch with a forced reload."""
    wh = fresh_warehouse(spark, "reload")
    src = SourceTables(spark, source_dir)
    loading.seed_run_log(wh, src.run_log())
    loading.load_customer_extract(wh, src.extract(), DEFAULTS.loaded_at)
    loading.ingest_feeds(wh, src, DEFAULTS)
    rerun = RunSettings(run_at=DEFAULTS.run_at.replace(day=1, month=2))
    return loading.forced_reload(wh, src, rerun)


def build_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star schema, KPIs and retention over the whole feed history."""
    wh = loaded_with_history(spark, source_dir, "star")
    return star_build.build_star_schema(wh, DEFAULTS)


def build_bi_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the four BI marts over a freshly built star schema."""
    wh = loaded_with_history(spark, source_dir, "bi")
    star_build.build_star_schema(wh, DEFAULTS)
    return star_build.build_bi_report(wh, DEFAULTS)


def _reported(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    wh = loaded_with_history(spark, source_dir, purpose)
    star_build.build_star_schema(wh, DEFAULTS)
    star_build.build_bi_report(wh, DEFAULTS)
    return wh


def export_bi_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the three default BI marts as headed CSV folders."""
    wh = _reported(spark, source_dir, "export")
    return export_marts(wh, f"{wh.root}/export")


def export_user_daily_limited_job(spark: SparkSession, source_dir: str, limit: int = 1000) -> DataFrame:
    """Export the marts plus a limited user-day panel as headed CSV folders."""
    wh = _reported(spark, source_dir, "export-panel")
    return export_marts(wh, f"{wh.root}/export", include_user_daily=True, user_daily_limit=limit)


def run_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily job on an empty warehouse with the source folder's run log."""
    root = new_work_dir(spark, "warehouse")
    return run_warehouse(spark, source_dir, root, root.rstrip("/") + "/export", DEFAULTS)


def churn_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer churn summary of a freshly loaded extract."""
    wh = fresh_warehouse(spark, "summary")
    loading.load_customer_extract(wh, SourceTables(spark, source_dir).extract(), DEFAULTS.loaded_at)
    star_build.write_churn_summary(wh)
    return wh.read("customer_churn_summary")


def subscription_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the plans that each subscription held over time, and the rejected changes."""
    return loading.write_subscription_history(fresh_warehouse(spark, "history"), SourceTables(spark, source_dir))


def clean_old_versions(wh: Warehouse, tables=tuple(star_build.STAR_KEYS), keep: int = 2) -> DataFrame:
    """Remove superseded versions of ``tables``, keeping the newest ``keep`` of each; current rows don't change.

    Only versions that this process wrote are removed; ``versions_kept`` counts the ones that are left.
    """
    if keep < 1:
        raise ValueError(f"keep must be 1 or more, not {keep}")
    removed = {t: wh.remove_old_versions(t, keep) for t in tables}
    return wh.spark.createDataFrame([(t, n, len(wh.versions(t)), wh.row_count(t)) for t, n in removed.items()],
                                    "table_name string, versions_removed bigint, versions_kept bigint, row_count bigint")


def clean_old_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema three times, then keep two versions of each of its tables."""
    wh = loaded_with_history(spark, source_dir, "versions")
    for _ in range(3):
        star_build.build_star_schema(wh, DEFAULTS)
    return clean_old_versions(wh)


def erase_departed_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and export the warehouse, then erase the customers that left over a year ago."""
    wh = _reported(spark, source_dir, "erasure")
    star_build.write_churn_summary(wh)
    out_dir = f"{wh.root}/export"
    export_marts(wh, out_dir)
    report = erasure.erase_departed_customers(wh, DEFAULTS)
    export_marts(wh, out_dir)
    return report
