"""Warehouse jobs: loading once, idempotent ingestion, rebuilds, export and failures."""

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise.operators import quality, revenue
from churnwise.plans import loading, star_build, warehouse_run
from churnwise.plans.layers import Layers
from churnwise.plans.settings import RunSettings
from churnwise.sources.inputs import SourceTables
from tests.sources import EXAMPLE_EXTRACT, write_example, write_sources


def new_warehouse(spark):
    return loading.open_warehouse(spark, tempfile.mkdtemp(prefix="churnwise-wh-"))


def counts(df):
    return {r[0]: tuple(r[1:]) if len(r) > 2 else r[1] for r in df.collect()}


def test_load_once_then_refresh_attributes(spark):
    src = SourceTables(spark, write_example(spark))
    wh = new_warehouse(spark)
    first = counts(loading.load_customer_extract(wh, src.extract(), dt.datetime(2024, 2, 3, 23)))
    assert first == {"raw_users": 5, "raw_plans": 2, "raw_subscriptions": 5, "raw_nps": 5, "raw_user_attributes": 5}
    second = counts(loading.load_customer_extract(wh, src.extract(), dt.datetime(2024, 2, 4, 23)))
    assert second["raw_users"] == 0 and second["raw_user_attributes"] == 5
    assert wh.read("raw_user_attributes").first()["updated_at"] == dt.datetime(2024, 2, 4, 23)
    assert wh.row_count("raw_users") == 5


def test_load_rejects_repeated_customer(spark):
    rows = EXAMPLE_EXTRACT + [EXAMPLE_EXTRACT[0]]
    src = SourceTables(spark, write_sources(spark, extract=rows))
    wh = new_warehouse(spark)
    with pytest.raises(quality.ConstraintViolation):
        loading.load_customer_extract(wh, src.extract(), dt.datetime(2024, 2, 3))
    assert not wh.exists("raw_users")


def test_all_violations_are_stored(spark):
    many = [("x",)] * 2 + [(str(k),) for k in range(20)] * 2
    wh = new_warehouse(spark)
    found = quality.unique_violations(spark.createDataFrame(many, "k string"), "k", "t")
    with pytest.raises(quality.ConstraintViolation, match="21 violations"):
        quality.require_none([found], lambda bad: loading.store_violations(wh, bad))
    assert wh.read("constraint_violations").count() == 21


def test_churn_risk_counts_every_customer_once(spark):
    summary = spark.createDataFrame([("a", None, "eu", "Pro", 0), ("b", None, "eu", "Pro", 1), ("c", "it", "eu", "Pro", 1)],
                                    "user_id string, industry string, region string, plan_name string, is_churned int")
    scores = spark.createDataFrame([("a", 0.25)], "user_id string, churn_probability double")
    rows = {tuple(r) for r in revenue.churn_risk_by_segment(summary, scores).collect()}
    assert rows == {(None, "eu", "Pro", 2, 1, 0.5, 0.25), ("it", "eu", "Pro", 1, 1, 1.0, None)}


def test_load_rejects_plan_case_collision(spark):
    rows = [r if r[0] != "A" else r[:4] + ("basic",) + r[5:] for r in EXAMPLE_EXTRACT]
    src = SourceTables(spark, write_sources(spark, extract=rows))
    with pytest.raises(quality.ConstraintViolation):
        loading.load_customer_extract(new_warehouse(spark), src.extract(), dt.datetime(2024, 2, 3))


def test_ingest_is_idempotent_and_moves_watermark_last(spark):
    src = SourceTables(spark, write_example(spark, run_log=[("other", dt.datetime(2024, 1, 1))]))
    settings = RunSettings(as_of=dt.date(2024, 2, 3), run_at=dt.datetime(2024, 2, 3, 23))
    wh = new_warehouse(spark)
    loading.seed_run_log(wh, src.run_log())
    first = counts(loading.ingest_feeds(wh, src, settings))
    assert first["raw_events"] == (7, 0) and first["raw_tickets"] == (3, 0)
    assert first["raw_invoices"] == (3, 0)
    log = {r["pipeline"]: r["last_run_at"] for r in wh.read("etl_run_log").collect()}
    assert log == {"other": dt.datetime(2024, 1, 1), "generate": dt.datetime(2024, 2, 3, 23)}
    again = counts(loading.ingest_feeds(wh, src, settings))
    assert all(v == (0, 0) for v in again.values())
    wh.replace("etl_run_log", wh.read("etl_run_log").where(F.col("pipeline") != "generate"))
    rerun = counts(loading.ingest_feeds(wh, src, settings))
    assert all(v[0] == 0 for v in rerun.values())
    assert wh.row_count("raw_events") == 7


def test_backfill_keeps_late_rows_and_counts_rejects(spark):
    events = [("old", "A", dt.datetime(2020, 1, 1), "login", None),
              ("bad", "A", dt.datetime(2024, 1, 30), "login", "{oops"),
              ("ghost", "Z", dt.datetime(2024, 1, 30), "login", None)]
    src = SourceTables(spark, write_example(spark, events=events))
    wh = new_warehouse(spark)
    result = counts(loading.backfill_feeds(wh, src))
    assert result["raw_events"] == (1, 2)
    assert {r["rule"] for r in wh.read("raw_events_rejects").collect()} == {"bad_json", "unknown_user"}
    assert counts(loading.backfill_feeds(wh, src))["raw_events"] == (0, 2)
    assert wh.row_count("raw_events_rejects") == 2


def test_reset_and_forced_reload(spark):
    src = SourceTables(spark, write_example(spark, run_log=[("generate_backfill", dt.datetime(2024, 1, 1))]))
    settings = RunSettings(as_of=dt.date(2024, 2, 3), run_at=dt.datetime(2024, 2, 3, 23),
                           loaded_at=dt.datetime(2024, 2, 3, 23))
    wh = new_warehouse(spark)
    loading.seed_run_log(wh, src.run_log())
    loading.load_customer_extract(wh, src.extract(), settings.loaded_at)
    loading.ingest_feeds(wh, src, settings)
    result = counts(loading.forced_reload(wh, src, settings))
    assert result["raw_users"] == 5 and result["raw_events"] == 7 and result["etl_run_log"] == 2
    log = loading.reset_pipeline(wh, "generate")
    assert [r["pipeline"] for r in log.collect()] == ["generate_backfill"]
    assert wh.row_count("raw_events") == 0 and wh.row_count("raw_tickets") == 0


def test_star_tables_equal_their_queries(spark):
    folder = write_example(spark)
    src = SourceTables(spark, folder)
    settings = RunSettings(as_of=dt.date(2024, 2, 3))
    wh = new_warehouse(spark)
    loading.load_customer_extract(wh, src.extract(), settings.loaded_at)
    loading.backfill_feeds(wh, src)
    written = counts(star_build.build_star_schema(wh, settings))
    lay = Layers.from_sources(src, settings)
    for table in star_build.STAR_KEYS:
        query = {"dim_plan": lay.dim_plan, "retention_cohort_monthly": lay.cohort_retention}.get(table)
        query = query if query is not None else getattr(lay, table)
        stored = wh.read(table)
        assert written[table] == query.count()
        assert stored.exceptAll(query.select(*stored.columns)).count() == 0, table
    marts = counts(star_build.build_bi_report(wh, settings))
    assert marts["bi_user_daily"] == 5 * 5


def test_export_round_trip(spark):
    src = SourceTables(spark, write_example(spark))
    settings = RunSettings(as_of=dt.date(2024, 2, 3))
    wh = new_warehouse(spark)
    loading.load_customer_extract(wh, src.extract(), settings.loaded_at)
    loading.backfill_feeds(wh, src)
    star_build.build_star_schema(wh, settings)
    star_build.build_bi_report(wh, settings)
    out = tempfile.mkdtemp(prefix="churnwise-export-")
    result = counts(warehouse_run.export_marts(wh, out))
    assert set(result) == {"bi_report_subscription_monthly", "bi_report_kpi_daily", "bi_report_cohort_retention"}
    files = glob.glob(os.path.join(out, "bi_report_kpi_daily", "*.csv"))
    with open(files[0], newline="") as fh:
        rows = list(csv.DictReader(fh))
    assert list(rows[0].keys()) == wh.read("bi_kpi_daily").columns
    assert sorted(r["date_day"] for r in rows)[0] == "2024-01-30"
    churn = {r["date_day"]: r["churn_rate"] for r in rows}
    assert churn["2024-01-30"] in ("0.0", "0")
    out2 = tempfile.mkdtemp(prefix="churnwise-export-")
    limited = counts(warehouse_run.export_marts(wh, out2, include_user_daily=True, user_daily_limit=7))
    assert limited["bi_report_user_daily"] == 7


def test_summary_fails_on_second_nps_row(spark):
    src = SourceTables(spark, write_example(spark))
    wh = new_warehouse(spark)
    loading.load_customer_extract(wh, src.extract(), dt.datetime(2024, 2, 3))
    nps = wh.read("raw_nps")
    wh.append("raw_nps", nps.where(F.col("user_id") == "A").withColumn("nps_id", F.lit("nps_A2")))
    with pytest.raises(quality.ConstraintViolation):
        star_build.write_churn_summary(wh)
    assert not wh.exists("customer_churn_summary")


def test_failed_run_leaves_watermark(spark, monkeypatch):
    src = SourceTables(spark, write_example(spark, run_log=[("generate", dt.datetime(2024, 1, 30, 6))]))
    settings = RunSettings(as_of=dt.date(2024, 2, 3), run_at=dt.datetime(2024, 2, 3, 23))
    root = tempfile.mkdtemp(prefix="churnwise-run-")

    def broken(*args, **kwargs):
        raise RuntimeError("report step failed")

    monkeypatch.setattr(star_build, "build_bi_report", broken)
    with pytest.raises(RuntimeError):
        warehouse_run.run_warehouse(spark, src.folder, root, root + "/export", settings)
    wh = loading.open_warehouse(spark, root)
    assert wh.read("etl_run_log").first()["last_run_at"] == dt.datetime(2024, 1, 30, 6)
    monkeypatch.undo()
    report = counts(warehouse_run.run_warehouse(spark, src.folder, root, root + "/export", settings))
    assert report["raw_events"] == 5 and report["etl_run_log"] == 1
    assert wh.read("etl_run_log").first()["last_run_at"] == dt.datetime(2024, 2, 3, 23)
