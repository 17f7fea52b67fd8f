"""Jobs that run daily or again after a stop, and inputs that are easy to misread."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise.functions import json as json_text
from churnwise.operators import incremental, quality
from churnwise.plans import loading, warehouse_run
from churnwise.plans.settings import RunSettings
from churnwise.session import checkpoint_dir
from churnwise.sources import files
from churnwise.sources.inputs import SourceTables
from churnwise.sources.warehouse import Warehouse
from tests.sources import write_example


def test_daily_runs_share_their_folders(spark, monkeypatch):
    source = write_example(spark, run_log=[("generate", dt.datetime(2024, 1, 30, 6))])
    root = tempfile.mkdtemp(prefix="churnwise-daily-")
    for day in (dt.date(2024, 2, 3), dt.date(2024, 2, 4)):
        run_at = dt.datetime.combine(day, dt.time(23))
        warehouse_run.run_warehouse(spark, source, root, root + "/export", RunSettings(as_of=day, run_at=run_at))
        assert loading.open_warehouse(spark, root).read("etl_run_log").first()["last_run_at"] == run_at
    folders = ["bi_report_cohort_retention", "bi_report_kpi_daily", "bi_report_subscription_monthly"]
    assert sorted(os.listdir(root + "/export")) == folders
    # An export that another process made is kept aside.
    monkeypatch.setattr(files, "_made", set())
    warehouse_run.export_marts(loading.open_warehouse(spark, root), root + "/export")
    assert sorted(os.listdir(root + "/export")) == [*folders, "replaced"]
    (replaced,) = os.listdir(root + "/export/replaced")
    assert sorted(os.listdir(f"{root}/export/replaced/{replaced}")) == folders


@pytest.mark.parametrize("broken", ["raw_users", "raw_subscriptions"])
def test_stopped_load_is_completed(spark, monkeypatch, broken):
    src = SourceTables(spark, write_example(spark))
    wh = loading.open_warehouse(spark, tempfile.mkdtemp(prefix="churnwise-stop-"))
    write = Warehouse.stage

    def stops(self, table, *args, **kwargs):
        if table == broken:
            raise RuntimeError("stopped")
        return write(self, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "stage", stops)
    with pytest.raises(RuntimeError):
        loading.load_customer_extract(wh, src.extract(), dt.datetime(2024, 2, 3))
    assert not wh.exists("raw_plans")
    monkeypatch.undo()
    loading.load_customer_extract(wh, src.extract(), dt.datetime(2024, 2, 3))
    assert all(wh.row_count(t) for t in ("raw_users", "raw_plans", "raw_subscriptions", "raw_nps"))


def test_text_behind_json_is_not_json(spark):
    # Deliberately damaged JSON texts, made up for this test.
    texts = ['{"a":1}', '{"a":1} trailing', '{"a":1},2', '{"a":', "", "[1,2]", None, '{"a":1,"a":2}', "{'a':1}", "NaN", '"x"',
             '"a","end"],["x"']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_text.is_valid_json(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == dict(zip(texts, [True, False, False, False, False, True, None, True, False, False, True, False]))


def test_flat_objects_are_told_from_damaged_ones(spark):
    # Deliberately damaged JSON texts, made up for this test.
    good = ['{ "a" : -1.5 , "b": null}', '{"a": "x y", "b": true, "c": 0}', '{"a": "\\u00e9"}', '{"a": 1e5}', '{"a": {"b": [1]}}', "{}"]
    bad = ['{"a": 01}', '{"a": 1.}', '{"a": 1,}', '{"a" 1}', '{"a": "x}', '{"a": "\\x"}', '{"a": True}', '{"a": 1}}', '{a: 1}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", json_text.is_valid_json(F.col("t")).alias("ok"))
    assert {r.t for r in df.where("ok").collect()} == set(good)
    assert df.where(F.col("t").isin(good[:2]) & F.col("t").rlike(json_text.FLAT_OBJECT)).count() == 2


def test_batches_leave_only_what_they_add(spark):
    source = SourceTables(spark, write_example(spark))
    wh = warehouse_run.fresh_warehouse(spark, "batches")
    shared = checkpoint_dir(spark)
    size = lambda: sum(os.path.getsize(f"{folder}/{n}") for folder, _, found in os.walk(shared.removeprefix("file:"))
                       if wh.root.removeprefix("file:") not in folder for n in found)
    before = size()
    loading.backfill_feeds(wh, source)
    assert wh.row_count("raw_events") and size() == before


def test_versions_tell_null_columns_apart(spark):
    at = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("i", at, None), ("i", None, at)], "id string, paid_at timestamp, failed_at timestamp")
    assert quality.duplicate_keys(df, "invoices", "id").first()["versions"] == 2


def test_event_numbers_follow_the_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(f"e{k}", "U", dt.datetime(2025, 3, 9, h, m), "login", None) for k, (h, m) in enumerate([(2, 40), (3, 10)])]
    schema = "event_id string, user_id string, event_time timestamp_ntz, event_name string, properties_json string"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:40 does not exist there on that day
    try:
        keys = {r.event_id: r.record_key for r in incremental.event_keys(spark.createDataFrame(rows, schema)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert keys["e0"].endswith("_0") and keys["e1"].endswith("_1")
