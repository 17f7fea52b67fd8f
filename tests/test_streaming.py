"""Streaming ingestion survives restarts, replayed files and late rows."""

import datetime as dt
import os
import tempfile

import pytest

from churnwise.streaming import feeds, jobs
from churnwise.schemas import RAW_EVENTS, RAW_TICKETS
from churnwise.sources import files
from churnwise.sources.warehouse import Warehouse
from tests.sources import write_example


def add_file(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_EVENTS).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "product_events.parquet"))


def test_restart_replay_and_late_rows(spark):
    first = [("e1", "A", dt.datetime(2024, 1, 30, 10), "login", None),
             ("e2", "B", dt.datetime(2024, 1, 31, 0), "login", "{}"),
             ("e2", "B", dt.datetime(2024, 1, 31, 0), "login", "{}"),
             ("e9", "Z", dt.datetime(2024, 1, 31, 0), "login", "{}")]
    folder = write_example(spark, events=first)
    root = tempfile.mkdtemp(prefix="churnwise-stream-")
    log = jobs.stream_ingest(spark, folder, "raw_events", root)
    assert sorted(r["event_id"] for r in log.collect()) == ["e1", "e2"]
    # A late file arrives with an old event, a replay of e1 and one new event.
    add_file(spark, folder, "late", [("e0", "A", dt.datetime(2019, 5, 1), "login", None),
                                     ("e1", "A", dt.datetime(2024, 1, 30, 10), "login", None),
                                     ("e3", "A", dt.datetime(2024, 2, 1), "feature_used", '{"feature":"x"}')])
    log = jobs.stream_ingest(spark, folder, "raw_events", root)
    assert sorted(r["event_id"] for r in log.collect()) == ["e0", "e1", "e2", "e3"]
    log = jobs.stream_ingest(spark, folder, "raw_events", root)
    assert log.count() == 4
    wh = feeds.stream_warehouse(spark, root)
    assert {r["rule"] for r in wh.read("raw_events_rejects").collect()} == {"unknown_user"}


def test_activity_deltas_count_once(spark):
    folder = write_example(spark)
    root = tempfile.mkdtemp(prefix="churnwise-stream-")
    fact = jobs.maintain_daily_activity(spark, folder, root, max_files_per_trigger=1)
    add_file(spark, folder, "again", [("e5", "A", dt.datetime(2024, 2, 1, 8), "login", "{}"),
                                      ("e8", "A", dt.datetime(2024, 2, 1, 9), "login", "{}")])
    fact = jobs.maintain_daily_activity(spark, folder, root, max_files_per_trigger=1)
    day = {(r["activity_date"], r["user_id"]): r["event_count"] for r in fact.collect()}
    assert day[(dt.date(2024, 2, 1), "A")] == 2
    assert day[(dt.date(2024, 1, 30), "A")] == 2


def test_older_file_wins_whatever_its_name(spark):
    folder = write_example(spark, tickets=[])
    path = os.path.join(folder, "tickets.parquet")
    for category in ("billing", "bug"):
        row = ("t1", "B", dt.datetime(2024, 1, 31, 10), category, None, None)
        spark.createDataFrame([row], RAW_TICKETS).coalesce(1).write.mode("append").parquet(path)
    files = sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    for age, file in enumerate(files):  # the last by name is the oldest
        os.utime(file, (1_700_000_000 - 60 * age,) * 2)
    oldest = next(rows[0]["category"] for f in reversed(files) if (rows := spark.read.parquet(f).collect()))
    log = jobs.stream_ingest(spark, folder, "raw_tickets", tempfile.mkdtemp(prefix="churnwise-stream-"))
    assert [r["category"] for r in log.collect()] == [oldest]


@pytest.mark.parametrize("where", ["activity_deltas", "raw_events_rejects", "publish"])
def test_batch_stopped_anywhere_counts_once(spark, monkeypatch, where):
    folder = write_example(spark)
    add_file(spark, folder, "ghost", [("e99", "Z", dt.datetime(2024, 2, 1), "login", "{}")])
    root = tempfile.mkdtemp(prefix="churnwise-stream-")
    stage, move = Warehouse.stage, files.move

    def stops(self, table, *args, **kwargs):
        staged = stage(self, table, *args, **kwargs)
        if table == where:
            raise InterruptedError
        return staged

    def stops_moving(*args):
        if where == "publish":
            raise InterruptedError
        move(*args)

    monkeypatch.setattr(Warehouse, "stage", stops)
    monkeypatch.setattr(files, "move", stops_moving)
    with pytest.raises(Exception):
        jobs.maintain_daily_activity(spark, folder, root)
    monkeypatch.undo()
    fact = jobs.maintain_daily_activity(spark, folder, root)
    assert sum(r["event_count"] for r in fact.collect()) == 7
    wh = feeds.stream_warehouse(spark, root)
    assert wh.row_count("raw_events") == 7 and wh.row_count("raw_events_rejects") == 1
