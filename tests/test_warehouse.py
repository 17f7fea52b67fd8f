"""The snapshot warehouse and where jobs keep their files."""

import os
import tempfile

import pytest

from churnwise import session
from churnwise.schemas import RUN_LOG
from churnwise.sources import files
from churnwise.sources.warehouse import Warehouse


def test_snapshots_are_never_overwritten(spark):
    root = tempfile.mkdtemp(prefix="churnwise-wh-")
    wh = Warehouse(spark, root, schemas={"t": RUN_LOG})
    assert wh.read("t").count() == 0 and not wh.exists("t")
    first = spark.createDataFrame([("a", None)], RUN_LOG)
    assert wh.replace("t", first) == 1
    v1 = wh.current_path("t")
    second = spark.createDataFrame([("b", None), ("c", None)], RUN_LOG)
    assert wh.replace("t", second) == 2
    v2 = wh.current_path("t")
    assert v1 != v2 and os.path.isdir(v1)
    assert sorted(r["pipeline"] for r in wh.read("t").collect()) == ["b", "c"]
    assert wh.append("t", spark.createDataFrame([("d", None)], RUN_LOG)) == 1
    assert wh.row_count("t") == 3
    wh.truncate("t")
    assert wh.row_count("t") == 0 and os.path.isdir(v2)


def test_staged_tables_are_invisible_until_published(spark):
    root = tempfile.mkdtemp(prefix="churnwise-wh-")
    wh = Warehouse(spark, root, schemas={"t": RUN_LOG})
    staged = wh.stage("t", spark.createDataFrame([("a", None)], RUN_LOG))
    assert staged.rows == 1 and not wh.exists("t")
    assert wh.read_staged(staged).count() == 1
    wh.publish(staged)
    assert wh.exists("t") and wh.row_count("t") == 1


def test_work_folders_live_under_the_checkpoint_folder(spark):
    base = session.checkpoint_dir(spark)
    assert base == spark.sparkContext._jsc.sc().getCheckpointDir().get()
    work = session.new_work_dir(spark, "job")
    assert work.startswith(base.rstrip("/") + "/churnwise/job-")
    assert session.new_work_dir(spark, "job") != work


def test_old_versions_go_and_current_rows_stay(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="churnwise-wh-"), schemas={"t": RUN_LOG})
    for name in "abc":
        wh.replace("t", spark.createDataFrame([(name, None)], RUN_LOG))
    wh.append("t", spark.createDataFrame([("d", None)], RUN_LOG))
    with pytest.raises(ValueError):
        wh.remove_old_versions("t", keep=0)
    assert wh.remove_old_versions("t", keep=4) == 0 and len(wh.versions("t")) == 3
    assert wh.remove_old_versions("t", keep=2) == 1 and wh.versions("t") == ["v00000002", "v00000003"]
    assert wh.remove_old_versions("t", keep=2) == 0
    monkeypatch.setattr(files, "_made", set())  # as in another process, which made none of them
    assert wh.remove_old_versions("t", keep=1) == 0 and len(wh.versions("t")) == 2
    assert sorted(r["pipeline"] for r in wh.read("t").collect()) == ["c", "d"]


def test_tables_published_together_change_together(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="churnwise-wh-"), schemas={"t": RUN_LOG, "u": RUN_LOG})
    row = lambda name: spark.createDataFrame([(name, None)], RUN_LOG)
    wh.publish(wh.stage("t", row("old")), wh.stage("u", row("old")))
    staged = wh.stage("t", row("new")), wh.stage("u", row("more"), append=True)

    def stops(*args):
        raise InterruptedError

    monkeypatch.setattr(files, "move", stops)
    with pytest.raises(InterruptedError):
        wh.publish(*staged)
    monkeypatch.undo()
    names = lambda: [sorted(r["pipeline"] for r in wh.read(t).collect()) for t in "tu"]
    assert names() == [["old"], ["old"]]
    wh.publish(*staged)
    assert names() == [["new"], ["more", "old"]]
