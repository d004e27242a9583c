"""Tests for warehouse commits, snapshots and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from starline.schema import JOBS
from starline.sources import scratch
from starline.sources.commits import CommitConflict, CommitLog
from starline.sources.tables import working_copy
from starline.sources.warehouse import Warehouse, collect_folders
from tests.support import company
from tests.support.company import contents
from tests.support.data import make_df, tuples


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    before = warehouse.snapshot()
    warehouse.publish("jobs", make_df(spark, "jobs", []))
    assert warehouse.snapshot()["jobs"].isEmpty()
    assert warehouse.snapshot().next_id(JOBS) == 3
    assert contents(before) == contents(warehouse.snapshot(1)) == company.TABLES


def test_concurrent_write_raises_commit_conflict(spark, warehouse):
    stale_txn = warehouse.begin()
    stale_txn.append("jobs", make_df(spark, "jobs", [(3, "Slow")]))
    warehouse.publish("jobs", make_df(spark, "jobs", [(3, "Fast")]))
    with pytest.raises(CommitConflict):
        stale_txn.commit()
    assert tuples(warehouse.snapshot()["jobs"]) == [(3, "Fast")]


def test_rewrite_preserves_unaffected_folders(spark, tmp_path):
    txn = Warehouse(spark, tmp_path / "with space").begin()
    for start in range(0, 8, 2):
        txn.append(
            "jobs",
            spark.range(start, start + 2, 1, 1).selectExpr("id", "'Cook' AS job"),
        )
    original_files = set(txn["jobs"].inputFiles())
    for even_id in (2, 4):
        folders = collect_folders(txn.with_folder("jobs").filter(f"id = {even_id}"))
        txn.rewrite("jobs", folders, lambda df: df.filter("id & 1 = 1"))
    jobs_df = txn.commit()["jobs"]
    assert sorted(row.id for row in tuples(jobs_df)) == [0, 1, 3, 5, 6, 7]
    assert len(original_files & set(jobs_df.inputFiles())) == 2
    assert ".parquet" not in (tmp_path / "with space/_commits/1.json").read_text()


def test_working_copy_preserves_id_counters(spark, warehouse):
    warehouse.publish("jobs", make_df(spark, "jobs", company.JOBS[:1]))
    assert working_copy(spark, warehouse.snapshot()).snapshot().next_id(JOBS) == 3


def test_last_version_is_found_without_listing(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    for version in range(19):
        assert log.last_version() == version
        log.commit(version + 1, {"name": "é"})
    assert log.read(7) == {"name": "é"}


def test_scratch_uses_shared_folder_and_deletes_only_its_own_files(spark):
    other_df = scratch.Scratch(spark).keep(spark.range(3))
    with scratch.Scratch(spark) as scratch_space:
        scratch_space.keep(spark.range(3))
        assert scratch_space.uri.startswith(scratch.shared_folder(spark) + "/")
    assert not Path(scratch_space.uri.removeprefix("file:")).exists()
    assert other_df.count() == 3


def mock_session_without_checkpoint_dir(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": None})


def test_only_local_session_gets_default_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session_without_checkpoint_dir("yarn"))
    local_session = mock_session_without_checkpoint_dir("local[2]")
    scratch.shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
