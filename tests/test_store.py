"""Tests for Store writes, transactions and snapshot isolation."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starcask.errors import WriteConflictError
from starcask.sources.folders import materialize, new_scratch_folder
from starcask.sources.store import Delivery, Store
from tests.comparison import collect_sorted_rows
from tests.tables import make_df


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store's folder"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key int, label string", rows)


def test_reader_keeps_snapshot_after_replace(reopen, pairs):
    reopen().replace("t", pairs((1, "old")))
    snapshot_df = reopen().read("t")
    reopen().replace("t", pairs((2, "new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(reopen().read("t")) == [(2, "new")]
    (unused_folder,) = reopen().unused_folders()
    assert Path(unused_folder).name in snapshot_df.inputFiles()[0]


def test_failed_write_leaves_table_unchanged(spark, reopen, pairs):
    reopen().replace("t", pairs((1, "old")))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "IF(id = 3, raise_error('stop'), id) AS key"
    )
    with pytest.raises(PySparkException):
        reopen().replace("t", failing_df)
    assert collect_sorted_rows(reopen().read("t")) == [(1, "old")]


def test_transaction_is_atomic(reopen, pairs):
    store, delivery = reopen(), Delivery("feed", 4)
    with pytest.raises(InterruptedError), store.transaction(delivery):
        store.replace("a", pairs((1, "a")))
        assert "a" in store and "a" not in reopen()
        raise InterruptedError
    assert "a" not in store and not store.has_applied(delivery)

    with store.transaction(delivery):
        store.replace("a", pairs((1, "a")))
        store.replace("b", pairs())
    assert "a" in reopen() and reopen().read("b").isEmpty()
    assert reopen().has_applied(delivery) and not reopen().has_applied(
        Delivery("feed", 5)
    )


def test_append_matches_columns_by_name_and_keeps_partitions(spark, reopen, pairs):
    reopen().replace("t", pairs((1, "a")), partition_by="key")
    reopen().append("t", make_df(spark, "other int, key string", [(0, "2"), (0, "1")]))
    assert collect_sorted_rows(reopen().read("t")) == [(1, None), (1, "a"), (2, None)]


def test_upsert_replaces_all_rows_with_matching_key(reopen, pairs):
    reopen().append("t", pairs((1, "a"), (None, "a"), (2, "a")))
    reopen().append("t", pairs((1, "b"), (2, "b")))
    reopen().upsert("t", pairs((1, "c"), (None, "c"), (3, "c")), ["key"])
    reopen().upsert("t", pairs((3, "d"), (3, "d")), ["key"])
    expected = [(None, "c"), (1, "c"), (2, "a"), (2, "b"), (3, "d"), (3, "d")]
    assert (
        len(reopen().locations("t")) == 2
        and collect_sorted_rows(reopen().read("t")) == expected
    )
    reopen().upsert("t", pairs(), ["key"])
    reopen().compact("t")
    assert (
        len(reopen().locations("t")) == 1
        and collect_sorted_rows(reopen().read("t")) == expected
    )


def test_upsert_rewrites_only_affected_partitions_and_reads_as_single_scan(
    spark, reopen
):
    def upsert(*rows):
        updates_df = make_df(spark, "key int, label string, _part int", rows)
        reopen().upsert("t", updates_df, ["key"], partition_by="_part")

    upsert((1, "a", 1), (2, "a", 2), (3, "a", 2), (4, "a", None))
    untouched = [
        folder for folder in reopen().locations("t") if folder.endswith("_part=1")
    ]
    for label in "bcd":
        upsert((2, label, 2), (4, label, None), (5, label, 3))
    upsert()
    stored_df = reopen().read("t")
    assert collect_sorted_rows(stored_df) == [
        (1, "a"),
        (2, "d"),
        (3, "a"),
        (4, "d"),
        (5, "d"),
    ]
    assert (
        len(reopen().locations("t")) == 5 and reopen().locations("t")[:1] == untouched
    )
    plan = stored_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    assert collect_sorted_rows(reopen().read("t", partitions=[1, 3])) == [
        (1, "a"),
        (5, "d"),
    ]
    reopen().compact("t")
    assert collect_sorted_rows(reopen().read("t")) == collect_sorted_rows(stored_df)


def test_tracks_duplicate_and_out_of_order_deliveries(reopen):
    for batch_id in (20240201, 3, 1, 20240131, 2, 3):
        with reopen().transaction(Delivery("feed", batch_id)):
            pass
    batch_ids = 0, 1, 2, 3, 4, 20240131, 20240132, 20240201
    applied = [
        batch_id
        for batch_id in batch_ids
        if reopen().has_applied(Delivery("feed", batch_id))
    ]
    assert applied == [1, 2, 3, 20240131, 20240201]


def test_draft_resumes_only_with_same_inputs(reopen, pairs):
    monday_inputs = {"day": "monday"}
    tuesday_inputs = {"day": "tuesday"}
    reopen().draft(monday_inputs).replace("t", pairs((1, "a")))
    assert "t" not in reopen()
    assert "t" in reopen().draft(monday_inputs, resume=True)
    assert "t" not in reopen().draft(tuesday_inputs, resume=True)


def test_concurrent_write_raises_conflict(reopen, pairs):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace("t", pairs((1, "first")))
    with pytest.raises(WriteConflictError):
        second_writer.replace("t", pairs((1, "second")))
    assert collect_sorted_rows(reopen().read("t")) == [(1, "first")]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, pairs):
    assert new_scratch_folder(spark) != new_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir.removeprefix("file:")
        in materialize(pairs((1, "a"))).inputFiles()[0]
    )
