"""Lake and warehouse writes are idempotent, and a crash at any point causes no data loss."""

import os
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    SimulatedCrash,
    as_multiset,
    list_data_files,
    inject_crash,
    table,
    values,
)
from tillworks import files
from tillworks.operators.partitioning import MAX_OPEN_FILES
from tillworks.quality.checks import run_gate
from tillworks.session import cached, checkpoint_dataframe, get_checkpoint_dir
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.runs import RunLog
from tillworks.sinks.warehouse import Warehouse

SCHEMA = "day int, amount int, store string"
EXISTING_ROWS = [
    (1, 10, "0013"),
    (2, 20, "0013"),
    (2, 20, "0013"),
    (1, 30, None),
    (2, 35, None),
    (1, 40, "PRAÇA/SUL=%1"),
]
INCOMING_ROWS = [
    (1, 11, "0013"),
    (3, 12, "0013"),
    (1, 31, None),
    (1, 50, "it's ${new}"),
]
EXPECTED_ROWS = [
    *INCOMING_ROWS,
    (2, 20, "0013"),
    (2, 20, "0013"),
    (2, 35, None),
    (1, 40, "PRAÇA/SUL=%1"),
]


@pytest.fixture
def lake(spark, tmp_path):
    lake_table = LakeTable(spark, str(tmp_path / "lake"), SCHEMA, ["store"])
    assert lake_table.read().isEmpty()
    lake_table.replace_groups(table(spark, SCHEMA, EXISTING_ROWS), ["day"])
    return lake_table


def test_replace_groups_overwrites_incoming_days_and_skips_other_partitions(
    spark, lake, tmp_path
):
    untouched_files = {path for path in list_data_files(tmp_path) if "SUL" in str(path)}
    for _ in range(2):
        lake.replace_groups(table(spark, SCHEMA, INCOMING_ROWS), ["day"])
        assert as_multiset(lake.read()) == as_multiset(EXPECTED_ROWS)
    assert untouched_files and untouched_files < list_data_files(tmp_path)
    assert len(list_data_files(tmp_path)) == 4


def test_interrupted_initial_load_can_be_retried(spark, tmp_path):
    table(spark, SCHEMA, EXISTING_ROWS[:1]).write.parquet(
        str(tmp_path), "append", ["store"]
    )
    table(spark, SCHEMA, EXISTING_ROWS[1:]).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task"), "append", ["store"]
    )
    lake = LakeTable(spark, str(tmp_path), SCHEMA, ["store"])
    lake.replace_groups(table(spark, SCHEMA, EXISTING_ROWS), ["day"])
    assert as_multiset(lake.read()) == as_multiset(EXISTING_ROWS)


def test_append_does_not_commit_orphaned_task_output(spark, lake, tmp_path):
    orphaned_dir = tmp_path / "lake" / "_temporary" / "0" / "task_1_0001_m_000000"
    table(spark, SCHEMA, INCOMING_ROWS).write.parquet(
        str(orphaned_dir), partitionBy="store"
    )
    lake.add_missing(table(spark, SCHEMA, [*INCOMING_ROWS, EXISTING_ROWS[0]]), "amount")
    assert as_multiset(lake.read()) == as_multiset(EXISTING_ROWS + INCOMING_ROWS)


def test_crash_during_staging_leaves_table_unchanged(spark, lake, monkeypatch):
    inject_crash(monkeypatch, files, "write_note")
    with pytest.raises(SimulatedCrash):
        lake.replace_groups(table(spark, SCHEMA, INCOMING_ROWS), ["day"])
    lake.recover()
    assert as_multiset(lake.read()) == as_multiset(EXISTING_ROWS)


def test_crash_during_partition_swap_is_recovered_exactly_once(
    spark, lake, tmp_path, monkeypatch
):
    inject_crash(monkeypatch, LakeTable, "_swap_in")
    with pytest.raises(SimulatedCrash):
        lake.replace_groups(table(spark, SCHEMA, INCOMING_ROWS), ["day"])
    monkeypatch.undo()
    # Worst case: a partition's old rows are deleted but its new rows are not yet written.
    table(spark, "day int, amount int", []).write.parquet(
        str(tmp_path / "lake" / "store=0013"), "overwrite"
    )

    later_rows = [(4, 1, "0013"), (5, 1, "0013")]
    for row in later_rows:
        lake.replace_groups(table(spark, SCHEMA, [row]), ["day"])
    assert as_multiset(lake.read()) == as_multiset(EXPECTED_ROWS + later_rows)


def test_crash_while_moving_staged_files_causes_no_loss_or_duplicates(
    spark, lake, monkeypatch
):
    should_crash = iter([False, False, True])
    inject_crash(
        monkeypatch, files, "add_parquet_files", lambda *args: next(should_crash)
    )
    with pytest.raises(SimulatedCrash):
        replace(lake, few_folders=True).replace_groups(
            table(spark, SCHEMA, INCOMING_ROWS), ["day"]
        )
    monkeypatch.undo()
    assert (
        0
        < (as_multiset(lake.read()) & as_multiset(INCOMING_ROWS)).total()
        < len(INCOMING_ROWS)
    )
    for _ in range(2):
        lake.recover()
        assert as_multiset(lake.read()) == as_multiset(EXPECTED_ROWS)


def test_writes_more_partitions_than_expected_and_calls_before_change_first(
    spark, lake
):
    incoming_rows = [
        (1, 41, EXISTING_ROWS[-1][2]),
        *((1, i, f"s{i}") for i in range(2 * MAX_OPEN_FILES)),
    ] * 2
    calls = []

    def record_call(changed_df):
        calls.append((as_multiset(changed_df), as_multiset(lake.read())))

    incoming_df = table(spark, SCHEMA, incoming_rows).coalesce(1)
    replace(lake, few_folders=True).replace_groups(
        incoming_df, ["day"], before_change=record_call
    )
    assert calls == [
        (as_multiset([*incoming_rows, EXISTING_ROWS[-1]]), as_multiset(EXISTING_ROWS))
    ]
    assert as_multiset(lake.read()) == as_multiset(EXISTING_ROWS[:-1] + incoming_rows)


def test_pruned_read_does_not_scan_other_partitions(spark, lake, tmp_path):
    # This deliberately corrupt test file would fail any scan that opens it.
    (tmp_path / "lake" / "store=0013" / "corrupt.parquet").write_text("no parquet")
    assert sorted(
        values(lake.read_folders_of(table(spark, "store string", [None])), "amount")
    ) == [30, 35]


def test_pruned_read_does_not_list_other_partitions(spark, lake, tmp_path):
    # This test directory is at the wrong depth, so partition discovery on the whole table would fail.
    table(spark, "day int", [1]).write.parquet(
        str(tmp_path / "lake" / "store=other" / "stray=1")
    )
    lake.replace_groups(table(spark, SCHEMA, INCOMING_ROWS), ["day"])
    assert as_multiset(
        lake.read_folders_of(table(spark, SCHEMA, EXISTING_ROWS + INCOMING_ROWS))
    ) == as_multiset(EXPECTED_ROWS)


def test_listed_groups_without_rows_are_deleted_even_if_partition_becomes_empty(
    spark, lake
):
    groups_df = table(
        spark, SCHEMA, [EXISTING_ROWS[0], EXISTING_ROWS[-1], (1, 0, "never seen")]
    )
    lake.replace_groups(table(spark, SCHEMA, []), ["day"], groups=groups_df)
    assert as_multiset(lake.read()) == as_multiset(EXISTING_ROWS[1:-1])


def test_overwriting_null_partition_removes_stale_subpartition(spark, tmp_path):
    schema = "amount int, month int, store string"
    lake = LakeTable(spark, str(tmp_path), schema, ["month", "store"])
    for rows in (
        [(1, None, "a"), (2, None, "b"), (3, 1, "a"), (4, 2, "a")],
        [(5, None, "b"), (6, 2, "a")],
    ):
        lake.replace_folders(
            table(spark, schema, rows), table(spark, schema, rows).select("month")
        )
    assert as_multiset(lake.read()) == as_multiset(
        [(5, None, "b"), (3, 1, "a"), (6, 2, "a")]
    )


class TestWarehouse:
    def test_table_can_be_rebuilt_from_itself_and_reopened(self, spark, tmp_path):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.replace("counter", spark.range(1))
        for _ in range(3):
            warehouse.replace(
                "counter", warehouse.table("counter").selectExpr("id + 1 AS id")
            )
        assert values(spark.table("retail.counter")) == [3]
        assert values(Warehouse(spark, str(tmp_path)).table("counter")) == [3]

    def test_dropped_table_stays_absent_until_rewritten(self, spark, tmp_path):
        Warehouse(spark, str(tmp_path)).replace("counter", spark.range(3))
        Warehouse(spark, str(tmp_path)).drop("counter")
        reader = Warehouse(spark, str(tmp_path))
        assert values(run_gate(reader, "any", {"counter": []}), "outcome") == ["fail"]
        assert reader.table("counter") is None and not spark.catalog.tableExists(
            "retail.counter"
        )
        assert values(reader.replace("counter", spark.range(1))) == [0]

    def test_failed_write_preserves_existing_data(self, spark, tmp_path):
        Warehouse(spark, str(tmp_path)).replace("numbers", spark.range(2))
        with pytest.raises(PySparkException):
            Warehouse(spark, str(tmp_path)).replace(
                "numbers", spark.range(9).where("assert_true(id < 8) IS NULL")
            )
        assert as_multiset(
            Warehouse(spark, str(tmp_path)).table("numbers")
        ) == as_multiset([(0,), (1,)])

    def test_relative_and_absolute_paths_are_equivalent(self, spark, tmp_path):
        assert values(
            Warehouse(spark, os.path.relpath(tmp_path)).replace(
                "numbers", spark.range(1)
            )
        ) == [0]
        assert values(Warehouse(spark, str(tmp_path)).table("numbers")) == [0]

    def test_view_is_not_materialized_and_reflects_updates_across_sessions(
        self, spark, tmp_path
    ):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.replace("numbers", spark.range(3))
        files_before = list_data_files(tmp_path)
        warehouse.view(
            "total",
            f"SELECT sum(id) AS total FROM {warehouse.full_name('numbers')}",
            ["numbers"],
        )
        assert list_data_files(tmp_path) == files_before
        warehouse.replace("numbers", spark.range(5))
        assert (
            values(spark.newSession().table("retail.total"))
            == values(warehouse.table("total"))
            == [10]
        )

    def test_rejects_path_traversal_in_table_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="name"):
            Warehouse(spark, str(tmp_path)).replace("../other", spark.range(1))


def test_truncated_metadata_falls_back_to_previous_revision(spark, tmp_path):
    path = str(tmp_path / "note")
    files.publish_note(spark, path, {"step": 1})
    # Simulate an interrupted write with deliberately truncated JSON.
    (tmp_path / "note.0").write_text('{"step": 2, "revi')
    assert files.read_latest_metadata(spark, path)["step"] == 1


@pytest.mark.parametrize(
    ("finished", "inputs", "expected"),
    [(False, "same", ["b"]), (False, "other", ["a", "b"]), (True, "same", ["a", "b"])],
)
def test_resumes_only_unfinished_run_with_same_inputs(
    spark, tmp_path, finished, inputs, expected
):
    first_run = RunLog(spark, str(tmp_path / "run"), "same")
    executed_steps = []
    first_run.step("a", lambda: None)
    if finished:
        first_run.finish()
    second_run = RunLog(spark, str(tmp_path / "run"), inputs)
    second_run.step("a", lambda: executed_steps.append("a"))
    second_run.step("b", lambda: executed_steps.append("b"))
    assert executed_steps == expected


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in files.resolve_output_folder(
        spark
    ) and files.resolve_output_folder(spark) != files.resolve_output_folder(spark)
    assert (
        checkpoint_dataframe(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_caching_coalesces_small_results_and_restores_config(spark, lake):
    original_conf = spark.conf.getAll
    with cached(lake.read().distinct()) as df:
        assert df.selectExpr("spark_partition_id()").distinct().count() == 1
    assert spark.conf.getAll == original_conf


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
