"""Streaming jobs produce the same tables regardless of micro-batch boundaries or where they are interrupted."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import at_hour, make_check, export, make_export_rows, update
from tests.support import (
    assert_matches_sql,
    as_multiset,
    list_data_files,
    data_folder,
    append_input_rows,
    inject_crash,
    table,
)
from tillworks import files
from tillworks.plans.ingest_sql import REJECTED_EXPORTS
from tillworks.sinks.zones import get_lake_path
from tillworks.sources.tables import get_table_path
from tillworks.streaming import jobs, jobs_sql
from tillworks.streaming.table import LiveTable, read_live_table

STREAMING_JOBS = {
    jobs.stream_current_checks: jobs_sql.CURRENT_CHECKS,
    jobs.stream_hourly_revenue: jobs_sql.HOURLY_REVENUE,
    jobs.stream_quality_monitor: jobs_sql.DAILY_FEED_QUALITY,
}


def shuffled_rows(table_name):
    rows = pq.read_table(get_table_path(data_folder("sf0.01"), table_name)).to_pylist()
    random.Random(6).shuffle(rows)
    return rows


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_handles_late_and_duplicate_updates_across_runs(spark, tmp_path, job):
    rows = shuffled_rows("check_updates")
    for batch in (rows[0::3], rows[1::3] + rows[:50], rows[2::3] + rows[:50]):
        data_dir = append_input_rows(tmp_path, "check_updates", batch)
        result_df = job(spark, data_dir, str(tmp_path / "output"))
    assert_matches_sql(result_df, STREAMING_JOBS[job], data_dir)


def test_exports_are_appended_and_quarantined_exactly_once_across_runs(spark, tmp_path):
    rows = shuffled_rows("check_exports")
    output_dir = str(tmp_path / "output")
    for batch in (rows[:100], rows[100:], []):
        data_dir = append_input_rows(tmp_path, "check_exports", batch)
        result_df = jobs.stream_flatten_exports(spark, data_dir, output_dir)
    assert_matches_sql(result_df, jobs_sql.FLAT_EXPORT_ROWS, data_dir)
    quarantined_df = spark.read.parquet(
        get_lake_path(output_dir, "quarantine", "exports_stream")
    )
    assert_matches_sql(quarantined_df.drop("body", "month"), REJECTED_EXPORTS, data_dir)


@pytest.mark.parametrize("unfinished", ["hourly_revenue", "hourly_revenue_checks"])
def test_moved_check_is_retracted_from_old_group_despite_mid_batch_crash(
    spark, tmp_path, monkeypatch, unfinished
):
    output_dir = str(tmp_path / "output")
    january = at_hour(9).replace(month=1)
    data_dir = append_input_rows(
        tmp_path,
        "check_updates",
        [update(1, 1, opn_utc=january), update(2, 2), update(3, 3)],
    )
    jobs.stream_hourly_revenue(spark, data_dir, output_dir)

    moved = update(4, 1, loc_ref=None, chk_ttl=Decimal(7))
    reopened = update(5, 2, clsd_flag=False)
    append_input_rows(
        tmp_path,
        "check_updates",
        [moved, reopened, update(6, 3, last_updated_utc=at_hour(10), chk_ttl=None)],
    )
    inject_crash(
        monkeypatch,
        files,
        "publish_note",
        lambda session, path, note: path.endswith(f"{unfinished}/_current"),
    )
    with pytest.raises(StreamingQueryException):
        jobs.stream_hourly_revenue(spark, data_dir, output_dir)
    monkeypatch.undo()

    expected = as_multiset([(None, at_hour(9), 1, 7), ("north", at_hour(9), 1, 10)])
    assert (
        as_multiset(jobs.stream_hourly_revenue(spark, data_dir, output_dir)) == expected
    )
    assert (
        as_multiset(read_live_table(spark, f"{output_dir}/live/hourly_revenue"))
        == expected
    )


def test_merge_writes_only_deltas_until_affected_buckets_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillworks.streaming.table.MAX_DELTAS", 2)
    live_table = LiveTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], locality="id div 1000"
    )

    def merge_and_count_written(batch_id, changes_df):
        files_before = list_data_files(tmp_path)
        live_table.merge(
            batch_id,
            changes_df,
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")).where("n != 0"),
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )

    assert (
        merge_and_count_written(0, spark.range(5_000).selectExpr("id", "1L AS n"))
        == 5_000
    )
    batches = [
        (1, [(7, 1), (1_007, -1)]),
        (1, [(7, 1), (1_007, -1)]),
        (2, [(7, 1), (9_000, 5)]),
    ]
    assert [
        merge_and_count_written(batch_id, table(spark, "id bigint, n bigint", rows))
        for batch_id, rows in batches
    ] == [2, 0, 2]
    expected = {key: 1 for key in range(5_000) if key != 1_007} | {7: 3, 9_000: 5}
    assert as_multiset(read_live_table(spark, str(tmp_path))) == as_multiset(
        expected.items()
    )
    assert (
        merge_and_count_written(3, table(spark, "id bigint, n bigint", [(8, 1)]))
        == 2_000
    )
    assert as_multiset(live_table.read()) == as_multiset((expected | {8: 2}).items())


@pytest.mark.parametrize("lost_files", [0, 1])
def test_retry_completes_partial_export_batch_without_duplicates(
    spark, tmp_path, monkeypatch, lost_files
):
    documents = [export(make_check(1)), export(make_check(2), locRef="south"), {}]
    data_dir = append_input_rows(tmp_path, "check_exports", make_export_rows(documents))
    output_dir = tmp_path / "output"
    inject_crash(monkeypatch, jobs, "mark_changed_months")
    with pytest.raises(StreamingQueryException):
        jobs.stream_flatten_exports(spark, data_dir, str(output_dir))
    monkeypatch.undo()
    for path in sorted(list_data_files(output_dir / "lake" / "raw"))[:lost_files]:
        path.unlink()
    assert as_multiset(
        jobs.stream_flatten_exports(spark, data_dir, str(output_dir)).select(
            "guest_check_id"
        )
    ) == as_multiset([(1,), (2,)])
    assert (
        spark.read.parquet(
            get_lake_path(str(output_dir), "quarantine", "exports_stream")
        ).count()
        == 1
    )
