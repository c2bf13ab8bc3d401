"""Streaming jobs. Each resumes from its checkpoint when restarted with the same `output_dir`.

By default, a job processes all available files and returns its table. If `every` is set to a trigger interval, such
as '5 minutes', it runs continuously; use `table.read_live_table` to read its tables under `<output_dir>/live`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.functions.arithmetic import MONEY_SUM_TYPE
from tillworks.functions.dates import period_start
from tillworks.operators.partitioning import repartition_for_parallelism
from tillworks.session import cached, configure_json_parsing
from tillworks.sinks.checks import mark_changed_months
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.zones import (
    get_lake_path,
    get_streaming_check_table,
    with_check_partition_columns,
)
from tillworks.sources.exports import flat_rows, parse_exports, get_rejected_exports
from tillworks.sources.feed import UPDATE_ORDER
from tillworks.sources.tables import stream_table
from tillworks.streaming.table import LiveTable
from tillworks.streaming.upserts import (
    KeyedState,
    RunningTotals,
    run_streams,
    build_upsert_writer,
)

# IDs increase over time, so bucketing by ID range limits each batch to a few buckets.
IDS_PER_BUCKET = 1 << 22

# Violations counted by the quality monitor, each mapped to the SQL predicate that detects it.
FEED_VIOLATION_PREDICATES = {
    "missing_store": "loc_ref IS NULL",
    "missing_guests": "gst_cnt IS NULL",
    "invalid_rate": "exists(taxes.tax_rate, rate -> rate < 0 OR rate > 100) IS TRUE",
    "late": "received_at > last_updated_utc + INTERVAL 24 HOURS",
}
FEED_OUTCOME_EXPR = """CASE
    WHEN missing_store > 0 OR invalid_rate > 0 THEN 'fail'
    WHEN 10 * missing_guests >= num_updates THEN 'warn'
    ELSE 'pass'
END"""


def _land_batch(folder: str, exports: DataFrame, batch_id: int) -> None:
    """Parse a micro-batch once and append it to the lake. On retry, replace rows already written for its exports."""
    spark = exports.sparkSession
    lake_table = get_streaming_check_table(spark, folder)
    is_retry = (
        files.read_latest_metadata(spark, f"{lake_table.path}/_begun").get("batch")
        == batch_id
    )
    files.publish_note(spark, f"{lake_table.path}/_begun", {"batch": batch_id})
    with cached(parse_exports(repartition_for_parallelism(exports))) as parsed:
        flattened = with_check_partition_columns(flat_rows(parsed))
        if is_retry:
            lake_table.replace_groups(flattened, ["export_id"])
        else:
            lake_table.append(flattened)
        rejected = get_rejected_exports(parsed).withColumn(
            "month", F.trunc(F.col("received_at").cast("date"), "month")
        )
        quarantine = LakeTable(
            spark,
            get_lake_path(folder, "quarantine", "exports_stream"),
            rejected.schema,
            ["month"],
        )
        quarantine.add_missing(rejected, "export_id")
        mark_changed_months(lake_table, parsed.where("reason IS NULL"))


def stream_flatten_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten exports as they arrive, append them to the lake, and quarantine rejected exports.

    The next `exports_to_reports` run on the same output directory loads them into the warehouse.
    """
    configure_json_parsing(spark)
    folder = files.resolve_output_folder(spark, output_dir)
    exports = stream_table(spark, data_dir, "check_exports")
    run_streams(
        folder,
        every,
        flat_exports=exports.writeStream.foreachBatch(partial(_land_batch, folder)),
    )
    landed = get_streaming_check_table(spark, folder).read()
    return landed.select(
        "export_id",
        "cur_utc",
        "loc_ref",
        "guest_check_id",
        "guest_check_line_item_id",
        "mi_num",
        "dsp_ttl",
        "tax_num",
        "tax_coll_ttl",
    )


def _get_latest_per_check(rows: DataFrame) -> DataFrame:
    """Return the latest row for each check, with the earliest `first_received_at` across its rows."""
    value_columns = [
        name
        for name in rows.columns
        if name not in ("guest_check_id", "first_received_at", *UPDATE_ORDER)
    ]
    latest = rows.groupBy("guest_check_id").agg(
        F.expr(f"max(struct({', '.join([*UPDATE_ORDER, *value_columns])})) AS latest"),
        F.expr("min(first_received_at) AS first_received_at"),
    )
    return latest.selectExpr("*", "latest.*").selectExpr(*rows.columns)


def _stream_check_versions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    updates = stream_table(spark, data_dir, "check_updates")
    common_columns = (
        "guest_check_id",
        "update_id",
        "loc_ref",
        "last_updated_utc",
        "clsd_flag",
        "chk_ttl",
    )
    return updates.selectExpr(
        *common_columns, *columns, "received_at AS first_received_at"
    )


def _build_id_bucketed_table(rows: DataFrame, path: str, key: str) -> LiveTable:
    return LiveTable(
        rows.sparkSession, path, rows.schema, [key], f"{key} div {IDS_PER_BUCKET}"
    )


def _build_check_state(versions: DataFrame, path: str) -> KeyedState:
    return KeyedState(
        _build_id_bucketed_table(versions, path, "guest_check_id"),
        _get_latest_per_check,
    )


def stream_current_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each check's current state. An older update never overwrites a newer one."""
    folder = files.resolve_output_folder(spark, output_dir)
    sum_lambda = (
        f"(total, amount) -> CAST(total + coalesce(amount, 0) AS {MONEY_SUM_TYPE})"
    )
    sales_expr = f"coalesce(aggregate(detail_lines.dsp_ttl, CAST(0 AS {MONEY_SUM_TYPE}), {sum_lambda}), 0) AS total_sales"
    versions = _stream_check_versions(spark, data_dir, sales_expr)
    state = _build_check_state(versions, f"{folder}/live/current_checks")
    run_streams(folder, every, current_checks=build_upsert_writer(versions, state))
    return state.table.read()


def _compute_hourly_contributions(checks: DataFrame) -> DataFrame:
    closed = checks.where("clsd_flag AND opn_utc IS NOT NULL").withColumn(
        "hour_start", period_start("hour", "opn_utc")
    )
    return closed.selectExpr(
        "loc_ref",
        "hour_start",
        "1L AS num_guest_checks",
        "coalesce(chk_ttl, 0) AS revenue",
    )


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain closed check counts and revenue per store and hour, adjusting totals when a check is updated."""
    folder = files.resolve_output_folder(spark, output_dir)
    versions = _stream_check_versions(spark, data_dir, "opn_utc")
    schema = f"loc_ref string, hour_start timestamp_ntz, num_guest_checks bigint, revenue {MONEY_SUM_TYPE}"
    month_expr = "12 * year(hour_start) + month(hour_start)"
    hourly_table = LiveTable(
        spark,
        f"{folder}/live/hourly_revenue",
        schema,
        ["loc_ref", "hour_start"],
        month_expr,
    )
    state = _build_check_state(versions, f"{folder}/live/hourly_revenue_checks")
    totals = RunningTotals(hourly_table, _compute_hourly_contributions)
    run_streams(
        folder, every, hourly_revenue=build_upsert_writer(versions, state, totals)
    )
    return hourly_table.read()


def _compute_daily_contributions(updates: DataFrame) -> DataFrame:
    count_exprs = (
        f"bigint({violation}) AS {violation}" for violation in FEED_VIOLATION_PREDICATES
    )
    return updates.selectExpr("received_date", "1L AS num_updates", *count_exprs)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of missing, invalid and late values in the feed, deduplicated by `update_id`."""
    folder = files.resolve_output_folder(spark, output_dir)
    violation_flags = stream_table(spark, data_dir, "check_updates").selectExpr(
        "update_id",
        "date(received_at) AS received_date",
        *(
            f"{predicate} AS {name}"
            for name, predicate in FEED_VIOLATION_PREDICATES.items()
        ),
    )
    state_table = _build_id_bucketed_table(
        violation_flags, f"{folder}/live/feed_quality_updates", "update_id"
    )
    schema = f"{_compute_daily_contributions(violation_flags).schema.toDDL()}, outcome string"
    daily_table = LiveTable(
        spark, f"{folder}/live/feed_quality", schema, ["received_date"]
    )
    state = KeyedState(state_table, lambda df: df.dropDuplicates(["update_id"]))
    totals = RunningTotals(
        daily_table,
        _compute_daily_contributions,
        derived={"outcome": FEED_OUTCOME_EXPR},
    )
    run_streams(
        folder, every, feed_quality=build_upsert_writer(violation_flags, state, totals)
    )
    return daily_table.read()
