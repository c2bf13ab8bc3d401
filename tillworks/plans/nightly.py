"""Batch pipelines from store exports to reports: via the data lake, or incrementally into an existing warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.models.star import (
    DIMENSION_MODELS,
    HEADERS_MODEL,
    REPORTING_MODELS,
    STAGING_MODELS,
    refresh_fact,
    store_models,
)
from tillworks.models.versions import CHECK_KEY
from tillworks.operators.joins import broadcast_if_small
from tillworks.operators.partitioning import MAX_OPEN_FILES
from tillworks.operators.results import create_literal_df
from tillworks.operators.union import union_all
from tillworks.plans.ingest import land_exports, quarantine_refused
from tillworks.plans.period import EXPORTS_AS_OF
from tillworks.quality.checks import GateFailure, run_gate
from tillworks.quality.gates import LOAD_GATE, REPORT_GATE, TRANSFORM_GATE
from tillworks.session import cached, run_concurrently
from tillworks.sinks.checks import read_landed_checks, get_month_fingerprints
from tillworks.sinks.runs import RunLog, compute_fingerprint
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.zones import STORE_DAY_KEY
from tillworks.sources.exports import (
    resolve_exports_path,
    flat_rows,
    parse_exports,
    read_exports,
)
from tillworks.sources.schemas import FLAT_COLUMNS
from tillworks.sources.tables import BASE_TABLE, read_table

# Partition column of the base table.
EXPORT_MONTH = "export_month"
# Table of checks whose base table rows have changed since the last fact refresh.
STALE_CHECKS = "stale_checks"
CHECK_FACT = "fct_guest_checks"
LINE_FACT = "fct_guest_check_lines"

GATED_STAGES = {
    "load": ([HEADERS_MODEL, *STAGING_MODELS], LOAD_GATE),
    "transform": (DIMENSION_MODELS, TRANSFORM_GATE),
    "report": (REPORTING_MODELS, REPORT_GATE),
}


def _select_base_columns(flat_df: DataFrame) -> DataFrame:
    """Select the flattened columns and add the partition column. An empty `loc_ref` is normalized to null."""
    normalized_df = flat_df.withColumn("loc_ref", F.expr("nullif(loc_ref, '')"))
    return normalized_df.selectExpr(
        *FLAT_COLUMNS, f"trunc(cur_utc, 'month') AS {EXPORT_MONTH}"
    )


def _write_base_table(warehouse: Warehouse, df: DataFrame, month_count: int) -> None:
    """Overwrite the base table. Rows are wide, so shuffle by month only when needed to avoid too many small files."""
    warehouse.replace(
        BASE_TABLE,
        df,
        partition_by=[EXPORT_MONTH],
        few_folders=month_count < MAX_OPEN_FILES,
    )


def _load_changed_months(warehouse: Warehouse) -> None:
    """Copy the months that have changed since the last load from the lake into the base table."""
    spark = warehouse.spark
    metadata_path = f"{warehouse.folder}/runs/loaded_months"
    is_initial_load = warehouse.kind(BASE_TABLE) is None
    fingerprints = get_month_fingerprints(spark, warehouse.folder)
    loaded_fingerprints = files.read_latest_metadata(spark, metadata_path).get(
        "marks", {}
    )
    months = (
        None
        if is_initial_load
        else [
            month
            for month, fp in fingerprints.items()
            if loaded_fingerprints.get(month) != fp
        ]
    )
    base_df = _select_base_columns(
        read_landed_checks(spark, warehouse.folder, months).where(
            f"{CHECK_KEY} IS NOT NULL"
        )
    )
    if is_initial_load:
        _write_base_table(warehouse, base_df, len(fingerprints))
    else:
        with warehouse.amending(
            BASE_TABLE, few_folders=len(months) < MAX_OPEN_FILES
        ) as writer:
            writer.replace_folders(
                base_df,
                create_literal_df(
                    spark, [(month,) for month in months], f"{EXPORT_MONTH} date"
                ),
            )
    files.publish_note(spark, metadata_path, {"marks": fingerprints})


def exports_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXPORTS_AS_OF,
    enforce: bool = False,
) -> DataFrame:
    """Ingest the exports, load the base table, build the star schema, and return the monthly report.

    `data_dir` contains the exports as a table or as JSON files. Exports ingested by the streaming job into
    the same output directory are included, and only changed months are loaded. Each stage's quality gate runs
    and saves its results before the next stage starts; with `enforce`, a warning or failure ends the run.
    After any other interruption, rerunning with the same arguments executes only the remaining steps.
    """
    warehouse = Warehouse(spark, output_dir)
    input_signature = f"{as_of}, {enforce}, {compute_fingerprint(spark, resolve_exports_path(spark, data_dir))}"
    run = RunLog(spark, f"{warehouse.folder}/runs/nightly", input_signature)

    run.step("lake", lambda: land_exports(warehouse, read_exports(spark, data_dir)))
    run.step(BASE_TABLE, partial(_load_changed_months, warehouse))
    try:
        for stage, (models, gate) in GATED_STAGES.items():
            store_models(
                warehouse,
                warehouse.table(BASE_TABLE),
                models,
                run,
                reuse=[HEADERS_MODEL, *STAGING_MODELS, *DIMENSION_MODELS],
            )
            run.step(
                f"gate_{stage}",
                partial(run_gate, warehouse, stage, gate, as_of, enforce),
            )
    except GateFailure:
        run.finish()
        warehouse.drop(HEADERS_MODEL)
        raise
    run.finish()
    warehouse.drop(HEADERS_MODEL)
    return warehouse.table("report_year_guest_checks")


def _record_stale_checks(warehouse: Warehouse, changed: DataFrame) -> None:
    affected_dfs = (
        df for df in (changed, warehouse.table(STALE_CHECKS)) if df is not None
    )
    warehouse.replace(
        STALE_CHECKS, union_all(df.select(CHECK_KEY) for df in affected_dfs).distinct()
    )


def _replace_store_days(warehouse: Warehouse, exports_df: DataFrame) -> None:
    """Overwrite base table rows by store and day with the valid exports, first marking affected checks as stale."""
    with cached(parse_exports(exports_df)) as parsed_df, warehouse.amending(
        BASE_TABLE, few_folders=True
    ) as writer:
        quarantine_refused(warehouse, parsed_df)
        incoming_df = _select_base_columns(flat_rows(parsed_df))
        writer.replace_groups(
            incoming_df,
            STORE_DAY_KEY,
            before_change=partial(_record_stale_checks, warehouse),
        )


def _refresh_facts(warehouse: Warehouse) -> None:
    """Rebuild facts for stale checks and those whose restaurant may have been added to or removed from `dim_restaurant`."""
    stale_df = warehouse.table(STALE_CHECKS)
    restaurants_df = broadcast_if_small(warehouse.table("dim_restaurant"))
    unmatched_df = (
        warehouse.table(CHECK_FACT)
        .join(restaurants_df, "restaurant_id", "anti")
        .select(CHECK_KEY)
    )
    keys_by_fact = {CHECK_FACT: stale_df.union(unmatched_df), LINE_FACT: stale_df}
    run_concurrently(
        warehouse.spark,
        (partial(refresh_fact, warehouse, *item) for item in keys_by_fact.items()),
    )


def load_new_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load a batch of exports, refresh the star schema, and return the checks in the fact table.

    An empty warehouse is first bootstrapped from `raw_guest_checks` in `data_dir`; `is_new` flags checks absent from
    that table. Incoming rows overwrite existing rows for the same store and day. Other month partitions are untouched,
    and facts are rebuilt only for affected checks. After an interruption, the same call runs only the remaining steps.
    """
    warehouse = Warehouse(spark, output_dir)
    history_df = read_table(spark, data_dir, BASE_TABLE)
    star_models = STAGING_MODELS | DIMENSION_MODELS | REPORTING_MODELS
    if warehouse.kind(BASE_TABLE) is None:
        initial_df = _select_base_columns(history_df)
        _write_base_table(
            warehouse, initial_df, initial_df.select(EXPORT_MONTH).distinct().count()
        )
    if missing_models := [name for name in star_models if warehouse.kind(name) is None]:
        store_models(
            warehouse,
            warehouse.table(BASE_TABLE),
            [HEADERS_MODEL, *missing_models],
            reuse=star_models,
        )

    run = RunLog(
        spark,
        f"{warehouse.folder}/runs/delivery",
        compute_fingerprint(spark, resolve_exports_path(spark, data_dir)),
    )
    run.step(
        BASE_TABLE,
        lambda: _replace_store_days(warehouse, read_exports(spark, data_dir)),
    )
    base_df = warehouse.table(BASE_TABLE)
    store_models(
        warehouse, base_df, [HEADERS_MODEL, *STAGING_MODELS, *DIMENSION_MODELS], run
    )
    run.step("facts", partial(_refresh_facts, warehouse))
    store_models(
        warehouse,
        base_df,
        REPORTING_MODELS.keys() - {CHECK_FACT, LINE_FACT},
        run,
        reuse=star_models,
    )
    run.finish()
    warehouse.drop(STALE_CHECKS)
    warehouse.drop(HEADERS_MODEL)

    existing_keys_df = (
        history_df.select(CHECK_KEY).distinct().withColumn("is_new", F.lit(False))
    )
    checks_df = (
        warehouse.table(CHECK_FACT)
        .join(existing_keys_df, CHECK_KEY, "left")
        .fillna({"is_new": True})
    )
    return checks_df.select(
        CHECK_KEY, "datetime_id", "check_total", "total_sales", "is_new"
    )
