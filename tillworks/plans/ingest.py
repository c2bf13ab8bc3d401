"""Jobs that ingest guest checks and staff rosters into the lake and the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import money_sum
from tillworks.models.merge import ID_BLOCK, merge_into, upsert_checks
from tillworks.models.staff import directory
from tillworks.operators.joins import join_lookup
from tillworks.operators.partitioning import repartition_for_parallelism
from tillworks.quality.checks import run_gate
from tillworks.quality.gates import BASE_COLUMN_CHECKS
from tillworks.session import cached, checkpoint_dataframe, run_concurrently
from tillworks.sinks.checks import mark_changed_months
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.zones import (
    STORE_DAY_KEY,
    get_batch_check_table,
    with_check_partition_columns,
)
from tillworks.sources.delimited import parse_lines, explode_upload_lines
from tillworks.sources.drift import summarize_key_usage
from tillworks.sources.exports import (
    flat_rows,
    parse_exports,
    read_exports,
    get_rejected_exports,
)
from tillworks.sources.schemas import ROSTER_SCHEMA
from tillworks.sources.tables import BASE_TABLE, read_table, table_as_delivered

MERGED_TABLE = "merged_guest_checks"


def quarantine_refused(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Upsert rejected exports into quarantine, keeping those from other batches and removing any that are now valid."""
    rejected = get_rejected_exports(parsed)
    existing = warehouse.table("quarantined_exports")
    if existing is not None:
        retained = existing.join(parsed.select("export_id"), "export_id", "left_anti")
        rejected = rejected.unionByName(retained, allowMissingColumns=True)
    return warehouse.replace("quarantined_exports", rejected)


def _land_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    flat_checks: DataFrame,
    days: DataFrame | None = None,
) -> None:
    """Overwrite the affected store-days in the lake and quarantine rejected exports.

    `days` optionally provides the precomputed store-day keys of `flat_checks`, with their partition columns.
    """
    lake = get_batch_check_table(warehouse.spark, warehouse.folder)
    mark_changed_months(lake, parsed.where("reason IS NULL"))
    replace_days = partial(
        lake.replace_groups,
        with_check_partition_columns(flat_checks),
        STORE_DAY_KEY,
        days,
        all_have_rows=True,
    )
    run_concurrently(
        warehouse.spark, [replace_days, partial(quarantine_refused, warehouse, parsed)]
    )


def land_exports(warehouse: Warehouse, exports: DataFrame) -> None:
    """Parse exports once, quarantine the rejected ones, and overwrite matching store-days in the lake with the rest."""
    with cached(parse_exports(exports)) as parsed:
        _land_parsed(warehouse, parsed, flat_rows(parsed))


def flatten_guest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flattened columns of the valid exports, one row per check, line and tax, without writing them."""
    return flat_rows(parse_exports(read_exports(spark, data_dir)))


def quarantine_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid export with its body and rejection reason so it can be fixed and resubmitted."""
    quarantined = quarantine_refused(
        Warehouse(spark, output_dir), parse_exports(read_exports(spark, data_dir))
    )
    return quarantined.select("export_id", "received_at", "reason", "missing_keys")


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON key in the exports and when it was first seen, to reveal renamed tax lists and new fields."""
    return summarize_key_usage(read_exports(spark, data_dir))


def land_guest_checks_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flattened exports to the lake, then read it back and count rows and checks per store and day."""
    warehouse = Warehouse(spark, output_dir)
    land_exports(warehouse, read_exports(spark, data_dir))
    by_store_day = (
        get_batch_check_table(spark, warehouse.folder)
        .read()
        .groupBy(*STORE_DAY_KEY, "year", "month")
    )
    return by_store_day.agg(
        F.count("*").alias("flat_rows"),
        F.count_distinct("guest_check_id").alias("num_checks"),
    )


def land_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land exports in an existing lake and report whether each store-day was kept, replaced or added."""
    warehouse = Warehouse(spark, output_dir)
    lake = get_batch_check_table(spark, warehouse.folder)
    lake.recover()
    with cached(parse_exports(read_exports(spark, data_dir))) as parsed:
        flat_checks = flat_rows(parsed)
        incoming_days = checkpoint_dataframe(
            with_check_partition_columns(flat_checks.select(*STORE_DAY_KEY).distinct())
        )
        existing_days = (
            lake.read_folders_of(incoming_days)
            .selectExpr(*STORE_DAY_KEY, "'replaced' AS action")
            .distinct()
        )
        actions = checkpoint_dataframe(
            join_lookup(
                incoming_days.select(*STORE_DAY_KEY), existing_days, STORE_DAY_KEY
            ).fillna({"action": "added"})
        )
        _land_parsed(warehouse, parsed, flat_checks, incoming_days)
    row_counts = (
        lake.read().groupBy(*STORE_DAY_KEY).agg(F.count("*").alias("flat_rows"))
    )
    return join_lookup(row_counts, actions, STORE_DAY_KEY).fillna({"action": "kept"})


def load_warehouse_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Overwrite the warehouse's base table from flat Parquet files and return control totals per store."""
    warehouse = Warehouse(spark, output_dir)
    source = read_table(spark, data_dir, BASE_TABLE)
    # Reading with an explicit schema fills missing columns with nulls, which would hide them from the quality gate.
    file_columns = {
        name.lower() for name in table_as_delivered(spark, data_dir, BASE_TABLE).columns
    }
    loaded = warehouse.replace(
        BASE_TABLE,
        repartition_for_parallelism(source).drop(*set(source.columns) - file_columns),
    )
    run_gate(warehouse, "load", {BASE_TABLE: BASE_COLUMN_CHECKS}, enforce=enforce)
    return (
        loaded.unionByName(source.limit(0), allowMissingColumns=True)
        .groupBy("loc_ref")
        .agg(
            F.count("*").alias("flat_rows"),
            F.count_distinct("guest_check_id").alias("num_checks"),
            F.min("cur_utc").alias("first_export"),
            F.max("cur_utc").alias("last_export"),
            money_sum("dsp_ttl").alias("control_total"),
        )
    )


def upsert_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into table `merged_guest_checks`, which starts as the base table.

    Later merges rewrite only the folders, by blocks of check ids, in which a check changes.
    """
    warehouse = Warehouse(spark, output_dir)
    updates = read_table(spark, data_dir, "check_updates")
    if warehouse.kind(MERGED_TABLE) is None:
        base = read_table(spark, data_dir, BASE_TABLE)
        warehouse.replace(
            MERGED_TABLE, upsert_checks(base, updates), partition_by=[ID_BLOCK]
        )
    else:
        with warehouse.amending(MERGED_TABLE) as target_table:
            merge_into(target_table, updates)
    return warehouse.table(MERGED_TABLE).select(
        "guest_check_id",
        "last_updated_utc",
        "chk_ttl",
        "guest_check_line_item_id",
        "mi_num",
        "dsp_ttl",
        "tax_num",
        "tax_coll_ttl",
        "from_update",
    )


def _read_roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(
        explode_upload_lines(
            repartition_for_parallelism(read_table(spark, data_dir, "roster_files"))
        ),
        ROSTER_SCHEMA,
    )


def staff_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a directory of all employees who appear on a roster or a guest check.

    Each field takes its latest non-null roster value. Missing names and positions fall back to a placeholder.
    """
    roster = _read_roster_records(spark, data_dir).where("problem IS NULL")
    staff = directory(roster, read_table(spark, data_dir, BASE_TABLE))
    return Warehouse(spark, output_dir).replace("staff_directory", staff)


def load_roster_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stores' CSV staff lists as table `roster`, and their bad records as `quarantined_roster`."""
    warehouse = Warehouse(spark, output_dir)
    metadata_columns = "file_name", "line_no", "line", "problem"
    with cached(_read_roster_records(spark, data_dir)) as records:
        valid = records.where("problem IS NULL").drop(*metadata_columns)
        invalid = records.where("problem IS NOT NULL")
        roster, _ = run_concurrently(
            spark,
            [
                lambda: warehouse.replace("roster", valid),
                lambda: warehouse.replace(
                    "quarantined_roster", invalid.select("file_id", *metadata_columns)
                ),
            ],
        )
    return roster
