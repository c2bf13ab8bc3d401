"""Standalone jobs for each data quality gate, plus profiling jobs that help set thresholds.

A gate job persists the outcome of every check and returns a summary. With `enforce`, it raises
`GateFailure` on any warning or failure after persisting the outcomes.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import age_in_days
from tillworks.models.star import store_models
from tillworks.plans.period import AS_OF
from tillworks.plans.star_schema import report_region_guest_checks
from tillworks.quality.checks import QualityGate, run_gate
from tillworks.quality.comparisons import find_column_differences
from tillworks.quality.gates import (
    BASE_COLUMN_CHECKS,
    REGION_GATE,
    REPORT_GATE,
    STAGING_GATE,
    TRANSFORM_GATE,
)
from tillworks.quality.profile import profile_table
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.tables import (
    BASE_TABLE,
    read_table,
    table_as_delivered,
    get_table_path,
)

# Maps each staging column in the load gate's summary to its source column in the base table.
SOURCE_COLUMNS = {
    "datetime_id": "opn_utc",
    "year": "opn_utc",
    "employee_id": "emp_num",
    "check_employee_id": "chk_emp_id",
    "product_id": "mi_num",
    "price_including_tax": "incl_tax",
    "restaurant_id": "rvc_num",
    "table_number": "tbl_num",
    "table_name": "tbl_name",
    "tax_id": "tax_num",
    "taxable_sales_total": "txbl_sls_ttl",
    "tax_collected": "tax_coll_ttl",
}


def _build_and_run_gate(
    warehouse: Warehouse, data_dir: str, name: str, gate: QualityGate, **options
) -> DataFrame:
    """Build the models that a gate validates, run the gate, and return the outcomes flagged as `headline`."""
    store_models(warehouse, read_table(warehouse.spark, data_dir, BASE_TABLE), gate)
    return run_gate(warehouse, name, gate, **options).where("headline")


def gate_required_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Check that the POS and back-office tables exist and have the columns required by the models."""
    gate = {BASE_TABLE: BASE_COLUMN_CHECKS, "backoffice_checks": BASE_COLUMN_CHECKS}
    read_raw_table = partial(table_as_delivered, spark, data_dir)
    outcomes = run_gate(
        Warehouse(spark, output_dir),
        "required_columns",
        gate,
        enforce=enforce,
        find_table=read_raw_table,
    )
    column_outcomes = outcomes.where("check_name = 'required_column'")
    return column_outcomes.selectExpr(
        "model AS table_name", "column_name", "severity", "outcome"
    )


def gate_source_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Check the staging models for uniqueness, missing values and ranges, reporting each check's source column."""
    outcomes = _build_and_run_gate(
        Warehouse(spark, output_dir), data_dir, "staging", STAGING_GATE, enforce=enforce
    )
    return outcomes.replace(SOURCE_COLUMNS, subset="column_name").selectExpr(
        "model",
        "column_name AS source_column",
        "check_name AS metric",
        "observed",
        "outcome = 'pass' AS passed",
    )


def gate_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    enforce: bool = False,
) -> DataFrame:
    """Check the dimensions for row counts, duplicate keys, completeness, ranges, types and freshness."""
    warehouse = Warehouse(spark, output_dir)
    outcomes = _build_and_run_gate(
        warehouse, data_dir, "transform", TRANSFORM_GATE, as_of=as_of, enforce=enforce
    )
    # Table-level checks report 0 or 1 violations; for the others, the observed value is the violation count.
    violations_expr = "if(check_name IN ('row_count', 'freshness'), bigint(outcome != 'pass'), bigint(observed))"
    return outcomes.selectExpr(
        "model",
        "check_name",
        f"{violations_expr} AS violations",
        "outcome = 'pass' AS passed",
    )


def gate_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    enforce: bool = False,
) -> DataFrame:
    """Check the fact table and reports for row counts, freshness, key integrity, valid values and positive totals."""
    warehouse = Warehouse(spark, output_dir)
    outcomes = _build_and_run_gate(
        warehouse, data_dir, "report", REPORT_GATE, as_of=as_of, enforce=enforce
    )
    return outcomes.selectExpr("model", "check_name AS metric", "observed", "outcome")


def gate_region_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Check the regional report for row count, known regions and positive totals before it is distributed."""
    warehouse = Warehouse(spark, output_dir)
    report_region_guest_checks(spark, data_dir, warehouse.folder)
    outcomes = run_gate(warehouse, "region", REGION_GATE, enforce=enforce).where(
        "headline"
    )
    return outcomes.selectExpr("model", "check_name AS metric", "observed", "outcome")


def store_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warn_days: float = 2,
    fail_days: float = 5,
) -> DataFrame:
    """Return the days since each store last opened a guest check, with a pass, warn or fail outcome."""
    latest_by_store = (
        read_table(spark, data_dir, BASE_TABLE)
        .groupBy("loc_ref")
        .agg(F.max("opn_utc").alias("latest_opened"))
    )
    outcome_expr = f"CASE WHEN age_days <= {warn_days} THEN 'pass' WHEN age_days <= {fail_days} THEN 'warn' ELSE 'fail' END"
    return latest_by_store.withColumn(
        "age_days", age_in_days("latest_opened", as_of)
    ).withColumn("outcome", F.expr(outcome_expr))


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = BASE_TABLE
) -> DataFrame:
    """Profile every column of a flat table (default: the base table)."""
    return profile_table(spark.read.parquet(get_table_path(data_dir, table)))


def compare_table_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = BASE_TABLE,
    other: str = "backoffice_checks",
) -> DataFrame:
    """Return the schema differences between two tables. Useful before a union or a migration."""
    return find_column_differences(
        *(spark.read.parquet(get_table_path(data_dir, name)) for name in (table, other))
    )
