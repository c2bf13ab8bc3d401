"""Jobs that build the star schema tables, individually or all at once. Reruns overwrite existing tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import facts, reports
from tillworks.models.history import check_versions
from tillworks.models.identities import persons
from tillworks.models.star import (
    DIMENSION_MODELS,
    INLINE,
    STAGES,
    STAGING_MODELS,
    TEMPORARY,
    build_model_query,
    store_models,
)
from tillworks.operators.partitioning import repartition_for_parallelism
from tillworks.operators.results import create_literal_df
from tillworks.operators.union import union_all
from tillworks.quality.checks import run_table_checks
from tillworks.session import run_concurrently
from tillworks.sinks.runs import RunLog, compute_fingerprint
from tillworks.sinks.warehouse import TABLE, VIEW, Warehouse
from tillworks.sources.tables import BASE_TABLE, read_table, get_table_path

COUNTED_MODELS = (*STAGING_MODELS, *DIMENSION_MODELS, "fct_guest_checks")

# Models built by `materialize_models`, and overrides of the default table materialization.
DECLARED_MODELS = (
    "raw_taxes",
    "raw_product",
    "raw_table",
    "dim_tax",
    "dim_product",
    "dim_table",
)
MODEL_MATERIALIZATIONS = {
    "raw_taxes": VIEW,
    "raw_product": INLINE,
    "raw_table": TEMPORARY,
}


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Build all models, or only those in `stage` ('transform' or 'report'), and return row counts for `COUNTED_MODELS`.

    After an interruption, the same call builds only the remaining models. When run on its own, the
    report stage reuses existing dimension tables and computes any that are missing.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}; got {stage!r}")
    warehouse = Warehouse(spark, output_dir)
    input_signature = (
        f"{stage}, {compute_fingerprint(spark, get_table_path(data_dir, BASE_TABLE))}"
    )
    run = RunLog(spark, f"{warehouse.folder}/runs/star_schema", input_signature)
    names = [
        name
        for stage_name, models in STAGES.items()
        if stage in (None, stage_name)
        for name in models
    ]
    store_models(
        warehouse,
        read_table(spark, data_dir, BASE_TABLE),
        names,
        run,
        reuse=DIMENSION_MODELS,
    )
    run.finish()
    existing_models = [
        name for name in COUNTED_MODELS if warehouse.table(name) is not None
    ]
    count_dfs = (
        warehouse.table(name).selectExpr(f"'{name}' AS model", "count(*) AS row_count")
        for name in existing_models
    )
    return union_all(count_dfs)


def materialize_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kept_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the base table into the `models` dataset, build three dimensions, and return each model's status and row count.

    `kept_as` overrides materializations by model name: 'table', 'view', 'inline' or 'temporary'.
    """
    warehouse = Warehouse(spark, output_dir, "models")
    materializations = (
        dict.fromkeys(DECLARED_MODELS, TABLE)
        | MODEL_MATERIALIZATIONS
        | dict(kept_as or {})
    )
    base_df = warehouse.replace(
        BASE_TABLE, repartition_for_parallelism(read_table(spark, data_dir, BASE_TABLE))
    )
    store_models(warehouse, base_df, materializations, kept_as=materializations)
    reader = Warehouse(spark, warehouse.folder, warehouse.dataset)

    def get_model_status(name: str) -> tuple:
        df = reader.table(name)
        declared_type = (
            TABLE if materializations[name] == TEMPORARY else materializations[name]
        )
        [existence_check] = run_table_checks(name, df, checks=[])
        return (
            name,
            declared_type,
            reader.kind(name),
            existence_check.outcome,
            None if df is None else df.count(),
        )

    schema = "model string, materialized string, table_type string, table_exists string, row_count bigint"
    return create_literal_df(
        spark,
        run_concurrently(
            spark, (partial(get_model_status, name) for name in materializations)
        ),
        schema,
    )


def _build_models(
    spark: SparkSession, data_dir: str, output_dir: str | None, *names: str
) -> DataFrame:
    """Materialize the named models and return the last one."""
    warehouse = Warehouse(spark, output_dir)
    store_models(warehouse, read_table(spark, data_dir, BASE_TABLE), names)
    return warehouse.table(names[-1])


def raw_datetime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the datetime staging model: distinct check opening timestamps with their calendar fields."""
    return _build_models(spark, data_dir, output_dir, "raw_datetime")


def raw_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the employee staging model: distinct pairs of employee number and record ID."""
    return _build_models(spark, data_dir, output_dir, "raw_employee")


def raw_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product staging model: distinct combinations of menu item, price level, taxes and modifier flag."""
    return _build_models(spark, data_dir, output_dir, "raw_product")


def raw_restaurant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the restaurant staging model: distinct pairs of revenue centre and store."""
    return _build_models(spark, data_dir, output_dir, "raw_restaurant")


def raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dining table staging model: distinct table numbers and names per check, across all versions."""
    return _build_models(spark, data_dir, output_dir, "raw_table")


def raw_taxes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tax staging model: distinct tax records per check, across all versions."""
    return _build_models(spark, data_dir, output_dir, "raw_taxes")


def raw_detail_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the line item staging model: distinct line item records across all versions."""
    return _build_models(spark, data_dir, output_dir, "raw_detail_lines")


def dim_datetime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the datetime dimension: one row per check opening timestamp, with calendar fields and a weekend flag."""
    return _build_models(spark, data_dir, output_dir, "raw_datetime", "dim_datetime")


def dim_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the employee dimension: one row per pair of check-level employee number and line-level record ID."""
    return _build_models(spark, data_dir, output_dir, "raw_employee", "dim_employee")


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension: each menu item's mean included tax over its distinct prices, max price level and flags."""
    return _build_models(spark, data_dir, output_dir, "raw_product", "dim_product")


def dim_restaurant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the restaurant dimension: one row per revenue centre that appears with a non-null store."""
    return _build_models(
        spark, data_dir, output_dir, "raw_restaurant", "dim_restaurant"
    )


def dim_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dining table dimension: one row per table number and name, with its highest check ID."""
    return _build_models(spark, data_dir, output_dir, "raw_table", "dim_table")


def dim_tax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tax dimension: one row per tax, with its mean rate, total taxable sales and total collected."""
    return _build_models(spark, data_dir, output_dir, "raw_taxes", "dim_tax")


def fct_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the check fact table: one row per check, with its dimension keys and totals."""
    return _build_models(spark, data_dir, output_dir, "fct_guest_checks")


def fct_guest_check_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the line item fact table: one row per line of each check's latest version, the grain of product reports."""
    return _build_models(spark, data_dir, output_dir, "fct_guest_check_lines")


def fct_guest_check_taxes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tax bridge table: one row per tax on each check's latest version, since a check can have several."""
    return _build_models(spark, data_dir, output_dir, "fct_guest_check_taxes")


def mart_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the denormalized mart for dashboards: one row per check, joining the fact table to its five dimensions."""
    return _build_models(spark, data_dir, output_dir, "mart_guest_checks")


def report_product_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top ten products by units sold, with their revenue."""
    return _build_models(spark, data_dir, output_dir, "report_product_guest_checks")


def report_employee_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top ten employees by sales, with their check counts."""
    flat_df = read_table(spark, data_dir, BASE_TABLE)
    report_df = reports.top_employees(
        facts.check_totals(flat_df), build_model_query("dim_employee", flat_df)
    )
    return Warehouse(spark, output_dir).replace(
        "report_employee_guest_checks", report_df
    )


def report_year_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report check count and revenue per calendar month."""
    report_df = reports.monthly_revenue(
        facts.check_revenue(read_table(spark, data_dir, BASE_TABLE))
    )
    return Warehouse(spark, output_dir).replace("report_year_guest_checks", report_df)


def report_region_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report check count, items sold and revenue per region. Checks from unknown stores are grouped under a null region."""
    report_df = reports.regional_sales(
        read_table(spark, data_dir, BASE_TABLE), read_table(spark, data_dir, "stores")
    )
    return Warehouse(spark, output_dir).replace("report_region_guest_checks", report_df)


def check_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the audit trail (SCD Type 2): each check version with its validity interval, flagging changes after closing."""
    history_df = check_versions(
        read_table(spark, data_dir, BASE_TABLE),
        read_table(spark, data_dir, "check_updates"),
    )
    return Warehouse(spark, output_dir).replace("check_history", history_df)


def resolve_employee_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map employee numbers that share record IDs to a single person, resolving duplicate keys in the employee dimension."""
    return persons(read_table(spark, data_dir, BASE_TABLE))
