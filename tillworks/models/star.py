"""Star schema models, their dependencies and their materialisation."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillworks.models import dimensions, facts, mart, reports, staging
from tillworks.models.summary import AggregationSpec
from tillworks.models.versions import CHECK_KEY
from tillworks.operators.joins import broadcast_if_few
from tillworks.session import checkpoint_dataframe, run_concurrently
from tillworks.sinks.runs import RunLog
from tillworks.sinks.warehouse import TABLE, VIEW, Warehouse
from tillworks.sources.tables import BASE_TABLE


@dataclass(frozen=True)
class Model:
    """A table defined by a build function and its upstream dependencies."""

    build: Callable[..., DataFrame]
    reads: tuple[str, ...] = (BASE_TABLE,)


# Materialising this model lets downstream models share one scan of the base table. Otherwise each scans it separately.
HEADERS_MODEL = "check_headers"

STAGING_MODELS = {
    "raw_datetime": Model(staging.opening_times, (HEADERS_MODEL,)),
    "raw_employee": Model(staging.EMPLOYEES, (HEADERS_MODEL,)),
    "raw_product": Model(staging.PRODUCTS),
    "raw_restaurant": Model(staging.RESTAURANTS, (HEADERS_MODEL,)),
    "raw_table": Model(staging.DINING_TABLES, (HEADERS_MODEL,)),
    "raw_taxes": Model(staging.TAXES),
}
DIMENSION_MODELS = {
    "dim_datetime": Model(dimensions.opening_times, ("raw_datetime",)),
    "dim_employee": Model(dimensions.employees, ("raw_employee",)),
    "dim_product": Model(dimensions.PRODUCTS, ("raw_product",)),
    "dim_restaurant": Model(dimensions.RESTAURANTS, ("raw_restaurant",)),
    "dim_table": Model(dimensions.DINING_TABLES, ("raw_table",)),
    "dim_tax": Model(dimensions.TAXES, ("raw_taxes",)),
}
REPORTING_MODELS = {
    "fct_guest_checks": Model(facts.checks, (BASE_TABLE, "dim_restaurant")),
    "fct_guest_check_lines": Model(facts.check_lines, (BASE_TABLE, HEADERS_MODEL)),
    "report_product_guest_checks": Model(
        reports.top_products, ("fct_guest_check_lines", "dim_product")
    ),
    "report_employee_guest_checks": Model(
        reports.top_employees, ("fct_guest_checks", "dim_employee")
    ),
    "report_year_guest_checks": Model(reports.monthly_revenue, ("fct_guest_checks",)),
}
ON_DEMAND_MODELS = {
    "raw_detail_lines": Model(staging.DETAIL_LINES),
    "fct_guest_check_taxes": Model(facts.check_taxes),
    "mart_guest_checks": Model(
        mart.described_checks,
        (BASE_TABLE, "dim_restaurant", "dim_employee", "dim_tax", "dim_table"),
    ),
}
MODELS = (
    {HEADERS_MODEL: Model(staging.check_headers)}
    | STAGING_MODELS
    | DIMENSION_MODELS
    | REPORTING_MODELS
    | ON_DEMAND_MODELS
)
STAGES = {
    "transform": (*STAGING_MODELS, *DIMENSION_MODELS),
    "report": tuple(REPORTING_MODELS),
}

# Besides TABLE and VIEW, a model can be inlined into downstream queries, or be a table dropped after the build.
INLINE, TEMPORARY = "inline", "temporary"


def build_model_query(
    name: str,
    base: DataFrame,
    get_table: Callable[[str], DataFrame | None] = lambda name: None,
) -> DataFrame:
    """Build a model's query, reading dependencies from `get_table` where available and inlining the rest."""

    def resolve_dependency(dependency: str) -> DataFrame:
        df = base if dependency == BASE_TABLE else get_table(dependency)
        if df is not None:
            return df
        return (
            base
            if dependency == HEADERS_MODEL
            else build_model_query(dependency, base, get_table)
        )

    return MODELS[name].build(*map(resolve_dependency, MODELS[name].reads))


def _get_upstream_models(name: str) -> set[str]:
    dependencies = set(MODELS[name].reads) - {BASE_TABLE}
    return dependencies.union(*map(_get_upstream_models, dependencies))


def _build_view_query(
    name: str, warehouse: Warehouse, persistent_models: set[str]
) -> tuple[str, str]:
    """Return a model's SQL and the stored table or view it reads. Intermediate models become subqueries."""
    model = MODELS[name]
    if not isinstance(model.build, AggregationSpec):
        raise ValueError(
            f"{name} can't be stated in SQL, so it can be neither a view nor part of one"
        )
    [dependency] = model.reads
    if dependency == HEADERS_MODEL:
        dependency = BASE_TABLE
    if dependency == BASE_TABLE or dependency in persistent_models:
        return model.build.sql(warehouse.full_name(dependency)), dependency
    subquery, source = _build_view_query(dependency, warehouse, persistent_models)
    return model.build.sql(f"({subquery})"), source


def store_models(
    warehouse: Warehouse,
    base: DataFrame,
    names: Iterable[str],
    run: RunLog | None = None,
    reuse: Iterable[str] = (),
    kept_as: Mapping[str, str] | None = None,
) -> None:
    """Materialise the named models in dependency order, building independent models concurrently.

    Each is a TABLE unless `kept_as` declares it a VIEW over the warehouse's own base table, INLINE or TEMPORARY.
    To avoid stale data, other models are read from the warehouse only if listed in `reuse`.
    If `run` is given, models that it has already completed are skipped.
    """
    materialisations = {name: (kept_as or {}).get(name, TABLE) for name in names}
    if unsupported := set(materialisations.values()) - {TABLE, VIEW, INLINE, TEMPORARY}:
        raise ValueError(f"a model can't be kept as {', '.join(sorted(unsupported))}")
    pending, readable_models = set(materialisations), {*materialisations, *reuse}
    persistent_models = {
        name for name, kind in materialisations.items() if kind in (TABLE, VIEW)
    }

    def get_table(name: str) -> DataFrame | None:
        return warehouse.table(name) if name in readable_models else None

    def materialise(name: str) -> None:
        if materialisations[name] == INLINE:
            warehouse.drop(name)
        elif materialisations[name] == VIEW:
            query, source = _build_view_query(name, warehouse, persistent_models)
            warehouse.view(name, query, [source])
        else:
            warehouse.replace(name, build_model_query(name, base, get_table))

    while pending:
        ready = {
            name: partial(materialise, name)
            for name in sorted(pending)
            if not _get_upstream_models(name) & pending
        }
        run_concurrently(
            base.sparkSession,
            (
                partial(run.step, name, task) if run else task
                for name, task in ready.items()
            ),
        )
        pending -= set(ready)
    for name in (name for name, kind in materialisations.items() if kind == TEMPORARY):
        warehouse.drop(name)


def refresh_fact(warehouse: Warehouse, name: str, changed: DataFrame) -> None:
    """Refresh a stored fact table, recomputing only the rows of the `changed` checks."""
    changed_ids = broadcast_if_few(
        checkpoint_dataframe(changed.select(CHECK_KEY).distinct())
    )

    def get_incremental_input(dependency: str) -> DataFrame | None:
        df = warehouse.table(dependency)
        return (
            df.join(changed_ids, CHECK_KEY, "semi")
            if df is not None and dependency in (BASE_TABLE, HEADERS_MODEL)
            else df
        )

    rebuilt_rows = build_model_query(
        name, get_incremental_input(BASE_TABLE), get_incremental_input
    )
    warehouse.replace(
        name,
        warehouse.table(name)
        .join(changed_ids, CHECK_KEY, "anti")
        .unionByName(rebuilt_rows),
    )
