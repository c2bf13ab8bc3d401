"""Verify that batch jobs minimize scans of large tables and that shared scans do not change the output."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import (
    at_hour,
    make_check,
    export,
    make_export_rows,
    make_flat_row,
    make_line,
)
from tests.support import (
    SimulatedCrash,
    as_multiset,
    append_input_rows,
    physical_plan,
    inject_crash,
    values,
)
from tillworks.models.star import (
    DIMENSION_MODELS,
    HEADERS_MODEL,
    REPORTING_MODELS,
    STAGING_MODELS,
    build_model_query,
    store_models,
)
from tillworks.plans import ingest, nightly
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.tables import BASE_TABLE, read_table

DINE_IN_FIELDS = {
    "emp_num": 5,
    "chk_emp_id": 50,
    "rvc_num": 3,
    "tbl_num": 7,
    "tbl_name": "bar",
    "dsp_ttl": Decimal(4),
}
# Synthetic rows covering duplicates, conflicting lines, sparse line IDs, stale versions and null keys.
EDGE_CASE_ROWS = [
    *(
        make_flat_row(1, line_id, tax_num=tax_num, **DINE_IN_FIELDS)
        for line_id in (1, 1, 2, 10**6, None)
        for tax_num in ("1", None)
    ),
    make_flat_row(
        1,
        -5000,
        **DINE_IN_FIELDS
        | {"emp_num": 6, "chk_emp_id": None, "rvc_num": 4, "opn_utc": None},
    ),
    make_flat_row(
        1,
        10**9,
        **DINE_IN_FIELDS
        | {
            "last_updated_utc": at_hour(11),
            "emp_num": 9,
            "tbl_name": "",
            "opn_utc": at_hour(10),
        },
    ),
    make_flat_row(2, last_updated_utc=None, loc_ref=None, rvc_num=8, chk_emp_id=51),
    make_flat_row(None, **DINE_IN_FIELDS),
    {},
]


@pytest.fixture
def base_scans(monkeypatch):
    """Patch Warehouse.replace to record the target table name once per base table scan in its query plan."""
    table_names = []
    original_replace = Warehouse.replace

    def replace_spy(warehouse, name, df, **options):
        table_names.extend(
            [name]
            * physical_plan(df).count(
                f"FileScan parquet spark_catalog.retail.{BASE_TABLE}"
            )
        )
        return original_replace(warehouse, name, df, **options)

    monkeypatch.setattr(Warehouse, "replace", replace_spy)
    return table_names


@pytest.fixture
def folder_reads(spark, monkeypatch):
    """Count the subsequent Parquet writes and collect() calls that read each directory, keyed by directory name."""
    read_counts = Counter()
    dataframe_cls = type(spark.range(0))

    def make_spy(action, get_df):
        def wrapper(instance, *args, **kwargs):
            read_counts.update(
                {path.split("/")[-2] for path in get_df(instance).inputFiles()}
            )
            return action(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "collect", make_spy(dataframe_cls.collect, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        make_spy(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return read_counts


def land(spark, root_dir, batch_name, documents):
    input_dir = append_input_rows(
        root_dir / batch_name, "check_exports", make_export_rows(documents)
    )
    return as_multiset(ingest.land_delivery(spark, input_dir, str(root_dir / "output")))


def assert_matches_full_rebuild(warehouse, base_df, model_names):
    for name in model_names:
        stored_df = warehouse.table(name)
        rebuilt_df = build_model_query(name, base_df)
        assert (stored_df.dtypes, as_multiset(stored_df)) == (
            rebuilt_df.dtypes,
            as_multiset(rebuilt_df),
        ), name


def test_incremental_load_scans_base_table_five_times_per_star_schema_build(
    spark, tmp_path, base_scans
):
    append_input_rows(tmp_path, BASE_TABLE, [make_flat_row(1)])
    input_dir = append_input_rows(
        tmp_path, "check_exports", make_export_rows([export(make_check(2))])
    )
    assert sorted(values(nightly.load_new_delivery(spark, input_dir))) == [1, 2]
    assert len(base_scans) == 2 * 5


def test_batch_run_scans_base_table_five_times_and_matches_full_rebuild(
    spark, tmp_path, base_scans
):
    lines = [
        make_line(1),
        make_line(1),
        make_line(10**6, rvcNum=9, chkEmpId=None),
        make_line(None),
    ]
    edge_case_export = export(
        make_check(1, detailLines=lines),
        make_check(1, lastUpdatedUTC=None, empNum=9),
        make_check(2, opnUTC=None),
    )
    input_dir = append_input_rows(
        tmp_path,
        "check_exports",
        make_export_rows(
            [
                edge_case_export,
                edge_case_export,
                export(make_check(None), make_check(3), locRef=""),
                None,
            ]
        ),
    )
    output_dir = str(tmp_path / "output")
    assert as_multiset(
        nightly.exports_to_reports(spark, input_dir, output_dir)
    ) == as_multiset([(2025, 2, 2, 25)])
    assert len(base_scans) == 5
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.table(HEADERS_MODEL) is None
    assert_matches_full_rebuild(
        warehouse, warehouse.table(BASE_TABLE), STAGING_MODELS | REPORTING_MODELS
    )


@pytest.mark.parametrize(
    ("rows", "header_count"), [(EDGE_CASE_ROWS, 8), ([], 0)], ids=["odd", "empty"]
)
def test_models_built_from_headers_match_models_built_from_base_table(
    spark, tmp_path, rows, header_count
):
    base_df = read_table(
        spark, append_input_rows(tmp_path, BASE_TABLE, rows), BASE_TABLE
    )
    warehouse = Warehouse(spark)
    model_names = [*STAGING_MODELS, nightly.LINE_FACT]
    store_models(warehouse, base_df, [HEADERS_MODEL, *model_names])
    assert warehouse.table(HEADERS_MODEL).count() == header_count
    assert_matches_full_rebuild(warehouse, base_df, model_names)


def test_stale_headers_from_crashed_run_do_not_affect_next_load(spark, tmp_path):
    append_input_rows(
        tmp_path,
        BASE_TABLE,
        [
            *EDGE_CASE_ROWS[:-2],
            make_flat_row(3, cur_utc=date(2025, 2, 28), emp_num=77, tbl_num=1),
        ],
    )
    input_dir = append_input_rows(
        tmp_path, "check_exports", make_export_rows([export(make_check(4, empNum=88))])
    )
    output_dir = str(tmp_path / "output")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, nightly, "_refresh_facts")
        nightly.load_new_delivery(spark, input_dir, output_dir)

    append_input_rows(tmp_path / "next", BASE_TABLE, [])
    input_dir = append_input_rows(
        tmp_path / "next",
        "check_exports",
        make_export_rows([export(make_check(2), make_check(5))]),
    )
    assert sorted(values(nightly.load_new_delivery(spark, input_dir, output_dir))) == [
        1,
        2,
        5,
    ]
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.table(HEADERS_MODEL) is None
    assert_matches_full_rebuild(
        warehouse,
        warehouse.table(BASE_TABLE),
        STAGING_MODELS | DIMENSION_MODELS | REPORTING_MODELS,
    )


def test_landing_reads_staged_rows_once(spark, tmp_path, folder_reads):
    land(
        spark,
        tmp_path,
        "first",
        [export(make_check()), export(make_check(), curUTC="2025-02-27")],
    )
    land(spark, tmp_path, "second", [export(make_check())])
    assert (folder_reads["new"], folder_reads["kept"]) == (1, 1)


def test_landing_overwrites_only_store_days_with_incoming_rows_despite_crash(
    spark, tmp_path
):
    initial_exports = [
        export(make_check(), make_check(), make_check(), locRef=store)
        for store in ("north", "south", None)
    ]
    land(
        spark,
        tmp_path,
        "first",
        [*initial_exports, export(make_check(), curUTC="2025-02-27")],
    )
    edge_case_exports = [
        export(make_check(None)),
        export(make_check(detailLines=[]), locRef="south"),
        *[export(make_check(), locRef="")] * 2,
        None,
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, LakeTable, "_swap_in")
        land(spark, tmp_path, "odd", edge_case_exports)
    store_day_counts = [
        ("north", 27, 1),
        ("north", 28, 1),
        ("south", 28, 3),
        (None, 28, 2),
    ]
    expected = as_multiset(
        (store, date(2025, 2, day), count, "kept")
        for store, day, count in store_day_counts
    )
    assert land(spark, tmp_path, "empty", []) == expected
