"""Tests for multi-step batch jobs: idempotent reruns, crash recovery and quality gate enforcement."""

import inspect
from datetime import date
from decimal import Decimal

import pytest

from tests.samples import (
    at_hour,
    make_check,
    export,
    make_export_rows,
    make_flat_row,
    make_line,
    make_tax,
    update,
    omit_keys,
)
from tests.support import (
    SimulatedCrash,
    as_multiset,
    list_data_files,
    append_input_rows,
    inject_crash,
    values,
)
from tillworks.cli import discover_jobs, build_parser, main
from tillworks.models.star import (
    DIMENSION_MODELS,
    REPORTING_MODELS,
    STAGING_MODELS,
    build_model_query,
)
from tillworks.operators import partitioning
from tillworks.plans import gold, ingest, nightly, star_schema
from tillworks.quality.checks import GateFailure
from tillworks.sinks.lake import NULL_PARTITION, LakeTable
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.zones import get_batch_check_table, read_store
from tillworks.sources.schemas import FLAT_COLUMNS, NOT_PROVIDED
from tillworks.sources.tables import BASE_TABLE
from tillworks.streaming.jobs import stream_flatten_exports


@pytest.fixture
def written(monkeypatch):
    """Record the names of tables written through Warehouse.replace, in write order."""
    table_names = []
    original_replace = Warehouse.replace

    def replace_spy(warehouse, name, df, **options):
        result = original_replace(warehouse, name, df, **options)
        table_names.append(name)
        return result

    monkeypatch.setattr(Warehouse, "replace", replace_spy)
    return table_names


def run_with_crash_before(table_name, job, *args):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch, Warehouse, "replace", lambda warehouse, name, df: name == table_name
        )
        job(*args)


def test_nightly_run_resumes_after_crash_without_double_counting(
    spark, tmp_path, written
):
    multi_line_check = make_check(
        1, detailLines=[make_line(1), make_line(2)], taxes=[make_tax(1), make_tax(2)]
    )
    documents = [
        export(
            multi_line_check,
            make_check(2, chkTtl=100, lastUpdatedUTC=None),
            make_check(None),
            make_check(3, detailLines=[]),
        ),
        export(
            omit_keys(multi_line_check, "taxes")
            | {"taxation": multi_line_check["taxes"]}
        ),
        export(make_check(2, chkTtl=1), make_check(4, opnUTC=None), locRef="south"),
        {},
    ]
    job_args = (
        spark,
        append_input_rows(tmp_path, "check_exports", make_export_rows(documents)),
        str(tmp_path / "output"),
    )
    run_with_crash_before("dim_tax", nightly.exports_to_reports, *job_args)
    lake_files = list_data_files(tmp_path / "output" / "lake")

    assert as_multiset(nightly.exports_to_reports(*job_args)) == as_multiset(
        [(2025, 2, 2, 13.5)]
    )
    assert list_data_files(tmp_path / "output" / "lake") == lake_files
    assert len(written) == len(set(written))
    stages = [
        {BASE_TABLE},
        STAGING_MODELS,
        {"gate_load"},
        DIMENSION_MODELS,
        {"gate_transform"},
        REPORTING_MODELS,
        {"gate_report"},
    ]
    write_indices = [[written.index(name) for name in stage] for stage in stages]
    assert all(
        max(earlier) < min(later)
        for earlier, later in zip(write_indices, write_indices[1:])
    )


def test_enforced_quality_gates_reject_invalid_and_accept_valid_exports(
    spark, tmp_path, written
):
    output_dir = str(tmp_path / "output")
    invalid_dir = append_input_rows(
        tmp_path / "bad",
        "check_exports",
        make_export_rows([export(make_check(taxes=[make_tax(taxRate=250)]))]),
    )
    with pytest.raises(GateFailure, match="raw_taxes.tax_rate max"):
        nightly.exports_to_reports(spark, invalid_dir, output_dir, enforce=True)
    assert written[-1] == "gate_load"

    valid_dir = append_input_rows(
        tmp_path / "sound", "check_exports", make_export_rows([export(make_check())])
    )
    assert as_multiset(
        nightly.exports_to_reports(spark, valid_dir, output_dir, enforce=True)
    ) == as_multiset([(2025, 2, 1, 12.5)])


def test_star_schema_builds_in_stages_and_skips_completed_models_on_restart(
    spark, tmp_path, written
):
    rows = [
        make_flat_row(1, emp_num=5, mi_num=7, tbl_num=1, tax_num="1"),
        make_flat_row(2, emp_num=6),
    ]
    job_args = (
        spark,
        append_input_rows(tmp_path, BASE_TABLE, rows),
        str(tmp_path / "output"),
    )
    run_with_crash_before(
        "dim_product", star_schema.build_star_schema, *job_args, "transform"
    )
    star_schema.build_star_schema(*job_args, "transform")
    assert sorted(written) == sorted(STAGING_MODELS | DIMENSION_MODELS)

    row_counts = dict(star_schema.build_star_schema(*job_args, "report").collect())
    assert sorted(written) == sorted(
        STAGING_MODELS | DIMENSION_MODELS | REPORTING_MODELS
    )
    assert (
        row_counts["dim_employee"],
        row_counts["dim_product"],
        row_counts["fct_guest_checks"],
    ) == (2, 1, 2)
    with pytest.raises(ValueError, match="stage"):
        star_schema.build_star_schema(*job_args, "polish")


def test_fact_table_deduplicates_lines_and_taxes_of_latest_version(spark, tmp_path):
    amounts = {
        "dsp_qty": Decimal(1),
        "dsp_ttl": Decimal(4),
        "tax_coll_ttl": Decimal(1),
        "rvc_num": 3,
    }
    latest_rows = [
        make_flat_row(1, line_id, tax_num=tax_num, **amounts)
        for line_id in (1, 2)
        for tax_num in ("9", "10", None)
    ]
    rows = [
        *latest_rows * 2,
        make_flat_row(1, 2, chk_ttl=Decimal(11), opn_utc=None),
        make_flat_row(
            1,
            3,
            last_updated_utc=at_hour(11),
            chk_ttl=Decimal(99),
            emp_num=8,
            tax_num="0",
            **amounts,
        ),
        make_flat_row(2, loc_ref=None, rvc_num=4, chk_ttl=None),
    ]
    assert as_multiset(
        star_schema.fct_guest_checks(
            spark, append_input_rows(tmp_path, BASE_TABLE, rows)
        )
    ) == as_multiset(
        [
            (1, at_hour(9), 3, None, "10", None, None, 11, 2, 8, 2, 0),
            (2, at_hour(9), *[None] * 6, 0, 0, 0, 0),
        ]
    )


def test_upsert_is_idempotent_and_applies_only_strictly_newer_updates(spark, tmp_path):
    append_input_rows(
        tmp_path,
        BASE_TABLE,
        [
            make_flat_row(check_id, line_id)
            for check_id in (1, 2, 3)
            for line_id in (8, 9)
        ],
    )
    taxes = [{"tax_num": 1}, None, {"tax_num": None}]
    updates = [
        update(1, 1),
        update(3, 2, last_updated_utc=at_hour(13), taxes=taxes),
        update(2, 2, last_updated_utc=at_hour(13)),
        update(4, 3, last_updated_utc=at_hour(13), detail_lines=[None]),
        *[update(5, 4, taxes=[])] * 2,
    ]
    job_args = (
        spark,
        append_input_rows(tmp_path, "check_updates", updates),
        str(tmp_path / "output"),
    )
    unchanged_rows = [(1, 8, None, False), (1, 9, None, False)]
    for _ in range(2):
        merged_df = ingest.upsert_guest_checks(*job_args)
        result_df = merged_df.select(
            "guest_check_id", "guest_check_line_item_id", "tax_num", "from_update"
        )
        assert as_multiset(result_df) == as_multiset(
            [
                *unchanged_rows,
                (2, 1, "1", True),
                (2, 1, None, True),
                (4, 1, NOT_PROVIDED, True),
            ]
        )
    assert spark.table("retail.merged_guest_checks").columns == [
        *FLAT_COLUMNS,
        "from_update",
        "id_block",
    ]


def test_incremental_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    large_id, output_dir = 10**8, tmp_path / "output"
    append_input_rows(
        tmp_path,
        BASE_TABLE,
        [
            make_flat_row(check_id)
            for check_id in (1, large_id, large_id + 1, 2 * large_id)
        ],
    )
    ingest.upsert_guest_checks(
        spark, append_input_rows(tmp_path, "check_updates", []), str(output_dir)
    )
    unaffected_files = {
        path for path in list_data_files(output_dir) if "id_block=0" in path.parts
    }
    updates = [
        update(1, large_id, last_updated_utc=at_hour(13)),
        update(2, 2 * large_id, last_updated_utc=at_hour(13), detail_lines=[]),
    ]
    merged_df = ingest.upsert_guest_checks(
        spark, append_input_rows(tmp_path, "check_updates", updates), str(output_dir)
    )
    assert as_multiset(
        merged_df.select("guest_check_id", "from_update")
    ) == as_multiset([(1, False), (large_id, True), (large_id + 1, False)])
    assert unaffected_files and unaffected_files < list_data_files(output_dir)


def test_streamed_exports_are_counted_once_and_unchanged_months_are_not_reloaded(
    spark, tmp_path
):
    january = {"curUTC": "2025-01-09"}
    output_dir = tmp_path / "output"
    rows = make_export_rows(
        [
            export(make_check(1), **january),
            export(make_check(2)),
            export(make_check(3), locRef="south"),
        ]
    )
    stream_flatten_exports(
        spark,
        append_input_rows(tmp_path / "streamed", "check_exports", rows[:2]),
        str(output_dir),
    )
    report_df = nightly.exports_to_reports(
        spark,
        append_input_rows(tmp_path / "first", "check_exports", rows[1:2]),
        str(output_dir),
    )
    assert as_multiset(report_df) == as_multiset([(2025, 2, 2, 25)])
    january_files = {
        path
        for path in list_data_files(output_dir)
        if "export_month=2025-01-01" in path.parts
    }

    nightly.exports_to_reports(
        spark,
        append_input_rows(tmp_path / "second", "check_exports", rows[2:]),
        str(output_dir),
    )
    assert sorted(values(spark.table(f"retail.{BASE_TABLE}"), "guest_check_id")) == [
        1,
        2,
        3,
    ]
    assert january_files and january_files < list_data_files(output_dir)


def test_incremental_load_retried_after_crash_matches_full_rebuild(spark, tmp_path):
    delivery_day = {"cur_utc": date(2025, 2, 28)}
    output_dir = tmp_path / "output"
    existing_rows = [
        make_flat_row(1, cur_utc=date(2025, 1, 5), loc_ref=None, rvc_num=2),
        make_flat_row(2, loc_ref="", **delivery_day),
        make_flat_row(3, **delivery_day),
        make_flat_row(3, chk_ttl=Decimal(7), last_updated_utc=at_hour(11)),
        make_flat_row(4, loc_ref="south", **delivery_day),
    ]
    append_input_rows(tmp_path, BASE_TABLE, existing_rows)
    documents = [
        export(make_check(5)),
        export(make_check(6), locRef=None),
        export(make_check(detailLines=[]), locRef="south"),
        {},
    ]
    job_args = (
        spark,
        append_input_rows(tmp_path, "check_exports", make_export_rows(documents)),
        str(output_dir),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, LakeTable, "_swap_in")
        nightly.load_new_delivery(*job_args)
    january_files = {
        path
        for path in list_data_files(output_dir)
        if "export_month=2025-01-01" in path.parts
    }

    for _ in range(2):
        result_df = nightly.load_new_delivery(*job_args).select(
            "guest_check_id", "check_total", "is_new"
        )
        assert as_multiset(result_df) == as_multiset(
            [
                (1, 10, False),
                (3, 7, False),
                (4, 10, False),
                (5, 12.5, True),
                (6, 12.5, True),
            ]
        )
    warehouse = Warehouse(spark, str(output_dir))
    for name in REPORTING_MODELS:
        assert as_multiset(warehouse.table(name)) == as_multiset(
            build_model_query(name, warehouse.table(BASE_TABLE))
        ), name
    assert values(warehouse.table("quarantined_exports"), "export_id") == [4]
    assert january_files and january_files < list_data_files(output_dir)


def test_incremental_load_writes_new_rows_once_without_shuffling_base_rows_by_month(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    append_input_rows(
        tmp_path,
        BASE_TABLE,
        [
            make_flat_row(1, cur_utc=date(2025, 1, 5)),
            make_flat_row(2, cur_utc=date(2025, 2, 28)),
        ],
    )
    documents = [export(make_check(3)), export(make_check(4), curUTC="2025-03-01")]
    job_args = (
        spark,
        append_input_rows(tmp_path, "check_exports", make_export_rows(documents)),
        str(output_dir),
    )
    staged_file_names = set()
    original_swap_in = LakeTable._swap_in

    def swap_in_spy(lake_table, staged):
        staged_file_names.update(
            path.name
            for path in list_data_files(output_dir)
            if "_staging" in path.parts
        )
        original_swap_in(lake_table, staged)

    monkeypatch.setattr(LakeTable, "_swap_in", swap_in_spy)
    inject_crash(monkeypatch, partitioning, "clustered")
    assert sorted(values(nightly.load_new_delivery(*job_args))) == [1, 3, 4]
    march_file_names = {
        path.name
        for path in list_data_files(output_dir)
        if "export_month=2025-03-01" in path.parts
    }
    assert march_file_names and march_file_names < staged_file_names


def test_changing_materialization_converts_between_tables_and_views(spark, tmp_path):
    rows = [
        make_flat_row(i, mi_num=7, tbl_num=i, tax_num="1", tax_rate=Decimal(i))
        for i in (1, 2)
    ]
    job_args = (
        spark,
        append_input_rows(tmp_path, BASE_TABLE, rows),
        str(tmp_path / "output"),
    )

    def materialize_and_collect(**materializations):
        model_rows = (
            star_schema.materialize_models(*job_args, materializations)
            .where("table_exists = 'pass'")
            .collect()
        )
        catalog_tables = [
            table
            for table in spark.catalog.listTables("models")
            if not table.isTemporary
        ]
        is_view_by_name = {
            table.name: table.tableType == "VIEW" for table in catalog_tables
        }
        assert is_view_by_name == {
            row.model: row.table_type == "view" for row in model_rows
        } | {BASE_TABLE: False}
        dimensions = [
            as_multiset(spark.table(f"models.dim_{name}"))
            for name in ("tax", "product", "table")
        ]
        return {row.model for row in model_rows if row.table_type == "view"}, dimensions

    views, dimensions = materialize_and_collect()
    assert (views, dimensions[0]) == (
        {"raw_taxes"},
        as_multiset([("1", 1.5, None, None, None)]),
    )
    rerun_result = materialize_and_collect(
        raw_taxes="table", dim_product="view", dim_table="view"
    )
    assert rerun_result == ({"dim_product", "dim_table"}, dimensions)
    with pytest.raises(ValueError, match="kept as"):
        materialize_and_collect(dim_tax="cloud")


def test_land_delivery_reports_kept_replaced_and_added_days(spark, tmp_path):
    def land_exports(dir_name, *store_days):
        documents = [
            export(make_check(), curUTC=f"2025-02-{day}", locRef=store)
            for store, day in store_days
        ]
        data_dir = append_input_rows(
            tmp_path / dir_name, "check_exports", make_export_rows(documents)
        )
        return ingest.land_delivery(spark, data_dir, str(tmp_path / "output"))

    land_exports("first", (None, 10), (None, 11))
    expected = {10: (1, "kept"), 11: (2, "replaced"), 12: (1, "added")}
    result_df = land_exports("second", ("", 11), (None, 11), ("", 12))
    assert as_multiset(result_df) == as_multiset(
        (None, date(2025, 2, day), *rest) for day, rest in expected.items()
    )


def test_edge_case_store_names_round_trip_through_lake(spark, tmp_path):
    stores = [
        "0013",
        "13",
        "PRAÇA/SUL",
        "..",
        " ",
        "a=*%41\n",
        "🍕" * 60,
        "x" * 300,
        NULL_PARTITION,
        None,
    ]
    data_dir = append_input_rows(
        tmp_path,
        "check_exports",
        make_export_rows(export(make_check(), locRef=store) for store in stores),
    )
    for _ in range(2):
        landed_df = ingest.land_guest_checks_lake(
            spark, data_dir, str(tmp_path / "the output")
        )
        assert as_multiset(landed_df.select("loc_ref", "flat_rows")) == as_multiset(
            (store, 1) for store in stores
        )
    lake_table = get_batch_check_table(spark, str(tmp_path / "the output"))
    assert [values(read_store(lake_table, store), "loc_ref") for store in stores] == [
        [store] for store in stores
    ]


def test_incremental_revenue_refresh_updates_only_recent_months(spark, tmp_path):
    days = date(2024, 12, 31), date(2025, 1, 1)
    for first_id, since in ((10, None), (20, date(2025, 1, 15))):
        rows = [
            make_flat_row(check_id, opn_bus_dt=day)
            for check_id, day in enumerate(days, first_id)
        ]
        revenue_df = gold.gold_store_revenue(
            spark,
            append_input_rows(tmp_path, BASE_TABLE, rows),
            str(tmp_path / "output"),
            since,
        )
    assert as_multiset(revenue_df.select("month", "num_guest_checks")) == as_multiset(
        [(12, 1), (1, 2)]
    )


class TestCommandLine:
    def test_every_job_is_listed_in_help_and_has_a_docstring(self):
        help_text = build_parser().format_help()
        assert all(
            name in help_text and job.__doc__ for name, job in discover_jobs().items()
        )

    def test_configurable_job_parameters_are_exposed_as_options(self):
        parser = build_parser()
        for name, job in discover_jobs().items():
            options = vars(parser.parse_args([name, "folder"]))
            assert set(inspect.signature(job).parameters) - set(options) <= {
                "spark",
                "more_tests",
            }, name

    def test_passes_options_to_job_and_saves_result(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr("tillworks.cli.build_session", lambda: spark)
        data_dir = append_input_rows(tmp_path, BASE_TABLE, [make_flat_row(1)])
        result_path = str(tmp_path / "result")
        options = [
            "--as-of",
            "2025-02-02T09:00",
            "--warn-days",
            "0.5",
            "--save",
            result_path,
        ]
        assert main(["store_freshness", data_dir, *options]) == 0
        assert as_multiset(spark.read.parquet(result_path)) == as_multiset(
            [("north", at_hour(9), 1.0, "warn")]
        )
        assert main(["gate_required_columns", data_dir, "--enforce"]) == 1
        assert "fail" in values(spark.table("retail.gate_required_columns"), "outcome")
