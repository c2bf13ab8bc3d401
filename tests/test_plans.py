"""Regression tests for the query plan properties that keep jobs fast on large tables."""

import re

import pytest

from tests.support import assert_distributed, data_folder, physical_plan
from tillworks.models import facts, reports
from tillworks.models.star import MODELS, build_model_query
from tillworks.operators import joins
from tillworks.plans import (
    audits,
    extraction,
    ingest,
    predictions,
    reconciliation,
    table_tools,
)
from tillworks.session import ALLOW_DUPLICATE_KEYS_CONF
from tillworks.sources.tables import BASE_TABLE, read_table


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that does not truncate schemas and filters in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.mark.parametrize("model", MODELS)
def test_models_are_distributed_and_do_not_broadcast_large_tables(
    spark, data, model, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    model_df = build_model_query(model, read_table(spark, data, BASE_TABLE))
    assert_distributed(model_df)
    assert "broadcast" not in model_df._jdf.queryExecution().analyzed().toString()


def test_assert_distributed_rejects_unpartitioned_window(spark):
    with pytest.raises(AssertionError):
        assert_distributed(spark.range(9).selectExpr("lag(id) OVER (ORDER BY id)"))


@pytest.mark.parametrize("model", ["fct_guest_checks", "mart_guest_checks"])
def test_fact_and_mart_scan_once_and_shuffle_only_for_aggregation(spark, data, model):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(
        build_model_query(model, read_table(session, data, BASE_TABLE))
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("SortMergeJoin"),
    ) == (1, 3, 0)


def test_monthly_report_scans_once_and_prunes_to_four_columns(verbose, data):
    plan = physical_plan(
        reports.monthly_revenue(
            facts.check_revenue(read_table(verbose, data, BASE_TABLE))
        )
    )
    [schema] = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == [
        "guest_check_id",
        "opn_utc",
        "last_updated_utc",
        "chk_ttl",
    ]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reconciliation.chargeback_rates, "In(endpoint"),
        (audits.dq_not_accepted_values, "In(tbl_name"),
        (audits.dq_relationships_where, "EqualTo(status,completed)"),
        (table_tools.union_relations, "IsNotNull(loc_ref)"),
        (predictions.forecast_store_revenue, "LessThanOrEqual(bus_dt,2025-01-03)"),
    ],
)
def test_filters_are_pushed_down_to_scan(verbose, data, job, pushed):
    assert pushed in physical_plan(job(verbose, data))


@pytest.mark.parametrize(
    ("job", "typed_reads"),
    [
        (ingest.flatten_guest_checks, 1),
        (ingest.detect_schema_drift, 0),
        (extraction.normalize_api_responses, 0),
    ],
)
def test_optimizer_does_not_duplicate_json_parsing(spark, data, job, typed_reads):
    plan = physical_plan(job(spark, data))
    # A guest check is parsed again only if it has two tax arrays, to determine their order.
    conditional_parse_count = len(
        re.findall(r"CASE WHEN exists\(lists.*? THEN transform\(from_json", plan)
    )
    assert (
        plan.count("parseJson"),
        plan.count("from_json") - conditional_parse_count,
    ) == (1, typed_reads)


def test_building_plan_does_not_modify_session_config(spark, data):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    original_conf = session.conf.getAll
    ingest.flatten_guest_checks(session, data)
    assert session.conf.getAll == original_conf


def test_flattening_does_not_shuffle(spark, data):
    assert "Exchange" not in physical_plan(ingest.flatten_guest_checks(spark, data))


def test_flattening_does_not_copy_full_export_into_exploded_rows(spark, data):
    plan = physical_plan(ingest.flatten_guest_checks(spark, data))
    [passthrough_columns] = re.findall(r"inline\(arrays_zip.*?\)\), \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", passthrough_columns) == [
        "export_id",
        "cur_utc",
        "loc_ref",
    ]


def test_feed_is_deduplicated_before_shuffle_and_nested_columns_are_pruned(
    verbose, data
):
    plan = physical_plan(table_tools.deduplicate_checks(verbose, data))
    assert "row_number(), 1, Partial" in plan and "menu_item" not in plan
