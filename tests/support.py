"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.schemas import TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised by tests to simulate an application crash partway through a run."""


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(arrow_schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def append_input_rows(data_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Append a Parquet file to an input table and return the data directory. Omitted columns default to null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def as_multiset(rows) -> Counter:
    """Count the rows of a DataFrame or iterable as tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(df: DataFrame, column=None) -> list:
    """Collect a column or expression into a list in row order. Defaults to the first column."""
    return [row[0] for row in (df if column is None else df.select(column)).collect()]


def list_data_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


def inject_crash(monkeypatch, target, name: str, predicate=lambda *args: True) -> None:
    """Patch a function or method to raise SimulatedCrash instead of running when `predicate(*args)` is true."""
    original = getattr(target, name)

    def crashing_wrapper(*args, **kwargs):
        if predicate(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, crashing_wrapper)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distributed(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, Python UDFs or unpartitioned windows."""
    plan = physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in query:
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return connection.execute(query)


def _to_spark_type(type_name: str) -> str:
    return (
        f"array<{_to_spark_type(type_name[:-2])}>"
        if type_name.endswith("[]")
        else SPARK_TYPE_NAMES.get(type_name, type_name.lower())
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB query's columns, types and rows. Only doubles are compared with a tolerance."""
    with run_sql(query, data_dir) as cursor:
        assert df.dtypes == [
            (name, _to_spark_type(str(dtype))) for name, dtype, *_ in cursor.description
        ]
        expected = sorted(cursor.fetchall(), key=_non_float_sort_key)
    actual = sorted(map(tuple, df.collect()), key=_non_float_sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not all(map(_values_match, row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"
