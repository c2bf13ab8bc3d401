"""Catalog table lookup by name, using case-insensitive SQL LIKE patterns."""

import re
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.operators.union import union_tables

# Short names for the table types that catalogs report. Unlisted types are lowercased.
TABLE_TYPES = {
    "MANAGED": "table",
    "BASE TABLE": "table",
    "EXTERNAL TABLE": "external",
    "MATERIALIZED VIEW": "materializedview",
}


class CatalogTable(NamedTuple):
    dataset: str
    name: str
    table_type: str


def _matches_like_pattern(name: str, pattern: str) -> bool:
    regex = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None


def find_tables(
    spark: SparkSession, dataset_pattern: str, table_pattern: str, exclude: str = ""
) -> list[CatalogTable]:
    """Return a sorted list of the tables and views matching both patterns, omitting names that match `exclude`."""
    datasets = [
        row[0]
        for row in spark.sql("SHOW DATABASES").collect()
        if _matches_like_pattern(row[0], dataset_pattern)
    ]
    matches = []
    for dataset in datasets:
        for _, name, is_temporary in spark.sql(
            f"SHOW TABLES IN {quoted(dataset)}"
        ).collect():
            if (
                not is_temporary
                and _matches_like_pattern(name, table_pattern)
                and not _matches_like_pattern(name, exclude)
            ):
                table_type = spark.catalog.getTable(
                    f"{quoted(dataset)}.{quoted(name)}"
                ).tableType
                matches.append(
                    CatalogTable(
                        dataset, name, TABLE_TYPES.get(table_type, table_type.lower())
                    )
                )
    return sorted(matches)


def find_tables_by_prefix(
    spark: SparkSession, dataset: str, prefix: str, exclude: str = ""
) -> list[CatalogTable]:
    """Return the tables in a dataset whose names start with `prefix`."""
    return find_tables(spark, dataset, f"{prefix}%", exclude)


def union_matching_tables(
    spark: SparkSession,
    dataset_pattern: str,
    table_pattern: str,
    exclude_pattern: str = "",
    **union_options: Any,
) -> DataFrame:
    """Union all matching tables with `union_tables`, adding a `table_type` column.

    Rows are tagged with their source table name, qualified by dataset if the matches span several datasets.
    """
    matches = find_tables(spark, dataset_pattern, table_pattern, exclude_pattern)
    if not matches:
        raise ValueError(f"no table matches {dataset_pattern}.{table_pattern}")
    is_single_dataset = len({table.dataset for table in matches}) == 1
    tables = {}
    for dataset, name, table_type in matches:
        df = spark.table(f"{quoted(dataset)}.{quoted(name)}")
        tables[name if is_single_dataset else f"{dataset}.{name}"] = df.select(
            F.lit(table_type).alias("table_type"), "*"
        )
    return union_tables(tables, **union_options)
