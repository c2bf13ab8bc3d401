"""Land JSON records with an unknown schema as a flattened Parquet dataset with dot-separated column names.

Columns are inferred from the records, and arrays are not flattened. Every value is stored as a variant,
exactly as received, so each field maps to a single column regardless of type drift. On read, each
column is cast to the narrowest type that represents all its values losslessly.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.functions.documents import as_object, as_type, get_member
from tillworks.functions.names import quoted, text_literal
from tillworks.operators.nested import extract_leaves
from tillworks.sinks.lake import LakeTable
from tillworks.sources.responses import explode_record_leaves

# Lineage columns that identify the source of each landed record.
LINEAGE_COLUMN_TYPES = {
    "endpoint": "string",
    "store_id": "string",
    "bus_dt": "date",
    "page_token": "string",
    "response_id": "bigint",
    "record_no": "int",
}
# Maximum dedicated columns per dataset. Further leaf fields, e.g. from free-form objects, share one overflow column.
MAX_COLUMNS = 200
OTHER_FIELDS = "other_fields"
OTHER_FIELDS_TYPE = "array<struct<keys: array<string>, leaf: variant>>"

DECIMAL_TYPE = "decimal(38,18)"
_FITS_DECIMAL_TYPE = (
    "int(regexp_extract(type, '([0-9]+),', 1)) - scale <= 20 AND scale <= 18"
)
LEAF_TYPE_EXPR = f"""CASE
    WHEN kind = 'list' THEN 'array<variant>'
    WHEN type LIKE 'DECIMAL%' THEN if({_FITS_DECIMAL_TYPE}, '{DECIMAL_TYPE}', 'variant')
    ELSE lower(type)
END"""


class LandedColumn(NamedTuple):
    """A dataset column, with the path to its value in a record (`keys`) and all observed `types`."""

    name: str
    keys: list[str]
    types: list[str]

    def from_record(self) -> Column:
        """Extract this field from the `record` column, using map lookups for keys a JSON path cannot express."""
        if all(key.isascii() and key.isalnum() for key in self.keys):
            return get_member("record", ".".join(self.keys)).alias(self.name)
        value = F.col("record")
        for key in self.keys:
            value = as_object(value)[key]
        return value.alias(self.name)

    def typed(self) -> Column:
        """Cast the stored values to their common type. Mixed types, such as numbers and strings, remain variant."""
        types = (
            set(self.types)
            - {"void"}
            - ({"bigint"} if DECIMAL_TYPE in self.types else set())
        )
        return as_type(
            quoted(self.name), types.pop() if len(types) == 1 else "variant"
        ).alias(self.name)


def discover_fields(records: DataFrame, by: str) -> DataFrame:
    """Return each leaf field's path (`keys`), observed `types` and record count (`records`), grouped by `by`.

    Records have few distinct schemas, so only one sample record per schema is flattened.
    """
    samples = records.groupBy(by, F.schema_of_variant("record")).agg(
        F.any_value("record").alias("record"), F.count("*").alias("records")
    )
    leaves = explode_record_leaves(samples.select(by, "records", "record")).selectExpr(
        "*", "schema_of_variant(leaf) AS type"
    )
    with_scale = leaves.selectExpr(
        "*", "try_cast(regexp_extract(type, ',([0-9]+)', 1) AS int) AS scale"
    )
    return with_scale.groupBy(by, "keys").agg(
        F.expr(f"collect_set({LEAF_TYPE_EXPR}) AS types"),
        F.expr("sum(records) records"),
    )


class RecordDataset:
    """The dataset at `path`, partitioned by date and sorted by endpoint and store to enable data skipping."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        metadata = files.read_latest_metadata(spark, f"{path}/_columns")
        self._columns = [
            LandedColumn(*column) for column in metadata.get("columns", [])
        ]

    def _table(self) -> LakeTable:
        types = (
            LINEAGE_COLUMN_TYPES
            | {column.name: "variant" for column in self._columns}
            | {OTHER_FIELDS: OTHER_FIELDS_TYPE}
        )
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in types.items()
        )
        return LakeTable(
            self._spark,
            self._path,
            schema,
            partition_by=["bus_dt"],
            sort_by=["endpoint", "store_id"],
        )

    def _has_column(self, keys: Column) -> Column:
        paths = (
            F.expr(f"array({', '.join(map(text_literal, column.keys))})")
            for column in self._columns
        )
        return keys.isin(*paths) if self._columns else F.lit(False)

    def _free_name(self, keys: list[str]) -> str:
        """Return the dot-separated path as a column name, adding a numeric suffix on a case-insensitive collision."""
        used_names = {
            name.lower()
            for name in (
                "",
                OTHER_FIELDS,
                *LINEAGE_COLUMN_TYPES,
                *(column.name for column in self._columns),
            )
        }
        name, suffix = ".".join(keys), 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{'.'.join(keys)}_{suffix}"
        return name

    def _take_in(self, fields: DataFrame) -> bool:
        """Evolve the schema: record new types for known fields and add columns for the most frequent new fields.

        Returns True if any fields did not fit within MAX_COLUMNS.
        """
        ranked = fields.orderBy(
            self._has_column(F.col("keys")).desc(), F.desc("records"), "keys"
        )
        top_fields = ranked.select("keys", "types").take(MAX_COLUMNS + 1)
        previous_schema = json.dumps(self._columns)
        columns_by_path = {tuple(column.keys): column for column in self._columns}
        has_overflow = False
        for keys, types in top_fields:
            if column := columns_by_path.get(tuple(keys)):
                column.types.extend(sorted(set(types) - set(column.types)))
            elif len(self._columns) < MAX_COLUMNS:
                self._columns.append(
                    LandedColumn(self._free_name(keys), keys, sorted(types))
                )
            else:
                has_overflow = True
        if json.dumps(self._columns) != previous_schema:
            files.publish_note(
                self._spark, f"{self._path}/_columns", {"columns": self._columns}
            )
        return has_overflow

    def replace_pages(
        self, pages: DataFrame, records: DataFrame, fields: DataFrame
    ) -> None:
        """Overwrite only the given pages with `records`. `fields` is the `discover_fields` output for those records."""
        has_overflow = self._take_in(fields)
        overflow_leaves = F.filter(
            extract_leaves(F.col("record")),
            lambda leaf: ~self._has_column(leaf["keys"]),
        )
        other_fields = (
            (overflow_leaves if has_overflow else F.lit(None))
            .cast(OTHER_FIELDS_TYPE)
            .alias(OTHER_FIELDS)
        )
        flattened_df = records.select(
            *LINEAGE_COLUMN_TYPES,
            *(column.from_record() for column in self._columns),
            other_fields,
        )
        self._table().replace_groups(
            flattened_df, ["endpoint", "store_id", "page_token"], groups=pages
        )

    def read(self) -> DataFrame:
        """Read all records with typed columns. A column is null for rows written before it was added."""
        return (
            self._table()
            .read()
            .select(
                *LINEAGE_COLUMN_TYPES,
                *(column.typed() for column in self._columns),
                OTHER_FIELDS,
            )
        )

    def read_field(self, *keys: str) -> DataFrame:
        """Read the lineage columns and one field as a variant `value`, from its dedicated or the overflow column."""
        dedicated = [
            F.col(quoted(column.name))
            for column in self._columns
            if column.keys == list(keys)
        ]
        overflow = F.get(
            F.filter(OTHER_FIELDS, lambda leaf: leaf["keys"] == F.lit(list(keys))), 0
        )["leaf"]
        return (
            self._table()
            .read()
            .select(
                *LINEAGE_COLUMN_TYPES,
                (dedicated[0] if dedicated else overflow).alias("value"),
            )
        )
