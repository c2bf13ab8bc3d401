"""Parsing of CSV with a header and an explicit schema, from uploaded text or from files.

Every line is one record. A record is malformed if it has the wrong number of cells or a cell that is invalid
for its column type. Empty cells become null, and whitespace is not trimmed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.names import quoted, type_family
from tillworks.operators.columns import with_columns_evaluated_once

# Cell validation patterns by type family. A cast alone would accept 'yes' as true or '2024' as a date.
CELL_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "decimal": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].+)?",
    "boolean": "(?i:true|false)",
}
PARSER_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "columnNameOfCorruptRecord": "_miscounted",
}


def explode_upload_lines(
    uploads_df: DataFrame, content_column: str = "content"
) -> DataFrame:
    """Explode a column of file contents into one row per `line`, skipping the header and empty lines."""
    lines_df = uploads_df.select(
        "*", F.posexplode(F.split(content_column, "\r?\n")).alias("_place", "line")
    )
    return (
        lines_df.where("_place > 0 AND line != ''")
        .withColumn("line_no", F.expr("_place + 1"))
        .drop(content_column, "_place")
    )


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each `line` into the schema's typed columns, and add a `problem` column that is null for valid records."""
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"_{position} string" for position in range(len(fields)))
    parsed_df = with_columns_evaluated_once(
        lines_df,
        _cells=F.from_csv(
            "line", f"{string_schema}, _miscounted string", PARSER_OPTIONS
        ),
    )

    value_exprs = []
    error_cases = ["WHEN _cells._miscounted IS NOT NULL THEN 'wrong number of cells'"]
    for position, field in enumerate(fields):
        cell = f"_cells._{position}"
        pattern = CELL_PATTERNS.get(type_family(field.dataType))
        value = f"try_cast({cell} AS {field.dataType.simpleString()})"
        if pattern:
            value = f"if({cell} RLIKE r'\\A{pattern}\\z', {value}, NULL)"
        value_exprs.append(f"{value} AS {quoted(field.name)}")
        error_cases.append(
            f"WHEN {cell} IS NOT NULL AND {value} IS NULL THEN 'cell {position + 1} has the wrong type'"
        )
    return parsed_df.selectExpr(
        *map(quoted, lines_df.columns),
        *value_exprs,
        f"CASE {' '.join(error_cases)} END AS problem",
    )


def read_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read trusted CSV files of any size, such as lookup tables, failing on any record that doesn't match the schema."""
    return spark.read.csv(path, schema=schema, header=True, escape='"', mode="FAILFAST")
