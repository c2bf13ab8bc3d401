"""Read, validate and flatten the stores' JSON exports.

All transformations work row by row without a shuffle, in both batch and streaming. An export is validated using
its key structure, which exposes missing and unexpected keys. Its values are then parsed from the raw JSON with the
declared schema: this second pass is faster than casting each value out of the variant used for validation.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.functions.documents import (
    as_type,
    calendar_value,
    extract_content,
    fitting,
    extract_key_structure,
    parse_document,
)
from tillworks.functions.names import quoted, string_array_literal
from tillworks.operators.columns import columns_except, with_columns_evaluated_once
from tillworks.operators.partitioning import repartition_for_parallelism
from tillworks.session import configure_json_parsing
from tillworks.sources.schemas import (
    CHECK_FIELDS,
    DAY,
    FLAT_COLUMNS,
    LINE_FIELDS,
    LINE_OBJECT_FIELDS,
    MENU_ITEM_FIELDS,
    MONEY,
    NOT_PROVIDED,
    TAX_FIELDS,
    TEXT,
    TIME,
    Field,
)
from tillworks.sources.tables import read_documents, read_table, get_table_path

# The keys that must be present at each level of an export. Their values may be null.
REQUIRED_KEYS = {
    "root": ["curUTC", "locRef", "guestChecks"],
    "check": [*(field.key for field in CHECK_FIELDS), "detailLines"],
    "line": [field.key for field in LINE_FIELDS],
}

# The element keys that identify a tax array, regardless of the array's name.
TAX_SIGNATURE = ["taxNum", "txblSlsTtl", "taxCollTtl"]

# The JSON reader would coerce "2025" to a date, "12,50" to 1250 and any value to a string. Values of
# these types are read as another type, and converted when the rows are flattened.
READ_TYPE_OVERRIDES = {DAY: TEXT, TIME: TEXT, MONEY: "variant", TEXT: "variant"}
TYPE_CONVERTERS = {
    DAY: calendar_value,
    TIME: calendar_value,
    MONEY: fitting,
    TEXT: fitting,
}


def _build_json_schema(fields: Iterable[Field]) -> str:
    return ", ".join(
        f"{field.key} {READ_TYPE_OVERRIDES.get(field.type, field.type)}"
        for field in fields
    )


LINE_OBJECT_STRING_SCHEMA = ", ".join(
    f"{field.key} string" for field in LINE_OBJECT_FIELDS
)
MENU_ITEM_SCHEMA = (
    f"{_build_json_schema(MENU_ITEM_FIELDS)}, {LINE_OBJECT_STRING_SCHEMA}"
)
LINE_SCHEMA = f"{_build_json_schema(LINE_FIELDS)}, {LINE_OBJECT_STRING_SCHEMA}, menuItem struct<{MENU_ITEM_SCHEMA}>"
CHECK_SCHEMA = (
    f"{_build_json_schema(CHECK_FIELDS)}, detailLines array<struct<{LINE_SCHEMA}>>"
)
EXPORT_SCHEMA = f"locRef variant, guestChecks array<struct<{CHECK_SCHEMA}>>"
TAX_LIST_SCHEMA = (
    f"array<struct<{', '.join(f'{field.key} variant' for field in TAX_FIELDS)}>>"
)


def resolve_exports_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the exports table, falling back to the `check_exports` JSON directory and then `data_dir`."""
    candidate_paths = (
        get_table_path(data_dir, "check_exports"),
        f"{data_dir}/check_exports",
    )
    return next(
        (path for path in candidate_paths if files.exists(spark, path)), data_dir
    )


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports at `resolve_exports_path`. Table input is repartitioned, since parsing dominates the cost."""
    configure_json_parsing(spark)
    path = resolve_exports_path(spark, data_dir)
    if path == get_table_path(data_dir, "check_exports"):
        return repartition_for_parallelism(read_table(spark, data_dir, "check_exports"))
    documents_df = read_documents(spark, path)
    return documents_df.selectExpr(
        "file_id AS export_id", "modified_at AS received_at", "body", "source_file"
    )


def with_outlines(exports_df: DataFrame) -> DataFrame:
    """Add the parsed `document`, and the key structures of each level's objects as `root`, `check` and `line`."""
    parsed_df = with_columns_evaluated_once(exports_df, document=parse_document("body"))
    structure_df = with_columns_evaluated_once(
        parsed_df, root=F.array(extract_key_structure("document", depth=4))
    )
    checks = F.coalesce(F.col("root")[0]["guestChecks"], F.array())
    lines = F.flatten(
        F.array_compact(F.transform(checks, lambda check: check["detailLines"]))
    )
    return structure_df.withColumns({"check": checks, "line": lines})


def _find_missing_keys(level: str) -> Column:
    """Return the required keys missing from the level's objects. A non-object element counts as missing all of them."""
    required_keys = string_array_literal(REQUIRED_KEYS[level])
    missing_keys = F.transform(
        level,
        lambda members: F.coalesce(
            F.array_except(required_keys, F.map_keys(members)), required_keys
        ),
    )
    return F.flatten(missing_keys)


def _validate_exports(exports_df: DataFrame) -> DataFrame:
    """Apply `with_outlines`, then add `cur_utc`, `missing_keys` and the rejection `reason`."""
    root = F.col("root")[0]
    missing_keys = F.sort_array(
        F.array_distinct(F.concat(*map(_find_missing_keys, REQUIRED_KEYS)))
    )
    date_string = F.regexp_substr(
        extract_content("document", TEXT, "curUTC"),
        F.lit("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    )
    flagged_df = with_columns_evaluated_once(
        with_outlines(exports_df),
        is_object=root.isNotNull(),
        gaps=F.array_join(missing_keys, ","),
        has_lists=F.forall(
            root["guestChecks"], lambda check: check["detailLines"].isNotNull()
        ),
        cur_utc=date_string.try_cast(DAY),
    )
    return flagged_df.selectExpr(
        "*",
        "if(is_object, nullif(gaps, ''), NULL) AS missing_keys",
        """CASE
            WHEN NOT is_object THEN 'not_json_object'
            WHEN gaps != '' THEN 'missing_key'
            WHEN has_lists IS NOT TRUE THEN 'not_a_list'
            WHEN cur_utc IS NULL THEN 'bad_date'
        END AS reason""",
    )


def _filter_tax_arrays(arrays: Column) -> Column:
    """Filter a check's arrays to those whose first element has all the TAX_SIGNATURE keys."""

    def is_tax_array(elements: Column) -> Column:
        return F.forall(
            F.array(*(F.get(elements, 0)[key] for key in TAX_SIGNATURE)), F.isnotnull
        )

    return F.filter(arrays, is_tax_array)


def _cast_tax_fields(tax: Column) -> Column:
    """Cast a tax to a struct of its flat columns. Missing keys get a default, while null or invalid values yield null."""

    def cast_field(field: Field) -> Column:
        raw_value = tax[field.key]
        typed_value = fitting(tax[field.key], field.type)
        if field.key == "taxNum":
            return F.when(raw_value.isNull(), NOT_PROVIDED).otherwise(
                typed_value.cast(TEXT)
            )
        return F.when(raw_value.isNull(), 0).otherwise(typed_value)

    return F.struct(*(cast_field(field).alias(field.column) for field in TAX_FIELDS))


def _with_taxes(validated_df: DataFrame) -> DataFrame:
    """Add `taxes`: for each check in a valid export, its first tax array, or one placeholder tax if it has none."""
    valid_document = F.when(F.isnull("reason"), F.col("document"))
    checks = extract_content(
        valid_document, f"array<map<string,{TAX_LIST_SCHEMA}>>", "guestChecks"
    )
    tax_arrays_df = with_columns_evaluated_once(
        validated_df,
        lists=F.transform(
            checks, lambda check: _filter_tax_arrays(F.map_values(check))
        ),
    )

    # Variants sort their keys. In the rare case that a check has multiple tax arrays, reparse the body for source order.
    def extract_ordered_tax_arrays(check: Column) -> Column:
        return _filter_tax_arrays(
            F.transform(
                F.map_values(check), lambda value: as_type(value, TAX_LIST_SCHEMA)
            )
        )

    reparsed = F.transform(
        F.from_json("body", "guestChecks array<map<string,variant>>").guestChecks,
        extract_ordered_tax_arrays,
    )
    ordered_arrays = F.when(
        F.exists("lists", lambda arrays: F.size(arrays) > 1), reparsed
    ).otherwise(F.col("lists"))
    placeholder = F.expr(f"CAST(array(NULL) AS {TAX_LIST_SCHEMA})")
    return tax_arrays_df.withColumn(
        "taxes",
        F.transform(
            ordered_arrays,
            lambda arrays: F.transform(
                F.coalesce(F.get(arrays, 0), placeholder), _cast_tax_fields
            ),
        ),
    )


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Validate each export and parse the valid ones.

    `reason` is null for a valid export. Otherwise it is the first of 'not_json_object',
    'missing_key' (listed in `missing_keys`), 'not_a_list' and 'bad_date' that applies. Only rejected
    exports keep their `body`; only valid ones have `typed` values and per-check `taxes`.
    """
    return _with_taxes(_validate_exports(exports_df)).select(
        *map(quoted, columns_except(exports_df, ["body"])),
        F.expr("if(reason IS NULL, NULL, body) AS body"),
        "reason",
        "missing_keys",
        "cur_utc",
        F.from_json(F.expr("if(reason IS NULL, body, NULL)"), EXPORT_SCHEMA).alias(
            "typed"
        ),
        "taxes",
    )


def get_rejected_exports(parsed_df: DataFrame) -> DataFrame:
    """Return the exports rejected by `parse_exports`, each with its raw body and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").drop("cur_utc", "typed", "taxes")


def _opened(df: DataFrame, parent: str, fields: Iterable[Field]) -> DataFrame:
    """Add the fields of the struct `parent` as top-level columns. Values that are invalid for their type become null."""
    fields = list(fields)
    flat_df = df.selectExpr(
        "*", *(f"{parent}.{field.key} AS {field.column}" for field in fields)
    )
    return flat_df.withColumns(
        {
            name: TYPE_CONVERTERS[data_type](name, data_type)
            for _, name, data_type in fields
            if data_type in READ_TYPE_OVERRIDES
        }
    )


def flat_rows(parsed_df: DataFrame) -> DataFrame:
    """Flatten valid exports to one row per check, line and tax, with the FLAT_COLUMNS and `export_id`.

    A check without taxes gets one placeholder tax, and a check without lines produces no rows. A discount,
    service charge, payment or error is read from the line, falling back to its menu item. The
    revenue centre comes from the line rather than the check.
    """
    # Evaluate once, or Spark would parse the body separately for the store and for the checks.
    exports_df = with_columns_evaluated_once(
        parsed_df.where("reason IS NULL"), export=F.col("typed")
    )
    store = F.nullif(fitting("export.locRef", TEXT), F.lit("")).alias("loc_ref")
    valid_df = exports_df.select(
        "export_id", "cur_utc", store, "export.guestChecks", "taxes"
    )
    checks_df = valid_df.selectExpr(
        "*", "inline(arrays_zip(guestChecks, taxes)) AS (check, check_taxes)"
    )
    headers_df = _opened(
        checks_df,
        "check",
        (field for field in CHECK_FIELDS if field not in LINE_FIELDS),
    )
    lines_df = _opened(
        headers_df.selectExpr("*", "explode(check.detailLines) AS line"),
        "line",
        LINE_FIELDS,
    )
    items_df = _opened(lines_df, "line.menuItem", MENU_ITEM_FIELDS)
    object_exprs = (
        f"coalesce(line.{field.key}, line.menuItem.{field.key}, '{NOT_PROVIDED}') AS {field.column}"
        for field in LINE_OBJECT_FIELDS
    )
    flat_df = items_df.selectExpr("*", *object_exprs).selectExpr(
        "*", "inline(check_taxes)"
    )
    return flat_df.selectExpr(*FLAT_COLUMNS, "export_id")
