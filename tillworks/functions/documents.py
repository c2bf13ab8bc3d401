"""Strict parsing of JSON with an unknown schema, using Spark's variant type.

Unlike a fixed schema, a variant distinguishes a missing key (SQL null) from a key set to JSON null.
Extracting a nested value as a variant copies it, so large values are cast directly to the
target type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column

END_SENTINEL = "end of document"

# Only objects can be cast to this type, and the cast copies none of their fields.
ANY_OBJECT = "struct<>"


def parse_document(text: ColumnOrName) -> Column:
    """Parse JSON for use with `extract_content`. Return null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, which must be parsed as the second element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]')))
    return F.get(
        F.filter(
            F.array(wrapped),
            lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == END_SENTINEL,
        ),
        0,
    )


def extract_content(
    document: ColumnOrName, data_type: str = "variant", key: str | None = None
) -> Column:
    """Extract a document's root value, or its field `key`, as `data_type`. Values that can't be cast become null."""
    return F.try_variant_get(document, f"$[0].{key}" if key else "$[0]", data_type)


def extract_key_structure(document: ColumnOrName, depth: int) -> Column:
    """Extract the keys of an object and of the objects in its arrays, `depth` levels deep, omitting values.

    Each key maps to the key structures of its array elements, or to null if its value is not
    an array. The key structure of a non-object is null.
    """
    return extract_content(
        document, "map<string,array<" * depth + ANY_OBJECT + ">>" * depth
    )


def get_member(value: ColumnOrName, path: str, data_type: str = "variant") -> Column:
    """Return the variant field at a dot-separated path of simple keys, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", data_type)


def as_type(value: ColumnOrName, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null if the cast fails."""
    return F.try_variant_get(value, "$", data_type)


def as_object(value: ColumnOrName) -> Column:
    """Cast a variant object to a map, returning null for non-objects."""
    return as_type(value, "map<string,variant>")


def list_length(value: ColumnOrName) -> Column:
    """Return the length of a variant array, or null for non-arrays."""
    return F.array_size(as_type(value, f"array<{ANY_OBJECT}>"))


def scalar_kind(value: ColumnOrName) -> Column:
    """Return the JSON type of a scalar variant: 'string', 'boolean', 'null' or 'number'."""
    json_types = F.expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    return F.coalesce(json_types[F.schema_of_variant(value)], F.lit("number"))


def calendar_value(text: ColumnOrName, data_type: str) -> Column:
    """Parse a date or timestamp, returning null unless the string starts with a valid yyyy-MM-dd date.

    A plain cast would accept '2024' as 2024-01-01.
    """
    text = as_column(text)
    return F.when(
        (F.substring(text, 8, 1) == "-") & (F.length(text) >= 10),
        text.try_cast(data_type),
    )


def fitting(value: ColumnOrName, data_type: str) -> Column:
    """Strictly cast a variant to `data_type`, returning null on a type mismatch.

    Unlike a plain cast, this never coerces 3.7 to 3, true to 1 or "12" to a number.
    """
    if data_type in ("date", "timestamp_ntz"):
        return calendar_value(as_type(value, "string"), data_type)
    variant_type = F.schema_of_variant(value)
    requires_exact_type = data_type in ("string", "boolean", "bigint")
    is_compatible = (
        variant_type == data_type.upper()
        if requires_exact_type
        else ~variant_type.isin("STRING", "BOOLEAN")
    )
    return F.when(is_compatible, as_type(value, data_type))
