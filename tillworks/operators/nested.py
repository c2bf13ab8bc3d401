"""Opening nested objects into dotted paths. Lists always stay whole."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.documents import ANY_OBJECT, as_object, as_type
from tillworks.functions.names import quoted


def _iter_leaf_paths(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name)


def flatten_structs(table: DataFrame) -> DataFrame:
    """Replace struct columns, to any depth, by one column per field, named like `buyer.address.city`."""
    paths = _iter_leaf_paths(table.schema)
    return table.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted('.'.join(path))}"
            for path in paths
        )
    )


def _explode_one_level(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Replace each row whose `leaf` is an object by one row per member of it."""
    itself = F.expr("array(named_struct('key', CAST(NULL AS string), 'value', leaf))")
    members = F.inline(F.coalesce(F.map_entries(as_object("leaf")), itself)).alias(
        "_key", "_value"
    )
    path = "if(_key IS NULL, keys, concat(keys, array(_key))) AS keys"
    return nodes.select(*kept, "keys", members).selectExpr(
        *kept, path, "_value AS leaf"
    )


def _is_leaf(value: Column) -> Column:
    return as_type(value, ANY_OBJECT).isNull()


def _get_child_nodes(node: Column) -> Column:
    def child(entry: Column) -> Column:
        return F.struct(
            F.concat(node["keys"], F.array(entry["key"])).alias("keys"),
            entry["value"].alias("leaf"),
        )

    return F.coalesce(
        F.transform(F.map_entries(as_object(node["leaf"])), child), F.array()
    )


def _expand_frontier(search: Column, level: Column) -> Column:
    """Move the leaves among the `waiting` nodes to those `found`, and let the others' children wait."""
    found = F.concat(
        search["found"],
        F.filter(search["waiting"], lambda node: _is_leaf(node["leaf"])),
    )
    waiting = F.flatten(F.transform(search["waiting"], _get_child_nodes))
    deeper = F.struct(found.alias("found"), waiting.alias("waiting"))
    return F.when(F.size(search["waiting"]) > 0, deeper).otherwise(search)


def extract_leaves(value: Column, keys: Column | None = None) -> Column:
    """All leaves of a variant as one list, each with its `keys`, which start with the given ones, and the `leaf`."""
    node = F.struct(F.array() if keys is None else keys, value)
    itself = F.array(node).cast("array<struct<keys: array<string>, leaf: variant>>")
    start = F.struct(F.slice(itself, 1, 0).alias("found"), itself.alias("waiting"))
    # A value can't be nested deeper than it has opening braces.
    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(value), F.lit("[{]")))
    return F.when(_is_leaf(value), itself).otherwise(
        F.aggregate(levels, start, _expand_frontier)["found"]
    )


def explode_leaves(table: DataFrame, column: str, usual_depth: int = 3) -> DataFrame:
    """Replace a variant column of JSON objects by one row per leaf: its `keys` and the `leaf` itself.

    Objects are opened to any depth in a single pass without a shuffle; an empty one has no leaf.
    The first `usual_depth` levels run as compiled code, deeper ones in a slower general loop.
    """
    kept = [quoted(name) for name in table.columns if name != column]
    nodes = table.selectExpr(
        *kept, "CAST(array() AS array<string>) AS keys", f"{quoted(column)} AS leaf"
    )
    for _ in range(usual_depth):
        nodes = _explode_one_level(nodes, kept)
    return nodes.select(*kept, F.inline(extract_leaves(F.col("leaf"), F.col("keys"))))
