"""Schema drift detection, based on the keys that actually appear in the stores' exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import string_array_literal
from tillworks.operators.columns import with_columns_evaluated_once
from tillworks.sources.exports import REQUIRED_KEYS, TAX_SIGNATURE, with_outlines


def _find_tax_keys(members: Column) -> Column:
    """Return the keys in an object's key structure that hold a tax array."""

    def is_tax_array(key: Column, elements: Column) -> Column:
        return (
            F.array_size(
                F.array_except(
                    string_array_literal(TAX_SIGNATURE), F.map_keys(F.get(elements, 0))
                )
            )
            == 0
        )

    return F.map_keys(F.map_filter(members, is_tax_array))


def _extract_level_keys(level: str) -> Column:
    """Return a struct of the level name, the keys of all its objects, and the subset that hold tax arrays."""
    objects = F.array_compact(level)
    return F.struct(
        F.lit(level).alias("level"),
        F.flatten(F.transform(objects, F.map_keys)).alias("keys"),
        F.flatten(F.transform(objects, _find_tax_keys)).alias("tax_keys"),
    )


def summarize_key_usage(exports_df: DataFrame) -> DataFrame:
    """Return occurrence counts and the first-seen time for each key at the 'root', 'check' and 'line' levels.

    `tax_shaped` counts the objects in which the key holds a tax array, which reveals a renamed
    array. Each export's keys are deduplicated within its own row, so only partial aggregates are shuffled.
    """
    levels_df = with_columns_evaluated_once(
        with_outlines(exports_df),
        levels=F.array(*map(_extract_level_keys, REQUIRED_KEYS)),
    )
    occurrences_df = (
        levels_df.selectExpr("received_at", "inline(levels)")
        .selectExpr(
            "*",
            "stack(3, 'object', keys, 'export', array_distinct(keys), 'tax', tax_keys) AS (unit, names)",
        )
        .selectExpr("received_at", "level", "unit", "explode(names) AS key_name")
    )
    return occurrences_df.groupBy("level", "key_name").agg(
        F.expr("count_if(unit = 'object') AS num_objects"),
        F.expr("count_if(unit = 'export') AS num_exports"),
        F.expr("min(received_at) AS first_received_at"),
        F.expr("count_if(unit = 'tax') AS tax_shaped"),
    )
