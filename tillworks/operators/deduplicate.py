"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order, preserving the entire row including nulls.

    Spark drops all but the first row per key in each task before the shuffle, so hot keys
    do not cause skew. Ties in `order_by` are broken arbitrarily.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )
