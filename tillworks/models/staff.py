"""The staff directory: employee numbers from the tills combined with store roster attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.models.staging import EMPLOYEE_PLACEHOLDERS

ROSTER_COLUMN_MAP = {
    "name": "full_name",
    "position": "position",
    "hired_on": "hired_on",
    "is_active": "is_active",
}


def _latest_non_null(name: str) -> Column:
    """Aggregate a field to its maximum in the latest file where it is non-null, defaulting to its placeholder."""
    source_column = ROSTER_COLUMN_MAP[name]
    latest_value = F.expr(
        f"max(struct(file_id, {source_column})) FILTER (WHERE {source_column} IS NOT NULL)"
    )[source_column]
    return F.coalesce(latest_value, F.lit(EMPLOYEE_PLACEHOLDERS.get(name))).alias(name)


def directory(roster: DataFrame, flat: DataFrame) -> DataFrame:
    """Return one row per employee number in either table, with `in_roster` and `has_checks` flagging the source."""
    till_employees = (
        flat.select("emp_num").distinct().withColumn("at_till", F.lit(True))
    )
    all_employees = roster.withColumn("at_till", F.lit(False)).unionByName(
        till_employees, allowMissingColumns=True
    )
    return (
        all_employees.where("emp_num IS NOT NULL")
        .groupBy(F.col("emp_num").alias("employee_id"))
        .agg(
            *map(_latest_non_null, ROSTER_COLUMN_MAP),
            F.expr("any(NOT at_till) AS in_roster"),
            F.expr("any(at_till) has_checks"),
        )
    )
