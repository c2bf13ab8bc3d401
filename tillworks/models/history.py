"""Version history of each check, combining the warehouse and the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import MONEY_SUM_TYPE
from tillworks.functions.dates import period_number
from tillworks.models.versions import CHECK_KEY
from tillworks.operators.deduplicate import deduplicate
from tillworks.session import checkpoint_dataframe

FIELDS = ("loc_ref", "clsd_flag", "chk_ttl")


def _deduplicate_versions(flat: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per check and timestamp, preferring the warehouse, then the highest update id."""
    keys = [CHECK_KEY, "last_updated_utc"]
    warehouse_versions = flat.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in FIELDS),
        F.lit("warehouse").alias("source"),
    )
    feed_versions = updates.select(
        *keys, *FIELDS, F.lit("feed").alias("source"), "update_id"
    )
    all_versions = warehouse_versions.unionByName(
        feed_versions, allowMissingColumns=True
    )
    deduplicated = deduplicate(
        all_versions, keys, [F.col("source") == "feed", F.desc("update_id")]
    )
    return deduplicated.drop("update_id").withColumnRenamed(
        "last_updated_utc", "valid_from"
    )


def _compute_hourly_context(versions: DataFrame) -> DataFrame:
    """For each check and `hour`, compute the values needed to continue window calculations across hours."""
    hourly_stats = versions.groupBy(CHECK_KEY, "hour").agg(
        F.count("*").alias("versions"),
        F.min("valid_from").alias("first_time"),
        F.max_by("chk_ttl", "valid_from").alias("last_total"),
        F.bool_or("clsd_flag").alias("was_closed"),
    )
    check_window = Window.partitionBy(CHECK_KEY).orderBy("hour")
    preceding_window = check_window.rowsBetween(Window.unboundedPreceding, -1)
    return hourly_stats.select(
        CHECK_KEY,
        "hour",
        F.zeroifnull(F.sum("versions").over(preceding_window)).alias("versions_before"),
        F.bool_or("was_closed").over(preceding_window).alias("closed_before"),
        F.lag("last_total").over(check_window).alias("total_before"),
        F.lead("first_time").over(check_window).alias("time_after"),
    )


def check_versions(flat: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each version with its validity interval, version number, change in total and after-close flag.

    The window is partitioned by check and hour to avoid skew when a till repeatedly resends the same check.
    """
    versions = checkpoint_dataframe(
        _deduplicate_versions(flat, updates).withColumn(
            "hour", period_number("hour", "valid_from")
        )
    )
    hour_window = Window.partitionBy(CHECK_KEY, "hour").orderBy("valid_from")
    row_number = F.row_number().over(hour_window)
    previous_total = F.when(row_number == 1, F.col("total_before")).otherwise(
        F.lag("chk_ttl").over(hour_window)
    )
    closed_in_hour = F.bool_or("clsd_flag").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.join(_compute_hourly_context(versions), [CHECK_KEY, "hour"]).select(
        CHECK_KEY,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(hour_window), "time_after").alias(
            "valid_to"
        ),
        (F.col("versions_before") + row_number).alias("version_no"),
        "source",
        *FIELDS,
        (F.col("chk_ttl") - previous_total).cast(MONEY_SUM_TYPE).alias("total_change"),
        (F.col("closed_before") | closed_in_hour).eqNullSafe(True).alias("after_close"),
    )
