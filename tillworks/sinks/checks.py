"""Flattened export rows landed in the lake by the batch and streaming jobs.

Batch and streaming write to separate datasets so they can run concurrently. Each also tracks the
months it changes, which lets the warehouse load only those months.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.functions.dates import year_and_month
from tillworks.operators.results import create_literal_df
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.zones import get_batch_check_table, get_streaming_check_table


def mark_changed_months(table: LakeTable, df: DataFrame) -> None:
    """Assign a new version token to each month that appears in the `cur_utc` column of `df`."""
    months = df.select(F.trunc("cur_utc", "month")).dropna().distinct().collect()
    versions = files.read_latest_metadata(table.spark, f"{table.path}/_months").get(
        "marks", {}
    )
    new_versions = {month.isoformat(): uuid.uuid4().hex for (month,) in months}
    files.publish_note(
        table.spark, f"{table.path}/_months", {"marks": versions | new_versions}
    )


def get_month_fingerprints(
    spark: SparkSession, output_dir: str
) -> dict[str, list[str | None]]:
    """Map the first day of each landed month to a fingerprint that changes whenever the month's rows do."""
    tables = get_batch_check_table(spark, output_dir), get_streaming_check_table(
        spark, output_dir
    )
    batch, stream = (
        files.read_latest_metadata(spark, f"{table.path}/_months").get("marks", {})
        for table in tables
    )
    return {month: [batch.get(month), stream.get(month)] for month in batch | stream}


def read_landed_checks(
    spark: SparkSession, output_dir: str, months: Sequence[date | str] | None = None
) -> DataFrame:
    """Union the batch and streaming rows for `months` (default: all). For exports in both, keep the batch copy."""

    def read_months(table: LakeTable) -> DataFrame:
        if months is None:
            return table.read()
        month_dates = create_literal_df(
            spark, [(month,) for month in months], "day date"
        )
        return table.read_folders_of(month_dates.withColumns(year_and_month("day")))

    batch_df = read_months(get_batch_check_table(spark, output_dir))
    stream_table = get_streaming_check_table(spark, output_dir)
    if stream_table.is_new():
        return batch_df
    return batch_df.unionByName(
        read_months(stream_table).join(
            batch_df.select("export_id").distinct(), "export_id", "anti"
        )
    )
