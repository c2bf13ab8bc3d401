"""Machine learning jobs on guest checks: revenue forecasting, guest count imputation and anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.learning.forecast import forecast_daily_revenue
from tillworks.learning.guests import (
    PLAUSIBLE_GUESTS,
    check_features,
    with_predicted_guests,
)
from tillworks.learning.unusual import detect_anomalous_checks
from tillworks.plans.period import START_DATE
from tillworks.session import checkpoint_dataframe
from tillworks.sources.tables import BASE_TABLE, read_table


def forecast_store_revenue(
    spark: SparkSession,
    data_dir: str,
    start: date = START_DATE,
    end: date = date(2025, 1, 4),
    horizon: int = 28,
) -> DataFrame:
    """Forecast daily revenue per store for `horizon` days starting at `end`, training on dates in [`start`, `end`)."""
    backoffice_df = read_table(spark, data_dir, "backoffice_checks")
    return forecast_daily_revenue(
        backoffice_df, start, end - timedelta(days=1), horizon
    )


def impute_guest_counts(
    spark: SparkSession, data_dir: str, end: date = date(2024, 11, 1)
) -> DataFrame:
    """Train on checks before `end` with plausible guest counts, and predict guest counts for all other checks."""
    features_df = checkpoint_dataframe(
        check_features(read_table(spark, data_dir, BASE_TABLE))
    )
    is_training = F.expr(f"(opn_bus_dt < DATE '{end}' AND {PLAUSIBLE_GUESTS}) IS TRUE")
    predictions_df = with_predicted_guests(
        features_df.where(~is_training), training=features_df.where(is_training)
    )
    return predictions_df.select("guest_check_id", "gst_cnt", "predicted_guests")


def flag_unusual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checks that are anomalous for their store, ranked for manager review, with the reason each was flagged."""
    return detect_anomalous_checks(read_table(spark, data_dir, BASE_TABLE))
