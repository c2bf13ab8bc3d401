"""Guest count prediction from a check's order type and dish count.

Groups with enough training checks use the median, which minimises absolute error. Sparse groups,
such as banquets, fall back to a linear regression per order type, then to a global regression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.models.versions import get_current_checks_with_totals
from tillworks.operators.joins import broadcast_if_small, join_lookup

PLAUSIBLE_GUESTS = "gst_cnt BETWEEN 1 AND 80"

# Minimum sample size for a group-level estimate.
MIN_CHECKS = 8


def check_features(flat_df: DataFrame) -> DataFrame:
    """Return one row per check with its business date, recorded guest count, order type and number of `dishes`."""
    return get_current_checks_with_totals(
        flat_df,
        ["opn_bus_dt", "gst_cnt", "ot_num"],
        ["mi_num"],
        dishes=F.count("mi_num"),
    )


def _fit_linear_regression() -> Column:
    """Build an aggregate that regresses guest count on dish count. The slope is 0 if dish count is constant."""
    intercept = F.coalesce(
        F.regr_intercept("gst_cnt", "dishes"), F.avg("gst_cnt"), F.lit(1)
    )
    return F.struct(
        intercept.alias("intercept"),
        F.zeroifnull(F.regr_slope("gst_cnt", "dishes")).alias("slope"),
    )


def _with_estimate(
    checks: DataFrame,
    training: DataFrame,
    keys: list[str],
    output_col: str,
    estimate: Column,
) -> DataFrame:
    """Join an aggregate of `training` grouped by `keys`. It is null for groups smaller than `MIN_CHECKS`."""
    group_estimate = F.when(F.count("*") >= MIN_CHECKS, estimate)
    return join_lookup(
        checks,
        broadcast_if_small(
            training.groupBy(*keys).agg(group_estimate.alias(output_col))
        ),
        keys,
    )


def with_predicted_guests(checks: DataFrame, training: DataFrame) -> DataFrame:
    """Add `predicted_guests` (at least 1), fitted on the `training` checks with a plausible guest count."""
    training = training.where(PLAUSIBLE_GUESTS)
    # An exact median is cheap here: it keeps one counter per distinct value, and there are at most 80.
    enriched = _with_estimate(
        checks, training, ["ot_num", "dishes"], "usual", F.median("gst_cnt")
    )
    enriched = _with_estimate(
        enriched, training, ["ot_num"], "line", _fit_linear_regression()
    )
    enriched = enriched.withColumn(
        "line", F.coalesce("line", training.select(_fit_linear_regression()).scalar())
    )
    linear_estimate = F.round(
        F.col("line.intercept") + F.col("line.slope") * F.col("dishes"), 2
    )
    return enriched.select(
        *checks.columns,
        F.greatest(F.coalesce("usual", linear_estimate), F.lit(1)).alias(
            "predicted_guests"
        )
    )
