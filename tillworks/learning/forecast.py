"""Daily revenue forecasting per store.

    revenue = store level x store weekday factor x chain trend x probability that the store is still open

Small stores have too few trading days to estimate weekly seasonality, so each estimate is shrunk
towards a pooled prior until it has enough data. History is aggregated by store and day, then by
store, and chain-level statistics are sums of those rows. Day indices are zero-based.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.series import replicate_rows

DAYS_PER_WEEK = 7

# Prior strengths: the number of store trading days at which an estimate and its prior have equal weight.
CHAIN_WEEKDAY_PRIOR_DAYS = 30
STORE_WEEKDAY_PRIOR_DAYS = 500
TREND_PRIOR_DAYS = 100

# The prior assumes that 10% of stores close within a year.
DAILY_CLOSURE_PROBABILITY = 0.1 / 365

# A store is assumed to have opened this many mean trading-day gaps before its first trading day.
GAPS_BEFORE_FIRST_TRADE = 3


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _shrink_to_prior(
    estimate: Column, prior: Column | float, prior_days: int
) -> Column:
    """Shrink an estimate towards its prior. Fewer `trading_days` give stronger shrinkage."""
    observed_days = F.col("trading_days")
    return F.coalesce(
        (observed_days * estimate + prior_days * prior) / (observed_days + prior_days),
        F.lit(prior),
    )


def _aggregate_store_history(checks: DataFrame, first_day: date) -> DataFrame:
    """Aggregate the model's input statistics per store. `moment` is revenue weighted by day index."""
    by_store_day = checks.groupBy(
        "loc_ref", F.datediff("bus_dt", F.lit(first_day)).alias("day")
    )
    daily_revenue = by_store_day.agg(F.zeroifnull(F.sum("chk_ttl")).alias("takings"))
    weights = {
        "revenue": "1",
        "moment": "day",
        **{
            f"revenue_{n}": f"int(day % {DAYS_PER_WEEK} = {n})"
            for n in range(DAYS_PER_WEEK)
        },
    }
    return daily_revenue.groupBy("loc_ref").agg(
        F.count("*").alias("trading_days"),
        F.min("day").alias("first_trade"),
        F.max("day").alias("last_trade"),
        *(
            F.expr(f"double(sum(takings * {weight})) AS {name}")
            for name, weight in weights.items()
        ),
    )


def _weekday_factors(n_days: int) -> Column:
    """Compute the ratio of each weekday's mean revenue to the overall daily mean from an aggregated row."""
    means = F.expr(
        f"array({', '.join(f'revenue_{n} / {len(range(n, n_days, DAYS_PER_WEEK))}' for n in range(DAYS_PER_WEEK))})"
    )
    return F.transform(
        means,
        lambda mean: _clamp(
            F.nvl(F.try_divide(mean * n_days, "revenue"), F.lit(1)), 0, DAYS_PER_WEEK
        ),
    )


def _chain_trend_and_seasonality(store_stats: DataFrame, n_days: int) -> Column:
    """Estimate the chain's daily `growth` rate and its seasonal factors, `weekdays`.

    Growth is the least-squares slope of daily revenue relative to its mean. It is measured within
    each store's trading period, so store openings and closures don't bias the trend.
    """
    chain_stats = store_stats.selectExpr(
        *(
            f"sum({name}) AS {name}"
            for name in store_stats.columns
            if name.startswith(("trading_days", "revenue"))
        ),
        "sum(moment - revenue * (first_trade + last_trade) / 2) AS covariance",
        "sum(revenue * (pow(last_trade - first_trade + 1, 2) - 1) / 12) AS variance",
    )
    growth = _clamp(
        _shrink_to_prior(F.try_divide("covariance", "variance"), 0.0, TREND_PRIOR_DAYS),
        -1 / n_days,
        1 / n_days,
    )
    seasonality = F.transform(
        _weekday_factors(n_days),
        lambda factor: _shrink_to_prior(factor, 1.0, CHAIN_WEEKDAY_PRIOR_DAYS),
    )
    return chain_stats.select(
        F.struct(growth.alias("growth"), seasonality.alias("weekdays"))
    ).scalar()


def _fit_store_models(store_stats: DataFrame, n_days: int) -> DataFrame:
    """Fit each store's `level` (at the history's midpoint), `weekdays`, `growth` and probability of still `trading`."""
    mean_gap = n_days / F.col("trading_days")
    opening_day = _clamp_non_negative(
        F.col("first_trade") - GAPS_BEFORE_FIRST_TRADE * mean_gap
    )
    level = (
        _clamp_non_negative(F.col("revenue"))
        / (n_days - opening_day)
        / (1 + F.col("chain.growth") * opening_day / 2)
    )
    # Apply Bayes' rule: inactivity since the last check is either a random gap or a store closure.
    gap_likelihood = F.exp((F.col("last_trade") + 1 - n_days) / mean_gap)
    open_probability = gap_likelihood / (
        gap_likelihood + DAILY_CLOSURE_PROBABILITY * mean_gap * (1 - gap_likelihood)
    )
    seasonality = F.zip_with(
        _weekday_factors(n_days),
        "chain.weekdays",
        lambda factor, prior: _shrink_to_prior(factor, prior, STORE_WEEKDAY_PRIOR_DAYS),
    )
    return store_stats.withColumn(
        "chain", _chain_trend_and_seasonality(store_stats, n_days)
    ).select(
        "loc_ref",
        level.alias("level"),
        seasonality.alias("weekdays"),
        "chain.growth",
        open_probability.alias("trading"),
    )


def forecast_daily_revenue(
    checks: DataFrame, first_day: date, last_day: date, horizon: int
) -> DataFrame:
    """Return `predicted_revenue` for the `horizon` days after `last_day`, for each store with at least one check.

    Only checks (`loc_ref`, `bus_dt`, `chk_ttl`) from `first_day` to `last_day` inclusive are used.
    """
    n_days = (last_day - first_day).days + 1
    if n_days < DAYS_PER_WEEK or horizon < 1:
        raise ValueError(
            "a forecast needs at least a week of history and a day to predict"
        )
    training_checks = checks.where(
        F.col("bus_dt").between(first_day, last_day) & F.col("loc_ref").isNotNull()
    )
    models = _fit_store_models(
        _aggregate_store_history(training_checks, first_day), n_days
    )

    day_index = F.col("ahead").cast("int") + (n_days - 1)
    trend = _clamp_non_negative(1 + F.col("growth") * (day_index - (n_days - 1) / 2))
    revenue = (
        F.col("level")
        * F.get("weekdays", day_index % DAYS_PER_WEEK)
        * trend
        * F.col("trading")
    )
    return replicate_rows(models, horizon, "ahead").select(
        "loc_ref",
        F.date_add(F.lit(first_day), day_index).alias("bus_dt"),
        revenue.alias("predicted_revenue"),
    )
