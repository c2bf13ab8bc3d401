"""Tests for model predictions and approximate aggregates: holdout accuracy, error bounds and target leakage."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean, median

import pytest

from tests.samples import at_hour, make_flat_row
from tests.support import as_multiset, data_folder, append_input_rows, run_sql, values
from tillworks.learning.unusual import PRIOR_CHECKS, RARITY_THRESHOLD
from tillworks.plans import dashboards, predictions
from tillworks.plans.shared_sql import CURRENT_ROWS
from tillworks.sources.tables import BASE_TABLE

FIRST_DAY, TRAINING_DAYS = date(2024, 1, 1), 369


def evaluate_forecast_against_baseline(spark, data_dir):
    """Return the ratios of forecast RMSE to per-store mean baseline RMSE, and of forecast total to actual total."""
    daily_revenue_sql = "SELECT loc_ref, bus_dt, coalesce(sum(chk_ttl), 0)::DOUBLE FROM backoffice_checks GROUP BY ALL"
    daily_revenue = {
        (store, day): revenue
        for store, day, revenue in run_sql(daily_revenue_sql, data_dir).fetchall()
    }
    training_dates = [FIRST_DAY + timedelta(day) for day in range(TRAINING_DAYS)]
    stores = {
        store
        for store, day in daily_revenue
        if store is not None and day in training_dates
    }
    store_means = {
        store: fmean(daily_revenue.get((store, day), 0) for day in training_dates)
        for store in stores
    }

    forecast = {
        row[:2]: row[2]
        for row in predictions.forecast_store_revenue(spark, data_dir).collect()
    }
    assert set(forecast) == {
        (store, date(2025, 1, day)) for store in stores for day in range(4, 32)
    }
    assert all(0 <= revenue < math.inf for revenue in forecast.values())
    actuals = [daily_revenue.get(key, 0) for key in forecast]
    baseline_error = math.dist([store_means[store] for store, _ in forecast], actuals)
    return math.dist(list(forecast.values()), actuals) / baseline_error, sum(
        forecast.values()
    ) / sum(actuals)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_does_not_overfit_sparse_history(spark, scale):
    rmse_ratio, total_ratio = evaluate_forecast_against_baseline(
        spark, data_folder(scale)
    )
    assert rmse_ratio <= 1.05 and 0.5 <= total_ratio <= 2


def booked(store, day, amount):
    return {
        "guest_check_id": 1,
        "loc_ref": store,
        "bus_dt": FIRST_DAY + timedelta(day),
        "chk_ttl": amount,
    }


def test_forecast_captures_weekly_seasonality_trend_and_closures(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        booked(store, day, Decimal(round(rng.uniform(40, 60) * (1 + day / 1000))))
        for store, days_open in (("north", 400), ("south", 400), ("closed", 250))
        for day in range(days_open)
        for _ in range(8 if day % 7 >= 5 else 4)
    ]
    rmse_ratio, total_ratio = evaluate_forecast_against_baseline(
        spark, append_input_rows(tmp_path, "backoffice_checks", rows)
    )
    assert rmse_ratio < 0.3 and 0.9 < total_ratio < 1.1


def test_forecast_beats_mean_baseline_on_long_noisy_history(spark, tmp_path):
    rng = random.Random(11)
    days = range(TRAINING_DAYS + 28)
    day_weights = [(1.4 if day % 7 >= 4 else 1) * (1 + day / 2000) for day in days]
    stores = rng.choices(range(60), [1 / (rank + 5) for rank in range(60)], k=100_000)
    amounts = (Decimal(round(rng.lognormvariate(4, 0.7))) for _ in stores)
    rows = map(
        booked, map(str, stores), rng.choices(days, day_weights, k=len(stores)), amounts
    )
    rmse_ratio, total_ratio = evaluate_forecast_against_baseline(
        spark, append_input_rows(tmp_path, "backoffice_checks", rows)
    )
    assert rmse_ratio <= 0.97 and 0.9 < total_ratio < 1.1


def test_forecast_handles_edge_case_stores_and_ignores_rows_outside_training_set(
    spark, tmp_path
):
    rows = [
        booked("refunds", 9, Decimal(-5)),
        booked("blank", 9, None),
        booked("new", 368, Decimal(5)),
    ]
    data_dir = append_input_rows(tmp_path, "backoffice_checks", rows)
    initial_forecast = predictions.forecast_store_revenue(spark, data_dir).collect()
    assert len(initial_forecast) == 3 * 28 and all(
        0 <= row.predicted_revenue < math.inf for row in initial_forecast
    )
    excluded_keys = [("new", TRAINING_DAYS), ("new", -1), (None, 9)]
    append_input_rows(
        tmp_path,
        "backoffice_checks",
        [booked(store, day, Decimal(900)) for store, day in excluded_keys],
    )
    assert as_multiset(
        predictions.forecast_store_revenue(spark, data_dir)
    ) == as_multiset(initial_forecast)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_guest_imputation_beats_median_baseline_on_holdout(spark, scale):
    data_dir = data_folder(scale)
    checks = run_sql(
        f"WITH {CURRENT_ROWS} SELECT guest_check_id, opn_bus_dt, gst_cnt FROM checks",
        data_dir,
    ).fetchall()
    checks_before_cutoff = [
        row for row in checks if row[1] and row[1] < date(2024, 11, 1)
    ]
    training_labels = {
        check_id: guests
        for check_id, _, guests in checks_before_cutoff
        if guests in range(1, 81)
    }
    results = predictions.impute_guest_counts(spark, data_dir).collect()
    assert as_multiset(row[:2] for row in results) == as_multiset(
        (check_id, guests)
        for check_id, _, guests in checks
        if check_id not in training_labels
    )
    assert all(1 <= row.predicted_guests < math.inf for row in results)

    holdout_rows = [row for row in results if row.gst_cnt in range(1, 81)]
    median_guests = median(training_labels.values())
    mae = fmean(abs(row.predicted_guests - row.gst_cnt) for row in holdout_rows)
    assert mae <= 0.7 * fmean(abs(median_guests - row.gst_cnt) for row in holdout_rows)


def test_guest_imputation_handles_empty_training_set_without_target_leakage(
    spark, tmp_path
):
    data_dir = append_input_rows(
        tmp_path,
        BASE_TABLE,
        [make_flat_row(1, gst_cnt=40, seat_num=40), make_flat_row(2, opn_bus_dt=None)],
    )
    assert values(
        predictions.impute_guest_counts(spark, data_dir), "predicted_guests"
    ) == [1, 1]


def test_anomalies_are_scored_per_store(spark, tmp_path):
    lunch_rows = [
        make_flat_row(check_id, loc_ref="canteen", opn_lcl=at_hour(12))
        for check_id in range(1000, 3000)
    ]
    night_rows = [
        make_flat_row(check_id, loc_ref=None, opn_lcl=at_hour(2))
        for check_id in range(3000, 3200)
    ]
    anomalous_rows = [
        make_flat_row(1, loc_ref="canteen", opn_lcl=at_hour(2)),
        make_flat_row(
            2,
            loc_ref="canteen",
            opn_lcl=at_hour(12),
            num_chk_prntd=9,
            mi_num=1,
            dsp_ttl=Decimal(-4),
        ),
        make_flat_row(3, loc_ref=None, opn_lcl=at_hour(2), dsc_ttl=Decimal(-90)),
    ]
    results = predictions.flag_unusual_checks(
        spark,
        append_input_rows(
            tmp_path, BASE_TABLE, lunch_rows + night_rows + anomalous_rows
        ),
    ).collect()
    ranking = [(row.guest_check_id, set(row.reasons.split(","))) for row in results]
    assert ranking == [(3, {"discount"}), (2, {"reprints", "voids"}), (1, {"hour"})]


def test_anomaly_scores_match_python_reference(spark, tmp_path):
    rng = random.Random(10)
    checks = [
        (
            check_id,
            rng.choice(["hot", "hot", "small", None]),
            min(int(rng.expovariate(0.4)), 23),
            print_count,
        )
        for check_id, print_count in enumerate(
            rng.choices([1, 2, 5, None], [90, 8, 1, 1], k=1_500)
        )
    ]

    def compute_smoothed_frequency(check, feature_index):
        matching_checks = [
            other for other in checks if other[feature_index] == check[feature_index]
        ]
        store_check_count, store_match_count = (
            sum(other[1] == check[1] for other in subset)
            for subset in (checks, matching_checks)
        )
        return (
            store_match_count + PRIOR_CHECKS * len(matching_checks) / len(checks)
        ) / (store_check_count + PRIOR_CHECKS)

    freqs_by_check = {
        check: (
            compute_smoothed_frequency(check, 2),
            compute_smoothed_frequency(check, 3),
        )
        for check in checks
    }
    anomalies = sorted(
        (math.log2(math.prod(freqs)), check[:2])
        for check, freqs in freqs_by_check.items()
        if min(freqs) < RARITY_THRESHOLD
    )
    expected = {key: -log_prob for log_prob, key in anomalies}
    assert sum(store == "hot" for _, store in expected) > 30

    rows = [
        make_flat_row(
            check_id, loc_ref=store, opn_lcl=at_hour(hour), num_chk_prntd=print_count
        )
        for check_id, store, hour, print_count in checks
    ]
    results = predictions.flag_unusual_checks(
        spark, append_input_rows(tmp_path, BASE_TABLE, rows * 2)
    ).collect()
    assert {
        (row.guest_check_id, row.loc_ref): row.surprise for row in results
    } == pytest.approx(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_distinct_counts_are_within_five_percent(spark, scale):
    query = """
        SELECT year(opn_utc) AS y, month(opn_utc) AS m, count(DISTINCT COLUMNS(['guest_check_id', 'emp_num', 'mi_num']))
        FROM raw_guest_checks WHERE opn_utc IS NOT NULL GROUP BY GROUPING SETS ((y, m), (y))
    """
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(query, data_folder(scale)).fetchall()
    }
    results = dashboards.approx_monthly_distincts(spark, data_folder(scale)).collect()
    assert as_multiset(row[:2] for row in results) == as_multiset(exact_counts)
    assert all(
        row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)
        for row in results
    )


def test_approx_distinct_count_is_zero_for_all_null_period(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path,
        BASE_TABLE,
        [make_flat_row(1), make_flat_row(1), make_flat_row(2, opn_utc=None)],
    )
    assert as_multiset(
        dashboards.approx_monthly_distincts(spark, data_dir)
    ) == as_multiset([(2025, 2, 1, 0, 0), (2025, None, 1, 0, 0)])


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(8)
    totals = {
        "hot": [Decimal(int(rng.paretovariate(1) * 100)) for _ in range(60_000)],
        None: [Decimal(-3)],
    }
    rows = [
        booked(store, 0, amount)
        for store in totals
        for amount in [*totals[store], None]
    ]
    results = dashboards.approx_check_quantiles(
        spark, append_input_rows(tmp_path, "backoffice_checks", rows)
    ).collect()
    assert as_multiset(row[:2] for row in results) == as_multiset(
        (store, len(amounts)) for store, amounts in totals.items()
    )
    for store, count, *estimates in results:
        sorted_totals = sorted(totals[store])
        tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            min_rank = bisect_left(sorted_totals, estimate) + 1
            max_rank = bisect_right(sorted_totals, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
