"""Daily close metrics per store and business day, aggregated from the API's five endpoints."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import MONEY_SUM_TYPE, money_sum
from tillworks.functions.documents import fitting, get_member
from tillworks.operators.deduplicate import deduplicate
from tillworks.sources.responses import (
    AMOUNT_PATHS,
    CASH_MANAGEMENT,
    CHARGEBACKS,
    GUEST_CHECKS,
    INVOICES,
    PAGE_KEY,
    RESPONSE_ORDER,
    TRANSACTIONS,
    with_records,
)


class MetricSpec(NamedTuple):
    """A metric that sums the values at `path` in an endpoint's records, or in their nested array `within`."""

    endpoint: str
    path: str
    within: str | None = None
    status: str | None = None

    def of_response(self) -> Column:
        """Return the sum over one response's `records`, or null unless it is a valid response from this endpoint."""
        records = F.col("records")
        if self.within:
            nested_arrays = F.transform(
                records,
                lambda record: get_member(record, self.within, "array<variant>"),
            )
            records = F.flatten(F.array_compact(nested_arrays))
        if self.status:
            records = F.filter(
                records,
                lambda record: get_member(record, "status", "string") == self.status,
            )

        def add_amount(total: Column, record: Column) -> Column:
            return (
                total
                + F.zeroifnull(fitting(get_member(record, self.path), MONEY_SUM_TYPE))
            ).cast(MONEY_SUM_TYPE)

        return F.when(
            F.col("endpoint") == self.endpoint,
            F.aggregate(records, F.lit(0).cast(MONEY_SUM_TYPE), add_amount),
        )


DAILY_METRICS = {
    "sales": MetricSpec(GUEST_CHECKS, "chkTtl", within="guestChecks"),
    "invoiced": MetricSpec(INVOICES, AMOUNT_PATHS[INVOICES], status="issued"),
    "paid": MetricSpec(TRANSACTIONS, AMOUNT_PATHS[TRANSACTIONS]),
    "charged_back": MetricSpec(CHARGEBACKS, AMOUNT_PATHS[CHARGEBACKS]),
    "cash_opening": MetricSpec(CASH_MANAGEMENT, "drawer.counted.opening"),
    "cash_closing": MetricSpec(CASH_MANAGEMENT, "drawer.counted.closing"),
    "cash_moved": MetricSpec(CASH_MANAGEMENT, "amount", within="movements"),
}


def with_daily_metrics(responses: DataFrame) -> DataFrame:
    """Reduce each response to `is_good` and its DAILY_METRICS before any shuffle. Only invalid ones keep their body."""
    metrics = {name: metric.of_response() for name, metric in DAILY_METRICS.items()}
    return (
        with_records(responses)
        .withColumns(metrics | {"body": F.expr("if(is_good, NULL, body)")})
        .drop("records")
    )


def compute_daily_closes(response_metrics: DataFrame) -> DataFrame:
    """Sum DAILY_METRICS per store and day over each page's latest valid response, and flag completeness."""
    pages = deduplicate(
        response_metrics.drop("body"),
        PAGE_KEY,
        [F.desc(column) for column in ("is_good", *RESPONSE_ORDER)],
    )
    sums = (money_sum(name).alias(name) for name in DAILY_METRICS)
    daily_totals = pages.groupBy("store_id", "bus_dt").agg(
        *sums, F.expr("count_if(NOT is_good) AS failed_pages")
    )
    has_all_metrics = " AND ".join(f"{name} IS NOT NULL" for name in DAILY_METRICS)
    return daily_totals.withColumn(
        "is_complete", F.expr(f"failed_pages = 0 AND {has_all_metrics}")
    )
