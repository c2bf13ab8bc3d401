"""Web shop order jobs: staging, order amounts, delivery distances and campaign attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import (
    money_sum_or_zero,
    safe_add,
    safe_divide,
    safe_subtract,
)
from tillworks.functions.geo import UNITS_PER_MILE, great_circle_distance
from tillworks.functions.text import slugify
from tillworks.functions.urls import url_host, url_parameter, url_path
from tillworks.models.versions import CHECK_KEY, get_current_checks
from tillworks.operators.columns import empty_strings_to_null, select_except
from tillworks.operators.joins import join_lookup
from tillworks.operators.nearest import with_nearest_site
from tillworks.operators.pivot import unpivot
from tillworks.sources.tables import BASE_TABLE, read_table


def clean_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage web orders: convert empty strings to null, drop the landing URL and destination, and prefix columns."""
    orders = empty_strings_to_null(read_table(spark, data_dir, "web_orders"))
    return select_except(orders, ["landing_url", "dest_lat", "dest_lon"], prefix="web_")


def unpivot_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot orders into field name and string value rows, keeping nulls and omitting URLs, coordinates and notes."""
    excluded_columns = [
        "landing_url",
        "referrer_url",
        "dest_lat",
        "dest_lon",
        "guest_note",
    ]
    return unpivot(
        read_table(spark, data_dir, "web_orders"),
        keep=["order_id", "placed_at"],
        remove=excluded_columns,
    )


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's gross and net amounts, spend per guest and ratio of tip to delivery fee."""
    return read_table(spark, data_dir, "web_orders").select(
        "order_id",
        safe_add(["chk_ttl", "delivery_fee", "tip_amt"]).alias("gross_amt"),
        safe_subtract(["chk_ttl", "voucher_amt", "delivery_fee"]).alias("net_amt"),
        safe_divide("chk_ttl", "gst_cnt").alias("per_guest"),
        safe_divide("tip_amt", "delivery_fee").alias("tip_to_fee"),
    )


def delivery_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's store-to-destination distance, or null if either location is missing or invalid."""
    stores = read_table(spark, data_dir, "stores").select(
        "loc_ref", "latitude", "longitude"
    )
    routes = read_table(spark, data_dir, "web_orders").join(stores, "loc_ref", "left")
    miles = great_circle_distance("latitude", "longitude", "dest_lat", "dest_lon", "mi")
    distances = routes.select("order_id", miles.alias("distance_mi"))
    return distances.withColumn(
        "distance_km", F.col("distance_mi") * UNITS_PER_MILE["km"]
    )


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each destination's nearest store that was open on the order date, and flag whether it received the order."""
    orders = read_table(spark, data_dir, "web_orders").selectExpr(
        "order_id",
        "loc_ref",
        "dest_lat AS latitude",
        "dest_lon AS longitude",
        "date(placed_at) AS day",
    )
    stores = read_table(spark, data_dir, "stores").withColumnRenamed(
        "loc_ref", "site_id"
    )
    return with_nearest_site(orders, stores, "km").selectExpr(
        "order_id",
        "site_id AS nearest_loc_ref",
        "distance AS distance_km",
        "site_id <=> loc_ref AS is_own_store",
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and UTM parameters from each order's landing and referrer URLs."""
    urls = read_table(spark, data_dir, "web_orders").selectExpr(
        "order_id",
        "stack(2, 'landing', landing_url, 'referrer', referrer_url) AS (url_kind, url)",
    )
    utm_cols = (
        url_parameter("url", name).alias(name) for name in ("utm_source", "utm_medium")
    )
    return urls.select(
        "order_id",
        "url_kind",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        *utm_cols,
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, conversion rate and POS revenue by campaign source and referrer host."""
    orders = read_table(spark, data_dir, "web_orders").select(
        F.expr(f"if(status = 'completed', {CHECK_KEY}, NULL) AS {CHECK_KEY}"),
        url_parameter("landing_url", "utm_source").alias("utm_source"),
        url_host("referrer_url").alias("referrer_host"),
        F.expr("status = 'completed' AS is_completed"),
    )
    # Pre-aggregate so that orders with a null or shared join key collapse to one row per key and campaign.
    order_counts = orders.groupBy(*orders.columns).agg(F.count("*").alias("orders"))
    checks = get_current_checks(read_table(spark, data_dir, BASE_TABLE), "chk_ttl")
    num_completed = F.expr("sum(if(is_completed, orders, 0))")
    return (
        join_lookup(order_counts, checks, [CHECK_KEY])
        .groupBy("utm_source", "referrer_host")
        .agg(
            F.sum("orders").alias("num_orders"),
            num_completed.alias("num_completed"),
            (num_completed / F.sum("orders")).alias("conversion"),
            money_sum_or_zero(F.col("orders") * F.col("chk_ttl")).alias("revenue"),
        )
    )


def slugify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify each promo code and count the codes that map to the same slug."""
    orders = read_table(spark, data_dir, "web_orders").where("promo_code IS NOT NULL")
    codes = orders.groupBy("promo_code").agg(
        slugify("promo_code").alias("slug"), F.count("*").alias("num_orders")
    )
    return join_lookup(
        codes,
        codes.groupBy("slug").agg(F.count("*").alias("codes_with_slug")),
        ["slug"],
    )
