"""Market basket analysis: find products that are ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.versions import CHECK_KEY, get_current_lines
from tillworks.operators.joins import broadcast_if_small, join_lookup
from tillworks.session import checkpoint_dataframe

# Generate pairs in chunks of this many products, so very large baskets are spread across tasks to avoid skew.
PRODUCTS_PER_TASK = 64


def _count_distinct_baskets(flat: DataFrame) -> DataFrame:
    """Count the `checks` for each distinct basket, the sorted list of `products` on a check net of voids.

    Basket size is bounded by the number of menu items.
    """
    lines = get_current_lines(flat, ["mi_num", "dsp_qty"]).where("mi_num IS NOT NULL")
    purchased_items = (
        lines.groupBy(CHECK_KEY, "mi_num")
        .agg(F.sum("dsp_qty").alias("quantity"))
        .where("quantity > 0")
    )
    baskets = purchased_items.groupBy(CHECK_KEY).agg(
        F.sort_array(F.collect_list("mi_num")).alias("products")
    )
    return baskets.groupBy("products").agg(F.count("*").alias("checks"))


def product_pairs(flat: DataFrame) -> DataFrame:
    """Compute support and lift for each pair of products that co-occur on a check."""
    baskets = checkpoint_dataframe(_count_distinct_baskets(flat))
    chunks = baskets.selectExpr(
        "*", f"explode(sequence(1, size(products), {PRODUCTS_PER_TASK})) AS first"
    )
    pairs = (
        chunks.hint("rebalance")
        .selectExpr(
            "*",
            f"posexplode(slice(products, first, {PRODUCTS_PER_TASK})) AS (step, product_a)",
        )
        .selectExpr(
            "*",
            "explode(slice(products, first + step + 1, size(products))) AS product_b",
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("checks").alias("num_checks"))
    )
    product_counts = broadcast_if_small(
        baskets.select(F.explode("products"), "checks").groupBy("col").sum("checks")
    )
    for side in "ab":
        pairs = join_lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"checks_{side}"),
            [f"product_{side}"],
        )
    total_checks = baskets.select(F.sum("checks").cast("double")).scalar()
    lift = (
        F.col("num_checks")
        * total_checks
        / (F.col("checks_a").cast("double") * F.col("checks_b"))
    )
    return pairs.withColumns(
        {"support": F.col("num_checks") / total_checks, "lift": lift}
    )
