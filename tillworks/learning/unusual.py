"""Per-store anomaly detection for checks.

Uses the histogram-based outlier score (Goldstein and Dengel, 2012). Each feature is binned, and
bin frequencies are estimated from the store's history. A late-night check is therefore anomalous
at a lunch restaurant but not at a bar, with no need for per-store thresholds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import seconds_between
from tillworks.models.versions import CHECK_KEY, get_current_checks_with_totals
from tillworks.operators.joins import broadcast_if_small, join_lookup
from tillworks.session import checkpoint_dataframe


def _log2_bin(value_expr: str) -> str:
    """Build a SQL expression for log2 binning, with a single bin for all negative values."""
    return f"if({value_expr} < 0, -1, floor(log2(1D + {value_expr})))"


# The binning expression for each feature. Each yields at most about 65 bins, regardless of the data.
FEATURES = {
    "total": _log2_bin("chk_ttl"),
    "discount": "ceil(10 * coalesce(try_divide(double(abs(dsc_ttl)), abs(chk_ttl) + abs(dsc_ttl)), 0))",
    "voids": "least(voided_lines, 3)",
    "reprints": "least(greatest(num_chk_prntd, 0), 6)",
    "hour": "hour(opn_lcl)",
    "duration": _log2_bin("seconds_open / 60"),
    "guests": _log2_bin("gst_cnt"),
}
UNKNOWN_BIN = -2

# Each store's histogram is smoothed with this many pseudo-counts from the chain-wide distribution.
PRIOR_CHECKS = 50
# A feature is flagged if its bin's relative frequency in the store is below this threshold.
RARITY_THRESHOLD = 0.02

OUTPUT_COLUMNS = ("loc_ref", CHECK_KEY, "opn_lcl", "chk_ttl", "dsc_ttl", "voided_lines")


def _bin_check_features(flat_df: DataFrame) -> DataFrame:
    """Return one row per check, with a bin column for each feature."""
    check_columns = (
        "loc_ref",
        "opn_utc",
        "opn_lcl",
        "clsd_utc",
        "gst_cnt",
        "chk_ttl",
        "dsc_ttl",
        "num_chk_prntd",
    )
    void_count = F.expr("count_if(mi_num IS NOT NULL AND dsp_ttl < 0)")
    return (
        get_current_checks_with_totals(
            flat_df, check_columns, ["mi_num", "dsp_ttl"], voided_lines=void_count
        )
        .withColumn(
            "seconds_open", seconds_between("opn_utc", "clsd_utc").cast("double")
        )
        .selectExpr(
            *OUTPUT_COLUMNS,
            *(
                f"coalesce(int({expr}), {UNKNOWN_BIN}) AS {feature}"
                for feature, expr in FEATURES.items()
            ),
        )
    )


def _store_histograms(checks: DataFrame) -> DataFrame:
    """Return one row per store with its `total_weight` and `<feature>_weights` maps from bin to smoothed count."""
    store_counts = (
        checks.unpivot("loc_ref", list(FEATURES), "trait", "bin")
        .groupBy("loc_ref", "trait", "bin")
        .count()
    )
    chain_counts = store_counts.groupBy("trait", "bin").agg(
        F.sum("count").alias("in_chain")
    )
    prior = PRIOR_CHECKS * F.col("in_chain") / checks.select(F.count("*")).scalar()
    smoothed = join_lookup(store_counts, chain_counts, ["trait", "bin"]).withColumn(
        "weight", F.col("count") + prior
    )

    def collect_bin_weights(feature: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("trait") == feature, F.struct("bin", "weight"))
        )
        return F.map_from_entries(entries).alias(f"{feature}_weights")

    total_weight = F.sum("count") / len(FEATURES) + PRIOR_CHECKS
    return smoothed.groupBy("loc_ref").agg(
        total_weight.alias("total_weight"), *map(collect_bin_weights, FEATURES)
    )


def detect_anomalous_checks(flat_df: DataFrame) -> DataFrame:
    """Return checks with a feature value that is rare for their store, ordered by store and descending score.

    `surprise` is the anomaly score (surprisal in bits), and `reasons` lists the flagged features, rarest first.
    """
    checks = checkpoint_dataframe(_bin_check_features(flat_df))
    frequencies = join_lookup(
        checks, broadcast_if_small(_store_histograms(checks)), ["loc_ref"]
    ).selectExpr(
        *OUTPUT_COLUMNS,
        *(
            f"{feature}_weights[{feature}] / total_weight AS {feature}"
            for feature in FEATURES
        ),
    )
    scored = frequencies.where(F.least(*FEATURES) < RARITY_THRESHOLD).withColumn(
        "surprise", -sum(map(F.log2, FEATURES))
    )
    feature_shares = F.array(
        *(
            F.struct(F.col(feature).alias("share"), F.lit(feature).alias("name"))
            for feature in FEATURES
        )
    )
    rare_features = F.filter(
        F.sort_array(feature_shares),
        lambda feature: feature["share"] < RARITY_THRESHOLD,
    )
    flagged = scored.select(
        *OUTPUT_COLUMNS,
        "surprise",
        F.array_join(rare_features["name"], ",").alias("reasons"),
    )
    return flagged.orderBy("loc_ref", F.desc("surprise"), CHECK_KEY)
