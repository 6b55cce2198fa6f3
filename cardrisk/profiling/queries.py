"""Profiling jobs, exposed as named queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from cardrisk.features.cards import add_amount_spread
from cardrisk.features.shares import compute_card_shares
from cardrisk.features.table import add_clock_features, derive_features
from cardrisk.modeling.inputs import CATEGORICAL_INPUTS, NUMERIC_INPUTS, ModelInputs
from cardrisk.operators.groups import Groups
from cardrisk.profiling import density, numeric, quality, sketches, spending
from cardrisk.profiling.correlation import correlations
from cardrisk.schema import FEATURES, LABELLED_TYPES, LAST_LABELLED_BATCH
from cardrisk.sources.tables import read_history, read_table


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(read_history(spark, data_dir))


def _load_numeric_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelInputs(categorical=()).select(
        _load_features(spark, data_dir), "label", "batch"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each input and feature column of the feature table."""
    return quality.count_nulls(
        _load_features(spark, data_dir), [*LABELLED_TYPES, *FEATURES]
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions, ordered by card and day."""
    return quality.get_first_rows(
        read_history(spark, data_dir),
        order=["cano", "locdt", "batch", "seq", "txkey"],
        shown=["txkey", "chid", "cano", "locdt", "loctm", "conam", "mchno", "label"],
    )


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, invalid times, late-arriving rows, duplicate charges and template coverage per batch."""
    return quality.compute_batch_quality(
        read_history(spark, data_dir), read_table(spark, data_dir, "key_template")
    )


def card_share_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's share of its cardholder's transactions, to distinguish primary from rarely used cards."""
    count_cols = ["card_transaction_count", "customer_total_transactions"]
    shares_df = compute_card_shares(
        Groups.of(read_history(spark, data_dir), "chid")
    ).filter(col("cano").isNotNull())
    return shares_df.select(
        "chid", "cano", *count_cols, try_divide(*count_cols).alias("share")
    )


def card_mcc_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, share, and amount total and standard deviation per card and merchant category."""
    return spending.build_spend_profile(read_history(spark, data_dir), "mcc")


def card_merchant_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, share, and amount total and standard deviation per card and merchant."""
    return spending.build_spend_profile(read_history(spark, data_dir), "mchno")


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each hour of the day."""
    return spending.compute_hourly_fraud_rate(read_history(spark, data_dir))


def category_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each categorical input value and flag values seen only at scoring time."""
    return spending.compute_category_fraud_rate(
        add_clock_features(read_history(spark, data_dir)), CATEGORICAL_INPUTS
    )


def feature_points_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for the change in card share against the fraud label."""
    return spending.compute_share_change_points(read_history(spark, data_dir))


def feature_mean_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of `conam_diff_from_mad` between fraudulent and legitimate transactions."""
    history = read_history(spark, data_dir)
    return numeric.compute_class_means(
        add_amount_spread(history, Groups.of(history, "cano")), "conam_diff_from_mad"
    )


def feature_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of eight behavioural features for fraudulent and legitimate transactions."""
    densities_df = density.estimate_class_densities(
        _load_features(spark, data_dir), density.PLOTTED_FEATURES
    )
    return densities_df.drop("value_count", "bandwidth")


def approx_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `feature_density_by_label` from finely binned values, for very large tables."""
    return density.estimate_class_densities(
        _load_features(spark, data_dir), density.PLOTTED_FEATURES, binned=True
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric model input on its own separates fraudulent from legitimate transactions."""
    return numeric.compute_class_separation(
        _load_numeric_inputs(spark, data_dir), NUMERIC_INPUTS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric model inputs to identify redundant features."""
    return correlations(_load_numeric_inputs(spark, data_dir), NUMERIC_INPUTS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric model input between the training and scoring batches."""
    return numeric.compute_drift(
        _load_numeric_inputs(spark, data_dir),
        NUMERIC_INPUTS,
        col("batch") <= LAST_LABELLED_BATCH,
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class percentiles of each numeric model input."""
    return sketches.estimate_percentiles(
        _load_numeric_inputs(spark, data_dir), NUMERIC_INPUTS
    )


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median amount per category and per merchant."""
    return sketches.estimate_medians(read_history(spark, data_dir), ["mcc", "mchno"])


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct card count per merchant, category and country, by batch and overall."""
    return sketches.estimate_distinct_cards(
        read_history(spark, data_dir), ["mchno", "mcc", "stocn"]
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among merchants, acquirers, cards and cardholders by transaction count."""
    return sketches.find_heavy_hitters(
        read_history(spark, data_dir), ["mchno", "acqic", "cano", "chid"]
    )
