"""Univariate profiling of numeric features: class separation and drift between deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from cardrisk.evaluation.curves import (
    compute_operating_points,
    roc_auc,
    count_labels_by_score,
)
from cardrisk.functions.values import is_labelled, quoted, round_to_six_decimals
from cardrisk.operators.groups import Groups
from cardrisk.operators.reshape import stack
from cardrisk.operators.windows import GroupSum, SumBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize
from cardrisk.sources.tables import create_small_df

_DRIFT_BINS = 10

# Lower bound on a bin's share, so that an empty bin does not make the population stability index infinite.
_MIN_BIN_SHARE = 0.0001


def compute_class_means(rows: DataFrame, feature_col: str) -> DataFrame:
    """Compute the mean of a feature for fraudulent and legitimate transactions."""
    return (
        rows.filter(is_labelled())
        .groupBy("label")
        .agg(
            count("*").alias("row_count"),
            count(feature_col).alias("value_count"),
            avg(feature_col).alias("mean_value"),
        )
    )


def compute_class_separation(rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate ROC AUC and the Kolmogorov-Smirnov statistic between the classes."""
    values_df = _unpivot_rounded_values(
        rows.filter(is_labelled()), feature_cols, col("label")
    ).dropna(subset=["value"])
    operating_points = compute_operating_points(
        count_labels_by_score(
            values_df.withColumnRenamed("value", "score"), col("feature")
        )
    )
    fraud_cdf = try_divide("fn", col("tp") + col("fn"))
    non_fraud_cdf = try_divide("tn", col("fp") + col("tn"))
    metrics_df = operating_points.groupBy(col("scope").alias("feature")).agg(
        F.sum("frauds").alias("fraud_count"),
        F.sum("others").alias("other_count"),
        roc_auc().alias("auc"),
        F.max(F.abs(fraud_cdf - non_fraud_cdf)).alias("ks"),
    )
    return _include_all_features(metrics_df, feature_cols).fillna(
        0, ["fraud_count", "other_count"]
    )


def compute_drift(
    rows: DataFrame, feature_cols: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the baseline rows and the remaining rows.

    The bins are the exact deciles of the baseline values, plus one bin for nulls. A value's bin is derived from
    the number of baseline values below it, so the decile edges never need to be computed.
    """
    value_counts = materialize(
        _unpivot_rounded_values(rows, feature_cols, is_baseline.alias("is_earlier"))
        .groupBy("feature", "value")
        .agg(
            count_if("is_earlier").alias("earlier"),
            count_if(~col("is_earlier")).alias("later"),
        )
    )
    baseline_count = when(col("value").isNotNull(), col("earlier"))
    aggregates = {
        "below": SumBefore(baseline_count),
        "value_count": GroupSum(baseline_count),
    }
    aggregates |= {
        f"all_{period}": GroupSum(col(period)) for period in ("earlier", "later")
    }
    ranked_df = add_running_aggregates(
        Groups.of(value_counts, "feature", spread_by=["value"]),
        [col("value")],
        aggregates,
    )
    bin_index = zeroifnull(floor(try_divide(_DRIFT_BINS * col("below"), "value_count")))
    p, q = (
        greatest(try_divide(F.sum(period), F.max(f"all_{period}")), lit(_MIN_BIN_SHARE))
        for period in ("earlier", "later")
    )
    has_both_periods = (F.max("all_earlier") > 0) & (F.max("all_later") > 0)
    metrics_df = (
        ranked_df.groupBy(
            "feature",
            when(col("value").isNotNull(), least(bin_index, lit(_DRIFT_BINS - 1))),
        )
        .agg(when(has_both_periods, (q - p) * log(q / p)).alias("term"))
        .groupBy("feature")
        .agg(count("*").cast("int").alias("bin_count"), F.sum("term").alias("psi"))
    )
    return _include_all_features(metrics_df, feature_cols).fillna(0, ["bin_count"])


def _unpivot_rounded_values(
    rows: DataFrame, feature_cols: Sequence[str], passthrough_col: Column
) -> DataFrame:
    """Unpivot the features, rounding to six decimals so floating-point error does not create distinct values."""
    unpivoted_df = stack(
        rows,
        {name: quoted(name) for name in feature_cols},
        "feature",
        "value",
        passthrough_col,
    )
    return unpivoted_df.withColumn("value", round_to_six_decimals(col("value")))


def _include_all_features(
    metrics_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    features_df = create_small_df(
        metrics_df.sparkSession, [[name] for name in feature_cols], "feature string"
    )
    return features_df.join(metrics_df, "feature", "left")
