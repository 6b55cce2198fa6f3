"""Per-class Gaussian kernel density estimates (KDE) for plotting features, using Scott's rule for the bandwidth."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    zeroifnull,
)

from cardrisk.functions.values import is_labelled
from cardrisk.operators.reshape import stack
from cardrisk.sources.scratch import materialize

GRID_POINTS = 200

# The grid extends this many bandwidths beyond the minimum and maximum values.
_GRID_MARGIN = 3

# Beyond this many bandwidths from its centre, a kernel is below 1e-18 of its peak.
_KERNEL_CUTOFF = 9.2

# This bin resolution keeps every grid point within 0.3% of the exact density.
_BINS_PER_BANDWIDTH = 64

# Features whose distributions are compared. The two merchant category (MCC) features are plotted on the same rows.
PLOTTED_FEATURES = {
    "average_use_frequency": "average_use_frequency",
    "difference_seconds": "difference_seconds",
    "avg_interval": "avg_interval",
    "std_interval": "std_interval",
    "conam_diff_mcc": "if(mcc_count_per_cano IS NULL, NULL, conam_diff_mcc)",
    "mcc_count_per_cano": "if(conam_diff_mcc IS NULL, NULL, mcc_count_per_cano)",
    "city_score": "city_score",
    "country_score": "country_score",
}


def estimate_class_densities(
    rows: DataFrame, feature_exprs: Mapping[str, str], binned: bool = False
) -> DataFrame:
    """Estimate the density of each feature (a SQL expression) per label at 200 evenly spaced points.

    Each class is normalised separately, and samples with fewer than two distinct values are omitted. Equal
    values are aggregated into one weighted value, which is exploded only to the grid points within the kernel
    cutoff. With `binned`, values that are close relative to the bandwidth are also merged, so the cost of
    kernel evaluation no longer grows with the table size.
    """
    curve_keys = ["feature", "label"]
    weights_df = materialize(
        stack(
            rows.filter(is_labelled()),
            {name: f"double({sql})" for name, sql in feature_exprs.items()},
            "feature",
            "value",
            "label",
        )
        .filter(col("value").isNotNull())
        .groupBy(*curve_keys, "value")
        .agg(count("*").alias("weight"))
    )
    # Two rows per feature, so this is small enough to broadcast.
    grids_df = materialize(_build_density_grids(weights_df, curve_keys))
    value = col("value")
    weight = col("weight")
    bandwidth = col("bandwidth")
    if binned:
        weights_df = (
            weights_df.join(broadcast(grids_df), curve_keys)
            .groupBy(
                *curve_keys,
                floor((value - col("start")) / bandwidth * _BINS_PER_BANDWIDTH).alias(
                    "bin"
                ),
            )
            .agg(
                (F.sum(value * weight) / F.sum(weight)).alias("value"),
                F.sum(weight).alias("weight"),
            )
        )

    def to_grid_index(position: Column) -> Column:
        return (position - col("start")) / col("step")

    x = col("start") + col("point") * col("step")
    first_point = greatest(
        floor(to_grid_index(value - _KERNEL_CUTOFF * bandwidth)), lit(0)
    )
    last_point = least(
        ceil(to_grid_index(value + _KERNEL_CUTOFF * bandwidth)), lit(GRID_POINTS - 1)
    )
    scaled_distance = (x - value) / bandwidth
    kernel_sums = (
        weights_df.join(broadcast(grids_df), curve_keys)
        .withColumn(
            "point", explode(sequence(first_point.cast("int"), last_point.cast("int")))
        )
        .groupBy(*curve_keys, "point")
        .agg(F.sum(weight * exp(-scaled_distance * scaled_distance / 2)).alias("mass"))
    )
    density = zeroifnull("mass") / (
        col("value_count") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids_df.withColumn("point", explode(sequence(lit(0), lit(GRID_POINTS - 1))))
        .join(kernel_sums, [*curve_keys, "point"], "left")
        .select(
            *curve_keys,
            "point",
            "value_count",
            "bandwidth",
            x.alias("x"),
            density.alias("density"),
        )
    )


def _build_density_grids(weights_df: DataFrame, curve_keys: list[str]) -> DataFrame:
    value = col("value")
    weight = col("weight")
    value_count = col("value_count")
    means_df = weights_df.groupBy(*curve_keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    margin = _GRID_MARGIN * col("bandwidth")
    return (
        weights_df.join(broadcast(means_df), curve_keys)
        .groupBy(*curve_keys)
        .agg(
            F.sum(weight).alias("value_count"),
            F.sum(weight * (value - col("mean")) ** 2).alias("squares"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
        .filter(col("lowest") < col("highest"))
        .withColumn(
            "bandwidth", sqrt(col("squares") / (value_count - 1)) * value_count**-0.2
        )
        .withColumn("start", col("lowest") - margin)
        .withColumn(
            "step", (col("highest") + margin - col("start")) / (GRID_POINTS - 1)
        )
        .select(*curve_keys, "value_count", "bandwidth", "start", "step")
    )
