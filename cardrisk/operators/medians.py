"""Exact medians and median absolute deviations per group.

A light group fits in one task and is sorted there. A heavy group is aggregated to counts per distinct value,
and cumulative counts, computed bucket by bucket, locate the median. Nulls are ignored. For an even number of
values, the median is the mean of the middle two.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    median,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_summary
from cardrisk.operators.windows import GroupSum, SumBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize


def group_medians(groups: Groups, value_col: str, with_mad: bool = False) -> DataFrame:
    """Return the keys, `value_count`, `median` and optionally `mad` for each group that has non-null values."""
    groups = groups.over(
        groups.rows.filter(groups.has_key & col(value_col).isNotNull())
    )
    if groups.only_heavy:
        return _medians_by_counting(groups, value_col, with_mad)
    light_df = _medians_by_sorting(groups.light_part(), value_col)
    light_df = light_df if with_mad else light_df.drop("mad")
    return (
        light_df.unionByName(
            _medians_by_counting(groups.heavy_part(), value_col, with_mad)
        )
        if groups.heavy
        else light_df
    )


def add_mad(
    groups: Groups, value_col: str, output_col: str, onto: DataFrame | None = None
) -> DataFrame:
    """Add the unscaled median absolute deviation of each row's group as `output_col`."""
    df = groups.rows if onto is None else onto
    if groups.heavy:
        stats_df = group_medians(groups, value_col, with_mad=True)
        return lookup_summary(
            groups, stats_df.select(*groups.keys, col("mad").alias(output_col)), df
        )
    group_window = Window.partitionBy(*groups.keys)
    masked_value = when(groups.has_key, col(value_col))
    deviations_df = df.withColumn(
        output_col, F.abs(masked_value - median(masked_value).over(group_window))
    )
    return deviations_df.withColumn(output_col, median(output_col).over(group_window))


def _medians_by_sorting(light_groups: Groups, value_col: str) -> DataFrame:
    def array_median(sorted_col: str) -> Column:
        lower = get(sorted_col, shiftright(size(sorted_col) - 1, 1))
        upper = get(sorted_col, shiftright(size(sorted_col), 1))
        return _midpoint(lower, upper)

    deviations = transform("values", lambda x: F.abs(x - col("median")))
    return (
        light_groups.rows.groupBy(*light_groups.keys)
        .agg(
            count("*").alias("value_count"),
            sort_array(collect_list(value_col)).alias("values"),
        )
        .withColumn("median", array_median("values"))
        .withColumn("distances", sort_array(deviations))
        .select(
            *light_groups.keys,
            "value_count",
            "median",
            array_median("distances").alias("mad")
        )
    )


def _medians_by_counting(
    heavy_groups: Groups, value_col: str, with_mad: bool
) -> DataFrame:
    keys = list(heavy_groups.keys)
    weights_df = heavy_groups.rows.groupBy(*keys, col(value_col).alias("_value")).agg(
        count("*").alias("_weight")
    )
    value_counts = Groups.of(materialize(weights_df), *keys, spread_by=["_value"])
    medians_df = _weighted_medians(value_counts)
    if not with_mad:
        return medians_df

    # One row per heavy group, so the broadcast size is bounded.
    medians_df = broadcast(medians_df)
    deviations_df = value_counts.rows.join(medians_df, keys).select(
        *keys, F.abs(col("_value") - col("median")).alias("_value"), "_weight"
    )
    mads_df = _weighted_medians(value_counts.over(deviations_df)).select(
        *keys, col("median").alias("mad")
    )
    return mads_df.join(medians_df, keys)


def _weighted_medians(value_counts: Groups) -> DataFrame:
    weight = col("_weight")
    weight_before = col("_before")
    total = col("value_count")
    cumulative_df = add_running_aggregates(
        value_counts,
        [col("_value")],
        {"_before": SumBefore(weight), "value_count": GroupSum(weight)},
    )
    return (
        cumulative_df.filter(
            (2 * weight_before <= total) & (2 * (weight_before + weight) >= total)
        )
        .groupBy(*value_counts.keys, "value_count")
        .agg(_midpoint(F.min("_value"), F.max("_value")).alias("median"))
    )


def _midpoint(lower: Column, upper: Column) -> Column:
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
