"""Skew-aware window aggregates that never process a skewed group in a single task.

Aggregates are expressions over `groups.rows`. They are added to `onto`, which has the same rows and may
already have additional columns. Summaries of skewed groups are computed from the base rows, so that chained
steps are not evaluated twice. Rows with a null key get null.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from cardrisk.functions.values import all_not_null, alias_columns
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_summary
from cardrisk.operators.slices import SLICE_COLUMNS, RangeSlices
from cardrisk.sources.scratch import with_size_estimate


def add_group_aggregates(
    groups: Groups, aggregates: Mapping[str, Column], onto: DataFrame | None = None
) -> DataFrame:
    """Add aggregates over the entire group to each row."""
    df = groups.rows if onto is None else onto
    if groups.heavy:
        return lookup_summary(
            groups,
            groups.rows.groupBy(*groups.keys).agg(*alias_columns(aggregates)),
            df,
        )
    group_window = Window.partitionBy(*groups.keys)
    return df.withColumns(
        {
            name: when(groups.has_key, agg.over(group_window))
            for name, agg in aggregates.items()
        }
    )


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate for `add_running_aggregates`. `within` lists additional columns to partition by."""

    value: Column
    within: tuple[str, ...] = ()

    @abstractmethod
    def merge(self, values: Column) -> Column:
        """Apply the aggregate function to input values or to its own partial results."""

    @abstractmethod
    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        """Combine the partial results from the row's slice and from the other slices. Either may be null."""

    def frame(self, window: WindowSpec, ties: bool) -> WindowSpec:
        return (window.rangeBetween if ties else window.rowsBetween)(
            Window.unboundedPreceding, -1
        )


class SumBefore(RunningAggregate):
    """Sum over the preceding rows, or 0 if there are none."""

    def merge(self, values: Column) -> Column:
        return F.sum(values)

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return zeroifnull(in_slice) + zeroifnull(cross_slice)


class MaxBefore(RunningAggregate):
    """Maximum over the preceding rows. Equivalent to `lag` for a value that increases with the sort order."""

    def merge(self, values: Column) -> Column:
        return F.max(values)

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return greatest(in_slice, cross_slice)


class MinBefore(RunningAggregate):
    """Minimum over the preceding rows."""

    def merge(self, values: Column) -> Column:
        return F.min(values)

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return least(in_slice, cross_slice)


class GroupSum(SumBefore):
    """Sum over the entire group. Needs no extra shuffle when computed alongside a running sum."""

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return coalesce(cross_slice, in_slice, lit(0))

    def frame(self, window: WindowSpec, ties: bool) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_aggregates(
    groups: Groups,
    order: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
    *,
    ties: bool = False,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, in ascending `order`, using one shuffle.

    `order` must be unique within a group. With `ties`, it must instead be a single integer column, and
    tied rows are excluded from each other's window frames.

    Skewed groups are range-partitioned into slices. Windows are evaluated within each slice, then combined
    with per-slice summaries that supply the contribution of the other slices.
    """
    df = groups.rows if onto is None else onto
    aggs_by_scope = defaultdict(dict)
    for name, agg in aggregates.items():
        aggs_by_scope[agg.within][name] = agg

    slices, slice_cols = None, ()
    if groups.heavy:
        slices = RangeSlices(groups, order, ties)
        slice_cols = SLICE_COLUMNS
        df = slices.deal(slices.assign(df))
    elif any(aggs_by_scope):
        df = groups.gathered(df)

    for within, scoped_aggs in aggs_by_scope.items():
        keys = [*groups.keys, *within]
        cross_slice = dict.fromkeys(scoped_aggs, lit(None))
        if slices:
            df = df.join(
                _cross_slice_aggregates(groups, slices, keys, scoped_aggs),
                [*keys, "_slice"],
                "left",
            )
            cross_slice = {name: col(name) for name in scoped_aggs}
        window = Window.partitionBy(*groups.keys, *slice_cols, *within).orderBy(*order)
        in_slice = {
            name: agg.merge(agg.value).over(agg.frame(window, ties))
            for name, agg in scoped_aggs.items()
        }
        has_key = all_not_null(keys)
        df = df.withColumns(
            {
                name: when(
                    has_key,
                    scoped_aggs[name].combine(in_slice[name], cross_slice[name]),
                )
                for name in in_slice
            }
        )
    return df.drop(*slice_cols)


def _cross_slice_aggregates(
    groups: Groups,
    slices: RangeSlices,
    keys: list[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice = {
        name: agg.merge(col(name)).over(agg.frame(window, ties=False))
        for name, agg in aggregates.items()
    }
    summary_df = (
        slices.assign(groups.heavy_part().rows)
        .groupBy(*keys, "_slice")
        .agg(*[agg.merge(agg.value).alias(name) for name, agg in aggregates.items()])
        .withColumns(cross_slice)
    )
    # One row per slice is safe to broadcast. Extra keys can produce many rows, but each joins to only one slice.
    return (
        broadcast(summary_df)
        if len(keys) == len(groups.keys)
        else with_size_estimate(summary_df)
    )
