"""Exact running median of the preceding values in each group.

An expanding window would re-sort the preceding values for every row, which is quadratic. Instead, each task
computes all its medians with vectorized operations. Skewed groups are range-partitioned into time slices.
Within a slice, the median's rank can shift by at most half the slice's row count, so each slice receives only
the earlier values near the median, plus the difference between the counts omitted above and below them.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import union_all
from cardrisk.operators.slices import SLICE_COLUMNS, RangeSlices
from cardrisk.session import register_pickle_by_value
from cardrisk.sources.scratch import materialize

register_pickle_by_value(__name__)


def add_prior_median(
    groups: Groups,
    time_col: str,
    value_col: str,
    output_col: str,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add the median of the group's non-null values with a strictly lower `time_col`, an integer column.

    The result is null if there are no such values. Rows with a null time or key also get null, and are
    excluded from the medians of other rows.
    """
    keys = list(groups.keys)
    valid_value = when(groups.has_key & col(time_col).isNotNull(), col(value_col))
    rows = groups.rows if onto is None else onto
    rows = rows.withColumns(
        {output_col: valid_value, "_surplus": lit(None).cast("bigint")}
    )

    if groups.heavy:
        # Larger slices keep the table of (time slice, value band) counts much smaller than the group itself.
        groups = replace(
            groups, limit=max(groups.limit, 16 * math.isqrt(max(groups.heavy.values())))
        )
        slices = RangeSlices(groups, [col(time_col)], ties=True)
        skewed_groups = groups.heavy_part()
        sliced_df = slices.assign(
            skewed_groups.rows.withColumn(output_col, valid_value)
        )
        rows = slices.deal(
            union_all(
                [
                    slices.assign(rows),
                    _prior_median_candidates(skewed_groups.over(sliced_df), output_col),
                ]
            )
        )
        partition_cols = [*keys, *SLICE_COLUMNS]
    else:
        rows, partition_cols = rows.repartition(*keys), keys

    sorted_df = rows.sortWithinPartitions(*partition_cols, time_col)
    result_df = sorted_df.mapInArrow(
        lambda batches: _compute_prior_medians(
            batches, partition_cols, time_col, output_col
        ),
        sorted_df.schema,
    )
    return result_df.drop("_surplus", *SLICE_COLUMNS)


def _prior_median_candidates(skewed_groups: Groups, value_col: str) -> DataFrame:
    """Return, for each piece of each slice, the values from earlier slices that lie near their median.

    `_surplus` is the number of omitted larger values minus the number of omitted smaller values.
    """
    keys = list(skewed_groups.keys)
    has_value = col(value_col).isNotNull()
    value_bands = RangeSlices(
        skewed_groups.over(skewed_groups.rows.filter(has_value)),
        [col(name) for name in (value_col, *skewed_groups.spread_by)],
    )
    banded_df = value_bands.assign(
        skewed_groups.rows.withColumn("in_time", struct("_slice", "_piece"))
    )
    assigned_df = materialize(
        banded_df.select(*keys, "in_time.*", col("_slice").alias("_band"), value_col)
    )

    # At most one row per piece, so these are small enough to broadcast.
    piece_counts = broadcast(
        assigned_df.groupBy(*keys, "_slice", "_piece").agg(
            count(value_col).alias("own")
        )
    )
    last_slices = broadcast(
        assigned_df.groupBy(*keys).agg(F.max("_slice").alias("last_slice"))
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy("_slice")
    band_sizes = (
        assigned_df.filter(has_value)
        .groupBy(*keys, "_band", "_slice")
        .count()
        .join(last_slices, keys)
        .withColumn("size", F.sum("count").over(band_window))
        .withColumn("until", coalesce(lead("_slice").over(band_window), "last_slice"))
        .filter(col("until") > col("_slice"))
        .select(
            *keys,
            "_band",
            "size",
            explode(sequence(col("_slice") + 1, "until")).alias("_slice")
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice")
    piece_window = Window.partitionBy(*keys, "_slice", "_piece")
    cumulative_count = col("through")
    prior_count = col("past")
    piece_count = col("own")
    count_below = cumulative_count - col("size")
    candidate_bands = materialize(
        band_sizes.withColumn(
            "through", F.sum("size").over(slice_window.orderBy("_band"))
        )
        .withColumn("past", F.sum("size").over(slice_window))
        .join(piece_counts, [*keys, "_slice"])
        .filter(
            (2 * cumulative_count >= prior_count - piece_count)
            & (2 * count_below <= prior_count + piece_count)
        )
        .withColumn(
            "_surplus",
            prior_count
            - F.max(cumulative_count).over(piece_window)
            - F.min(count_below).over(piece_window),
        )
        .select(*keys, "_band", "_slice", "_piece", "_surplus")
    )
    values_df = assigned_df.filter(has_value).select(
        *keys, "_band", value_col, col("_slice").alias("own_slice")
    )
    return (
        values_df.join(candidate_bands, [*keys, "_band"])
        .filter(col("own_slice") < col("_slice"))
        .drop("_band", "own_slice")
    )


def _compute_prior_medians(
    batches: Iterator[pa.RecordBatch],
    partition_cols: list[str],
    time_col: str,
    output_col: str,
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_groups(batches, partition_cols):
        values = rows[output_col].to_numpy()
        has_value = ~np.isnan(values)
        value_offsets = np.cumsum(has_value) - has_value
        group_start = _find_run_starts(rows, partition_cols)
        tie_start = np.maximum(group_start, _find_run_starts(rows, [time_col]))

        start = value_offsets[group_start]
        end = value_offsets[tie_start]
        has_prior = end > start
        adjusted_count = (
            end - start + rows["_surplus"].fill_null(0).to_numpy()[group_start]
        )
        median_ranks = np.stack([(adjusted_count - 1) // 2, adjusted_count // 2])
        lower, upper = range_order_statistics(
            values[has_value],
            start[has_prior],
            end[has_prior],
            median_ranks[:, has_prior],
        )
        medians = np.zeros(len(rows))
        medians[has_prior] = np.where(lower == upper, lower, lower / 2 + upper / 2)
        result = rows.set_column(
            rows.schema.get_field_index(output_col),
            output_col,
            pa.array(medians, mask=~has_prior),
        )
        yield from result.filter(rows["_surplus"].is_null()).to_batches()


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], partition_cols: list[str]
) -> Iterator[pa.Table]:
    """Rechunk sorted batches into tables so that no group is split across tables."""
    buffered = []
    for batch in batches:
        last_group_start = (
            _find_run_starts(pa.table(batch), partition_cols)[-1] if len(batch) else 0
        )
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if any(len(batch) for batch in buffered):
        yield pa.Table.from_batches(buffered)


def _find_run_starts(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Return, for each row, the start index of its run of equal values in `columns`."""
    is_run_start = np.zeros(len(rows), dtype=bool)
    for column in columns:
        codes = pc.dictionary_encode(
            rows[column].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        is_run_start[1:] |= codes[1:] != codes[:-1]
    return np.maximum.accumulate(np.arange(len(rows)) * is_run_start)


def range_order_statistics(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Compute `sorted(values[start:end])[rank]` for many ranges at once.

    Traverses a wavelet matrix without storing it: each iteration determines one bit of
    every result's position in the global sort order.
    """
    sort_indices = np.argsort(values)
    positions = np.argsort(sort_indices)
    result_positions = np.zeros_like(rank)
    for bit in reversed(range(len(values).bit_length())):
        is_low = (positions >> bit) & 1 == 0
        low_counts = np.concatenate([[0], np.cumsum(is_low)])
        lows_in_range = low_counts[end] - low_counts[start]
        is_high = rank >= lows_in_range
        result_positions = result_positions + (is_high << bit)
        rank = rank - lows_in_range * is_high
        start, end = (
            np.where(
                is_high, low_counts[-1] + bound - low_counts[bound], low_counts[bound]
            )
            for bound in (start, end)
        )
        positions = np.concatenate([positions[is_low], positions[~is_low]])
    return values[sort_indices[result_positions]]
