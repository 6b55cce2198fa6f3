"""Pairwise Pearson correlations, each computed on the rows where both columns are non-null.

Hundreds of separate aggregates would exceed Spark's code generation limits. Instead, each task reduces its rows
to centred moments with a few matrix products, and Spark merges one small row per task and column pair.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    zeroifnull,
)

from cardrisk.functions.values import finite_or_null, alias_columns
from cardrisk.session import register_pickle_by_value
from cardrisk.sources.tables import create_small_df

register_pickle_by_value(__name__)

_MOMENTS = ("size", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each pair of double `columns`, or null if either is constant on their shared rows."""
    columns = sorted(columns)
    schema = "pair bigint, " + ", ".join(f"{moment} double" for moment in _MOMENTS)
    partial_moments = (
        rows.select(*columns)
        .mapInArrow(_compute_pairwise_moments, schema)
        .filter(col("size") > 0)
    )

    # Subtracting the minimum from the per-task means keeps the variance of a constant column exactly 0.
    mean_offsets = {
        side: expr(f"mean_{side} - min(mean_{side}) OVER (PARTITION BY pair)")
        for side in "ab"
    }
    merged_moments = {
        moment: expr(
            f"sum({moment}) + sum(size * {x} * {y}) - sum(size * {x}) * sum(size * {y}) / sum(size)"
        )
        for moment, (x, y) in {
            "squares_a": "aa",
            "squares_b": "bb",
            "products": "ab",
        }.items()
    }
    correlations_df = (
        partial_moments.withColumns(mean_offsets)
        .groupBy("pair")
        .agg(F.sum("size").cast("bigint").alias("rows"), *alias_columns(merged_moments))
        .withColumn(
            "r",
            try_divide(
                finite_or_null("products"),
                sqrt(finite_or_null("squares_a")) * sqrt(finite_or_null("squares_b")),
            ),
        )
    )
    pairs = [(i, *pair) for i, pair in enumerate(combinations(columns, 2))]
    return (
        create_small_df(
            rows.sparkSession, pairs, "pair bigint, feature_a string, feature_b string"
        )
        .join(correlations_df, "pair", "left")
        .select(
            "feature_a",
            "feature_b",
            zeroifnull("rows").alias("row_count"),
            (signum("r") * least(F.abs("r"), lit(1.0))).alias("correlation"),
        )
    )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate moment matrices, where entry [a, b] describes column a on rows where b is also non-null."""
    count = mean = sum_squares = sum_products = 0.0
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for block in _split_by_null_pattern(values):
            has_value = ~np.isnan(block[0])
            pair_mask = np.outer(has_value, has_value)
            shifted = np.where(has_value, block - block[0], 0.0)
            centred = shifted - shifted.mean(axis=0)
            block_mean = np.where(has_value, block[0], 0.0) + shifted.mean(axis=0)
            block_products = centred.T @ centred

            # Merge the block using the pairwise update of Chan, Golub and LeVeque.
            block_weight = pair_mask * len(block) / (count + len(block))
            delta = block_mean[:, None] - mean + np.zeros_like(block_weight)
            sum_squares = (
                sum_squares
                + pair_mask * np.diag(block_products)[:, None]
                + delta * delta * count * block_weight
            )
            sum_products = (
                sum_products + block_products + delta * delta.T * count * block_weight
            )
            mean = mean + delta * block_weight
            count = count + pair_mask * float(len(block))
    if np.ndim(count):
        a, b = np.triu_indices(len(count), 1)
        moments = [
            count[a, b],
            mean[a, b],
            mean[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            sum_products[a, b],
        ]
        yield pa.record_batch([np.arange(len(a)), *moments], names=["pair", *_MOMENTS])


def _split_by_null_pattern(values: np.ndarray) -> list[np.ndarray]:
    """Split the rows into blocks that have nulls in the same columns."""
    null_masks = np.packbits(np.isnan(values), axis=1)
    order = np.lexsort(null_masks.T)
    split_indices = (
        np.flatnonzero((null_masks[order][1:] != null_masks[order][:-1]).any(axis=1))
        + 1
    )
    return np.split(values[order], split_indices) if len(values) else []
