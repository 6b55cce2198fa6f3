"""Frequent pattern mining for minimal combinations of categorical values with a fraud rate above 50%.

The search is level-wise, as in Apriori (Agrawal and Srikant, VLDB 1994). A pattern is extended only if it meets the
minimum fraud support and is not already risky. Each fraud row matches exactly one pattern per column set, so at most
100 patterns per column set can reach 1% support. This bounds the data collected and broadcast, regardless of table size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    try_element_at,
)

from cardrisk.functions.values import column, constant, is_fraud
from cardrisk.modeling.inputs import MAX_CROSS_COLUMNS
from cardrisk.session import register_pickle_by_value, get_shuffle_partition_count
from cardrisk.sources.scratch import materialize
from cardrisk.sources.tables import create_small_df

register_pickle_by_value(__name__)

# Minimum support: a risky pattern must match at least this many frauds and this percentage of all frauds.
MIN_FRAUD_COUNT = 5
MIN_FRAUD_PERCENT = 1

_PATTERN_BATCH_SIZE = 1024
_PATTERN_SCHEMA = (
    "cross_name string, cross_values string, input_count int, row_count bigint, fraud_count bigint,"
    " fraud_rate double, recall double"
)

Pattern = tuple[int, ...]


def mine_risky_patterns(
    rows: DataFrame, input_cols: Sequence[str], max_length: int = MAX_CROSS_COLUMNS
) -> DataFrame:
    """Mine the given string columns of labelled rows for risky patterns that have no risky sub-pattern.

    A pattern is a set of (column, value) items. It is risky if it meets the minimum fraud support and its fraud rate
    exceeds 50%.
    """
    fraud_df = rows.filter(is_fraud())
    total_frauds = fraud_df.count()
    min_support = max(MIN_FRAUD_COUNT, -(-total_frauds * MIN_FRAUD_PERCENT // 100))
    item_counts_df = (
        fraud_df.unpivot([], [column(name) for name in input_cols], "name", "value")
        .groupBy("name", "value")
        .count()
    )
    items = sorted(
        tuple(item)
        for item in item_counts_df.filter(col("count") >= min_support)
        .drop("count")
        .collect()
    )
    baskets_df = _build_baskets(rows, input_cols, items)

    results = []
    candidates = [(item_id,) for item_id in range(len(items))]
    while candidates:
        counts = _count(baskets_df, candidates, len(items), min_support)
        risky = {
            pattern: (row_count, fraud_count)
            for pattern, (row_count, fraud_count) in counts.items()
            if 2 * fraud_count > row_count
        }
        results += [
            _build_pattern_row(
                [items[item_id] for item_id in pattern], *risky[pattern], total_frauds
            )
            for pattern in risky
        ]
        candidates = (
            _generate_candidates(counts.keys() - risky.keys(), items)
            if len(candidates[0]) < max_length
            else []
        )
    return create_small_df(rows.sparkSession, results, _PATTERN_SCHEMA)


def _build_baskets(
    rows: DataFrame, input_cols: Sequence[str], items: list[tuple[str, str]]
) -> DataFrame:
    """Build distinct baskets of frequent item IDs per class, splitting each count into power-of-two `weight` rows."""
    item_id_cols = []
    for name in input_cols:
        value_to_id = {
            value: item_id
            for item_id, (item_name, value) in enumerate(items)
            if item_name == name
        }
        item_id_cols.append(
            try_element_at(constant(value_to_id, "map<string, int>"), column(name))
        )
    basket_counts_df = rows.groupBy(
        array_compact(array(*item_id_cols)).alias("items"), is_fraud().alias("fraud")
    ).count()
    powers_of_two = expr(
        "filter(transform(sequence(0, 62), place -> count & shiftleft(1L, place)), power -> power > 0)"
    )
    weighted_df = basket_counts_df.select(
        "items", "fraud", explode(powers_of_two).alias("weight")
    )
    return materialize(
        weighted_df.repartition(get_shuffle_partition_count(rows.sparkSession), "items")
    )


def _count(
    baskets_df: DataFrame, candidates: list[Pattern], item_count: int, min_support: int
) -> dict[Pattern, tuple]:
    """Return (row count, fraud count) for each candidate with at least `min_support` frauds, in a single pass."""
    candidates_bc = baskets_df.sparkSession.sparkContext.broadcast(
        np.array(candidates, dtype=np.int32)
    )

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(candidates_bc.value), 2), dtype=np.int64)
        for batch in batches:
            bitmaps, weights = _build_item_bitmaps(batch, item_count)
            for start in range(0, len(totals), _PATTERN_BATCH_SIZE):
                matches = np.bitwise_and.reduce(
                    bitmaps[candidates_bc.value[start : start + _PATTERN_BATCH_SIZE].T]
                )
                totals[start : start + _PATTERN_BATCH_SIZE] += (
                    np.bitwise_count(matches) @ weights
                )
        matched_ids = np.flatnonzero(totals[:, 0])
        yield pa.record_batch(
            {
                "pattern": matched_ids,
                "size": totals[matched_ids, 0],
                "frauds": totals[matched_ids, 1],
            }
        )

    partial_counts_df = baskets_df.mapInArrow(
        count_in_partition, "pattern bigint, size bigint, frauds bigint"
    )
    totals_df = partial_counts_df.groupBy("pattern").agg(
        F.sum("size"), F.sum("frauds").alias("frauds")
    )
    counts = {
        candidates[i]: (row_count, fraud_count)
        for i, row_count, fraud_count in totals_df.filter(
            col("frauds") >= min_support
        ).collect()
    }
    candidates_bc.unpersist()
    return counts


def _build_item_bitmaps(
    batch: pa.RecordBatch, item_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build one bitmap per item, with a bit per basket, and the (row, fraud) weights of each 64-bit word.

    Baskets are grouped and padded so that all baskets in a word have the same weights.
    """
    weight = batch["weight"].to_numpy()
    weight_pairs = np.column_stack(
        [weight, weight * batch["fraud"].to_numpy(zero_copy_only=False)]
    )
    group_weights, group_ids, group_sizes = np.unique(
        weight_pairs, axis=0, return_inverse=True, return_counts=True
    )
    word_counts = -(-group_sizes // 64)
    padding_before = np.cumsum(64 * word_counts - group_sizes) - (
        64 * word_counts - group_sizes
    )
    bit_positions = np.argsort(np.argsort(group_ids)) + padding_before[group_ids]
    has_item = np.zeros((item_count, 64 * word_counts.sum()), dtype=bool)
    has_item[
        batch["items"].flatten().to_numpy(),
        bit_positions[batch["items"].value_parent_indices().to_numpy()],
    ] = True
    return np.packbits(has_item, axis=1).view(np.uint64), np.repeat(
        group_weights, word_counts, axis=0
    )


def _generate_candidates(
    patterns: set[Pattern], items: list[tuple[str, str]]
) -> list[Pattern]:
    """Generate the (k+1)-item candidates whose k-item subsets are all in `patterns` (Apriori join and prune)."""
    suffixes_by_prefix = defaultdict(list)
    for pattern in sorted(patterns):
        suffixes_by_prefix[pattern[:-1]].append(pattern[-1])
    joined = (
        (*prefix, *pair)
        for prefix, suffixes in suffixes_by_prefix.items()
        for pair in combinations(suffixes, 2)
    )
    valid = (
        pattern for pattern in joined if items[pattern[-2]][0] != items[pattern[-1]][0]
    )
    return [
        pattern
        for pattern in valid
        if patterns.issuperset(combinations(pattern, len(pattern) - 1))
    ]


def _build_pattern_row(
    items: list[tuple[str, str]], row_count: int, fraud_count: int, total_frauds: int
) -> tuple:
    values = "|".join(
        value.replace("\\", "\\\\").replace("|", "\\|") for _, value in items
    )
    return (
        "+".join(name for name, _ in items),
        values,
        len(items),
        row_count,
        fraud_count,
        fraud_count / row_count,
        fraud_count / total_frauds,
    )
