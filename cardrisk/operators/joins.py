"""Skew-resistant joins that avoid row fan-out."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    first,
    lit,
    sequence,
    struct,
)

from cardrisk.functions.values import quoted
from cardrisk.operators.groups import Groups
from cardrisk.sources.scratch import (
    estimate_size_bytes,
    is_broadcastable,
    materialize,
    with_size_estimate,
)

# Maximum Bloom filter size in 64-bit words. The false positive rate stays low for up to ten million keys.
_BLOOM_FILTER_WORDS = 2**20

# Approximate per-task limits for `lookup_with_bounded_memory`: input rows, and stored table bytes to hash.
_LOOKUP_TASK_ROWS = 250_000
_HASHED_TASK_BYTES = 8 * 2**20


def lookup(
    groups: Groups,
    table: DataFrame,
    onto: DataFrame | None = None,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the grouped rows (or `onto`, the same rows with extra columns) to their group's row in `table`.

    Spark broadcasts the table if it is small enough. Otherwise this is a shuffle join in which the rows
    of a heavy key are salted and the matching table row is replicated once per salt value. Null keys do
    not match unless `match_nulls` is set.
    """
    df, table, keys = _salt_join_keys(groups, table, onto)
    if not match_nulls:
        return df.join(table, keys, how).drop("_salt")
    table_keys = {key: f"_table_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(table_key)) for key, table_key in table_keys.items()
    ]
    return df.join(table.withColumnsRenamed(table_keys), join_condition, how).drop(
        "_salt", *table_keys.values()
    )


def lookup_with_bounded_memory(
    groups: Groups, table: DataFrame, onto: DataFrame, how: str = "left"
) -> DataFrame:
    """Run `lookup` against a narrow table, keeping per-task memory independent of the row count.

    Unless the table is broadcast, the partition count scales with the row count. A shuffle hash join is used when
    the table's partitions are known to be small, so the rows stream through without sorting or spilling.
    """
    if groups.row_count <= _LOOKUP_TASK_ROWS:
        return lookup(groups, table, onto, how)
    if is_broadcastable(table):
        _require_same_key_types(onto, table, groups.keys)
        return onto.join(broadcast(table), list(groups.keys), how)
    parallelism = onto.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        math.ceil(groups.row_count / _LOOKUP_TASK_ROWS / parallelism) * parallelism
    )
    *salted_dfs, keys = _salt_join_keys(groups.finely_cut(), table, onto)
    left_df, right_df = (df.repartition(num_partitions, *keys) for df in salted_dfs)
    join_hint = (
        "shuffle_hash"
        if estimate_size_bytes(table) <= num_partitions * _HASHED_TASK_BYTES
        else "merge"
    )
    return left_df.join(right_df.hint(join_hint), keys, how).drop("_salt")


def lookup_summary(
    groups: Groups, summary_df: DataFrame, onto: DataFrame | None = None
) -> DataFrame:
    """Look up an aggregate with at most one row per group. With only heavy groups, it is small enough to broadcast."""
    if groups.only_heavy:
        return (groups.rows if onto is None else onto).join(
            broadcast(summary_df), list(groups.keys), "left"
        )
    return lookup(groups, with_size_estimate(summary_df), onto)


def lookup_by_subkeys(
    groups: Groups, tables: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Join the grouped rows to lookup tables keyed by the group keys plus extra keys.

    Key matching is null-safe. If all groups are light, a table too large to broadcast needs no extra shuffle: its
    entries are unioned with the rows and copied onto them by a window. The result is partitioned as by `gathered`.
    """
    df, window_lookups = groups.rows, {}
    for i, (table, extra_keys) in enumerate(tables):
        keys = [*groups.keys, *extra_keys]
        if groups.heavy or is_broadcastable(table):
            df = lookup(
                groups.subdivided(extra_keys)[0], table, onto=df, match_nulls=True
            )
        else:
            entry = struct(*[name for name in table.columns if name not in keys]).alias(
                f"_entry_{i}"
            )
            window_lookups[f"_entry_{i}"] = table.select(
                *keys, entry
            ), Window.partitionBy(*keys)
    if not window_lookups:
        return groups.gathered(df)
    unioned_df = union_all(
        [
            df.withColumn("_is_row", lit(True)),
            *[entries_df for entries_df, _ in window_lookups.values()],
        ]
    )
    entry_cols = {
        name: first(name, ignorenulls=True).over(window)
        for name, (_, window) in window_lookups.items()
    }
    enriched_df = groups.gathered(unioned_df).withColumns(entry_cols).filter("_is_row")
    return enriched_df.selectExpr(
        *map(quoted, df.columns), *[f"{name}.*" for name in window_lookups]
    )


def apply_bloom_filter(table: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Prefilter a large table, keeping all rows whose keys are in `wanted` and dropping most of the others.

    A subsequent join then shuffles little more than the matching rows. The Bloom filter has a bounded size,
    so it can be broadcast for any number of keys; too many keys only raise the false positive rate.
    """
    _require_same_key_types(table, wanted, keys)
    return (
        table if is_broadcastable(table) else build_bloom_filter(wanted, *keys)(table)
    )


def build_bloom_filter(
    wanted: DataFrame, *keys: str, inverted: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return the filter used by `apply_bloom_filter`, or its inverse. It keeps the same keys for any table size."""
    return _make_bloom_filter_fn(
        wanted, keys, _compute_bloom_words(wanted, keys), inverted
    )


def build_bloom_filter_pair(
    wanted: DataFrame, *keys: str
) -> list[Callable[[DataFrame], DataFrame]]:
    """Return a Bloom filter function and its inverse, which split any table by key. The filter is computed once."""
    words = materialize(_compute_bloom_words(wanted, keys))
    return [
        _make_bloom_filter_fn(wanted, keys, words, inverted)
        for inverted in (False, True)
    ]


def _bloom_word_and_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 38, 44)
        )
    )
    return expr(f"{key_hash} & {_BLOOM_FILTER_WORDS - 1}"), bitmask


def _compute_bloom_words(wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    word_index, bitmask = _bloom_word_and_bits(keys)
    return wanted.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))


def _make_bloom_filter_fn(
    wanted: DataFrame, keys: Sequence[str], words: DataFrame, inverted: bool
) -> Callable[[DataFrame], DataFrame]:
    word_index, bitmask = _bloom_word_and_bits(keys)
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )

    def apply_filter(table: DataFrame) -> DataFrame:
        _require_same_key_types(table, wanted, keys)
        return table.join(
            broadcast(words), may_match, "left_anti" if inverted else "left_semi"
        )

    return apply_filter


def add_membership_flag(
    transactions_df: DataFrame, listing: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column indicating whether the txkey appears in `listing`, which may contain duplicates."""
    flags_df = listing.select("txkey").distinct().withColumn(name, lit(True))
    return transactions_df.join(flags_df, "txkey", "left").withColumn(
        name, col(name).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salt_join_keys(
    groups: Groups, table: DataFrame, onto: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the join and the join keys, salted to spread each heavy group across its buckets."""
    df = groups.rows if onto is None else onto
    keys = list(groups.keys)
    _require_same_key_types(df, table, keys)
    if groups.heavy:
        df = df.withColumn("_salt", groups.salt)
        table = table.withColumn(
            "_salt", explode(sequence(lit(0), groups.piece_count - 1))
        )
        keys.append("_salt")
    return df, table, keys


def _require_same_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: Iterable[str]
) -> None:
    """Raise if the join key types differ. Equal values would then hash differently, silently dropping matches."""
    for key in keys:
        if left_df.schema[key].dataType != right_df.schema[key].dataType:
            raise TypeError(
                f"the keys must have the same types on both sides, but {key} does not"
            )
