"""Target encoding of categories as smoothed fraud rates that exclude each row's own label.

Implements the ordered target statistic of Prokhorenkova et al. (NeurIPS 2018). Training rows are ordered
pseudo-randomly, and each is encoded from the preceding training rows only. Other rows use all training rows.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    expr,
    get,
    lit,
    md5,
    octet_length,
    row_number,
    shiftright,
    substring,
)
from pyspark.sql.types import LongType, StructField, StructType

from cardrisk.functions.values import constant, is_fraud, alias_sql_exprs, quoted
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_with_bounded_memory
from cardrisk.session import (
    avoid_interpreted_stages,
    register_pickle_by_value,
    get_shuffle_partition_count,
)
from cardrisk.sources.scratch import materialize
from cardrisk.sources.store import VersionedTable

register_pickle_by_value(__name__)

# Seed for the pseudo-random ordering of training rows.
ORDER_SEED = 42

# Broadcast threshold for an input's category lookup table.
MOST_BROADCAST_BYTES = 32 * 2**20

# Up to this size (a few dozen categories), a lookup in a map literal is cheaper than a join.
_MAX_LISTED_BYTES = 2048

_MIN_BUCKET_ROWS = 5_000
_MOST_BUCKET_ROWS = 100_000
_BYTES_PER_ENTRY = 48


@dataclass(frozen=True)
class CategoryEncoder:
    """Target encoder holding per-category statistics of the training set.

    `totals` has the columns `input`, `category`, `txn_count` and `fraud_count`. `prior` is the overall fraud
    rate, or None if there were no training rows.
    """

    totals: DataFrame
    prior: float | None
    saved_sizes: Mapping[str, int] | None = None

    @cached_property
    def sizes(self) -> Mapping[str, int]:
        """Estimated size in bytes of each input's totals, computed once and saved with the encoder."""
        if self.saved_sizes is not None:
            return self.saved_sizes
        return dict(
            self.totals.groupBy("input")
            .agg(F.sum(octet_length("category") + _BYTES_PER_ENTRY))
            .collect()
        )

    @cached_property
    def _listed_rates(self) -> Mapping[str, str]:
        """SQL map literal from category to fraud rate for each low-cardinality input."""
        small_inputs = [
            name for name, size in self.sizes.items() if size <= _MAX_LISTED_BYTES
        ]
        rates_df = self.totals.filter(col("input").isin(small_inputs)).selectExpr(
            "input", "hex(category)", self.rate_sql("fraud_count", "txn_count")
        )
        entries = defaultdict(list)
        for name, category, rate in rates_df.collect():
            entries[name].append(f"string(X'{category}'), double('{rate!r}')")
        return {name: f"map({', '.join(pairs)})" for name, pairs in entries.items()}

    def rate_sql(self, frauds: str, count: str) -> str:
        """Return SQL for a fraud rate smoothed towards the prior with a pseudo-count of 1 (null without a prior)."""
        prior = "double(NULL)" if self.prior is None else f"double('{self.prior!r}')"
        return f"({frauds} + {prior}) / ({count} + 1)"

    def save(self, folder: str) -> None:
        VersionedTable(self.totals.sparkSession, folder).replace(
            self.totals, prior=self.prior, sizes=self.sizes
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryEncoder":
        table = VersionedTable(spark, folder)
        return cls(
            table.read(), table.properties["prior"], table.properties.get("sizes")
        )

    def encode(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Replace the named string columns of new data with their fraud rates. Unseen categories get the prior.

        Low-cardinality inputs need no join. The others use a broadcast join if their totals are small enough,
        and a salted join otherwise.
        """
        avoid_interpreted_stages(rows.sparkSession)
        large_inputs = [
            name for name in names if self.sizes.get(name, 0) > MOST_BROADCAST_BYTES
        ]
        groups = dict(
            zip(
                large_inputs,
                (
                    Groups.several(rows, [[name] for name in large_inputs])
                    if large_inputs
                    else ()
                ),
            )
        )

        exprs = {name: quoted(name) for name in rows.columns}
        for i, name in enumerate(names):
            if rate_map := self._listed_rates.get(name):
                exprs[name] = (
                    f"coalesce(try_element_at({rate_map}, {quoted(name)}), {self.rate_sql('0', '0')})"
                )
                continue
            lookup_exprs = {
                name: "category",
                f"_rate_{i}": self.rate_sql("fraud_count", "txn_count"),
            }
            rates_df = self.totals.filter(col("input") == name).selectExpr(
                *alias_sql_exprs(lookup_exprs)
            )
            if name in groups:
                rows = lookup_with_bounded_memory(groups[name], rates_df, rows)
            else:
                rows = rows.join(broadcast(rates_df), name, "left")
            exprs[name] = f"coalesce(_rate_{i}, {self.rate_sql('0', '0')})"
        return rows.selectExpr(*alias_sql_exprs(exprs))


def add_category_counts(
    rows: DataFrame, names: Sequence[str], is_training: Column
) -> tuple[DataFrame, CategoryEncoder]:
    """Replace each named string column with `NAME_count` and `NAME_frauds`, the training row and fraud counts of
    its category. Rows flagged by `is_training` count only preceding training rows; other rows count all of them.

    Rows are ordered by a hash, so equal hash ranges give evenly sized buckets regardless of category skew.
    Counts per category and bucket provide each bucket's starting offsets, so one shuffle of the rows covers
    all columns. Each bucket runs in its own task, so task memory does not grow with the table.
    """
    avoid_interpreted_stages(rows.sparkSession)
    rows = rows.withColumns(
        {
            "_in_fit": is_training.cast("int"),
            "_fraud": (is_training & is_fraud()).cast("int"),
        }
    )
    row_count, training_count, fraud_count = rows.agg(
        F.count("*"), F.sum("_in_fit"), F.sum("_fraud")
    ).first()
    partition_count = get_shuffle_partition_count(rows.sparkSession)
    bucket_count = max(
        1,
        min(partition_count, row_count // _MIN_BUCKET_ROWS),
        math.ceil(row_count / _MOST_BUCKET_ROWS),
    )

    leading_bits = conv(substring("_draw", 1, 8), 16, 10).cast("bigint")
    rows = rows.withColumn(
        "_draw", md5(concat("txkey", lit(f":{ORDER_SEED}")))
    ).withColumn("_bucket", shiftright(leading_bits * bucket_count, 32).cast("int"))
    offsets_df = materialize(_compute_bucket_offsets(rows, names))
    totals_df = offsets_df.filter("opens_category").select(
        get(constant(list(names), "array<string>"), "position").alias("input"),
        "category",
        "txn_count",
        "fraud_count",
    )

    names = list(names)
    passthrough_fields = [
        field
        for field in rows.schema
        if field.name not in {*names, "_in_fit", "_fraud", "_draw", "_bucket"}
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    count_fields = [
        StructField(f"{name}_{suffix}", LongType())
        for name in names
        for suffix in ("count", "frauds")
    ]
    grouped_rows, grouped_offsets = (
        df.repartitionById(bucket_count, "_bucket").groupBy("_bucket")
        for df in (rows, offsets_df)
    )
    counts_df = grouped_rows.cogroup(grouped_offsets).applyInArrow(
        lambda bucket, offsets: _count_in_bucket(
            bucket, offsets, names, passthrough_cols
        ),
        StructType(passthrough_fields + count_fields),
    )
    return counts_df, CategoryEncoder(
        totals_df, fraud_count / training_count if training_count else None
    )


def fit_and_encode(
    rows: DataFrame, names: Sequence[str], is_training: Column
) -> tuple[DataFrame, CategoryEncoder]:
    """Replace each named string column with its smoothed fraud rate, fitted on the rows flagged by `is_training`."""
    counts_df, encoder = add_category_counts(rows, names, is_training)
    rate_exprs = {
        name: encoder.rate_sql(quoted(f"{name}_frauds"), quoted(f"{name}_count"))
        for name in names
    }
    return (
        counts_df.selectExpr(
            *alias_sql_exprs({name: quoted(name) for name in rows.columns} | rate_exprs)
        ),
        encoder,
    )


def _compute_bucket_offsets(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each (category, bucket) pair, count the category's training rows and frauds in earlier buckets and overall."""
    categories = expr(
        f"posexplode(array({', '.join(map(quoted, names))})::array<string>) AS (position, category)"
    )
    bucket_counts_df = (
        rows.select("_bucket", "_in_fit", "_fraud", categories)
        .groupBy("position", "category", "_bucket")
        .agg(F.sum("_in_fit").alias("rows"), F.sum("_fraud").alias("frauds"))
    )
    # After aggregation, each category has at most one row per bucket.
    category_window = Window.partitionBy("position", "category").orderBy("_bucket")
    preceding_window = category_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = category_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_counts_df.select(
        "_bucket",
        "position",
        "category",
        coalesce(F.sum("rows").over(preceding_window), lit(0)).alias(
            "earlier_txn_count"
        ),
        coalesce(F.sum("frauds").over(preceding_window), lit(0)).alias(
            "earlier_fraud_count"
        ),
        F.sum("rows").over(full_window).alias("txn_count"),
        F.sum("frauds").over(full_window).alias("fraud_count"),
        (
            (row_number().over(category_window) == 1)
            & (F.sum("rows").over(full_window) > 0)
        ).alias("opens_category"),
    )


def _count_in_bucket(
    bucket: pa.Table, offsets: pa.Table, names: list[str], kept: list[str]
) -> pa.Table:
    bucket = bucket.sort_by([("_draw", "ascending"), ("txkey", "ascending")])
    is_training = bucket["_in_fit"].to_numpy()
    is_fraud_row = bucket["_fraud"].to_numpy()
    result = bucket.select(kept)
    for position, name in enumerate(names):
        input_offsets = offsets.filter(pc.equal(offsets["position"], position))
        codes = pc.index_in(
            bucket[name], value_set=input_offsets["category"].combine_chunks()
        ).to_numpy()
        sort_order = np.argsort(
            codes.astype(np.min_scalar_type(len(input_offsets))), kind="stable"
        )
        code_starts = np.searchsorted(codes[sort_order], np.arange(len(input_offsets)))
        for suffix, weights, total_col in (
            ("count", is_training, "txn_count"),
            ("frauds", is_fraud_row, "fraud_count"),
        ):
            prefix_sums = (
                np.cumsum(weights[sort_order], dtype=np.int64) - weights[sort_order]
            )
            preceding_counts = np.empty_like(prefix_sums)
            preceding_counts[sort_order] = prefix_sums
            preceding_counts += (
                input_offsets[f"earlier_{total_col}"].to_numpy()
                - prefix_sums[code_starts]
            )[codes]
            counts = np.where(
                is_training,
                preceding_counts,
                input_offsets[total_col].to_numpy()[codes],
            )
            result = result.append_column(f"{name}_{suffix}", pa.array(counts))
    return result
