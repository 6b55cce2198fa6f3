"""Approximate aggregations with known error bounds, built on fixed-size, mergeable sketches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from cardrisk.functions.values import constant, is_labelled, quoted
from cardrisk.operators.reshape import stack
from cardrisk.session import register_pickle_by_value

register_pickle_by_value(__name__)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_REGISTER_BITS = 14


def estimate_medians(
    rows: DataFrame, dimensions: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Estimate the median amount per dimension value, with a relative rank error of at most `rank_error`."""
    return (
        _unpivot_dimensions(rows.filter(col("conam").isNotNull()), dimensions, "conam")
        .groupBy("dimension", "group_key")
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("conam", 0.5, round(1 / rank_error)).alias(
                "approx_median"
            ),
        )
    )


def estimate_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate per-class percentiles of each column, with a relative rank error of at most `rank_error`."""
    quantiles_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    percentile_exprs = {
        name: f"percentile_approx({quoted(name)}, array({quantiles_sql}), {round(1 / rank_error)})"
        for name in columns
    }
    agg_exprs = [
        expr(
            f"(count({quoted(name)}) AS size, {percentile_exprs[name]} AS estimates)"
        ).alias(name)
        for name in columns
    ]
    class_stats_df = rows.filter(is_labelled()).groupBy("label").agg(*agg_exprs)
    return (
        stack(
            class_stats_df,
            {name: quoted(name) for name in columns},
            "feature",
            "summary",
            "label",
        )
        .select("*", posexplode("summary.estimates").alias("at", "estimate"))
        .select(
            "feature",
            "label",
            get(lit(list(percentiles)), "at").alias("percentile"),
            col("summary.size").alias("value_count"),
            "estimate",
        )
    )


def estimate_distinct_cards(history: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Estimate distinct cards per dimension value for each batch, and overall by merging the HyperLogLog sketches."""
    card_txns_df = history.filter(col("cano").isNotNull())
    return (
        _unpivot_dimensions(
            card_txns_df, dimensions, "batch", xxhash64("cano").alias("card")
        )
        .groupBy("dimension", "group_key", "batch")
        .agg(
            count("*").alias("txn_count"),
            hll_sketch_agg("card", _HLL_REGISTER_BITS).alias("cards"),
        )
        .withColumn("scope", explode(array(col("batch").cast("string"), lit("all"))))
        .groupBy("dimension", "group_key", "scope")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("approx_cards"),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, dimensions: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find all values that make up at least a `min_support` fraction of each string column's non-null rows.

    Each task builds a Misra-Gries summary, which underestimates a frequency by at most `min_support / 4`
    regardless of row order. No value with a frequency below `0.75 * min_support` is returned.
    """
    non_null_counts = (
        rows.agg(*[count(name).alias(name) for name in dimensions]).first().asDict()
    )
    total_count = constant(non_null_counts, "map<string, bigint>")[col("dimension")]
    capacity = round(4 / min_support)
    return (
        rows.select(*dimensions)
        .mapInArrow(
            lambda batches: _build_misra_gries_summaries(batches, capacity),
            "key_value string, counted bigint, dimension string",
        )
        .groupBy("dimension", "key_value")
        .agg(F.sum("counted").alias("approx_count"))
        .withColumn("total_count", total_count)
        .filter(col("approx_count") >= 0.75 * min_support * col("total_count"))
    )


def _unpivot_dimensions(
    rows: DataFrame, dimensions: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    key_exprs = {name: f"string({quoted(name)})" for name in dimensions}
    return stack(rows, key_exprs, "dimension", "group_key", *passthrough_cols).filter(
        col("group_key").isNotNull()
    )


def _build_misra_gries_summaries(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    summaries: dict[str, pa.Table] = {}
    for batch in batches:
        for name in batch.schema.names:
            counts = pa.table(
                pc.value_counts(batch[name].drop_null()).flatten(),
                names=["key_value", "counted"],
            )
            if name in summaries:
                grouped = pa.concat_tables([summaries[name], counts]).group_by(
                    "key_value", use_threads=False
                )
                counts = grouped.aggregate([("counted", "sum")]).rename_columns(
                    counts.column_names
                )
            if len(counts) > capacity:
                counters = counts["counted"].to_numpy()
                decremented = (
                    counters - np.partition(counters, -capacity - 1)[-capacity - 1]
                )
                counts = counts.set_column(1, "counted", pa.array(decremented)).filter(
                    decremented > 0
                )
            summaries[name] = counts
    for name, counts in summaries.items():
        yield from counts.append_column(
            "dimension", pa.repeat(name, len(counts))
        ).to_batches()
