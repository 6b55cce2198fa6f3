"""Data quality checks on the raw input, before any downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cardrisk.functions.clock import event_second
from cardrisk.functions.values import (
    all_not_null,
    is_labelled,
    alias_columns,
    quoted,
    sum_or_zero,
)
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import add_membership_flag
from cardrisk.operators.reshape import stack
from cardrisk.operators.windows import MaxBefore, add_running_aggregates

# Rows that match on all of these columns are likely duplicate charges for the same purchase.
DUPLICATE_CHARGE_KEY = ("cano", "mchno", "locdt", "loctm", "conam")


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count of each given column, along with the total row count."""
    non_null_counts = [
        expr(f"count({quoted(name)}) AS present_{i}") for i, name in enumerate(columns)
    ]
    null_count_exprs = {
        name: f"row_count - present_{i}" for i, name in enumerate(columns)
    }
    counts_df = stack(
        rows.agg(count("*").alias("row_count"), *non_null_counts),
        null_count_exprs,
        "column_name",
        "null_count",
        "row_count",
    )
    return counts_df.select("column_name", "null_count", "row_count")


def get_first_rows(
    rows: DataFrame, order: Sequence[str], shown: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first `limit` rows in ascending order, nulls last, numbered from 1. Each task keeps only its top N."""
    sort_key = [
        sort_expr for name in order for sort_expr in (col(name).isNull(), col(name))
    ]
    top_rows = rows.orderBy(*sort_key).limit(limit)
    collected_df = top_rows.agg(
        sort_array(collect_list(struct(struct(*sort_key), *shown))).alias("rows")
    )
    return collected_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("position"), *[f"col.{name}" for name in shown]
    )


def compute_batch_quality(history_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return each batch's day range and its counts of incomplete, late, duplicate and requested rows.

    A row is late if its day is on or before the latest day of any earlier batch. Among rows that share a
    `DUPLICATE_CHARGE_KEY`, all but the first delivered count as duplicates.
    """
    count_aggs = {
        "row_count": count("*"),
        "unlabelled": count_if(~is_labelled()),
        "missing_owner": count_if(~all_not_null(["chid", "cano"])),
        "missing_amount": count_if(col("conam").isNull()),
        "bad_time": count_if(event_second().isNull()),
        "charges": count_if(all_not_null(DUPLICATE_CHARGE_KEY)),
        "requested": count_if("listed"),
    }
    daily_counts = (
        add_membership_flag(history_df, template_df, "listed")
        .groupBy("batch", "locdt")
        .agg(*alias_columns(count_aggs))
    )
    batch_order = [col("batch").cast("bigint")]
    with_high_watermark = add_running_aggregates(
        Groups.whole(daily_counts, ["locdt"]),
        batch_order,
        {"reached": MaxBefore(col("locdt"))},
        ties=True,
    )
    batch_stats = with_high_watermark.groupBy("batch").agg(
        F.min("locdt").alias("first_day"),
        F.max("locdt").alias("last_day"),
        sum_or_zero(when(col("locdt") <= col("reached"), col("row_count"))).alias(
            "late"
        ),
        *[F.sum(name).alias(name) for name in count_aggs],
    )
    first_charge_counts = (
        history_df.filter(all_not_null(DUPLICATE_CHARGE_KEY))
        .groupBy(*DUPLICATE_CHARGE_KEY)
        .agg(F.min("batch").alias("batch"))
        .groupBy("batch")
        .agg(count("*").alias("first_charges"))
    )
    return batch_stats.join(first_charge_counts, "batch", "left").select(
        "batch",
        "first_day",
        "last_day",
        "row_count",
        "unlabelled",
        "missing_owner",
        "missing_amount",
        "bad_time",
        "late",
        (col("charges") - zeroifnull("first_charges")).alias("double_charges"),
        "requested",
    )
