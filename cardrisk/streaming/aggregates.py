"""Streaming aggregations with constant-size state per key. Each micro-batch upserts only the changed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    stddev_samp,
    try_divide,
)

from cardrisk.features.cards import day_span
from cardrisk.functions.clock import HOUR_SECONDS, event_second
from cardrisk.functions.values import fill_missing_gap, sum_or_zero
from cardrisk.operators.joins import union_all
from cardrisk.sources.tables import clean_amounts
from cardrisk.streaming.copies import deduplicate_feed, deduplicate_stream
from cardrisk.streaming.runtime import TableSink, StreamJob, get_stream_table

WINDOW_STEP_SECONDS = 900


def profile_cards(transactions: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the `profiles` table: transaction count, active period, amount statistics and mean gap per card."""
    event_time = event_second()
    mean_gap = try_divide(F.max(event_time) - F.min(event_time), count(event_time) - 1)
    profiles = (
        clean_amounts(transactions.filter(col("cano").isNotNull()))
        .groupBy("cano")
        .agg(
            count("*").alias("total_transactions"),
            F.min("locdt").alias("first_use_date"),
            F.max("locdt").alias("last_use_date"),
            (day_span(F.min("locdt"), F.max("locdt")) / count("*")).alias(
                "average_use_frequency"
            ),
            avg("conam").alias("mean_amount"),
            stddev_samp("conam").alias("std_amount"),
            F.max(event_time).alias("last_second"),
            fill_missing_gap(mean_gap).alias("avg_interval"),
        )
    )
    return _build_upsert_job(profiles, output_dir, "profiles", ["cano"])


def aggregate_merchant_windows(
    feed: DataFrame,
    output_dir: str,
    window_seconds: int = HOUR_SECONDS,
    step_seconds: int = WINDOW_STEP_SECONDS,
) -> StreamJob:
    """Maintain the `windows` table: transactions, exact distinct cards and amount per merchant and sliding window.

    A card is counted on its first occurrence in a window. This uses one state row per card, whereas collecting
    a set of cards per window would put all of a large merchant's customers into a single state value.
    """
    event_time = col("second")
    latest_start = event_time - pmod(event_time, lit(step_seconds))
    window_start = explode(
        sequence(
            latest_start,
            event_time - window_seconds + 1,
            lit(-step_seconds).cast("bigint"),
        )
    ).alias("window_start")
    projected = feed.select(
        "txkey", "mchno", "cano", "conam", event_second().alias("second")
    )
    valid_txns = projected.dropna(subset=["mchno", "second"])

    window_txns = deduplicate_feed(valid_txns).select(
        "mchno", window_start, "conam", lit(True).alias("is_use")
    )
    window_cards = valid_txns.filter(col("cano").isNotNull()).select(
        "mchno", window_start, "cano"
    )
    distinct_cards = deduplicate_stream(window_cards, *window_cards.columns)
    windows = (
        union_all([window_txns, distinct_cards])
        .groupBy("mchno", "window_start")
        .agg(
            count("is_use").alias("txn_count"),
            count("cano").alias("card_count"),
            sum_or_zero("conam").alias("total_amount"),
        )
    )
    return _build_upsert_job(windows, output_dir, "windows", ["mchno", "window_start"])


def _build_upsert_job(
    aggregates: DataFrame, output_dir: str, table_name: str, key_columns: list[str]
) -> StreamJob:
    return StreamJob(
        aggregates,
        output_dir,
        {
            table_name: TableSink(
                get_stream_table(aggregates, output_dir, table_name, key_columns)
            )
        },
        mode="update",
    )
