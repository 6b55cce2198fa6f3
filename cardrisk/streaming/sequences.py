"""Streaming results that depend on per-card transaction order, recomputed when a late row changes that order.

Card history is stored in tables rather than in a streaming state value, and is processed with the same operators
as in batch jobs. A hot card that accounts for much of the feed is therefore still spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from cardrisk.functions.clock import event_second
from cardrisk.functions.values import fill_missing_gap
from cardrisk.investigation.behaviour import (
    MIN_BURST_LENGTH,
    MAX_BURST_GAP_SECONDS,
    get_timed_card_transactions,
)
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup, build_bloom_filter, union_all
from cardrisk.operators.runs import add_session_start
from cardrisk.operators.windows import MaxBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize
from cardrisk.sources.store import TOMBSTONE_COLUMN, VersionedTable
from cardrisk.streaming.copies import deduplicate_feed, deduplicate_stream
from cardrisk.streaming.runtime import TableSink, StreamJob, get_stream_table

_FEED_ORDER = ("second", "sent_second", "txkey")
_RUN_KEY = ("cano", "start_second")


def track_gaps(feed: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the `gaps` table: each transaction's predecessor on the same card and the seconds since (-1 if none).

    The `newest` table holds each card's latest transaction, so in-order rows do not depend on older `gaps` rows.
    """
    gaps_table = get_stream_table(feed, output_dir, "gaps", ["txkey"])
    newest_table = get_stream_table(feed, output_dir, "newest", ["cano"])
    card_if_valid_time = when(event_second().isNotNull(), col("cano"))
    projected = feed.select(
        "txkey",
        card_if_valid_time.alias("cano"),
        event_second().alias("second"),
        "sent_second",
    )
    transactions = deduplicate_stream(projected, "txkey")
    sinks = {
        "gaps": TableSink(
            gaps_table,
            lambda batch: _compute_gap_updates(batch, gaps_table, newest_table),
        ),
        "newest": TableSink(
            newest_table, lambda batch: _compute_latest_per_card(batch, newest_table)
        ),
    }
    return StreamJob(transactions, output_dir, sinks)


def alert_on_bursts(
    feed: DataFrame,
    output_dir: str,
    max_gap_seconds: int = MAX_BURST_GAP_SECONDS,
    min_length: int = MIN_BURST_LENGTH,
) -> StreamJob:
    """Maintain the `alerts` table: one row per run of rapid transactions. `runs` also holds runs below `min_length`.

    A late row may extend a run or merge two runs, in which case the superseded runs are deleted.
    """
    alerts_table = get_stream_table(feed, output_dir, "alerts", _RUN_KEY)
    runs_table = get_stream_table(feed, output_dir, "runs", _RUN_KEY)
    single_txn_runs = deduplicate_feed(
        get_timed_card_transactions(feed).select("txkey", "cano", "second", "conam")
    ).select(
        "cano",
        col("second").alias("start_second"),
        col("second").alias("end_second"),
        lit(1).cast("bigint").alias("txn_count"),
        zeroifnull("conam").alias("total_amount"),
    )
    # Updates are derived from `runs`, so write it last to ensure that a replay produces the same updates.
    sinks = {
        "alerts": TableSink(
            alerts_table, lambda updates: updates.filter(col("txn_count") >= min_length)
        ),
        "runs": TableSink(runs_table),
    }
    return StreamJob(
        single_txn_runs,
        output_dir,
        sinks,
        prepare=lambda batch: _compute_run_updates(batch, runs_table, max_gap_seconds),
    )


def _read_lookback_rows(
    batch: DataFrame,
    time_column: str,
    table: VersionedTable,
    stored_time_column: str,
    reach: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return each card's earliest time in the batch as `since`, and its stored rows from `since - reach` onwards.

    The minimum time across all cards is pushed down to the Parquet scan so that older parts are skipped.
    """
    affected_cards = materialize(
        batch.filter(col("cano").isNotNull())
        .groupBy("cano")
        .agg(F.min(time_column).alias("since"))
    )
    min_time = affected_cards.agg(F.min("since")).first()[0]
    stored = table.read(
        col(stored_time_column) >= lit(min_time).cast("bigint") - reach,
        build_bloom_filter(affected_cards, "cano"),
    )
    recent = lookup(
        Groups.of(stored, "cano", spread_by=table.key), affected_cards, how="inner"
    )
    return affected_cards, recent.filter(
        col(stored_time_column) >= col("since") - reach
    )


def _compute_gap_updates(
    batch: DataFrame, gaps_table: VersionedTable, newest_table: VersionedTable
) -> DataFrame:
    transactions = batch.withColumns(
        {"is_new": lit(True), "previous_txkey": lit(None).cast("string")}
    )
    if gaps_table.exists():
        affected_cards, recent = _read_lookback_rows(
            batch, "second", gaps_table, "second"
        )
        recent = materialize(recent)
        # The last row before `since` is the first recent row's predecessor or, with no recent rows, the card's latest.
        predecessors = recent.filter(col("previous_txkey").isNotNull()).selectExpr(
            "cano",
            "since",
            "second - difference_seconds AS second",
            "previous_txkey AS txkey",
        )
        candidates = union_all(
            [
                predecessors,
                newest_table.read(
                    screen=build_bloom_filter(affected_cards, "cano")
                ).join(affected_cards, "cano"),
            ]
        )
        boundary_rows = candidates.filter(col("second") < col("since"))
        existing_rows = recent.withColumn("is_new", lit(False))
        transactions = materialize(
            union_all([transactions, existing_rows, boundary_rows]).select(
                *transactions.columns
            )
        )

    order_columns = [col(name) for name in _FEED_ORDER]
    with_previous = add_running_aggregates(
        Groups.of(transactions, "cano"),
        order_columns,
        {"previous": MaxBefore(struct(*order_columns))},
    )
    predecessor_changed = ~col("is_new") & ~col("previous.txkey").eqNullSafe(
        col("previous_txkey")
    )
    return with_previous.filter(col("is_new") | predecessor_changed).select(
        *batch.columns,
        col("previous.txkey").alias("previous_txkey"),
        fill_missing_gap(col("second") - col("previous.second")).alias(
            "difference_seconds"
        ),
    )


def _compute_latest_per_card(
    batch: DataFrame, newest_table: VersionedTable
) -> DataFrame:
    latest = (
        batch.filter(col("cano").isNotNull())
        .groupBy("cano")
        .agg(F.max(struct(*_FEED_ORDER)).alias("latest"))
    )
    if newest_table.exists():
        stored = newest_table.read(screen=build_bloom_filter(batch, "cano")).select(
            "cano", struct(*_FEED_ORDER).alias("known")
        )
        latest = latest.join(stored, "cano", "left").filter(
            col("known").isNull() | (col("latest") > col("known"))
        )
    return latest.select("cano", "latest.*")


def _compute_run_updates(
    batch: DataFrame, runs_table: VersionedTable, max_gap_seconds: int
) -> DataFrame:
    """Return the runs that the batch creates or may affect, plus a tombstone for each stored run merged into another."""
    aggregations = [
        F.max("end_second").alias("end_second"),
        *[F.sum(name).alias(name) for name in ("txn_count", "total_amount")],
    ]
    intervals = (
        batch.groupBy(*_RUN_KEY).agg(*aggregations).withColumn("is_stored", lit(False))
    )
    if runs_table.exists():
        _, stored_runs = _read_lookback_rows(
            batch, "start_second", runs_table, "end_second", reach=max_gap_seconds
        )
        intervals = intervals.unionByName(
            stored_runs.drop("since").withColumn("is_stored", lit(True))
        )

    card_groups = Groups.of(
        materialize(intervals), "cano", spread_by=["start_second", "is_stored"]
    )
    sessionized = add_session_start(
        card_groups, "start_second", "end_second", max_gap_seconds, "run_start"
    )
    by_run = sessionized.groupBy("cano", col("run_start").alias("start_second"))
    merged = by_run.agg(*aggregations, lit(False).alias(TOMBSTONE_COLUMN))
    superseded = sessionized.filter(
        col("is_stored") & (col("start_second") != col("run_start"))
    )
    return merged.union(
        superseded.withColumn(TOMBSTONE_COLUMN, lit(True)).select(*merged.columns)
    )
