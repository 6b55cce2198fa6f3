"""Streaming jobs exposed as named queries. Each processes all available input and returns its output table.

Tables and checkpoints are stored in `output_dir`, and reruns resume from there. It defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.features.profiles import PROFILE_FEATURES, HistoryProfiles
from cardrisk.modeling.model import ModelStore
from cardrisk.modeling.trees import get_session_settings
from cardrisk.sources.scratch import scratch_path
from cardrisk.sources.store import Versions
from cardrisk.sources.tables import read_history, table_path
from cardrisk.streaming import aggregates, scoring, sequences
from cardrisk.streaming.labels import label_feed
from cardrisk.streaming.landing import land_feed
from cardrisk.streaming.monitor import monitor_scores
from cardrisk.streaming.runtime import read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str = "txn_feed"
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table_name), table_name)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "stream")


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated feed transactions, both landed and quarantined, with their arrival delay."""
    job = land_feed(
        _read_table_stream(spark, data_dir), _resolve_output_dir(spark, output_dir)
    ).catch_up()
    return job.read("landed").union(job.read("quarantine"))


def stream_card_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each card's usage profile, updated incrementally as transaction batches arrive."""
    transactions = _read_table_stream(spark, data_dir, "card_txns")
    return (
        aggregates.profile_cards(transactions, _resolve_output_dir(spark, output_dir))
        .catch_up()
        .read("profiles")
    )


def stream_seconds_since_last(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the seconds since the card's previous transaction on the feed, corrected for late-arriving rows."""
    gaps = (
        sequences.track_gaps(
            _read_table_stream(spark, data_dir), _resolve_output_dir(spark, output_dir)
        )
        .catch_up()
        .read("gaps")
    )
    return gaps.select("txkey", "previous_txkey", "difference_seconds")


def stream_card_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one alert per burst of rapid transactions on a card."""
    return (
        sequences.alert_on_bursts(
            _read_table_stream(spark, data_dir), _resolve_output_dir(spark, output_dir)
        )
        .catch_up()
        .read("alerts")
    )


def stream_merchant_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each merchant's traffic in one-hour sliding windows, to detect card testing and volume spikes."""
    return (
        aggregates.aggregate_merchant_windows(
            _read_table_stream(spark, data_dir), _resolve_output_dir(spark, output_dir)
        )
        .catch_up()
        .read("windows")
    )


def stream_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the feed's transactions with the labels reported within 30 days."""
    feed = _read_table_stream(spark, data_dir)
    reports = _read_table_stream(spark, data_dir, "label_reports")
    return (
        label_feed(feed, reports, _resolve_output_dir(spark, output_dir))
        .catch_up()
        .read("labelled")
    )


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the daily alert rate, precision and recall, updated incrementally as scores are logged."""
    scores = _read_table_stream(spark, data_dir, "legacy_scores")
    history = read_history(spark, data_dir)
    return (
        monitor_scores(scores, history, _resolve_output_dir(spark, output_dir))
        .catch_up()
        .read("days")
        .drop("f1", "score_total")
    )


def stream_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each live transaction with historical features for its card, merchant, category and country."""
    job_dir = _resolve_output_dir(spark, output_dir)
    profiles_dir = f"{job_dir}/profiles"
    if Versions(spark, profiles_dir).latest() is None:
        HistoryProfiles.of(read_history(spark, data_dir)).save(profiles_dir)
    job = scoring.enrich_feed(
        _read_table_stream(spark, data_dir), profiles_dir, job_dir
    ).catch_up()
    return job.read("enriched").select("txkey", *PROFILE_FEATURES)
