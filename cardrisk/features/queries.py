"""Feature steps exposed as named queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cardrisk.features import cards, population, shares
from cardrisk.features.point_in_time import compute_prior_activity, count_known_frauds
from cardrisk.features.table import add_clock_features
from cardrisk.features.velocity import compute_velocity_features
from cardrisk.functions.clock import event_second
from cardrisk.functions.values import alias_columns
from cardrisk.operators.groups import Groups
from cardrisk.schema import FEATURE_STEPS
from cardrisk.sources.scratch import with_size_estimate
from cardrisk.sources.tables import read_history, read_table


def card_share_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's share of its cardholder's transactions up to and after day 30, and the relative change."""
    history = read_history(spark, data_dir)
    by_holder, by_holder_card = Groups.several(history, [["chid"], ["chid", "cano"]])
    features_df = shares.add_card_shares(
        history, by_holder_card, shares.compute_card_shares(by_holder)
    )
    return features_df.select("txkey", *FEATURE_STEPS["card_share_features"])


def usage_cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card usage features: days since the previous transaction, active span and days per transaction."""
    features_df = cards.compute_usage_features(
        Groups.of(read_history(spark, data_dir), "cano")
    )
    return features_df.select("txkey", *FEATURE_STEPS["usage_cycle_features"])


def amount_spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median absolute deviation (MAD) of each card's amounts, and each amount minus that MAD."""
    history = read_history(spark, data_dir)
    features_df = cards.add_amount_spread(history, Groups.of(history, "cano"))
    return features_df.select("txkey", *FEATURE_STEPS["amount_spread_features"])


def seconds_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the card's previous transaction. Very short gaps can indicate fraud."""
    history = read_history(spark, data_dir)
    return cards.add_time_gaps(history, Groups.of(history, "cano")).select(
        "txkey", "difference_seconds"
    )


def card_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the seconds between each card's transactions."""
    history = read_history(spark, data_dir).filter(col("cano").isNotNull())
    gaps_df = cards.add_time_gaps(history, Groups.of(history, "cano"))
    stats_df = gaps_df.groupBy("cano").agg(
        count(event_second()).alias("timed_count"),
        *alias_columns(cards.gap_aggregates())
    )
    return cards.finalize_interval_stats(stats_df)


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's difference from its category median, and the card's cumulative usage of that category."""
    return _compute_spending_features(read_history(spark, data_dir), "mcc").select(
        "txkey", *FEATURE_STEPS["category_features"]
    )


def merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's difference from its merchant median, and the card's cumulative usage of that merchant."""
    return _compute_spending_features(read_history(spark, data_dir), "mchno").select(
        "txkey", *FEATURE_STEPS["merchant_features"]
    )


def _compute_spending_features(history: DataFrame, key: str) -> DataFrame:
    by_card, by_key = Groups.several(history, [["cano"], [key]])
    medians = with_size_estimate(population.compute_median_amounts(by_key))
    return population.add_median_distance(
        cards.compute_usage_features(by_card, key), by_key, medians
    )


def place_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the card's familiarity with each transaction's city and country, from 0 to 100."""

    def add_location_counts(card_groups: Groups) -> DataFrame:
        return cards.add_place_counts(card_groups.gathered(), card_groups)

    history = read_history(spark, data_dir).select("txkey", "cano", "scity", "stocn")
    bounds = population.place_bounds(population.count_by_location(history))
    scored_df = population.add_place_scores(
        Groups.of(history, "cano").apart(add_location_counts), bounds
    )
    return scored_df.select(
        "txkey", "city_count", "country_count", *FEATURE_STEPS["place_scores"]
    )


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock time as a zero-padded string, hour and seconds since midnight, with a validity flag."""
    features_df = add_clock_features(read_history(spark, data_dir))
    return features_df.select(
        "txkey", "clock_ok", "loctm", *FEATURE_STEPS["clock_features"]
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card, cardholder and merchant features from prior transactions only."""
    return compute_prior_activity(read_history(spark, data_dir))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's transaction count, spend and distinct merchants over trailing 1-hour and 24-hour windows."""
    return compute_velocity_features(read_history(spark, data_dir))


def known_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the confirmed frauds for each transaction's card and merchant, as of the transaction day."""
    return count_known_frauds(
        read_history(spark, data_dir), read_table(spark, data_dir, "label_reports")
    )
