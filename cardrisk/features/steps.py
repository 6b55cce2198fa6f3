"""Individual features exposed as named queries, each at its own grain (transaction, card, merchant, etc.)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from cardrisk.features import cards, population, shares
from cardrisk.functions import clock
from cardrisk.functions.values import alias_columns
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.operators.medians import group_medians
from cardrisk.operators.windows import SumBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize, with_size_estimate
from cardrisk.sources.tables import read_history

_BEFORE = "card_transaction_ratio_before_30"
_AFTER = "card_transaction_ratio_after_30"


def _group_history_by(spark: SparkSession, data_dir: str, key: str) -> Groups:
    return Groups.of(read_history(spark, data_dir), key)


def _load_card_shares(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        shares.compute_card_shares(_group_history_by(spark, data_dir, "chid"))
        .select("chid", "cano", *columns)
        .dropna()
    )


def _load_card_totals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cards.compute_card_totals(read_history(spark, data_dir)).select(
        "cano", *columns
    )


def _number_card_transactions(by_card: Groups, order_by: list[Column]) -> DataFrame:
    counts_df = add_running_aggregates(
        by_card, order_by, {"earlier": SumBefore(lit(1))}
    )
    return counts_df.filter(by_card.has_key).select(
        "cano", (col("earlier") + 1).alias("position"), "txkey"
    )


def filter_period(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = shares.CUTOFF_DAY,
    later: bool = False,
) -> DataFrame:
    """Return the transactions on or before the card share cutoff day, or after it if `later` is set."""
    is_early = shares.is_on_or_before_cutoff(cutoff_day)
    return read_history(spark, data_dir).filter(~is_early if later else is_early)


def card_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per cardholder and card."""
    return _load_card_shares(spark, data_dir, "card_transaction_count")


def customer_total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per cardholder, including those with a null card."""
    by_holder = (
        read_history(spark, data_dir).filter(col("chid").isNotNull()).groupBy("chid")
    )
    return by_holder.agg(count("*").alias("customer_total_transactions"))


def card_share_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's share of its cardholder's transactions up to day 30, for cards used in that period."""
    return _load_card_shares(spark, data_dir, _BEFORE)


def card_share_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's share of its cardholder's transactions after day 30, for cards used in that period."""
    return _load_card_shares(spark, data_dir, _AFTER)


def join_period_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares before and after the cutoff for cards used in both periods."""
    return _load_card_shares(spark, data_dir, _BEFORE, _AFTER)


def card_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative change in share for cards used in both periods."""
    return _load_card_shares(spark, data_dir, "ratio_change")


def card_total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per card, regardless of cardholder."""
    return _load_card_totals(spark, data_dir, "total_transactions")


def card_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's first and last transaction day and the number of days they span."""
    return _load_card_totals(
        spark, data_dir, "first_use_date", "last_use_date", "days_active"
    )


def average_use_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's active days per transaction."""
    return _load_card_totals(spark, data_dir, "average_use_frequency")


def order_by_card_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's transactions by day, breaking ties by input order."""
    return _number_card_transactions(
        _group_history_by(spark, data_dir, "cano"), clock.day_order()
    )


def order_by_card_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's transactions by event time, excluding those without one."""
    timed_df = read_history(spark, data_dir).filter(clock.event_second().isNotNull())
    return _number_card_transactions(Groups.of(timed_df, "cano"), clock.time_order())


def days_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the card's previous transaction and the days elapsed since then."""
    by_card = _group_history_by(spark, data_dir, "cano")
    gaps_df = cards.add_day_sequence(by_card.rows, by_card)
    return gaps_df.select(
        "txkey", "previous_transaction_date", "days_since_last_transaction"
    )


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and seconds since the card's previous transaction, with missing gaps filled with -1."""
    by_card = _group_history_by(spark, data_dir, "cano")
    gaps_df = by_card.rows.transform(cards.add_day_sequence, by_card).transform(
        cards.add_time_gaps, by_card
    )
    return gaps_df.select("txkey", "days_since_last_transaction", "difference_seconds")


def card_amount_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median absolute deviation of amounts for each card with at least one amount."""
    mad_df = group_medians(
        _group_history_by(spark, data_dir, "cano"), "conam", with_mad=True
    )
    return mad_df.select("cano", col("mad").alias("mad_conam"))


def amount_minus_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the card's median absolute deviation from each amount."""
    by_card = _group_history_by(spark, data_dir, "cano")
    return cards.add_amount_spread(by_card.rows, by_card).select(
        "txkey", "conam", "conam_diff_from_mad"
    )


def mcc_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount per category."""
    return population.compute_median_amounts(_group_history_by(spark, data_dir, "mcc"))


def merchant_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount per merchant."""
    return population.compute_median_amounts(
        _group_history_by(spark, data_dir, "mchno")
    )


def amount_minus_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's signed difference from its category median and its merchant median."""
    df = read_history(spark, data_dir)
    for groups in Groups.several(df, [["mcc"], ["mchno"]]):
        df = population.add_median_distance(
            df, groups, with_size_estimate(population.compute_median_amounts(groups))
        )
    return df.select("txkey", "conam_diff_mcc", "conam_diff_mchno")


def attach_group_stats(
    spark: SparkSession, data_dir: str, key: str = "mchno"
) -> DataFrame:
    """Join the row count and mean amount per `key` (merchant by default) onto each transaction."""
    groups = _group_history_by(spark, data_dir, key)
    aggregates = {"group_count": count("*"), "group_mean_amount": avg("conam")}
    return lookup(
        groups,
        with_size_estimate(groups.rows.groupBy(key).agg(*alias_columns(aggregates))),
    ).select("txkey", key, *aggregates)


def mcc_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running transaction count per card and category."""
    return cards.compute_usage_features(
        _group_history_by(spark, data_dir, "cano"), "mcc"
    ).select("txkey", "mcc_count_per_cano")


def mcc_freq_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count per card and category as a fraction of the card's total transactions."""
    return cards.compute_usage_features(
        _group_history_by(spark, data_dir, "cano"), "mcc"
    ).select("txkey", "mcc_freq_ratio")


def merchant_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running transaction count per card and merchant."""
    return cards.compute_usage_features(
        _group_history_by(spark, data_dir, "cano"), "mchno"
    ).select("txkey", "mchno_count_per_cano")


def merchant_freq_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count per card and merchant as a fraction of the card's total transactions."""
    return cards.compute_usage_features(
        _group_history_by(spark, data_dir, "cano"), "mchno"
    ).select("txkey", "mchno_freq_ratio")


def card_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's transactions per city and per country."""
    return population.count_by_location(read_history(spark, data_dir))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `card_location_counts` with a score from 0 to 100, min-max scaled separately for cities and countries."""
    return population.scale_location_counts(
        materialize(card_location_counts(spark, data_dir))
    )


def _load_familiarity_scores(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    counts = materialize(
        card_location_counts(spark, data_dir).filter(col("kind") == kind)
    )
    scores = population.scale_location_counts(counts).select("cano", "place", "score")
    return scores.toDF("cano", population.LOCATION_COLUMNS[kind], f"{kind}_score")


def city_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the familiarity score per card and city."""
    return _load_familiarity_scores(spark, data_dir, "city")


def country_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the familiarity score per card and country."""
    return _load_familiarity_scores(spark, data_dir, "country")


def parse_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's time into hour, minute and second. Missing or invalid times yield nulls."""
    seconds = clock.seconds_of_day()
    time_parts = {
        "hour": clock.hour_of_day(),
        "minute": (seconds / 60).cast("int") % 60,
        "second": seconds % 60,
    }
    return read_history(spark, data_dir).select("txkey", *alias_columns(time_parts))


def seconds_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's time as seconds since midnight."""
    return read_history(spark, data_dir).select(
        "txkey", clock.seconds_of_day().alias("loctm_seconds")
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's hour of day."""
    return read_history(spark, data_dir).select(
        "txkey", clock.hour_of_day().alias("hour")
    )


def format_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each transaction's time as a zero-padded HHMMSS string."""
    return read_history(spark, data_dir).select(
        "txkey", clock.format_clock().alias("loctm")
    )
