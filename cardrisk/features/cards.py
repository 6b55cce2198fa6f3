"""Features that depend only on the transactions of the same card.

Each step takes the rows to extend and their grouping by `cano`, so that all steps share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    stddev_samp,
    try_subtract,
    when,
)

from cardrisk.functions.clock import day_order, event_second, sortable_day, time_order
from cardrisk.functions.values import (
    NO_GAP_SENTINEL,
    alias_columns,
    fill_missing_gap,
    quoted,
)
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_by_subkeys
from cardrisk.operators.medians import add_mad
from cardrisk.operators.windows import (
    MaxBefore,
    SumBefore,
    add_running_aggregates,
    add_group_aggregates,
)

# The only transaction columns that any feature depends on.
REQUIRED_COLUMNS = (
    "txkey",
    "chid",
    "cano",
    "locdt",
    "loctm",
    "conam",
    "mcc",
    "mchno",
    "scity",
    "stocn",
    "batch",
    "seq",
)


def day_span(first_day: Column, last_day: Column) -> Column:
    """Return the number of days from `first_day` to `last_day`, inclusive."""
    return last_day.cast("bigint") - first_day + 1


def compute_card_totals(transactions_df: DataFrame) -> DataFrame:
    """Return one row per card with the same features as `add_card_totals`."""
    return _add_active_span(
        transactions_df.filter(col("cano").isNotNull())
        .groupBy("cano")
        .agg(*alias_columns(_total_aggregates()))
    )


def add_card_totals(rows: DataFrame, cards: Groups) -> DataFrame:
    """Add the card's transaction count and active date range.

    Despite its name, `average_use_frequency` is a period: days per transaction.
    """
    return _add_active_span(add_group_aggregates(cards, _total_aggregates(), onto=rows))


def add_day_sequence(
    rows: DataFrame, cards: Groups, habits: Sequence[str] = ()
) -> DataFrame:
    """Add lag and running count features over the card's transactions, ordered by day.

    These are the previous transaction's day, the days since then (-1 if there is none) and, for each column in
    `habits` (`mcc` or `mchno`), the card's running transaction count for that category or merchant.
    """
    prev_date_col = "previous_transaction_date"
    running_counts = {
        f"{key}_count_per_cano": SumBefore(lit(1), within=(key,)) for key in habits
    }
    return (
        add_running_aggregates(
            cards,
            day_order(),
            {prev_date_col: MaxBefore(sortable_day()), **running_counts},
            onto=rows,
        )
        .withColumns(
            {
                prev_date_col: col(prev_date_col).try_cast("int"),
                **{name: col(name) + 1 for name in running_counts},
            }
        )
        .withColumn(
            "days_since_last_transaction",
            fill_missing_gap(try_subtract("locdt", prev_date_col)),
        )
    )


def add_usage(rows: DataFrame, cards: Groups, habits: Sequence[str] = ()) -> DataFrame:
    """Apply `add_day_sequence` and `add_card_totals`, and add each running count as a fraction of the card's total."""
    ratios = {
        f"{key}_freq_ratio": expr(f"{key}_count_per_cano / total_transactions")
        for key in habits
    }
    return add_card_totals(add_day_sequence(rows, cards, habits), cards).withColumns(
        ratios
    )


def compute_usage_features(cards: Groups, *habits: str) -> DataFrame:
    """Compute only the `add_usage` features, alongside each transaction's key and amount."""
    projected_groups = cards.over(
        cards.rows.select("txkey", "cano", "conam", "locdt", "batch", "seq", *habits)
    )
    return projected_groups.apart(lambda subset: add_usage(subset.rows, subset, habits))


def add_time_gaps(rows: DataFrame, cards: Groups) -> DataFrame:
    """Add the seconds since the card's previous transaction in event time order, or -1 if there is none.

    Rows without a time sort first and have a null event time, so they neither start nor end a gap.
    """
    gap_col = "difference_seconds"
    with_previous_df = add_running_aggregates(
        cards, time_order(), {gap_col: MaxBefore(event_second())}, onto=rows
    )
    return with_previous_df.withColumn(
        gap_col, fill_missing_gap(event_second() - col(gap_col))
    )


def gap_aggregates() -> dict[str, Column]:
    """Return the mean, sample standard deviation, min and max of non-sentinel gaps, for `finalize_interval_stats`."""
    gap = when(col("difference_seconds") != NO_GAP_SENTINEL, col("difference_seconds"))
    min_max_aggs = {"_shortest": F.min(gap), "_longest": F.max(gap)}
    return {"avg_interval": avg(gap), "std_interval": stddev_samp(gap), **min_max_aggs}


def finalize_interval_stats(rows: DataFrame) -> DataFrame:
    """Set the mean and standard deviation to -1 for cards with no gaps.

    The standard deviation stays null for a single gap. If all gaps are equal it is forced to exactly 0, because
    merging the partial aggregates of a high-volume card can introduce floating-point error.
    """
    has_no_gaps = col("cano").isNotNull() & col("avg_interval").isNull()
    stats = {
        "avg_interval": col("avg_interval"),
        "std_interval": expr("std_interval * int(_shortest < _longest)"),
    }
    final_stats = {
        name: when(has_no_gaps, NO_GAP_SENTINEL).otherwise(value)
        for name, value in stats.items()
    }
    return rows.withColumns(final_stats).drop("_shortest", "_longest")


def add_interval_stats(rows: DataFrame, cards: Groups) -> DataFrame:
    """Add the mean and standard deviation of the card's transaction gaps. `rows` must come from `add_time_gaps`."""
    return finalize_interval_stats(
        add_group_aggregates(cards.over(rows), gap_aggregates())
    )


def add_amount_spread(rows: DataFrame, cards: Groups) -> DataFrame:
    """Add the median absolute deviation (MAD) of the card's amounts, and the amount minus the MAD (not the median)."""
    with_mad_df = add_mad(cards, "conam", "mad_conam", onto=rows)
    return with_mad_df.withColumn(
        "conam_diff_from_mad", col("conam") - col("mad_conam")
    )


def add_place_counts(rows: DataFrame, cards: Groups) -> DataFrame:
    """Add the card's transaction counts for each row's city and country, over its full history."""
    city_groups, country_groups = cards.subdivided(["scity"], ["stocn"])
    with_city_count_df = add_group_aggregates(
        city_groups, {"city_count": count("*")}, onto=rows
    )
    return add_group_aggregates(
        country_groups, {"country_count": count("*")}, onto=with_city_count_df
    )


def compute_card_features(
    cards: Groups, lookups: Sequence[tuple[DataFrame, Sequence[str]]] = ()
) -> DataFrame:
    """Return the grouped rows with all the features in this module.

    `lookups` holds (table, join keys other than `cano`) pairs, which are joined within the same shuffle.
    """
    cards = cards.finely_cut()

    def add_features(subset: Groups) -> DataFrame:
        subset_lookups = [
            (lookup_df.filter(cards.is_heavy == subset.only_heavy), join_keys)
            for lookup_df, join_keys in lookups
        ]
        return (
            lookup_by_subkeys(subset, subset_lookups)
            .transform(add_time_gaps, subset)
            .transform(add_interval_stats, subset)
            .transform(add_amount_spread, subset)
            .transform(add_place_counts, subset)
            .transform(add_usage, subset, ["mcc", "mchno"])
        )

    # Pack the passthrough columns into one struct, which each window copies as a block instead of field by field.
    passthrough_sql = ", ".join(
        quoted(name) for name in cards.rows.columns if name not in REQUIRED_COLUMNS
    )
    packed_groups = cards.over(
        cards.rows.selectExpr(
            *REQUIRED_COLUMNS, f"struct({passthrough_sql}) AS _others"
        )
    )
    return packed_groups.apart(add_features).select("*", "_others.*").drop("_others")


def _total_aggregates() -> dict[str, Column]:
    return {
        "total_transactions": count("*"),
        "first_use_date": F.min("locdt"),
        "last_use_date": F.max("locdt"),
    }


def _add_active_span(totals_df: DataFrame) -> DataFrame:
    days_active = day_span(col("first_use_date"), col("last_use_date"))
    return totals_df.withColumns(
        {
            "days_active": days_active.try_cast("int"),
            "average_use_frequency": days_active / col("total_transactions"),
        }
    )
