"""Card switching analysis: how cardholders shift their spending to other cards after a fraud."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cardrisk.functions.values import is_fraud
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.operators.windows import MinBefore, SumBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize


def detect_card_switches(history: DataFrame) -> DataFrame:
    """For each cardholder and defrauded card, return the card's share of the holder's non-fraud transactions
    before and after its first fraud, and the holder's most used other card afterwards.

    Running aggregates avoid a self-join on cards. In reverse chronological order, each card's count of later
    transactions never decreases, so the most used card is a running top-1. Whenever a row's card differs from the
    current top card, the lower ranked of the two is a runner-up candidate. The best such candidate is returned when
    the defrauded card itself ranks first.
    """
    daily_usage_df = materialize(_count_daily_card_usage(history))
    holder_groups = Groups.of(daily_usage_df, "chid", spread_by=["cano"])
    day = col("locdt").cast("bigint")

    rank_key = when(
        col("honest") > 0,
        struct((-col("card_after") - col("honest")).alias("negated_count"), "cano"),
    )
    running_best_df = add_running_aggregates(
        holder_groups, [-day, col("cano")], {"best_so_far": MinBefore(rank_key)}
    )
    runner_up = when(
        col("best_so_far.cano") != rank_key["cano"], greatest("best_so_far", rank_key)
    )
    after_aggs = {
        "holder_after": SumBefore(col("honest")),
        "first": MinBefore(rank_key),
        "second": MinBefore(runner_up),
    }
    ranked_df = add_running_aggregates(
        holder_groups.over(running_best_df), [-day], after_aggs, ties=True
    )
    ranked_df = add_running_aggregates(
        holder_groups,
        [day],
        {"holder_before": SumBefore(col("honest"))},
        ties=True,
        onto=ranked_df,
    )

    next_card = when(col("first.cano") != col("cano"), col("first")).otherwise(
        col("second")
    )
    return ranked_df.filter(col("locdt") == col("fraud_day")).select(
        "chid",
        "cano",
        "fraud_day",
        try_divide("card_before", "holder_before").alias("share_before"),
        try_divide("card_after", "holder_after").alias("share_after"),
        next_card["cano"].alias("next_cano"),
        zeroifnull(-next_card["negated_count"]).alias("next_count"),
    )


def _count_daily_card_usage(history: DataFrame) -> DataFrame:
    """For cardholders with a fraud, count each card's non-fraud transactions on, before and after each active day."""
    transactions_df = history.dropna(subset=["chid", "cano", "locdt"])
    victims_df = transactions_df.filter(is_fraud()).select("chid").distinct()
    running_window = Window.partitionBy("chid", "cano").orderBy("locdt")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum("honest").over(running_window)
    return (
        lookup(Groups.of(transactions_df, "chid"), victims_df, how="left_semi")
        .groupBy("chid", "cano", "locdt")
        .agg(
            count_if(~is_fraud()).alias("honest"),
            bool_or(is_fraud()).alias("defrauded"),
        )
        .withColumns(
            {
                "card_before": running_total - col("honest"),
                "card_after": F.sum("honest").over(full_window) - running_total,
                "fraud_day": F.min(when(col("defrauded"), col("locdt"))).over(
                    full_window
                ),
            }
        )
    )
