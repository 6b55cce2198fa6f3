"""Each card's share of its cardholder's transactions, and the change in that share between two periods.

Cardholders switch to another card after one is compromised, so a sharp change in share is a fraud signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.operators.windows import add_group_aggregates
from cardrisk.schema import FEATURE_STEPS

# Last day index (inclusive) of the earlier period. The later period is open-ended.
CUTOFF_DAY = 30

SHARE_FEATURES = FEATURE_STEPS["card_share_features"]


def is_on_or_before_cutoff(cutoff_day: int = CUTOFF_DAY) -> Column:
    """Return whether the row is in the earlier period. A null day yields null and belongs to neither period."""
    return col("locdt") <= cutoff_day


def compute_card_shares(
    by_holder: Groups, *extra_aggregates: Column, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Compute the share features per cardholder and card from transactions grouped by `chid`.

    Rows with a null `cano` count toward the cardholder's totals. They form their own output row, in which the
    cardholder total is the only non-null feature. A share is null, not 0, for a period in which the card is unused.
    """
    is_early = is_on_or_before_cutoff(cutoff_day)
    card_counts = (
        by_holder.rows.filter(by_holder.has_key)
        .groupBy("chid", "cano")
        .agg(
            count("*").alias("_all"),
            count_if(is_early).alias("_early"),
            count_if(~is_early).alias("_late"),
            *extra_aggregates,
        )
    )
    holder_totals = {
        f"_holder{count_col}": F.sum(count_col)
        for count_col in ("_all", "_early", "_late")
    }
    has_card = col("cano").isNotNull()
    share_before, share_after = (
        when(
            has_card & (col(count_col) > 0),
            try_divide(count_col, f"_holder{count_col}"),
        )
        for count_col in ("_early", "_late")
    )
    return (
        add_group_aggregates(
            by_holder.over(card_counts, spread_by=["cano"]), holder_totals
        )
        .withColumns(
            {
                "card_transaction_count": when(has_card, col("_all")),
                "customer_total_transactions": col("_holder_all"),
                "card_transaction_ratio_before_30": share_before,
                "card_transaction_ratio_after_30": share_after,
                "ratio_change": (share_after - share_before) / share_before,
            }
        )
        .drop("_all", "_early", "_late", *holder_totals)
    )


def select_share_features(shares: DataFrame) -> DataFrame:
    """Select the keys and share features from the output of `compute_card_shares`, dropping extra aggregates."""
    return shares.select("chid", "cano", *SHARE_FEATURES)


def add_card_shares(
    rows: DataFrame, by_holder_card: Groups, shares: DataFrame
) -> DataFrame:
    """Join the output of `compute_card_shares` onto `rows`. `by_holder_card` groups the rows by `chid` and `cano`."""
    return lookup(
        by_holder_card, select_share_features(shares), onto=rows, match_nulls=True
    )
