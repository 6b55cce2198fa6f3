"""Merchant risk profiles and common point of purchase (CPP) analysis to locate likely card data leaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from cardrisk.functions.clock import hour_of_day
from cardrisk.functions.values import is_fraud, is_labelled, sum_or_zero
from cardrisk.operators.groups import Groups
from cardrisk.operators.medians import group_medians
from cardrisk.operators.windows import add_group_aggregates

# Night-time runs from midnight up to this hour (exclusive).
NIGHT_END_HOUR = 6

# A card counts as exposed at a merchant if it was used there at most this many days before its first fraud.
EXPOSURE_DAYS = 14


def build_merchant_profiles(history: DataFrame) -> DataFrame:
    """Compute each merchant's volume, card count, main category, median amount, night-time share and fraud metrics."""
    transactions_df = history.filter(col("mchno").isNotNull())
    additive_aggs = {
        "txn_count": count("*"),
        "clocked_count": count(hour_of_day()),
        "night_count": count_if(hour_of_day() < NIGHT_END_HOUR),
        "labelled_count": count_if(is_labelled()),
        "fraud_count": count_if(is_fraud()),
        "fraud_amount": sum_or_zero(when(is_fraud(), col("conam"))),
    }
    top_category = F.min(when(col("mcc").isNotNull(), struct(-col("txn_count"), "mcc")))
    totals_df = (
        transactions_df.groupBy("mchno", "mcc")
        .agg(*[agg.alias(name) for name, agg in additive_aggs.items()])
        .groupBy("mchno")
        .agg(
            top_category["mcc"].alias("main_mcc"),
            *[F.sum(name).alias(name) for name in additive_aggs]
        )
    )
    card_counts_df = transactions_df.groupBy("mchno").agg(
        count_distinct("cano").alias("card_count")
    )
    medians_df = group_medians(Groups.of(transactions_df, "mchno"), "conam")
    return (
        totals_df.join(card_counts_df, "mchno")
        .join(medians_df, "mchno", "left")
        .select(
            "mchno",
            "txn_count",
            "card_count",
            "main_mcc",
            col("median").alias("median_amount"),
            try_divide("night_count", "clocked_count").alias("night_share"),
            "labelled_count",
            "fraud_count",
            try_divide("fraud_count", "labelled_count").alias("fraud_rate"),
            "fraud_amount",
        )
    )


def find_common_purchase_points(
    history: DataFrame, exposure_days: int = EXPOSURE_DAYS, min_exposed_cards: int = 2
) -> DataFrame:
    """Return merchants where multiple cards were used shortly before their first fraud.

    `lift` is the share of a merchant's cards that were exposed, divided by the share of all cards that were defrauded.
    """
    transactions_df = history.dropna(subset=["cano", "locdt"])
    victim_share = (
        transactions_df.groupBy("cano")
        .agg(F.max(is_fraud().cast("int")).alias("victim"))
        .agg(avg("victim"))
        .scalar()
    )

    first_fraud_day = F.min(when(is_fraud(), col("locdt").cast("bigint")))
    exposure_day = when(
        (col("fraud_day") - col("locdt")).between(1, exposure_days), col("locdt")
    )
    exposed_share = col("exposed_count") / col("card_count")
    return (
        add_group_aggregates(
            Groups.of(transactions_df, "cano"), {"fraud_day": first_fraud_day}
        )
        .filter(col("mchno").isNotNull())
        .groupBy("cano", "mchno")
        .agg(
            F.min(exposure_day).alias("first_day"),
            F.max(exposure_day).alias("last_day"),
        )
        .groupBy("mchno")
        .agg(
            count("first_day").alias("exposed_count"),
            count("*").alias("card_count"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .filter(col("exposed_count") >= min_exposed_cards)
        .select(
            "mchno",
            "exposed_count",
            "card_count",
            exposed_share.alias("exposed_share"),
            try_divide(exposed_share, victim_share).alias("lift"),
            "first_day",
            "last_day",
        )
    )
