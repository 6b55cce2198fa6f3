"""Point-in-time features, computed from earlier events only to avoid leakage and training-serving skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from cardrisk.functions.clock import event_second
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import union_all
from cardrisk.operators.running_median import add_prior_median
from cardrisk.operators.windows import SumBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize
from cardrisk.sources.verdicts import verdict_changes

_CARD_COUNT_KEYS = {
    "card_mcc_count": "mcc",
    "card_merchant_count": "mchno",
    "card_city_count": "scity",
}


def compute_prior_activity(history_df: DataFrame) -> DataFrame:
    """For each transaction, compute counts and median and mean amounts over strictly earlier transactions.

    Event times are compared to the second. A feature is null if the row's event time or any of the feature's
    grouping keys is missing. Later rows never change a feature's value.
    """
    transactions_df = history_df.select(
        "txkey",
        "cano",
        "chid",
        "conam",
        *_CARD_COUNT_KEYS.values(),
        event_second().alias("second"),
    )
    card_groups, holder_groups, merchant_groups = Groups.several(
        transactions_df, [["cano"], ["chid"], ["mchno"]]
    )
    has_event_time = col("second").isNotNull()
    increment = has_event_time.cast("int")
    amount = when(has_event_time, col("conam"))

    def add_prior_sums(
        df: DataFrame, groups: Groups, **aggregates: SumBefore
    ) -> DataFrame:
        return add_running_aggregates(
            groups, [col("second")], aggregates, ties=True, onto=df
        )

    def add_card_features(subset: Groups) -> DataFrame:
        subkey_counts = {
            name: SumBefore(increment, within=(key,))
            for name, key in _CARD_COUNT_KEYS.items()
        }
        with_counts_df = add_prior_sums(
            subset.rows, subset, **subkey_counts, card_count=SumBefore(increment)
        )
        return add_prior_median(
            subset, "second", "conam", "card_median_amount", onto=with_counts_df
        )

    return (
        card_groups.apart(add_card_features)
        .transform(add_prior_sums, holder_groups, holder_count=SumBefore(increment))
        .transform(
            add_prior_sums,
            merchant_groups,
            spent=SumBefore(amount),
            purchases=SumBefore(amount.isNotNull().cast("int")),
        )
        .select(
            "txkey",
            *[
                when(has_event_time, col(name)).alias(name)
                for name in ("card_count", "holder_count", *_CARD_COUNT_KEYS)
            ],
            "card_median_amount",
            try_divide("spent", "purchases").alias("merchant_mean_amount"),
        )
    )


def count_known_frauds(history_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """For each transaction, count the confirmed frauds on its card and at its merchant as of the start of its day.

    Label changes are unioned with the transactions as +1 or -1 events, so a running sum replaces a
    range join.
    """
    transactions_df = history_df.select(
        "txkey", "cano", "mchno", col("locdt").cast("bigint").alias("day")
    )
    label_changes_df = verdict_changes(reports_df).select(
        "txkey",
        col("report_day").cast("bigint").alias("day"),
        (col("label") - coalesce("previous_label", lit(0))).alias("change"),
    )
    events_df = materialize(
        label_changes_df.filter(col("change") != 0).join(
            transactions_df.drop("day"), "txkey"
        )
    )
    timeline_df = union_all([transactions_df, events_df])

    feature_names = ("card_known_frauds", "merchant_known_frauds")
    with_counts_df = timeline_df
    for name, groups in zip(
        feature_names, Groups.several(timeline_df, [["cano"], ["mchno"]])
    ):
        with_counts_df = add_running_aggregates(
            groups,
            [col("day")],
            {name: SumBefore(col("change"))},
            ties=True,
            onto=with_counts_df,
        )
    feature_cols = [
        when(col("day").isNotNull(), col(name)).alias(name) for name in feature_names
    ]
    return with_counts_df.filter(col("change").isNull()).select("txkey", *feature_cols)
