"""Card-level anomaly detection: transaction bursts, location changes, and amount and time-gap outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log1p,
    nullif,
    stddev_samp,
    struct,
    try_divide,
)

from cardrisk.features.cards import add_time_gaps
from cardrisk.functions.clock import event_second, input_order
from cardrisk.functions.values import NO_GAP_SENTINEL, is_fraud, sum_or_zero
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup, union_all
from cardrisk.operators.medians import group_medians
from cardrisk.operators.runs import add_session_start
from cardrisk.operators.windows import (
    MaxBefore,
    SumBefore,
    add_running_aggregates,
    add_group_aggregates,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import with_size_estimate

# A burst is a session of at least MIN_BURST_LENGTH transactions with every gap below MAX_BURST_GAP_SECONDS.
MIN_BURST_LENGTH = 3
MAX_BURST_GAP_SECONDS = 600

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin).
_MAD_TO_SIGMA = 0.6745
AMOUNT_Z_THRESHOLD = 3.5

GAP_Z_THRESHOLD = 2.5


def get_timed_card_transactions(transactions: DataFrame) -> DataFrame:
    """Add the event time as `second` and drop rows with a null card or event time."""
    return transactions.withColumn("second", event_second()).dropna(
        subset=["cano", "second"]
    )


def detect_bursts(
    history: DataFrame,
    max_gap_seconds: int = MAX_BURST_GAP_SECONDS,
    min_length: int = MIN_BURST_LENGTH,
) -> DataFrame:
    """Return one row per burst of rapid transactions on a card, the main indicator of a stolen card."""
    card_groups = Groups.of(get_timed_card_transactions(history), "cano")
    return (
        add_session_start(
            card_groups, "second", "second", max_gap_seconds, "start_second"
        )
        .groupBy("cano", "start_second")
        .agg(
            F.max("second").alias("end_second"),
            count("*").alias("txn_count"),
            count_distinct("mchno").alias("merchant_count"),
            count_if(is_fraud()).alias("fraud_count"),
            sum_or_zero("conam").alias("total_amount"),
        )
        .filter(col("txn_count") >= min_length)
    )


def detect_location_changes(history: DataFrame) -> DataFrame:
    """Return transactions where a card changes city or country, flagging locations that are new for the card."""
    order_cols = [col("second"), *input_order()]
    running_aggs = {
        "previous": MaxBefore(struct(*order_cols, "stocn", "scity")),
        "country_visits": SumBefore(lit(1), within=("stocn",)),
        "place_visits": SumBefore(lit(1), within=("stocn", "scity")),
    }
    card_groups = Groups.of(
        get_timed_card_transactions(history).dropna(subset=["stocn", "scity"]), "cano"
    )
    return (
        add_running_aggregates(card_groups, order_cols, running_aggs)
        .filter(
            (col("previous.stocn") != col("stocn"))
            | (col("previous.scity") != col("scity"))
        )
        .select(
            "txkey",
            "cano",
            col("previous.stocn").alias("from_stocn"),
            col("previous.scity").alias("from_scity"),
            "stocn",
            "scity",
            (col("second") - col("previous.second")).alias("gap_seconds"),
            (col("place_visits") == 0).alias("new_place"),
            (col("country_visits") == 0).alias("new_country"),
        )
    )


def detect_amount_outliers(
    history: DataFrame, threshold: float = AMOUNT_Z_THRESHOLD, min_count: int = 5
) -> DataFrame:
    """Return amount outliers per card, merchant and category, using the modified z-score (median and MAD)."""
    amounts_df = history.filter(col("conam").isNotNull())

    def compute_z_scores(groups: Groups) -> DataFrame:
        stats_df = group_medians(groups, "conam", with_mad=True)
        baseline_df = with_size_estimate(
            stats_df.filter((col("value_count") >= min_count) & (col("mad") > 0))
        )
        return lookup(groups, baseline_df, how="inner").select(
            "txkey",
            lit(groups.keys[0]).alias("dimension"),
            "conam",
            col("median").alias("group_median"),
            col("mad").alias("group_mad"),
            (_MAD_TO_SIGMA * (col("conam") - col("median")) / col("mad")).alias(
                "robust_z"
            ),
        )

    dimensions = Groups.several(amounts_df, [["cano"], ["mchno"], ["mcc"]])
    scored_dfs = run_concurrently(
        history.sparkSession,
        [lambda groups=groups: compute_z_scores(groups) for groups in dimensions],
    )
    return union_all(scored_dfs).filter(F.abs("robust_z") > threshold)


def detect_gap_outliers(
    history: DataFrame, threshold: float = GAP_Z_THRESHOLD
) -> DataFrame:
    """Return time-gap outliers per card. Gaps are log-transformed so that unusually short ones are detected too.

    A card whose gaps are all equal is never flagged, even if floating-point error from merging partial aggregates
    gives it a slightly nonzero standard deviation.
    """
    gap = nullif("difference_seconds", lit(NO_GAP_SENTINEL))
    log_gap = log1p(gap)
    gap_aggs = {
        "gap_count": count(log_gap),
        "mean": avg(log_gap),
        "deviation": stddev_samp(log_gap),
    }
    gap_aggs |= {"shortest": F.min(gap), "longest": F.max(gap)}
    transactions_df = get_timed_card_transactions(history).select(
        "cano", "locdt", "loctm", *input_order()
    )
    stats_df = Groups.of(transactions_df, "cano").apart(
        lambda part: add_group_aggregates(
            part.over(add_time_gaps(part.rows, part)), gap_aggs
        )
    )
    gap_z = try_divide(log_gap - col("mean"), col("deviation"))
    outliers_df = stats_df.withColumn("gap_z", gap_z).filter(
        expr("shortest < longest") & (F.abs("gap_z") > threshold)
    )
    return outliers_df.select(
        "txkey",
        "cano",
        col("difference_seconds").alias("gap_seconds"),
        "gap_count",
        "gap_z",
    )
