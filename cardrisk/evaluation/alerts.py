"""Alert metrics at a fixed threshold: by segment, over time as labels arrive, and per card."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, struct, when

from cardrisk.functions.clock import event_second, hour_of_day
from cardrisk.functions.metrics import (
    DECISION_THRESHOLD,
    confusion_counts,
    prediction,
    classification_metrics,
)
from cardrisk.functions.values import category_sql, is_fraud, alias_columns, sum_or_zero
from cardrisk.operators.groups import Groups
from cardrisk.operators.reshape import stack
from cardrisk.operators.windows import (
    SumBefore,
    add_running_aggregates,
    add_group_aggregates,
)
from cardrisk.sources.verdicts import verdict_changes

# Number of cards the analysts can review per day.
REVIEW_QUEUE_SIZE = 20

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def compute_classification_metrics(
    scores_df: DataFrame, *group_cols: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for labelled scores, flagging those above the threshold."""
    predictions_df = scores_df.withColumn("pred", prediction(threshold))
    return (
        predictions_df.groupBy(*group_cols)
        .agg(*confusion_counts())
        .withColumns(classification_metrics())
    )


def compute_segment_metrics(
    scores_df: DataFrame, history_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute classification metrics for each day, hour, category, country, channel and merchant."""
    segment_exprs = {
        name: category_sql(name)
        for name in ("locdt", "hour", "mcc", "stocn", "ecfg", "mchno")
    }
    joined_df = scores_df.join(history_df.drop("label"), "txkey").withColumn(
        "hour", hour_of_day()
    )
    unpivoted_df = stack(
        joined_df, segment_exprs, "dimension", "segment", "label", "score"
    )
    return compute_classification_metrics(
        unpivoted_df, "dimension", "segment", threshold=threshold
    )


def compute_late_label_metrics(
    scores_df: DataFrame, reports_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute cumulative confusion counts and metrics at the end of each day on which labels for these scores arrived.

    Each label update increments one confusion matrix cell and decrements the cell of the previous label, if any.
    """
    predictions_df = scores_df.select("txkey", prediction(threshold).alias("pred"))
    cell_updates = zip(
        _CONFUSION_COLUMNS, confusion_counts(), confusion_counts(label="previous_label")
    )
    daily_deltas_df = (
        verdict_changes(reports_df)
        .join(predictions_df, "txkey")
        .groupBy("report_day")
        .agg(*[(added - removed).alias(cell) for cell, added, removed in cell_updates])
    )
    global_group = Groups.whole(daily_deltas_df, spread_by=["report_day"])
    running_df = add_running_aggregates(
        global_group,
        [col("report_day")],
        {f"earlier_{cell}": SumBefore(col(cell)) for cell in _CONFUSION_COLUMNS},
    )
    cumulative_counts = {
        cell: col(f"earlier_{cell}") + col(cell) for cell in _CONFUSION_COLUMNS
    }
    pending_count = predictions_df.count() - sum(cumulative_counts.values())
    return running_df.select(
        "report_day", *alias_columns(cumulative_counts), pending_count.alias("pending")
    ).withColumns(classification_metrics())


def build_review_queue(
    scores_df: DataFrame,
    history_df: DataFrame,
    queue_size: int = REVIEW_QUEUE_SIZE,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return each day's highest-risk cards with their top-scoring transaction.

    Spark applies the rank limit within each partition before the shuffle, so no task receives a full day's rows.
    """
    top_transaction = F.min(struct(-col("score"), "txkey"))
    card_days_df = (
        history_df.dropna(subset=["cano", "locdt"])
        .join(scores_df.select("txkey", "score"), "txkey")
        .groupBy("locdt", "cano")
        .agg(
            top_transaction["txkey"].alias("top_txkey"),
            F.max("score").alias("top_score"),
            count("*").alias("scored_count"),
            sum_or_zero(when(col("score") > threshold, col("conam"))).alias(
                "flagged_amount"
            ),
        )
    )
    position = row_number().over(
        Window.partitionBy("locdt").orderBy(desc("top_score"), "cano")
    )
    ranked_df = card_days_df.select(
        "locdt", position.alias("position"), *card_days_df.columns[1:]
    )
    return ranked_df.filter(col("position") <= queue_size)


def compute_detection_delays(
    scores_df: DataFrame, history_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the time elapsed and amount lost before the first true positive alert for each defrauded card."""
    frauds_df = (
        history_df.filter(is_fraud())
        .withColumn("second", event_second())
        .dropna(subset=["cano", "second"])
    )
    card_groups = Groups.of(frauds_df, "cano").over(
        frauds_df.join(scores_df.select("txkey", "score"), "txkey")
    )
    sort_key = struct("second", "batch", "seq", "txkey")
    with_alert_df = add_group_aggregates(
        card_groups, {"alert": F.min(when(col("score") > threshold, sort_key))}
    )
    is_missed = col("alert").isNull() | (sort_key < col("alert"))
    return with_alert_df.groupBy("cano").agg(
        count("*").alias("fraud_count"),
        F.min("alert.txkey").alias("alert_txkey"),
        (F.min("alert.second") - F.min("second")).alias("delay_seconds"),
        count_if(is_missed).alias("missed_count"),
        sum_or_zero(when(is_missed, col("conam"))).alias("missed_amount"),
        sum_or_zero(when(~is_missed, col("conam"))).alias("stopped_amount"),
    )
