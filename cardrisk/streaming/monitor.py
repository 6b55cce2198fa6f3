"""Daily alert rate, precision and recall, updated incrementally as scores are logged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from cardrisk.functions.metrics import (
    DECISION_THRESHOLD,
    confusion_counts,
    prediction,
    classification_metrics,
)
from cardrisk.functions.values import alias_columns, sum_or_zero
from cardrisk.sources.lookups import LookupTable
from cardrisk.sources.scratch import scratch_path
from cardrisk.sources.store import VersionedTable
from cardrisk.streaming.copies import deduplicate_stream
from cardrisk.streaming.runtime import TableSink, StreamJob, get_stream_table

# Sentinel day for scores whose transaction day is unknown.
UNKNOWN_DAY = -1


def monitor_scores(
    scores: DataFrame,
    history: DataFrame,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
) -> StreamJob:
    """Maintain the `days` table: counts, alert rate, mean score, precision and recall per transaction day.

    A stream-static join would shuffle the entire history on every micro-batch, so the transaction days are written
    once to a lookup table instead. Each micro-batch reads only the portion containing its keys and adds its counts
    to the stored counts of the affected days.
    """
    day_lookup = LookupTable.write(
        history.select("txkey", "locdt"), scratch_path(history.sparkSession), ["txkey"]
    )
    days_table = get_stream_table(scores, output_dir, "days", ["locdt"])
    sink = TableSink(
        days_table,
        lambda batch: _merge_with_stored_counts(
            _aggregate_daily_counts(batch, day_lookup.around(batch), threshold),
            days_table,
        ),
    )
    return StreamJob(deduplicate_stream(scores, "txkey"), output_dir, {"days": sink})


def _aggregate_daily_counts(
    scores: DataFrame, txn_days: DataFrame, threshold: float
) -> DataFrame:
    is_scored = col("pred").isNotNull()
    return (
        scores.join(txn_days, "txkey", "left")
        .withColumn("pred", prediction(threshold))
        .groupBy(coalesce("locdt", lit(UNKNOWN_DAY)).alias("locdt"))
        .agg(
            count_if(is_scored).alias("scored_count"),
            count_if(~is_scored).alias("unscored_count"),
            sum_or_zero("pred").alias("flagged_count"),
            sum_or_zero(when(is_scored, col("score"))).alias("score_total"),
            *confusion_counts(),
        )
        .drop("tn")
    )


def _merge_with_stored_counts(
    counts: DataFrame, days_table: VersionedTable
) -> DataFrame:
    if days_table.exists():
        stored_counts = (
            days_table.read().join(counts, "locdt", "left_semi").select(counts.columns)
        )
        counts = (
            counts.union(stored_counts)
            .groupBy("locdt")
            .agg(*[F.sum(name).alias(name) for name in counts.columns[1:]])
        )
    means = {
        "alert_rate": try_divide("flagged_count", "scored_count"),
        "mean_score": try_divide("score_total", "scored_count"),
    }
    count_columns = ["scored_count", "unscored_count", "flagged_count"]
    metric_columns = ["tp", "fp", "fn", *alias_columns(classification_metrics())]
    return counts.select(
        "locdt", *count_columns, *alias_columns(means), *metric_columns, "score_total"
    )
