"""Threshold backtesting and approximate threshold tuning."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, percentile_approx, when

from cardrisk.evaluation.curves import (
    find_best_thresholds,
    compute_operating_points,
    count_labels_by_score,
)
from cardrisk.functions.metrics import classification_metrics
from cardrisk.functions.values import is_fraud, sum_or_zero
from cardrisk.operators.slices import add_bucket_index
from cardrisk.sources.scratch import materialize, with_size_estimate
from cardrisk.sources.tables import create_small_df

_NUM_CANDIDATES = 1_000
_QUANTILE_ACCURACY = 10_000


def backtest_thresholds(scores_df: DataFrame) -> DataFrame:
    """Evaluate each `batch` of labelled scores after the first with a threshold tuned on all earlier batches."""
    counts_df = materialize(count_labels_by_score(scores_df, col("batch")))
    batch_ids = [row.scope for row in counts_df.select("scope").distinct().collect()]
    later_batches = F.filter(
        lit(batch_ids).cast("array<int>"), lambda batch: batch > col("scope")
    )
    tuning_counts_df = (
        counts_df.withColumn("scope", explode(later_batches))
        .groupBy("scope", "threshold")
        .agg(F.sum("frauds").alias("frauds"), F.sum("others").alias("others"))
    )
    thresholds_df = find_best_thresholds(
        compute_operating_points(tuning_counts_df)
    ).select(
        "scope",
        col("row_count").alias("tuning_count"),
        "threshold",
        col("f1").alias("tuning_f1"),
    )

    is_flagged = col("score") > col("threshold")
    return (
        counts_df.withColumnRenamed("threshold", "score")
        .join(with_size_estimate(thresholds_df), "scope")
        .groupBy(col("scope").alias("batch"), "tuning_count", "threshold", "tuning_f1")
        .agg(
            sum_or_zero(when(is_flagged, col("frauds"))).alias("tp"),
            sum_or_zero(when(is_flagged, col("others"))).alias("fp"),
            sum_or_zero(when(~is_flagged, col("frauds"))).alias("fn"),
        )
        .withColumn("f1", classification_metrics()["f1"])
    )


def find_approx_best_threshold(scores_df: DataFrame) -> DataFrame:
    """Return a threshold whose F1 under `>=` is within 0.0025 of the optimum, with its exact counts.

    The optimal threshold is always the score of a fraud, so the candidates are 1,000 quantiles of the fraud
    scores. Rounding the optimum up to the next candidate misses at most 0.12% of the frauds and adds no false
    positives. This needs two fixed-size aggregations and no sort. Empty input yields no rows.
    """
    scores_df = materialize(scores_df.select("label", "score"))
    probabilities = expr(
        f"array({', '.join(f'{i / _NUM_CANDIDATES}D' for i in range(_NUM_CANDIDATES + 1))})"
    )
    quantiles = (
        scores_df.filter(is_fraud())
        .agg(percentile_approx("score", probabilities, _QUANTILE_ACCURACY))
        .first()[0]
    )
    candidates = sorted({0.0, *(quantiles or [])})

    bucketed_df = add_bucket_index(scores_df, candidates, "double", "score", "reached")
    counts = np.zeros((len(candidates), 2), dtype=np.int64)
    for bucket, label, count in (
        bucketed_df.groupBy("reached", "label").count().collect()
    ):
        counts[bucket - 1, label] = count

    rows = []
    if counts.any():
        fp, tp = counts[::-1].cumsum(axis=0)[::-1].T
        f1 = 2 * tp / (tp + fp + tp[0])
        best_idx = int(f1.argmax())
        rows = [
            (
                int(counts.sum()),
                int(tp[0]),
                candidates[best_idx],
                int(tp[best_idx]),
                int(fp[best_idx]),
                float(f1[best_idx]),
            )
        ]
    schema = "row_count bigint, fraud_count bigint, threshold double, tp bigint, fp bigint, f1 double"
    return create_small_df(scores_df.sparkSession, rows, schema)
