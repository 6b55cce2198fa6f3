"""Evaluation jobs exposed as named queries over the score log in a data directory."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from cardrisk.evaluation import alerts, curves, thresholds
from cardrisk.evaluation.calibration import fit_calibration
from cardrisk.evaluation.scores import get_labelled_scores, get_valid_scores
from cardrisk.sources.tables import read_history, read_table, create_small_df


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_scores")


def _load_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_operating_points(
        curves.count_labels_by_score(
            get_labelled_scores(_read_score_log(spark, data_dir))
        )
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every distinct score."""
    return curves.compute_precision_recall(_load_operating_points(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F1 and report its metrics under both `>=` and `>`."""
    metric_cols = [
        prefix + name
        for prefix in ("", "applied_")
        for name in ("precision", "recall", "f1")
    ]
    return curves.find_best_thresholds(_load_operating_points(spark, data_dir)).select(
        "threshold", *metric_cols
    )


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the F1-optimal threshold without computing the full curve."""
    return thresholds.find_approx_best_threshold(
        get_labelled_scores(_read_score_log(spark, data_dir))
    )


def metrics_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at the fixed decision threshold."""
    return alerts.compute_classification_metrics(
        get_labelled_scores(_read_score_log(spark, data_dir))
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision, overall and per batch."""
    batches_df = read_history(spark, data_dir).select("txkey", "batch")
    scores_df = get_labelled_scores(_read_score_log(spark, data_dir)).join(
        batches_df, "txkey", "left"
    )
    scopes = explode(array(lit(curves.OVERALL_SCOPE), col("batch").cast("string")))
    counts_df = curves.count_labels_by_score(scores_df, scopes).filter(
        col("scope").isNotNull()
    )
    return curves.compute_ranking_metrics(curves.compute_operating_points(counts_df))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics by day, hour, category, country, channel and merchant."""
    return alerts.compute_segment_metrics(
        get_labelled_scores(_read_score_log(spark, data_dir)),
        read_history(spark, data_dir),
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each batch with a threshold tuned on the earlier batches."""
    batches_df = read_history(spark, data_dir).select("txkey", "batch")
    return thresholds.backtest_thresholds(
        get_labelled_scores(_read_score_log(spark, data_dir)).join(batches_df, "txkey")
    )


def late_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative daily metrics for initially unlabelled transactions as their labels arrive."""
    unlabelled_df = get_valid_scores(
        _read_score_log(spark, data_dir).filter(col("label").isNull())
    )
    return alerts.compute_late_label_metrics(
        unlabelled_df, read_table(spark, data_dir, "label_reports")
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 highest-risk cards for manual review."""
    return alerts.build_review_queue(
        get_valid_scores(_read_score_log(spark, data_dir)),
        read_history(spark, data_dir),
    )


def card_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time elapsed and amount lost before the first true positive alert for each defrauded card."""
    return alerts.compute_detection_delays(
        get_valid_scores(_read_score_log(spark, data_dir)),
        read_history(spark, data_dir),
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to calibrate the scores to the observed fraud rate."""
    calibration = fit_calibration(get_labelled_scores(_read_score_log(spark, data_dir)))
    schema = (
        "row_count bigint, fraud_count bigint, intercept double, slope double,"
        " log_loss_before double, log_loss_after double"
    )
    return create_small_df(spark, [astuple(calibration)], schema)
