"""Individual steps for turning scores into predictions, exposed as named queries over the score log."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.evaluation.curves import compute_operating_points, count_labels_by_score
from cardrisk.evaluation.scores import get_labelled_scores, get_valid_scores
from cardrisk.functions.metrics import (
    DECISION_THRESHOLD,
    prediction,
    classification_metrics,
)
from cardrisk.sources.tables import read_history, read_table


def apply_threshold(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return each valid score with its prediction, which is 1 if the score is strictly above the threshold."""
    scores_df = get_valid_scores(read_table(spark, data_dir, "legacy_scores"))
    return scores_df.select("txkey", "score", prediction(threshold).alias("pred"))


def attach_by_txkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transactions to their logged scores. The score is null if no valid one exists."""
    scores_df = get_valid_scores(read_table(spark, data_dir, "legacy_scores")).drop(
        "label"
    )
    return read_history(spark, data_dir).join(scores_df, "txkey", "left")


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 using each distinct score as an inclusive threshold."""
    points_df = compute_operating_points(
        count_labels_by_score(
            get_labelled_scores(read_table(spark, data_dir, "legacy_scores"))
        )
    )
    return points_df.select("threshold", classification_metrics()["f1"].alias("f1"))
