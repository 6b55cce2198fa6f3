"""Filtering and deduplication of the score log, which may contain duplicate rows but never conflicting ones."""

from pyspark.sql import DataFrame

from cardrisk.functions.metrics import is_probability
from cardrisk.functions.values import is_labelled


def get_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the deduplicated transactions with a score in [0, 1]."""
    return (
        score_log_df.filter(is_probability())
        .select("txkey", "label", "score")
        .distinct()
    )


def get_labelled_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated scores that have a known label."""
    return get_valid_scores(score_log_df.filter(is_labelled()))
