"""Expressions for thresholded predictions and binary classification metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, when

from cardrisk.functions.values import ratio_or_zero

# Default decision threshold, used when no tuned threshold is provided.
DECISION_THRESHOLD = 0.7551667421788241


def is_probability(score: str = "score") -> Column:
    """Return whether the score is in [0, 1]. False for null and NaN."""
    return expr(f"{score} IS NOT NULL AND {score} >= 0 AND {score} <= 1")


def prediction(
    threshold: float | Column = DECISION_THRESHOLD,
    score: str = "score",
    inclusive: bool = False,
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it, if `inclusive`), else 0. Null for invalid scores."""
    is_positive = col(score) >= threshold if inclusive else col(score) > threshold
    return when(is_probability(score), is_positive.cast("int"))


def confusion_counts(pred: str = "pred", label: str = "label") -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts tp, fp, fn and tn."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return [
        count_if((col(pred) == predicted) & (col(label) == actual)).alias(name)
        for name, (predicted, actual) in cells.items()
    ]


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 directly from counts, so it is 0 rather than undefined when there are no true positives."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def classification_metrics(prefix: str = "") -> dict[str, Column]:
    """Compute precision, recall and F1 from the tp, fp and fn columns. `prefix` applies to input and output names."""
    tp, fp, fn = (col(prefix + name) for name in ("tp", "fp", "fn"))
    return {
        f"{prefix}precision": ratio_or_zero(tp, tp + fp),
        f"{prefix}recall": ratio_or_zero(tp, tp + fn),
        f"{prefix}f1": f1_score(tp, fp, fn),
    }
