"""Platt scaling: a logistic regression that maps class-weighted scores to calibrated probabilities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p, when

from cardrisk.evaluation.curves import count_labels_by_score
from cardrisk.functions.values import sum_or_zero
from cardrisk.sources.scratch import materialize

# Scores are clipped to this range, so that 0 and 1 have finite log-odds.
_LOWEST_SCORE, _HIGHEST_SCORE = 0.000001, 0.999999

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Calibration:
    """Platt scaling coefficients and the mean log loss before and after calibration.

    The coefficients and `log_loss_after` are None if no fit exists.
    """

    row_count: int
    fraud_count: int
    intercept: float | None = None
    slope: float | None = None
    log_loss_before: float | None = None
    log_loss_after: float | None = None

    def probability(self, score_col: str = "score") -> Column:
        """Return the calibrated probability for a score column."""
        return 1 / (
            1 + exp(-(lit(self.intercept) + lit(self.slope) * _logit(score_col)))
        )


def fit_calibration(scores_df: DataFrame) -> Calibration:
    """Fit Platt scaling to labelled scores by unregularised maximum likelihood.

    No fit exists if a threshold separates the classes, including when there is only one class or one distinct score.
    """
    counts_df = materialize(
        count_labels_by_score(scores_df).select(
            _logit("threshold").alias("x"), "frauds", "others"
        )
    )
    fraud_logit, non_fraud_logit = (
        when(col(count_col) > 0, col("x")) for count_col in ("frauds", "others")
    )
    fraud_count, non_fraud_count, classes_overlap, loss_before = counts_df.agg(
        sum_or_zero("frauds"),
        sum_or_zero("others"),
        (F.min(fraud_logit) < F.max(non_fraud_logit))
        & (F.min(non_fraud_logit) < F.max(fraud_logit)),
        _log_loss_sum(col("x")),
    ).first()
    row_count = fraud_count + non_fraud_count
    if not classes_overlap:
        return Calibration(
            row_count,
            fraud_count,
            log_loss_before=loss_before / row_count if row_count else None,
        )
    (intercept, slope), loss_after = _run_newton_method(
        counts_df, np.array([np.log(fraud_count / non_fraud_count), 0.0])
    )
    return Calibration(
        row_count,
        fraud_count,
        float(intercept),
        float(slope),
        loss_before / row_count,
        loss_after / row_count,
    )


def _logit(score_col: str) -> Column:
    score = col(score_col)
    clipped = (
        when(score < _LOWEST_SCORE, _LOWEST_SCORE)
        .when(score > _HIGHEST_SCORE, _HIGHEST_SCORE)
        .otherwise(score)
    )
    return log(clipped / (1 - clipped))


def _log_loss_sum(margin: Column) -> Column:
    log_term = log1p(exp(-F.abs(margin)))
    zero = lit(0.0)
    return F.sum(
        col("frauds") * (log_term + greatest(-margin, zero))
        + col("others") * (log_term + greatest(margin, zero))
    )


def _run_newton_method(
    counts_df: DataFrame, params: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the log loss with Newton's method and step halving. Each iteration runs one aggregation."""
    loss, step = _compute_loss_and_step(counts_df, params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() <= _TOLERANCE * max(1.0, np.abs(params).max()):
            return params + step, loss
        next_loss, next_step = _compute_loss_and_step(counts_df, params + step)
        if next_loss <= loss * (1 + 1e-12):
            params = params + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise ArithmeticError(
        f"the calibration did not converge in {_MAX_ITERATIONS} steps"
    )


def _compute_loss_and_step(
    counts_df: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray]:
    x, margin = col("x"), col("margin")
    p = 1 / (1 + exp(-margin))
    q = 1 / (1 + exp(margin))
    residual = col("frauds") * q - col("others") * p
    weight = (col("frauds") + col("others")) * p * q
    derivative_sums = [
        F.sum(term)
        for term in (residual, residual * x, weight, weight * x, weight * x * x)
    ]
    with_margin_df = counts_df.withColumn(
        "margin", float(params[0]) + float(params[1]) * x
    )
    loss, g0, g1, h00, h01, h11 = with_margin_df.agg(
        _log_loss_sum(margin), *derivative_sums
    ).first()
    return loss, np.linalg.lstsq([[h00, h01], [h01, h11]], [g0, g1])[0]
