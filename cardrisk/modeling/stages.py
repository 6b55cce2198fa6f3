"""Holdout metrics for each boosting stage, and early stopping."""

from collections.abc import Sequence
from typing import NamedTuple


class StageMetrics(NamedTuple):
    """Holdout metrics of the first `trees` trees at threshold 0.5. F1 uses the same fraud weight as training."""

    trees: int
    tp: int
    fp: int
    fn: int
    tn: int
    f1: float


def compute_stages(
    confusion_counts: Sequence[Sequence[int]], fraud_weight: float
) -> list[StageMetrics]:
    """Compute per-stage metrics from an ensemble's (tn, fp, fn, tp) counts after each tree."""
    stages = []
    for tree_count, (tn, fp, fn, tp) in enumerate(confusion_counts, start=1):
        f1 = (
            2 * fraud_weight * tp / (2 * fraud_weight * tp + fp + fraud_weight * fn)
            if tp
            else 0.0
        )
        stages.append(StageMetrics(tree_count, tp, fp, fn, tn, f1))
    return stages


def best_stage(stages: Sequence[StageMetrics]) -> StageMetrics:
    """Return the earliest stage with the highest F1."""
    return max(stages, key=lambda stage: stage.f1)


def apply_early_stopping(
    stages: Sequence[StageMetrics], patience: int
) -> list[StageMetrics]:
    """Truncate the stages once F1 has not strictly improved for `patience` consecutive stages."""
    best = stages[0]
    for stage in stages:
        best = best_stage([best, stage])
        if stage.trees - best.trees >= patience:
            return list(stages[: stage.trees])
    return list(stages)
