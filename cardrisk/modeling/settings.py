"""Gradient boosting hyperparameters."""

from dataclasses import dataclass

from cardrisk.modeling.inputs import FRAUD_WEIGHT

MAX_TREES_LIMIT = 5000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops early after `patience` consecutive trees without a better holdout F1.

    Training sets larger than `most_fitting_rows` are downsampled to about that size with a fixed seed. Category
    rates, stage and threshold selection, and scoring still use every row.

    Training reports and saves its progress every `leg_trees` trees, and truncates its lineage every
    `checkpoint_trees` residual updates. After the first `leg_trees` trees, up to `trees_at_once` trees are fitted to
    the same residuals; 1 updates them after every tree. `cache_node_ids` appears in saved settings but has no effect.
    """

    max_trees: int = 100
    depth: int = 7
    learning_rate: float = 0.0765
    fraud_weight: float = FRAUD_WEIGHT
    row_share: float = 0.85
    input_share: float = 0.8
    patience: int = 500
    seed: int = 42
    fewest_leaf_rows: int = 30
    most_fitting_rows: int = 20_000_000
    leg_trees: int = 100
    trees_at_once: int = 10
    checkpoint_trees: int = 10
    cache_node_ids: bool = False

    def __post_init__(self):
        if not 1 <= self.max_trees <= MAX_TREES_LIMIT:
            raise ValueError(f"max_trees must lie between 1 and {MAX_TREES_LIMIT}")
        for name in (
            "patience",
            "most_fitting_rows",
            "leg_trees",
            "trees_at_once",
            "checkpoint_trees",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("learning_rate", "row_share", "input_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        if self.depth < 0 or self.fraud_weight < 0 or self.fewest_leaf_rows < 1:
            raise ValueError(
                "depth and fraud_weight must be at least 0, and fewest_leaf_rows at least 1"
            )

    @property
    def trees_per_pass(self) -> int:
        """`trees_at_once`, capped so the learning rates sum to at most 1. A larger step could increase the loss."""
        return min(self.trees_at_once, int(1 / self.learning_rate))
