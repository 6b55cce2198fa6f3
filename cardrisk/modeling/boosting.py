"""Resumable gradient boosting with checkpoints and early stopping.

Each checkpoint stores its trees and their holdout metrics in a single commit, then logs the F1 score. No tree is
trained twice, and none is trained past the early stopping point. A checkpoint depends only on the data and the
preceding trees, so a resumed fit produces the same model as an uninterrupted one.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from cardrisk.modeling.binning import BinnedRows, SharedBinnedRows, compute_bin_cuts
from cardrisk.modeling.blocks import MarginUpdate
from cardrisk.modeling.continuation import trees_after
from cardrisk.modeling.growth import add_trees_jointly
from cardrisk.modeling.saved_trees import (
    build_ensemble,
    read_nodes,
    load_margin_updates,
)
from cardrisk.modeling.stages import (
    StageMetrics,
    best_stage,
    compute_stages,
    apply_early_stopping,
)
from cardrisk.modeling.trees import (
    BoostingSettings,
    truncate_ensemble,
    grow,
    input_array,
    merge_ensembles,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import scratch_path, scratch_scope
from cardrisk.sources.store import Versions

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitSpec:
    """Specification of a fit: about `fitting_count` materialized training rows, a holdout set and the input names."""

    fitting: DataFrame
    fitting_count: int
    holdout: DataFrame
    input_names: Sequence[str]
    settings: BoostingSettings

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """Candidate split thresholds for each input."""
        inputs = input_array(self.input_names)
        settings = self.settings
        return compute_bin_cuts(
            self.fitting,
            inputs,
            settings.fraud_weight,
            settings.seed,
            self.fitting_count,
        )

    def binned(self, rows: DataFrame, row_count: int) -> BinnedRows:
        return BinnedRows(
            rows,
            row_count,
            input_array(self.input_names),
            self.cuts,
            self.settings.checkpoint_trees,
        )

    def signature(self) -> str:
        """Hash everything the trees depend on, excluding `max_trees` and `patience`, which only control stopping."""
        row_hash = xxhash64("txkey", "label", input_array(self.input_names)).cast(
            "decimal(38, 0)"
        )
        checksums = [
            df.agg(F.sum(row_hash)).first()[0] for df in (self.fitting, self.holdout)
        ]
        settings = replace(self.settings, max_trees=1, patience=1)
        cuts = [input_cuts.tolist() for input_cuts in self.cuts]
        return hashlib.sha256(
            repr((checksums, list(self.input_names), settings, cuts)).encode()
        ).hexdigest()


def fit_best_ensemble(
    spec: FitSpec, progress_dir: str | None = None
) -> tuple[GBTClassificationModel, list[StageMetrics]]:
    """Run `fit_with_checkpoints` and return the ensemble truncated to its best stage, with all stage metrics."""
    ensemble, stages = fit_with_checkpoints(spec, progress_dir)
    return (
        truncate_ensemble(
            spec.fitting.sparkSession, ensemble, best_stage(stages).trees
        ),
        stages,
    )


def fit_with_checkpoints(
    spec: FitSpec, progress_dir: str | None = None
) -> tuple[GBTClassificationModel, list[StageMetrics]]:
    """Train until `max_trees` or early stopping, and return the ensemble with the metrics after each tree.

    Checkpoints in `progress_dir` are reused if their data and settings match, so a completed fit can be extended
    with a higher `max_trees` or `patience`. Without `progress_dir`, checkpoints are discarded after the fit.
    """
    spark = spec.fitting.sparkSession
    if progress_dir is not None:
        return _fit_ensemble(spec, Versions(spark, progress_dir), spec.signature())
    with scratch_scope(spark):
        return _fit_ensemble(
            spec, Versions(spark, scratch_path(spark, "legs")), signature=None
        )


def fit_ensembles_jointly(
    specs: Sequence[FitSpec],
) -> list[tuple[GBTClassificationModel, list[StageMetrics]]]:
    """Equivalent to `fit_best_ensemble` for several specs on the same data, binning once and sharing each pass."""
    first_spec = specs[0]
    spark = specs[0].fitting.sparkSession
    cuts = _compute_cuts_by_fit(specs)
    column_index: dict[tuple[str, tuple], int] = {}
    columns = [
        [
            column_index.setdefault((name, tuple(values)), len(column_index))
            for name, values in zip(spec.input_names, fit_cuts)
        ]
        for spec, fit_cuts in zip(specs, cuts)
    ]

    def bin_rows(rows: DataFrame, row_count: int) -> SharedBinnedRows:
        inputs = input_array([name for name, _ in column_index])
        all_cuts = [np.array(values) for _, values in column_index]
        return SharedBinnedRows(
            rows,
            row_count,
            inputs,
            all_cuts,
            first_spec.settings.checkpoint_trees,
            columns=columns,
        )

    def plan_next_batch(
        settings: BoostingSettings, fit_counts: list
    ) -> tuple[BoostingSettings, range, int]:
        size = next_checkpoint_size(
            compute_stages(fit_counts, settings.fraud_weight), settings
        )
        return (
            settings,
            range(len(fit_counts), len(fit_counts) + size),
            settings.trees_per_pass if fit_counts else 1,
        )

    trees = [[] for _ in specs]
    counts = [[] for _ in specs]
    with bin_rows(first_spec.fitting, first_spec.fitting_count) as training, bin_rows(
        first_spec.holdout, first_spec.holdout.count()
    ) as holdout:
        while any(
            batches := add_trees_jointly(
                training,
                [
                    plan_next_batch(spec.settings, fit_counts)
                    for spec, fit_counts in zip(specs, counts)
                ],
            )
        ):
            updates = [
                [root.step(weight) for root, weight in batch] for batch in batches
            ]
            for fit_idx, new_counts in enumerate(holdout.confusion_by_fit(updates)):
                trees[fit_idx] += batches[fit_idx]
                counts[fit_idx] += new_counts
                if new_counts:
                    _report(
                        compute_stages(
                            counts[fit_idx], specs[fit_idx].settings.fraud_weight
                        )
                    )
            holdout.add(
                [
                    (fit_idx, update)
                    for fit_idx, fit_updates in enumerate(updates)
                    for update in fit_updates
                ]
            )

    def build_best_ensemble(
        fit_idx: int,
    ) -> tuple[GBTClassificationModel, list[StageMetrics]]:
        stages = apply_early_stopping(
            compute_stages(counts[fit_idx], specs[fit_idx].settings.fraud_weight),
            specs[fit_idx].settings.patience,
        )
        return (
            build_ensemble(
                spark, trees[fit_idx][: best_stage(stages).trees], cuts[fit_idx]
            ),
            stages,
        )

    return run_concurrently(
        spark, [partial(build_best_ensemble, fit_idx) for fit_idx in range(len(specs))]
    )


def load_stages(spark: SparkSession, progress_dir: str) -> list[StageMetrics]:
    """Load the stage metrics checkpointed so far by a running, interrupted or completed fit."""
    checkpoint = Versions(spark, progress_dir).latest()
    return _stages_from_checkpoint(checkpoint) if checkpoint else []


def next_checkpoint_size(
    stages: Sequence[StageMetrics], settings: BoostingSettings
) -> int:
    """Return the number of trees to train before the next checkpoint, or 0 at `max_trees` or after early stopping."""
    stages = apply_early_stopping(stages, settings.patience) if stages else []
    early_stop_round = (best_stage(stages).trees if stages else 1) + settings.patience
    next_report_round = (len(stages) // settings.leg_trees + 1) * settings.leg_trees
    return max(
        0, min(settings.max_trees, early_stop_round, next_report_round) - len(stages)
    )


def _fit_ensemble(
    spec: FitSpec, commit_log: Versions, signature: str | None
) -> tuple[GBTClassificationModel, list[StageMetrics]]:
    spark = commit_log.spark
    settings = spec.settings
    inputs = input_array(spec.input_names)
    checkpoint = _load_or_init_checkpoint(commit_log, signature, settings)
    batches = run_concurrently(
        spark,
        [
            partial(GBTClassificationModel.load, commit_log.path(name))
            for name in checkpoint["legs"]
        ],
    )

    def load_updates(batch: GBTClassificationModel, name: str) -> list[MarginUpdate]:
        return load_margin_updates(
            read_nodes(spark, commit_log.path(name)), batch.treeWeights, spec.cuts
        )

    with spec.binned(spec.fitting, spec.fitting_count) as training, spec.binned(
        spec.holdout, spec.holdout.count()
    ) as holdout:
        if batches and next_checkpoint_size(
            _stages_from_checkpoint(checkpoint), settings
        ):
            restored_updates = [
                update
                for batch, name in zip(batches, checkpoint["legs"])
                for update in load_updates(batch, name)
            ]
            training.add(restored_updates)
            holdout.add(restored_updates)

        while tree_count := next_checkpoint_size(
            _stages_from_checkpoint(checkpoint), settings
        ):
            if batches:
                batch = trees_after(
                    merge_ensembles(spark, batches), training, settings, tree_count
                )
            else:
                batch = grow(training, inputs, settings, tree_count)
            name, updates = commit_log.new_name(), training.steps[-tree_count:]
            save, evaluate = partial(
                batch.write().save, commit_log.path(name)
            ), partial(holdout.confusion_by_tree, updates)
            _, counts = run_concurrently(spark, [save, evaluate])
            checkpoint["counts"] += counts
            holdout.add(updates)
            checkpoint["legs"].append(name)
            commit_log.commit(checkpoint)
            batches.append(batch)
            _report(_stages_from_checkpoint(checkpoint))

    stages = apply_early_stopping(
        _stages_from_checkpoint(checkpoint)[: settings.max_trees], settings.patience
    )
    return (
        truncate_ensemble(spark, merge_ensembles(spark, batches), len(stages)),
        stages,
    )


def _compute_cuts_by_fit(specs: Sequence[FitSpec]) -> list[list[np.ndarray]]:
    """Compute `cuts` for fits on the same data, where an input's cuts depend only on the fraud weight and seed."""
    names = list(dict.fromkeys(name for spec in specs for name in spec.input_names))
    sampling_keys = [(spec.settings.fraud_weight, spec.settings.seed) for spec in specs]
    specs_by_key = {
        key: replace(spec, input_names=names) for key, spec in zip(sampling_keys, specs)
    }
    cuts_by_key = {
        key: dict(zip(names, spec.cuts)) for key, spec in specs_by_key.items()
    }
    return [
        [cuts_by_key[key][name] for name in spec.input_names]
        for spec, key in zip(specs, sampling_keys)
    ]


def _load_or_init_checkpoint(
    commit_log: Versions, signature: str | None, settings: BoostingSettings
) -> dict:
    checkpoint = commit_log.latest()
    if checkpoint and checkpoint["signature"] == signature:
        _log.info(
            "continuing after the %d trees in %s",
            len(checkpoint["counts"]),
            commit_log.folder,
        )
        return checkpoint
    if checkpoint:
        _log.info(
            "the trees in %s come from other rows or settings; starting anew",
            commit_log.folder,
        )
    return {
        "signature": signature,
        "fraud_weight": settings.fraud_weight,
        "legs": [],
        "counts": [],
    }


def _stages_from_checkpoint(checkpoint: dict) -> list[StageMetrics]:
    return compute_stages(checkpoint["counts"], checkpoint["fraud_weight"])


def _report(stages: Sequence[StageMetrics]) -> None:
    last, best = stages[-1], best_stage(stages)
    _log.info(
        "round %d: holdout F1 %.4f; best %.4f in round %d",
        last.trees,
        last.f1,
        best.f1,
        best.trees,
    )
