"""Train a model on a labelled feature table and tune its decision threshold.

The same holdout is used to select the number of trees, tune the threshold and report metrics, so those
metrics are slightly optimistic. See `validation` for unbiased estimates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cardrisk.evaluation.curves import (
    find_best_thresholds,
    compute_operating_points,
    count_labels_by_score,
)
from cardrisk.functions.metrics import DECISION_THRESHOLD
from cardrisk.functions.values import is_labelled
from cardrisk.modeling.boosting import FitSpec, fit_best_ensemble, fit_ensembles_jointly
from cardrisk.modeling.encoding import CategoryEncoder, fit_and_encode
from cardrisk.modeling.inputs import ModelInputs
from cardrisk.modeling.model import FraudModel
from cardrisk.modeling.split import holdout_flag
from cardrisk.modeling.stages import StageMetrics
from cardrisk.modeling.trees import BoostingSettings, add_score
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows of `txkey`, `label`, `in_holdout` and the encoded inputs, reusable across models.

    The `in_holdout` field is the expression that defines the same train/holdout split on the feature table.
    """

    rows: DataFrame
    inputs: ModelInputs
    encoder: CategoryEncoder
    fitting_count: int
    in_holdout: Column

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter("in_holdout")

    def fit(self, settings: BoostingSettings, inputs: ModelInputs) -> FitSpec:
        """Build a `FitSpec` from the training rows, downsampled if needed, and the holdout used for evaluation."""
        train_df = self.rows.filter(~col("in_holdout"))
        sample_size = min(self.fitting_count, settings.most_fitting_rows)
        if sample_size < self.fitting_count:
            key_hash = xxhash64(lit("fitting"), lit(settings.seed), "txkey")
            train_df = train_df.filter(
                pmod(key_hash, lit(self.fitting_count)) < sample_size
            )
        return FitSpec(train_df, sample_size, self.holdout, inputs.names, settings)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its per-stage holdout metrics, and the holdout's `compute_operating_points` output."""

    model: FraudModel
    stages: list[StageMetrics]
    holdout_points: DataFrame

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add `score` to the training set's holdout rows. Only those rows are encoded the way the model encodes."""
        return add_score(encoded_df, self.model.ensemble, self.model.inputs)


def prepare(
    features_df: DataFrame,
    inputs: ModelInputs = ModelInputs(),
    in_holdout: Column | None = None,
) -> TrainingSet:
    """Split and encode a materialized feature table's labelled rows, fitting the encoder on the training split only."""
    labelled_df = features_df.filter(is_labelled())
    in_holdout = holdout_flag(labelled_df) if in_holdout is None else in_holdout
    selected_df = inputs.select(
        labelled_df.withColumn("in_holdout", in_holdout), "txkey", "label", "in_holdout"
    )
    encoded_df, encoder = fit_and_encode(
        selected_df, inputs.categorical, ~col("in_holdout")
    )
    if encoder.prior is None:
        raise ValueError("there are no labelled rows to learn from")
    df = materialize(encoded_df)
    return TrainingSet(
        df, inputs, encoder, df.filter(~col("in_holdout")).count(), in_holdout
    )


def train(
    data: TrainingSet,
    settings: BoostingSettings,
    inputs: ModelInputs | None = None,
    progress_dir: str | None = None,
) -> TrainingResult:
    """Fit an ensemble on all or a subset of the inputs, keep the best stage and tune the threshold for F1.

    If `progress_dir` is set, an interrupted run resumes from its last saved progress.
    """
    inputs = inputs or data.inputs
    return _tune_threshold(
        data,
        settings,
        inputs,
        *fit_best_ensemble(data.fit(settings, inputs), progress_dir)
    )


def train_variants(
    data: TrainingSet, variants: Sequence[tuple[BoostingSettings, ModelInputs]]
) -> list[TrainingResult]:
    """Return the `train` result for each variant. Consecutive variants with the same training rows share data passes."""
    specs = [data.fit(*variant) for variant in variants]
    specs_by_sample = groupby(
        specs, key=lambda spec: (spec.fitting_count, spec.settings.seed)
    )
    fit_results = [
        result
        for _, group in specs_by_sample
        for result in fit_ensembles_jointly(list(group))
    ]
    jobs = [
        partial(_tune_threshold, data, *variant, *result)
        for variant, result in zip(variants, fit_results)
    ]
    return run_concurrently(data.rows.sparkSession, jobs)


def _tune_threshold(
    data: TrainingSet,
    settings: BoostingSettings,
    inputs: ModelInputs,
    ensemble: GBTClassificationModel,
    stages: list[StageMetrics],
) -> TrainingResult:
    points_df = compute_operating_points(
        count_labels_by_score(add_score(data.holdout, ensemble, inputs))
    )
    best_point = find_best_thresholds(points_df).drop("scope").first()
    metrics = best_point.asDict() if best_point else {}
    threshold = metrics.pop("threshold", DECISION_THRESHOLD)
    return TrainingResult(
        FraudModel(inputs, data.encoder, ensemble, settings, threshold, metrics),
        stages,
        points_df,
    )
