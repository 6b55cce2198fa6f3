"""Fit, merge, truncate and apply class-weighted gradient-boosted tree ensembles as MLlib models."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cardrisk.functions.values import quoted
from cardrisk.modeling.binning import BinnedRows, compute_bin_cuts
from cardrisk.modeling.growth import add_trees
from cardrisk.modeling.inputs import ModelInputs
from cardrisk.modeling.saved_trees import build_ensemble
from cardrisk.modeling.settings import BoostingSettings

# Session config key that overrides the default `max_trees` for the named queries.
MAX_TREES_SETTING = "spark.cardrisk.maxTrees"

# The trees do not accept nulls. A sentinel below all other values lets them split on missing values.
MISSING_NUMBER = -1e300

_TARGET_PARTITION_ROWS = 100_000
_TIE_BREAK_WEIGHT = 1e-9
_MLLIB_COLUMNS = ("features", "rawPrediction", "probability", "prediction")


def get_session_settings(
    spark: SparkSession, max_trees: int = BoostingSettings.max_trees
) -> BoostingSettings:
    """Return the default settings for the named queries, with `max_trees` overridden by the session config if set."""
    return BoostingSettings(
        max_trees=int(spark.conf.get(MAX_TREES_SETTING, str(max_trees)))
    )


def repartition_for_training(rows: DataFrame, row_count: int) -> DataFrame:
    """Evenly repartition about `row_count` rows from a few large partitions for `grow`. Does not affect the trees."""
    return rows.repartition(
        max(1, math.ceil(row_count / _TARGET_PARTITION_ROWS)), "txkey"
    )


def input_array(columns: Sequence[str]) -> Column:
    """Combine double columns into one array, replacing nulls with `MISSING_NUMBER`."""
    exprs = [f"coalesce({quoted(name)}, {MISSING_NUMBER})" for name in columns]
    return expr(f"array({', '.join(exprs)})")


def used_feature_indices(ensemble: GBTClassificationModel) -> list[int]:
    """Return the `input_array` indices of the features that at least one tree splits on."""
    return np.flatnonzero(ensemble.featureImportances.toArray()).tolist()


def add_score(
    rows: DataFrame,
    ensemble: GBTClassificationModel,
    inputs: ModelInputs,
    feature_array: Column | None = None,
) -> DataFrame:
    """Add `score`, the fraud probability, computed from the encoded input columns or from `feature_array` if given.

    A small ensemble gives thousands of rows an identical probability, and a strict threshold tuned to that value
    would exclude them all. Ties are therefore broken by the fraud rates of the categorical features the model
    uses, which changes the probability by less than 1e-9.
    """
    feature_array = (
        input_array(inputs.names) if feature_array is None else feature_array
    )
    rate_exprs = [
        f"_values[{i}]"
        for i in used_feature_indices(ensemble)
        if i < len(inputs.categorical)
    ] or ["0"]
    mean_rate = expr(f"({' + '.join(rate_exprs)}) / {len(rate_exprs)}")
    score = break_score_ties(vector_to_array(col("probability"))[1], mean_rate)
    scored_df = ensemble.transform(
        _with_feature_vector(rows.withColumn("_values", feature_array), col("_values"))
    )
    return scored_df.withColumn("score", score).drop("_values", *_MLLIB_COLUMNS)


def break_score_ties(probability: Column, mean_rate: Column) -> Column:
    """Blend the predicted probability with the mean fraud rate of the model's categorical features to break ties."""
    return (1 - _TIE_BREAK_WEIGHT) * probability + _TIE_BREAK_WEIGHT * mean_rate


def add_leaves(
    rows: DataFrame, ensemble: GBTClassificationModel, inputs: Column
) -> DataFrame:
    """Add `leaves`, the index (from the left) of the leaf that an `input_array` reaches in each tree."""
    leaves_df = ensemble.transform(
        _with_feature_vector(rows, inputs), {ensemble.leafCol: "leaves"}
    )
    return leaves_df.withColumn(
        "leaves", vector_to_array(col("leaves")).cast("array<int>")
    ).drop(*_MLLIB_COLUMNS)


def add_margin(
    rows: DataFrame, ensemble: GBTClassificationModel | None, inputs: Column
) -> DataFrame:
    """Add `margin`, half the log-odds of fraud, for an `input_array`. The margin is 0 if `ensemble` is None."""
    if ensemble is None:
        return rows.withColumn("margin", lit(0.0))
    margin = vector_to_array(col("rawPrediction"))[1]
    return (
        ensemble.transform(_with_feature_vector(rows, inputs))
        .withColumn("margin", margin)
        .drop(*_MLLIB_COLUMNS)
    )


def grow(
    training: DataFrame | BinnedRows,
    inputs: Column,
    settings: BoostingSettings,
    tree_count: int,
) -> GBTClassificationModel:
    """Fit an ensemble's first trees sequentially using log loss. A `BinnedRows` input keeps the updated margins."""
    if isinstance(training, BinnedRows):
        return build_ensemble(
            training.spark,
            add_trees(training, settings, range(tree_count), 1),
            training.cuts,
        )
    cuts = compute_bin_cuts(training, inputs, settings.fraud_weight, settings.seed)
    with BinnedRows(
        training, training.count(), inputs, cuts, settings.checkpoint_trees
    ) as binned:
        return grow(binned, inputs, settings, tree_count)


def truncate_ensemble(
    spark: SparkSession, ensemble: GBTClassificationModel, tree_count: int
) -> GBTClassificationModel:
    """Return a model containing the ensemble's first `tree_count` trees."""
    return (
        ensemble
        if tree_count == ensemble.getNumTrees
        else build_ensemble_from_parts(spark, [ensemble], tree_count)
    )


def merge_ensembles(
    spark: SparkSession, ensembles: Sequence[GBTClassificationModel]
) -> GBTClassificationModel:
    """Merge ensembles into one model whose margin is the sum of their margins."""
    return build_ensemble_from_parts(
        spark, ensembles, sum(ensemble.getNumTrees for ensemble in ensembles)
    )


def build_ensemble_from_parts(
    spark: SparkSession, parts: Sequence[GBTClassificationModel], tree_count: int
) -> GBTClassificationModel:
    """Concatenate up to `tree_count` trees from `parts`, in order. Only MLlib's JVM class has a constructor for this."""
    gateway = spark.sparkContext._gateway
    sizes = [part.getNumTrees for part in parts]
    ml = gateway.jvm.org.apache.spark.ml
    tree_count = min(tree_count, sum(sizes))
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, tree_count)
    tree_weights = gateway.new_array(gateway.jvm.double, tree_count)
    offset = 0
    arraycopy = gateway.jvm.java.lang.System.arraycopy
    for part, size in zip(parts, sizes):
        length = min(size, tree_count - offset)
        arraycopy(part._java_obj.trees(), 0, trees, offset, length)
        arraycopy(part._java_obj.treeWeights(), 0, tree_weights, offset, length)
        offset += length
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(
            parts[0].uid, trees, tree_weights, parts[0].numFeatures
        )
    )


def _with_feature_vector(rows: DataFrame, inputs: Column) -> DataFrame:
    return rows.withColumn("features", array_to_vector(inputs))
