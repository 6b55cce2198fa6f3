"""Warm-start training of a fitted ensemble. Adding trees one at a time gives the same trees as a single long fit.

Each tree level requires a pass over the data, which several trees can share. After the first checkpoint, a single
tree barely changes the residuals, so by default they are recomputed only every few trees. Each tree still uses its
own sample of rows and inputs.
"""

from pyspark.ml.classification import GBTClassificationModel

from cardrisk.modeling.binning import BinnedRows
from cardrisk.modeling.growth import add_trees
from cardrisk.modeling.saved_trees import build_ensemble
from cardrisk.modeling.settings import BoostingSettings


def trees_after(
    ensemble: GBTClassificationModel,
    training: BinnedRows,
    settings: BoostingSettings,
    tree_count: int,
) -> GBTClassificationModel:
    """Train `tree_count` more trees and return only the new ones. `training` must hold the ensemble's margins."""
    tree_indices = range(ensemble.getNumTrees, ensemble.getNumTrees + tree_count)
    return build_ensemble(
        training.spark,
        add_trees(training, settings, tree_indices, settings.trees_per_pass),
        training.cuts,
    )
