"""Tests for the tree learner's parity with MLlib and its training cost, using synthetic data."""

from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from cardrisk.modeling.binning import BinnedRows, compute_bin_cuts
from cardrisk.modeling.boosting import FitSpec
from cardrisk.modeling.inputs import class_weight
from cardrisk.modeling.trees import BoostingSettings, add_margin, grow, input_array
from cardrisk.sources.scratch import materialize

FEATURE_NAMES = ("a", "b", "c", "d", "e")
SETTINGS = BoostingSettings(max_trees=6, depth=4, leg_trees=2, checkpoint_trees=2)


@pytest.fixture(scope="module")
def fit(spark) -> FitSpec:
    feature_exprs = [
        f"nullif(double(pmod(hash(id, '{name}'), 25)), 7) AS {name}"
        for name in FEATURE_NAMES
    ]
    label_expr = (
        "int(coalesce(a * b / 12 + c, 30) + pmod(hash(-id), 150) > 150) AS label"
    )
    df = materialize(
        spark.range(9000, numPartitions=3).selectExpr(
            "id", "string(id) AS txkey", *feature_exprs, label_expr
        )
    )
    return FitSpec(
        df.filter("id < 8000"), 8000, df.filter("id >= 8000"), FEATURE_NAMES, SETTINGS
    )


def predict_margins(fit: FitSpec, ensemble) -> list[float]:
    return (
        add_margin(fit.fitting, ensemble, input_array(FEATURE_NAMES))
        .toArrow()
        .sort_by("id")["margin"]
        .to_pylist()
    )


def test_trees_match_mllib_without_sampling(fit):
    estimator = GBTClassifier(
        maxIter=5,
        maxDepth=4,
        stepSize=0.0765,
        minInstancesPerNode=30,
        weightCol="weight",
    )
    columns = {
        "features": array_to_vector(input_array(FEATURE_NAMES)),
        "weight": class_weight(),
    }
    expected = estimator.fit(fit.fitting.withColumns(columns))
    actual = grow(
        fit.fitting,
        input_array(FEATURE_NAMES),
        replace(SETTINGS, row_share=1, input_share=1),
        5,
    )
    assert predict_margins(fit, actual) == pytest.approx(
        predict_margins(fit, expected), abs=1e-5
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances), abs=1e-5
    )


def test_training_does_not_shuffle_per_tree_level(spark, fit):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        grow(fit.fitting, input_array(FEATURE_NAMES), SETTINGS, 6)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    upstream_stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in sorted(tracker.getJobInfo(job).stageIds)[:-1]
    }
    shuffles = [
        stage
        for stage in map(tracker.getStageInfo, upstream_stages)
        if stage and stage.numCompletedTasks
    ]
    assert 0 < len(shuffles) <= 3


def test_deep_trees_are_independent_of_partition_count(fit):
    deep_settings = replace(SETTINGS, depth=9, fewest_leaf_rows=5)

    def train_and_predict(estimated_count: int) -> list[float]:
        with BinnedRows(
            fit.fitting, estimated_count, input_array(FEATURE_NAMES), fit.cuts, 2
        ) as binned:
            return predict_margins(
                fit, grow(binned, input_array(FEATURE_NAMES), deep_settings, 3)
            )

    assert train_and_predict(1) == train_and_predict(250_000)


def test_bin_cuts_sample_only_low_hash_rows_and_are_independent_of_estimated_count(
    spark,
):
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "string(id) txkey", "int(id % 9 = 0) label", "double(id) a"
    )
    is_low_hash = xxhash64(lit("cuts"), lit(SETTINGS.seed), "txkey") < 0
    guarded_df = df.withColumn(
        "a", when(is_low_hash, col("a")).otherwise(raise_error("a high draw was taken"))
    )
    (expected,) = compute_bin_cuts(
        df, input_array(["a"]), SETTINGS.fraud_weight, SETTINGS.seed
    )
    for train_df, estimated_count in ((guarded_df, 40_000), (df, 4_000_000)):
        assert (
            FitSpec(train_df, estimated_count, df, ["a"], SETTINGS).cuts[0].tolist()
            == expected.tolist()
        )
