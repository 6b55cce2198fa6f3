"""Tests for checkpointed boosting on synthetic data: parity with a single fit, resumed runs and uninterrupted runs."""

import logging
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql.functions import avg, expr
from cardrisk.modeling import boosting
from cardrisk.modeling.boosting import FitSpec, fit_with_checkpoints, load_stages
from cardrisk.modeling.inputs import class_weight
from cardrisk.modeling.stages import StageMetrics
from cardrisk.modeling.trees import (
    BoostingSettings,
    add_margin,
    repartition_for_training,
    truncate_ensemble,
    grow,
    input_array,
)
from cardrisk.sources.scratch import materialize

FEATURE_NAMES = ("a", "b", "c", "d", "e")
SHORT_LEG_SETTINGS = BoostingSettings(
    max_trees=9, depth=3, leg_trees=3, trees_at_once=2, checkpoint_trees=2
)


@pytest.fixture(scope="module")
def fit(spark) -> FitSpec:
    feature_exprs = [
        f"nullif(double(pmod(hash(id, '{name}'), 100)), 7) AS {name}"
        for name in FEATURE_NAMES
    ]
    label_expr = (
        "int(coalesce(a * b / 50 + c, 200) + pmod(hash(-id), 60) > 230) AS label"
    )
    df = materialize(
        spark.range(12_000).selectExpr(
            "id", "string(id) AS txkey", *feature_exprs, label_expr
        )
    )
    return FitSpec(
        df.filter("id < 9000"),
        9000,
        df.filter("id >= 9000"),
        FEATURE_NAMES,
        SHORT_LEG_SETTINGS,
    )


@pytest.fixture(scope="module")
def unstopped(fit):
    return fit_with_checkpoints(fit)


@pytest.fixture
def legs(monkeypatch) -> list[tuple[int, int]]:
    """Record (existing tree count, new tree count) for each checkpoint interval trained during the test."""
    calls = []
    real_grow = boosting.grow
    real_trees_after = boosting.trees_after
    monkeypatch.setattr(
        boosting, "grow", lambda *args: calls.append((0, args[-1])) or real_grow(*args)
    )
    monkeypatch.setattr(
        boosting,
        "trees_after",
        lambda *args: calls.append((args[0].getNumTrees, args[-1]))
        or real_trees_after(*args),
    )
    return calls


def with_settings(fit: FitSpec, **overrides) -> FitSpec:
    return replace(fit, settings=replace(fit.settings, **overrides))


def predict_margins(fit: FitSpec, ensemble) -> list[float]:
    return (
        add_margin(fit.holdout, ensemble, input_array(FEATURE_NAMES))
        .toArrow()
        .sort_by("id")["margin"]
        .to_pylist()
    )


def interrupt_after(monkeypatch, tree_count: int) -> None:
    def failing_report(stages: list[StageMetrics]) -> None:
        if len(stages) == tree_count:
            raise ConnectionError("stopped by the test")

    monkeypatch.setattr(boosting, "_report", failing_report)


@pytest.mark.parametrize("cache_node_ids", [False, True])
def test_incremental_training_matches_single_fit(fit, cache_node_ids):
    baseline = grow(
        repartition_for_training(fit.fitting, fit.fitting_count),
        input_array(FEATURE_NAMES),
        SHORT_LEG_SETTINGS,
        6,
    )
    incremental, _ = fit_with_checkpoints(
        with_settings(fit, max_trees=6, trees_at_once=1, cache_node_ids=cache_node_ids)
    )
    assert incremental.treeWeights == baseline.treeWeights
    assert predict_margins(fit, incremental) == pytest.approx(
        predict_margins(fit, baseline), abs=1e-9
    )


def test_trees_sharing_residuals_reduce_loss_nearly_as_much_as_sequential_trees(
    spark, fit
):
    def compute_loss(ensemble) -> float:
        row_loss = class_weight() * expr("log1p(exp(-2 * (2 * label - 1) * margin))")
        return (
            add_margin(fit.fitting, ensemble, input_array(FEATURE_NAMES))
            .agg(avg(row_loss))
            .first()[0]
        )

    baseline = grow(
        repartition_for_training(fit.fitting, fit.fitting_count),
        input_array(FEATURE_NAMES),
        SHORT_LEG_SETTINGS,
        30,
    )
    batched, _ = fit_with_checkpoints(
        with_settings(fit, max_trees=30, leg_trees=10, trees_at_once=10)
    )
    initial_loss = compute_loss(truncate_ensemble(spark, baseline, 10))
    assert (
        initial_loss - compute_loss(batched)
        > 0.75 * (initial_loss - compute_loss(baseline))
        > 0
    )


def test_combined_learning_rate_per_pass_does_not_exceed_one():
    assert [
        BoostingSettings(learning_rate=rate).trees_per_pass
        for rate in (0.0765, 0.3, 1.0)
    ] == [10, 3, 1]


@pytest.mark.parametrize("trees", [3, 4, 9])
def test_stage_metrics_match_truncated_ensemble_predictions(
    spark, fit, unstopped, trees
):
    ensemble, stages = unstopped
    scored_df = add_margin(
        fit.holdout,
        truncate_ensemble(spark, ensemble, trees),
        input_array(FEATURE_NAMES),
    )
    confusion = Counter(
        (row.margin > 0, row.label)
        for row in scored_df.select("margin", "label").collect()
    )
    assert stages[trees - 1][:5] == (
        trees,
        confusion[True, 1],
        confusion[True, 0],
        confusion[False, 1],
        confusion[False, 0],
    )


def test_uninterrupted_fit_does_not_reload_trees_or_weights(
    fit, unstopped, monkeypatch
):
    monkeypatch.delattr(boosting, "read_nodes")
    monkeypatch.setattr(GBTClassificationModel, "treeWeights", None)
    assert fit_with_checkpoints(with_settings(fit, max_trees=5))[1] == unstopped[1][:5]


def test_interrupted_fit_resumes_from_checkpoint_with_same_result(
    spark, fit, unstopped, legs, tmp_path, monkeypatch
):
    interrupt_after(monkeypatch, 6)
    with pytest.raises(ConnectionError):
        fit_with_checkpoints(fit, str(tmp_path))
    assert load_stages(spark, str(tmp_path)) == unstopped[1][:6]

    repartitioned = replace(fit, fitting=materialize(fit.fitting.repartition(5, "b")))
    ensemble, stages = fit_with_checkpoints(repartitioned, str(tmp_path))
    assert legs == [(0, 3), (3, 3), (6, 3)]
    assert stages == unstopped[1] and predict_margins(fit, ensemble) == predict_margins(
        fit, unstopped[0]
    )


def test_checkpoints_are_reused_across_max_trees_but_not_data_or_other_settings(
    fit, unstopped, legs, tmp_path
):
    for max_trees in (3, 6, 4):
        ensemble, stages = fit_with_checkpoints(
            with_settings(fit, max_trees=max_trees), str(tmp_path)
        )
        assert stages == unstopped[1][:max_trees] and ensemble.getNumTrees == max_trees
    assert legs == [(0, 3), (3, 3)]

    relabelled = replace(
        fit,
        fitting=fit.fitting.withColumn("label", expr("if(id = 5, 1 - label, label)")),
    )
    fit_with_checkpoints(with_settings(relabelled, max_trees=1), str(tmp_path))
    fit_with_checkpoints(with_settings(relabelled, max_trees=1, depth=2), str(tmp_path))
    assert legs[2:] == [(0, 1), (0, 1)]
