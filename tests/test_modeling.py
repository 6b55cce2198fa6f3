"""Tests for the train/holdout split, model training and experiments, evaluated on holdout data."""

from collections import Counter
from dataclasses import replace
from math import log

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import avg, col, when
from cardrisk.features.table import derive_features
from cardrisk.modeling import encoding, queries
from cardrisk.modeling.inputs import ModelInputs, is_training_row
from cardrisk.modeling.model import ModelStore
from cardrisk.modeling.split import holdout_flag
from cardrisk.modeling.stages import StageMetrics, best_stage, apply_early_stopping
from cardrisk.modeling.training import prepare, train
from cardrisk.modeling.trees import (
    BoostingSettings,
    add_score,
    truncate_ensemble,
    get_session_settings,
)
from cardrisk.sources.scratch import materialize
from cardrisk.sources.tables import read_history
from tests.helpers import assert_same_rows, f1, roc_auc

FAST_SETTINGS = BoostingSettings(max_trees=2, depth=4)


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(derive_features(read_history(spark, medium_dir)))


@pytest.fixture(scope="module")
def data(features):
    return prepare(features.filter(is_training_row()))


@pytest.fixture(scope="module")
def trained(data):
    return train(data, BoostingSettings(max_trees=10))


@pytest.fixture(scope="module")
def store(spark, trained, tmp_path_factory):
    model_store = ModelStore(spark, str(tmp_path_factory.mktemp("model")))
    model_store.save(trained.model)
    return model_store


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_split_holds_out_exact_fraction_per_label(request, spark, folder):
    rows = queries.stratified_split(spark, request.getfixturevalue(folder)).collect()
    counts = Counter((row.label, row.split) for row in rows)
    for label in (0, 1):
        assert (
            abs(
                counts[label, "holdout"]
                - 0.35 * (counts[label, "holdout"] + counts[label, "train"])
            )
            <= 0.5
        )


def test_multi_pass_split_is_exact(spark):
    df = spark.range(6_000_000).selectExpr("id AS txkey", "int(id = 7) AS label")
    assert df.filter(holdout_flag(df)).groupBy("label").count().collect() == [
        (0, 2_100_000)
    ]


def test_split_depends_only_on_seed(spark, medium_dir):
    df = read_history(spark, medium_dir).filter(is_training_row())

    def get_holdout_keys(source_df, seed):
        return {
            row.txkey
            for row in source_df.filter(holdout_flag(source_df, seed=seed))
            .select("txkey")
            .collect()
        }

    holdout_keys = get_holdout_keys(df, 40)
    assert get_holdout_keys(df.repartition(7, "conam"), 40) == holdout_keys
    assert len(get_holdout_keys(df, 41) & holdout_keys) / len(
        holdout_keys
    ) == pytest.approx(0.35, abs=0.03)
    fractions = df.groupBy("batch").agg(avg(holdout_flag(df).cast("int"))).collect()
    assert [fraction for _, fraction in fractions] == pytest.approx(
        [0.35] * 3, abs=0.04
    )


def test_model_detects_holdout_fraud_at_best_f1_threshold(data, trained):
    holdout = trained.score(data.holdout).toArrow().to_pydict()
    labels = holdout["label"]
    scores = holdout["score"]
    model = trained.model
    fraud_scores = sorted({score for label, score in zip(labels, scores) if label})
    assert model.threshold == max(
        fraud_scores,
        key=lambda cutoff: f1(labels, [score >= cutoff for score in scores]),
    )
    assert model.metrics["applied_f1"] == pytest.approx(
        f1(labels, [score > model.threshold for score in scores])
    )
    assert model.metrics["applied_f1"] >= 0.4
    assert roc_auc(labels, scores) >= 0.8


def test_stage_metrics_match_truncated_ensemble_predictions(spark, data, trained):
    model = trained.model
    assert [stage.trees for stage in trained.stages] == list(range(1, 11))
    assert model.ensemble.getNumTrees == best_stage(trained.stages).trees
    assert best_stage(trained.stages).f1 >= 0.5
    for stage in (trained.stages[0], best_stage(trained.stages)):
        scored_df = add_score(
            data.holdout,
            truncate_ensemble(spark, model.ensemble, stage.trees),
            model.inputs,
        )
        confusion = Counter(
            (row.score > 0.5, row.label)
            for row in scored_df.select("score", "label").collect()
        )
        assert stage[1:5] == (
            confusion[True, 1],
            confusion[True, 0],
            confusion[False, 1],
            confusion[False, 0],
        )


def test_single_shallow_tree_retains_f1_with_exclusive_threshold(data):
    metrics = train(data, BoostingSettings(max_trees=1, depth=3)).model.metrics
    assert metrics["applied_f1"] >= 0.9 * metrics["f1"] > 0


def test_early_stopping_patience_resets_only_on_strict_improvement():
    stages = [
        StageMetrics(i + 1, 0, 0, 0, 0, f1_score)
        for i, f1_score in enumerate([0.1, 0.3, 0.2, 0.3, 0.9])
    ]
    assert [len(apply_early_stopping(stages, patience)) for patience in (1, 2, 3)] == [
        3,
        4,
        5,
    ]
    assert best_stage(stages[:4]).trees == 2


def test_training_stops_early_with_high_max_trees(data):
    stages = train(
        data, replace(FAST_SETTINGS, max_trees=5000, patience=1, depth=1)
    ).stages
    assert len(stages) == best_stage(stages).trees + 1 < 20


def test_training_stops_early_with_default_tree_depth(data):
    trained = train(data, BoostingSettings(max_trees=5000, patience=5))
    assert (
        len(trained.stages) - 5
        == trained.model.ensemble.getNumTrees
        == best_stage(trained.stages).trees
        > 1
    )


def test_session_settings_match_library_defaults(spark):
    assert get_session_settings(spark) == BoostingSettings()


def test_model_is_independent_of_core_count(spark, monkeypatch):
    df = spark.range(130_000).selectExpr(
        "string(id) AS txkey",
        "id % 97 AS mcc",
        "hash(id) % 99 AS conam",
        "int(conam + hash(-id) % 60 > 90) AS label",
    )

    def train_and_score(num_cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        model = train(
            prepare(df, ModelInputs(("mcc",), ("conam",))), FAST_SETTINGS
        ).model
        return model.threshold, sorted(
            model.score(df.filter("txkey LIKE '%77'")).collect()
        )

    assert train_and_score(4) == train_and_score(8)


def test_training_uses_capped_sample_and_evaluates_on_full_holdout(data):
    settings = replace(FAST_SETTINGS, most_fitting_rows=data.fitting_count // 2)
    assert data.fit(settings, data.inputs).fitting.count() == pytest.approx(
        settings.most_fitting_rows, rel=0.05
    )
    assert sum(train(data, settings).stages[0][1:5]) == data.holdout.count()


def test_reloaded_model_produces_same_scores(features, data, trained, store):
    reloaded = store.load()
    expected_df = trained.score(data.holdout).select("txkey", "score")
    assert (reloaded.threshold, reloaded.inputs, reloaded.settings) == (
        trained.model.threshold,
        ModelInputs(),
        trained.model.settings,
    )
    assert_same_rows(
        reloaded.score(features.drop("label").join(expected_df, "txkey", "left_semi")),
        expected_df,
    )


def test_scores_are_unchanged_when_category_tables_exceed_broadcast_limit(
    features, trained, monkeypatch
):
    broadcast_scores = trained.model.score(features).toArrow()
    monkeypatch.setattr(encoding, "MOST_BROADCAST_BYTES", 4000)
    assert_same_rows(trained.model.score(features), broadcast_scores)


def test_scoring_handles_nulls_and_unseen_categories(spark, awkward_dir, trained):
    history_df = read_history(spark, awkward_dir)
    scores = trained.model.score(derive_features(history_df)).collect()
    assert len(scores) == history_df.count()
    assert all(0 <= row.score <= 1 for row in scores)


def test_scoring_raises_on_missing_input_columns(features, trained):
    with pytest.raises(ValueError, match="city_score, mcc"):
        trained.model.score(features.drop("mcc", "city_score"))


def test_training_requires_labels_and_valid_settings(features):
    with pytest.raises(ValueError, match="no labelled rows"):
        prepare(features.filter(col("label").isNull()))
    with pytest.raises(ValueError, match="max_trees"):
        BoostingSettings(max_trees=5001)
    with pytest.raises(ValueError, match="1 to 10 columns"):
        ModelInputs().with_crosses([ModelInputs().categorical])


def test_holdout_labels_do_not_leak_into_encoded_features(features):
    in_holdout = col("seq") % 3 == 0
    df = features.filter(is_training_row())
    flipped_df = df.withColumn(
        "label", when(in_holdout, 1 - col("label")).otherwise(col("label"))
    )
    inputs = ModelInputs(numeric=()).with_crosses([["mcc", "hour"]])
    assert_same_rows(
        *(
            prepare(source_df, inputs, in_holdout).rows.drop("label")
            for source_df in (flipped_df, df)
        )
    )
