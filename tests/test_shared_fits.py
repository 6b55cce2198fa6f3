"""Tests comparing model variants trained in shared data passes with those trained separately. Uses synthetic data."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from cardrisk.modeling.binning import BinnedRows
from cardrisk.modeling.inputs import ModelInputs
from cardrisk.modeling.training import TrainingSet, train, train_variants
from cardrisk.modeling.trees import BoostingSettings
from cardrisk.sources.scratch import materialize

INPUTS = ModelInputs((), ("conam", "mad_conam", "city_score", "locdt"))
SETTINGS = BoostingSettings(max_trees=2, depth=2)


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    inputs = [
        f"nullif(double(pmod(hash(id, '{name}'), 100)), 7) AS {name}"
        for name in INPUTS.names
    ]
    label = "int(coalesce(conam * mad_conam / 50 + city_score, 200) + pmod(hash(-id), 60) > 200) AS label"
    df = spark.range(3000, numPartitions=2).selectExpr(
        "string(id) txkey", "id >= 2000 in_holdout", *inputs, label
    )
    return TrainingSet(materialize(df), INPUTS, None, 2000, col("in_holdout"))


@pytest.fixture
def passes(monkeypatch) -> list[BinnedRows]:
    """Record the BinnedRows instance used in each data pass during the test."""
    calls, original = [], BinnedRows._by_task
    monkeypatch.setattr(
        BinnedRows,
        "_by_task",
        lambda self, summary: calls.append(self) or original(self, summary),
    )
    return calls


def test_train_variants_matches_separate_training(data):
    variants = [
        (
            replace(
                SETTINGS, max_trees=6, leg_trees=3, trees_at_once=2, checkpoint_trees=2
            ),
            INPUTS,
        ),
        (
            replace(SETTINGS, depth=3, fraud_weight=2.0, row_share=0.6),
            INPUTS.without(["conam"]),
        ),
        (replace(SETTINGS, depth=0, max_trees=9, patience=1), INPUTS),
    ]

    def summarize(trained) -> tuple:
        scores = (
            trained.score(data.holdout).toArrow().sort_by("txkey")["score"].to_pylist()
        )
        return trained.stages, trained.model.threshold, trained.model.metrics, scores

    assert list(map(summarize, train_variants(data, variants))) == [
        summarize(train(data, *args)) for args in variants
    ]
