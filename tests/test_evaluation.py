"""Tests for threshold search and calibration against hand-computed cases and brute-force references."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardrisk.evaluation import queries
from cardrisk.evaluation.calibration import fit_calibration
from cardrisk.evaluation.curves import (
    find_best_thresholds,
    compute_operating_points,
    count_labels_by_score,
)
from cardrisk.evaluation.scores import get_labelled_scores
from cardrisk.evaluation.thresholds import find_approx_best_threshold
from cardrisk.functions.metrics import prediction
from cardrisk.sources.tables import read_table, create_small_df


def make_scores_df(spark, rows):
    return create_small_df(spark, rows, "score double, label int")


def best(rows):
    return find_best_thresholds(
        compute_operating_points(count_labels_by_score(rows))
    ).first()


def test_threshold_is_inclusive_when_tuned_and_exclusive_when_applied(spark):
    result = best(
        make_scores_df(
            spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 1), (0.4, 0), (0.2, 0)]
        )
    )
    assert (
        result.threshold,
        result.precision,
        result.recall,
        result.f1,
        result.applied_f1,
    ) == (0.7, 3 / 4, 1, 6 / 7, 2 / 5)


def test_non_fraud_top_score_is_not_selected_as_threshold(spark):
    result = best(make_scores_df(spark, [(0.9, 0), (0.5, 1)]))
    assert (result.threshold, result.f1) == (0.5, 2 / 3)


def test_f1_ties_are_broken_by_lowest_threshold(spark):
    assert (
        best(make_scores_df(spark, [(0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1)])).threshold
        == 0.6
    )


def test_prediction_is_null_for_invalid_probabilities(spark):
    scores_df = make_scores_df(
        spark, [(0.5, 0), (0.6, 0), (float("nan"), 0), (1.1, 0), (None, 0)]
    )
    predictions = scores_df.select(
        prediction(0.5), prediction(0.5, inclusive=True)
    ).collect()
    assert predictions == [(0, 1), (1, 1), (None, None), (None, None), (None, None)]


def assert_near_best_f1(result, rows):
    flagged_df = rows.filter(col("score") >= result.threshold)
    assert (result.row_count, result.fraud_count) == rows.agg(
        count("*"), F.sum("label")
    ).first()
    assert (result.tp, result.fp) == flagged_df.agg(
        F.sum("label"), F.sum(1 - col("label"))
    ).first()
    assert result.f1 == 2 * result.tp / (result.tp + result.fp + result.fraud_count)
    assert result.f1 >= best(rows).f1 - 0.0025


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_threshold_is_near_optimal(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    (result,) = queries.approx_best_threshold(spark, data_dir).collect()
    assert_near_best_f1(
        result, get_labelled_scores(read_table(spark, data_dir, "legacy_scores"))
    )


def test_approx_threshold_handles_scores_clustered_near_zero(spark):
    rng = random.Random(4)
    samples = [rng.random() for _ in range(60_000)]
    scores_df = make_scores_df(
        spark, [(sample * 1e-9, int(rng.random() < sample**4)) for sample in samples]
    )
    assert_near_best_f1(find_approx_best_threshold(scores_df).first(), scores_df)


def test_approx_threshold_handles_no_fraud_and_empty_input(spark, empty_dir):
    assert find_approx_best_threshold(make_scores_df(spark, [(0.3, 0)])).collect() == [
        (1, 0, 0.0, 0, 1, 0.0)
    ]
    assert queries.approx_best_threshold(spark, empty_dir).collect() == []


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_calibration_converges_to_maximum_likelihood(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    (fit,) = queries.calibrate_scores(spark, data_dir).collect()
    rows = get_labelled_scores(read_table(spark, data_dir, "legacy_scores")).collect()
    clipped = [min(max(row.score, 0.000001), 0.999999) for row in rows]
    log_odds = [math.log(score / (1 - score)) for score in clipped]
    calibrated = [1 / (1 + math.exp(-fit.intercept - fit.slope * x)) for x in log_odds]

    def compute_log_loss(probabilities):
        return -sum(
            math.log(p if row.label else 1 - p) for row, p in zip(rows, probabilities)
        ) / len(rows)

    assert (fit.row_count, fit.fraud_count) == (
        len(rows),
        sum(row.label for row in rows),
    )
    assert sum(calibrated) == pytest.approx(fit.fraud_count, abs=1e-7)
    assert sum(
        (row.label - p) * x for row, p, x in zip(rows, calibrated, log_odds)
    ) == pytest.approx(0, abs=1e-7)
    assert (fit.log_loss_before, fit.log_loss_after) == pytest.approx(
        (compute_log_loss(clipped), compute_log_loss(calibrated)), rel=1e-9
    )


def test_calibration_reproduces_two_observed_rates(spark):
    scores_df = make_scores_df(
        spark, [(0.5, 1)] + [(0.5, 0)] * 9 + [(0.9, 1), (0.9, 0)]
    )
    calibrated_df = scores_df.select(
        "score", fit_calibration(scores_df).probability()
    ).distinct()
    assert dict(calibrated_df.collect()) == pytest.approx({0.5: 0.1, 0.9: 0.5})


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0.2, 0), (0.4, 0)],
        [(0.3, 0), (0.3, 1)],
        [(0.2, 1), (0.4, 0)],
        [(0.2, 0), (0.4, 0), (0.4, 1), (0.6, 1)],
    ],
    ids=["no rows", "one class", "one score", "separated", "touching"],
)
def test_calibration_is_undefined_without_finite_mle(spark, rows):
    fit = fit_calibration(make_scores_df(spark, rows))
    assert (fit.row_count, fit.intercept, fit.slope, fit.log_loss_after) == (
        len(rows),
        None,
        None,
        None,
    )
    assert (fit.log_loss_before is None) == (not rows)
