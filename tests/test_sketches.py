"""Tests that approximate statistics stay within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardrisk.modeling.queries import assemble_model_input
from cardrisk.profiling import queries
from cardrisk.profiling.correlation import correlations
from cardrisk.profiling.density import estimate_class_densities
from cardrisk.profiling.sketches import estimate_distinct_cards, find_heavy_hitters
from cardrisk.sources.tables import create_small_df
from cardrisk.statements import load_sql
from tests.helpers import run_sql, session_setting


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def transactions(data_dir: str) -> list[dict]:
    return run_sql("SELECT * FROM card_txns", data_dir).to_pylist()


def is_within_rank_bounds(
    estimate: float, sorted_values: list[float], q_low: float, q_high: float
) -> bool:
    count = len(sorted_values)
    min_rank = max(1, math.floor(q_low * count))
    max_rank = min(count, math.ceil(q_high * count) + 1)
    return (
        sorted_values[min_rank - 1] - 1e-6
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-6
    )


def test_approx_group_medians_are_within_one_percent_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for row in transactions(data_dir):
        for dimension in ("mcc", "mchno"):
            if (
                row[dimension] is not None
                and row["conam"] is not None
                and math.isfinite(row["conam"])
            ):
                amounts[dimension, str(row[dimension])].append(row["conam"])
    actual = queries.approx_group_medians(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(values)) for group, values in amounts.items()
    )
    assert all(
        is_within_rank_bounds(row.approx_median, sorted(amounts[row[:2]]), 0.49, 0.51)
        for row in actual
    )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    inputs = (
        run_sql(load_sql(assemble_model_input), data_dir)
        .drop_columns("weight")
        .to_pylist()
    )
    samples = defaultdict(list)
    for row in inputs:
        for name, value in row.items():
            if isinstance(value, float) and row["label"] in (0, 1):
                samples[name, row["label"]].append(value)
    actual = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == dict.fromkeys(samples, 7)
    for row in actual:
        quantile = row.percentile / 100
        sorted_values = sorted(samples[row[:2]])
        assert row.value_count == len(sorted_values)
        assert is_within_rank_bounds(
            row.estimate, sorted_values, quantile - 0.002, quantile + 0.002
        )


def test_binned_density_error_is_within_one_percent_of_peak(spark, data_dir):
    exact = run_sql(load_sql(queries.feature_density_by_label), data_dir).to_pylist()
    actual = {
        row[:3]: row
        for row in queries.approx_feature_density(spark, data_dir).collect()
    }
    peaks = defaultdict(float)
    for point in exact:
        peaks[point["feature"], point["label"]] = max(
            peaks[point["feature"], point["label"]], point["density"]
        )
    assert len(actual) == len(exact)
    for point in exact:
        estimate = actual[point["feature"], point["label"], point["point"]]
        assert estimate.x == pytest.approx(point["x"], abs=1e-6)
        assert (
            abs(estimate.density - point["density"])
            <= 0.01 * peaks[point["feature"], point["label"]]
        )


def test_density_matches_hand_computed_values(spark):
    df = create_small_df(
        spark,
        [(0, 1.0), (0, 2.0), (0, 4.0), (1, 3.0), (1, 3.0), (None, 9.0)],
        "label int, size double",
    )
    curve = estimate_class_densities(df, {"size": "size"}).orderBy("point").collect()
    assert [row.label for row in curve] == [0] * 200
    assert (curve[0].bandwidth, curve[0].x, curve[-1].x) == pytest.approx(
        (1.226208, -2.678624, 7.678624)
    )
    assert np.interp(
        2, [row.x for row in curve], [row.density for row in curve]
    ) == pytest.approx(0.214895, abs=1e-4)


def test_approx_distinct_cards_is_within_tolerance_for_every_group(spark, data_dir):
    cards_by_group = defaultdict(list)
    for row in transactions(data_dir):
        for dimension in ("mchno", "mcc", "stocn"):
            if row["cano"] is not None and row[dimension] is not None:
                for scope in (str(row["batch"]), "all"):
                    cards_by_group[dimension, str(row[dimension]), scope].append(
                        row["cano"]
                    )
    actual = queries.approx_distinct_cards(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*group, len(cards)) for group, cards in cards_by_group.items()
    )
    for row in actual:
        assert row.approx_cards >= 1
        assert row.approx_cards == pytest.approx(
            len(set(cards_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_distinct_cards_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "string(id % 300000) AS cano", "0 AS stocn", "int(id div 200000) AS batch"
    )
    actual = dict(
        estimate_distinct_cards(df, ["stocn"]).select("scope", "approx_cards").collect()
    )
    assert actual == pytest.approx(
        {"0": 200_000, "1": 200_000, "all": 300_000}, rel=0.03
    )


def assert_heavy_hitters(actual: list, rows: list[dict], dimension: str) -> None:
    counts = Counter(row[dimension] for row in rows if row[dimension] is not None)
    heavy_hitters = {row.key_value: row for row in actual if row.dimension == dimension}
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= set(
        heavy_hitters
    )
    for value, row in heavy_hitters.items():
        assert row.total_count == total
        assert (
            counts[value] >= 0.005 * total
            and abs(row.approx_count - counts[value]) <= 0.005 * total
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    actual = queries.approx_heavy_keys(spark, data_dir).collect()
    rows = transactions(data_dir)
    for dimension in ("mchno", "acqic", "cano", "chid"):
        assert_heavy_hitters(actual, rows, dimension)


def test_early_heavy_hitter_is_not_evicted_by_later_keys(spark):
    keys = ["early"] * 400 + [f"rival{i // 20}" for i in range(39_600)]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        actual = find_heavy_hitters(
            create_small_df(spark, zip(keys), "key string").coalesce(1), ["key"]
        ).collect()
    assert_heavy_hitters(actual, [{"key": key} for key in keys], "key")


def test_correlations_are_stable_for_large_offsets_and_null_for_constants(spark):
    df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "1e9 + id % 10 / 8 AS a",
        "-2D * (id % 10) AS b",
        "if(id % 10 = 3, id / 3, NULL) AS c",
        "0.1D AS d",
    )
    actual = {row[:2]: row[2:] for row in correlations(df, df.columns).collect()}
    assert actual.pop(("a", "b")) == (3000, pytest.approx(-1, abs=1e-6))
    assert actual == {
        ("a", "c"): (300, None),
        ("a", "d"): (3000, None),
        ("b", "c"): (300, None),
        ("b", "d"): (3000, None),
        ("c", "d"): (300, None),
    }
