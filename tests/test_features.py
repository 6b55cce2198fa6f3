"""Tests for the feature table, covering hand-computed cases and invariants."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reverse

from cardrisk.features.cards import (
    add_interval_stats,
    add_time_gaps,
    compute_card_features,
)
from cardrisk.features.point_in_time import compute_prior_activity
from cardrisk.features.steps import filter_period
from cardrisk.features.table import FeatureSettings, add_clock_features, derive_features
from cardrisk.features.velocity import compute_velocity_features
from cardrisk.functions.clock import event_second
from cardrisk.investigation.behaviour import detect_gap_outliers
from cardrisk.operators.groups import Groups
from cardrisk.schema import FEATURES, HISTORY_TYPES
from cardrisk.sources.tables import read_history, create_small_df
from tests.awkward_data import to_arrow_table
from tests.helpers import assert_same_rows

COLUMNS = (
    "txkey",
    "chid",
    "cano",
    "locdt",
    "loctm",
    "conam",
    "mcc",
    "mchno",
    "scity",
    "stocn",
)

# t1 is first by input order and t2 by event time. t3 and t4 straddle both midnight and the cutoff day.
SAMPLE_ROWS = [
    ("t1", "H1", "A", 1, 120000, 100, 10, "M1", 1, 0),
    ("t2", "H1", "A", 1, 93015, 50, 10, "M2", 1, 0),
    ("t3", "H1", "A", 30, 235959, 300, 20, "M1", 1, 0),
    ("t4", "H1", "A", 31, 1, 1000, None, "M1", None, 5),
    ("t5", "H1", "B", 10, 0, 20, 10, "M2", 2, 0),
    ("t6", "H1", "B", 40, 0, 40, 20, "M3", 2, 0),
    ("t7", "H1", "C", 45, 30000, 70, 20, "M3", 3, 0),
    ("t8", "H2", "D", 50, 500, 10, 10, "M1", 1, 0),
]


def expand_per_card(a, b, c, d) -> list:
    return [a, a, a, a, b, b, c, d]


EXPECTED_FEATURES = {
    "card_transaction_count": expand_per_card(4, 2, 1, 1),
    "customer_total_transactions": expand_per_card(7, 7, 7, 1),
    "card_transaction_ratio_before_30": expand_per_card(0.75, 0.25, None, None),
    "card_transaction_ratio_after_30": expand_per_card(1 / 3, 1 / 3, 1 / 3, 1),
    "ratio_change": expand_per_card(-5 / 9, 1 / 3, None, None),
    "previous_transaction_date": [None, 1, 1, 30, None, 10, None, None],
    "days_since_last_transaction": [-1, 0, 29, 1, -1, 30, -1, -1],
    "total_transactions": expand_per_card(4, 2, 1, 1),
    "first_use_date": expand_per_card(1, 10, 45, 50),
    "last_use_date": expand_per_card(31, 40, 45, 50),
    "days_active": expand_per_card(31, 31, 1, 1),
    "average_use_frequency": expand_per_card(7.75, 15.5, 1, 1),
    "mad_conam": expand_per_card(125, 10, 0, 0),
    "conam_diff_from_mad": [-25, -75, 175, 875, 10, 30, 70, 10],
    "difference_seconds": [8985, -1, 2548799, 2, -1, 2592000, -1, -1],
    "avg_interval": expand_per_card(852595.333333, 2592000, -1, -1),
    "std_interval": expand_per_card(1468962.331948, None, -1, -1),
    "median_conam_per_mcc": [35, 35, 70, None, 35, 70, 70, 35],
    "conam_diff_mcc": [65, 15, 230, None, -15, -30, 0, -25],
    "mcc_count_per_cano": [1, 2, 1, None, 1, 1, 1, 1],
    "mcc_freq_ratio": [0.25, 0.5, 0.25, None, 0.5, 0.5, 1, 1],
    "median_conam_per_mchno": [200, 35, 200, 200, 35, 55, 55, 200],
    "conam_diff_mchno": [-100, 15, 100, 800, -15, -15, 15, -190],
    "mchno_count_per_cano": [1, 1, 2, 3, 1, 1, 1, 1],
    "mchno_freq_ratio": [0.25, 0.25, 0.5, 0.75, 0.5, 0.5, 1, 1],
    "city_score": [100, 100, 100, None, 50, 50, 0, 0],
    "country_score": [100, 100, 100, 0, 50, 50, 0, 0],
    "hour": [12, 9, 23, 0, 0, 0, 3, 0],
    "loctm_seconds": [43200, 34215, 86399, 1, 0, 0, 10800, 300],
}


def make_history_df(spark, rows):
    records = [
        dict(zip(COLUMNS, row), batch=0, seq=seq) for seq, row in enumerate(rows)
    ]
    return spark.createDataFrame(to_arrow_table("card_txns", records))


def collect_columns(rows) -> dict[str, list]:
    return rows.toArrow().sort_by("txkey").to_pydict()


@pytest.fixture(scope="module")
def eight_featured(spark):
    return collect_columns(derive_features(make_history_df(spark, SAMPLE_ROWS)))


@pytest.mark.parametrize("feature", FEATURES)
def test_feature_matches_hand_computed_values(eight_featured, feature):
    assert eight_featured[feature] == pytest.approx(EXPECTED_FEATURES[feature])


def test_settings_override_cutoff_day_and_count_merchants_by_mcc(spark):
    settings = FeatureSettings(cutoff_day=10, merchant_count_from_mcc=True)
    features = collect_columns(
        derive_features(make_history_df(spark, SAMPLE_ROWS), settings)
    )
    assert features["card_transaction_ratio_before_30"] == pytest.approx(
        expand_per_card(2 / 3, 1 / 3, None, None)
    )
    assert features["mchno_count_per_cano"] == EXPECTED_FEATURES["mcc_count_per_cano"]
    assert features["mchno_freq_ratio"] == EXPECTED_FEATURES["mcc_freq_ratio"]


def test_extreme_days_and_amounts_do_not_overflow(spark):
    rows = [
        ("a", "H", "A", -(2**31), 0, 1.5e308, 1, "M", 1, 0),
        ("b", "H", "A", 2**31 - 1, 0, 1.7e308, 1, "M", 1, 0),
    ]
    features = collect_columns(derive_features(make_history_df(spark, rows)))
    assert features["days_active"] == [None, None]
    assert features["average_use_frequency"] == [2**31, 2**31]
    assert features["difference_seconds"] == [-1, (2**32 - 1) * 86400]
    assert features["median_conam_per_mcc"] == pytest.approx([1.6e308, 1.6e308])
    assert features["city_score"] == [None, None]


def test_rolling_sum_is_exact_after_large_amount_leaves_window(spark):
    rows = [
        ("a", "H", "A", 0, 0, 1e18),
        ("b", "H", "A", 0, 5959, 0.25),
        ("c", "H", "A", 0, 10000, 0.5),
    ]
    assert collect_columns(compute_velocity_features(make_history_df(spark, rows)))[
        "amount_1h"
    ] == [1e18, 1e18, 0.75]


@pytest.mark.parametrize("clock", [None, -1, 60, 126000, 240000, 1234567])
def test_invalid_time_returns_nulls_or_raises_in_strict_mode(spark, clock):
    df = create_small_df(spark, [(500,), (clock,)], "loctm int")
    assert add_clock_features(df).collect() == [
        ("000500", True, 0, 300),
        (None, False, None, None),
    ]
    with pytest.raises(PySparkException, match="missing or impossible clock time"):
        add_clock_features(df, strict=True).collect()


def test_features_are_independent_of_labels_and_row_order(spark, awkward_dir):
    history = read_history(spark, awkward_dir)
    modified_df = history.withColumn("label", lit(1)).repartition(5, reverse("txkey"))
    assert_same_rows(
        derive_features(modified_df).drop("label"),
        derive_features(history).drop("label"),
    )


def test_point_in_time_features_do_not_leak_future_transactions(spark, awkward_dir):
    history = read_history(spark, awkward_dir)
    earlier = history.filter(event_second() < 31 * 86400)
    assert_same_rows(
        compute_prior_activity(history).join(earlier, "txkey", "left_semi"),
        compute_prior_activity(earlier),
    )


def test_wide_rows_are_shuffled_once_and_stay_in_jvm(spark, medium_dir, capsys):
    derive_features(read_history(spark, medium_dir)).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    wide_shuffles = [
        node
        for node in plan_nodes
        if ") Exchange" in node and ("acqic" in node or "_others" in node)
    ]
    assert len(wide_shuffles) == 1
    assert not [
        node
        for node in plan_nodes
        if any(
            keyword in node
            for keyword in (
                "Python",
                "Arrow",
                "Cartesian",
                "NestedLoop",
                "SinglePartition",
            )
        )
    ]


def test_split_hot_keys_with_constant_gaps_have_zero_stddev_and_no_outliers(
    splitting_spark,
):
    second = "(id div 12) * (7 + 13 * (id % 12))"
    history = splitting_spark.range(0, 6000, 1, 7).selectExpr(
        "string(id) AS txkey",
        "string(id % 12) AS cano",
        f"int({second} div 86400) AS locdt",
        f"int({second} % 86400 div 3600 * 10000 + {second} % 3600 div 60 * 100 + {second} % 60) AS loctm",
        "0 AS batch",
        "id AS seq",
    )
    card_groups = Groups.of(history, "cano")
    assert len(card_groups.heavy) == 12 and detect_gap_outliers(history).isEmpty()
    assert (
        add_interval_stats(add_time_gaps(history, card_groups), card_groups)
        .filter("std_interval != 0")
        .isEmpty()
    )


def test_filter_period_splits_rows_with_non_null_day_at_cutoff(spark, awkward_dir):
    earlier, later = (
        filter_period(spark, awkward_dir, later=later) for later in (False, True)
    )
    assert (
        earlier.agg(F.max("locdt")).first()[0]
        <= 30
        < later.agg(F.min("locdt")).first()[0]
    )
    assert_same_rows(
        earlier.union(later), read_history(spark, awkward_dir).dropna(subset="locdt")
    )


def test_card_window_partition_count_scales_with_history_size(spark, capsys):
    def get_partition_count(row_count: int) -> int:
        column_exprs = [
            f"CAST(id div 10 AS {dtype}) AS {name}"
            for name, dtype in HISTORY_TYPES.items()
        ]
        compute_card_features(
            Groups.of(spark.range(row_count).selectExpr(column_exprs), "cano")
        ).explain()
        (count,) = re.findall(
            r"hashpartitioning\(cano#\d+, (\d+)\)", capsys.readouterr().out
        )
        return int(count)

    for row_count in (4_000_000, 16_000_000):
        assert row_count / get_partition_count(row_count) < 150_000
