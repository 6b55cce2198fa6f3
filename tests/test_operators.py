"""Tests comparing the generic operators with brute-force results, with and without splitting of skewed groups."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardrisk.operators.components import connected_components
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup, apply_bloom_filter
from cardrisk.operators.medians import group_medians
from cardrisk.operators.running_median import add_prior_median, range_order_statistics
from cardrisk.operators.runs import add_session_start
from cardrisk.operators.slices import RangeSlices
from cardrisk.operators.windows import (
    GroupSum,
    MaxBefore,
    MinBefore,
    SumBefore,
    add_running_aggregates,
    add_group_aggregates,
)
from cardrisk.sources.tables import create_small_df
from tests.helpers import session_setting

SCHEMA = "txkey int, key string, time bigint, value double"


def make_skewed_rows(num_rows: int = 1500) -> list[tuple]:
    """Generate rows where about half share a key and half of those a timestamp. Values drift to shift the median."""
    rng = random.Random(5)
    rows = []
    for txkey in range(num_rows):
        key = rng.choice(["hot", "hot", "hot", None, "warm", f"k{rng.randrange(60)}"])
        time = rng.choice([100, 100, 100, None, rng.randrange(200), rng.randrange(200)])
        value = rng.choice([None, 7.0, *[float((time or 0) + rng.randrange(40))] * 4])
        rows.append((txkey, key, time, value))
    return rows


ROWS = make_skewed_rows()


@pytest.fixture(params=["spark", "splitting_spark"])
def groups(request) -> Groups:
    key_groups = Groups.of(
        create_small_df(request.getfixturevalue(request.param), ROWS, SCHEMA), "key"
    )
    assert bool(key_groups.heavy) == (request.param == "splitting_spark")
    return key_groups


def collect_by_txkey(rows, *columns) -> dict:
    return {row[0]: tuple(row[1:]) for row in rows.select("txkey", *columns).collect()}


def values_for_key(key, predicate=lambda row: True) -> list[float]:
    return [
        row[3]
        for row in ROWS
        if row[1] == key and row[3] is not None and predicate(row)
    ]


def test_group_aggregates_cover_whole_group(groups):
    result_df = add_group_aggregates(
        groups, {"size": count("value"), "top": F.max("value")}
    )
    expected = {
        txkey: (
            (len(values_for_key(key)), max(values_for_key(key), default=None))
            if key
            else (None, None)
        )
        for txkey, key, _, _ in ROWS
    }
    assert collect_by_txkey(result_df, "size", "top") == expected


def test_running_aggregates_follow_sort_order(groups):
    value = col("value")
    aggregates = {
        "a": SumBefore(value),
        "b": MaxBefore(value),
        "c": MinBefore(value),
        "d": GroupSum(value),
    }
    result_df = add_running_aggregates(groups, [-col("txkey")], aggregates)
    expected = {}
    for txkey, key, _, _ in ROWS:
        prior = values_for_key(key, lambda row: row[0] > txkey)
        aggregates = (
            sum(prior),
            max(prior, default=None),
            min(prior, default=None),
            sum(values_for_key(key)),
        )
        expected[txkey] = aggregates if key else (None,) * 4
    assert collect_by_txkey(result_df, *"abcd") == expected


def test_running_aggregates_support_extra_partition_columns(groups):
    result_df = add_running_aggregates(
        groups, [col("txkey")], {"alike": SumBefore(col("value"), within=("time",))}
    )
    expected = {
        txkey: (
            (
                None
                if None in (key, time)
                else sum(
                    values_for_key(key, lambda row: row[0] < txkey and row[2] == time)
                )
            ),
        )
        for txkey, key, time, _ in ROWS
    }
    assert collect_by_txkey(result_df, "alike") == expected


def test_running_aggregates_exclude_tied_rows(groups):
    timed_groups = groups.over(groups.rows.filter(col("time").isNotNull()))
    result_df = add_running_aggregates(
        timed_groups, [col("time")], {"earlier": SumBefore(col("value"))}, ties=True
    )
    expected = {
        txkey: (
            (
                sum(
                    values_for_key(
                        key, lambda row: row[2] is not None and row[2] < time
                    )
                )
                if key
                else None
            ),
        )
        for txkey, key, time, _ in ROWS
        if time is not None
    }
    assert collect_by_txkey(result_df, "earlier") == expected


def test_group_median_and_mad_are_exact(groups):
    expected = {}
    for key in {row[1] for row in ROWS if row[1] and row[3] is not None}:
        values = values_for_key(key)
        median = statistics.median(values)
        expected[key] = (
            len(values),
            median,
            statistics.median(abs(value - median) for value in values),
        )
    result_df = group_medians(groups, "value", with_mad=True).select(
        "key", "value_count", "median", "mad"
    )
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == expected


def test_prior_median_is_exact_across_arrow_batches(groups):
    expected = {}
    for txkey, key, time, _ in ROWS:
        prior = values_for_key(
            key, lambda row: None not in (key, time, row[2]) and row[2] < time
        )
        expected[txkey] = (statistics.median(prior) if prior else None,)
    with session_setting(
        groups.rows.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"
    ):
        assert (
            collect_by_txkey(
                add_prior_median(groups, "time", "value", "middle"), "middle"
            )
            == expected
        )


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=20))
def test_range_order_statistics_match_sorted_slices(values):
    cases = [
        (start, end, rank)
        for end in range(len(values) + 1)
        for start in range(end)
        for rank in range(end - start)
    ]
    actual = range_order_statistics(np.array(values), *np.array(cases).T)
    assert actual.tolist() == [
        sorted(values[start:end])[rank] for start, end, rank in cases
    ]


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_returns_one_row_per_input_row(groups, match_nulls):
    entries = {"hot": 1, "k3": 2, None: 3, "absent": 4}
    lookup_df = create_small_df(
        groups.rows.sparkSession, entries.items(), "key string, entry int"
    )
    actual = (
        lookup(groups, lookup_df, match_nulls=match_nulls)
        .select("txkey", "entry")
        .collect()
    )
    assert sorted(actual) == [
        (txkey, entries.get(key) if key or match_nulls else None)
        for txkey, key, _, _ in ROWS
    ]


def test_lookup_rejects_mismatched_join_key_types(groups):
    with pytest.raises(TypeError, match="same types"):
        lookup(groups, groups.rows.sparkSession.range(1).toDF("key"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(splitting_spark):
    keys_df = splitting_spark.range(0, 200_000, step=100)
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            splitting_spark.range(200_000), keys_df, "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 200_000, 100)) and len(matched_ids) < 2_050


def test_nested_interval_does_not_end_session(spark):
    intervals_df = create_small_df(
        spark,
        [(1, "a", 0, 100), (2, "a", 5, 6), (3, "a", 109, 109), (4, "a", 119, 120)],
        "txkey int, key string, first int, last int",
    )
    sessions_df = add_session_start(
        Groups.of(intervals_df, "key"), "first", "last", 10, "run"
    )
    assert collect_by_txkey(sessions_df, "run") == {
        1: (0,),
        2: (0,),
        3: (0,),
        4: (119,),
    }


def test_hot_key_is_split_into_small_partitions(spark):
    num_rows = 2_400_000
    df = spark.range(num_rows).selectExpr(
        "id AS txkey",
        "if(id % 3 = 0, -1, id div 5) AS key",
        "if(id % 2 = 0, 7, id) AS time",
    )
    groups = Groups.of(df, "key")
    partitionings = [
        df.groupBy("key", groups.salt),
        RangeSlices(groups, [col("time"), col("txkey")])
        .assign(df)
        .groupBy("key", "_slice"),
        RangeSlices(groups, [col("time")], ties=True)
        .assign(df)
        .groupBy("key", "_slice", "_piece"),
    ]
    assert len(groups.heavy) == 1
    for partitioning in partitionings:
        assert partitioning.count().agg(F.max("count")).first()[0] < num_rows / 20


@pytest.mark.parametrize("edges_at_once", [10, 1_000_000])
def test_connected_components_handles_chain_hub_and_pairs(
    splitting_spark, edges_at_once
):
    rng = random.Random(2)
    chain = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    hub = [(f"hub{i}", "hub") for i in range(300)]
    pairs = [(f"pair{i}-a", f"pair{i}-b") for i in range(20)] + [("alone", "alone")]
    edges = rng.sample(chain + hub + pairs, len(chain + hub + pairs))

    with session_setting(
        splitting_spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"
    ):
        actual = connected_components(
            create_small_df(splitting_spark, edges, "a string, b string"), edges_at_once
        ).collect()

    component_by_node = dict(actual)
    nodes_by_component = defaultdict(set)
    for node, component_id in actual:
        nodes_by_component[component_id].add(node)
    assert len(actual) == len(component_by_node)
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)
    assert Counter(map(len, nodes_by_component.values())) == {301: 2, 2: 20, 1: 1}
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
