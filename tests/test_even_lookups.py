"""Tests for joins with lookup tables too large to broadcast, using synthetic transactions."""

import pytest
from pyspark.sql.functions import median

from cardrisk.features.population import add_median_distance
from cardrisk.features.table import derive_features
from cardrisk.operators import joins
from cardrisk.operators.groups import Groups
from cardrisk.sources.scratch import materialize
from tests.helpers import assert_same_rows
from tests.large_tables import (
    ROWS_PER_TASK,
    assert_balanced_partitions,
    make_synthetic_history,
    get_query_plan,
)


def test_merchant_median_join_avoids_sort_and_balances_partitions(shuffling_spark):
    history = make_synthetic_history(shuffling_spark, 24 * ROWS_PER_TASK)
    medians = materialize(
        history.groupBy("mchno").agg(median("conam").alias("median_conam_per_mchno"))
    )
    result_df = add_median_distance(history, Groups.of(history, "mchno"), medians)
    assert "Sort" not in get_query_plan(result_df)
    assert_balanced_partitions(result_df)
    assert_same_rows(
        result_df.drop("conam_diff_mchno"), history.join(medians, "mchno", "left")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_too_large_to_hash_uses_sort_merge_join_with_balanced_partitions(
    shuffling_spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "_HASHED_TASK_BYTES", 1)
    history = make_synthetic_history(shuffling_spark, 24 * ROWS_PER_TASK).select(
        "txkey", "mchno"
    )
    lookup_df = shuffling_spark.range(0, 900, 2).selectExpr(
        "string(id) AS mchno", "id AS entry"
    )
    result_df = joins.lookup_with_bounded_memory(
        Groups.of(history, "mchno"), lookup_df, history, how
    )
    assert "SortMergeJoin" in get_query_plan(result_df)
    assert_balanced_partitions(result_df)
    assert_same_rows(result_df, history.join(lookup_df, "mchno", how))


def test_duplicate_null_and_unmatched_keys_in_large_lookup_add_no_rows(shuffling_spark):
    history = make_synthetic_history(shuffling_spark, 2 * ROWS_PER_TASK)
    lookup_df = shuffling_spark.sql(
        "SELECT explode(array('3', '3', '8', NULL, 'unknown')) AS txkey"
    )
    flags = (
        derive_features(history, flags={"wanted": lookup_df})
        .select("txkey", "wanted")
        .collect()
    )
    assert sorted(flags) == sorted(
        (str(key), key in (3, 8)) for key in range(2 * ROWS_PER_TASK)
    )
