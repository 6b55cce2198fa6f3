"""Tests for joining a full transaction history to profiles too large to broadcast. Uses synthetic data."""

from cardrisk.features.profiles import HistoryProfiles
from cardrisk.operators import joins
from cardrisk.sources.scratch import materialize
from tests.helpers import assert_same_rows
from tests.large_tables import (
    ROWS_PER_TASK,
    assert_balanced_partitions,
    make_synthetic_history,
    get_query_plan,
)


def test_profile_join_avoids_sort_and_balances_partitions(shuffling_spark, monkeypatch):
    history_df = make_synthetic_history(shuffling_spark, 16 * ROWS_PER_TASK)
    profiles = HistoryProfiles(
        {
            name: materialize(df)
            for name, df in HistoryProfiles.of(history_df).tables.items()
        }
    )
    enriched_df = profiles.describe(history_df)
    assert "Sort" not in get_query_plan(enriched_df)
    assert_balanced_partitions(enriched_df)
    monkeypatch.setattr(joins, "_LOOKUP_TASK_ROWS", 10**6)
    assert_same_rows(enriched_df, profiles.describe(history_df))
