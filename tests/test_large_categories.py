"""Tests for encoding new rows with a category table too large to broadcast, using synthetic transactions."""

from cardrisk.modeling.encoding import MOST_BROADCAST_BYTES, CategoryEncoder
from tests.large_tables import (
    ROWS_PER_TASK,
    assert_balanced_partitions,
    make_synthetic_history,
    get_query_plan,
)


def test_high_cardinality_encoding_avoids_sort_and_balances_partitions(shuffling_spark):
    df = make_synthetic_history(shuffling_spark, 24 * ROWS_PER_TASK).selectExpr(
        "txkey", "mchno", "int(mchno) AS number"
    )
    totals_df = shuffling_spark.range(500).selectExpr(
        "'mchno' AS input",
        "string(id) AS category",
        "id + 1 AS txn_count",
        "1L AS fraud_count",
    )
    encoded_df = CategoryEncoder(
        totals_df, 0.25, {"mchno": MOST_BROADCAST_BYTES + 1}
    ).encode(df, ["mchno"])
    assert "Sort" not in get_query_plan(encoded_df)
    assert_balanced_partitions(encoded_df)
    rates = {mchno: 1.25 / (mchno + 2) for mchno in range(500)}
    assert sorted(encoded_df.collect()) == sorted(
        (key, rates.get(mchno, 0.25), mchno) for key, _, mchno in df.collect()
    )
