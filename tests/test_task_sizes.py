"""Tests for the number of rows per task in per-card window operations as the table grows. Uses synthetic data."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cardrisk.features.cards import compute_card_features
from cardrisk.operators.groups import MIN_HEAVY_ROWS_SETTING, Groups
from cardrisk.session import get_shuffle_partition_count
from tests.helpers import assert_same_rows, session_setting


def max_partition_rows(rows) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_high_volume_card_is_split_across_tasks_regardless_of_table_share(spark):
    num_rows = 4 * 600 * get_shuffle_partition_count(spark)
    large_card_count = 600
    cardinalities = {
        "locdt": 60,
        "loctm": 60,
        "mcc": 5,
        "scity": 4,
        "stocn": 2,
        "batch": 3,
    }
    history_df = spark.range(num_rows).selectExpr(
        "string(id) AS txkey",
        "id AS seq",
        f"if(id < {large_card_count}, 'large', string(id div 5)) AS cano",
        "cano AS chid",
        "string(id % 9) AS mchno",
        "double(id % 101) AS conam",
        "0 AS label",
        *[
            f"pmod(hash(id, '{name}'), {count}) AS {name}"
            for name, count in cardinalities.items()
        ],
    )
    with session_setting(spark, MIN_HEAVY_ROWS_SETTING, "50"):
        cards = Groups.of(history_df, "cano")
        actual = (
            compute_card_features(cards)
            .withColumn("task", spark_partition_id())
            .filter("cano = 'large'")
            .toArrow()
        )
    assert not cards.heavy
    assert (
        max(actual["task"].value_counts().field("counts").to_pylist())
        < large_card_count
    )
    assert_same_rows(
        actual.drop_columns("task"),
        compute_card_features(Groups.of(history_df, "cano")).filter("cano = 'large'"),
    )


def test_repartitioning_large_table_by_key_keeps_partitions_small(spark):
    df = spark.range(240_000 * spark.sparkContext.defaultParallelism).selectExpr(
        "id AS txkey", "id div 5 AS cano"
    )
    assert max_partition_rows(Groups.of(df, "cano").gathered()) < 90_000
