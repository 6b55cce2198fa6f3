"""Synthetic transaction tables of any size, and helpers for inspecting query plans and partition skew."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cardrisk.schema import HISTORY_TYPES

# Target number of rows per lookup join task in the `shuffling_spark` session.
ROWS_PER_TASK = 400


def make_synthetic_history(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate a transaction history with five rows per card and two cards per cardholder.

    One hot merchant key accounts for a tenth of the rows, and some rows have a null merchant.
    """
    exprs = {
        "txkey": "id",
        "seq": "id",
        "cano": "id div 5",
        "chid": "id div 10",
        "mchno": "CASE WHEN id % 10 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 997 END",
        "conam": "id % 101",
        "label": "id % 7 = 0",
    }
    exprs = {
        name: exprs.get(name, f"pmod(hash(id, '{name}'), 40)") for name in HISTORY_TYPES
    }
    return spark.range(num_rows).selectExpr(
        [f"CAST({exprs[name]} AS {HISTORY_TYPES[name]}) AS {name}" for name in exprs]
    )


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def assert_balanced_partitions(rows: DataFrame) -> None:
    partition_ids = rows.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < 2 * ROWS_PER_TASK
    )
