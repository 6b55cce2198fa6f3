"""Tests for the execution cost of categorical encoding on wide rows, using synthetic data."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit, spark_partition_id, when

from cardrisk.modeling import encoding
from cardrisk.session import get_shuffle_partition_count
from tests.helpers import assert_same_rows

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def labelled(spark: SparkSession, row_count: int) -> DataFrame:
    columns = [
        "string(id) AS txkey",
        "int(id % 7 = 0) AS label",
        "string(id % 3) AS few",
        "string(id % 90) AS many",
    ]
    return spark.range(row_count, numPartitions=2).selectExpr(*columns)


@pytest.mark.parametrize(("given", "in_force"), [(None, "8000"), ("20000", "20000")])
def test_encoding_lowers_codegen_method_limit_unless_configured(spark, given, in_force):
    session = spark.newSession()
    if given:
        session.conf.set(METHOD_LIMIT_SETTING, given)
    encoding.fit_and_encode(labelled(session, 20), ["few"], lit(True))
    assert session.conf.get(METHOD_LIMIT_SETTING) == in_force


def test_each_task_encodes_one_bucket_regardless_of_table_size(spark, monkeypatch):
    df = labelled(spark, 3 * 300 * get_shuffle_partition_count(spark))
    expected_df, _ = encoding.fit_and_encode(df, ["many"], lit(True))
    monkeypatch.setattr(encoding, "_MOST_BUCKET_ROWS", 300)
    encoded_df, _ = encoding.fit_and_encode(df, ["many"], lit(True))
    with_partition_ids = encoded_df.withColumn("task", spark_partition_id()).toArrow()
    assert (
        max(with_partition_ids["task"].value_counts().field("counts").to_pylist()) < 450
    )
    assert_same_rows(with_partition_ids.drop_columns("task"), expected_df)


def test_low_cardinality_column_is_encoded_without_join(spark, capsys):
    edge_cases = array(lit(""), lit("it's \\ ü"), expr("string(X'FF')"))
    is_new = col("txkey").cast("int") >= 300
    low_cardinality_col = when(col("txkey") == "319", "unseen").otherwise(
        get(edge_cases, expr("int(few)"))
    )
    df = labelled(spark, 320).withColumn("few", low_cardinality_col)
    encoded_df, encoder = encoding.fit_and_encode(df, ["few", "many"], ~is_new)
    reencoded_df = encoder.encode(df.filter(is_new), ["few", "many"])
    reencoded_df.explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 1
    assert sorted(reencoded_df.collect()) == sorted(encoded_df.filter(is_new).collect())
