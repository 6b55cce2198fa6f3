"""Readers for the issuer's Parquet tables, each stored as NAME.parquet in one data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardrisk.functions.values import finite_or_null
from cardrisk.schema import TABLE_TYPES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        table_path(data_dir, name)
    )


def clean_amounts(transactions: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null so that they cannot corrupt sums or medians."""
    return transactions.withColumn("conam", finite_or_null("conam"))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history with cleaned amounts, as this library's jobs expect it."""
    return clean_amounts(read_table(spark, data_dir, "card_txns"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows. Uses Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
