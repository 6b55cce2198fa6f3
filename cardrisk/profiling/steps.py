"""Row filters applied before plotting, exposed as named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardrisk.sources.tables import read_history


def filter_complete_rows(
    spark: SparkSession,
    data_dir: str,
    required_cols: Sequence[str] = ("label", "conam", "mcc"),
) -> DataFrame:
    """Return the transactions with no missing values in `required_cols`."""
    return read_history(spark, data_dir).dropna(subset=list(required_cols))


def filter_by_label(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Return the transactions with the given label (fraud by default). Unlabelled rows are always excluded."""
    return read_history(spark, data_dir).filter(col("label") == label)
