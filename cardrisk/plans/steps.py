"""Individual steps of the feature and scoring jobs, exposed as named queries."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.plans.build import FeatureTables
from cardrisk.plans.queries import feature_table
from cardrisk.plans.score import answer_template, requested_keys
from cardrisk.sources.csv_files import read_predictions, write_predictions
from cardrisk.sources.scratch import scratch_path
from cardrisk.sources.tables import read_table


def _write_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FeatureTables:
    tables = FeatureTables(spark, output_dir or scratch_path(spark, "features"))
    tables.write(feature_table(spark, data_dir))
    return tables


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows of the labelled batches. Their features are computed over all batches."""
    return (
        feature_table(spark, data_dir)
        .filter("in_training")
        .drop("in_training", "in_scoring")
    )


def select_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows from any batch whose key is in the template, without duplicates."""
    return (
        feature_table(spark, data_dir)
        .filter("in_scoring")
        .drop("in_training", "in_scoring")
    )


def write_feature_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both feature tables as Parquet and return the stored training table."""
    return _write_feature_tables(spark, data_dir, output_dir).read("training")


def scan_feature_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both feature tables and read the scoring table back with the standard Parquet reader."""
    return spark.read.parquet(
        _write_feature_tables(spark, data_dir, output_dir).path("scoring")
    )


def dedupe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the template keys, keeping the first occurrence of each."""
    return requested_keys(read_table(spark, data_dir, "key_template"))


def align_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged prediction for each requested key, or null if there is none."""
    scores_df = read_table(spark, data_dir, "legacy_scores")
    template_df = read_table(spark, data_dir, "key_template")
    return answer_template(scores_df, template_df).select("txkey", "seq", "pred")


def write_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the aligned predictions as CSV in template order and read them back."""
    predictions_dir = output_dir or scratch_path(spark, "predictions")
    write_predictions(align_to_template(spark, data_dir), predictions_dir)
    return read_predictions(spark, predictions_dir)
