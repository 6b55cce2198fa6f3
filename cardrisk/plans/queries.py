"""Jobs that persist their output, exposed as named queries over the tables in a data directory.

Output is written to `output_dir` if given, and otherwise to scratch space.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from cardrisk.features.table import derive_features
from cardrisk.functions.clock import DAY_SECONDS
from cardrisk.modeling.inputs import ModelInputs, is_training_row
from cardrisk.modeling.model import ModelStore
from cardrisk.modeling.trees import get_session_settings
from cardrisk.operators.joins import union_all
from cardrisk.plans.ingest import Intake
from cardrisk.plans.predict import predict_from_ingest_store
from cardrisk.schema import FEATURES, LABELLED_TYPES, LAST_LABELLED_BATCH
from cardrisk.sources.scratch import keeps_only_result, materialize, scratch_path
from cardrisk.sources.tables import read_history, read_table

# Start days of the second and third deliveries.
DELIVERY_DAYS = (62, 65)


def ingest_batch_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw CSV lines and return each line's status, along with its typed fields if it is valid."""
    ingest_store = Intake(spark, output_dir or scratch_path(spark, "intake"))
    ingest_store.load_lines(read_table(spark, data_dir, "csv_lines"))
    lines_df = union_all(
        [
            ingest_store.transactions.read().withColumn("status", lit("ok")),
            ingest_store.quarantine.read(),
        ]
    )
    return lines_df.select(
        "file_id",
        "line_no",
        "status",
        *LABELLED_TYPES,
        col("extra")["memo"].alias("memo"),
    )


def features_from_batch_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training and scoring tables from the raw CSV lines that pass validation."""
    base_dir = output_dir or scratch_path(spark, "intake")
    ingest_store = Intake(spark, base_dir)
    ingest_store.load_lines(read_table(spark, data_dir, "csv_lines"))
    return (
        ingest_store.build_features(f"{base_dir}/features")
        .read_all()
        .select("txkey", "file_id", "line_no", "label", "in_training", *FEATURES)
    )


@keeps_only_result
def predict_from_batch_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid CSV line with a model trained on the labelled files, including their extra columns."""
    base_dir = output_dir or scratch_path(spark, "intake")
    ingest_store = Intake(spark, base_dir)
    ingest_store.load_lines(read_table(spark, data_dir, "csv_lines"))
    return predict_from_ingest_store(
        ingest_store, base_dir, get_session_settings(spark)
    ).drop("file_id", "line_no")


def _sent_day() -> Column:
    return floor(col("sent_second") / DAY_SECONDS)


def _delivery_number(day: Column, start_days: Sequence[int]) -> Column:
    return sum(((day >= start_day).cast("int") for start_day in start_days), lit(1))
