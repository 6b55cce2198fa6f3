"""Modelling steps and experiments, exposed as named queries over the tables in a data directory.

Models and reports are written to `output_dir` if given, and to scratch space otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from cardrisk.features.table import add_clock_features, derive_features
from cardrisk.modeling.encoding import add_category_counts, fit_and_encode
from cardrisk.modeling.inputs import (
    CATEGORICAL_INPUTS,
    ModelInputs,
    class_weight,
    is_training_row,
)
from cardrisk.modeling.model import ModelStore
from cardrisk.modeling.settings import MAX_TREES_LIMIT
from cardrisk.modeling.split import holdout_flag
from cardrisk.modeling.stages import best_stage
from cardrisk.modeling.training import TrainingSet, prepare, train
from cardrisk.modeling.trees import get_session_settings
from cardrisk.operators.reshape import stack
from cardrisk.schema import LAST_LABELLED_BATCH
from cardrisk.sources.scratch import keeps_only_result, materialize, scratch_path
from cardrisk.sources.store import VersionedTable
from cardrisk.sources.tables import read_history, read_table, create_small_df

# Feature crosses whose interactions are predictive of fraud.
CROSSES = (("mcc", "stocn"), ("mchno", "hour"), ("etymd", "ecfg", "flg_3dsmk"))


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = derive_features(read_history(spark, data_dir)).filter(
        is_training_row()
    )
    return materialize(
        features_df.select("txkey", "cano", "label", *ModelInputs().names)
    )


def _build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return prepare(_load_training_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled transactions 65/35 into training and holdout sets, preserving exact class proportions."""
    labelled_df = read_history(spark, data_dir).filter(is_training_row())
    return labelled_df.select(
        "txkey",
        "label",
        when(holdout_flag(labelled_df), "holdout").otherwise("train").alias("split"),
    )


def assemble_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 categorical and 28 numeric model inputs of each transaction, with its label and class weight."""
    features_df = derive_features(read_history(spark, data_dir)).withColumn(
        "weight", class_weight()
    )
    return ModelInputs().select(features_df, "txkey", "label", "weight")


def _load_categorical_inputs(
    spark: SparkSession, data_dir: str, inputs: ModelInputs
) -> DataFrame:
    history_df = add_clock_features(read_history(spark, data_dir)).withColumn(
        "in_fit", is_training_row()
    )
    return inputs.select(history_df, "txkey", "label", "in_fit")


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the categorical inputs, excluding each row's own label, and save the encoder for scoring."""
    inputs_df = _load_categorical_inputs(spark, data_dir, ModelInputs(numeric=()))
    encoded_df, encoder = fit_and_encode(inputs_df, CATEGORICAL_INPUTS, col("in_fit"))
    encoder.save(output_dir or scratch_path(spark, "categories"))
    return encoded_df.select(
        "txkey",
        "in_fit",
        *[col(name).alias(f"{name}_enc") for name in CATEGORICAL_INPUTS],
    )


def cross_categoricals(
    spark: SparkSession, data_dir: str, crosses=CROSSES
) -> DataFrame:
    """Target-encode feature crosses of the categorical inputs and return each rate with its underlying counts."""
    inputs = ModelInputs(categorical=(), numeric=()).with_crosses(crosses)
    counts_df, encoder = add_category_counts(
        _load_categorical_inputs(spark, data_dir, inputs), inputs.names, col("in_fit")
    )
    count_exprs = {
        name: f"struct(`{name}_count` AS seen_count, `{name}_frauds` AS seen_frauds)"
        for name in inputs.names
    }
    return (
        stack(counts_df, count_exprs, "cross_name", "seen", "txkey")
        .select("txkey", "cross_name", "seen.*")
        .withColumn("encoded", expr(encoder.rate_sql("seen_frauds", "seen_count")))
    )


@keeps_only_result
def select_best_iteration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the holdout F1 after each of up to 5,000 trees (early stopping patience 500) and save the best model."""
    store = ModelStore(spark, output_dir or scratch_path(spark, "model"))
    settings = get_session_settings(spark, MAX_TREES_LIMIT)
    result = train(
        _build_training_set(spark, data_dir), settings, progress_dir=store.progress_dir
    )
    store.save(result.model)
    best = best_stage(result.stages)
    rows = [(*stage, stage == best) for stage in result.stages]
    return create_small_df(
        spark,
        rows,
        "round_no int, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, is_best boolean",
    )
