"""Generate predictions from ingested files, using their extra columns as additional model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from cardrisk.functions.metrics import prediction
from cardrisk.functions.values import is_labelled
from cardrisk.modeling.extras import infer_extra_columns
from cardrisk.modeling.inputs import ModelInputs
from cardrisk.modeling.model import ModelStore
from cardrisk.modeling.trees import BoostingSettings
from cardrisk.plans.ingest import Intake
from cardrisk.plans.train import train_and_save
from cardrisk.sources.csv_files import write_predictions
from cardrisk.sources.scratch import materialize

_METADATA_COLUMNS = ("file_id", "line_no", "label", "in_training", "in_holdout")


def predict_from_ingest_store(
    ingest_store: Intake,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Build features for all loaded files, train on the labelled ones and score every row with the saved model.

    Each extra column in the labelled files becomes a model input: numeric if all its values in those files are
    numeric, otherwise categorical. Writes `features`, `model` and `predictions` under `output_dir`, where
    `predictions` covers the unlabelled files in input order. If there are no labelled rows, no model is trained
    and scores and predictions are null.
    """
    tables = ingest_store.build_features(f"{output_dir}/features")
    training_df = tables.read("training")
    features_df = tables.read_all()
    extra_columns = infer_extra_columns(training_df)
    if training_df.filter(is_labelled()).isEmpty():
        default_exprs = {
            "score": "double(NULL)",
            "threshold": "double(NULL)",
            "pred": "int(NULL)",
            "in_holdout": "false",
        }
        scored_df = features_df.withColumns(
            {name: expr(sql) for name, sql in default_exprs.items()}
        )
    else:
        model_store = ModelStore(features_df.sparkSession, f"{output_dir}/model")
        _, in_holdout = train_and_save(
            training_df, model_store, settings, ModelInputs().with_extras(extra_columns)
        )
        model = model_store.load()
        scored_df = model.score(
            features_df.withColumn("in_holdout", in_holdout), *_METADATA_COLUMNS
        )
        scored_df = scored_df.withColumns(
            {"threshold": lit(model.threshold), "pred": prediction(model.threshold)}
        )

    extra_inputs = lit(",".join(extra_columns)).alias("extra_inputs")
    scored_df = materialize(
        scored_df.select(
            "txkey", *_METADATA_COLUMNS, extra_inputs, "score", "threshold", "pred"
        )
    )
    predictions_df = scored_df.filter(~col("in_training")).withColumn(
        "seq", struct("file_id", "line_no")
    )
    write_predictions(predictions_df, f"{output_dir}/predictions")
    return scored_df
