"""The trained fraud model and its versioned store. All scoring artifacts are saved and loaded together."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cardrisk.modeling.encoding import CategoryEncoder
from cardrisk.modeling.inputs import ModelInputs
from cardrisk.modeling.trees import BoostingSettings, add_score
from cardrisk.session import run_concurrently
from cardrisk.sources.store import Versions


@dataclass(frozen=True)
class FraudModel:
    """A tree ensemble with its inputs, category encoder, tuned threshold and holdout metrics."""

    inputs: ModelInputs
    encoder: CategoryEncoder
    ensemble: GBTClassificationModel
    settings: BoostingSettings
    threshold: float
    metrics: Mapping[str, float]

    def encode(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `txkey`, `passthrough_cols` and the encoded inputs. Raises ValueError if an input is missing."""
        return self.encoder.encode(
            self.inputs.select(features_df, "txkey", *passthrough_cols),
            self.inputs.categorical,
        )

    def score(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `txkey`, `passthrough_cols` and `score`. Each row is scored independently of other rows and labels."""
        return add_score(
            self.encode(features_df, *passthrough_cols), self.ensemble, self.inputs
        ).drop(*self.inputs.names)


class ModelStore:
    """A directory of model versions, one of which is current.

    Each change is a single commit, so an interruption loses neither the stored versions nor the current pointer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = Versions(spark, folder)

    @property
    def current(self) -> str | None:
        """Name of the version used for scoring, or None if the store is empty."""
        manifest = self._versions.latest()
        return manifest["current"] if manifest else None

    @property
    def progress_dir(self) -> str:
        """Checkpoint directory for training the next version."""
        return self._versions.path("progress")

    def save(
        self,
        model: FraudModel,
        tables: Mapping[str, DataFrame] | None = None,
        promote: bool = True,
        **notes,
    ) -> str:
        """Save the model with any associated `tables` and `notes`, and return the new version's name.

        The new version becomes current if `promote` is set or the store is empty.
        """
        version = self._versions.new_name()
        writers = {
            "trees": model.ensemble.write().save,
            "categories": model.encoder.save,
        }
        writers |= {table: df.write.parquet for table, df in (tables or {}).items()}
        run_concurrently(
            self._spark,
            [
                lambda artifact=artifact: writers[artifact](
                    self.path(artifact, version)
                )
                for artifact in writers
            ],
        )

        metadata = {
            "inputs": asdict(model.inputs),
            "settings": asdict(model.settings),
            "threshold": model.threshold,
            "metrics": dict(model.metrics),
            "notes": notes,
        }
        manifest = self._versions.latest() or {"current": version, "versions": {}}
        self._versions.commit(
            {
                "current": version if promote else manifest["current"],
                "versions": manifest["versions"] | {version: metadata},
            }
        )
        return version

    def promote(self, version: str) -> None:
        """Make a stored version the current one."""
        manifest = self._versions.current()
        if version not in manifest["versions"]:
            raise KeyError(f"there is no model version {version}")
        self._versions.commit(manifest | {"current": version})

    def describe(self, version: str | None = None) -> dict:
        """Return the inputs, settings, threshold, metrics and notes of a version, by default the current one."""
        manifest = self._versions.current()
        return manifest["versions"][version or manifest["current"]]

    def path(self, artifact: str, version: str | None = None) -> str:
        """Return the path of a version's artifact: `trees`, `categories` or one of its tables."""
        return self._versions.path(
            f"{version or self._versions.current()['current']}/{artifact}"
        )

    def load(self, version: str | None = None) -> FraudModel:
        version = version or self._versions.current()["current"]
        metadata = self.describe(version)
        return FraudModel(
            inputs=ModelInputs(
                **{kind: tuple(names) for kind, names in metadata["inputs"].items()}
            ),
            encoder=CategoryEncoder.load(self._spark, self.path("categories", version)),
            ensemble=GBTClassificationModel.load(self.path("trees", version)),
            settings=BoostingSettings(**metadata["settings"]),
            threshold=metadata["threshold"],
            metrics=metadata["metrics"],
        )
