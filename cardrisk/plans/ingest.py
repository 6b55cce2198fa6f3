"""Ingest CSV files with varying schemas and possibly invalid records, and build features from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cardrisk.features.table import FeatureSettings, derive_features
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.operators.windows import SumBefore, add_running_aggregates
from cardrisk.plans.build import FeatureTables
from cardrisk.session import run_concurrently
from cardrisk.sources.files import list_data_files
from cardrisk.sources.raw_lines import validate_lines, read_lines
from cardrisk.sources.scratch import materialize, scratch_scope
from cardrisk.sources.store import VersionedTable

_MAX_FILES_PER_LOAD = 100_000


class Intake:
    """A directory of tables for incremental file ingestion.

    `transactions` holds the valid lines, whose input order is given by `file_id` and `line_no`. `quarantine`
    holds the invalid lines with their raw text and rejection reason, and `report` counts both per file. A file
    counts as loaded once it is in the report, which is committed last. `files` maps each `file_id` to its `path`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.files = VersionedTable(spark, f"{folder}/files")
        self.transactions = VersionedTable(spark, f"{folder}/transactions")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self.report = VersionedTable(spark, f"{folder}/report")

    def load_files(self, path: str) -> None:
        """Load files from a file path, directory or glob pattern. New files are assigned IDs in path order."""
        with scratch_scope(self._spark):
            self._register(list_data_files(self._spark, path).select("path"))
        while (
            last_loaded_id := self.report.properties.get("last_file", 0)
        ) < self.files.properties.get("last_file", 0):
            end_id = min(
                last_loaded_id + _MAX_FILES_PER_LOAD, self.files.properties["last_file"]
            )
            with scratch_scope(self._spark):
                self.load_lines(
                    read_lines(
                        self.files.read(
                            col("file_id").between(last_loaded_id + 1, end_id)
                        )
                    ),
                    last_file=end_id,
                )

    def load_lines(self, lines_df: DataFrame, **properties) -> None:
        """Load rows of `file_id`, `line_no` and `line_text`, skipping files that are already loaded."""
        existing_keys = None
        if self.report.exists():
            lines_df = _join_on_file_id(lines_df, self.report, "left_anti")
            existing_keys = _join_on_file_id(
                self.transactions.read(), self.report, "left_semi"
            )

        with scratch_scope(self._spark):
            validated_df = materialize(validate_lines(lines_df, existing_keys))
            is_valid = col("status") == "ok"
            valid_df = validated_df.filter(is_valid).drop("status", "line_text")
            invalid_df = validated_df.filter(~is_valid).select(
                "file_id", "line_no", "status", "line_text"
            )
            run_concurrently(
                self._spark,
                [
                    lambda: _append_new_files(self.transactions, valid_df),
                    lambda: _append_new_files(self.quarantine, invalid_df),
                ],
            )

            line_counts = validated_df.groupBy("file_id").agg(
                count_if(is_valid).alias("good_lines"),
                count_if(~is_valid).alias("bad_lines"),
            )
            report_df = (
                lines_df.select("file_id")
                .distinct()
                .join(line_counts, "file_id", "left")
                .fillna(0)
            )
            self.report.append(report_df, **properties)

    def build_features(
        self, output_dir: str, settings: FeatureSettings = FeatureSettings()
    ) -> FeatureTables:
        """Build features for all valid lines. Files with a label column are used for training, the rest for scoring."""
        input_renames = {"file_id": "batch", "line_no": "seq"}
        tables = FeatureTables(self._spark, output_dir)
        with scratch_scope(self._spark):
            features_df = derive_features(
                self.transactions.read().withColumnsRenamed(input_renames), settings
            )
            output_renames = {
                renamed: original for original, renamed in input_renames.items()
            } | {"file_has_labels": "in_training"}
            tables.write(
                features_df.withColumnsRenamed(output_renames).withColumn(
                    "in_scoring", ~col("in_training")
                )
            )
        return tables

    def _register(self, paths_df: DataFrame) -> None:
        """Assign sequential file IDs to unregistered paths and append them to `files`."""
        if self.files.exists():
            paths_df = paths_df.join(self.files.read(), "path", "left_anti")
        new_paths = Groups.whole(paths_df, spread_by=["path"])
        last_file_id = self.files.properties.get("last_file", 0)
        if new_file_count := new_paths.rows.count():
            indexed_df = add_running_aggregates(
                new_paths, [col("path")], {"earlier": SumBefore(lit(1))}
            )
            new_files_df = indexed_df.select(
                "path", (col("earlier") + last_file_id + 1).alias("file_id")
            )
            self.files.append(new_files_df, last_file=last_file_id + new_file_count)


def _join_on_file_id(rows: DataFrame, table: VersionedTable, how: str) -> DataFrame:
    return lookup(
        Groups.of(rows, "file_id", spread_by=["line_no"]),
        table.read().select("file_id").distinct(),
        how=how,
    )


def _append_new_files(table: VersionedTable, rows: DataFrame) -> None:
    """Append idempotently by file, since a load interrupted before its report commit may have written here already."""
    table.append(_join_on_file_id(rows, table, "left_anti") if table.exists() else rows)
