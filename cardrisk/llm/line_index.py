"""A persistent, incremental index of line hashes, stored as levelled sorted runs (an LSM tree).

Each run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined to it without shuffling the
run. Each batch adds a run to level 0. When level 0 is full, its runs are compacted into the single run of the first
level with enough capacity. Each level holds `fan_out` times as many batches as the previous one, so a batch is joined
against a logarithmic number of runs. Runs are immutable, and a small commit file lists the active ones.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.store import Versions

_INDEX_SCHEMA = "line_hash binary, doc bigint"


class LineIndex:
    """An index from each line hash to the first document that contained it. Supports one writer at a time.

    The number of `buckets` is fixed by the first batch, so choose it for the index's expected final size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        buckets: int | None = None,
        fan_out: int = 2,
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._spark = spark
        self._fan_out = fan_out
        self._versions = Versions(spark, folder)
        self._state = self._versions.latest() or {
            "buckets": buckets or get_shuffle_partition_count(spark),
            "runs": [],
            "names": [],
        }

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return [run["level"] for run in self._state["runs"]]

    def add(self, batch_name: str, lines: DataFrame) -> DataFrame:
        """Add a named batch of `line_hash` and `doc` rows, and return its new hashes with their smallest `doc`.

        Re-adding a batch, such as on retry after a failure, is idempotent. It returns the same rows while the batch
        still has its own run (always true of the latest batch), and raises `ValueError` once that run is compacted.
        """
        if batch_name not in self._state["names"]:
            if self.levels.count(0) >= self._fan_out:
                self._compact()
            new_hashes = lines.groupBy("line_hash").agg(F.min("doc").alias("doc"))
            new_hashes = new_hashes.repartition(self._state["buckets"], "line_hash")
            with self._opened(self._state["runs"]) as runs:
                for run in runs:
                    new_hashes = new_hashes.join(
                        run.hint("merge"), "line_hash", "left_anti"
                    )
                new_run = {
                    "name": self._write(new_hashes),
                    "level": 0,
                    "batches": 1,
                    "batch": batch_name,
                }
            self._commit(
                runs=[*self._state["runs"], new_run],
                names=[*self._state["names"], batch_name],
            )
        for run in self._state["runs"]:
            if run.get("batch") == batch_name:
                return self._spark.read.schema(_INDEX_SCHEMA).parquet(
                    self._versions.path(run["name"])
                )
        raise ValueError(
            f"batch {batch_name!r} was added before, and its lines can no longer be told from the others"
        )

    def _compact(self) -> None:
        for level in count(1):
            runs_to_merge = [
                run for run in self._state["runs"] if run["level"] <= level
            ]
            num_batches = sum(run["batches"] for run in runs_to_merge)
            if num_batches < self._fan_out ** (level + 1):
                break
        with self._opened(runs_to_merge) as runs:
            name = self._write(
                reduce(DataFrame.union, runs).repartition(
                    self._state["buckets"], "line_hash"
                )
            )
        older_runs = [run for run in self._state["runs"] if run["level"] > level]
        self._commit(
            runs=[*older_runs, {"name": name, "level": level, "batches": num_batches}]
        )

    def _commit(self, **changes) -> None:
        self._versions.commit(self._state | changes)
        self._state |= changes

    def _write(self, rows: DataFrame) -> str:
        name = self._versions.new_name()
        with self._table_name() as table:
            writer = rows.write.bucketBy(self._state["buckets"], "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=self._versions.path(name))
        return name

    @contextmanager
    def _opened(self, runs: list[dict]) -> Iterator[list[DataFrame]]:
        """Yield the runs as catalog tables, which is the only way to tell Spark that the files are bucketed."""
        with ExitStack() as stack:
            tables = [stack.enter_context(self._table_name()) for _ in runs]
            for table, run in zip(tables, runs):
                location = (
                    self._versions.path(run["name"])
                    .replace("\\", "\\\\")
                    .replace("'", "\\'")
                )
                self._spark.sql(
                    f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash)"
                    f" INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
                )
            yield [self._spark.table(table) for table in tables]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique external table name. On exit, the catalog entry is dropped and the data files are kept."""
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
