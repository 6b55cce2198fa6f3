"""Shared infrastructure for streaming jobs: file sources and exactly-once table sinks.

Rows may arrive arbitrarily late and must still be processed, so no job sets a watermark. State is therefore stored
in RocksDB, on executor disks and in the checkpoint, rather than on the heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardrisk.schema import TABLE_TYPES, to_ddl
from cardrisk.session import is_local
from cardrisk.sources.files import escape_glob
from cardrisk.sources.scratch import materialize, scratch_path, scratch_scope
from cardrisk.sources.store import VersionedTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the named table's declared schema."""
    # The file source accepts a single file only as a glob pattern.
    parent_dir, _, basename = escape_glob(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name])).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(f"{parent_dir}/{{{basename}}}" if parent_dir else path)


@dataclass(frozen=True)
class TableSink:
    """A target table and an optional micro-batch transform. Upserts if the table has a key, and appends otherwise."""

    table: VersionedTable
    rows: Callable[[DataFrame], DataFrame] | None = None

    def has(self, batch_id: int) -> bool:
        return self.table.properties.get("batch_id", -1) >= batch_id

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_fn = self.table.upsert if self.table.key else self.table.append
        write_fn(self.rows(batch) if self.rows else batch, batch_id=batch_id)


@dataclass(frozen=True)
class StreamJob:
    """A stream and the named output tables that it maintains in one directory.

    Writes are idempotent: each table commits a micro-batch's rows together with its batch ID. When Spark replays the
    last micro-batch after a restart, tables that already committed it are skipped. Sinks are written in the order
    given. `prepare` is a micro-batch transform shared by all sinks.
    """

    stream: DataFrame
    folder: str
    outputs: dict[str, TableSink]
    mode: str = "append"
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named output table."""
        return self.outputs[name].table.read()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or an available-now trigger if omitted."""
        writer = (
            self.stream.writeStream.outputMode(self.mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._write)
        )
        with _use_state_store_defaults(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> "StreamJob":
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()
        return self

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        pending_sinks = [
            sink for sink in self.outputs.values() if not sink.has(batch_id)
        ]
        spark = self.stream.sparkSession
        with scratch_scope(spark):
            # Evaluating the micro-batch updates its state, so it must run exactly once, even with no pending sinks.
            # Read it back through the job's own session, as the streaming session disables adaptive query execution.
            if len(pending_sinks) != 1 or pending_sinks[0].rows or self.prepare:
                path = scratch_path(spark)
                batch = spark.read.schema(materialize(batch, path).schema).parquet(path)
            if pending_sinks and self.prepare:
                batch = materialize(self.prepare(batch))
            for sink in pending_sinks:
                sink.write(batch, batch_id)


def get_stream_table(
    stream: DataFrame, output_dir: str, name: str, key_columns: Sequence[str] = ()
) -> VersionedTable:
    """Return the named table in a job's output directory."""
    return VersionedTable(stream.sparkSession, f"{output_dir}/{name}", key_columns)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. This suffices because a query copies the session config on start."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each partition opens its own RocksDB instance, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        missing_configs = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in missing_configs.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in missing_configs:
                spark.conf.unset(name)
