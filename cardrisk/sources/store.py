"""Versioned storage with atomic commits.

Data is written to a new subdirectory and becomes visible only once a small commit file references it. A job that
fails midway leaves the previous version readable and is safe to rerun. Superseded subdirectories are retained
for readers that still use them; `Versions.superseded` lists them for cleanup.
"""

import json
import logging
import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from cardrisk.functions.values import quoted
from cardrisk.sources.files import Location

RowFilter = Callable[[DataFrame], DataFrame]

# Boolean column that marks an upserted row as a delete of its key.
TOMBSTONE_COLUMN = "_removed"

_VERSION_NAME_PATTERN = re.compile(r"v\d{6,}-[0-9a-f]{12}")
_MAX_LOGGED_ROWS = 50

# Upserts are merged by key on every read. Above this fraction of the table, a full rewrite is cheaper.
_MAX_UPSERT_RATIO = 0.2

_log = logging.getLogger(__name__)


class Versions:
    """A directory of sequentially numbered commits, each a small JSON record. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._number = 0

    def new_name(self) -> str:
        """Generate a subdirectory name that no commit references yet."""
        return f"v{self._latest_number() + 1:06d}-{uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def latest(self) -> dict | None:
        """Return the latest commit record, or None if there are no commits."""
        version = self._latest_number()
        return json.loads(self._commit_file(version).first_line()) if version else None

    def current(self) -> dict:
        """Return the latest commit record, raising FileNotFoundError if there are no commits."""
        record = self.latest()
        if record is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return record

    def commit(self, record: dict) -> None:
        temp_path = self.path(f"_commits/_draft-{uuid4().hex}")
        self._commit_file(self._latest_number() + 1).publish(
            json.dumps(record), temp_path
        )

    def superseded(self) -> list[str]:
        """Return the subdirectory paths that the latest commit does not reference, excluding in-progress writes."""
        in_use = set(_VERSION_NAME_PATTERN.findall(json.dumps(self.current())))
        names = [
            name
            for name in Location(self.spark, self.folder).child_names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]
        return [
            self.path(name)
            for name in names
            if name not in in_use and int(name[1:].split("-")[0]) <= self._number
        ]

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, self.path(f"_commits/{version:010d}.json"))

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search, to avoid listing a long commit history."""
        step = 1
        while step:
            if self._commit_file(self._number + step).exists():
                self._number += step
                step *= 2
            else:
                step //= 2
        return self._number


class VersionedTable:
    """A Parquet table with atomic overwrites, appends and upserts, committed together with table properties.

    Appends and upserts write only the incoming rows. If the table has a `key`, which must be non-null, they replace
    earlier rows with the same key at read time (merge-on-read). Small parts are compacted once the part count
    exceeds `most_parts`. A property may be a callable, which is evaluated on the newly written rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        most_parts: int = 16,
    ):
        self.spark = spark
        self.key = list(key)
        self._most_parts = most_parts
        self._versions = Versions(spark, folder)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    @property
    def properties(self) -> dict:
        """The table properties set by writers. Later values override earlier ones."""
        record = self._versions.latest()
        return record["properties"] if record else {}

    def read(
        self,
        condition: Column | None = None,
        screen: RowFilter | None = None,
        post_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by `condition`, `screen` and `post_filter`.

        `condition` and `screen` are pushed down to each part before the merge, so only matching rows are shuffled. An
        upsert must therefore never turn a matching row into a non-matching one. `post_filter` may use any column.
        """

        def scan_filtered(
            read_schema: StructType, selected_parts: list[dict]
        ) -> DataFrame:
            df = self._scan(read_schema, selected_parts).filter(
                lit(True) if condition is None else condition
            )
            return screen(df) if screen else df

        record = self._versions.current()
        post_filter = post_filter or (lambda rows: rows)
        schema = StructType.fromJson(record["schema"])
        parts = record["parts"]
        if not self.key or len(parts) == 1:
            return post_filter(scan_filtered(schema, parts))
        changes = scan_filtered(_with_revision_fields(schema), parts[1:])
        unchanged = post_filter(scan_filtered(schema, parts[:1])).join(
            changes.select(*self.key), self.key, "left_anti"
        )
        changed = post_filter(self._newest(changes).filter(~col(TOMBSTONE_COLUMN)))
        columns = [quoted(name) for name in schema.names]
        return unchanged.selectExpr(columns).union(changed.selectExpr(columns))

    def replace(self, rows: DataFrame, **properties) -> None:
        """Overwrite the table with the given rows."""
        part, properties = self._write_described(rows, properties)
        self._versions.commit(
            {
                "schema": rows.schema.jsonValue(),
                "parts": [part],
                "properties": properties,
            }
        )

    def is_worth_rewriting(self, changed_count: int) -> bool:
        """Return whether `replace` is cheaper than upserting `changed_count` rows on top of the existing upserts."""
        record = self._versions.current()
        schema, (base_part, *delta_parts) = (
            StructType.fromJson(record["schema"]),
            record["parts"],
        )
        upserted_count = self._scan(schema, delta_parts).count() if delta_parts else 0
        return (
            changed_count + upserted_count
            > _MAX_UPSERT_RATIO * self._scan(schema, [base_part]).count()
        )

    def report(self, rows: DataFrame) -> None:
        """Overwrite the table with a human-readable summary and log its first rows."""
        self.replace(rows)
        if _log.isEnabledFor(logging.INFO):
            preview = "\n".join(
                str(row.asDict()) for row in self.read().take(_MAX_LOGGED_ROWS)
            )
            _log.info("report in %s:\n%s", self._versions.folder, preview)

    def append(self, rows: DataFrame, **properties) -> None:
        """Append rows to a table that has no key."""
        if self.exists():
            self._add(rows, properties)
        else:
            self.replace(rows, **properties)

    def upsert(self, rows: DataFrame, **properties) -> None:
        """Insert or update rows by key. Input keys must be unique; rows with `TOMBSTONE_COLUMN` set are deletes."""
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        if self.exists():
            revision = self.properties.get("revision", 0) + 1
            self._add(
                rows.withColumn("_revision", lit(revision).cast("bigint")),
                {**properties, "revision": revision},
            )
        else:
            self.replace(
                rows.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN), **properties
            )

    def attach(self, rows: DataFrame) -> dict:
        """Write an auxiliary table. It is retained as long as the returned handle is stored in the table properties."""
        return {**self._write(rows), "schema": rows.schema.jsonValue()}

    def attached(self, handle: dict) -> DataFrame:
        """Read an auxiliary table written by `attach`."""
        return self._scan(StructType.fromJson(handle["schema"]), [handle])

    def _add(self, rows: DataFrame, properties: dict) -> None:
        record = self._versions.current()
        part, properties = self._write_described(rows, properties)
        parts = [*record["parts"], part]
        if len(parts) > self._most_parts:
            parts = self._fold(StructType.fromJson(record["schema"]), parts)
        self._versions.commit(
            {**record, "parts": parts, "properties": record["properties"] | properties}
        )

    def _fold(self, schema: StructType, parts: list[dict]) -> list[dict]:
        """Compact the newest parts into one, skipping old parts that are larger than all later parts combined."""
        sizes = [part["bytes"] for part in parts]
        start = next(
            (i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        if not self.key:
            return [*parts[:start], self._write(self._scan(schema, parts[start:]))]
        compacted = self._newest(
            self._scan(_with_revision_fields(schema), parts[start:])
        )
        if start == 0:
            compacted = compacted.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
                TOMBSTONE_COLUMN, "_revision"
            )
        return [*parts[:start], self._write(compacted)]

    def _newest(self, changes: DataFrame) -> DataFrame:
        revision_window = Window.partitionBy(*self.key).orderBy(desc("_revision"))
        return (
            changes.withColumn("_age", row_number().over(revision_window))
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def _scan(self, schema: StructType, parts: list[dict]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[self._versions.path(part["name"]) for part in parts]
        )

    def _write_described(self, rows: DataFrame, properties: dict) -> tuple[dict, dict]:
        part = self._write(rows)
        computed = {
            name: value(self._scan(rows.schema, [part]))
            for name, value in properties.items()
            if callable(value)
        }
        return part, properties | computed

    def _write(self, rows: DataFrame) -> dict:
        name = self._versions.new_name()
        rows.write.parquet(self._versions.path(name))
        return {
            "name": name,
            "bytes": Location(self.spark, self._versions.path(name)).size(),
        }


def _with_revision_fields(schema: StructType) -> StructType:
    return (
        StructType(list(schema.fields))
        .add(TOMBSTONE_COLUMN, "boolean")
        .add("_revision", "long")
    )
