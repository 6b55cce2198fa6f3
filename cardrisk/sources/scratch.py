"""Intermediate tables in the cluster's shared checkpoint folder.

A written table cuts lineage, survives lost executors, can be read column by column and tells the
planner its true size.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import is_local
from cardrisk.sources.files import Location, TemporaryFolder

_SCAN_NODE_NAMES = ("LogicalRelation", "DataSourceV2ScanRelation", "LocalRelation")

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder:
            return folder
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cardrisk-"))
        return context.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return Location(spark, get_checkpoint_dir(spark)).new_temporary_folder(
        f"cardrisk-{uuid4().hex}"
    )


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
        if key not in _application_folders:
            _application_folders[key] = _create_temp_folder(spark)
        return _application_folders[key]


def scratch_path(spark: SparkSession, purpose: str = "table") -> str:
    """An unused path that lasts as long as the enclosing `scratch_scope`, or else the application."""
    folder = _scope.get() or _get_application_folder(spark)
    return f"{folder.path}/{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute the rows once, into Parquet at a new path, and read them from there."""
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """The rows in a form that is cheap to read again, and gives a retried task the same rows in the same order.

    A plain scan is that already. Anything else is written out first.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return rows if plan.nodeName() in _SCAN_NODE_NAMES else materialize(rows)


def estimate_size_bytes(table: DataFrame) -> int:
    """The planner's estimate of the table's size."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Whether the planner's estimate of the table's size is within the session's broadcast limit."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def with_size_estimate(table: DataFrame) -> DataFrame:
    """The side of a join, in a form that lets the planner judge its size.

    An aggregate is assumed to be as large as its input, so a tiny one over a huge table would cost the other
    side a shuffle. It is written out first unless that assumption is already below the broadcast limit.
    """
    return table if is_broadcastable(table) else materialize(table)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Discard the scratch tables made inside the block when it ends."""
    folder = _create_temp_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a `materialize` for a table that is derived from its own last state again and again.

    Each call discards the state before it, and the end of the block discards the last.
    """
    folders = []

    def rewrite(rows: DataFrame) -> DataFrame:
        folders.append(_create_temp_folder(spark))
        table = materialize(rows, f"{folders[-1].path}/table")
        while len(folders) > 1:
            folders.pop(0).discard()
        return table

    try:
        yield rewrite
    finally:
        for folder in folders:
            folder.discard()


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job of (spark, ...) with large intermediate tables, so that only its result outlives it."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        result_path = scratch_path(spark, job.__name__)
        with scratch_scope(spark):
            return materialize(job(spark, *args, **kwargs), result_path)

    return run
