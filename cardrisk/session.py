"""Helpers for creating a Spark session and running independent jobs concurrently."""

import contextvars
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single feature build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("cardrisk").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def avoid_interpreted_stages(spark: SparkSession) -> None:
    """Disable whole-stage codegen for stages whose generated methods are too large for the JVM to JIT-compile.

    A stage over all model inputs exceeds the limit and would otherwise run as interpreted bytecode. Plans are
    evaluated lazily, so the setting is not restored. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_METHOD_LIMIT_SETTING, _MAX_JIT_METHOD_BYTES)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 6
) -> list[Result]:
    """Run independent Spark jobs in a thread pool, so one job's short stages can use cores another leaves idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
