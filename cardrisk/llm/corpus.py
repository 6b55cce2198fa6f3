"""Shared schema conventions and helpers for operators on document tables.

A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty, and null IDs sort last.
IDs need not be unique, so results are joined back on `ROW_KEY`, which also includes a hash of the text.
Other columns are never read, regardless of their names.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup, build_bloom_filter
from cardrisk.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    ensure_materialized,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["doc", "variant"]
_MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if `func` uses it repeatedly or in a loop."""
    return transform(array(value), func)[0]


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY` column expressions, which are never null and sort rows by document ID."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.hash(text_or_empty()).alias("variant")]


def materialize_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return `ROW_KEY`, `doc_id` and non-null `text`, materialized so that every pass and retry reads the same data."""
    texts_df = ensure_materialized(
        documents.select(col("doc_id").cast("bigint"), "text")
    )
    return texts_df.select(*row_key_columns(), "doc_id", text_or_empty().alias("text"))


def wrap_rows_in_struct(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside `extra_cols` to avoid name collisions. Select `row.*` to unpack it."""
    return documents.select(struct("*").alias("row"), *extra_cols)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for tables written in this context, unless it is already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB for the rest of the session, unless a limit is already set.

    Spark's default batch of 10,000 rows is tens of megabytes of text, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def stores_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step(rows, ...)` to materialize its result and clean up its intermediate tables and shuffle files."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args) -> DataFrame:
        result_path = scratch_path(rows.sparkSession)
        with scratch_scope(rows.sparkSession), freeing_shuffles(rows.sparkSession):
            return materialize(step(rows, *args), result_path)

    return wrapper


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_cols: list[str],
    how: str,
) -> DataFrame:
    """Join materialized rows to a lookup table with few rows per key, salting hot keys to mitigate skew."""
    return lookup(Groups.of(rows, *join_keys, spread_by=salt_cols), lookup_df, how=how)


def filter_candidate_rows(
    rows: DataFrame,
    candidates_df: DataFrame,
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `filter_func` to the rows whose `doc` is in `candidates_df`, keep all others, and unpack the `row` struct.

    `rows` must come from `wrap_rows_in_struct`, and `candidates_df` must be materialized. A Bloom filter lets nearly
    all non-candidates pass through without a shuffle. False positives also reach `filter_func`, which must keep them.
    """
    passthrough_df, matched_df = (
        build_bloom_filter(candidates_df, "doc", inverted=inverted)(rows)
        for inverted in (True, False)
    )
    return passthrough_df.select("row.*").union(filter_func(matched_df).select("row.*"))
