"""Helpers for running reference SQL queries and comparing results regardless of row order."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardrisk.schema import TABLE_TYPES
from cardrisk.sources.store import Versions


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def stop_before_commit(
    monkeypatch: pytest.MonkeyPatch, folder_name: str
) -> Iterator[None]:
    """Inject a failure between the data write and the commit in `folder_name`, and assert that the block raises."""
    original_commit = Versions.commit

    def commit_or_fail(commit_log: Versions, record: dict) -> None:
        if commit_log.folder.endswith(f"/{folder_name}"):
            raise ConnectionError("stopped by the test")
        original_commit(commit_log, record)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Versions, "commit", commit_or_fail)
        yield


def run_sql(query: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir` and any extra tables, registered by keyword name."""
    with duckdb.connect() as conn:
        for table_name in TABLE_TYPES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def roc_auc(labels: list[int], scores: list[float]) -> float:
    """Compute ROC AUC by brute force over all fraud/non-fraud pairs, counting ties as half."""
    positive_scores = [score for label, score in zip(labels, scores) if label == 1]
    negative_scores = [score for label, score in zip(labels, scores) if label == 0]
    return (
        sum(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        / len(positive_scores)
        / len(negative_scores)
    )


def f1(labels: list[int], predictions: list[int]) -> float:
    true_positives = sum(
        label == 1 and bool(prediction)
        for label, prediction in zip(labels, predictions)
    )
    return (
        2 * true_positives / (sum(predictions) + sum(labels)) if true_positives else 0.0
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
