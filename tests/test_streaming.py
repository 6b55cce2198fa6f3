"""Tests that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cardrisk.schema import TABLE_TYPES
from cardrisk.sources.store import Versions
from cardrisk.sources.tables import read_table
from cardrisk.statements import load_sql
from cardrisk.streaming import queries
from tests.awkward_data import write_tables
from tests.helpers import assert_same_rows, run_sql

# Maps each query to its streaming source tables and the last table it writes in a micro-batch.
JOBS = {
    queries.stream_feed_ingest: (["txn_feed"], "quarantine"),
    queries.stream_card_profile: (["card_txns"], "profiles"),
    queries.stream_seconds_since_last: (["txn_feed"], "newest"),
    queries.stream_card_bursts: (["txn_feed"], "runs"),
    queries.stream_merchant_windows: (["txn_feed"], "windows"),
    queries.stream_history_features: (["txn_feed"], "enriched"),
    queries.stream_label_join: (["txn_feed", "label_reports"], "reports"),
    queries.stream_score_monitor: (["legacy_scores"], "days"),
}

NUM_CHUNKS = 4


def deliver_in_chunks(source_dir: str, input_dir: Path, streaming_tables: list[str]):
    """Copy static tables to input_dir, then write streaming tables in shuffled chunks, yielding each chunk index."""
    input_dir.mkdir()
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLE_TYPES
    }
    for name, table in tables.items():
        if name in streaming_tables:
            (input_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(table, input_dir / f"{name}.parquet")
    for chunk in range(NUM_CHUNKS):
        for name in streaming_tables:
            indices = random.Random(3).sample(
                range(len(tables[name])), len(tables[name])
            )
            pq.write_table(
                tables[name].take(indices[chunk::NUM_CHUNKS]),
                input_dir / f"{name}.parquet" / f"{chunk}.parquet",
            )
        yield chunk


@pytest.fixture(scope="module")
def interrupted_runs(spark, splitting_spark, awkward_dir, tmp_path_factory):
    """Run each job with injected failures and return futures for the final tables.

    Each job fails once just before a micro-batch's last commit and once just after it. The final chunk exercises
    the code paths for very large tables.
    """
    original_commit = Versions.commit
    pending_failures = {}

    def commit_or_fail(commit_log, record):
        failure_point = pending_failures.pop(commit_log.folder, None)
        if failure_point != "before":
            original_commit(commit_log, record)
        if failure_point:
            raise ConnectionError("stopped by the test")

    def run_job(query, work_dir):
        streaming_tables, last_table = JOBS[query]
        input_dir = work_dir / "inbox"
        output_dir = str(work_dir / "output")
        for chunk in deliver_in_chunks(awkward_dir, input_dir, streaming_tables):
            if chunk in (1, 2):
                pending_failures[f"{output_dir}/{last_table}"] = (
                    "before" if chunk == 1 else "after"
                )
                with pytest.raises(StreamingQueryException):
                    query(spark, str(input_dir), output_dir)
            result_df = query(
                splitting_spark if chunk == NUM_CHUNKS - 1 else spark,
                str(input_dir),
                output_dir,
            )
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Versions, "commit", commit_or_fail)
        return {
            query: pool.submit(run_job, query, tmp_path_factory.mktemp("stream"))
            for query in JOBS
        }


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_result_is_independent_of_batching_and_restarts(
    interrupted_runs, awkward_dir, query
):
    assert_same_rows(
        interrupted_runs[query].result(), run_sql(load_sql(query), awkward_dir)
    )


def test_feed_ingest_deduplicates_heavily_repeated_row(spark, tmp_path):
    rows = [{"txkey": "again", "sent_second": 1}] * 50_000 + [
        {"txkey": "once", "sent_second": 2}
    ]
    ingested_df = queries.stream_feed_ingest(
        spark, write_tables(tmp_path, {"txn_feed": rows})
    )
    assert sorted(ingested_df.select("txkey", "sent_second").collect()) == [
        ("again", 1),
        ("once", 2),
    ]
