"""Tests for CSV ingestion, persisted tables and scratch storage. All file contents are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from cardrisk.operators.joins import build_bloom_filter
from cardrisk.plans.ingest import Intake
from cardrisk.sources.files import Location
from cardrisk.sources.lookups import BUCKET_ROWS_SETTING, LookupTable
from cardrisk.sources.scratch import (
    keeps_only_result,
    materialize,
    rolling_table,
    scratch_path,
    get_checkpoint_dir,
    ensure_materialized,
)
from cardrisk.sources.store import TOMBSTONE_COLUMN, VersionedTable, Versions
from cardrisk.sources.tables import create_small_df
from tests.helpers import session_setting, stop_before_commit


def test_rolling_table_keeps_only_latest_version(spark):
    def exists(df) -> bool:
        return Location(spark, df.inputFiles()[0]).exists()

    with rolling_table(spark) as rewrite:
        first_df = rewrite(spark.range(3))
        second_df = rewrite(first_df.selectExpr("id + 1 AS id"))
        assert not exists(first_df) and sorted(second_df.collect()) == [
            (1,),
            (2,),
            (3,),
        ]
    assert not exists(second_df)


def test_files_are_ingested_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in box+1"
    input_dir.mkdir()
    (input_dir / "monday 100%.csv").write_text(
        'txkey,loctm,branch\nt1,5,north\n\nt2,996000,south\n"t3,5,east\n'
    )
    store = Intake(spark, str(tmp_path / "intake"))
    store.load_files(str(input_dir))

    (input_dir / "friday.csv").write_text("label,loctm,txkey\n1,7,t1\n0,7,t2\n")
    with stop_before_commit(monkeypatch, "report"):
        store.load_files(str(input_dir))
    store.load_files(str(input_dir))
    store.load_files(str(input_dir))

    valid_df = store.transactions.read().select(
        "file_id", "line_no", "txkey", "extra", "file_has_labels"
    )
    assert sorted(valid_df.collect()) == [
        (1, 2, "t1", {"branch": "north"}, False),
        (2, 3, "t2", {}, True),
    ]
    assert sorted(store.quarantine.read().collect()) == [
        (1, 4, "bad_time", "t2,996000,south"),
        (1, 5, "bad_shape", '"t3,5,east'),
        (2, 2, "repeat", "1,7,t1"),
    ]
    assert sorted(store.report.read().collect()) == [(1, 1, 2), (2, 1, 1)]
    assert {
        row.file_id: Path(row.path).name for row in store.files.read().collect()
    } == {
        1: "monday 100%.csv",
        2: "friday.csv",
    }


def test_bloom_filter_is_applied_to_each_keyed_table_part_before_shuffle(
    splitting_spark, tmp_path, capsys
):
    table = VersionedTable(splitting_spark, str(tmp_path), key=["id"])
    table.replace(splitting_spark.range(5000).withColumn("value", lit("old")))
    table.upsert(splitting_spark.range(0, 6000, 2).withColumn("value", lit("new")))
    df = table.read(screen=build_bloom_filter(splitting_spark.range(4998, 5002), "id"))
    df.explain()
    plan = capsys.readouterr().out.splitlines()
    scan_indices = [i for i, line in enumerate(plan) if "FileScan" in line]
    ancestors = [
        next(line for line in plan[i::-1] if "Exchange" in line or "Join" in line)
        for i in scan_indices
    ]
    assert len(ancestors) == 3 and all(
        "BroadcastHashJoin" in line and "LeftSemi" in line for line in ancestors
    )
    assert sorted(df.collect()) == [(4998, "new"), (4999, "old"), (5000, "new")]


def test_lookup_table_prunes_buckets_by_key(spark, tmp_path):
    with session_setting(spark, BUCKET_ROWS_SETTING, "50"):
        table = LookupTable.write(
            spark.range(1000).selectExpr("id", "-id AS value"),
            str(tmp_path / "table"),
            ["id"],
        )
    assert table.read().count() == 1000 and table.around(spark.range(0)).isEmpty()
    required_buckets = {
        row[0]
        for row in spark.range(2)
        .selectExpr("'_bucket=' || pmod(hash(id), 20)")
        .collect()
    }
    pruned_files = [
        file
        for file in tmp_path.glob("table/*/*.parquet")
        if file.parent.name not in required_buckets
    ]
    # Corrupt the files that should be pruned so that reading any of them fails.
    for file in pruned_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert len(pruned_files) >= 18 and {(0, 0), (1, -1)} <= set(
        table.around(spark.range(2)).collect()
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"], most_parts=3)
    expected = {key: "first" for key in range(20_000)}
    table.replace(
        spark.range(len(expected)).selectExpr("id AS key", "'first' AS value")
    )
    for step in range(7):
        changes = [
            (step % 3, f"step {step}", False),
            (step + 3, None, True),
            (-step - 1, "new", False),
        ]
        table.upsert(
            create_small_df(
                spark, changes, f"key bigint, value string, {TOMBSTONE_COLUMN} boolean"
            ),
            step=step,
        )
        expected |= {key: value for key, value, _ in changes}
    assert sorted(table.read().collect()) == sorted(
        entry for entry in expected.items() if entry[1]
    )
    assert VersionedTable(spark, str(tmp_path)).properties["step"] == 6


def test_compaction_preserves_appended_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), most_parts=2)
    for _ in range(5):
        table.append(spark.range(3))
    assert sorted(row.id for row in table.read().collect()) == sorted([0, 1, 2] * 5)


def test_superseded_lists_only_obsolete_parts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    commit_log = Versions(spark, str(tmp_path))
    table.replace(spark.range(1))
    (first_part,) = tmp_path.glob("v*")
    table.replace(spark.range(2))
    table.append(spark.range(3))
    (tmp_path / commit_log.new_name()).mkdir()
    assert commit_log.superseded() == [str(first_part)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(
                when(col("id") == 99, raise_error("lost")).otherwise(col("id"))
            )
        )
    assert table.read().count() == 3


def test_scratch_tables_use_checkpoint_dir_and_only_result_is_retained(spark):
    paths = []

    @keeps_only_result
    def run_job(session):
        paths.append(scratch_path(session))
        return materialize(session.range(4), paths[0]).groupBy().sum()

    assert run_job(spark).collect() == [(6,)]
    assert get_checkpoint_dir(spark).removeprefix("file:") in paths[0]
    assert not Location(spark, paths[0]).exists()


def test_ensure_materialized_skips_only_simple_scans(spark):
    scan_df = materialize(spark.range(9)).filter("id > 2").selectExpr("-id AS id")
    assert ensure_materialized(scan_df) is scan_df
    assert not set(ensure_materialized(scan_df.distinct()).inputFiles()) & set(
        scan_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
