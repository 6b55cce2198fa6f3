"""Tests for line deduplication against a brute-force reference, and for line index compaction."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex

from cardrisk.llm.line_dedup import drop_repeated_lines, drop_seen_lines
from cardrisk.llm.line_index import LineIndex
from tests.helpers import stop_before_commit
from tests.llm.documents import (
    make_documents_df,
    id_sort_key,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

ROWS = [
    *[
        (
            i,
            f"{make_random_text(i, 6)}\nAll rights reserved\n{make_random_text(i % 7, 4)}\n\nshort",
        )
        for i in range(40)
    ],
    (
        -5,
        "twice in the first\ntwice in the first\n123456789\n1234567890\nÉÉÉÉÉÉÉÉÉÉ\nééééé\n",
    ),
    (
        50,
        "\t TWICE in the First\r\n 123456789 \n1234567890\néééééééééé\nééééé\ntwice in the first",
    ),
    (51, "only here, twice\nonly here, twice"),
    (52, "all rights reserved\n" * 20_000),
    *make_edge_case_rows(),
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    first_id_by_line, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_id_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return sort_rows(results)


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("splitting_spark", 5)])
def test_keeps_duplicate_line_only_in_first_document(request, session, batches):
    documents_df = make_documents_df(request.getfixturevalue(session), ROWS)
    assert sort_rows(
        drop_repeated_lines(documents_df, batches=batches).collect()
    ) == brute_force(ROWS)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_drops_nothing_when_no_line_reaches_min_length(spark, rows):
    assert sort_rows(
        drop_repeated_lines(make_documents_df(spark, rows)).collect()
    ) == brute_force(rows)


def test_preserves_blank_lines_between_many_dropped_lines(spark):
    rows = [
        (1, "all rights reserved"),
        (2, "\nall rights reserved\n" * 150_000 + "a last line of its own"),
    ]
    assert sort_rows(
        drop_repeated_lines(make_documents_df(spark, rows), batches=1).collect()
    ) == brute_force(rows)


def test_incremental_dedup_handles_compaction_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    index_dir = str(tmp_path / "it's an index")
    actual = []
    levels = []

    def process_batch(batch_id: int) -> list:
        batch_df = make_documents_df(spark, ROWS[8 * batch_id : 8 * batch_id + 8])
        return drop_seen_lines(
            batch_df, LineIndex(spark, index_dir, buckets=3), f"day {batch_id}"
        ).collect()

    for batch_id in range(5):
        if batch_id == 2:
            with stop_before_commit(monkeypatch, "it's an index"):
                process_batch(batch_id)
            process_batch(batch_id)
        actual += process_batch(batch_id)
        levels.append(LineIndex(spark, index_dir).levels)
    assert sort_rows(actual) == brute_force(ROWS[:40])
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_batch_replay_is_idempotent_before_compaction_and_rejected_after(
    spark, tmp_path
):
    def process_batch(name: str) -> list:
        batch_df = make_documents_df(
            spark, [(ord(name), f"a line of batch {name}\na line of all batches")]
        )
        return [
            row.text
            for row in drop_seen_lines(
                batch_df, LineIndex(spark, str(tmp_path), buckets=2), name
            ).collect()
        ]

    first_result = process_batch("a")
    assert process_batch("b") == ["a line of batch b"]
    assert (
        process_batch("a")
        == first_result
        == ["a line of batch a\na line of all batches"]
    )
    process_batch("c")
    with pytest.raises(ValueError, match="added before"):
        process_batch("a")
    assert LineIndex(spark, str(tmp_path)).levels == [1, 0]


def test_batch_joins_bucketed_runs_without_shuffling_them(
    spark, tmp_path, monkeypatch, capsys
):
    def make_hashes_df(start: int):
        return spark.range(start, start + 50).select(
            unhex(F.hex("id")).alias("line_hash"), col("id").alias("doc")
        )

    index = LineIndex(spark, str(tmp_path), buckets=3, fan_out=3)
    original_write = LineIndex._write
    index.add("first", make_hashes_df(0))
    index.add("second", make_hashes_df(20))
    monkeypatch.setattr(
        LineIndex,
        "_write",
        lambda self, rows: rows.explain() or original_write(self, rows),
    )
    assert sorted(
        row.doc for row in index.add("third", make_hashes_df(40)).collect()
    ) == list(range(70, 90))
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan[plan.index("Range") :]
