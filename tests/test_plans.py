"""End-to-end job tests covering persisted outputs and safe reruns."""

import csv
from pathlib import Path

import pytest

from cardrisk.cli import main
from cardrisk.modeling.trees import BoostingSettings
from cardrisk.plans import queries
from cardrisk.sources.tables import read_table
from tests.awkward_data import write_tables
from tests.helpers import assert_same_rows, f1

FAST_SETTINGS = BoostingSettings(max_trees=3)
MUTABLE_KEY_COLUMNS = ("chid", "cano", "mcc", "mchno", "scity")

UNMATCHED_REPORTS_SQL = "SELECT DISTINCT * FROM label_reports ANTI JOIN card_txns USING (txkey) ANTI JOIN txn_feed USING (txkey)"


def read_predictions_csv(path: str) -> list[list[str]]:
    return [
        row
        for file in sorted(Path(path).glob("part-*"))
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]


def test_cli_ingests_files_and_lists_superseded_versions(spark, tmp_path, capsys):
    # The unclosed quote on the last line is deliberately malformed test data.
    (tmp_path / "batch.csv").write_text(
        'txkey,loctm,cano,label\na,1,A,0\nb,2,A,1\n"c,3,A,0\n'
    )
    features_dir = str(tmp_path / "features")
    command = [
        "ingest",
        "--files",
        str(tmp_path / "*.csv"),
        "--output",
        str(tmp_path / "intake"),
    ]
    training_paths = []
    for _ in range(2):
        main([*command, "--features", features_dir])
        training_paths.append(capsys.readouterr().out.splitlines()[-2])

    training_df = spark.read.parquet(training_paths[1]).select(
        "txkey", "total_transactions"
    )
    assert sorted(training_df.collect()) == [("a", 2), ("b", 2)]
    main(["superseded", "--folder", features_dir])
    assert capsys.readouterr().out.splitlines() == [str(Path(training_paths[0]).parent)]


def test_scores_are_null_when_no_file_has_labels(spark, tmp_path):
    lines = [
        {"file_id": 1, "line_no": i + 1, "line_text": text}
        for i, text in enumerate(["txkey,loctm", "a,1"])
    ]
    result_df = queries.predict_from_batch_files(
        spark, write_tables(tmp_path, {"csv_lines": lines})
    )
    assert result_df.collect() == [("a", None, False, False, "", None, None, None)]


def test_batch_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = queries.ingest_batch_files(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        queries.ingest_batch_files(spark, awkward_dir, str(tmp_path)), first_result
    )
