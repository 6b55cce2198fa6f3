"""Test the corpus pipeline on edge cases and empty tables. All texts, including the insults, are synthetic."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from cardrisk.llm import queries
from cardrisk.llm.packing import assemble_sequences
from cardrisk.sources.tables import create_small_df
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

SCHEMA = "doc_id bigint, text string, source string"


def write_data_dir(spark, data_dir: Path, rows: list[tuple]) -> str:
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(
        spark, [(None, 1), (1, None)], "doc_id bigint, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_stages_handle_edge_case_rows_and_clean_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    clean = [(i, make_random_text(i, 80)) for i in range(60)]
    toxic = [
        (100 + i, f"{make_random_text(100 + i, 30)} idiot scum loser, you are stupid")
        for i in range(8)
    ]
    duplicates = [
        (200, f" {make_random_text(0, 80)}"),
        (201, make_random_text(1, 80)),
        (202, make_random_text(2, 80).upper()),
    ]
    rows = [
        (*row, [None, "web"][i % 2])
        for i, row in enumerate(clean + toxic + duplicates + make_edge_case_rows())
    ]
    stage_inputs, scratch_files = [], set()

    def spy_on(stage):
        def wrapper(session, documents_df, data_dir):
            stage_inputs.append(
                (
                    documents_df.columns,
                    Counter(
                        map(tuple, documents_df.select("doc_id", "text").collect())
                    ),
                )
            )
            result_df = stage(session, documents_df, data_dir)
            scratch_files.update(
                file for file in result_df.inputFiles() if str(tmp_path) not in file
            )
            return result_df

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows))

    columns, (raw, non_toxic, exact_deduped, near_deduped, mixed) = zip(*stage_inputs)
    assert all(names == columns[0] for names in columns)
    assert raw - non_toxic == Counter(toxic)
    blank = [(9001, None), (9002, ""), (None, None)]
    repeated = [(9008, make_random_text(9008, 70)), (None, make_random_text(9009, 70))]
    assert non_toxic - exact_deduped == Counter(
        [clean[0], duplicates[1], *blank, *repeated]
    )
    assert exact_deduped - near_deduped == Counter([duplicates[2]])
    assert set(mixed) < set(near_deduped) and set(mixed.values()) <= {1, 2}
    packed = chunks_df.filter("start = 0").select("doc_id").collect()
    assert sort_rows(packed) == sort_rows((doc_id,) for doc_id, _ in mixed.elements())
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert chunks_df.isEmpty() and assemble_sequences(chunks_df, pad_id=0).isEmpty()


def test_source_mixing_cycles_weights_and_redistributes_excess(spark, tmp_path):
    sizes = {"B": 100, "a": 300, "b": 300, None: 700}
    rows = [
        (doc_id, make_random_text(doc_id, size), source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    actual = (
        queries.mixed_sources(spark, write_data_dir(spark, tmp_path, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.target for row in actual] == [
        200,
        1900 * 2 / 8,
        1900 * 1 / 8,
        1900 * 5 / 8,
    ]
