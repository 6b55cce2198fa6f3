"""Test the named corpus queries and the pipeline on the tables in a data directory."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardrisk.catalog import get_module_queries
from cardrisk.llm import queries
from cardrisk.llm.recipe import read_corpus_table
from cardrisk.statements import load_sql
from tests.helpers import assert_same_rows, f1, roc_auc
from tests.llm import (
    test_quality_rules,
    test_simhash_dedup,
    test_suffix_dedup,
    test_token_alignment,
)


def read_rows_by_doc_id(data_dir: str, table_name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def documents(small_dir):
    return read_rows_by_doc_id(small_dir, "documents")


@pytest.fixture(scope="module")
def result(spark, small_dir, medium_dir):
    """Return a function that looks up a query's result.

    The toxicity query uses the medium dataset, which has enough labels for evaluation.
    """

    def run_query(query):
        return query(
            spark, medium_dir if query is queries.toxicity_scores else small_dir
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(run_query, query)
            for query in get_module_queries(queries).values()
        }
    return lambda query: futures[query].result()


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.exact_duplicates,
        queries.repeated_lines,
        queries.filter_interactions,
    ],
)
def test_query_matches_reference_sql(result, small_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "labels"):
            conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        assert_same_rows(result(query), conn.sql(load_sql(query)).to_arrow_table())


def test_repeated_strings_match_brute_force(result, documents):
    deduped = test_suffix_dedup.brute_force(
        [(doc_id, row["text"]) for doc_id, row in documents.items()], 200
    )
    expected = [
        (key, size, size - len(text), len(spans), sha256(text).hexdigest())
        for key, size, spans, text in deduped
    ]
    assert sorted(
        tuple(row.values()) for row in result(queries.repeated_strings).to_pylist()
    ) == sorted(expected)


def test_fingerprints_are_sixteen_hexadecimal_digits(result, documents):
    actual = {
        row["doc_id"]: row["fingerprint"]
        for row in result(queries.near_duplicate_groups).to_pylist()
    }
    assert actual == {
        key: f"{test_simhash_dedup.fingerprint(row['text']):016x}"
        for key, row in documents.items()
    }


def test_detects_toxicity_in_held_out_documents(result, medium_dir):
    labels = read_rows_by_doc_id(medium_dir, "labels")
    rows = result(queries.toxicity_scores).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true = [labels[row["doc_id"]]["toxic"] for row in eval_rows]
    assert roc_auc(y_true, [row["score"] for row in eval_rows]) >= 0.9
    assert f1(y_true, [row["predicted"] for row in eval_rows]) >= 0.8


def test_replaces_all_emails_and_preserves_texts_without_pii(result, documents):
    rows = result(queries.surrogate_texts).to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(documents) and any(
        "email" in row["kinds"] for row in rows
    )
    for row in rows:
        original = documents[row["doc_id"]]["text"]
        assert (row["text"] == original) == (row["n_replaced"] == 0)
        assert not any(
            word in row["text"]
            for word in original.split()
            if "@" in word and "." in word
        )


def test_source_sample_size_is_within_half_a_document_of_target(result, documents):
    rows = result(queries.mixed_sources).to_pylist()
    assert sum(
        row["target"] * row["size"] / row["source_size"] for row in rows
    ) == pytest.approx(
        1.5 * sum(len(row["text"].encode().split()) for row in documents.values())
    )
    for source in {row["source"] for row in documents.values()}:
        source_rows = [
            row for row in rows if documents[row["doc_id"]]["source"] == source
        ]
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


def test_chunk_lengths_sum_to_document_token_counts(result, documents):
    rows = result(queries.packed_sequences).to_pylist()
    lengths = Counter()
    for row in rows:
        lengths[row["doc_id"]] += row["length"]
    assert (
        lengths == {row["doc_id"]: row["doc_tokens"] for row in rows}
        and lengths.keys() == documents.keys()
    )
    assert max(row["offset"] + row["length"] for row in rows) == 4096


def test_removes_passages_from_later_copies_of_long_texts(result, documents):
    actual = {
        row["doc_id"]: row for row in result(queries.repeated_passages).to_pylist()
    }
    first_id_by_text = {}
    for doc_id, row in sorted(documents.items()):
        if (
            len(row["text"].split()) >= 50
            and first_id_by_text.setdefault(row["text"], doc_id) != doc_id
        ):
            assert actual[doc_id]["n_removed"] == len(row["text"].strip().encode())
        assert all(
            source < doc_id and actual[source]["class_size"] > 1
            for source in actual[doc_id]["source_doc_ids"]
        )


def test_quality_verdicts_match_expected_counts_and_labels(
    result, documents, small_dir
):
    labels = read_rows_by_doc_id(small_dir, "labels")
    rows = result(queries.quality_verdicts).to_pylist()
    counts = {
        row["doc_id"]: tuple(row[name] for name in test_quality_rules.COUNT_COLUMNS)
        for row in rows
    }
    assert counts == {
        doc_id: test_quality_rules.expected_counts(row["text"])
        for doc_id, row in documents.items()
    }
    assert not any(row["kept"] for row in rows if row["base_failed"])
    # Exclude very short texts: they are labelled as good quality, but the base rules must still reject them.
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and row["n_words"] >= 20
    ]
    assert (
        f1(
            [1 - labels[row["doc_id"]]["quality"] for row in eval_rows],
            [not row["kept"] for row in eval_rows],
        )
        >= 0.9
    )


def test_token_links_match_brute_force(result, documents):
    _, expected = test_token_alignment.brute_force(
        [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    assert sorted(
        tuple(row.values()) for row in result(queries.token_links).to_pylist()
    ) == sorted(expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, medium_dir, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        return lambda session, df, data_dir: stage_inputs.append(df.toArrow()) or stage(
            session, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks_df = corpus_pipeline.run(spark, medium_dir)

    assert all(
        table.schema == read_corpus_table(spark, medium_dir).toArrow().schema
        for table in stage_inputs
    )
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        table["doc_id"].to_pylist() for table in stage_inputs
    )
    assert (
        set(raw) > set(non_toxic) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert set(Counter(mixed).values()) == {1, 2}
    assert sorted(
        row.doc_id for row in chunks_df.filter("start = 0").select("doc_id").collect()
    ) == sorted(mixed)
