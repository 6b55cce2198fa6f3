"""Tests for the byte transducer and filter-order audit against brute-force references. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from cardrisk.llm import byte_transducer, queries
from cardrisk.llm.byte_transducer import (
    compute_text_counts,
    transduce,
    build_transition_table,
)
from cardrisk.llm.filter_audit import audit_filters
from cardrisk.sources.tables import create_small_df
from tests.llm.documents import (
    make_documents_df,
    id_sort_key,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

TRANSITION_TABLE = build_transition_table("#$%&*|")
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "a",
    "A",
    "#",
    "É",
    "漢",
    "😀",
    "\0",
    "\xa0",
    "abcdefgh",
    "x" * 31,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=90).map("".join), max_size=5
)


def expected_counts(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def counted(texts: list[str]) -> list[tuple[int, ...]]:
    return list(
        zip(
            *[
                column.tolist()
                for column in compute_text_counts(
                    pa.array(texts, pa.string()), TRANSITION_TABLE
                ).values()
            ]
        )
    )


def brute_force(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Compute the expected audit rows by applying the filters sequentially in every possible order."""
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    first_id_by_text, docs_by_source = {}, {}
    for doc_id, text, source in sorted(rows, key=lambda row: id_sort_key(row[0])):
        num_words, num_distinct, num_uppercase, num_chars, num_symbols = (
            expected_counts(text or "")
        )
        is_duplicate = first_id_by_text.setdefault(text or "", doc_id) != doc_id
        failures = (
            num_words < 50,
            100 * num_distinct < 65 * num_words,
            100 * num_uppercase > 5 * num_chars,
            num_symbols > 0,
            is_duplicate,
        )
        docs_by_source.setdefault(source or "", []).append(
            (doc_id, {name for name, fails in zip("ABCDE", failures) if fails})
        )

    steps, total_removed = [], Counter()
    for source, documents in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = documents
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in documents) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in documents)
                removed_per_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_per_label,
                    )
                )
                total_removed[source, name] += len(removed)
    return sort_rows(
        (source, order, step, *rest, total_removed[source, order[step - 1]])
        for source, order, step, *rest in steps
    )


def make_mixed_rows() -> list[tuple]:
    rng, rows = random.Random(2), []
    for doc_id in range(300):
        text = make_random_text(
            doc_id % 4, rng.choice([49, 50]), vocabulary=rng.choice([20, 5000])
        ) + rng.choice(["", " #"])
        rows.append(
            (
                doc_id,
                rng.choice([text, text.upper()]),
                rng.choice(["web", "web", "Web", "", None]),
            )
        )
    boundary_texts = [
        " ".join(map(str, [*range(65), *[0] * 35])),
        "A" + "é" * 19,
        "AA" + "é" * 37,
    ]
    rows += [(400 + i, text, "limits") for i, text in enumerate(boundary_texts)]
    return rows + [(*row, "odd") for row in make_edge_case_rows()]


@settings(deadline=None)
@given(TEXTS)
def test_counts_match_brute_force(texts):
    assert counted(texts) == [expected_counts(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.sampled_from(b" aA#\x80\xbf\xc3\xe2\xf0\xff"), max_size=400))
def test_vectorized_transducer_matches_sequential_scan_on_invalid_utf8(data):
    entry, events = 0, []
    for byte in data * 3:
        entry = int(TRANSITION_TABLE[entry & 0xFF00 | byte])
        events.append(entry & 0xFF)
    assert (
        transduce(np.array(data * 3, dtype=np.uint8), TRANSITION_TABLE).tolist()
        == events
    )


def test_distinct_word_count_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        byte_transducer,
        "word_hashes",
        lambda _, starts, ends: np.zeros(len(starts), np.uint64),
    )
    prefix = "x" * 40
    texts = [
        f"a b a ab a\0 abcdefghi abcdefghj {prefix}1 {prefix}2 {prefix}1",
        "a b c",
        make_random_text(1, 200, vocabulary=50),
    ]
    assert counted(texts) == [expected_counts(text) for text in texts]


@pytest.mark.parametrize(
    ("session", "is_empty"),
    [("spark", False), ("splitting_spark", False), ("spark", True)],
)
def test_audit_matches_brute_force_for_every_filter_order(
    request, session, is_empty, tmp_path
):
    spark = request.getfixturevalue(session)
    rows = [] if is_empty else make_mixed_rows()
    labels = [
        (doc_id, doc_id % 3 or None, doc_id % 2) for doc_id in range(0, 500, 5)
    ] + [(10, 1, 0), (None, 1, 1)]
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, text string, source string"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert sort_rows(
        queries.filter_interactions(spark, str(tmp_path)).collect()
    ) == brute_force(rows, labels)


def test_audit_supports_custom_predicates_and_shapley_attributions_add_up(spark):
    df = spark.range(12).selectExpr("'all' AS part", "nullif(id, 0) AS number")
    audit_df = audit_filters(
        df, {"x": expr("number % 2 = 0"), "y": expr("number % 3 = 0")}, {}
    )
    assert sorted(audit_df.filter("filter_order = 'yx'").collect()) == [
        ("all", "yx", 1, 9, 3, 0, 2, 5),
        ("all", "yx", 2, 5, 4, 1, 4, 9),
    ]
