"""Test suffix sorting and exact substring deduplication against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.llm.suffix_dedup import remove_repeated_strings
from cardrisk.llm.suffix_sorting import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    iter_sorted_suffix_buckets,
)
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

UNITS = (b"\0", b"a", b"ab", b"abc\xff")


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for _, text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), key=duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        deduped_text = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_text)
        )
    return sort_rows(results)


def removed(documents_df, *args) -> list[tuple]:
    rows = remove_repeated_strings(documents_df, *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(UNITS), st.integers(1, 90)), min_size=1, max_size=8
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(unit * count for unit, count in runs)
    buckets = iter_sorted_suffix_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size=16
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    passage = make_random_text(1, 100)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]{passage[250:449]}("),
        (3, f"{{{passage[250:449]})"),
        (4, make_random_text(2, 60)[:120]),
        (5, make_random_text(2, 60)[120:240]),
        (6, make_random_text(2, 60)[:240]),
        (7, f"{make_random_text(3, 50)} and again {make_random_text(3, 50)}"),
        *make_edge_case_rows(),
    ]
    actual = removed(make_documents_df(spark, rows))
    assert actual == brute_force(rows, 200)
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_id[doc_id] for doc_id in (1, 2, 3, 6, 9004)] == [
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [(0, 700)],
    ]


@pytest.mark.parametrize(
    ("session", "length", "bucket_fragments"),
    [("spark", 14, 8192), ("splitting_spark", 40, 2)],
)
def test_highly_repetitive_texts_match_brute_force(
    request, session, length, bucket_fragments
):
    rng = random.Random(length)
    phrases = [
        "".join(rng.choices("ab", k=rng.randrange(3, length))) for _ in range(12)
    ]
    rows = [(i, "".join(rng.choices(phrases, k=rng.randrange(9)))) for i in range(60)]
    rows += [(100 + i, "".join(phrases)) for i in range(30)]
    documents_df = make_documents_df(request.getfixturevalue(session), rows)
    assert removed(documents_df, length, bucket_fragments) == brute_force(rows, length)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "x" * 150), (3, "x" * 150), (4, "x" * 150), (5, "x" * 150)]],
)
def test_texts_below_min_length_are_unchanged(spark, rows):
    assert removed(make_documents_df(spark, rows).coalesce(1)) == brute_force(rows, 200)
