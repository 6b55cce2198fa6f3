"""Tests for exact deduplication against a brute-force reference, and for the Misra-Gries error bound."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cardrisk.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.documents import (
    make_documents_df,
    id_sort_key,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

ROWS = [
    *[(i, "the same" + " " * (i % 4) + "text") for i in range(60)],
    *[(63, "the same   text")] * 2,
    *[(-1, "a frequent repeated row")] * 40,
    *[(100 + i, make_random_text(i % 25, 5)) for i in range(40)],
    (200, "The same text"),
    (201, "the same text"),
    *make_edge_case_rows(),
]


def expected_duplicate_groups() -> list[tuple[bytes, list[tuple]]]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[hashlib.sha256(b"".join((text or "").encode().split())).digest()].append(
            (doc_id, text)
        )
    return [
        (key, sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))))
        for key, rows in groups.items()
    ]


@pytest.mark.parametrize("counters", [1, 5, 10_000])
def test_flags_duplicates_regardless_of_heavy_hitter_counters(spark, counters):
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in expected_duplicate_groups()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert sort_rows(
        find_exact_duplicates(make_documents_df(spark, ROWS), counters).collect()
    ) == sort_rows(expected)


def test_dedup_keeps_longest_text_then_lowest_id_and_preserves_columns(spark):
    expected_df = make_documents_df(
        spark, [rows[0] for _, rows in expected_duplicate_groups()]
    )
    deduped_df = drop_exact_duplicates(make_documents_df(spark, ROWS), counters=5)
    assert deduped_df.columns == expected_df.columns and sort_rows(
        deduped_df.collect()
    ) == sort_rows(expected_df.collect())


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_misra_gries_has_bounded_size_and_undercount():
    rng = random.Random(2)
    digests = [str(int(rng.paretovariate(0.7))).encode() for _ in range(5000)]
    batches = [
        pa.record_batch({"digest": digests[start : start + 300]})
        for start in range(0, len(digests), 300)
    ]
    estimates = dict(
        zip(*pa.Table.from_batches(misra_gries(batches, 9)).to_pydict().values())
    )
    assert 0 < len(estimates) <= 9
    assert all(
        0 <= count - estimates.get(digest, 0) <= len(digests) / 10
        for digest, count in Counter(digests).items()
    )
