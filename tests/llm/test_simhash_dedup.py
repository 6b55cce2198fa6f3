"""Test SimHash fingerprints, covering codes and near-duplicate groups against brute force."""

import random
from collections import defaultdict
from functools import cache

import pytest
import xxhash

from cardrisk.llm.covering_codes import (
    FEW_ANCHOR_CODES,
    GOLAY,
    HAMMING,
    MANY_ANCHOR_CODES,
    CodeBlock,
    build_blocks,
    select_cheapest_blocks,
)
from cardrisk.llm.simhash_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.documents import (
    make_documents_df,
    id_sort_key,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

# Sliding windows create long near-duplicate chains; many small variations of one text create skewed anchor buckets.
SLIDING_WINDOW_WORDS = make_random_text(1, 500).split()
ROWS = [
    *[(i, " ".join(SLIDING_WINDOW_WORDS[i : i + 400])) for i in range(80)],
    *[
        (100 + i, f"{make_random_text(2, 300)} {make_random_text(i, 2)}")
        for i in range(60)
    ],
    *[(200 + i, make_random_text(3, 40)) for i in range(30)],
    (300, "Two WORDS"),
    (301, " two\twords\n"),
    (302, "É"),
    (303, "é"),
    *make_edge_case_rows(),
]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@cache
def groups() -> list[list[tuple]]:
    components = []
    for doc_id, text in ROWS:
        simhash = fingerprint(text)
        matches = [
            group
            for group in components
            if any((simhash ^ member[2]).bit_count() <= 4 for member in group)
        ]
        components = [group for group in components if group not in matches] + [
            sum(matches, [(doc_id, text, simhash)])
        ]
    return [sorted(group, key=lambda row: id_sort_key(row[0])) for group in components]


@pytest.mark.parametrize("code", [GOLAY, HAMMING])
def test_each_syndrome_has_exactly_one_primary_anchor(code):
    syndromes = [
        syndrome
        for syndrome, _, is_primary in CodeBlock(code, 0, 1).moves()
        if is_primary
    ]
    assert sorted(syndromes) == list(range(2**code.check_bits))


@pytest.mark.parametrize("codes", [FEW_ANCHOR_CODES, MANY_ANCHOR_CODES])
@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_fingerprint_always_probes_primary_anchor_of_near_duplicate(codes, distance):
    probes = defaultdict(list)
    for block in build_blocks(codes, distance):
        for syndrome, flip_mask, is_primary in block.moves():
            probes[block, syndrome].append((flip_mask, is_primary))

    def get_anchors(simhash: int, primary_only: bool) -> set:
        bits_by_block = {
            block: simhash >> block.shift & 2**block.code.length - 1
            for block in build_blocks(codes, distance)
        }
        return {
            (block, bits ^ flip_mask)
            for block, bits in bits_by_block.items()
            for flip_mask, is_primary in probes[block, block.code.syndrome(bits)]
            if is_primary or not primary_only
        }

    rng = random.Random(distance)
    for _ in range(300):
        simhash = rng.getrandbits(64)
        neighbour = simhash ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        assert get_anchors(simhash, primary_only=True) & get_anchors(
            neighbour, primary_only=False
        )


def test_selects_code_with_more_anchors_for_large_inputs():
    assert [
        select_cheapest_blocks(count, 4)[0].code for count in (10**5, 10**9)
    ] == [GOLAY, HAMMING]


@pytest.mark.parametrize(
    ("session", "options"),
    [("spark", {"codes": MANY_ANCHOR_CODES}), ("splitting_spark", {"tile_rows": 4})],
)
def test_groups_are_connected_components_of_near_duplicate_pairs(
    request, session, options
):
    actual = find_near_duplicates(
        make_documents_df(request.getfixturevalue(session), ROWS), **options
    ).collect()
    expected = [
        (doc_id, simhash, group[0][0])
        for group in groups()
        for doc_id, _, simhash in group
    ]
    assert sort_rows(
        (doc_id, simhash % 2**64, component) for doc_id, simhash, component in actual
    ) == sort_rows(expected)
    assert any(
        (group[0][2] ^ row[2]).bit_count() > 4 for group in groups() for row in group
    )


def test_keeps_first_row_per_group_and_preserves_columns(spark):
    expected_df = make_documents_df(spark, [group[0][:2] for group in groups()])
    deduped_df = drop_near_duplicates(make_documents_df(spark, ROWS))
    assert deduped_df.columns == expected_df.columns and sort_rows(
        deduped_df.collect()
    ) == sort_rows(expected_df.collect())


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
