"""Test passage deduplication against reference implementations and synthetic duplicates."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.llm import passage_matching, passage_pairs, queries
from cardrisk.llm.arrays import hash_byte_strings, counts_to_offsets
from cardrisk.llm.passage_dedup import remove_repeated_passages, add_duplicate_clusters
from cardrisk.llm.passage_matching import (
    find_common_runs,
    find_compact_windows,
    may_be_similar,
    overlaps,
    hash_ranges,
    find_similar_ranges,
)
from cardrisk.llm.passage_settings import PassageSettings
from cardrisk.llm.passage_stretches import find_dense_ranges
from cardrisk.llm.words import tokenize_words
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def shingles(text: str) -> list[tuple[str, ...]]:
    words = text.lower().split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def find_similar_ranges_batch(
    candidates: list[tuple], min_width: int, threshold: float
) -> list[list[tuple]]:
    """Return the similar ranges for each (target tokens, source tokens, shift), as indices into the target."""
    targets, sources, shifts = zip(*candidates)
    tokens = np.concatenate([*map(np.uint32, targets + sources)])
    offsets = counts_to_offsets([*map(len, targets + sources)])
    runs = find_common_runs(tokens, offsets, np.array(shifts), np.arange(len(shifts)))
    results = [[] for _ in shifts]
    for candidate_runs, ranges in find_similar_ranges(
        tokens, runs, min_width, threshold
    ):
        offset = offsets[candidate_runs[0, 0]]
        results[candidate_runs[0, 0]] = [
            (first - offset, last - offset, similarity)
            for first, last, similarity in ranges
        ]
    return results


def find_similar_ranges_single(
    target, source, shift: int, min_width: int, threshold: float
) -> list[tuple]:
    return find_similar_ranges_batch([(target, source, shift)], min_width, threshold)[0]


def max_jaccard_similarity(passage: list, source: list) -> float:
    """Return the highest Jaccard similarity between the passage and any range of the source."""
    passage_tokens, best = set(passage), 0.0
    for start in (i for i, token in enumerate(source) if token in passage_tokens):
        seen, n_shared = set(), 0
        for token in source[start:]:
            n_shared += token in passage_tokens and token not in seen
            seen.add(token)
            best = max(best, n_shared / (len(passage_tokens) + len(seen) - n_shared))
    return best


def with_replaced_words(text: str, interval: int) -> str:
    return " ".join(
        f"{word}x" if i % interval == interval // 2 else word
        for i, word in enumerate(text.split())
    )


def with_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return a synthetic near duplicate with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        new_word = f"x{rng.randrange(50)}"
        words[i : i + 1] = rng.choice([[new_word], [], [new_word, words[i]]])
    return " ".join(words)


def brute_force_similar_words(target: list, source: list) -> list[range]:
    """Return the word indices of each long target range that is similar to the source span of its shingles.

    Assumes the source has no repeated shingles.
    """
    source_positions = {token: i for i, token in enumerate(source)}
    matches = {
        i: source_positions[token]
        for i, token in enumerate(target)
        if token in source_positions
    }
    word_ranges = []
    for first in (i for i in matches if matches.get(i - 1) != matches[i] - 1):
        for last in (
            i
            for i in matches
            if i >= first + 45 and matches.get(i + 1) != matches[i] + 1
        ):
            positions = [matches[i] for i in range(first, last + 1) if i in matches]
            target_set = set(target[first : last + 1])
            source_set = set(source[min(positions) : max(positions) + 1])
            if len(target_set & source_set) / len(target_set | source_set) >= 0.8:
                word_ranges.append(range(first, last + 5))
    return word_ranges


def label_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3).map(bool), max_size=20), max_size=3),
    st.integers(0, 2),
)
def test_dense_ranges_match_brute_force(masks, gap_penalty):
    is_shared = np.array(sum(masks, []), dtype=bool)
    offsets = counts_to_offsets([len(mask) for mask in masks])
    expected = set()
    for low, high in pairwise(offsets):
        for first, last in combinations(low + np.flatnonzero(is_shared[low:high]), 2):
            window = is_shared[first : last + 1]
            width = len(window) + gap_penalty * np.diff(window).sum() // 2
            if high - low >= 5 and 5 * window.sum() >= 4 * max(width, 5):
                expected.update(range(first, last + 1))
    actual = find_dense_ranges(is_shared, offsets, 5, 0.8, gap_penalty).T
    assert [i for start, end in actual for i in range(start, end)] == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "a", "A", "é", "\0", "abcdefg", "x" * 31])
        ).map("".join)
    )
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    pairs = set()
    for text, words in zip(
        map(str.encode, texts),
        tokenize_words(pa.array(texts, pa.string()), 2),
        strict=True,
    ):
        assert [
            text[start:end] for start, end in zip(words.starts, words.ends)
        ] == text.split()
        pairs |= set(
            zip(pairwise(text.lower().split()), words.shingles.tolist(), strict=True)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_long_passage_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = np.array(
        [value << 40 for text in texts for value in text], dtype=np.uint64
    )
    offsets = counts_to_offsets([len(text) for text in texts])
    windows = find_compact_windows(hashes, offsets, width).T.tolist()
    assert all(
        offsets[doc] <= start <= end - width <= offsets[doc + 1] - width
        for doc, start, _, end in windows
    )
    for low, high in zip(offsets, offsets[1:]):
        for first in range(low, high):
            for last in range(first + width - 1, high):
                (min_pos,) = [
                    pos
                    for _, start, pos, end in windows
                    if start <= first <= pos <= last < end
                ]
                assert hashes[min_pos] == hashes[first : last + 1].min()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6)), max_size=20
    ),
    st.integers(1, 3),
)
def test_overlaps_returns_points_meeting_min_depth(intervals, min_depth):
    groups, starts, lengths = np.array(intervals, dtype=np.int64).reshape(-1, 3).T
    points = [
        (group, i)
        for group, start, length in intervals
        for i in range(start, start + length)
    ]
    actual = zip(*overlaps(groups, starts, starts + lengths, min_depth, bridge=1))
    covered = [(group, i) for group, start, end in actual for i in range(start, end)]
    assert covered == sorted(
        {point for point in points if points.count(point) >= min_depth}
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 12), min_size=1, max_size=30)] * 2, st.integers(-5, 5))
def test_reported_similarity_is_a_lower_bound(target, source, shift):
    for first, last, similarity in find_similar_ranges_single(
        np.uint32(target), np.uint32(source), shift, 4, 0.8
    ):
        assert last - first >= 3 and 0.8 <= similarity <= max_jaccard_similarity(
            target[first : last + 1], source
        )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 24), st.integers(1, 8)), min_size=1, max_size=7)
)
def test_similar_range_coverage_matches_brute_force(runs):
    target = [token for start, length in runs for token in range(start, start + length)]
    source = range(20)
    expected = set()
    for first, last in combinations(
        [i for i, token in enumerate(target) if token in source], 2
    ):
        target_set = set(target[first : last + 1])
        source_set = set(
            range(min(target_set), max(target_set.intersection(source)) + 1)
        )
        if (
            last - first >= 5
            and len(target_set & source_set) / len(target_set | source_set) >= 0.8
        ):
            expected.update(range(first, last + 1))
    actual = find_similar_ranges_single(np.uint32(target), np.uint32(source), 0, 6, 0.8)
    assert {i for first, last, _ in actual for i in range(first, last + 1)} == expected


TOKEN_RUNS = st.lists(
    st.tuples(st.integers(0, 20), st.integers(1, 9)), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(TOKEN_RUNS, TOKEN_RUNS), min_size=1, max_size=5), st.booleans()
)
def test_similarity_prefilter_has_no_false_negatives(candidates, with_repeats):
    sides = [pair[side] for side in (0, 1) for pair in candidates]
    sides = [
        [token for start, length in runs for token in range(start, start + length)]
        for runs in sides
    ]
    sides = [
        np.uint32(tokens if with_repeats else list(dict.fromkeys(tokens)))
        for tokens in sides
    ]
    prefilter_mask = may_be_similar(
        np.concatenate(sides), np.array(list(map(len, sides))), 4, 0.8
    )
    for passed, target, source in zip(prefilter_mask, sides, sides[len(candidates) :]):
        assert passed or not list(find_similar_ranges_single(target, source, 0, 4, 0.8))
        assert with_repeats or not passed or len(set(target) & set(source)) >= 4


SHORT_TOKEN_LISTS = st.lists(
    st.sampled_from([0, 1, 2, 3, 4, 5, 6, 7, 2**32 - 1]), max_size=25
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(SHORT_TOKEN_LISTS, SHORT_TOKEN_LISTS, st.integers(-30, 30)),
        min_size=1,
        max_size=5,
    )
)
def test_batched_and_unbatched_matching_return_same_ranges(candidates):
    batched = find_similar_ranges_batch(candidates, 4, 0.8)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(passage_matching, "_SET_BITS_AT_ONCE", 0)
        assert batched == [
            find_similar_ranges_single(*candidate, 4, 0.8) for candidate in candidates
        ]


def test_removes_similar_passage_spanning_widest_gap(spark):
    # With these synthetic edits, the full copy is below the similarity threshold and each half is too short.
    source = make_random_text(6, 100)
    words = [
        f"{word}x" if i in (14, 49, 50, 85) else word
        for i, word in enumerate(source.split())
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, source), (2, " ".join(words))])
    )
    (duplicate,) = result_df.filter("doc_id = 2").collect()
    assert duplicate.text.split() == words[:15] + words[85:]
    assert [passage.similarity for passage in duplicate.passages] == [60 / 72]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=20))
def test_range_digests_are_equal_iff_tokens_are_equal(values):
    starts, ends = np.triu_indices(len(values) + 1, 1)
    digests = hash_ranges(
        hash_byte_strings(bytes([value]) for value in values), starts, ends
    ).tolist()
    ranges = [tuple(values[start:end]) for start, end in zip(starts, ends)]
    assert len(set(ranges)) == len(set(digests)) == len(set(zip(ranges, digests)))


def test_removes_later_copies_of_long_similar_passages(spark):
    exact = make_random_text(1, 50)
    short = make_random_text(2, 49)
    similar = make_random_text(3, 200)
    dissimilar = make_random_text(4, 200)
    rows = [
        (
            1,
            f"{make_random_text(11, 30)} {exact} {make_random_text(12, 90)} {short} {make_random_text(13, 90)} {similar} {make_random_text(14, 90)} {dissimilar}",
        ),
        (2, f"before\n{exact.upper().replace(' ', '  ')}\nafter"),
        (3, f"before {short} after"),
        (4, f"before {with_replaced_words(similar, 49)} after"),
        (5, f"before {with_replaced_words(dissimilar, 10)} after"),
        (
            6,
            "before "
            + " ".join(word for i, word in enumerate(similar.split()) if i % 48 != 40)
            + " after",
        ),
        (7, f"{make_random_text(5, 80)} {make_random_text(5, 80)}"),
        (8, "tick tock " * 40),
    ]
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_documents_df(spark, rows + make_edge_case_rows()[4:5])
        ).collect()
    }
    texts = dict(rows + make_edge_case_rows()[4:5])
    assert [actual[key].text for key in (2, 4, 6, 9005)] == [
        "before\n\nafter",
        "before  after",
        "before  after",
        " ",
    ]
    assert all(
        (actual[key].text, actual[key].passages) == (texts[key], [])
        for key in (1, 3, 5, 7, 8)
    )
    for doc_id, row in actual.items():
        assert row.n_removed == len(texts[doc_id]) - len(row.text)
        for start, end, source_id, similarity in row.passages:
            assert source_id < doc_id
            assert (
                0.8
                <= similarity
                <= max_jaccard_similarity(
                    shingles(texts[doc_id][start:end]), shingles(texts[source_id])
                )
            )


def test_keeps_only_first_occurrence_of_widely_shared_passages(splitting_spark):
    rng = random.Random(5)
    rows = []
    expected = []
    seen = set()
    for doc_id in range(150):
        seed = 0 if doc_id % 3 == 0 else rng.randrange(30)
        prefix = f"{make_random_text(1000 + doc_id, rng.randrange(80))} <{doc_id} "
        suffix = f" {doc_id}> {make_random_text(2000 + doc_id, 20)}"
        rows.append((doc_id, prefix + make_random_text(seed, 51 + 3 * seed) + suffix))
        expected.append((doc_id, prefix + suffix) if seed in seen else rows[-1])
        seen.add(seed)
    result_df = remove_repeated_passages(
        make_documents_df(splitting_spark, rows)
    ).select("doc_id", "text")
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_detects_exact_repeats_among_documents_with_shared_lines(splitting_spark):
    rng = random.Random(7)
    lines = [make_random_text(300 + i, 9) for i in range(14)]
    texts = ["\n".join(rng.sample(lines, 8)) for _ in range(120)]
    texts += [
        f"<{i} {' '.join(texts[i].split()[i % 20 :][:50])} {i}>" for i in range(40, 70)
    ] + texts[70:80]
    actual = (
        remove_repeated_passages(
            make_documents_df(splitting_spark, list(enumerate(texts)))
        )
        .orderBy("doc_id")
        .collect()
    )

    seen, missed_ids = set(), []
    for text, row in zip(texts, actual, strict=True):
        words = list(re.finditer(r"\S+", text))
        passages = [
            tuple(word[0] for word in words[i : i + 50]) for i in range(len(words) - 49)
        ]
        repeated = [
            word
            for i, passage in enumerate(passages)
            if passage in seen
            for word in words[i : i + 50]
        ]
        if not all(
            any(span.start <= word.start() < span.end for span in row.passages)
            for word in repeated
        ):
            missed_ids.append(row.doc_id)
        for start, end, source_id, similarity in row.passages:
            assert source_id < row.doc_id
            assert (
                0.8
                <= similarity
                <= max_jaccard_similarity(
                    shingles(text[start:end]), shingles(texts[source_id])
                )
            )
        seen.update(passages)
    assert missed_ids == []


@pytest.mark.parametrize("piece_windows", [1000, 3])
def test_detects_near_duplicates_among_documents_with_shared_lines(
    splitting_spark, monkeypatch, piece_windows
):
    monkeypatch.setattr(passage_pairs, "_PIECE_WINDOWS", piece_windows)
    sources = [make_random_text(400 + i, 70) for i in range(4)]
    lines = [
        " ".join(source.split()[i : i + 9])
        for i in range(0, 66, 5)
        for source in sources
    ]

    def make_distractor_text(seed: int) -> str:
        return "\n".join(
            f"{line}\n{make_random_text(seed + i, 60)}" for i, line in enumerate(lines)
        )

    # Synthetic edits leave no 50-word run intact. Each source shingle also occurs in an earlier and a later document.
    duplicates = [with_replaced_words(source, 70) for source in sources]
    texts = [
        make_distractor_text(500),
        *sources,
        make_distractor_text(600),
        *duplicates,
    ]
    actual = (
        remove_repeated_passages(
            make_documents_df(splitting_spark, list(enumerate(texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == texts[:6] + [""] * 4
    for duplicate, row in zip(duplicates, actual[6:], strict=True):
        expected_ids = {
            i
            for i in range(row.doc_id)
            if max_jaccard_similarity(shingles(duplicate), shingles(texts[i])) >= 0.8
        }
        assert {passage.source_id for passage in row.passages} == expected_ids


@pytest.mark.parametrize("screen_pairs, piece_windows", [(True, 5), (False, 1000)])
def test_removed_passages_and_clusters_match_brute_force(
    spark, monkeypatch, screen_pairs, piece_windows
):
    monkeypatch.setattr(passage_pairs, "_PIECE_WINDOWS", piece_windows)
    rng, texts = random.Random(11), []
    for seed in range(6):
        variants = [make_random_text(700 + seed, 60 + 30 * seed)]
        for _ in range(24):
            variants.append(
                with_random_edits(rng.choice(variants), rng.randrange(1, 12), rng)
            )
        texts += variants
    rng.shuffle(texts)
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    actual = (
        remove_repeated_passages(
            documents_df, PassageSettings(screen_pairs=screen_pairs)
        )
        .orderBy("doc_id")
        .collect()
    )

    tokens = list(map(shingles, texts))
    expected_edges = []
    n_removed = 0
    n_similar = 0
    for text, row in zip(texts, actual, strict=True):
        starts = [word.start() for word in re.finditer(r"\S+", text)]
        removed = {
            i
            for i, start in enumerate(starts)
            if any(span.start <= start < span.end for span in row.passages)
        }
        ranges_by_source = [
            brute_force_similar_words(tokens[row.doc_id], source)
            for source in tokens[: row.doc_id]
        ]
        similar_ranges = sum(ranges_by_source, [])
        expected_edges += [
            (row.doc_id, source_id)
            for source_id, ranges in enumerate(ranges_by_source)
            if ranges
        ]
        assert removed <= set().union(*similar_ranges)
        assert all(removed.intersection(word_range) for word_range in similar_ranges)
        n_removed = n_removed + len(removed)
        n_similar = n_similar + len(set().union(*similar_ranges))
    assert n_removed >= 0.95 * n_similar > 0
    actual_edges = [
        (row.doc_id, passage.source_id) for row in actual for passage in row.passages
    ]
    assert label_components(len(texts), actual_edges) == label_components(
        len(texts), expected_edges
    )


def test_passage_count_scales_linearly_with_cluster_size(spark):
    rng = random.Random(13)
    texts = [
        with_random_edits(make_random_text(size, 300), 3, rng)
        for size in (60, 120)
        for _ in range(size)
    ]
    actual = (
        remove_repeated_passages(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual if not row.passages] == [0, 60]
    small_count, large_count = (
        sum(len(row.passages) for row in cluster)
        for cluster in (actual[:60], actual[60:])
    )
    assert large_count <= 2.5 * small_count


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [(1,)]), (3, [])]])
def test_add_duplicate_clusters_preserves_input_columns(spark, rows):
    passages_df = make_documents_df(
        spark, rows, "doc_id bigint, passages array<struct<source_id: bigint>>"
    )
    result_df = add_duplicate_clusters(passages_df)
    assert result_df.columns == [*passages_df.columns, "class_id", "class_size"]
    expected = [(1, "doc", 1, 2), (2, "doc", 1, 2), (3, "doc", 3, 1)][: len(rows)]
    assert (
        sort_rows(result_df.select("doc_id", "doc", "class_id", "class_size").collect())
        == expected
    )


def test_documents_sharing_passages_form_one_cluster(spark, tmp_path):
    text_a = make_random_text(7, 60)
    text_b = make_random_text(8, 60)
    rows = [
        (1, make_random_text(9, 60)),
        (2, text_a),
        (3, text_b),
        (4, f"{text_a} {text_b}"),
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (None, text_b),
    ]
    make_documents_df(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.repeated_passages(spark, str(tmp_path)).collect()
    expected = [(1, 1, 1)] + [(doc_id, 6, 2) for doc_id, _ in rows[1:]]
    assert sort_rows(
        (row.doc_id, row.class_size, row.class_id) for row in actual
    ) == sort_rows(expected)
    assert [row.source_doc_ids for row in actual if row.doc_id == 4] == [[2, 3]]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "short")],
        [*make_edge_case_rows(), (9100, make_random_text(9007, 60_000))],
    ],
)
def test_handles_edge_case_rows(spark, rows):
    duplicates = {
        (None, make_random_text(9009, 70)),
        (9100, make_random_text(9007, 60_000)),
    }
    expected = [
        (doc_id, "" if (doc_id, text) in duplicates else text or "")
        for doc_id, text in rows
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)
