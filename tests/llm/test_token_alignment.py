"""Tests for galloping search and cross-tokenizer alignment against brute-force references, using synthetic text."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardrisk.llm.galloping import intersect
from cardrisk.llm.recipe import ALIGNED_TOKENIZERS, get_tokenizer_path
from cardrisk.llm.token_alignment import align_tokens, count_links
from tests.llm.documents import make_documents_df, sort_rows, make_edge_case_rows

TEXT_FRAGMENTS = [
    *[" "] * 6,
    *"\n\t\r\xa0\x85 　\x1c\0",
    *"the The unbelievable 's 'll 2024 3.14 ... é ß ﬁ 漢字 слово 😀 <|endoftext|> <s> <0x41> <unk> Ġ".split(),
]


def make_alignment_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 40))) for _ in range(400)
    ]
    texts += [
        "a\N{LOWER ONE EIGHTH BLOCK}b is lost",
        " ",
        " " * 70,
        "x" + "rn" * 900,
        "=" * 3001,
        "x" + "a" * 5000,
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


ROWS = make_alignment_rows()


def files() -> list[str]:
    return [get_tokenizer_path(name) for name in ALIGNED_TOKENIZERS]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=files()[1])


@cache
def tokens_of(text: str | None) -> list[list[tuple[int, int]]]:
    """Tokenize the full text and return (token ID, end byte offset) pairs for each tokenizer."""
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [[], []]
    tokenizations = ((a_encoding.ids, a_encoding.tokens), (b_ids, b_bytes))
    return [
        list(zip(ids, accumulate(map(len, pieces)))) for ids, pieces in tokenizations
    ]


def expected_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = tokens_of(text)
    shared_ends = sorted({end for _, end in a} & {end for _, end in b})
    groups = [([], []) for _ in shared_ends]
    for side, tokens in enumerate((a, b)):
        for (token_id, _), group_idx in zip(
            tokens, np.searchsorted(shared_ends, [end for _, end in tokens])
        ):
            groups[group_idx][side].append(token_id)
    return groups


def brute_force(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected lexicon rows and per-document alignment statistics."""
    groups_by_doc = [expected_alignment_groups(text) for _, text in rows]
    links = [
        Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)
        for groups in groups_by_doc
    ]
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)

    documents = []
    for (doc_id, text), groups, doc_links in zip(rows, groups_by_doc, links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        best_links = sum(
            count
            for pair, count in doc_links.items()
            if counts[pair] == max_counts[pair[0]]
        )
        total = sum(count * counts[pair] for pair, count in doc_links.items())
        digest = serialized and sha256(serialized.encode()).hexdigest()
        documents.append(
            (
                doc_id,
                *map(len, tokens_of(text)),
                len(groups),
                doc_links.total(),
                best_links,
                total,
                digest,
            )
        )
    return sort_rows(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ), sort_rows(documents)


@settings(deadline=None)
@given(*[st.lists(st.sampled_from([1, 1, 2, 3, 90]), max_size=150)] * 2)
def test_galloping_search_returns_intersection_and_ranks(a_steps, b_steps):
    a, b = (np.cumsum(steps, dtype=np.int64) for steps in (a_steps, b_steps))
    result = intersect(a, b)
    assert (
        a[result.in_a].tolist()
        == b[result.in_b].tolist()
        == sorted(set(a.tolist()) & set(b.tolist()))
    )
    assert result.ranks.tolist() == [(b < value).sum() for value in a]


def test_ids_groups_and_overlaps_match_brute_force(spark):
    rows = [row for row in ROWS if len(row[1] or "") < 6000]
    expected = []
    for doc_id, text in rows:
        a, b = tokens_of(text)
        a_spans, b_spans = (
            list(pairwise([0, *[end for _, end in tokens]])) for tokens in (a, b)
        )
        overlaps = [
            [i for i, span in enumerate(b_spans) if span[0] < end and start < span[1]]
            for start, end in a_spans
        ]
        ids = [[token_id for token_id, _ in tokens] for tokens in (a, b)]
        sizes = [
            [len(group[side]) for group in expected_alignment_groups(text)]
            for side in (0, 1)
        ]
        expected.append(
            (
                doc_id,
                *ids,
                *sizes,
                [idxs[0] for idxs in overlaps],
                [idxs[-1] + 1 for idxs in overlaps],
            )
        )
    assert sort_rows(
        align_tokens(make_documents_df(spark, rows), *files()).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("most_broadcast_pairs", [4_000_000, 0])
def test_link_counts_match_brute_force(spark, most_broadcast_pairs):
    assert any(
        len(a) * len(b) > 10_000
        for _, text in ROWS
        for a, b in expected_alignment_groups(text)
    )
    result = count_links(make_documents_df(spark, ROWS), *files(), most_broadcast_pairs)
    assert (
        sort_rows(result.lexicon.collect()),
        sort_rows(result.documents.collect()),
    ) == brute_force(ROWS)


@pytest.mark.parametrize("row_count", [0, 3])
def test_null_empty_and_malformed_texts_have_no_tokens(spark, row_count):
    documents = spark.range(row_count).selectExpr(
        "id AS doc_id", "array(NULL, '', string(X'61FF'))[int(id)] AS text"
    )
    result = count_links(documents, *files())
    assert sorted(result.documents.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(row_count)
    ]
    assert result.lexicon.isEmpty()
