"""Tests for tokenization and sequence packing: exact round trips, and first-fit against a naive reference."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardrisk.llm import tokenizing
from cardrisk.llm.packing import assemble_sequences, first_fit, pack_documents
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_encoder_matches_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", 5000)
    encoder = tokenizing.Encoder(Path(vocabulary).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(vocabulary)
    fragments = [
        *" \t\n\x0b\x0c\r\x00\x1c\x85\xa0 aBΣİß'.!7漢😀́",
        "'s",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(4)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(31)
        ]
        ids, offsets = encoder.encode(pa.array(texts)[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packs_every_token_exactly_once_into_nearly_full_sequences(spark):
    rows = [
        (i, make_random_text(i, random.Random(i).randrange(150))) for i in range(400)
    ] + make_edge_case_rows()
    options = {"end_id": 2, "sequence_length": 256, "group_documents": 150}
    chunks = pack_documents(
        make_documents_df(spark, rows), WORD_VOCABULARY, **options
    ).collect()

    tokenizer = Tokenizer.from_file(WORD_VOCABULARY)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    actual = [
        (chunk.doc_id, chunk.start, chunk.doc_tokens, unpack_token_ids(chunk.token_ids))
        for chunk in chunks
    ]
    assert sort_rows(actual) == sort_rows(expected)

    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == token_counts[chunk.sequence_id]
            and len(chunk.token_ids) == 4 * chunk.length
        )
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= 256 and sum(
        token_counts.values()
    ) >= 0.98 * 256 * len(token_counts)

    rerun_chunks = pack_documents(
        make_documents_df(spark, rows), WORD_VOCABULARY, **options
    ).collect()
    assert sort_rows(rerun_chunks) == sort_rows(chunks)


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b", "c d e f"], 0), (["a", "c d e f"], 9)]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, texts, padding):
    chunks_df = pack_documents(
        make_documents_df(spark, enumerate(texts)),
        WORD_VOCABULARY,
        end_id=2,
        sequence_length=16,
    )
    (sequence,) = assemble_sequences(
        chunks_df, pad_id=70_000, sequence_length=16
    ).collect()
    short_ids, long_ids = (
        [*encoding.ids, 2]
        for encoding in map(Tokenizer.from_file(WORD_VOCABULARY).encode, texts)
    )
    assert (
        unpack_token_ids(sequence.token_ids)
        == long_ids + short_ids + [70_000] * padding
    )
    assert (sequence.doc_ids, sequence.lengths) == (
        [1, 0],
        [len(long_ids), len(short_ids)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), WORD_VOCABULARY, end_id=2
        ).collect()
        == []
    )
