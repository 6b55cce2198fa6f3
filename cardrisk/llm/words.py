"""Vectorized word tokenization and shingle hashing."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cardrisk.llm.arrays import (
    flatten_bytes,
    hash_byte_strings,
    is_whitespace,
    counts_to_offsets,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BYTES = 8
# Hashing is vectorized for words up to this length, one 8-byte gram at a time. Rare longer words are hashed one by one.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedText:
    """The word byte ranges and shingle hashes of a single text."""

    starts: np.ndarray
    ends: np.ndarray
    shingles: np.ndarray


def tokenize_words(texts: pa.Array, shingle_size: int) -> list[TokenizedText]:
    """Split non-null texts on ASCII whitespace and hash their shingles. Hashes are case-insensitive for A-Z."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_whitespace(data)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    hashes = word_hashes(data.tobytes().lower(), starts, ends)
    shingles = hashes[shingle_size - 1 :]
    for shift in range(shingle_size - 1):
        shingles = shingles * _HASH_MULTIPLIER + hashes[shift : shift + len(shingles)]
    shingles = _mix_bits(shingles)

    return [
        TokenizedText(
            starts[lo:hi] - offset,
            ends[lo:hi] - offset,
            shingles[lo : max(lo, hi - shingle_size + 1)],
        )
        for offset, (lo, hi) in zip(
            offsets, pairwise(np.searchsorted(starts, offsets).tolist())
        )
    ]


def flat_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of one or more non-null texts, and the per-text offsets."""
    hashes_by_text = [
        tokenized.shingles for tokenized in tokenize_words(texts, shingle_size)
    ]
    return np.concatenate(hashes_by_text), counts_to_offsets(
        [len(hashes) for hashes in hashes_by_text]
    )


def word_hashes(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each non-empty byte range."""
    grams = np.ndarray(len(content), "<u8", content + bytes(_GRAM_BYTES), strides=1)
    hashes = (ends - starts).astype(np.uint64) * _HASH_MULTIPLIER
    pending, offsets, remaining = np.arange(len(starts)), starts, ends - starts
    for _ in range(_SHORT_WORD_BYTES // _GRAM_BYTES):
        excess_bits = (8 * np.maximum(_GRAM_BYTES - remaining, 0)).view(np.uint64)
        hashes[pending] = _mix_bits(
            hashes.take(pending) ^ grams[offsets] << excess_bits
        )
        longer = np.flatnonzero(remaining > _GRAM_BYTES)
        pending, offsets, remaining = (
            pending[longer],
            offsets[longer] + _GRAM_BYTES,
            remaining[longer] - _GRAM_BYTES,
        )
    hashes[pending] = hash_byte_strings(content[starts[i] : ends[i]] for i in pending)
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer, so that each output bit depends on many input bits."""
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 29
