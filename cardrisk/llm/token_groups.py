"""Encode texts with two vocabularies and split both token sequences into groups at their common byte boundaries."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm import arrays
from cardrisk.llm.galloping import intersect
from cardrisk.llm.vocabularies import Vocabulary

# Each distinct word is encoded once per batch of this much text.
_ENCODE_BATCH_SIZE = 2**24
_ALIGN_BATCH_SIZE = 2**19
# For larger groups, link counts come from an outer product over distinct ids instead of enumerating every link.
_MAX_LISTED_LINKS = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TokenAligner:
    """Aligns the tokens of vocabularies a and b. A *pair* of ids is packed into one integer: `a_id * b_size + b_id`."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.a_size = len(a.token_bytes)
        self.b_size = len(b.token_bytes)
        self.pair_type = np.min_scalar_type(self.a_size * self.b_size)
        token_ids = range(max(self.a_size, self.b_size))
        self.marked_ids = pa.array(
            [f"{token_id}{delimiter}" for token_id in token_ids for delimiter in ",|;"]
        )

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, "Alignment"]]:
        """Yield consecutive slices of `texts`, which must be non-null, each with its alignment.

        A text has no tokens if it is empty or if either vocabulary fails to round-trip it exactly.
        """
        for chunk in arrays.iter_chunk_slices(texts, _ENCODE_BATCH_SIZE):
            chunk_texts = texts[chunk]
            words, word_indices, text_offsets = self._words(chunk_texts)
            (a_ids, a_round_trips), (b_ids, b_round_trips) = self.a.encode(
                words
            ), self.b.encode(words)
            is_valid = np.logical_and.reduceat(
                (a_round_trips & b_round_trips)[word_indices], text_offsets[:-1]
            )
            is_valid &= pc.binary_length(chunk_texts).to_numpy() > 0
            for rows in arrays.iter_chunk_slices(chunk_texts, _ALIGN_BATCH_SIZE):
                word_counts = (
                    np.diff(text_offsets[rows.start : rows.stop + 1]) * is_valid[rows]
                )
                valid_indices = word_indices[
                    arrays.ranges(text_offsets[rows], word_counts)
                ]
                a, b = (
                    _group_by_text(ids.take(valid_indices), word_counts)
                    for ids in (a_ids, b_ids)
                )
                yield slice(
                    chunk.start + rows.start, chunk.start + rows.stop
                ), Alignment(self, a, b)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words with their leading space, each word's dictionary index, and per-text word offsets."""
        data, offsets = arrays.flatten_bytes(texts)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        is_start = np.zeros(len(data) + 1, dtype=bool)
        if self.a.splits_at_spaces and self.b.splits_at_spaces:
            is_start[1:-2] = (
                (data[1:-1] == ord(" "))
                & (data[:-2] != ord(" "))
                & (data[2:] > ord(" "))
            )
            for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
                is_start[1:-2] &= data[2:] != lead_byte
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = arrays.to_binary_array(data, starts).dictionary_encode()
        return (
            words.dictionary.view(pa.string()),
            words.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )


class Alignment:
    """The token sequences `a` and `b` of a batch of texts, split into aligned groups.

    Both cover the same bytes, so the boundaries of all texts are intersected in one pass. Group n spans the tokens from
    `a_cuts[n]` and `b_cuts[n]` up to the next offsets, and the groups of text n start at `first_groups[n]`.
    """

    def __init__(
        self, aligner: TokenAligner, a: pa.LargeListArray, b: pa.LargeListArray
    ):
        self._aligner, self.a, self.b = aligner, a, b
        self._a_ids = a.values.to_numpy()
        self._b_ids = b.values.to_numpy()
        self._a_firsts = a.offsets.to_numpy()
        self._b_firsts = b.offsets.to_numpy()
        a_ends = aligner.a.token_lengths[self._a_ids].cumsum()
        b_ends = aligner.b.token_lengths[self._b_ids].cumsum()
        self._common = intersect(a_ends, b_ends)
        self.a_cuts, self.b_cuts = np.append(0, self._common.in_a + 1), np.append(
            0, self._common.in_b + 1
        )
        self.first_groups = np.searchsorted(self.a_cuts, self._a_firsts)

    def group_sizes(self) -> list[pa.LargeListArray]:
        """Return the number of tokens in each group of each text, for a and for b."""
        return [
            pa.LargeListArray.from_arrays(self.first_groups, np.diff(offsets))
            for offsets in (self.a_cuts, self.b_cuts)
        ]

    def overlaps(self) -> list[pa.LargeListArray]:
        """Return the start and exclusive end of the b tokens that share a byte with each a token, relative to its text."""
        b_consumed = self._common.ranks.copy()
        b_consumed[self._common.in_a] += 1
        text_starts = np.repeat(self._b_firsts[:-1], np.diff(self._a_firsts))
        bounds = np.append(0, b_consumed)[:-1], self._common.ranks + 1
        return [
            pa.LargeListArray.from_arrays(self._a_firsts, positions - text_starts)
            for positions in bounds
        ]

    def digests(self) -> list[str]:
        """Return the SHA-256 of each text's groups, serialized as `a1,a2|b1;a3|b2,b3`, or '' if it has no tokens."""
        entries = np.empty(len(self._a_ids) + len(self._b_ids), dtype=np.int32)
        entries[
            np.arange(len(self._a_ids))
            + np.repeat(self.b_cuts[:-1], np.diff(self.a_cuts))
        ] = (3 * self._a_ids)
        entries[
            np.arange(len(self._b_ids))
            + np.repeat(self.a_cuts[1:], np.diff(self.b_cuts))
        ] = (3 * self._b_ids)
        entries[self.a_cuts[1:] + self.b_cuts[:-1] - 1] += 1
        entries[self.a_cuts[1:] + self.b_cuts[1:] - 1] += 2
        serialized, offsets = arrays.flatten_bytes(
            self._aligner.marked_ids.take(entries)
        )
        bounds = offsets[self._a_firsts + self._b_firsts].tolist()
        return [
            sha256(serialized[start : end - 1]).hexdigest() if start < end else ""
            for start, end in pairwise(bounds)
        ]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct linked pairs, their link counts within the text, and per-text offsets."""
        b_size = self._aligner.b_size
        pair_count = self._aligner.a_size * self._aligner.b_size
        base_keys = np.arange(len(self._a_firsts)) * pair_count
        a_keys = (
            np.repeat(base_keys[:-1], np.diff(self._a_firsts))
            + self._a_ids.astype(np.int64) * b_size
        )

        a_sizes = np.diff(self.a_cuts)
        b_sizes = np.diff(self.b_cuts)
        is_small_group = a_sizes * b_sizes <= _MAX_LISTED_LINKS
        fanouts = np.repeat(b_sizes * is_small_group, a_sizes)
        linked_b_ids = self._b_ids[
            arrays.ranges(np.repeat(self.b_cuts[:-1], a_sizes), fanouts)
        ]
        partial_counts = [
            np.unique(np.repeat(a_keys, fanouts) + linked_b_ids, return_counts=True)
        ]
        for group in np.flatnonzero(~is_small_group):
            a_distinct, a_counts = np.unique(
                a_keys[self.a_cuts[group] : self.a_cuts[group + 1]], return_counts=True
            )
            b_distinct, counts = np.unique(
                self._b_ids[self.b_cuts[group] : self.b_cuts[group + 1]],
                return_counts=True,
            )
            partial_counts.append(
                (
                    np.add.outer(a_distinct, b_distinct).ravel(),
                    np.outer(a_counts, counts).ravel(),
                )
            )

        keys, counts = (
            partial_counts[0]
            if len(partial_counts) == 1
            else arrays.sum_by_key(*map(np.concatenate, zip(*partial_counts)))
        )
        offsets = np.searchsorted(keys, base_keys)
        return (
            (keys - np.repeat(base_keys[:-1], np.diff(offsets))).astype(
                self._aligner.pair_type
            ),
            counts,
            offsets,
        )


def _group_by_text(
    ids_by_word: pa.LargeListArray, word_counts: np.ndarray
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        ids_by_word.offsets.take(arrays.counts_to_offsets(word_counts)),
        ids_by_word.values,
    )
