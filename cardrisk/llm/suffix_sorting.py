"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes is ranked up front: those whose position, modulo the period, lies in the cover.
For any two positions, some offset smaller than the period shifts both into the sample. Two suffixes that share their
first `COVER_PERIOD` bytes are thus ordered by a single rank comparison, however long their common prefix is. All
other suffixes can therefore be sorted one bucket at a time, with sort keys of at most `COVER_PERIOD` bytes.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardrisk.llm.arrays import change_mask, ranges, find_run_starts

COVER_PERIOD = 31
# A perfect difference set: every nonzero residue is the difference of exactly one pair of its members.
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# For each pair of residues, the smallest offset that shifts both into the cover.
_COVER_OFFSETS = np.array(
    [
        [
            min(
                (member - a) % COVER_PERIOD
                for member in DIFFERENCE_COVER
                if (member - a + b) % COVER_PERIOD in DIFFERENCE_COVER
            )
            for b in range(COVER_PERIOD)
        ]
        for a in range(COVER_PERIOD)
    ]
)


def iter_sorted_suffix_buckets(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int = 16_384
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the given text positions in consecutive buckets of about `bucket_size`.

    Suffixes that share their first eight bytes are in the same bucket.
    """
    padded_text = np.concatenate([text, np.zeros(2 * COVER_PERIOD, dtype=np.uint8)])
    ranks = _rank_sampled_suffixes(padded_text, len(text))

    prefix_keys = _get_prefixes(padded_text, suffixes, 8).view(">u8").astype(np.uint64)
    splitters = np.sort(prefix_keys)[bucket_size::bucket_size]
    bucket_ids = np.searchsorted(splitters, prefix_keys).astype(
        np.min_scalar_type(len(splitters))
    )
    order = np.argsort(bucket_ids, kind="stable")
    for bucket in np.split(suffixes[order], find_run_starts(bucket_ids[order])[1:]):
        prefix_order, is_run_start = _sort_by_prefix(padded_text, bucket)
        yield _resolve_ties(bucket[prefix_order], is_run_start, ranks)


def have_common_prefix(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each pair of suffixes shares its first `length` bytes. `length` must be at least 8."""
    is_match = _get_prefixes(text, a + length - 8, 8).view(np.uint64) == _get_prefixes(
        text, b + length - 8, 8
    ).view(np.uint64)
    windows = sliding_window_view(text, length)
    is_match[is_match] = (windows[a[is_match]] == windows[b[is_match]]).all(axis=1)
    return is_match


def _get_prefixes(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)[positions]


def _sort_by_prefix(
    padded_text: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the positions by `COVER_PERIOD`-byte prefix, and a mask of where that prefix changes."""
    prefixes = _get_prefixes(padded_text, positions, COVER_PERIOD)
    order = np.argsort(
        _get_prefixes(padded_text, positions, 8).view(">u8").astype(np.uint64)
    )
    # Presorting by integer key leaves little work for the slower, adaptive string sort.
    order = order[np.argsort(prefixes[order], kind="stable")]
    return order, change_mask(prefixes[order])


def _rank_sampled_suffixes(padded_text: np.ndarray, length: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling, indexed by position. Positions past the end rank lowest."""
    sample = (np.arange(0, length, COVER_PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    sample = sample[sample < length]
    order, is_run_start = _sort_by_prefix(padded_text, sample)
    ranks = np.empty(len(sample), dtype=np.int64)
    tied, periods = np.arange(len(sample)), 1
    while len(tied):
        ranks[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        sample_indices = order[tied]
        next_indices = sample_indices + periods * len(DIFFERENCE_COVER)
        next_ranks = np.where(
            next_indices < len(sample),
            ranks.take(next_indices, mode="clip"),
            -1 - sample_indices,
        )
        keys = ranks[sample_indices] * 2 * len(sample) + next_ranks
        key_order = np.argsort(keys)
        order[tied], is_run_start, periods = (
            sample_indices[key_order],
            change_mask(keys[key_order]),
            2 * periods,
        )

    ranks_by_position = -np.arange(len(padded_text), dtype=np.int32)
    ranks_by_position[sample] = ranks
    return ranks_by_position


def _resolve_ties(
    suffixes: np.ndarray, is_run_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort all runs of suffixes with equal prefixes using a vectorized quicksort that compares sample ranks."""
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(suffixes))
    while (sizes > 1).any():
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        indices = ranges(starts, sizes)
        tied_suffixes = suffixes[indices]
        pivots = np.repeat(suffixes[starts + sizes // 2], sizes)
        offsets = _COVER_OFFSETS[tied_suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
        partition_keys = 3 * np.repeat(starts, sizes) + np.sign(
            ranks[tied_suffixes + offsets] - ranks[pivots + offsets]
        )
        order = np.argsort(partition_keys, kind="stable")
        suffixes[indices] = tied_suffixes[order]
        partition_starts = find_run_starts(partition_keys[order])
        starts = indices[partition_starts]
        sizes = np.diff(partition_starts, append=len(indices))
    return suffixes
