"""Executor-side routines for passage deduplication: compact windows, interval overlaps and verification."""

from collections.abc import Iterator

import numpy as np

from cardrisk.llm.arrays import (
    change_mask,
    counts_to_offsets,
    ranges,
    find_run_starts,
    find_true_runs,
)

# Multiplicative hashing spreads consecutive positions evenly over 32 bits; the modular inverse recovers the position.
_HASH_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_BITS_MASK = 2**32 - 1

_DIGEST_BASE = 0xD6E8FEB86659FD93
_INVERSE_BASE = pow(_DIGEST_BASE, -1, 2**64)

_MAX_BOUNDED_RUNS = 32
_SET_BITS_AT_ONCE = 2**23


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Return the nodes of each text's Cartesian tree whose subtrees span at least `min_width` tokens.

    `hashes` holds the concatenated token hashes of all texts, delimited by `offsets`. The result has four rows: text
    index, subtree start, node position and subtree end (exclusive). All trees are built together, level by level. Ties
    between equal hashes are broken by hashed position, which keeps the tree shallow for repetitive text.
    """
    lengths = np.diff(offsets)
    positions = (np.arange(len(hashes)) - np.repeat(offsets[:-1], lengths)).astype(
        np.uint64
    )
    keys = np.append(
        hashes >> 32 << 32 | positions * _HASH_MULTIPLIER & _LOW_32_BITS_MASK,
        np.uint64(0),
    )

    levels = [np.empty((4, 0), dtype=np.int64)]
    text_ids = np.arange(len(lengths))
    starts = offsets[:-1]
    ends = offsets[1:]
    while (is_wide_enough := ends - starts >= min_width).any():
        text_ids = text_ids[is_wide_enough]
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], _interleave(starts, ends))[
            ::2
        ]
        nodes = offsets[text_ids] + (
            min_keys * _INVERSE_MULTIPLIER & _LOW_32_BITS_MASK
        ).astype(np.int64)
        levels.append(np.array([text_ids, starts, nodes, ends]))
        text_ids = np.repeat(text_ids, 2)
        starts = _interleave(starts, nodes + 1)
        ends = _interleave(nodes, ends)
    return np.concatenate(levels, axis=1)


def hash_ranges(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit polynomial hash of the unsigned 64-bit tokens in each half-open range."""
    powers, inverse_powers = (
        np.full(len(tokens), base, np.uint64).cumprod()
        for base in (_DIGEST_BASE, _INVERSE_BASE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens * powers))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def overlaps(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int, bridge: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, start and end of each range covered by at least `depth` half-open intervals of one group.

    Ranges less than `bridge` apart are merged.
    """
    group_offsets = groups.astype(np.int64) << 32
    endpoints = np.concatenate([group_offsets + ends, group_offsets + starts])
    order = np.argsort(endpoints, kind="stable")
    range_starts, range_ends = find_true_runs(
        np.cumsum(np.where(order < len(ends), -1, 1)) >= depth
    )
    range_starts = endpoints[order[range_starts]]
    range_ends = endpoints[order[range_ends]]
    is_new_range = change_mask(range_starts >> 32) | (
        range_starts - np.roll(range_ends, 1) >= bridge
    )
    return (
        range_starts[is_new_range] >> 32,
        range_starts[is_new_range] & _LOW_32_BITS_MASK,
        range_ends[np.roll(is_new_range, -1)] & _LOW_32_BITS_MASK,
    )


def may_be_similar(
    tokens: np.ndarray, sizes: np.ndarray, min_width: int, threshold: float
) -> np.ndarray:
    """Prefilter a batch of candidates, returning False where `find_similar_ranges` cannot find a match.

    `tokens` concatenates the 32-bit tokens of all target sides followed by all source sides, with lengths `sizes`.
    Candidates with too many runs, or with a duplicate token on either side, skip the check and always pass.
    """
    n_candidates = len(sizes) // 2
    sides, candidate_ids = (
        np.repeat(ids, sizes) for ids in np.divmod(np.arange(len(sizes)), n_candidates)
    )
    keys = candidate_ids << 33 | tokens.astype(np.int64) << 1 | sides
    order = np.argsort(keys)
    key_diffs = keys[order[1:]] ^ keys[order[:-1]]
    source_pos = np.full(len(tokens), -1)
    source_pos[order[:-1][key_diffs == 1]] = order[1:][key_diffs == 1]
    matched_pos = np.flatnonzero(source_pos >= 0)
    is_run_start = change_mask(
        candidate_ids[matched_pos],
        matched_pos - np.arange(len(matched_pos)),
        source_pos[matched_pos] - matched_pos,
    )
    firsts = matched_pos[is_run_start]
    lasts = matched_pos[np.roll(is_run_start, -1)]

    passes = (
        np.bincount(candidate_ids[firsts], minlength=n_candidates) > _MAX_BOUNDED_RUNS
    )
    passes[candidate_ids[order[1:][key_diffs == 0]]] = True
    runs = np.arange(len(firsts))
    candidate_ids = candidate_ids[firsts]
    n_remaining = (
        np.searchsorted(candidate_ids, candidate_ids, "right") - runs
    ) * ~passes[candidate_ids]
    first_run = np.repeat(runs, n_remaining)
    last_run = ranges(runs, n_remaining)
    run_offsets = counts_to_offsets(lasts - firsts + 1)
    intersection = run_offsets[last_run + 1] - run_offsets[first_run]
    width = lasts[last_run] - firsts[first_run] + 1
    min_source_only = np.maximum(
        source_pos[lasts[last_run]] - source_pos[firsts[first_run]] + 1 - intersection,
        0,
    )
    passes[
        candidate_ids[
            first_run[
                (width >= min_width)
                & (intersection / (width + min_source_only) >= threshold)
            ]
        ]
    ] = True
    return passes


def find_common_runs(
    tokens: np.ndarray, offsets: np.ndarray, shifts: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Find the runs of target tokens that are also contiguous in the source, for all `wanted` candidates.

    `tokens` has the same layout as in `may_be_similar`, delimited by `offsets`. Each target token is matched to the
    source occurrence nearest to its own position plus the candidate's shift. The result has five rows: the candidate
    index, then the first and last target positions and the first and last source positions in `tokens`.
    """
    sizes = np.diff(offsets)
    source_sides = wanted + len(shifts)
    target_pos, source_pos = (
        ranges(offsets[side], sizes[side]) for side in (wanted, source_sides)
    )
    by_candidate = [
        wanted,
        offsets[source_sides],
        offsets[source_sides + 1],
        shifts[wanted] + offsets[source_sides] - offsets[wanted],
    ]
    candidate_ids, source_starts, source_ends, distances = np.repeat(
        by_candidate, sizes[wanted], axis=1
    )
    expected_pos = np.clip(target_pos + distances, source_starts, source_ends)
    token_keys = tokens[target_pos].astype(np.int64) << 31

    # Subtracting the token key from an index entry yields a valid source position only if the tokens are equal.
    index = np.concatenate(
        [
            [-1],
            np.sort(tokens[source_pos].astype(np.int64) << 31 | source_pos),
            [2**63 - 1],
        ]
    )
    insertion_points = np.searchsorted(index, token_keys | expected_pos)
    prev_pos = index[insertion_points - 1] - token_keys
    next_pos = index[insertion_points] - token_keys
    use_prev = (prev_pos >= source_starts) & (
        (next_pos >= source_ends) | (expected_pos - prev_pos < next_pos - expected_pos)
    )
    is_matched = use_prev | (next_pos < source_ends)
    candidate_ids = candidate_ids[is_matched]
    target_pos = target_pos[is_matched]
    match_pos = np.where(use_prev, prev_pos, next_pos)[is_matched]

    is_run_start = change_mask(
        candidate_ids, target_pos - np.arange(len(target_pos)), match_pos - target_pos
    )
    is_run_end = np.roll(is_run_start, -1)
    return np.array(
        [
            candidate_ids[is_run_start],
            target_pos[is_run_start],
            target_pos[is_run_end],
            match_pos[is_run_start],
            match_pos[is_run_end],
        ]
    )


def find_similar_ranges(
    tokens: np.ndarray, runs: np.ndarray, min_width: int, threshold: float
) -> Iterator[tuple[np.ndarray, list[tuple[int, int, float]]]]:
    """Yield each candidate's runs from `find_common_runs` and its similar ranges as (first, last, Jaccard similarity).

    A range starts and ends on a matched token and is compared with the source range spanned by its matches. If the full
    range is below the threshold, every range from the start of one run to the end of another is tried; ending inside a
    run never scores higher. The returned ranges may overlap, and together cover all ranges that meet the threshold.
    Candidates with no similar range are skipped.
    """
    bounds = np.append(find_run_starts(runs[0]), runs.shape[1])
    group_starts, group_ends = bounds[:-1], bounds[1:]
    source_firsts = np.minimum.reduceat(runs[3], group_starts)
    source_lasts = np.maximum.reduceat(runs[4], group_starts)
    full_ranges = np.array(
        [
            group_starts,
            group_ends,
            runs[1, group_starts],
            runs[2, group_ends - 1],
            source_firsts,
            source_lasts,
        ]
    )
    full_ranges = full_ranges[:, full_ranges[3] - full_ranges[2] + 1 >= min_width]
    similarities, duplicate_flags = _compare_ranges(tokens, *full_ranges[2:])

    for (
        (start, end, first, last, source_first, source_last),
        similarity,
        has_duplicates,
    ) in zip(full_ranges.T.tolist(), similarities, duplicate_flags):
        candidate_runs = runs[:, start:end]
        if similarity >= threshold:
            yield candidate_runs, [(first, last, similarity)]
            continue
        sides = (tokens[first : last + 1], tokens[source_first : source_last + 1])
        positions = candidate_runs[1:] - [
            [first],
            [first],
            [source_first],
            [source_first],
        ]
        similarities_by_run = (
            _jaccard_from_tokens(*sides, *positions)
            if has_duplicates
            else _jaccard_from_lengths(*positions)
        )
        if subranges := list(
            _find_maximal_similar_ranges(
                candidate_runs[1],
                candidate_runs[2],
                similarities_by_run,
                min_width,
                threshold,
            )
        ):
            yield candidate_runs, subranges


def _compare_ranges(
    tokens: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    source_firsts: np.ndarray,
    source_lasts: np.ndarray,
) -> tuple[list[float], list[bool]]:
    """Return the Jaccard similarity of each pair of closed ranges, and whether either range has duplicate tokens."""
    starts = _interleave(firsts, source_firsts)
    sizes = _interleave(lasts, source_lasts) - starts + 1
    keys = np.sort(
        tokens[ranges(starts, sizes)].astype(np.int64) << 31
        | np.repeat(np.arange(len(sizes)), sizes)
    )
    pair_ids = (keys & 2**31 - 1) >> 1
    distinct_sum, union = (
        np.bincount(pair_ids[change_mask(group_keys)])
        for group_keys in (keys, keys >> 1)
    )
    return ((distinct_sum - union) / union).tolist(), (
        distinct_sum < sizes[::2] + sizes[1::2]
    ).tolist()


def _find_maximal_similar_ranges(
    firsts: np.ndarray,
    lasts: np.ndarray,
    similarities_by_run: Iterator[np.ndarray],
    min_width: int,
    threshold: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield the longest similar range starting at each run, skipping those contained in an earlier range."""
    last_covered = -1
    for run, first in enumerate(firsts.tolist()):
        min_last = max(first + min_width - 1, last_covered + 1)
        if min_last > lasts[-1]:
            return
        similarities = next(similarities_by_run)
        similar_indices = np.flatnonzero(
            (similarities >= threshold) & (lasts[run:] >= min_last)
        )
        if len(similar_indices):
            last_covered = int(lasts[run + similar_indices[-1]])
            yield first, last_covered, float(similarities[similar_indices[-1]])


def _jaccard_from_lengths(
    firsts: np.ndarray,
    lasts: np.ndarray,
    source_firsts: np.ndarray,
    source_lasts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield, per run, the similarities from its start to each later run end. Assumes no duplicate tokens per side."""
    for run, first in enumerate(firsts.tolist()):
        intersection = (lasts[run:] - firsts[run:] + 1).cumsum()
        source_widths = (
            np.maximum.accumulate(source_lasts[run:])
            - np.minimum.accumulate(source_firsts[run:])
            + 1
        )
        yield intersection / (lasts[run:] - first + 1 + source_widths - intersection)


def _jaccard_from_tokens(
    target: np.ndarray,
    source: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    source_firsts: np.ndarray,
    source_lasts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Like `_jaccard_from_lengths`, but allows duplicate tokens. Uses bitsets if they are small, else loops by run."""
    vocab, token_ids = np.unique(np.concatenate([target, source]), return_inverse=True)
    target, source = token_ids[: len(target)], token_ids[len(target) :]
    if len(firsts) ** 2 * (len(vocab) + 64) <= _SET_BITS_AT_ONCE:
        target_set, source_set = _build_token_bitsets(
            target, firsts, lasts, len(vocab)
        ), _build_token_bitsets(source, source_firsts, source_lasts, len(vocab))
        intersection, union = (
            np.bitwise_count(bits).sum(axis=2)
            for bits in (target_set & source_set, target_set | source_set)
        )
        yield from (
            similarities[run:] for run, similarities in enumerate(intersection / union)
        )
        return
    for run in range(len(firsts)):
        n_steps = len(firsts) - run
        target_set = _first_occurrence_steps(
            target, firsts[run:], lasts[run:], len(vocab)
        )
        source_set = _first_occurrence_steps(
            source, source_firsts[run:], source_lasts[run:], len(vocab)
        )
        intersection = np.bincount(
            np.maximum(target_set, source_set), minlength=n_steps
        )[:n_steps].cumsum()
        yield intersection / np.bincount(
            np.minimum(target_set, source_set), minlength=n_steps
        )[:n_steps].cumsum()


def _first_occurrence_steps(
    tokens: np.ndarray, lows: np.ndarray, highs: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the step at which each token id enters a range expanding over closed intervals (`len(lows)` if never)."""
    lows = np.minimum.accumulate(lows)
    highs = np.maximum.accumulate(highs)
    positions = np.arange(lows[-1], highs[-1] + 1)
    steps = np.full(vocab_size, len(lows))
    np.minimum.at(
        steps,
        tokens[positions],
        np.maximum(
            np.searchsorted(-lows, -positions), np.searchsorted(highs, positions)
        ),
    )
    return steps


def _build_token_bitsets(
    tokens: np.ndarray, lows: np.ndarray, highs: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return an array where [a, b] is the bitset of token ids in the range spanning closed intervals a through b."""
    bounds = np.union1d(lows, highs + 1)
    bucket_ids = np.searchsorted(bounds, np.arange(len(tokens)), "right")
    is_present = np.zeros((len(bounds) + 1, vocab_size + -vocab_size % 64), dtype=bool)
    is_present[bucket_ids, tokens] = True
    range_bitsets = _accumulate_all_ranges(
        np.bitwise_or, np.packbits(is_present, axis=1).view(np.uint64)
    )
    return range_bitsets[
        _accumulate_all_ranges(np.minimum, bucket_ids[lows]),
        _accumulate_all_ranges(np.maximum, bucket_ids[highs]),
    ]


def _accumulate_all_ranges(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Return an array where [a, b] is `ufunc` reduced over values a through b, or `values[a]` if b < a."""
    indices = np.arange(len(values))
    return ufunc.accumulate(values[np.maximum.outer(indices, indices)], axis=1)


def _interleave(evens: np.ndarray, odds: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(evens), dtype=np.int64)
    interleaved[::2], interleaved[1::2] = evens, odds
    return interleaved
