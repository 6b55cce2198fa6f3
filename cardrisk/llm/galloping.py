"""Intersect two sorted arrays using galloping (exponential) search (Bentley and Yao, 1976).

Each value of the shorter array is searched for in the longer one, starting from the previous result, doubling the
stride until it overshoots and then using binary search. The cost is logarithmic in the distance advanced rather than in
the longer array's length. To vectorise the search, the shorter array is split into lanes that advance in lockstep.
"""

from typing import NamedTuple

import numpy as np

_VALUES_PER_LANE = 24


class Intersection(NamedTuple):
    """Indices of the common values in `a` and `b`, plus the number of smaller values in `b` for each value of `a`."""

    in_a: np.ndarray
    in_b: np.ndarray
    ranks: np.ndarray


def intersect(a: np.ndarray, b: np.ndarray) -> Intersection:
    """Intersect two strictly increasing arrays of 64-bit integers."""
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    longer_with_sentinel = np.append(longer, np.iinfo(np.int64).max)
    ranks = _compute_ranks(shorter, longer_with_sentinel)
    is_common = longer_with_sentinel[ranks] == shorter
    shorter_indices = np.flatnonzero(is_common)
    longer_indices = ranks[is_common]
    if shorter is a:
        return Intersection(shorter_indices, longer_indices, ranks)
    return Intersection(
        longer_indices,
        shorter_indices,
        np.bincount(ranks + is_common, minlength=len(a))[: len(a)].cumsum(),
    )


def galloping_search(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return, for each target, the first index at or after its start whose value is >= the target.

    `values` must end with a sentinel greater than every target.
    """
    lows = starts.copy()
    highs = starts.copy()
    stride = 1
    active = np.flatnonzero(values[starts] < targets)
    while len(active):
        positions = highs[active]
        probes = np.minimum(positions + stride, len(values) - 1)
        lows[active], highs[active] = positions + 1, probes
        active = active[values[probes] < targets[active]]
        stride = 2 * stride

    active = np.flatnonzero(lows < highs)
    while len(active):
        mids = (lows[active] + highs[active]) // 2
        too_small = values[mids] < targets[active]
        lows[active[too_small]], highs[active[~too_small]] = (
            mids[too_small] + 1,
            mids[~too_small],
        )
        active = active[lows[active] < highs[active]]
    return lows


def _compute_ranks(shorter: np.ndarray, longer_with_sentinel: np.ndarray) -> np.ndarray:
    lanes = (
        np.pad(shorter, (0, -len(shorter) % _VALUES_PER_LANE))
        .reshape(-1, _VALUES_PER_LANE)
        .T.copy()
    )
    ranks = np.empty_like(lanes)
    positions = np.zeros(lanes.shape[1], dtype=np.int64)
    for step, targets in enumerate(lanes):
        ranks[step] = positions = galloping_search(
            longer_with_sentinel, targets, positions
        )
    return ranks.T.ravel()[: len(shorter)]
