"""Executor-side operations on blocks of binned rows: tree traversal and residual histogram aggregation.

A `Block` is a tuple of `bins` (one row of bytes per feature), `labels` and hashed `keys`. A `Route` is the executors'
representation of a tree: either a node index or a tuple of (feature index, last bin that goes left, left route, right
route). A `MarginUpdate`, or boosting step, pairs a route to a tree's leaf indices with each leaf's margin increment.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from cardrisk.session import register_pickle_by_value

register_pickle_by_value(__name__)

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
Route = int | tuple
MarginUpdate = tuple[Route, np.ndarray]

# A route to node indices, the node count, and the odd hash multiplier that selects the tree's row subsample.
HistogramRequest = tuple[Route, int, int]

BIN_COUNT = 32
CHUNK_SCHEMA = "bins binary, labels binary, keys binary"

# Residuals are summed as fixed-point integers (millionths), so that the sums do not depend on row order.
RESIDUAL_SCALE = 1_000_000

# For up to 2**21 rows, both the row count and the residual sum can be packed into one 64-bit integer.
_ROWS_PER_CHUNK = 2**12
_CHUNKS_PER_BLOCK = 2**4
_PACKED_BLOCKS = 2**5
_COUNT_BITS = 22

# Above this fraction of a block's rows, gathering the selected rows is slower than masking the others to zero.
_MAX_SELECTED_FRACTION = 0.7


def bin_into_chunks(
    batches: Iterator[pa.RecordBatch], cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of `inputs`, `label` and `key` into chunks of a few thousand rows, with one byte per feature."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            rows = batch.slice(start, _ROWS_PER_CHUNK)
            values = rows["inputs"].flatten().to_numpy().reshape(len(rows), len(cuts))
            bins = np.array(
                [
                    np.searchsorted(edges, column)
                    for edges, column in zip(cuts, values.T)
                ],
                np.uint8,
            )
            arrays = (
                bins,
                rows["label"].to_numpy().astype(np.uint8),
                rows["key"].to_numpy().astype(np.uint32),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays],
                names=["bins", "labels", "keys"],
            )


def blocks_of(pieces: Iterator[Row]) -> Iterator[Block]:
    """Concatenate the chunks from `bin_into_chunks` into blocks."""
    while chunks := list(islice(pieces, _CHUNKS_PER_BLOCK)):
        yield (
            np.hstack(
                [
                    np.frombuffer(bins, np.uint8).reshape(-1, len(labels))
                    for bins, labels, _ in chunks
                ]
            ),
            np.hstack([np.frombuffer(labels, np.uint8) for _, labels, _ in chunks]),
            np.hstack([np.frombuffer(keys, np.uint32) for _, _, keys in chunks]),
        )


def margins_after(
    block: Block, margins: np.ndarray | float, steps: Sequence[MarginUpdate]
) -> np.ndarray:
    """Return the block's margins after applying the updates in order."""
    bins, labels, _ = block
    margins = np.full(len(labels), margins)
    for route, leaf_values in steps:
        margins += leaf_values.take(
            _route_rows(route, bins, np.min_scalar_type(len(leaf_values) - 1).type)
        )
    return margins


def confusion_cells(
    rows: Iterable[tuple[Block, np.ndarray]], steps: Sequence[MarginUpdate]
) -> np.ndarray:
    """Return the confusion counts (tn, fp, fn, tp) after each margin update."""
    counts = np.zeros((len(steps), 4), np.int64)
    for block, margins in rows:
        is_fraud = block[1] == 1
        fraud_count = np.count_nonzero(is_fraud)
        for step_counts, step in zip(counts, steps):
            margins = margins_after(block, margins, [step])
            is_flagged = margins > 0
            tp = np.count_nonzero(is_flagged & is_fraud)
            fp = np.count_nonzero(is_flagged & ~is_fraud)
            step_counts += (len(margins) - fraud_count - fp, fp, fraud_count - tp, tp)
    return counts


def error_cells(
    rows: Iterable[tuple[Block, np.ndarray]],
    requests: Sequence[HistogramRequest],
    input_count: int,
    row_share: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse histogram of the sampled rows by feature, node, label and bin.

    Return a bitmap of the non-empty cells, their row counts and their residual sums. Most cells are empty and are
    omitted. Residuals are absolute: the probability that a row's margin assigns to the opposite label.
    """
    ends = np.cumsum([node_count * 2 * BIN_COUNT for _, node_count, _ in requests])
    packed, counts, residual_sums = np.zeros((3, input_count, ends[-1]), np.int64)
    packed_by_request = np.split(packed, ends[:-1], axis=1)
    max_hash = int(row_share * (2**32 - 1))
    rows = iter(rows)
    for first in rows:
        packed[:] = 0
        for block, margins in chain([first], islice(rows, _PACKED_BLOCKS - 1)):
            _accumulate_block_histograms(
                block, margins, requests, max_hash, packed_by_request
            )
        counts += packed & 2**_COUNT_BITS - 1
        residual_sums += packed >> _COUNT_BITS
    is_nonempty = counts > 0
    indices = np.flatnonzero(is_nonempty)
    return (
        np.packbits(is_nonempty),
        counts.take(indices).astype(np.uint32),
        residual_sums.take(indices),
    )


def margins_by_fit(
    block: Block,
    margins: list | float,
    steps: Sequence[tuple[int, MarginUpdate]],
    columns: Sequence[list[int]],
) -> list[np.ndarray]:
    """Apply `margins_after` to each fit's `columns` of the block. `steps` holds (fit, margin update) pairs."""
    bins, *rest = block
    margins = margins if isinstance(margins, list) else [margins] * len(columns)
    return [
        margins_after(
            (bins[fit_columns], *rest),
            margins[fit],
            [step for step_fit, step in steps if step_fit == fit],
        )
        for fit, fit_columns in enumerate(columns)
    ]


def summaries_by_fit(
    rows: Iterable[tuple[Block, list | float]],
    summaries: Sequence[tuple[int, Callable]],
    columns: Sequence[list[int]],
) -> list:
    """Apply each summary function to a partition's blocks, projected to the columns and margins of its fit."""
    rows = list(rows)

    def iter_fit_blocks(fit: int) -> Iterator[tuple[Block, np.ndarray | float]]:
        for (bins, *rest), margins in rows:
            yield (bins[columns[fit]], *rest), (
                margins[fit] if isinstance(margins, list) else margins
            )

    return [summary(iter_fit_blocks(fit)) for fit, summary in summaries]


def task_summary(summary: Callable, rows: Iterator) -> list:
    """Apply `summary` to a partition's blocks and return the result as the partition's only row.

    A Python worker runs garbage collection after every task, and traversing its loaded modules takes longer than a
    pass. The objects it holds at its first pass are therefore frozen to exclude them from later collections.
    """
    if not gc.get_freeze_count():
        gc.freeze()
    return [summary(rows)]


def _accumulate_block_histograms(
    block: Block,
    margins: np.ndarray | float,
    requests: Sequence[HistogramRequest],
    max_hash: int,
    totals: list[np.ndarray],
) -> None:
    """Add a block's packed counts and residuals to each request's histogram in `totals`.

    When several root nodes each sample most rows, the full histogram is built once and each root subtracts its
    unsampled rows.
    """
    bins, labels, keys = block
    margins = np.broadcast_to(margins, labels.shape)
    packed = _pack_residuals_and_counts(labels, margins) if len(requests) > 1 else None
    full_histogram = None
    if (
        all(route == 0 for route, _, _ in requests)
        and len(requests) * (max_hash / 2**31 - 1) > 1
    ):
        full_histogram = np.zeros_like(totals[0])
        _add_entries(full_histogram, bins, labels, packed)
    for (route, node_count, multiplier), histogram in zip(requests, totals):
        nodes = _route_rows(route, bins, np.uint8)
        is_sampled = keys * multiplier <= max_hash
        mask = (
            is_sampled & (nodes < node_count) if full_histogram is None else ~is_sampled
        )
        if (
            full_histogram is None
            and route == 0
            and max_hash > _MAX_SELECTED_FRACTION * 2**32
        ):
            _add_entries(
                histogram,
                bins,
                labels,
                (
                    _pack_residuals_and_counts(labels, margins)
                    if packed is None
                    else packed
                )
                * mask,
            )
            continue
        indices = np.flatnonzero(mask)
        deltas = (
            _pack_residuals_and_counts(labels.take(indices), margins.take(indices))
            if packed is None
            else packed.take(indices)
        )
        if full_histogram is not None:
            histogram += full_histogram
            deltas = -deltas
        _add_entries(
            histogram,
            bins.take(indices, axis=1, mode="wrap"),
            (2 * nodes + labels).take(indices),
            deltas,
        )


def _pack_residuals_and_counts(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    residuals = np.rint(
        (1 + (1 - 2.0 * labels) * np.tanh(margins)) * (RESIDUAL_SCALE / 2)
    )
    return residuals.astype(np.int64) << _COUNT_BITS | 1


def _add_entries(
    histogram: np.ndarray, bins: np.ndarray, groups: np.ndarray, entries: np.ndarray
) -> None:
    """Scatter-add packed entries into `histogram`.

    When rows far outnumber bin pairs, features are accumulated two at a time in a joint histogram, then marginalized.
    """
    offsets = groups * np.uint16(BIN_COUNT)
    pair_count = histogram.shape[1] * BIN_COUNT
    num_paired = len(bins) // 2 * 2 if 2 * pair_count < min(len(entries), 2**16) else 0
    for i in range(0, num_paired, 2):
        joint = np.zeros(
            (histogram.shape[1] // BIN_COUNT, BIN_COUNT, BIN_COUNT), np.int64
        )
        np.add.at(
            joint.ravel(),
            ((offsets + bins[i]) * BIN_COUNT + bins[i + 1]).astype(np.intp),
            entries,
        )
        histogram[i] += np.einsum("gab->ga", joint).ravel()
        histogram[i + 1] += np.einsum("gab->gb", joint).ravel()
    for feature_histogram, feature_bins in zip(
        histogram[num_paired:], bins[num_paired:]
    ):
        np.add.at(feature_histogram, (offsets + feature_bins).astype(np.intp), entries)


def _route_rows(route: Route, bins: np.ndarray, kind: type) -> np.ndarray:
    """Return the node index each row reaches. Vectorized byte comparisons are faster than per-row node lookups."""
    if not isinstance(route, tuple):
        return kind(route)
    feature, split_bin, *children = route
    left, right = (_route_rows(child, bins, kind) for child in children)
    return left ^ (bins[feature] > split_bin).view(np.uint8) * (left ^ right)
