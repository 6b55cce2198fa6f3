"""Level-wise training of regression trees on log loss residuals, using the histograms of `BinnedRows`.

Each split maximizes the weighted variance reduction. The next pass builds a histogram only for the smaller child;
its sibling's is derived by subtraction from the parent's. All sums are exact and all sampling depends only on keys
and seeds, so the trees are independent of partitioning and cluster size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, zip_longest

import numpy as np

from cardrisk.modeling.binning import BinnedRows, SharedBinnedRows
from cardrisk.modeling.blocks import (
    BIN_COUNT,
    RESIDUAL_SCALE,
    HistogramRequest,
    Route,
    MarginUpdate,
)
from cardrisk.modeling.settings import BoostingSettings
from cardrisk.session import run_concurrently

_NODES_PER_REQUEST = 32

# When both children have equal residuals, any gain is rounding error and falls below this threshold.
_MIN_GAIN = 1e-24


@dataclass(eq=False)
class Node:
    """A tree node. `value` is the weighted mean residual of its sampled rows. Bins up to `last_left` go left."""

    rows: int = 0
    weight: float = 0.0
    value: float = 0.0
    gain: float = -1.0
    input: int = -1
    last_left: int = -1
    children: tuple["Node", ...] = ()

    def below(self) -> Iterator["Node"]:
        """Yield the nodes of this subtree in pre-order."""
        yield self
        for child in self.children:
            yield from child.below()

    def route(self, leaves: Sequence["Node"]) -> Route:
        """Build a route that maps each given leaf to its index in `leaves`, and all others to `len(leaves)`."""
        return self._route({leaf: i for i, leaf in enumerate(leaves)})

    def step(self, tree_weight: float) -> MarginUpdate:
        leaves = [node for node in self.below() if not node.children]
        return self.route(leaves), tree_weight * np.array(
            [leaf.value for leaf in leaves]
        )

    def _route(self, leaf_indices: dict["Node", int]) -> Route:
        if not self.children:
            return leaf_indices.get(self, len(leaf_indices))
        left, right = (child._route(leaf_indices) for child in self.children)
        return left if left == right else (self.input, self.last_left, left, right)


def add_trees(
    rows: BinnedRows,
    settings: BoostingSettings,
    tree_indices: range,
    trees_per_pass: int,
) -> list[tuple[Node, float]]:
    """Train the trees with the given zero-based indices, update the rows' margins and return (root, weight) pairs.

    Below the root, trees that share residuals train in two concurrent groups, so that one group's histogram
    aggregation overlaps with the other's split search.
    """
    trees = []
    for start in range(0, len(tree_indices), trees_per_pass):
        builders = [
            _Sapling(tree_idx, settings)
            for tree_idx in tree_indices[start : start + trees_per_pass]
        ]
        _grow_levels(builders, rows, settings.row_share, levels=1)
        grow_remaining_levels = partial(
            _grow_levels,
            rows=rows,
            row_share=settings.row_share,
            levels=settings.depth - 1,
        )
        if len(builders) > 1:
            run_concurrently(
                rows.spark,
                [
                    partial(grow_remaining_levels, group)
                    for group in (builders[::2], builders[1::2])
                ],
            )
        else:
            grow_remaining_levels(builders)
        rows.add([builder.root.step(builder.tree_weight) for builder in builders])
        trees += [(builder.root, builder.tree_weight) for builder in builders]
    return trees


def add_trees_jointly(
    rows: SharedBinnedRows, plans: Sequence[tuple[BoostingSettings, range, int]]
) -> list[list[tuple[Node, float]]]:
    """Like `add_trees` for several fits that share each pass. Each plan is (settings, tree indices, trees per pass)."""
    batches_by_fit = [
        [
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ]
        for _, indices, batch_size in plans
    ]
    settings = [fit_settings for fit_settings, _, _ in plans]
    trees = [[] for _ in plans]
    for batches in zip_longest(*batches_by_fit, fillvalue=()):
        builders = [
            (fit_idx, _Sapling(tree_idx, settings[fit_idx]))
            for fit_idx, indices in enumerate(batches)
            for tree_idx in indices
        ]
        active, depth = builders, 0
        while active:
            requests_by_tree = [
                [
                    (fit_idx, request, settings[fit_idx].row_share)
                    for request in builder.requests()
                ]
                for fit_idx, builder in active
            ]
            histograms = rows.histograms_by_request(
                [request for requests in requests_by_tree for request in requests]
            )
            for (_, builder), requests in zip(active, requests_by_tree):
                builder.split(np.concatenate(list(islice(histograms, len(requests)))))
            depth += 1
            active = [
                (fit_idx, builder)
                for fit_idx, builder in active
                if builder.counted and depth < settings[fit_idx].depth
            ]
        rows.add(
            [
                (fit_idx, builder.root.step(builder.tree_weight))
                for fit_idx, builder in builders
            ]
        )
        for fit_idx, builder in builders:
            trees[fit_idx].append((builder.root, builder.tree_weight))
    return trees


def _grow_levels(
    saplings: Sequence["_Sapling"], rows: BinnedRows, row_share: float, levels: int
) -> None:
    for _ in range(levels):
        if active := [builder for builder in saplings if builder.counted]:
            histograms = rows.histograms(
                [request for builder in active for request in builder.requests()],
                row_share,
            )
            for builder, tree_histograms in zip(
                active,
                np.split(histograms, np.cumsum([len(b.counted) for b in active])),
            ):
                builder.split(tree_histograms)


class _Sapling:
    """Builder for one tree. `counted` holds the deepest level's nodes whose histograms require a pass over the data."""

    def __init__(self, number: int, settings: BoostingSettings):
        # The first tree is fitted to labels encoded as -1 and 1; later trees fit the negative gradient of the loss.
        self.tree_weight, self._residual_per_error = (
            (settings.learning_rate, 4) if number else (1.0, 2)
        )
        self.root = Node()
        self.counted = [self.root]
        self._siblings = []
        self._parent_cells = None
        self._settings = settings
        self._random = np.random.default_rng([settings.seed % 2**64, number])
        self._row_factor = 2 * int(self._random.integers(2**31)) + 1

    def requests(self) -> Iterator[HistogramRequest]:
        for start in range(0, len(self.counted), _NODES_PER_REQUEST):
            nodes = self.counted[start : start + _NODES_PER_REQUEST]
            yield self.root.route(nodes), len(nodes), self._row_factor

    def split(self, histograms: np.ndarray) -> None:
        """Split the nodes of the deepest level, given the histograms of the `counted` nodes."""
        nodes = self.counted + self._siblings
        if self._siblings:
            histograms = np.concatenate([histograms, self._parent_cells - histograms])
        cumulative = histograms.cumsum(axis=-1)
        child_stats = self._measures(cumulative), self._measures(
            cumulative[..., -1:] - cumulative
        )
        if not self._siblings:
            self.root.rows, self.root.weight, self.root.value = (
                stat[0, 0, -1].item() for stat in child_stats[0]
            )

        gains = self._gains(*child_stats).reshape(len(nodes), -1)
        parent_indices = np.flatnonzero(
            (gains.max(axis=1) > _MIN_GAIN) & (self._settings.depth > 0)
        )
        self.counted, self._siblings, self._parent_cells = (
            [],
            [],
            histograms[parent_indices],
        )
        for node_idx, best_idx in zip(
            parent_indices, gains[parent_indices].argmax(axis=1).tolist()
        ):
            node, split_point = nodes[node_idx], divmod(best_idx, BIN_COUNT)
            node.gain, (node.input, node.last_left) = (
                gains[node_idx, best_idx].item(),
                split_point,
            )
            node.children = tuple(
                Node(*(stat[node_idx][split_point].item() for stat in stats))
                for stats in child_stats
            )
            smaller, larger = sorted(node.children, key=lambda child: child.rows)
            self.counted.append(smaller)
            self._siblings.append(larger)

    def _measures(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row count, total weight and weighted mean residual."""
        (non_frauds, frauds), (non_fraud_errors, fraud_errors) = np.moveaxis(
            histograms, 0, 2
        )
        weight = non_frauds + self._settings.fraud_weight * frauds
        residual = (
            (self._settings.fraud_weight * fraud_errors - non_fraud_errors)
            * self._residual_per_error
            / RESIDUAL_SCALE
        )
        return non_frauds + frauds, weight, residual / np.where(weight > 0, weight, 1)

    def _gains(
        self, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Return each split's variance reduction, or 0 if a child is too small or the node did not sample the input."""
        (left_rows, left_weight, left_value), (
            right_rows,
            right_weight,
            right_value,
        ) = (left, right)
        node_count, input_count, _ = left_rows.shape
        permutation = self._random.random((node_count, input_count, 1)).argsort(axis=1)
        is_sampled = permutation < math.ceil(self._settings.input_share * input_count)
        has_min_rows = (
            np.minimum(left_rows, right_rows) >= self._settings.fewest_leaf_rows
        )
        weight = left_weight[:, :1, -1:]
        gains = (
            left_weight
            * right_weight
            * ((left_value - right_value) / np.where(weight > 0, weight, 1)) ** 2
        )
        return gains * (is_sampled & has_min_rows)
