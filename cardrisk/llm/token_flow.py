"""Plan a data mix from aggregate counts: compute a word quota per source and allocate documents' words to fill it."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate


def compute_capped_targets(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    budget: float,
    max_epochs: int,
) -> dict[Hashable, float]:
    """Split a budget by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    saturation_order = sorted(
        (name for name in sizes if weights.get(name)),
        key=lambda name: sizes[name] / weights[name],
    )
    remaining_weights = list(
        accumulate(weights[name] for name in reversed(saturation_order))
    )
    for name in saturation_order:
        targets[name] = min(
            float(max_epochs * sizes[name]),
            budget * weights[name] / remaining_weights.pop(),
        )
        budget -= targets[name]
    return targets


def allocate_words(
    patterns: Sequence[tuple[Sequence[Hashable], int]],
    quotas: Mapping[Hashable, int],
    max_epochs: int,
    steps: int = 8,
) -> list[dict[Hashable, int]]:
    """Solve a min-cost max-flow from patterns to source quotas and return each pattern's word count per source.

    A pattern is a set of sources paired with the word count of the documents that belong to them. Its supply is a
    series of arcs, each with a capacity of 1 / `steps` of an epoch and a higher cost than the last, so repetition has a
    convex cost. All other arcs have zero cost. The successive shortest paths are therefore the augmenting paths of
    each tier in order, and are the same for any increasing series of costs.
    """
    network = _ResidualNetwork([sources for sources, _ in patterns], quotas)
    active_patterns = range(len(patterns))
    for tier in range(max_epochs * steps):
        supplies = {
            i: patterns[i][1] * (tier + 1) // steps - patterns[i][1] * tier // steps
            for i in active_patterns
        }
        active_patterns = [
            i for i, supply in supplies.items() if network.push(i, supply)
        ]
    flows = [{} for _ in patterns]
    for source, suppliers in network.suppliers.items():
        for pattern, words in suppliers.items():
            flows[pattern][source] = words
    return flows


class _ResidualNetwork:
    """Residual flow network. A path may cross a saturated source by rerouting one of its suppliers to another source."""

    def __init__(
        self,
        sources_by_pattern: Sequence[Sequence[Hashable]],
        quotas: Mapping[Hashable, int],
    ):
        self.suppliers: dict[Hashable, dict[int, int]] = defaultdict(dict)
        self._sources_of = sources_by_pattern
        self._room = dict(quotas)
        self._dead_ends: set[Hashable] = set()

    def push(self, pattern: int, supply: int) -> bool:
        """Push up to `supply` words from a pattern and return whether all of them were allocated."""
        while supply:
            path = self._path_to_room(pattern)
            if not path:
                return False
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                supply,
                self._room[path[-1][1]],
                *[self.suppliers[source][supplier] for supplier, source in reverse_arcs]
            )
            for supplier, source in path:
                self.suppliers[source][supplier] = (
                    self.suppliers[source].get(supplier, 0) + bottleneck
                )
            for supplier, source in reverse_arcs:
                self.suppliers[source][supplier] -= bottleneck
                if not self.suppliers[source][supplier]:
                    del self.suppliers[source][supplier]
            self._room[path[-1][1]] -= bottleneck
            supply -= bottleneck
        return True

    def _path_to_room(self, pattern: int) -> list[tuple[int, Hashable]]:
        """Return the (pattern, source) arcs of a shortest path to a source with spare capacity, or [] if none exists."""
        visited, queue = set(), deque([(pattern, [])])
        while queue:
            supplier, path = queue.popleft()
            unvisited = [
                source
                for source in self._sources_of[supplier]
                if source not in visited and source not in self._dead_ends
            ]
            for source in unvisited:
                if self._room[source]:
                    return [*path, (supplier, source)]
            visited.update(unvisited)
            queue.extend(
                (neighbor, [*path, (supplier, source)])
                for source in unvisited
                for neighbor in self.suppliers[source]
            )
        self._dead_ends |= visited
        return []
