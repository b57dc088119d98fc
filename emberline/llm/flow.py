"""Data mixture planning: derive quotas from weights and fill them from overlapping sources at minimum cost.

Sources are identified by index. A *pattern* is a set of sources together with the word count of the documents
that belong to exactly those sources.
"""

from collections import defaultdict, deque
from collections.abc import Sequence

# The cost per word increases each time another sixteenth of a pattern is consumed.
STEPS_PER_PASS = 16


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess among the others."""
    shares = [0.0] * len(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    pending = deque(
        sorted(active_sources, key=lambda source: caps[source] / weights[source])
    )
    while (
        pending and total * weights[pending[0]] >= caps[pending[0]] * remaining_weight
    ):
        source = pending.popleft()
        shares[source] = float(caps[source])
        total = total - caps[source]
        remaining_weight = remaining_weight - weights[source]
    for source in pending:
        shares[source] = total * weights[source] / remaining_weight
    return shares


def solve_min_cost_flow(
    sizes: Sequence[int],
    members: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_passes: int,
) -> list[dict[int, int]]:
    """Return the word count each pattern supplies to each of its sources: a max flow of minimum repetition cost.

    The cost is convex, like the square of a pattern's number of passes, and applies only to the arcs that supply the
    patterns. Successive shortest paths therefore reduces to raising those arcs' capacity one cost step at a time and
    augmenting along any remaining path. Reverse arcs reroute a shared pattern's flow to admit an exclusive one.
    """
    network = _FlowNetwork(members, quotas)
    used = [0] * len(sizes)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in enumerate(sizes):
            while (residual := size * step // STEPS_PER_PASS - used[pattern]) and (
                sent := network.send(pattern, residual)
            ):
                used[pattern] += sent
    return [
        {source: network.given[source][pattern] for source in sources}
        for pattern, sources in enumerate(members)
    ]


class _FlowNetwork:
    def __init__(self, members: Sequence[Sequence[int]], quotas: Sequence[int]):
        self.given = [defaultdict(int) for _ in quotas]
        self._members = members
        self._missing = list(quotas)
        self._dead_ends: set[int] = set()

    def send(self, origin: int, amount: int) -> int:
        """Push up to ``amount`` words along a shortest augmenting path from a pattern, and return the amount pushed."""
        parent_pattern = {}
        parent_source = {origin: None}
        queue = deque([origin])
        while queue:
            pattern = queue.popleft()
            unvisited = [
                s
                for s in self._members[pattern]
                if s not in parent_pattern and s not in self._dead_ends
            ]
            parent_pattern.update(dict.fromkeys(unvisited, pattern))
            if (
                unvisited
                and self._missing[
                    target := max(unvisited, key=self._missing.__getitem__)
                ]
            ):
                return self._augment(target, amount, parent_pattern, parent_source)
            for source in unvisited:
                suppliers = [
                    supplier
                    for supplier, flow in self.given[source].items()
                    if flow and supplier not in parent_source
                ]
                parent_source.update(dict.fromkeys(suppliers, source))
                queue.extend(suppliers)
        self._dead_ends.update(parent_pattern)
        return 0

    def _augment(
        self,
        target: int,
        amount: int,
        parent_pattern: dict[int, int],
        parent_source: dict[int, int | None],
    ) -> int:
        path, source = [], target
        while source is not None:
            pattern = parent_pattern[source]
            path.append((pattern, source, parent_source[pattern]))
            source = parent_source[pattern]
        amount = min(
            amount,
            self._missing[target],
            *(
                self.given[from_source][pattern]
                for pattern, _, from_source in path[:-1]
            ),
        )
        for pattern, to_source, from_source in path:
            self.given[to_source][pattern] += amount
            if from_source is not None:
                self.given[from_source][pattern] -= amount
        self._missing[target] -= amount
        return amount
