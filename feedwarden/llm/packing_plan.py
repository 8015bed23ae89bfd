"""Plan a bin packing from the piece count per length, using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time"
(1981); its linear programme is solved by the column generation of Gilmore and Gomory (1961). All steps operate on
counts rather than individual pieces, so time and memory depend on the capacity and not on the size of the corpus.
"""

import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

GROUPS = 512

# The linear programme has converged when no configuration could reduce the sequence count by this fraction.
_OPTIMALITY_GAP = 1e-4


class Pattern(NamedTuple):
    """A packing pattern: its ``contents`` as (length, piece count) pairs, and the number of ``sequences`` using it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.contents)


def linear_groups(
    counts: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Split the pieces, longest first, into groups of equal cardinality, rounding lengths up to the group maximum.

    Returns a mapping from each rounded size to its actual lengths and counts.
    """
    cardinality = -(-sum(counts.values()) // groups)
    grouped = defaultdict(deque)
    free_slots = 0
    size = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                free_slots, size = cardinality, length
            n_assigned = min(free_slots, remaining)
            grouped[size].append([length, n_assigned])
            free_slots = free_slots - n_assigned
            remaining = remaining - n_assigned
    return grouped


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a knapsack for the highest-priced feasible configuration containing each size. Sizes must be ascending."""
    values = np.zeros(capacity + 1)
    solutions = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes[0], capacity + 1 - sizes[0]):
        n_feasible = np.searchsorted(sizes, space, "right")
        candidate_values = values[space - sizes[:n_feasible]] + prices[:n_feasible]
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[space], solutions[space] = (
                candidate_values[best],
                solutions[space - sizes[best]],
            )
            solutions[space, best] += 1
    return solutions[capacity - sizes] + np.eye(len(sizes))


def _greedy_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield first-fit-decreasing configurations that cover the demands, each with the index of the size it exhausts."""
    remaining, pending = demands.copy(), list(range(len(sizes)))
    while pending:
        configuration, space = np.zeros(len(sizes)), capacity
        while n_feasible := bisect.bisect_right(pending, space, key=sizes.item):
            configuration[pending[n_feasible - 1]] += 1
            space -= sizes[pending[n_feasible - 1]]
        exhausted = min(
            np.flatnonzero(configuration), key=lambda i: remaining[i] / configuration[i]
        )
        remaining -= configuration * (remaining[exhausted] / configuration[exhausted])
        pending.remove(exhausted)
        yield exhausted, configuration


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets ``demands`` with the fewest sequences.

    Returns the configurations, as rows of piece counts per size, and the fractional usage of each. Uses the revised
    simplex method from a greedy initial basis, and every intermediate basis is feasible. Stops when the objective is
    provably within one part in 10,000 of the optimum.
    """
    basis = np.eye(len(sizes))
    inverse = np.eye(len(sizes))

    def express_in_basis(piece_counts: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(piece_counts)
        return np.einsum("i,ij->j", piece_counts[nonzero], inverse[nonzero])

    def pivot(leaving: int, configuration: np.ndarray) -> None:
        direction = express_in_basis(configuration)
        entering = inverse[:, leaving] / direction[leaving]
        affected_rows = np.flatnonzero(abs(entering) > 1e-12)
        inverse[affected_rows] -= np.outer(entering[affected_rows], direction)
        basis[leaving], inverse[:, leaving] = configuration, entering

    # Perturb the demands, because equal values cause ties in the ratio test and stall the solver.
    perturbed = demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    for exhausted, configuration in _greedy_configurations(sizes, perturbed, capacity):
        pivot(exhausted, configuration)
    lower_bound = max(
        (perturbed * sizes).sum() / capacity, perturbed[2 * sizes > capacity].sum()
    )
    improved = True
    while improved:
        usage = express_in_basis(perturbed)
        prices = inverse.sum(axis=1)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        candidate_values = (candidates * prices).sum(axis=1)
        lower_bound = max(lower_bound, usage.sum() / candidate_values.max())
        if usage.sum() <= (1 + _OPTIMALITY_GAP) * lower_bound:
            break
        # The highest-priced candidate always enters the basis, unless the gap is exceeded only by rounding error.
        improved = False
        for candidate in candidates[np.argsort(-candidate_values, kind="stable")]:
            direction = express_in_basis(candidate)
            if direction.sum() > 1 + _OPTIMALITY_GAP:
                ratios = np.divide(
                    np.maximum(usage, 0),
                    direction,
                    np.full(len(usage), np.inf),
                    where=direction > 1e-6,
                )
                leaving = ratios.argmin()
                pivot(leaving, candidate)
                usage -= ratios[leaving] * direction
                usage[leaving] = ratios[leaving]
                improved = True
    return basis.astype(int), express_in_basis(demands)


def _assign_group_pieces(
    patterns: list[Pattern], group: deque[list[int]]
) -> Iterator[Pattern]:
    """Add one piece to each sequence in ``patterns``, consuming ``group`` in place until it is empty."""
    for contents, n_sequences in patterns:
        while n_sequences and group:
            length = group[0][0]
            n_assigned = min(group[0][1], n_sequences)
            yield Pattern((*contents, (length, 1)), n_assigned)
            n_sequences -= n_assigned
            group[0][1] -= n_assigned
            if not group[0][1]:
                group.popleft()
        if n_sequences:
            yield Pattern(contents, n_sequences)


def best_fit(
    patterns: list[Pattern], counts: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Add pieces by best-fit decreasing: each goes to the fullest sequence it fits in, or else to a new one."""
    by_space = sorted((capacity - pattern.tokens, pattern) for pattern in patterns)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect.bisect_left(by_space, (length,))
            is_new = best_index == len(by_space)
            space, (contents, n_sequences) = (
                (capacity, Pattern((), remaining))
                if is_new
                else by_space.pop(best_index)
            )
            n_pieces = min(space // length, remaining)
            n_filled = min(n_sequences, remaining // n_pieces)
            remaining -= n_pieces * n_filled
            bisect.insort(
                by_space,
                (
                    space - n_pieces * length,
                    Pattern((*contents, (length, n_pieces)), n_filled),
                ),
            )
            if n_filled < n_sequences and not is_new:
                bisect.insort(
                    by_space, (space, Pattern(contents, n_sequences - n_filled))
                )
    return [pattern for _, pattern in by_space]


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = 0.25,
) -> list[Pattern]:
    """Return patterns that pack exactly ``counts`` pieces of each length into few sequences of ``capacity`` tokens.

    Pieces longer than ``small_share`` of the capacity are rounded up to at most ``groups`` sizes. The LP relaxation is
    solved for those sizes, each configuration's usage is rounded down, and actual lengths replace the rounded sizes.
    The few remaining large pieces and all small pieces are added by best fit.
    """
    remaining = Counter(
        {
            length: count
            for length, count in counts.items()
            if length <= small_share * capacity
        }
    )
    grouped = linear_groups(
        {length: count for length, count in counts.items() if length not in remaining},
        groups,
    )
    planned = []
    if grouped:
        sizes = np.array(sorted(grouped))
        demands = np.array([sum(count for _, count in grouped[size]) for size in sizes])
        for configuration, usage in zip(
            *optimal_configurations(sizes, demands, capacity)
        ):
            patterns = [Pattern((), max(int(usage + 1e-6), 0))]
            for size in np.repeat(sizes, configuration)[::-1]:
                patterns = list(_assign_group_pieces(patterns, grouped[size]))
            planned += [pattern for pattern in patterns if pattern.contents]
    for group in grouped.values():
        for length, count in group:
            remaining[length] += count
    return best_fit(planned, remaining, capacity)
