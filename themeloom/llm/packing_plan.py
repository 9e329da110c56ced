"""Bin packing on a length histogram using linear grouping (de la Vega and Lueker, 1981).

Large chunks are sorted, split into equal-count groups and rounded up to their group's maximum
length. A linear program then determines how often to use each configuration of those few sizes.
The actual chunks replace the rounded ones, and the remaining chunks are packed by best fit.

Chunks are identified only by rank, longest first, and sequences with the same layout are handled
as one run. Time and memory therefore depend on the capacity and group count, not the chunk count.
"""

import logging
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

NUM_GROUPS = 256
LARGE_CHUNK_FRACTION = 1 / 3

_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """An assignment of equal-length chunks to consecutive sequences.

    Covers ``pieces`` chunks starting at ``first_rank``, with ``per_sequence`` in each sequence.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply on a single thread; thousands of small threaded products would stall under load."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_knapsacks(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one column per size: the configuration containing it with the highest total price."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[active]]
        configurations[items, active] += 1
        capacities[active] -= sizes[items]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one per row) and usage counts that minimise the sequence count.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961), and
    runs until no configuration improves the solution. If rounding error causes cycling before
    then, it stops and logs the remaining optimality gap.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal values would tie at nearly every pivot.
    perturbed_demands = demands * (
        1 + 1e-9 * np.random.default_rng(0).random(len(sizes))
    )
    visited = set()
    while True:
        candidates = _solve_knapsacks(sizes, basis_inv.sum(axis=0), capacity).T
        max_value = _matvec(candidates, basis_inv.sum(axis=0)).max()
        if max_value <= 1 + _TOLERANCE:
            break
        if (basis_hash := hash(basis.tobytes())) in visited:
            log.warning(
                "the configurations need up to %.6f times the fewest sequences",
                max_value,
            )
            break
        visited.add(basis_hash)
        for _ in sizes:
            values = _matvec(candidates, basis_inv.sum(axis=0))
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[values.argmax()]
            direction = _matvec(basis_inv, entering)
            solution = _matvec(basis_inv, perturbed_demands)
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[(solution[eligible] / direction[eligible]).argmin()]
            pivot_row = basis_inv[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            basis_inv[leaving], basis[:, leaving] = pivot_row, entering
    return basis.T, np.maximum(_matvec(basis_inv, perturbed_demands), 0)


class _Packer:
    """Tracks the open sequences and the placements assigned to them."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.lengths = sorted(counts, reverse=True)
        self.ends = list(accumulate(counts[length] for length in self.lengths))
        self.placements: list[Placement] = []
        self.runs: list[_SequenceRun] = []
        self.sequences = 0

    def length_at(self, rank: int) -> int:
        return self.lengths[bisect_right(self.ends, rank)]

    def equally_long(self, ranks: range) -> Iterator[range]:
        splits = self.ends[
            bisect_right(self.ends, ranks.start) : bisect_left(self.ends, ranks.stop)
        ]
        return (
            range(*bounds)
            for bounds in pairwise([ranks.start, *splits, ranks.stop])
            if ranks
        )

    def open(self, n_sequences: int) -> _SequenceRun:
        self.sequences += n_sequences
        return _SequenceRun(self.capacity, self.sequences - n_sequences, n_sequences)

    def put(
        self, ranks: range, run: _SequenceRun, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Place equal-length chunks in a run's first sequences; return the used and unused runs."""
        length = self.length_at(ranks.start)
        n_used = len(ranks) // per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(length, ranks.start, len(ranks), run.first, per_sequence, offset)
        )
        filled = _SequenceRun(run.room - per_sequence * length, run.first, n_used)
        return filled, _SequenceRun(
            run.room, run.first + n_used, run.sequences - n_used
        )

    def substitute(self, rank_ranges: list[range]) -> None:
        """Open sequences that hold one chunk from each of the equal-sized rank ranges."""
        runs = [self.open(len(rank_ranges[0]))]
        for ranks in rank_ranges:
            filled_runs = []
            for run in runs:
                run_ranks = ranks[: run.sequences]
                ranks = ranks[run.sequences :]
                for bucket in self.equally_long(run_ranks):
                    filled, run = self.put(bucket, run, 1)
                    filled_runs.append(filled)
            runs = filled_runs
        for run in runs:
            insort(self.runs, run)

    def best_fit(self, ranks: range) -> None:
        """Place each chunk in the fullest sequence it fits in, opening a new one if needed."""
        for bucket in self.equally_long(ranks):
            length = self.length_at(bucket.start)
            while bucket:
                best_idx = bisect_left(self.runs, (length,))
                if best_idx < len(self.runs):
                    run = self.runs.pop(best_idx)
                else:
                    run = self.open(max(1, len(bucket) // (self.capacity // length)))
                per_sequence = min(run.room // length, len(bucket))
                n_placed = per_sequence * min(
                    run.sequences, len(bucket) // per_sequence
                )
                for subrun in self.put(bucket[:n_placed], run, per_sequence):
                    if subrun.sequences:
                        insort(self.runs, subrun)
                bucket = bucket[n_placed:]


def _build_linear_groups(
    packer: _Packer, large_ranks: range, n_groups: int
) -> list[range]:
    """Split ranks into equal-count groups, merging adjacent groups that round to the same size."""
    starts = {}
    for start in large_ranks[:: max(1, -(-len(large_ranks) // n_groups))]:
        starts.setdefault(packer.length_at(start), start)
    return [range(*bounds) for bounds in pairwise([*starts.values(), large_ranks.stop])]


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = NUM_GROUPS,
    large_share: float = LARGE_CHUNK_FRACTION,
) -> list[Placement]:
    """Pack ``counts[length]`` chunks of each length into sequences of at most ``capacity`` tokens.

    Chunks longer than ``large_share`` of the capacity count as large and are split into at most
    ``n_groups`` groups.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must be 1 to {capacity} long")
    packer = _Packer(counts, capacity)
    n_full = counts.get(capacity, 0)
    first_small_rank = max(
        n_full, sum(n for size, n in counts.items() if size > large_share * capacity)
    )
    pending = _build_linear_groups(packer, range(n_full, first_small_rank), n_groups)
    if pending:
        sizes = np.array([packer.length_at(group.start) for group in pending])
        demands = np.array([len(group) for group in pending])
        for configuration, usage in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            group_ids = np.flatnonzero(configuration)
            n_sequences = int(
                min(usage, *(len(pending[i]) // configuration[i] for i in group_ids))
            )
            rank_ranges = []
            for group in np.repeat(group_ids, configuration[group_ids]):
                rank_ranges.append(pending[group][:n_sequences])
                pending[group] = pending[group][n_sequences:]
            if n_sequences:
                packer.substitute(rank_ranges)
    for ranks in (
        range(n_full),
        *pending,
        range(first_small_rank, sum(counts.values())),
    ):
        packer.best_fit(ranks)
    return packer.placements
