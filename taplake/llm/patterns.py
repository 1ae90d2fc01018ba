"""Build a packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends on the sequence length, not the corpus size: there are about capacity^2 / 12
patterns of up to three lengths, and at most `capacity` of them are used.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# A pattern holds (length, pieces per sequence) pairs; a plan holds (pattern, sequence count) pairs.
PackingPattern = tuple[tuple[int, int], ...]
PackingPlan = list[tuple[PackingPattern, int]]

# Skip patterns whose total residual, in pieces, is below this threshold: their count would round down to zero.
_TOLERANCE = 0.5


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all zero-padded combinations of up to three observed lengths that fill a sequence exactly."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    shortest, middle = (
        grid.ravel()
        for grid in np.meshgrid(lengths[lengths <= capacity // 3], lengths, copy=False)
    )
    longest = capacity - shortest - middle
    is_ordered = (shortest <= middle) & (middle <= longest)
    patterns = np.column_stack([longest, middle, shortest])[is_ordered]
    return patterns[is_present[patterns[:, 0]]]


class _ActiveSet:
    """Active set of patterns that maintains their inverse Gram matrix through rank-one updates."""

    def __init__(self, patterns: np.ndarray, size: int):
        self._patterns = patterns
        self._size = size
        self._buffer = np.zeros((size, size))
        self.members = np.empty(0, np.int64)

    @property
    def _inverse(self) -> np.ndarray:
        return self._buffer[: len(self.members), : len(self.members)]

    def used(
        self, pattern_indices: np.ndarray, pattern_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length histogram produced by the given patterns and their counts."""
        histogram = np.bincount(
            self._patterns[pattern_indices].ravel(),
            np.repeat(pattern_counts, 3),
            self._size,
        ).astype(float)
        histogram[0] = 0
        return histogram

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Return the unconstrained least-squares pattern counts for `target`, which may be negative."""
        return self._inverse @ target[self._patterns[self.members]].sum(axis=1)

    def add(self, pattern_idx: int) -> bool:
        column = self.used(np.array([pattern_idx]), np.ones(1))
        projection = self.solve(column)
        schur_complement = column @ (column - self.used(self.members, projection))
        if schur_complement < 1e-7:
            return False
        update_vector = np.append(projection, -1)
        self.members = np.append(self.members, pattern_idx)
        self._inverse[-1] = self._inverse[:, -1] = 0
        self._inverse[:] += np.outer(update_vector, update_vector / schur_complement)
        return True

    def remove(self, position: int) -> None:
        """Remove the member at `position`, replacing it with the last member."""
        inverse = self._inverse
        column = self._inverse[position].copy()
        inverse -= np.outer(column, column / column[position])
        inverse[position] = inverse[-1]
        inverse[:, position] = inverse[:, -1]
        self.members[position] = self.members[-1]
        self.members = self.members[:-1]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram using non-negative least squares (Lawson and Hanson, 1974)."""
    target = np.append(0.0, histogram[1:])
    active_set = _ActiveSet(patterns, len(target))
    counts = np.empty(0)
    slot_lengths = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(target) if len(patterns) else 0):
        residual = target - active_set.used(active_set.members, counts)
        gains = (
            residual[slot_lengths[0]]
            + residual[slot_lengths[1]]
            + residual[slot_lengths[2]]
        )
        if gains.max() < _TOLERANCE or not active_set.add(gains.argmax()):
            break
        counts = np.append(counts, 0.0)
        while ((unconstrained := active_set.solve(target)) < 0).any():
            # Step towards the unconstrained solution until a count reaches zero, then remove that pattern.
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = counts[negative_indices] / (
                counts[negative_indices] - unconstrained[negative_indices]
            )
            counts += step_sizes.min() * (unconstrained - counts)
            blocking_idx = negative_indices[step_sizes.argmin()]
            active_set.remove(blocking_idx)
            counts[blocking_idx] = counts[-1]
            counts = counts[:-1]
        counts = unconstrained
    fitted_counts = np.zeros(len(patterns))
    fitted_counts[active_set.members] = counts
    return fitted_counts


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern as one group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, PackingPattern, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(groups, (length,))
            free_space, pattern, count = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    num_filled,
                ),
            )
            if pattern and num_filled < count:
                insort(groups, (free_space, pattern, count - num_filled))
            remaining -= per_sequence * num_filled
    return [(pattern, count) for _, pattern, count in groups]


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Plan sequences of capacity len(histogram) - 1 that together hold exactly `histogram[n]` pieces of length n.

    Fitted counts are rounded down and capped by the available pieces. The remainder is packed with
    best-fit decreasing.
    """
    patterns = enumerate_full_patterns(histogram)
    remaining = histogram.copy()
    plan = []
    pattern_counts = np.floor(fit_pattern_counts(patterns, histogram) + 1e-6).astype(
        np.int64
    )
    for index in np.flatnonzero(pattern_counts):
        pattern = tuple(Counter(filter(None, patterns[index].tolist())).items())
        count = int(
            min(
                pattern_counts[index],
                *(
                    remaining[length] // per_sequence
                    for length, per_sequence in pattern
                ),
            )
        )
        if count:
            plan.append((pattern, count))
            for length, per_sequence in pattern:
                remaining[length] -= per_sequence * count
    return plan + best_fit_decreasing(remaining)
