"""Suffix sorting with a difference-cover sample (Burkhardt and Kärkkäinen, 2003; Kärkkäinen, 2007).

Ranks are precomputed for the suffixes whose position modulo PERIOD is in DIFFERENCE_COVER. For any two
positions, some shift smaller than PERIOD moves both onto sampled positions. Suffixes are therefore sorted
by their first PERIOD bytes, and ties are broken by comparing two ranks, however long the common prefix is.
"""

import numpy as np

# Every residue modulo PERIOD is the difference of two elements of DIFFERENCE_COVER.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_SAMPLE_MASK = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_LOOKAHEAD_MASK = np.lib.stride_tricks.sliding_window_view(_SAMPLE_MASK, PERIOD)[
    :PERIOD
]
_SHIFT_TABLE = (_LOOKAHEAD_MASK[:, None] & _LOOKAHEAD_MASK[None, :]).argmax(axis=2)

_PAIRS_PER_COMPARISON = 1 << 14


def _sliding_byte_windows(text: bytes, width: int) -> np.ndarray:
    """Return a zero-padded view of the `width` bytes starting at each position."""
    return np.ndarray(len(text), f"S{width}", text + bytes(width), strides=(1,))


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1] + 1


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    equals_next = values[1:] == values[:-1]
    return np.append(equals_next, False) | np.append(False, equals_next)


def rank_sampled_suffixes(text: bytes, depth: int) -> np.ndarray:
    """Rank sampled suffixes on at least `depth` bytes using prefix doubling. The result is indexed by position."""
    positions = np.flatnonzero(_SAMPLE_MASK[np.arange(len(text)) % PERIOD])
    ranks = np.zeros(len(text) + depth + PERIOD, np.int64)
    ranks[positions] = _dense_ranks(_sliding_byte_windows(text, PERIOD)[positions])
    prefix_length = PERIOD
    while prefix_length < depth:
        ranks[positions] = _dense_ranks(
            ranks[positions] * (len(positions) + 1) + ranks[positions + prefix_length]
        )
        prefix_length *= 2
    return ranks


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return a bucket's suffix array: `starts` sorted by the first `depth` bytes of each suffix."""
    ranks = rank_sampled_suffixes(text, depth)
    prefixes = _sliding_byte_windows(text, PERIOD)[starts]
    order = np.argsort(prefixes, kind="stable")
    suffixes = starts[order]
    prefixes = prefixes[order]

    # Quicksort all tied groups at once: `tied_indices` point into the suffix array, and `group_keys` identify the groups.
    tied_indices = np.flatnonzero(_has_equal_neighbour(prefixes))
    group_keys = prefixes[tied_indices]
    rng = np.random.default_rng(0)
    while len(tied_indices):
        group_starts = np.flatnonzero(
            np.append(True, group_keys[1:] != group_keys[:-1])
        )
        group_sizes = np.diff(group_starts, append=len(tied_indices))
        tied_suffixes = suffixes[tied_indices]
        pivot = np.repeat(
            tied_suffixes[group_starts + rng.integers(group_sizes)], group_sizes
        )
        shift = _SHIFT_TABLE[tied_suffixes % PERIOD, pivot % PERIOD]
        comparison = np.sign(ranks[tied_suffixes + shift] - ranks[pivot + shift])
        group_keys = (
            np.repeat(3 * np.arange(len(group_starts)), group_sizes) + comparison
        )
        order = np.argsort(group_keys, kind="stable")
        suffixes[tied_indices], group_keys = tied_suffixes[order], group_keys[order]
        is_unresolved = _has_equal_neighbour(group_keys) & (comparison[order] != 0)
        tied_indices = tied_indices[is_unresolved]
        group_keys = group_keys[is_unresolved]
    return suffixes


def flag_repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the `starts` whose substring of `length` bytes also occurs at another start."""
    suffixes = sort_suffixes(text, starts, length)
    windows = _sliding_byte_windows(text, length)
    is_repeated = np.zeros(len(text), bool)
    for offset in range(0, len(suffixes), _PAIRS_PER_COMPARISON):
        batch = suffixes[offset : offset + _PAIRS_PER_COMPARISON + 1]
        is_repeated[batch[_has_equal_neighbour(windows[batch])]] = True
    return is_repeated[starts]
