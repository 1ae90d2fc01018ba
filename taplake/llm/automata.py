"""Weighted acyclic automata over words, sized to fit in a single task (Daciuk et al., 2000; Mohri, 2009).

Each path represents an n-gram, and its last arc carries that n-gram's weight. Operations are vectorized
over all arcs at the same depth instead of looping over n-grams.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute

Path = tuple[bytes, ...]

BYTES = pa.large_binary()
_ARC_DTYPE = np.dtype([("label", "<u4"), ("target", "<u4"), ("weight", "<i8")])
_SERIALIZED_DTYPES = (np.dtype("<i8"), np.dtype("u1"), np.dtype("<i8"), _ARC_DTYPE)


class NGramLevel(NamedTuple):
    """Sorted n-grams of one length, each stored as its prefix's index in the previous level and its last symbol."""

    prefixes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `words`, returning the vocabulary in byte order and each word's index into it."""
    encoded = words.dictionary_encode()
    order = compute.sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def aggregate_ngrams(
    prefixes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[NGramLevel, np.ndarray]:
    """Sort n-grams and sum the weights of duplicates. Also returns each input's index in the result."""
    keys, inverse = np.unique(prefixes << 32 | labels, return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, inverse, weights)
    return NGramLevel(keys >> 32, keys & 0xFFFFFFFF, sums), inverse


@dataclass(frozen=True)
class NGrams:
    """Weighted n-grams in sorted order. Zero-weight entries serve only as prefixes of longer n-grams."""

    symbols: pa.Array
    levels: list[NGramLevel]

    @classmethod
    def of(cls, paths: Sequence[Path]) -> "NGrams":
        """Build n-grams from `paths`, weighting each by its occurrence count."""
        symbols, codes = encode(pa.array(chain.from_iterable(paths), BYTES))
        lengths = np.fromiter(map(len, paths), np.int64)
        ends = np.cumsum(lengths)
        positions = ends - lengths
        prefixes = np.zeros(len(paths), np.int64)
        levels = []
        while len(positions):
            has_next = positions + 1 < ends
            level, prefixes = aggregate_ngrams(
                prefixes, codes[positions], (~has_next).astype(np.int64)
            )
            positions = positions[has_next] + 1
            ends = ends[has_next]
            prefixes = prefixes[has_next]
            levels.append(level)
        return cls(symbols, levels)

    def __bool__(self) -> bool:
        return any(level.weights.any() for level in self.levels)

    def items(self) -> Iterator[tuple[Path, int]]:
        words, paths = self.symbols.to_pylist(), [()]
        for prefixes, labels, weights in self.levels:
            paths = [
                (*paths[prefix], words[label])
                for prefix, label in zip(prefixes.tolist(), labels.tolist())
            ]
            yield from (item for item in zip(paths, weights.tolist()) if item[1])

    def at_least(self, min_weight: int) -> "NGrams":
        return self._only(
            [np.flatnonzero(level.weights >= min_weight) for level in self.levels]
        )

    def split(self, bounds: Sequence[Path]) -> Iterator["NGrams"]:
        """Range-partition the n-grams at the sorted `bounds`. Each bound is the inclusive start of the next range."""
        words = self.symbols.to_pylist()

        def get_path(depth: int, index: int) -> Path:
            prefixes, labels, _ = self.levels[depth]
            return (
                (*get_path(depth - 1, prefixes[index]), words[labels[index]])
                if depth
                else (words[labels[index]],)
            )

        spans = []
        for depth, level in enumerate(self.levels):
            indices = range(len(level.labels))
            split_points = [
                bisect_left(indices, bound, key=partial(get_path, depth))
                for bound in bounds
            ]
            spans.append(pairwise([0, *split_points, len(indices)]))
        return (
            self._only([np.arange(*span) for span in partition])
            for partition in zip(*spans)
        )

    def _only(self, indices_by_level: list[np.ndarray]) -> "NGrams":
        levels = []
        required_prefixes = np.empty(0, np.int64)
        for level, selected in zip(reversed(self.levels), reversed(indices_by_level)):
            retained_indices, inverse = np.unique(
                np.concatenate([selected, required_prefixes]), return_inverse=True
            )
            weights = np.zeros(len(retained_indices), np.int64)
            weights[inverse[: len(selected)]] = level.weights[selected]
            if levels:
                levels[0] = levels[0]._replace(prefixes=inverse[len(selected) :])
            required_prefixes = level.prefixes[retained_indices]
            levels.insert(
                0,
                NGramLevel(required_prefixes, level.labels[retained_indices], weights),
            )
        return NGrams(self.symbols, levels)


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton with no duplicate states.

    Each state is encoded as the bytes of its arcs, sorted by label. State 0 has no arcs; the last is the start state.
    """

    symbols: pa.Array
    states: pa.Array

    @classmethod
    def build(cls, ngrams: NGrams) -> "Automaton":
        """Build an automaton bottom-up from sorted n-grams, deduplicating states through a register."""
        sizes = [len(level.labels) for level in ngrams.levels]
        all_labels = np.concatenate(
            [np.empty(0, np.int64), *(level.labels for level in ngrams.levels)]
        )
        used_labels, labels = np.unique(all_labels, return_inverse=True)
        layers = list(
            zip(ngrams.levels, np.split(labels, np.cumsum(sizes)), [1, *sizes])
        )
        register, targets = pa.array([b""], BYTES), 0
        for level, level_labels, num_states in reversed(layers):
            arcs = np.empty(len(level_labels), _ARC_DTYPE)
            arcs["label"], arcs["target"], arcs["weight"] = (
                level_labels,
                targets,
                level.weights,
            )
            states = _pack_binary_array(
                np.bincount(level.prefixes, minlength=num_states), arcs
            )
            registered = pa.concat_arrays([register, states]).dictionary_encode()
            register, targets = (
                registered.dictionary,
                registered.indices.to_numpy()[len(register) :],
            )
        return cls(ngrams.symbols.take(used_labels), register)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Automaton":
        offsets = np.cumsum(
            [0, *np.frombuffer(data, "<u4", len(_SERIALIZED_DTYPES))]
        ) + 4 * len(_SERIALIZED_DTYPES)
        buffers = [
            np.frombuffer(zstandard.decompress(data[start:end]), np.uint8)
            for start, end in pairwise(offsets)
        ]
        arrays = [
            buffer.reshape(dtype.itemsize, -1).T.ravel().view(dtype)
            for buffer, dtype in zip(buffers, _SERIALIZED_DTYPES)
        ]
        return cls(_pack_binary_array(*arrays[:2]), _pack_binary_array(*arrays[2:]))

    def to_bytes(self) -> bytes:
        """Serialize as four compressed arrays. Each is byte-shuffled first, since most high-order bytes are 0."""
        (symbol_offsets, symbol_bytes), (arc_offsets, arcs) = _unpack_binary_array(
            self.symbols, _SERIALIZED_DTYPES[1]
        ), _unpack_binary_array(self.states)
        arrays = (np.diff(symbol_offsets), symbol_bytes, np.diff(arc_offsets), arcs)
        frames = [
            zstandard.compress(
                array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes(), 1
            )
            for array in arrays
        ]
        return b"".join([np.array(list(map(len, frames)), "<u4").tobytes(), *frames])


def _pack_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values` with the given `lengths` into an Arrow binary array."""
    offsets = np.append(0, np.cumsum(lengths)) * values.itemsize
    return pa.Array.from_buffers(
        BYTES, len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary_array(
    array: pa.Array, dtype: np.dtype = _ARC_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into offsets and the flat array of `dtype` values that they index."""
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1) // dtype.itemsize
    return offsets, np.frombuffer(data_buffer or b"", dtype, offsets[-1])


def _get_outgoing_arcs(
    offsets: np.ndarray, arcs: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in `states` of each outgoing arc's origin, and the outgoing arcs themselves."""
    counts = offsets[states + 1] - offsets[states]
    origins = np.repeat(np.arange(len(states)), counts)
    return (
        origins,
        arcs[
            np.arange(len(origins)) + (offsets[states + 1] - np.cumsum(counts))[origins]
        ],
    )


def union(automata: Sequence[Automaton]) -> NGrams:
    """Return the paths of all `automata` with summed weights. States reached by the same path are expanded together."""
    symbols, codes = encode(
        pa.concat_arrays([automaton.symbols for automaton in automata])
    )
    arc_offsets, arcs = _unpack_binary_array(
        pa.concat_arrays([automaton.states for automaton in automata])
    )
    symbol_offsets = np.cumsum([0, *(len(automaton.symbols) for automaton in automata)])
    state_offsets = np.cumsum([0, *(len(automaton.states) for automaton in automata)])
    sources = np.arange(len(automata))
    prefixes = np.zeros(len(automata), np.int64)
    levels = []
    origins, outgoing = _get_outgoing_arcs(arc_offsets, arcs, state_offsets[1:] - 1)
    while len(outgoing):
        sources = sources[origins]
        level, prefixes = aggregate_ngrams(
            prefixes[origins],
            codes[outgoing["label"] + symbol_offsets[sources]],
            outgoing["weight"],
        )
        levels.append(level)
        origins, outgoing = _get_outgoing_arcs(
            arc_offsets, arcs, outgoing["target"] + state_offsets[sources]
        )
    return NGrams(symbols, levels)


def compose(left: Automaton, right: Automaton) -> NGrams:
    """Return the paths common to both automata, each weighted by the product of its two weights."""
    (offsets, arcs), (right_offsets, right_arcs) = _unpack_binary_array(
        left.states
    ), _unpack_binary_array(right.states)
    labels = (
        compute.index_in(left.symbols, right.symbols)
        .fill_null(len(right.symbols))
        .to_numpy()
    )
    keys = (
        np.repeat(np.arange(len(right.states)), np.diff(right_offsets)) << 32
        | right_arcs["label"]
    )
    # Transitions missing from `right` map to a zero-weight sentinel arc that leads to the state with no arcs.
    keys = np.append(keys, np.iinfo(np.int64).max)
    right_arcs = np.append(right_arcs, np.zeros(1, _ARC_DTYPE))
    right_states = np.array([len(right.states) - 1])
    levels = []
    origins, outgoing = _get_outgoing_arcs(
        offsets, arcs, np.array([len(left.states) - 1])
    )
    while len(outgoing):
        lookup_keys = right_states[origins] << 32 | labels[outgoing["label"]]
        indices = np.searchsorted(keys, lookup_keys)
        matched = right_arcs[np.where(keys[indices] == lookup_keys, indices, -1)]
        levels.append(
            NGramLevel(
                origins, outgoing["label"], outgoing["weight"] * matched["weight"]
            )
        )
        right_states = matched["target"].astype(np.int64)
        origins, outgoing = _get_outgoing_arcs(offsets, arcs, outgoing["target"])
    return NGrams(left.symbols, levels)
