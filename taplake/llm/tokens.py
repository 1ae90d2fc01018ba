"""Tokenize documents with a byte-level BPE tokenizer and split them into pieces that fit the sequence length."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from taplake.llm.batches import Rows, map_rows
from taplake.llm.tables import select_utf8_texts

BYTES_PER_ENCODING = 2 << 20
CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2000

_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def _validate_tokenizer(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_unsupported_tokens = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_unsupported_tokens
    ):
        raise ValueError(
            "a byte-level BPE tokenizer without normalizer and prefix space is needed"
        )


class WordCachingEncoder:
    """Tokenizer wrapper that caches token IDs per word to avoid re-encoding repeated words.

    A byte-level tokenizer never groups a space with the preceding visible character, and always groups it
    with a following letter or digit. Splitting text before such spaces therefore gives identical token IDs.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        token_ids = []
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(offset, _WORDS_PER_CALL).to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
        token_ids = np.concatenate(token_ids)
        word_ends = np.cumsum(compute.binary_length(words).to_numpy())
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]),
            np.append(0, word_ends),
            side="right",
        )
        return pa.LargeListArray.from_arrays(bounds, token_ids)

    def _lookup(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > CACHED_WORDS:
            self._forget()
        # Build the hash table on the small input and use the much larger cache as the probe side.
        input_indices = (
            compute.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = distinct_words.take(cache_misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        return self._ids.take(cache_indices)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        after_visible = (data[spaces - 1] > 0x20) & (data[spaces - 1] < 0x7F)
        is_boundary[text_bounds] = True
        is_boundary[
            spaces[
                after_visible
                | (_ALPHANUMERIC[data[spaces + 1]] & ~is_boundary[spaces + 1])
            ]
        ] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(joined)
        )
        dictionary_encoded = words.dictionary_encode()
        ids_by_word = self._lookup(dictionary_encoded.dictionary).take(
            dictionary_encoded.indices
        )
        token_bounds = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return np.split(ids_by_word.values.to_numpy(), token_bounds[1:-1])


def _iter_batches(rows: Rows) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[1]) + 64
        if batch_bytes >= BYTES_PER_ENCODING:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_token_id: int = 2
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `eos_token_id`, and split into pieces of at most `capacity` tokens.

    Returns doc_id, piece (zero-based), start, length and `token_ids` packed as little-endian uint32.
    Only a document's first piece may be shorter than `capacity`. Null or empty text produces one piece
    containing only `eos_token_id`. The tokenizer file is read on the driver and broadcast.

    Long texts are not truncated. Rows with a null ID are dropped, duplicate IDs keep the
    lexicographically greatest text, and no other columns are read. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_rows(rows: Rows) -> Rows:
        encoder = None
        for batch in _iter_batches(rows):
            encoder = encoder or WordCachingEncoder(tokenizer_broadcast.value)
            doc_ids, texts = zip(*batch)
            for doc_id, encoded in zip(doc_ids, encoder.encode(list(texts))):
                token_ids = np.append(encoded, np.uint32(eos_token_id)).astype(
                    "<u4", copy=False
                )
                ends = range(
                    len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
                )
                for piece, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    yield doc_id, piece, start, end - start, token_ids[
                        start:end
                    ].tobytes()

    return map_rows(
        select_utf8_texts(docs),
        tokenize_rows,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
