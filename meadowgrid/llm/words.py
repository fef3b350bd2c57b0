"""Split batches of text into dictionary-encoded words, so each distinct word is processed once."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from meadowgrid.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def dictionary_encode_words(word_lists: pa.ListArray) -> tuple[pa.Array, RaggedArray]:
    """Return a dictionary of distinct strings and each list's indices into it, omitting indices of empty strings."""
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
    )
    return encoded.dictionary, word_ids.keep(pc.binary_length(words).to_numpy() > 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on Unicode whitespace and encode with ``dictionary_encode_words``. Null texts yield no words."""
    return dictionary_encode_words(pc.utf8_split_whitespace(texts.fill_null("")))


def split_into_chunks(
    texts: pa.Array, is_chunk_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, RaggedArray]:
    """Like ``split_words``, but split before each UTF-8 byte flagged by ``is_chunk_start`` and keep all bytes."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    utf8_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.append(is_chunk_start(utf8_bytes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8_bytes)
    )
    encoded = chunks.dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine unsigned integers into an order-sensitive 64-bit hash. The high bits are the best mixed."""
    hashes = np.full(len(parts[0]), len(parts), np.uint64) * _HASH_MULTIPLIER
    for part in parts:
        hashes += part
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    return hashes


def ngram_hashes(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash every word n-gram in each row. A non-empty row shorter than ``n`` yields a single n-gram."""
    lengths = word_hashes.lengths
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    padding = np.maximum(n - lengths, 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], padding), 0
    )
    hashes = combine_hashes(
        *(padded[shift : len(padded) - n + 1 + shift] for shift in range(n))
    )
    return RaggedArray(
        hashes[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)],
        lengths_to_offsets(counts),
    )


class BoundedCache:
    """Size-limited, per-worker cache keyed by string. It never evicts, since frequent strings tend to appear early."""

    def __init__(self, max_bytes: int = 12 * 2**20):
        self._most_bytes = max_bytes
        self._known: pa.RecordBatch | None = None

    def results(
        self, strings: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return ``compute(strings)``, computing only the cache misses. ``strings`` must be distinct."""
        if self._known is None:
            self._known = pa.record_batch(
                {"string": strings[:0], "result": compute(strings[:0])}
            )
        # Build the hash table on the input strings and probe with the cached ones to keep it small.
        matches = pc.index_in(self._known["string"], strings).fill_null(-1).to_numpy()
        cache_indices = np.full(len(strings), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        extended = pa.concat_batches(
            [
                self._known,
                pa.record_batch({"string": misses, "result": compute(misses)}),
            ]
        )
        if extended.nbytes <= self._most_bytes:
            self._known = extended
        return extended["result"].take(cache_indices)
