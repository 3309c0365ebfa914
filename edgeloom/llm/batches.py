"""Helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Approximate amount of text a task processes at a time. Larger documents are not split.
SLICE_BYTES = 4 << 20

# Per-worker memory limit for cached words and their results. Longer words rarely repeat, so they are not cached.
REMEMBERED_BYTES = 32 << 20
MAX_CACHED_WORD_LENGTH = 64

# Odd 64-bit constants: the rolling hash base and the bit-mixing multiplier.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def split_batch(batch: pa.RecordBatch, row_bytes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty batches of bounded size."""
    for row_slice in slice_by_size(row_bytes.to_numpy(), SLICE_BYTES):
        yield batch[row_slice]
        # Otherwise Arrow's memory pool retains unused memory about the size of one slice's working set.
        pa.default_memory_pool().release_unused()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`split_batch` to each batch, sizing rows by the byte length of ``text``."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``items``, with values delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the offsets that delimit each text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ],
    )


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges in order, returning the range index and the value of each integer they contain."""
    offsets = lengths_to_offsets(ends - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Partition items into non-empty slices, each with a total size below ``limit`` excluding its first item."""
    bucket_ids = np.cumsum(sizes, dtype=np.int64) // limit
    return starmap(
        slice, pairwise([*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(sizes)])
    )


def compute_rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``size`` hashes, indexed by window start."""
    num_windows = max(0, len(hashes) - size + 1)
    window_hashes = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        window_hashes *= HASH_BASE
        window_hashes += hashes[offset : offset + num_windows]
    window_hashes = (window_hashes ^ (window_hashes >> np.uint64(31))) * HASH_MIXER
    return window_hashes ^ (window_hashes >> np.uint64(29))


class WordCache:
    """Memoizes an expensive function from words to bytes.

    Words and results are stored in two Arrow arrays, which use a fifth of the memory of a dict. The cache stops
    growing at a fixed byte limit. Frequent words tend to appear early, so they are already cached by then.
    """

    def __init__(self, convert: Callable[[list[str]], pa.Array]):
        self._convert = convert
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    @property
    def held_bytes(self) -> int:
        return self._words.nbytes + self._results.nbytes

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all words and the offsets that delimit each result."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        # Build the hash table on the batch's few distinct words and probe it with the cache, as the reverse costs more.
        dict_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        results = self._results.filter(dict_indices.is_valid())
        result_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        result_indices[dict_indices.drop_null().to_numpy()] = np.arange(len(results))
        if len(uncached_words := dict_encoded.dictionary.filter(result_indices < 0)):
            result_indices[result_indices < 0] = len(results) + np.arange(
                len(uncached_words)
            )
            new_results = self._convert(
                uncached_words.to_numpy(zero_copy_only=False).tolist()
            )
            results = pa.concat_arrays([results, new_results])
            self._remember(uncached_words, new_results)
        return flatten_bytes(results.take(result_indices).take(dict_encoded.indices))

    def _remember(self, words: pa.Array, results: pa.Array) -> None:
        lengths = pc.binary_length(words).to_numpy()
        cacheable_indices = np.flatnonzero(lengths <= MAX_CACHED_WORD_LENGTH)
        # Each of the two arrays also stores a 4-byte offset per word.
        cumulative_bytes = np.cumsum(
            (lengths + pc.binary_length(results).to_numpy() + 8)[cacheable_indices]
        )
        if len(
            indices_to_cache := cacheable_indices[
                cumulative_bytes <= REMEMBERED_BYTES - self.held_bytes
            ]
        ):
            self._words = pa.concat_arrays([self._words, words.take(indices_to_cache)])
            self._results = pa.concat_arrays(
                [self._results, results.take(indices_to_cache)]
            )


class WorkerSingleton:
    """An object lazily built once per Python worker and reused across tasks via the worker's copy of a broadcast."""

    def __init__(self, spark: SparkSession, build: Callable, *arguments):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
