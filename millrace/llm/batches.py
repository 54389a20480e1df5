"""Flat NumPy views of Arrow batches, for use in executor-side code."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from millrace.session import setting

# 2^64 divided by the golden ratio: an odd hash multiplier that mixes all input bits into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of Arrow batches sent to Python, since several copies of each are held off-heap."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting ``flatten_bytes``. Offsets count elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` to bound memory use. An oversized value gets its own slice.

    Unused Arrow memory is released after the last slice. Otherwise the memory pool would retain it,
    leaving it unavailable to NumPy for the lifetime of the worker process.
    """
    _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    For each word, ``entry`` is its index in ``vocabulary`` and ``text`` is the index of its source text.
    ``counts`` holds the word count per text, and ``hashes`` holds a 64-bit hash per vocabulary entry.
    """

    vocabulary: pa.Array
    hashes: np.ndarray
    entry: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        text_indices = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_word]
        encoded = words.filter(is_word).dictionary_encode()
        vocab_bytes = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        return cls(
            encoded.dictionary,
            hashes,
            word_ids,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes[self.entry]
        shingle_hashes = word_hashes.copy()
        for offset in range(1, size):
            shingle_hashes *= np.uint64(GOLDEN_RATIO_64)
            shingle_hashes[:-offset] += word_hashes[offset:] * (
                self.text[offset:] == self.text[:-offset]
            )
        return shingle_hashes

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text, values, len(self.counts))
