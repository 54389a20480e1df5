"""Word shingling and MinHash signatures for texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from millrace.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    to_binary_array,
    slice_by_bytes,
    sizes_to_offsets,
)
from millrace.llm.columns import text_or_empty

SIGNATURE_TOKENS = 128
# A token is the low 16 bits of a MinHash value (Li and König, WWW 2010).
SIGNATURE_TOKEN_DTYPE = np.dtype("<u2")
# Small enough for a batch's hashes to fit in the CPU cache.
BATCH_BYTES = 512 << 10


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    for rows in slice_by_bytes(texts, BATCH_BYTES):
        words = Words.of(pc.ascii_lower(texts[rows]))
        shingles = words.shingles(shingle_size)
        for start, count in zip(
            sizes_to_offsets(words.counts).tolist(), words.counts.tolist()
        ):
            sorted_hashes = np.sort(
                shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def sketch(text: Column | str, shingle_size: int) -> Column:
    """Return ``n_shingles``, a 128-bit content ``digest`` and the MinHash ``signature`` of a text's shingle set."""

    @arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            _build_sketches(list(shingle_sets(texts[rows], shingle_size)))
            for rows in slice_by_bytes(texts, BATCH_BYTES)
        )
        return pa.concat_arrays(list(chunks))

    return sketch_texts.asNondeterministic()(text_or_empty(text))


def _build_sketches(sets: list[np.ndarray]) -> pa.StructArray:
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = (np.concatenate(sets) * np.uint64(GOLDEN_RATIO_64) >> 32).astype(np.uint32)
    nonempty_rows = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[nonempty_rows]
    signatures = np.zeros((len(sets), SIGNATURE_TOKENS), SIGNATURE_TOKEN_DTYPE)
    multipliers = (
        np.random.default_rng(0).integers(0, 1 << 32, SIGNATURE_TOKENS, np.uint32) | 1
    )
    permuted = np.empty_like(hashes)
    for token, multiplier in enumerate(multipliers):
        signatures[nonempty_rows, token] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    packed = to_binary_array(
        signatures.ravel(), np.arange(len(sets) + 1) * SIGNATURE_TOKENS
    )
    digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(sizes), digests, packed], ["n_shingles", "digest", "signature"]
    )
