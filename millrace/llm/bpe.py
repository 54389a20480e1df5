"""Byte-level BPE encoding and decoding, with merge rounds vectorized in NumPy.

Output matches the ``tokenizers`` library without adding special tokens. Each text's token ids are
packed into one binary value of little-endian uint32s, the format that trainers memory-map. Encoding
and decoding are both projections, so they require no shuffle and also work on streaming DataFrames.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from millrace.llm.batches import to_binary_array, slice_by_bytes, flatten_bytes
from millrace.llm.columns import unnest_columns, nest_columns, text_or_empty
from millrace.llm.word_starts import word_starts
from millrace.sources.shipping import distribute_library

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes of text encoded per batch. Encoding uses roughly 40 times this much memory.
BATCH_BYTES = 1 << 20

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairCode:
    """A BPE vocabulary and merge table as flat arrays. Serialized to tasks; its size scales with the vocabulary."""

    spellings: pa.Array  # token bytes by id, plus an empty entry for unknown ids
    byte_ids: np.ndarray  # token id of each single byte
    pair_keys: (
        np.ndarray
    )  # sorted keys of mergeable pairs, followed by a max-value sentinel
    pair_ranks: np.ndarray  # merge rank of each entry in pair_keys
    merged_ids: np.ndarray  # resulting token id by merge rank
    can_join: np.ndarray  # whether two bytes are adjacent in any token
    added: dict[bytes, int]  # added tokens that are never split, such as <|endoftext|>

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairCode":
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        config_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        config = json.loads(config_path.read_text(encoding="utf-8"))
        _check_supported(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {token_id: text for text, token_id in added_tokens.items()}
        for token, token_id in ids.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32)
            .reshape(-1, 3)
            .T
        )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        can_join = np.zeros((256, 256), bool)
        for a, b in merges:
            can_join[byte_decoder[ord(a[-1])], byte_decoder[ord(b[0])]] = True
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
                pa.binary(),
            ),
            byte_ids=np.array([ids[char] for char in alphabet], np.int32),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids=merged.copy(),
            can_join=can_join,
            added=added_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token ids. Texts must be non-null, valid UTF-8."""
        return _map_in_batches(self._encode, texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return _map_in_batches(self._decode, token_ids).cast(pa.string())

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        starts = word_starts(data, text_offsets, self._added_spans(data, text_offsets))
        words = to_binary_array(data, starts).dictionary_encode()
        packed, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            packed, word_offsets[np.searchsorted(starts, text_offsets)]
        )

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        if not self.added or not pattern.search(data):
            return []
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(data, start, end)
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        tokens = self._merge_rounds(data, offsets)
        for word_index in np.flatnonzero(
            pc.is_in(words, pa.array(list(self.added), pa.binary()))
        ):
            tokens[offsets[word_index] : offsets[word_index + 1]] = -1
            tokens[offsets[word_index]] = self.added[words[word_index].as_py()]
        starts = np.flatnonzero(tokens >= 0)
        return to_binary_array(
            tokens[starts].astype(TOKEN_DTYPE), np.searchsorted(starts, offsets)
        )

    def _merge_rounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each byte, or -1 if none does.

        The symbols of all active words share one flat array. Each round merges the lowest-ranked pairs
        in every word and drops words with no mergeable pair. Words are first split at boundaries that
        no merge can cross, so that a very long word is not processed in full for thousands of rounds.
        """
        tokens = self.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        is_boundary = np.concatenate([[True], ~self.can_join[data, np.roll(data, -1)]])
        is_boundary[offsets] = True
        sizes = np.diff(np.flatnonzero(is_boundary))
        while len(sizes):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)
            target_ranks = np.repeat(min_ranks, sizes)
            is_active = target_ranks != _NO_MERGE
            pair_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            tokens[positions[pair_indices]] = self.merged_ids[ranks[pair_indices]]
            tokens[positions[pair_indices + 1]] = -1
            is_active[pair_indices + 1] = False
            ranks[pair_indices] = -1

            sizes = np.add.reduceat(is_active, ends - sizes, dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            active_indices = np.flatnonzero(is_active)
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            is_merged = ranks < 0
            stale_indices = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale_indices] = self._ranks(
                tokens[positions[stale_indices]], tokens[positions[stale_indices + 1]]
            )
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks with one binary search of the sorted keys per distinct pair."""
        pairs = pa.array(_pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )[pairs.indices.to_numpy()]

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        packed, offsets = flatten_bytes(token_ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError(f"Packed token ids have {TOKEN_DTYPE.itemsize} bytes each")
        data, token_offsets = flatten_bytes(
            self.spellings.take(
                np.minimum(packed.view(TOKEN_DTYPE), len(self.spellings) - 1)
            )
        )
        texts = to_binary_array(data, token_offsets[offsets // TOKEN_DTYPE.itemsize])
        return pa.array(
            [text.decode(errors="replace").encode() for text in texts.to_pylist()],
            pa.binary(),
        )


def encode(
    docs: DataFrame,
    tokenizer: BytePairCode,
    *,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Encode each full text as packed token ids, adding or replacing the ``output`` column.

    Null text is treated as empty, and invalid UTF-8 as U+FFFD. Rows are encoded independently, so
    duplicate rows get identical ids and empty input yields empty output.
    """

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    distribute_library(docs.sparkSession)
    return docs.withColumn(
        output, encode_texts.asNondeterministic()(to_encoder_input(text_column))
    )


def decode(
    df: DataFrame,
    tokenizer: BytePairCode,
    *,
    ids_column: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode packed token ids, adding or replacing the ``output`` column. Null ids decode to an empty string."""

    @arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    distribute_library(df.sparkSession)
    return df.withColumn(output, decode_ids(coalesce(ids_column, lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer: BytePairCode, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and replace each text with its decoded form, showing what a model would see.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task instead of two.
    """
    nested = nest_columns(docs, token_ids=lit(b""), text=to_encoder_input(text_column))
    nested = nested.withColumn("row", col("row").withField(text_column, lit("")))

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], BATCH_BYTES)
        ):
            token_ids = tokenizer.encode(chunk["text"])
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "token_ids": token_ids,
                    "text": tokenizer.decode(token_ids),
                }
            )

    distribute_library(docs.sparkSession)
    decoded = nested.mapInArrow(encode_and_decode, nested.schema.toNullable())
    return unnest_columns(
        decoded, token_ids=col("token_ids"), **{text_column: col("text")}
    )


def to_encoder_input(text: Column | str) -> Column:
    """Convert text to the non-null, valid UTF-8 that ``BytePairCode.encode`` requires."""
    return make_valid_utf8(text_or_empty(text))


def token_count(token_ids: Column | str) -> Column:
    return (octet_length(token_ids) / TOKEN_DTYPE.itemsize).cast("long")


def _map_in_batches(
    transform: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    chunks = [transform(values[rows]) for rows in slice_by_bytes(values, BATCH_BYTES)]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, from the left, so that merges do not overlap."""
    overlaps = np.diff(pair_indices, prepend=-2) == 1
    if not overlaps.any():
        return pair_indices
    run_start = np.maximum.accumulate(np.where(overlaps, 0, pair_indices))
    return pair_indices[(pair_indices - run_start) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return the vocabulary's byte-to-Unicode map: visible Latin-1 is unchanged, other bytes start at U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or affixes"
        )
