r"""Vectorized pre-tokenization: split a batch of texts into the words within which byte-level BPE merges.

Word boundaries match the regex that byte-level vocabularies are trained with:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

# Suffixes that can follow the apostrophe in an English contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_char_class_cache: dict[int, int] = {}


def word_starts(
    data: np.ndarray,
    text_offsets: np.ndarray,
    atomic_spans: Sequence[tuple[int, int]] = (),
) -> np.ndarray:
    """Return the start offset of each word in concatenated UTF-8 texts, followed by the final end offset.

    Each span in ``atomic_spans`` is kept as one word, and the text on either side is split independently.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[np.array(atomic_spans, np.intp)] = True
    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_boundary[1:-1]
    )
    last_bytes = data[last_whitespace]
    is_start[1:][last_whitespace] = last_bytes != ord(" ")
    multibyte_idx = np.flatnonzero(last_bytes >= 0x80)
    last_whitespace[multibyte_idx] -= np.where(
        data[last_whitespace[multibyte_idx] - 1] >= 0xC0, 1, 2
    )
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    for start, end in atomic_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(0x80))).ljust(0x100)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    multibyte_idx = np.flatnonzero(data >= 0x80)
    code_points = pa.array(
        np.frombuffer(data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    multibyte_classes = np.array(
        [
            _classify_code_point(code_point)
            for code_point in code_points.dictionary.to_pylist()
        ],
        np.uint8,
    )
    char_classes[multibyte_idx] = multibyte_classes[code_points.indices.to_numpy()][
        np.cumsum(data[multibyte_idx] >= 0xC0) - 1
    ]
    return char_classes


def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing ``tokenizers``, whose Unicode version may differ from Python's."""
    if code_point not in _char_class_cache:
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(split(example + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _BLANK)
    return _char_class_cache[code_point]
