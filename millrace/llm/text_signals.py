"""Text signals for the quality model: metrics for its labellers and hashed features for its scorer."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import GOLDEN_RATIO_64, Words, flatten_bytes

FEATURE_BITS = 16
# Added to the word count in ratio denominators, so that a few unusual words do not dominate a short text.
SMOOTHING_WORDS = 8

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with as was on be
    der die das und den von zu mit ist im auf für ein eine nicht
    de la le les et des un une du est dans pour que qui pas
    el los las y en del se por con para una es no al su
""".split()

_COMMON_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _COMMON_PUNCTUATION
)


@dataclass(frozen=True)
class TextSignals:
    """A batch of tokenized texts with word-level features.

    ``traits`` holds feature arrays indexed by vocabulary entry. For each word, ``recurrence`` is its
    frequency within its text, and ``echo`` is the frequency of the trigram that starts at that word.
    """

    words: Words
    traits: dict[str, np.ndarray]
    recurrence: np.ndarray
    echo: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextSignals":
        words = Words.of(texts)
        return cls(
            words,
            _word_features(words.vocabulary),
            _count_occurrences(words, 1),
            _count_occurrences(words, 3),
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's word count (``words``) and the fraction of its words with each feature."""
        words, vocab_features = self.words, self.traits
        vocab_masks = {
            "with_symbols": vocab_features["symbols"] > 0,
            "with_mark_runs": vocab_features["marks"] > 1,
            "without_letters": vocab_features["letters"] == 0,
            "in_capitals": vocab_features["is_upper"] & (vocab_features["letters"] > 1),
            "plain": vocab_features["is_plain"],
            "function_words": vocab_features["is_function_word"],
        }
        word_masks = {name: mask[words.entry] for name, mask in vocab_masks.items()}
        word_masks["dominant"] = (self.recurrence > 2) & (
            self.recurrence * 5 > words.counts[words.text]
        )
        word_masks["echoed"] = self.echo > 2
        word_masks["stuttered"] = self._following(words.entry) == words.entry
        ratios = {
            name: words.totals(mask) / np.maximum(words.counts, 1)
            for name, mask in word_masks.items()
        }
        return {"words": words.counts, **ratios}

    def features(self) -> list[np.ndarray]:
        """Return hashed features for each word: spelling, shape, shape bigram, term frequency and repetition."""
        words, vocab_features = self.words, self.traits
        shape_parts = [
            np.minimum(vocab_features[name], 2)
            for name in ("symbols", "marks", "digits", "letters")
        ]
        shape_parts += [
            vocab_features[name] for name in ("is_upper", "is_function_word")
        ]
        shape = np.ravel_multi_index(shape_parts, [3] * len(shape_parts))[words.entry]
        shape_bigram = shape << 16 | self._following(shape) + 1
        repetition = np.minimum(self.echo, 4) * 2 + (
            self._following(words.entry) == words.entry
        )
        frequency_bin = (
            8 * (self.recurrence - 1) // (words.counts[words.text] + SMOOTHING_WORDS)
        )
        raw_features = [
            words.hashes[words.entry],
            shape,
            shape_bigram,
            frequency_bin,
            repetition,
        ]
        return [
            _hash_features(values, namespace)
            for namespace, values in enumerate(raw_features)
        ]

    @property
    def word_weights(self) -> np.ndarray:
        """The per-word weight for each text: the reciprocal of its smoothed word count."""
        return 1 / (self.words.counts + SMOOTHING_WORDS)

    def _following(self, values: np.ndarray) -> np.ndarray:
        """Return the next word's value for each word, or -1 at the end of a text."""
        return np.where(
            np.diff(self.words.text, append=-1) == 0, np.roll(values, -1), -1
        )


def _word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(vocabulary)

    def count_chars(characters: str | range) -> np.ndarray:
        byte_mask = np.zeros(256, np.int32)
        byte_mask[
            list(characters.encode() if isinstance(characters, str) else characters)
        ] = 1
        return np.add.reduceat(byte_mask[data], offsets[:-1], dtype=np.int32)

    # Non-ASCII characters are classified by their UTF-8 lead byte: letters up to U+FFFF, symbols above.
    return {
        "letters": count_chars(string.ascii_letters) + count_chars(range(0xC0, 0xF0)),
        "symbols": count_chars(_SYMBOLS) + count_chars(range(0xF0, 0xF8)),
        "marks": count_chars(string.punctuation),
        "digits": count_chars(string.digits),
        "is_upper": np.asarray(pc.utf8_is_upper(vocabulary)),
        "is_plain": np.asarray(
            pc.utf8_is_alpha(pc.ascii_trim(vocabulary, _COMMON_PUNCTUATION))
        ),
        "is_function_word": np.asarray(
            pc.is_in(pc.ascii_lower(vocabulary), pa.array(FUNCTION_WORDS))
        ),
    }


def _count_occurrences(words: Words, shingle_size: int) -> np.ndarray:
    shingle_ids = (
        pa.array(words.shingles(shingle_size) + words.text.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(shingle_ids)[shingle_ids]


def _hash_features(values: np.ndarray, namespace: int) -> np.ndarray:
    hashes = (values.astype(np.uint64) + np.uint64(namespace << 40)) * np.uint64(
        GOLDEN_RATIO_64
    )
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)
