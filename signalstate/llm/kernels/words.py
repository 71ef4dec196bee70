"""Tokenize a batch of texts into lowercase words without allocating a Python object per word."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalstate.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    mix64,
)

_SEPARATOR, _JOINED, _STANDALONE = range(3)
# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000
# Kana and the Han ideographs, which are written without spaces.
_UNSPACED = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, _CODE_POINTS),
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of several texts: ``codes`` into a per-batch UTF-8 vocabulary."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_words(self.vocabulary)[self.codes]

    def shingles(
        self, size: int, *, pad: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and bounds of each text's ``size``-word shingles, in order.

        With ``pad``, a shorter text with at least one word yields one shingle of all its words.
        """
        hashes = self.hashes()
        lengths = np.diff(self.bounds)
        if pad:
            pad_lengths = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
            hashes = np.insert(hashes, np.repeat(self.bounds[1:], pad_lengths), 0)
            lengths = lengths + pad_lengths
        combined = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for shift in range(size):
            combined *= GOLDEN_GAMMA
            combined += hashes[shift : shift + len(combined)]
        counts = np.maximum(lengths - size + 1, 0)
        return mix64(
            combined[concat_ranges(lengths_to_bounds(lengths)[:-1], counts)]
        ), lengths_to_bounds(counts)


def split_words(texts: pa.Array, *, digits: bool = True) -> Words:
    """Split into runs of letters, marks and optionally digits; each ideograph or kana is a word."""
    data, text_bounds = flatten_bytes(pc.utf8_lower(texts))
    classes = _character_classes(digits)
    in_word = np.frombuffer(bytearray(data).translate(classes[:256].tobytes()), bool)
    is_break = np.zeros(len(data) + 1, bool)
    is_break[text_bounds] = True

    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    non_ascii_classes = classes.take(
        code_points(data[non_ascii].tobytes().decode()), mode="clip"
    )
    byte_classes = non_ascii_classes[np.cumsum(is_lead_byte) - 1]
    in_word[non_ascii] = byte_classes != _SEPARATOR
    is_break[non_ascii[is_lead_byte & (byte_classes == _STANDALONE)]] = True
    is_break[
        non_ascii[np.roll(is_lead_byte, -1) & (byte_classes == _STANDALONE)] + 1
    ] = True

    is_break[1:-1] |= in_word[1:] != in_word[:-1]
    starts = np.flatnonzero(is_break[:-1] & in_word)
    ends = np.flatnonzero(is_break[1:] & in_word) + 1
    encoded = binary_array(
        data[in_word], lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_bounds),
    )


def hash_words(words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_classes(digits: bool) -> np.ndarray:
    allowed = "LMN" if digits else "LM"
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in range(_CODE_POINTS)
    )
    classes = np.fromiter(
        (_JOINED if cat in allowed else _SEPARATOR for cat in categories), np.uint8
    )
    for start, end in _UNSPACED:
        block = classes[start:end]
        block[block == _JOINED] = _STANDALONE
    return classes
