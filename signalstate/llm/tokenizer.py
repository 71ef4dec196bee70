"""Broadcast a ``tokenizers`` vocabulary to the executors and batch-encode texts efficiently."""

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from signalstate.llm.kernels.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    run_bounds,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# About 40 MB per worker. Frequent fragments appear early, so the cache needs no eviction.
_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHE_KEY_BYTES = 32

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_PRINTABLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# Exclude the four UTF-8 lead bytes that can start non-ASCII whitespace.
_STARTS_VISIBLE_CHAR = _PRINTABLE | (_BYTES >= 0xC0) & ~np.isin(
    _BYTES, [0xC2, 0xE1, 0xE2, 0xE3]
)


class Encoder:
    """Batch encoder that matches the tokenizer's output, treating special tokens as plain text.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed
    boundaries and each distinct fragment is tokenized only once. Other tokenizer types encode
    whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self._separable = _is_plain_byte_level(json.loads(tokenizer_json))
        self._remembered: dict[bytes, bytes] = {}
        # A byte-level token string has one character per byte.
        tokens = map(self.tokenizer.id_to_token, range(self.size))
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token IDs and the offsets delimiting each text."""
        if not self._separable:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            return ids, lengths_to_bounds([len(encoding) for encoding in encodings])

        data, bounds = flatten_bytes(texts)
        fragment_bounds = run_bounds(_safe_split_points(data, bounds))
        fragments = binary_array(data, fragment_bounds).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._remembered.get, distinct), object, len(distinct)
        )
        is_cache_miss = ~encoded.astype(bool)
        encoded[is_cache_miss] = self._tokenize(distinct[is_cache_miss])
        ids, id_bounds = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        return (
            ids.view(np.uint32),
            id_bounds[np.searchsorted(fragment_bounds, bounds)] // 4,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _tokenize(self, fragments: np.ndarray) -> np.ndarray:
        """Return each fragment's packed token IDs, using a single tokenizer call."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [list(map(bytes.decode, fragments))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.uint32)
        lengths = np.fromiter(map(len, fragments), np.int64)
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), lengths_to_bounds(lengths)
        )
        packed_ids = binary_array(ids, bounds).to_numpy(zero_copy_only=False)
        if len(self._remembered) < _MAX_CACHE_ENTRIES:
            is_cacheable = lengths <= _MAX_CACHE_KEY_BYTES
            self._remembered.update(
                zip(fragments[is_cacheable], packed_ids[is_cacheable])
            )
        return packed_ids


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition. The file only needs to exist on the driver."""

    digest: str
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path | None = None) -> "Vocabulary":
        """Load and broadcast a tokenizer file (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``)."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tokenizer file or set TOKENIZER_DIR")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
        ).read_bytes()
        return cls(
            sha256(content).hexdigest(), spark.sparkContext.broadcast(content.decode())
        )

    def encoder(self) -> Encoder:
        """Return this process's cached encoder, which is reused across tasks."""
        return _encoder(self)

    def release(self) -> None:
        """Release this process's encoder and its fragment cache. It is rebuilt on demand."""
        _encoder.cache_clear()


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary.definition.value)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that the pre-tokenizer always splits before, regardless of context.

    These are the start of a text and, within a text, a space before a visible character, an ASCII
    non-letter after an ASCII letter, and a visible character after a single newline.
    """
    is_letter, is_printable, is_visible = (
        np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
        for table in (_LETTER, _PRINTABLE, _STARTS_VISIBLE_CHAR)
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[bounds[bounds < len(data)]] = True
    is_boundary[:-1] |= (data[:-1] == ord(" ")) & is_visible[1:] & ~is_boundary[1:]
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:] |= is_printable[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary
