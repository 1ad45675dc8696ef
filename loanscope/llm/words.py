"""Tokenization of text batches into integer arrays. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanscope.llm.batches import lengths_to_offsets, parent_indices, run_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ByteClass(IntEnum):
    """Character class of a byte in UTF-8 text."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    NEWLINE = 4
    STOP = 5
    PAUSE = 6
    EXCLAMATION = 7
    SYMBOL = 8
    OTHER = 9
    NON_ASCII = 10


_CLASS_MEMBERS = {
    ByteClass.LOWER: string.ascii_lowercase,
    ByteClass.UPPER: string.ascii_uppercase,
    ByteClass.DIGIT: string.digits,
    ByteClass.SPACE: " \t\v\f\r",
    ByteClass.NEWLINE: "\n",
    ByteClass.STOP: ".",
    ByteClass.PAUSE: ",;:",
    ByteClass.EXCLAMATION: "!?",
    ByteClass.SYMBOL: "#*$%&|<>",
}
_CLASS_OF = {
    ord(char): byte_class
    for byte_class, chars in _CLASS_MEMBERS.items()
    for char in chars
}
_CLASS_TABLE = bytes(
    _CLASS_OF.get(byte, ByteClass.OTHER if byte < 128 else ByteClass.NON_ASCII)
    for byte in range(256)
)


@dataclass
class TokenizedTexts:
    """Dictionary-encoded words of a text batch: ``ids`` index ``vocabulary``, and text i has ``counts[i]`` words."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Tokenize non-null texts given as UTF-8 bytes. ``lower`` lowercases A-Z only."""
        strings = texts.cast(pa.binary()).view(pa.string())
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if lower else strings
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, stable across processes."""
        return hash_strings(self.vocabulary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_columns(columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns. Column order matters."""
    hashes = np.full(n_rows, _GOLDEN_RATIO)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        for shift in (32, 29):
            hashes *= _GOLDEN_RATIO
            hashes ^= hashes >> np.uint64(shift)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(width, np.uint64)]
    )
    return hash_columns(
        (padded[shift : shift + len(values)] for shift in range(width)), len(values)
    )


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs from two index columns in ascending order, with their counts."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    offsets = run_offsets(keys)
    distinct = keys[offsets[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(offsets)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the ``ByteClass`` of each byte."""
    return np.frombuffer(data.tobytes().translate(_CLASS_TABLE), np.uint8)


def histograms(values: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute a histogram per row from flattened ``values`` and row ``lengths``. Values must be below ``n_bins``."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    flat_indices += values
    return np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )
