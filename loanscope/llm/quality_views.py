"""Two disjoint feature views of a document: text content and page metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from loanscope.llm.batches import flatten_bytes
from loanscope.llm.words import (
    ByteClass,
    TokenizedTexts,
    byte_classes,
    count_pairs,
    hash_strings,
    histograms,
)

WORD_BUCKETS = 128
MAX_WORD_LENGTH = 15
REPEAT_CLASSES = 8
SOURCE_BUCKETS = 64
LANGUAGE_BUCKETS = 16
SCALE_STEPS = 12

N_CONTENT_FEATURES = (
    len(ByteClass) ** 2 + WORD_BUCKETS + MAX_WORD_LENGTH + 1 + REPEAT_CLASSES
)
N_METADATA_FEATURES = SOURCE_BUCKETS + LANGUAGE_BUCKETS + 4 * SCALE_STEPS


def content_view(texts: pa.Array) -> np.ndarray:
    """Return normalized histograms of byte-class bigrams, hashed words, word lengths and term frequencies."""
    data, offsets = flatten_bytes(texts)
    classes = byte_classes(data)
    prev_classes = np.concatenate([np.zeros(1, np.uint8), classes])
    prev_classes[offsets[:-1]] = ByteClass.NEWLINE

    words = TokenizedTexts.of(texts, lower=True)
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.uint8)
    lengths = np.minimum(pc.binary_length(words.vocabulary).to_numpy(), MAX_WORD_LENGTH)
    term_freqs = count_pairs(words.text_of, words.ids)[2]
    freq_bins = np.repeat(
        np.minimum(np.log2(term_freqs), REPEAT_CLASSES - 1).astype(np.uint8), term_freqs
    )
    feature_counts = (
        histograms(
            prev_classes[:-1] * np.uint8(len(ByteClass)) + classes,
            np.diff(offsets),
            len(ByteClass) ** 2,
        ),
        histograms(buckets[words.ids], words.counts, WORD_BUCKETS),
        histograms(lengths[words.ids], words.counts, MAX_WORD_LENGTH + 1),
        histograms(freq_bins, words.counts, REPEAT_CLASSES),
    )
    return np.hstack(
        [
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
            for counts in feature_counts
        ]
    )


def metadata_view(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, n_chars: pa.Array
) -> np.ndarray:
    """Return features for source, language, reported length, line count, bytes per line and compression ratio."""
    n_bytes = pc.binary_length(texts).to_numpy() + 1
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(text)) for text in texts.to_numpy(zero_copy_only=False)]
    )
    return np.hstack(
        [
            np.eye(SOURCE_BUCKETS)[hash_strings(sources) % np.uint64(SOURCE_BUCKETS)],
            np.eye(LANGUAGE_BUCKETS)[
                hash_strings(languages) % np.uint64(LANGUAGE_BUCKETS)
            ],
            _soft_log_bins(n_chars.to_numpy(), 16, 65_536),
            _soft_log_bins(n_lines, 1, 512),
            _soft_log_bins(n_bytes / n_lines, 8, 8192),
            _soft_log_bins(compressed_sizes / n_bytes, 0.1, 1),
        ]
    )


def _soft_log_bins(values: np.ndarray, lowest: float, highest: float) -> np.ndarray:
    """Interpolate each value between its two nearest log-spaced bins, so a linear model can fit nonlinear effects."""
    positions = (
        np.log(np.clip(values, lowest, highest) / lowest)
        / np.log(highest / lowest)
        * (SCALE_STEPS - 1)
    )
    return np.maximum(1 - np.abs(positions[:, None] - np.arange(SCALE_STEPS)), 0)
