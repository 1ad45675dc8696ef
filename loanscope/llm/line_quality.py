"""Line-level quality filtering: a conditional random field (CRF) labels each line as content or boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from loanscope.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    utf8,
    with_arrow_columns,
)
from loanscope.llm.bounded import sample_by_hash
from loanscope.llm.crf import LinearChainCrf
from loanscope.llm.words import (
    ByteClass,
    TokenizedTexts,
    byte_classes,
    count_pairs,
    hash_columns,
    histograms,
    window_hashes,
)

REPEAT_WINDOW = 8
# Build training sequences from shuffled runs of this many lines so the CRF sees both same-label and cross-label transitions.
RUN_LINES = 2
SEQUENCE_LINES = 12

_N_FEATURES = len(ByteClass) + 8
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_content_lines",
)


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 16,
    seed: int = 0,
) -> LinearChainCrf:
    """Train the CRF, labelling each line with its document's ``quality`` in ``labels`` (1 content, 0 boilerplate).

    Samples up to ``max_lines`` evenly spaced lines from each of up to ``max_documents`` labelled documents.
    Null labels and ids are ignored, and conflicting labels resolve to the minimum. If the sample does not contain
    both classes, the returned model labels every line as content.
    """

    def extract_line_features(texts: pa.Array) -> dict[str, pa.Array]:
        stats = _LineStats(texts)
        n_sampled = np.minimum(stats.per_text, max_lines)
        doc_idx = parent_indices(n_sampled)
        line_idx = (
            (np.arange(len(doc_idx)) - lengths_to_offsets(n_sampled)[doc_idx])
            * stats.per_text[doc_idx]
            // n_sampled[doc_idx]
        )
        features = stats.features()[
            lengths_to_offsets(stats.per_text)[doc_idx] + line_idx
        ]
        return {
            "lines": binary_array(
                features.ravel().view(np.uint8),
                lengths_to_offsets(n_sampled) * 8 * _N_FEATURES,
            )
        }

    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_content"))
        .dropna()
    )
    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = sample_by_hash(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"),
        sample_hash,
        max_documents,
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    featurized = with_arrow_columns(
        examples, extract_line_features, "lines binary", utf8("text")
    ).drop("text")
    sample = featurized.orderBy(sample_hash, "lines").limit(max_documents).toArrow()

    data, offsets = flatten_bytes(sample["lines"].combine_chunks())
    features = data.view(np.float64).reshape(-1, _N_FEATURES)
    is_content = np.repeat(
        np.asarray(sample["is_content"], bool), np.diff(offsets) // (8 * _N_FEATURES)
    )
    if is_content.all() or not is_content.any():
        return LinearChainCrf(np.zeros(_N_FEATURES), np.zeros((2, 2)))
    run_order = np.random.default_rng(seed).permutation(len(features))[
        np.arange(len(features)) // RUN_LINES
    ]
    sequence_idx = np.resize(
        np.argsort(run_order, kind="stable"),
        (-(-len(features) // SEQUENCE_LINES), SEQUENCE_LINES),
    )
    return LinearChainCrf.fit(
        features[sequence_idx], is_content[sequence_idx], penalty=0.1
    )


def assess_line_quality(
    docs: DataFrame,
    labeller: LinearChainCrf,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Label the lines of each ``text`` and flag documents that pass the quality checks as ``kept``.

    Adds or replaces these columns: ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (occurrences of
    ``#*$%&|<>``); ``n_dup_lines`` (duplicates of an earlier line); ``n_repeat_words`` (words in repeated 8-grams);
    ``n_lines`` and ``n_content_lines``; ``content_share`` (fraction of word characters in content lines);
    ``content_text``; ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated); and
    ``kept`` (not ``base_failed``, and ``content_share`` is at least ``min_content_share``).

    Lines without words are ignored. Null or blank texts get zero counts and fail. Long texts are not truncated, and
    decoding ties resolve to content. Returns one row per input row, including duplicates, without a shuffle.
    """

    def compute_quality_metrics(texts: pa.Array) -> dict:
        stats = _LineStats(texts)
        is_content = labeller.decode(stats.features(), stats.per_text)
        n_symbols = stats.classes[:, ByteClass.SYMBOL]
        line_metrics = (
            stats.n_words,
            stats.n_chars,
            n_symbols,
            stats.is_duplicate,
            stats.n_repeated,
            None,
            is_content,
        )
        counts = {
            name: stats.by_text(values)
            for name, values in zip(_COUNT_COLUMNS, line_metrics, strict=True)
        }
        content_share = stats.by_text(stats.n_chars * is_content) / np.maximum(
            counts["word_chars"], 1
        )
        is_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < min_words) | is_repetitive
        content_lines = list_array(
            stats.texts.filter(is_content), counts["n_content_lines"]
        )
        return {
            **counts,
            "content_share": content_share,
            "content_text": pc.binary_join(content_lines, b"\n").view(pa.string()),
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
        }

    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"{count_fields}, content_share double, content_text string, base_failed boolean, kept boolean"
    return with_arrow_columns(docs, compute_quality_metrics, schema, utf8("text"))


class _LineStats:
    """Per-line statistics for a batch of texts, excluding lines without words."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        words = TokenizedTexts.of(lines.flatten())
        has_word = words.counts > 0
        self.texts = lines.flatten().filter(has_word)
        self.text_of = pc.list_parent_indices(lines).to_numpy()[has_word]
        self.per_text = np.bincount(self.text_of, minlength=len(texts))
        self.n_words = words.counts[has_word]

        line_idx = parent_indices(self.n_words)
        n_lines = len(self.texts)
        self.n_chars = np.bincount(
            line_idx, pc.utf8_length(words.vocabulary).to_numpy()[words.ids], n_lines
        )
        self.n_distinct = np.bincount(
            count_pairs(line_idx, words.ids)[0], minlength=n_lines
        )
        self.n_repeated = np.bincount(
            line_idx[_is_repeated(words.ids, self.text_of[line_idx])], minlength=n_lines
        )
        line_codes = self.texts.dictionary_encode().indices.to_numpy()
        self.is_duplicate = np.ones(n_lines, bool)
        self.is_duplicate[
            np.unique(self.text_of << 32 | line_codes, return_index=True)[1]
        ] = False

        data, offsets = flatten_bytes(self.texts)
        classes = byte_classes(data)
        self.classes = histograms(classes, np.diff(offsets), len(ByteClass))
        self.ends_in_stop = classes[offsets[1:] - 1] == ByteClass.STOP
        self.starts_in_lower_case = classes[offsets[:-1]] == ByteClass.LOWER

    def features(self) -> np.ndarray:
        return np.column_stack(
            [
                np.sqrt(self.classes / self.classes.sum(axis=1, keepdims=True)),
                np.ones(len(self.n_words)),
                np.log(self.n_words) / 4,
                np.log(np.maximum(self.n_chars, 1) / self.n_words) / 2,
                1 - self.n_distinct / self.n_words,
                self.n_repeated / self.n_words,
                self.is_duplicate,
                self.ends_in_stop,
                self.starts_in_lower_case,
            ]
        )

    def by_text(self, values: np.ndarray | None) -> np.ndarray:
        """Sum per-line ``values`` for each text, or count its lines if ``values`` is None."""
        return np.bincount(self.text_of, values, len(self.per_text)).astype(np.int64)


def _is_repeated(word_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same document."""
    starts = np.flatnonzero(
        doc_idx[REPEAT_WINDOW - 1 :] == doc_idx[: 1 - REPEAT_WINDOW]
    )
    hashes = hash_columns(
        [window_hashes(word_ids, REPEAT_WINDOW), doc_idx], len(word_ids)
    )[starts]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
