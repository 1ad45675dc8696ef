"""Aggregate per-row statistics by tree node and feature bin within one block. This is the hot path of boosting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ROWS_PER_JOINT_CELL = 96


class BinIndex:
    """Index over a block's bins that reduces the number of histogram updates per row.

    Low-cardinality features such as flags and small counts are bundled, with one cell per bin combination in the block.
    """

    def __init__(self, bins: np.ndarray, bin_counts: np.ndarray):
        bin_offsets = np.cumsum(bin_counts) - bin_counts
        self._bins = bins
        self._n_bins = int(bin_counts.sum())
        self._single = []
        self._joint = []
        for codes, features, combinations in _bundle_features(bins, bin_counts):
            if len(features) == 1:
                (feature,) = features
                self._single.append(
                    (int(feature), int(bin_offsets[feature]), int(bin_counts[feature]))
                )
            else:
                bundle_bins, inverse = np.unique(
                    combinations + bin_offsets[features], return_inverse=True
                )
                membership = np.zeros((len(bundle_bins), len(combinations)), np.uint8)
                np.put_along_axis(membership, inverse.T, 1, axis=0)
                self._joint.append(
                    (
                        codes.astype(np.min_scalar_type(len(combinations))),
                        bundle_bins,
                        membership,
                    )
                )

    def sums(
        self,
        row_stats: np.ndarray,
        rows: np.ndarray | slice,
        slots: np.ndarray,
        n_slots: int,
    ) -> np.ndarray:
        """Sum ``row_stats`` for the selected ``rows`` by slot and bin, with the bins of all features concatenated.

        The statistics are packed into complex numbers so that each addition updates two sums.
        """

        def accumulate(codes: np.ndarray, totals: np.ndarray) -> np.ndarray:
            cells = (
                np.multiply(
                    take_rows(codes, rows),
                    n_slots,
                    dtype=np.min_scalar_type(totals.size),
                )
                + slots
            )
            np.add.at(totals.reshape(-1), cells.astype(np.intp), row_stats)
            return totals

        histogram = np.zeros((self._n_bins, n_slots), complex)
        for feature, offset, n_bins in self._single:
            accumulate(self._bins[feature], histogram[offset : offset + n_bins])
        for codes, bundle_bins, membership in self._joint:
            joint_histogram = accumulate(
                codes, np.zeros((membership.shape[1], n_slots), complex)
            )
            histogram[bundle_bins] = (
                membership.astype(float) @ joint_histogram.view(float)
            ).view(complex)
        return histogram.T


def take_rows(values: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    """Select ``rows`` along the last axis, skipping the bounds checks that are half the cost of regular indexing."""
    return (
        values[..., rows]
        if isinstance(rows, slice)
        else values.take(rows, axis=-1, mode="wrap")
    )


def _bundle_features(
    bins: np.ndarray, bin_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, list[int], np.ndarray]]:
    """Yield feature bundles as tuples of (code per row, feature indices, bin combination per code)."""
    max_cells = bins.shape[1] // _ROWS_PER_JOINT_CELL
    empty_bundle = np.zeros(bins.shape[1], np.intp), [], np.zeros((1, 0), np.intp)

    def add_feature(
        bundle: tuple, feature: int
    ) -> tuple[np.ndarray, list[int], np.ndarray]:
        codes, features, combinations = bundle
        pair_codes = codes * bin_counts[feature] + bins[feature]
        is_present = np.bincount(pair_codes) > 0
        prev_codes, feature_bins = np.divmod(
            np.flatnonzero(is_present), bin_counts[feature]
        )
        dense_codes = (np.cumsum(is_present) - 1).take(pair_codes, mode="wrap")
        return (
            dense_codes,
            [*features, feature],
            np.column_stack([combinations[prev_codes], feature_bins]),
        )

    bundle = empty_bundle
    for feature in np.argsort(
        [-np.bincount(feature_bins[::16]).max() for feature_bins in bins]
    ):
        extended = add_feature(bundle, feature)
        if bundle is not empty_bundle and len(extended[2]) > max_cells:
            yield bundle
            extended = add_feature(empty_bundle, feature)
        bundle = extended
    yield bundle
