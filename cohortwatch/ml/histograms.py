"""Histogram aggregation by leaf, input and bin, laid out to minimize the number of updates per row.

Bundled columns are aggregated together for every leaf, keyed by their combined code, so a single update
covers all the one-hot inputs of several categorical features. Unbundled inputs are aggregated only for the
leaves where they are split candidates.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from cohortwatch.ml.trees import Bins, gather_bin_codes, take_unchecked

# Filtering rows by leaf is only worth the cost when less than this fraction of the leaves remains.
_ROW_FILTER_THRESHOLD = 0.55


class CountSumPacking(NamedTuple):
    """Packs a count and a target sum into one number, so a single addition updates both.

    A double stores 53-bit integers exactly: the count uses the lowest ``count_bits`` and the sum uses the rest. Wide
    targets store only their ``low_bits`` there, with the high bits in the imaginary part of a complex number.
    """

    dtype: type
    count_bits: int
    low_bits: int

    @classmethod
    def of(cls, max_count: int, is_wide: bool) -> Self:
        """Create a packing for counts up to ``max_count``. A large bootstrap sample stays below a quarter of it."""
        count_bits = max_count.bit_length()
        return cls(
            complex if is_wide else float,
            count_bits,
            min(max(55 - 2 * count_bits, 1), 16),
        )

    def pack(self, targets: np.ndarray) -> np.ndarray:
        """Pack each target with a count of 1."""
        targets = targets.astype(np.int64)
        packed = ((targets & (2**self.low_bits - 1)) << self.count_bits | 1).astype(
            self.dtype
        )
        if self.dtype is complex:
            packed.imag = targets >> self.low_bits
        return packed

    def unpack(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack aggregated totals into counts and target sums."""
        real_part = totals.real.astype(np.int64)
        sums = real_part >> self.count_bits
        if self.dtype is complex:
            sums += totals.imag.astype(np.int64) << self.low_bits
        return real_part & (2**self.count_bits - 1), sums


class FeatureBundles:
    """Groups ``columns`` of the compact vector into bundles of at most ``limit`` code combinations."""

    def __init__(self, bins: Bins, columns: Sequence[int], limit: int):
        self.bins = bins
        self.numbers = len(bins.cuts)
        self.sizes = bins.sizes
        self.first_input = np.cumsum(
            [0] + [1] * self.numbers + list(bins.categories)
        ).tolist()
        # Each categorical feature reserves an extra code for unseen categories.
        self.codes = [
            *self.sizes[: self.numbers].tolist(),
            *[count + 1 for count in bins.categories],
        ]
        self.groups: list[list[int]] = []
        for column in sorted(columns, key=lambda column: -self.codes[column]):
            candidates = [
                group
                for group in self.groups
                if math.prod(self._shape([*group, column])) <= limit
            ]
            if candidates:
                candidates[0].append(column)
            else:
                self.groups.append([column])
        self.stride = max(
            (math.prod(self._shape(group)) for group in self.groups), default=0
        )
        spans = [
            self.first_input[column : column + 2]
            for group in self.groups
            for column in group
        ]
        self.inputs = np.array(
            [position for span in spans for position in range(*span)], np.intp
        )

    def combinations(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's combined code for each bundle."""
        combined_codes = np.zeros(
            (len(self.groups), len(codes)), np.min_scalar_type(self.stride)
        )
        for group, group_codes in zip(self.groups, combined_codes):
            for column in group:
                column_codes = codes[:, column].copy()
                if column >= self.numbers:
                    column_codes = (column_codes - self.first_input[column]).clip(
                        0, self.codes[column] - 1
                    )
                group_codes *= self.codes[column]
                group_codes += column_codes.astype(group_codes.dtype)
        return combined_codes

    def by_input(self, sums: np.ndarray) -> np.ndarray:
        """Marginalize (bundle, leaf, combination) sums into each leaf's concatenated histograms of ``inputs``."""
        num_leaves = sums.shape[1]
        histograms = [np.zeros((num_leaves, 0), sums.dtype)]
        for group, group_sums in zip(self.groups, sums):
            shape = self._shape(group)
            joint_hist = group_sums[:, : math.prod(shape)].reshape(num_leaves, *shape)
            for axis, column in enumerate(group, 1):
                hist = np.einsum(joint_hist, range(joint_hist.ndim), [0, axis])
                if column >= self.numbers:
                    active = hist[:, :-1]
                    hist = np.stack(
                        [hist.sum(axis=1, keepdims=True) - active, active], axis=2
                    ).reshape(num_leaves, -1)
                histograms.append(hist)
        return np.concatenate(histograms, axis=1)

    def _shape(self, group: Sequence[int]) -> list[int]:
        return [self.codes[column] for column in group]


class Histograms:
    """Accumulates the histograms of one tree. Each column of ``inputs`` lists one leaf's split candidates.

    Rows identify their leaf by its slot in ``places``; rows in the slot past the last leaf are ignored. Leaves
    with more unbundled inputs come first, which makes it cheap to filter the rows that need another pass.
    """

    def __init__(self, bundles: FeatureBundles, inputs: np.ndarray, dtype: type):
        self.bundles = bundles
        self.inputs = inputs
        self.stride = int(bundles.sizes.max())
        self.is_single = ~np.isin(inputs, bundles.inputs)
        unbundled_counts = self.is_single.sum(axis=0)
        num_slots = inputs.shape[1] + 1
        order = np.argsort(-unbundled_counts, kind="stable")
        self.places = np.argsort(order)
        self.bundled = np.zeros((len(bundles.groups), num_slots, bundles.stride), dtype)
        unbundled_first = np.take_along_axis(
            inputs, np.argsort(~self.is_single, axis=0, kind="stable"), axis=0
        )
        self.turns, column_of = [], bundles.bins.column_of
        for pass_idx in range(unbundled_counts.max()):
            num_active = np.count_nonzero(unbundled_counts > pass_idx)
            num_slots = (
                num_active
                if num_active < _ROW_FILTER_THRESHOLD * min(num_slots, len(order))
                else num_slots
            )
            pass_inputs = np.append(
                unbundled_first[pass_idx, order[:num_active]],
                np.zeros(num_slots - num_active, np.intp),
            )
            self.turns.append(
                (
                    pass_inputs,
                    column_of[pass_inputs],
                    np.zeros(num_slots * self.stride, dtype),
                )
            )

    def add(
        self,
        codes: np.ndarray,
        combined_codes: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Accumulate ``weights`` for the selected ``rows`` of a batch, whose leaves are given by ``slots``."""
        num_slots = len(self.places) + 1
        row_offsets = None
        leaf_offsets = slots * self.bundles.stride if len(combined_codes) else None
        for sums, group_codes in zip(self.bundled, combined_codes):
            _scatter_add(
                sums.ravel(), leaf_offsets, take_unchecked(group_codes, rows), weights
            )
        for inputs, columns, sums in self.turns:
            if len(inputs) < num_slots:
                num_slots, row_offsets = len(inputs), None
                active = np.flatnonzero(slots < num_slots)
                rows = take_unchecked(rows, active)
                slots = take_unchecked(slots, active)
                weights = take_unchecked(weights, active)
            if row_offsets is None:
                leaf_offsets = slots * self.stride
                row_offsets = rows * codes.shape[1]
            bin_codes = gather_bin_codes(codes, row_offsets, columns, slots)
            if not self.bundles.bins.dense:
                positions = take_unchecked(inputs, slots)
                bin_codes = np.where(
                    positions < self.bundles.numbers, bin_codes, bin_codes == positions
                )
            _scatter_add(sums, leaf_offsets, bin_codes, weights)

    def sums(self) -> np.ndarray:
        """Return the histograms of all ``inputs``, concatenated into a flat array."""
        bundles = self.bundles
        sizes = self.bundles.sizes[self.inputs].ravel()
        bundled = bundles.by_input(self.bundled[:, :-1])
        buffers = [bundled.ravel(), *[sums for *_, sums in self.turns]]
        bin_offsets = np.zeros(len(bundles.sizes), np.intp)
        bin_offsets[bundles.inputs] = (
            bundles.sizes[bundles.inputs].cumsum() - bundles.sizes[bundles.inputs]
        )
        buffer_offsets = np.cumsum([0, *map(len, buffers)])
        offsets = np.where(
            self.is_single,
            buffer_offsets[self.is_single.cumsum(axis=0)] + self.places * self.stride,
            bin_offsets[self.inputs] + self.places * bundled.shape[1],
        )
        flat_indices = (offsets.ravel() - (sizes.cumsum() - sizes)).repeat(sizes)
        flat_indices += np.arange(len(flat_indices))
        return take_unchecked(
            np.concatenate(buffers) if self.turns else buffers[0], flat_indices
        )


def _scatter_add(
    sums: np.ndarray, offsets: np.ndarray, codes: np.ndarray, weights: np.ndarray
) -> None:
    flat_indices = codes.astype(np.intp)
    flat_indices += offsets
    # np.bincount is faster per row, but only accepts real weights and allocates a new array on every call.
    if sums.dtype == float and len(sums) < len(flat_indices):
        sums += np.bincount(flat_indices, weights, len(sums))
    else:
        np.add.at(sums, flat_indices, weights)
