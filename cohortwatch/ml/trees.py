"""Feature binning, decision trees over binned inputs, and vectorized tree traversal."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.ml.preparation import FEATURES_COLUMN, Encoder
from cohortwatch.operators.ranking import running_totals
from cohortwatch.runtime import checkpoint

# Sentinel threshold for leaf nodes: no bin index exceeds it.
LEAF_CUT = 2**31 - 1

# The cost of bitwise traversal doubles with each level, and a path index must fit in a byte.
MAX_BITWISE_LEVELS = 7
# Each split condition uses one bit of memory per row.
MAX_QUESTIONS = 1024

_SPLIT_CONDITIONS_IN_CACHE = 8


class Bins(NamedTuple):
    """The cut points of each numeric feature and the number of one-hot inputs of each categorical feature."""

    cuts: Sequence[Sequence[float]]
    categories: Sequence[int]
    dense: bool

    @classmethod
    def of(cls, encoder: Encoder, cuts: Sequence[Sequence[float]]) -> Self:
        """Create bins for the encoder's inputs from the cut points of its numeric features."""
        return cls(
            cuts, [len(span) for span in encoder.categorical.values()], encoder.is_dense
        )

    @classmethod
    def fit(cls, encoder: Encoder, compact_df: DataFrame, bins: int) -> Self:
        """Fit roughly equal-frequency bins per numeric feature, or one per distinct value if at most ``bins`` exist."""
        long_df = compact_df.select(
            F.posexplode(F.slice(FEATURES_COLUMN, 1, len(encoder.numeric))).alias(
                "input", "value"
            )
        )
        counts = long_df.groupBy("input", "value").agg(
            F.count("*").alias("n"), F.lit(1).alias("values")
        )
        ranked_df = running_totals(
            checkpoint(counts), ["input"], ["value"], ["n", "values"]
        )
        bin_index = F.expr(
            f"if(values_total <= {bins}, values_before, {bins} * (2 * n_before + n) div (2 * n_total))"
        )
        bin_ranges = sorted(
            ranked_df.groupBy("input", bin_index)
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
        cuts = [[] for _ in encoder.numeric]
        for (position, _, _, left_max), (next_position, _, right_min, _) in zip(
            bin_ranges, bin_ranges[1:]
        ):
            if position == next_position:
                midpoint = left_max / 2 + right_min / 2
                cuts[position].append(
                    midpoint if left_max <= midpoint < right_min else left_max
                )
        return cls.of(encoder, cuts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each input."""
        return np.array(
            [len(cuts) + 1 for cuts in self.cuts] + [2] * sum(self.categories)
        )

    @property
    def columns(self) -> int:
        """The length of a compact vector."""
        return len(self.cuts) + len(self.categories)

    @property
    def column_of(self) -> np.ndarray:
        """The column index of each input in a compact vector."""
        return np.repeat(
            np.arange(self.columns), [1] * len(self.cuts) + list(self.categories)
        )

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin index and input position."""
        return np.min_scalar_type(max(self.sizes.max() - 1, len(self.sizes)))

    def codes(self, compact_vectors: pa.Array) -> np.ndarray:
        """Convert compact vectors to a matrix, replacing each numeric value with its bin index."""
        values = compact_vectors.flatten().to_numpy().reshape(-1, self.columns).T
        binned = [
            np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, values)
        ]
        return np.stack(
            [*binned, *values[len(binned) :]],
            axis=1,
            dtype=self.code_type,
            casting="unsafe",
        )


class Tree(NamedTuple):
    """A tree stored as node arrays. A row goes to ``left`` if its ``input`` bin is at most ``cut``, else ``left + 1``.

    Leaves point to themselves. ``value`` is the weighted mean target of a node's training rows.
    """

    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def top(self, levels: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each path's split condition at each of the top ``levels``, and the node where each path ends.

        A condition packs the input and cut into one integer. Bit k of a path index is set if it goes right at level k.
        """
        nodes, conditions = np.zeros(1, np.intp), []
        for _ in range(min(levels, self.depth)):
            cuts, left = self.cut[nodes], self.left[nodes]
            conditions.append((self.input[nodes].astype(np.int64) << 31) + cuts)
            nodes = np.concatenate([left, left + (cuts != LEAF_CUT)], dtype=np.intp)
        return conditions, nodes


class LeafFinder:
    """Routes rows to their leaves in a tree ensemble.

    Trees share a small set of split conditions near their roots. Each is evaluated once per batch into a bitmask,
    so those levels are traversed 64 rows at a time. At deeper levels, each row looks up its current node's input.
    """

    def __init__(self, bins: Bins, trees: Sequence[Tree]):
        self.bins, self.column_of = bins, bins.column_of
        top_splits = [tree.top(MAX_BITWISE_LEVELS)[0] for tree in trees]
        self.levels = 0
        self.questions = np.zeros(0, np.int64)
        for level in range(MAX_BITWISE_LEVELS):
            conditions = np.unique(
                np.concatenate(
                    [
                        self.questions,
                        *[
                            splits[level]
                            for splits in top_splits
                            if level < len(splits)
                        ],
                    ]
                )
            )
            if len(conditions) > MAX_QUESTIONS:
                break
            self.levels = level + 1
            self.questions = conditions

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Evaluate each split condition into a bitmask with one bit per row, set if the row goes right."""
        columns = np.ascontiguousarray(codes.T)
        inputs = self.questions >> 31
        cuts = np.minimum(self.questions & LEAF_CUT, np.iinfo(codes.dtype).max).astype(
            codes.dtype
        )
        split_masks = np.zeros((len(inputs), math.ceil(len(codes) / 64) * 8), np.uint8)
        positions, starts = np.unique(inputs, return_index=True)
        for position, start, stop in zip(
            positions.tolist(), starts, [*starts[1:], len(inputs)]
        ):
            bin_codes = columns[self.column_of[position]]
            if position >= len(self.bins.cuts):
                bin_codes = (bin_codes == position).view(np.uint8)
            for chunk_start in range(start, stop, _SPLIT_CONDITIONS_IN_CACHE):
                chunk = slice(
                    chunk_start, min(chunk_start + _SPLIT_CONDITIONS_IN_CACHE, stop)
                )
                split_masks[chunk, : math.ceil(len(codes) / 8)] = np.packbits(
                    bin_codes > cuts[chunk, None], axis=1
                )
        return split_masks.view(np.uint64)

    def through(
        self, tree: Tree, labels: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Build a function that maps a batch's split masks, codes and row indices to those rows' leaf ``labels``."""
        conditions, end_nodes = tree.top(self.levels)
        mask_indices = [
            np.searchsorted(self.questions, level_conditions)
            for level_conditions in conditions
        ]
        if len(mask_indices) == tree.depth:
            path_labels = labels[end_nodes]
            return lambda split_masks, _, rows: take_unchecked(
                path_labels,
                take_unchecked(_compute_path_indices(split_masks, mask_indices), rows),
            )
        columns = self.column_of[tree.input]
        max_code = np.iinfo(self.bins.code_type).max
        # Codes wrap on overflow, so shifting a node's category to the maximum code turns equality into a threshold test.
        is_categorical = (tree.input >= len(self.bins.cuts)) & (tree.cut != LEAF_CUT)
        shifts = np.where(
            is_categorical, max_code - tree.input.astype(np.int64), 0
        ).astype(self.bins.code_type)
        cuts = np.where(is_categorical, max_code - 1, tree.cut.astype(np.int64))
        cuts[tree.cut == LEAF_CUT] = max_code
        # Adding a code above the cut carries into the upper bits, incrementing the left child index to the right child.
        transitions = (tree.left.astype(np.int64) << 32) + (2**32 - 1 - cuts)

        def route_rows(
            split_masks: np.ndarray, codes: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            nodes = take_unchecked(
                end_nodes,
                take_unchecked(_compute_path_indices(split_masks, mask_indices), rows),
            )
            row_offsets = rows * codes.shape[1]
            for _ in range(len(mask_indices), tree.depth):
                bin_codes = gather_bin_codes(codes, row_offsets, columns, nodes)
                if self.bins.categories:
                    bin_codes += take_unchecked(shifts, nodes)
                nodes = take_unchecked(transitions, nodes)
                nodes += bin_codes
                nodes >>= 32
            return take_unchecked(labels, nodes)

        return route_rows


def _compute_path_indices(
    split_masks: np.ndarray, mask_indices: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's path index. ``mask_indices`` selects the split mask for each path at each level."""
    path_masks = np.empty((2 ** len(mask_indices), split_masks.shape[1]), np.uint64)
    branch_masks = np.empty_like(path_masks[: len(mask_indices)])
    path_masks[0] = 2**64 - 1
    for indices, branch_mask in zip(mask_indices, branch_masks):
        left = path_masks[: len(indices)]
        right = path_masks[len(indices) : 2 * len(indices)]
        split_masks.take(indices, axis=0, out=right, mode="wrap")
        right &= left
        left ^= right
        np.bitwise_or.reduce(right, out=branch_mask)
    row_bytes = np.unpackbits(branch_masks.view(np.uint8), axis=1).view(np.uint64)
    row_bytes <<= np.arange(len(mask_indices), dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(row_bytes).view(np.uint8)


def gather_bin_codes(
    codes: np.ndarray, row_offsets: np.ndarray, columns: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Gather each row's code from its node's column. ``row_offsets`` index into the flattened ``codes``."""
    flat_indices = take_unchecked(columns, nodes)
    flat_indices += row_offsets
    return take_unchecked(codes, flat_indices)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, skipping bounds validation for speed. The indices must be in range."""
    return values.take(indices, mode="wrap")
