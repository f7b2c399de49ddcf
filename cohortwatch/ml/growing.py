"""Level-wise random forest training on Spark. All trees grow together, each bootstrapped from the full dataset.

Rows are binned once and stored in blocks. At each level, a task builds (node, feature, bin) histograms for one block
and a group of trees. The histograms are shuffled by tree and summed, and only the best splits are collected.
Without feature subsampling, large siblings use histogram subtraction: only the smaller sibling's histogram is built,
and the other is derived by subtracting it from the parent's.
Histograms hold integers and sampling depends on row content, so partitioning never affects the resulting trees.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortwatch.ml.examples import TARGET
from cohortwatch.ml.histograms import FeatureBundles, Histograms, CountSumPacking
from cohortwatch.ml.preparation import FEATURES_COLUMN
from cohortwatch.ml.trees import LEAF_CUT, Bins, LeafFinder, Tree, take_unchecked
from cohortwatch.runtime import get_shared_dir

# A block uses one byte per row per feature. Each block emits its own histograms, so larger blocks shuffle less data.
ROWS_PER_BLOCK = 2_000_000
MAX_TASKS_PER_BLOCK = 16

_TASKS_PER_CORE = 3
_ROWS_IN_CACHE = 56_000
_CELLS_IN_CACHE = 65_536
_MAX_TREES_PER_GROUP = 8
_ROWS_PER_BUNDLED_CELL = 4
_SORTING_LEVELS = (3, 8)
_BYTES_PER_CELL = 16
# Histogram subtraction is only worthwhile while a block has at least this many rows per parent histogram cell.
_ROWS_PER_SUBTRACTED_CELL = 2

# Lookup table from 16 random bits to a row's bootstrap count, which follows a Poisson distribution with mean 1.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class SplitRules(NamedTuple):
    """Node splitting parameters. The target is 0 or 1 if ``class_weights`` is set, otherwise a non-negative integer.

    The best split maximises the reduction in weighted squared error, equivalent to Gini impurity for two classes.
    """

    bins: Bins
    inputs_per_node: int
    min_rows_per_leaf: int
    seed: int
    class_weights: tuple[float, float] | None

    @property
    def takes_all_inputs(self) -> bool:
        """Whether every node considers all features (no feature subsampling)."""
        return self.inputs_per_node == len(self.bins.sizes)


class TreeState(NamedTuple):
    """A partially trained tree, its open (still splittable) leaves and the cumulative gain per feature.

    ``smaller`` holds the leaf with fewer rows from each sibling pair that has an open leaf; initially, the root.
    """

    number: int
    tree: Tree
    open: np.ndarray
    gains: dict[int, float]
    smaller: np.ndarray = np.zeros(1, np.int32)


class _Splits(NamedTuple):
    """The splits chosen for one tree level. ``values`` and ``stay_open`` have two entries per node, one per child."""

    nodes: np.ndarray
    inputs: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    stay_open: np.ndarray
    first_value: float
    is_right_smaller: np.ndarray

    @property
    def has_open_child(self) -> np.ndarray:
        """A boolean mask of the nodes with at least one child that may still split."""
        return self.stay_open[::2] | self.stay_open[1::2]


def grow_trees(
    examples_df: DataFrame,
    row_count: int,
    rules: SplitRules,
    trees: int,
    depth: int,
    pass_bytes: int,
) -> list[TreeState]:
    """Train trees on compact feature vectors and targets, with up to about ``pass_bytes`` of histograms per task."""
    sc = examples_df.sparkSession.sparkContext
    blocks = _build_binned_blocks(examples_df, row_count, rules.bins)
    root = Tree(*np.array([[0], [LEAF_CUT], [0]], np.int32), np.zeros(1), 0)
    states = [
        TreeState(tree_id, root, np.zeros(1, np.int32), {}) for tree_id in range(trees)
    ]
    max_parents = (
        row_count
        / blocks.getNumPartitions()
        / rules.bins.sizes.sum()
        / _ROWS_PER_SUBTRACTED_CELL
    )
    current_blocks = blocks
    parent_rdd = sc.emptyRDD()
    use_subtraction = rules.takes_all_inputs
    for level in range(max(depth, 1)):
        active_states = [state for state in states if len(state.open)]
        if not active_states:
            break
        if level in _SORTING_LEVELS:
            # Sort for CPU cache locality: rows that share a leaf in one tree touch fewer histogram cells in all trees.
            current_blocks.unpersist()
            current_blocks = blocks.map(
                partial(_sorted_by_leaf, tree=active_states[0].tree, bins=rules.bins)
            )
            current_blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        if use_subtraction:
            num_open_leaves = sum(len(state.open) for state in active_states)
            use_subtraction = (
                level + 1 < depth
                and num_open_leaves <= max_parents * len(active_states)
            )
            level_splits, parent_rdd = _subtract_level(
                current_blocks,
                parent_rdd,
                active_states,
                rules,
                pass_bytes,
                use_subtraction,
            )
        else:
            level_splits = _split_level(
                current_blocks, active_states, rules, pass_bytes
            )
        for tree_id, splits in level_splits:
            states[tree_id] = _apply_splits(states[tree_id], splits, depth)
    current_blocks.unpersist()
    parent_rdd.unpersist()
    return states


def _build_binned_blocks(examples_df: DataFrame, row_count: int, bins: Bins) -> RDD:
    """Bin the examples and repartition them into checkpointed blocks, one record array per partition."""
    target_dtype = (
        np.uint8 if dict(examples_df.dtypes)[TARGET] == "tinyint" else np.int64
    )
    record_dtype = np.dtype(
        [
            ("draw", np.uint32),
            ("target", target_dtype),
            ("codes", bins.code_type, (bins.columns,)),
        ]
    )

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), record_dtype)
            records["draw"], records["target"] = (
                batch["draw"].to_numpy(),
                batch[TARGET].to_numpy(),
            )
            records["codes"] = bins.codes(batch[FEATURES_COLUMN])
            yield pa.record_batch({"records": [records.tobytes()]})

    def deserialise_block(rows: Iterable[Row]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(row.records for row in rows), record_dtype)]

    get_shared_dir(examples_df.sparkSession)
    hashed_df = examples_df.select(
        F.xxhash64(*examples_df.columns).alias("draw"), TARGET, FEATURES_COLUMN
    )
    serialised_df = hashed_df.mapInArrow(
        serialise_batches, "records binary"
    ).repartition(math.ceil(row_count / ROWS_PER_BLOCK))
    blocks = serialised_df.rdd.mapPartitions(deserialise_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks.checkpoint()
    blocks.count()
    return blocks


def _split_level(
    blocks: RDD, saplings: Sequence[TreeState], rules: SplitRules, pass_bytes: int
) -> list[tuple[int, _Splits]]:
    """Find the best split for every open leaf of the given trees in one pass over all blocks."""
    stripped_states = list(map(_strip_values_and_gains, saplings))
    num_groups = min(
        blocks.context.defaultParallelism, MAX_TASKS_PER_BLOCK, len(stripped_states)
    )
    groups = [
        blocks.context.broadcast(stripped_states[index::num_groups])
        for index in range(num_groups)
    ]
    num_cells = (
        sum(len(state.open) for state in stripped_states)
        * rules.inputs_per_node
        * rules.bins.sizes.mean()
    )
    # Spread a group across several reducers if its histograms are too large for one task.
    reducers_per_group = math.ceil(
        min(num_cells * _BYTES_PER_CELL / pass_bytes, len(stripped_states)) / num_groups
    )
    partition_by_tree = {
        state.number: index % (reducers_per_group * num_groups)
        for index, state in enumerate(stripped_states)
    }
    num_slices = _tasks_per_block(blocks, num_groups)
    block_tasks = blocks.cartesian(
        blocks.context.parallelize(range(num_slices), num_slices)
    )
    histograms_rdd = block_tasks.flatMap(
        lambda task: _tally(
            task[0],
            [state for group in groups[task[1] :: num_slices] for state in group.value],
            rules,
        )
    )
    splits_rdd = histograms_rdd.partitionBy(
        reducers_per_group * num_groups, partition_by_tree.get
    ).mapPartitionsWithIndex(
        lambda index, records: _aggregate_and_find_splits(
            records,
            groups[index % num_groups].value[index // num_groups :: reducers_per_group],
            rules,
        )
    )
    splits = splits_rdd.collect()
    splits_rdd.cleanShuffleDependencies()
    for group in groups:
        group.destroy()
    return splits


def _subtract_level(
    blocks: RDD,
    above: RDD,
    saplings: Sequence[TreeState],
    rules: SplitRules,
    pass_bytes: int,
    goes_on: bool,
) -> tuple[list[tuple[int, _Splits]], RDD]:
    """Find splits like ``_split_level``, using histogram subtraction.

    Only the smaller siblings' histograms are built; the parent histograms come from ``above``. Also returns the RDD
    to pass as ``above`` at the next level, which contains histograms only if subtraction continues (``goes_on``).
    """
    sc = blocks.context
    states_bc = sc.broadcast(list(map(_strip_values_and_gains, saplings)))
    num_groups = min(sc.defaultParallelism, MAX_TASKS_PER_BLOCK, len(saplings))
    num_slices = _tasks_per_block(blocks, num_groups)
    histograms_rdd = blocks.cartesian(
        sc.parallelize(range(num_slices), num_slices)
    ).flatMap(
        lambda task: _tally(
            task[0],
            [
                state._replace(open=state.smaller)
                for state in states_bc.value[task[1] :: num_slices]
            ],
            rules,
        )
    )
    num_cells = sum(len(state.smaller) for state in saplings) * rules.bins.sizes.sum()
    num_reducers = min(
        math.ceil(num_cells * _BYTES_PER_CELL / pass_bytes / num_groups) * num_groups,
        len(saplings),
    )
    partition_by_tree = {
        state.number: index % num_reducers for index, state in enumerate(saplings)
    }
    parent_rdd = above.filter(lambda record: record[0] in partition_by_tree).map(
        lambda record: (record[0], (True, record[2]))
    )
    splits_rdd = (
        histograms_rdd.mapValues(lambda tally: (False, tally))
        .union(parent_rdd)
        .partitionBy(num_reducers, partition_by_tree.get)
        .mapPartitions(
            lambda records: _subtract_and_find_splits(
                records, states_bc.value, rules, goes_on
            )
        )
        .persist(StorageLevel.DISK_ONLY)
    )
    splits = splits_rdd.map(lambda record: record[:2]).collect()
    splits_rdd.cleanShuffleDependencies()
    above.unpersist()
    # Unpersist rather than destroy: the broadcast is needed to recompute histograms if an executor is lost.
    states_bc.unpersist()
    return splits, splits_rdd


def _strip_values_and_gains(sapling: TreeState) -> TreeState:
    return sapling._replace(tree=sapling.tree._replace(value=None), gains=None)


def _tasks_per_block(blocks: RDD, num_groups: int) -> int:
    """Return the fewest tasks per block that balance load across cores, since each task repeats the block setup."""
    num_cores = blocks.context.defaultParallelism
    num_partitions = blocks.getNumPartitions()
    for count in range(1, num_groups):
        total_tasks = count * num_partitions
        if num_groups % count == 0 and (
            total_tasks % num_cores == 0 or total_tasks >= _TASKS_PER_CORE * num_cores
        ):
            return count
    return num_groups


def _get_histogram_layout(
    sapling: TreeState, rules: SplitRules
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the candidate features (one column per open leaf), their bin offsets and the histogram length."""
    sizes = rules.bins.sizes
    num_leaves = len(sapling.open)
    rng = np.random.default_rng([rules.seed, sapling.number, sapling.tree.depth + 1])
    features = np.empty((rules.inputs_per_node, num_leaves), np.intp)
    # Floyd's algorithm for sampling without replacement. If all features are selected, they stay in order.
    for slot, max_index in enumerate(range(len(sizes) - len(features), len(sizes))):
        sampled = rng.integers(max_index + 1, size=num_leaves)
        features[slot] = np.where(
            (features[:slot] == sampled).any(axis=0), max_index, sampled
        )
    ends = sizes[features].cumsum().reshape(features.shape)
    return features, ends - sizes[features], int(ends[-1, -1])


def _tally(
    block: np.ndarray, saplings: Sequence[TreeState], rules: SplitRules
) -> Iterator[tuple[int, tuple]]:
    """Yield each tree's sparse histogram of the block's sampled rows: non-empty cell bitmap, counts and target sums."""
    bins = rules.bins
    is_classification = rules.class_weights is not None
    num_leaves = max(len(state.open) for state in saplings) + 1
    leaf_finder = LeafFinder(bins, [state.tree for state in saplings])
    bundles = _select_feature_bundles(len(block), num_leaves, rules)
    packing = CountSumPacking.of(
        len(block) * int(_TIMES_DRAWN.max()), is_wide=not is_classification
    )
    chunks = []
    for chunk in _chunk_block(block):
        codes = _get_bin_codes(chunk)
        packed_stats = packing.pack(chunk["target"])
        chunks.append(
            (
                chunk["draw"].copy(),
                packed_stats,
                codes,
                leaf_finder.answers(codes),
                bundles.combinations(codes),
            )
        )
    in_bag_threshold = int(np.searchsorted(_TIMES_DRAWN, 1)) << 16
    skip_siblings = rules.takes_all_inputs

    def init_accumulator(sapling: TreeState) -> tuple:
        histograms = Histograms(
            bundles, _get_histogram_layout(sapling, rules)[0], packing.dtype
        )
        slots = np.full(len(sapling.tree.left), len(sapling.open))
        slots[sapling.open] = histograms.places
        hash_keys = np.random.default_rng([rules.seed, sapling.number]).integers(
            2**32, size=2, dtype=np.uint32
        )
        return histograms, leaf_finder.through(sapling.tree, slots), *hash_keys

    # Batch trees with small histograms so they reuse each chunk while it is in the CPU cache.
    num_cells = num_leaves * max(bundles.stride, int(bins.sizes.max()))
    for tree_batch in batched(
        saplings, min(max(_CELLS_IN_CACHE // num_cells, 1), _MAX_TREES_PER_GROUP)
    ):
        accumulators = list(map(init_accumulator, tree_batch))
        for row_hashes, packed_stats, codes, decisions, combinations in chunks:
            for histograms, find_slots, xor_mask, multiplier in accumulators:
                random_bits = (row_hashes ^ xor_mask) * (multiplier | 1)
                row_indices = np.flatnonzero(random_bits >= in_bag_threshold)
                slots = find_slots(decisions, codes, row_indices)
                if skip_siblings:
                    active_indices = np.flatnonzero(slots < len(histograms.places))
                    row_indices, slots = take_unchecked(
                        row_indices, active_indices
                    ), take_unchecked(slots, active_indices)
                stats = take_unchecked(packed_stats, row_indices)
                stats *= take_unchecked(
                    _TIMES_DRAWN, take_unchecked(random_bits, row_indices) >> 16
                )
                histograms.add(codes, combinations, row_indices, slots, stats)
        for state, (histograms, *_) in zip(tree_batch, accumulators):
            totals = histograms.sums()
            is_nonempty = totals.real > 0
            stats = packing.unpack(take_unchecked(totals, np.flatnonzero(is_nonempty)))
            yield state.number, (np.packbits(is_nonempty), *map(_downcast, stats))


def _chunk_block(block: np.ndarray) -> list[np.ndarray]:
    return [
        block[start : start + _ROWS_IN_CACHE]
        for start in range(0, len(block), _ROWS_IN_CACHE)
    ]


def _get_bin_codes(chunk: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(chunk["codes"])


def _select_feature_bundles(
    rows: int, num_leaves: int, rules: SplitRules
) -> FeatureBundles:
    """Bundle the columns aggregated for every leaf: all if all are needed, else only low-cardinality categoricals."""
    bins = rules.bins
    max_cells = rows // num_leaves // _ROWS_PER_BUNDLED_CELL
    if rules.takes_all_inputs:
        return FeatureBundles(bins, range(bins.columns), max_cells)
    categorical_cols = range(len(bins.cuts), bins.columns) if bins.dense else []
    return FeatureBundles(
        bins,
        categorical_cols,
        min(max_cells, max(_ROWS_IN_CACHE // num_leaves // 4, bins.sizes.max())),
    )


def _sorted_by_leaf(block: np.ndarray, tree: Tree, bins: Bins) -> np.ndarray:
    leaf_finder = LeafFinder(bins, [tree])
    leaf_ids = [np.zeros(0, np.uint8)]
    find_leaves = leaf_finder.through(
        tree, np.arange(len(tree.left), dtype=np.min_scalar_type(len(tree.left)))
    )
    for chunk in _chunk_block(block):
        codes = _get_bin_codes(chunk)
        leaf_ids.append(
            find_leaves(leaf_finder.answers(codes), codes, np.arange(len(chunk)))
        )
    return take_unchecked(block, np.argsort(np.concatenate(leaf_ids), kind="stable"))


def _downcast(amounts: np.ndarray) -> np.ndarray:
    return amounts.astype(np.min_scalar_type(amounts.max(initial=0)))


def _aggregate_and_find_splits(
    histograms: Iterable[tuple[int, tuple]],
    saplings: Sequence[TreeState],
    rules: SplitRules,
) -> Iterator[tuple[int, _Splits]]:
    totals = {
        state.number: np.zeros((2, _get_histogram_layout(state, rules)[2]), np.int64)
        for state in saplings
    }
    for tree_id, histogram in histograms:
        _accumulate_histogram(totals[tree_id], histogram)
    for state in saplings:
        yield state.number, _choose(state, totals.pop(state.number), rules)


def _accumulate_histogram(totals: np.ndarray, tally: tuple) -> None:
    nonempty_bitmap, *stats = tally
    cells = np.flatnonzero(np.unpackbits(nonempty_bitmap).view(bool))
    for total, values in zip(totals, stats):
        np.add.at(total, cells, values.astype(np.int64))


def _subtract_and_find_splits(
    histograms: Iterable[tuple[int, tuple[bool, tuple]]],
    saplings: Sequence[TreeState],
    rules: SplitRules,
    goes_on: bool,
) -> Iterator[tuple[int, _Splits, tuple | None]]:
    """Yield each tree's splits and next-level parent histogram, given its parent and smaller-sibling histograms."""
    sizes = rules.bins.sizes
    states_by_id = {state.number: state for state in saplings}
    totals, parent_histograms = {}, {}
    for tree_id, (is_parent, histogram) in histograms:
        if is_parent:
            parent_histograms[tree_id] = histogram
            continue
        if tree_id not in totals:
            totals[tree_id] = np.zeros(
                (2, len(states_by_id[tree_id].smaller) * sizes.sum()), np.int64
            )
        _accumulate_histogram(totals[tree_id], histogram)
    for tree_id in list(totals):
        state = states_by_id[tree_id]
        get_totals = _build_sibling_histogram_lookup(
            state, totals.pop(tree_id), parent_histograms.pop(tree_id, None), sizes
        )
        splits = _choose(state, get_totals(state.open), rules)
        next_parent_histogram = None
        if goes_on:
            parent_totals = get_totals(splits.nodes[splits.has_open_child])
            nonempty_cells = np.flatnonzero(parent_totals[0] > 0)
            next_parent_histogram = np.packbits(parent_totals[0] > 0), *[
                _downcast(take_unchecked(values, nonempty_cells))
                for values in parent_totals
            ]
        yield tree_id, splits, next_parent_histogram


def _build_sibling_histogram_lookup(
    sapling: TreeState,
    smaller_totals: np.ndarray,
    parents: tuple | None,
    sizes: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping leaves to histograms, deriving each larger sibling's by subtraction from its parent."""
    num_pairs = len(sapling.smaller)
    row_by_node = np.zeros(len(sapling.tree.left), np.intp)
    larger_totals = -smaller_totals
    row_by_node[sapling.smaller] = np.arange(num_pairs)
    if sapling.tree.depth:
        _accumulate_histogram(larger_totals, parents)
        # Left children have odd node indices.
        row_by_node[sapling.smaller + np.where(sapling.smaller % 2, 1, -1)] = np.arange(
            num_pairs, 2 * num_pairs
        )
    by_feature = zip(
        *[
            np.split(totals, sizes.cumsum()[:-1] * num_pairs, axis=1)
            for totals in (smaller_totals, larger_totals)
        ]
    )
    tables = [
        np.concatenate(pair, axis=1).reshape(2, 2 * num_pairs, -1)
        for pair in by_feature
    ]
    return lambda nodes: np.concatenate(
        [table.take(row_by_node[nodes], axis=1).reshape(2, -1) for table in tables],
        axis=1,
    )


def _choose(sapling: TreeState, totals: np.ndarray, rules: SplitRules) -> _Splits:
    """Find the best valid split, if any, for each open leaf from the per-cell counts and target sums."""
    features, offsets, length = _get_histogram_layout(sapling, rules)
    cells = np.flatnonzero(totals[0] > 0)
    weight_and_mean = partial(_node_weight_and_mean, class_weights=rules.class_weights)
    bounds = np.searchsorted(cells, np.append(offsets, length))
    prefix_sums = np.zeros((2, len(cells) + 1), np.int64)
    np.cumsum(totals.take(cells, axis=1), axis=1, out=prefix_sums[:, 1:])
    # The prefix sums may overflow, but their differences within one feature are still exact.
    left = prefix_sums[:, 1:] - prefix_sums[:, bounds[:-1]].repeat(
        np.diff(bounds), axis=1
    )
    right = (
        prefix_sums[:, bounds[1:]].repeat(np.diff(bounds), axis=1) - prefix_sums[:, 1:]
    )
    (left_weight, left_mean), (right_weight, right_mean) = weight_and_mean(
        left
    ), weight_and_mean(right)
    mean_diff = np.abs(left_mean - right_mean)
    is_valid = (np.minimum(left[0], right[0]) >= max(rules.min_rows_per_leaf, 1)) & (
        mean_diff > 1e-14 * left_mean
    )
    gains = (
        left_weight
        * right_weight
        / (left_weight + right_weight)
        * mean_diff**2
        * is_valid
    )

    candidates = np.arange(features.size).repeat(np.diff(bounds))
    leaves = np.tile(np.arange(len(sapling.open)), len(features)).take(candidates)
    max_gains = np.zeros(len(sapling.open))
    np.maximum.at(max_gains, leaves, gains)
    best = np.flatnonzero(is_valid & (gains == max_gains.take(leaves)))
    best = best[np.unique(leaves[best], return_index=True)[1]]
    counts, sums = child_stats = np.stack(
        [left[:, best], right[:, best]], axis=2
    ).reshape(2, -1)
    is_pure = (sums == 0) | ((sums == counts) & (rules.class_weights is not None))
    return _Splits(
        nodes=sapling.open[leaves[best]],
        inputs=features.ravel()[candidates[best]].astype(np.int32),
        cuts=(cells[best] - offsets.ravel()[candidates[best]]).astype(np.int32),
        gains=gains[best],
        values=weight_and_mean(child_stats)[1],
        stay_open=(counts >= 2 * rules.min_rows_per_leaf) & ~is_pure,
        first_value=(
            float(weight_and_mean(prefix_sums[:, bounds[1]])[1])
            if len(cells)
            else math.nan
        ),
        is_right_smaller=counts[1::2] < counts[::2],
    )


def _node_weight_and_mean(
    tally: np.ndarray, class_weights: tuple[float, float] | None
) -> tuple[np.ndarray, np.ndarray]:
    weight, target_sum = tally.astype(float)
    if class_weights:
        negative_weight = class_weights[0] * (weight - target_sum)
        target_sum = class_weights[1] * target_sum
        weight = negative_weight + target_sum
    return weight, target_sum / np.maximum(weight, 1e-300)


def _apply_splits(sapling: TreeState, splits: _Splits, max_depth: int) -> TreeState:
    """Return the updated tree state, with two child leaves added to each split node."""
    tree = (
        sapling.tree
        if sapling.tree.depth
        else sapling.tree._replace(value=np.array([splits.first_value]))
    )
    if not (len(splits.nodes) and max_depth):
        return sapling._replace(tree=tree, open=sapling.open[:0])
    child_ids = np.arange(
        len(tree.left), len(tree.left) + len(splits.values), dtype=np.int32
    )
    leaves = (
        np.zeros_like(child_ids),
        np.full_like(child_ids, LEAF_CUT),
        child_ids,
        splits.values,
    )
    tree = Tree(*map(np.append, tree, leaves), tree.depth + 1)
    tree.input[splits.nodes], tree.cut[splits.nodes], tree.left[splits.nodes] = (
        splits.inputs,
        splits.cuts,
        child_ids[::2],
    )
    level_gains = np.bincount(splits.inputs, splits.gains)
    gains = {
        feature: sapling.gains.get(feature, 0.0) + float(level_gains[feature])
        for feature in np.flatnonzero(level_gains).tolist()
    }
    smaller_children = (child_ids[::2] + splits.is_right_smaller)[splits.has_open_child]
    return TreeState(
        sapling.number,
        tree,
        child_ids[splits.stay_open],
        sapling.gains | gains,
        smaller_children,
    )
