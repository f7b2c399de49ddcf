"""Tests for per-task histogram building on synthetic blocks of binned rows, checked against a loop-based reference."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest

from cohortwatch.ml import growing, trees
from cohortwatch.ml.growing import SplitRules, TreeState
from cohortwatch.ml.trees import LEAF_CUT, Bins, Tree

CUTS = [range(size - 1) for size in (1, 2, 3, 7, 20, 30)]
RULES = {
    "classes": SplitRules(Bins(CUTS, [5, 9, 8, 10], True), 7, 2, 42, (0.8, 1.3)),
    "long vocabulary": SplitRules(
        Bins([*CUTS, range(299)], [3, 280], False), 90, 2, 42, (0.8, 1.3)
    ),
    "regression": SplitRules(Bins(CUTS, [], True), len(CUTS), 1, 42, None),
}


def make_block(rules, num_rows):
    bins, rng = rules.bins, np.random.default_rng(0)
    block = np.empty(
        num_rows,
        [
            ("draw", np.uint32),
            ("target", np.int64),
            ("codes", bins.code_type, (bins.columns,)),
        ],
    )
    block["draw"] = rng.integers(2**32, size=num_rows)
    block["target"] = rng.integers(
        2 if rules.class_weights else 2 ** (60 - num_rows.bit_length()), size=num_rows
    )
    offsets = np.cumsum([len(bins.cuts), *bins.categories])
    numeric_codes = [
        rng.integers(len(bin_edges) + 1, size=num_rows) for bin_edges in bins.cuts
    ]
    category_codes = [
        rng.choice([*range(*span), offsets[-1]], num_rows)
        for span in zip(offsets, offsets[1:])
    ]
    block["codes"] = np.stack(numeric_codes + category_codes, axis=1)
    return block


def levels(block, rules, depth):
    """Grow one tree, yielding its state before each level is split along with that level's histogram."""
    root = Tree(*np.array([[0], [LEAF_CUT], [0]], np.int32), np.zeros(1), 0)
    state = TreeState(0, root, np.zeros(1, np.int32), {})
    for _ in range(depth):
        histograms = list(growing._tally(block, [state], rules))
        yield state, histograms[0][1]
        ((_, splits),) = growing._aggregate_and_find_splits(histograms, [state], rules)
        state = growing._apply_splits(state, splits, depth)


def get_bootstrap_counts(block, rules):
    mask, multiplier = np.random.default_rng([rules.seed, 0]).integers(
        2**32, size=2, dtype=np.uint32
    )
    return growing._TIMES_DRAWN[
        ((block["draw"] ^ mask) * (multiplier | 1)) >> 16
    ].astype(np.int64)


def reference_histogram(block, state, rules):
    tree = state.tree
    num_numeric = len(rules.bins.cuts)
    feature_indices, offsets, size = growing._get_histogram_layout(state, rules)
    histogram = np.zeros((2, size), np.int64)
    for (_, target, codes), count in zip(block, get_bootstrap_counts(block, rules)):
        features = np.zeros(num_numeric + sum(rules.bins.categories) + 1, int)
        node = 0
        features[:num_numeric], features[codes[num_numeric:]] = codes[:num_numeric], 1
        while tree.left[node] != node:
            node = tree.left[node] + (features[tree.input[node]] > tree.cut[node])
        for leaf in np.flatnonzero(state.open == node):
            histogram[:, offsets[:, leaf] + features[feature_indices[:, leaf]]] += [
                [count],
                [count * target],
            ]
    return histogram


@pytest.mark.parametrize("questions", [0, 10, 1024])
@pytest.mark.parametrize("kind", RULES)
def test_deep_tree_histograms_match_reference(kind, questions, monkeypatch):
    monkeypatch.setattr(trees, "MAX_QUESTIONS", questions)
    monkeypatch.setattr(growing, "_ROWS_IN_CACHE", 700)
    rules = RULES[kind]
    block = make_block(rules, 1501)
    for state, (nonempty_mask, *aggregates) in levels(block, rules, 11):
        expected = reference_histogram(block, state, rules)
        assert np.array_equal(nonempty_mask, np.packbits(expected[0] > 0))
        assert [values.tolist() for values in aggregates] == expected[
            :, expected[0] > 0
        ].tolist()


def test_full_block_of_large_targets_sums_without_precision_loss():
    rules = RULES["regression"]
    block = make_block(rules, growing.ROWS_PER_BLOCK)
    ((_, (_, counts, sums)),) = levels(block, rules, 1)
    bootstrap_counts = get_bootstrap_counts(block, rules)
    assert (int(counts[0]), int(sums[0])) == (
        int(bootstrap_counts.sum()),
        int(bootstrap_counts @ block["target"]),
    )


@pytest.mark.parametrize("kind", ["classes", "regression"])
def test_single_histogram_update_covers_multiple_features(kind, monkeypatch):
    rules, depth = RULES[kind], 6
    block = make_block(rules, 50_000)
    states = [state for state, _ in levels(block, rules, depth)]
    add_spy = Mock(wraps=np.add)
    bincount_spy = Mock(wraps=np.bincount)
    monkeypatch.setattr(np, "add", add_spy)
    monkeypatch.setattr(np, "bincount", bincount_spy)
    for state in states:
        list(growing._tally(block, [state], rules))
    num_updates = sum(
        len(call.args[1])
        for call in add_spy.at.call_args_list + bincount_spy.call_args_list
    )
    updates_per_row = (
        num_updates / depth / np.count_nonzero(get_bootstrap_counts(block, rules))
    )
    assert 1 <= updates_per_row < 0.6 * rules.inputs_per_node


def test_one_hot_encoding_is_not_materialized_for_every_row():
    rules = SplitRules(Bins(CUTS, [100, 100], True), 15, 2, 42, (0.8, 1.3))
    block = make_block(rules, 300_000)
    tracemalloc.start()
    try:
        list(levels(block, rules, 2))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes / len(block) < sum(rules.bins.categories) / 2


@pytest.mark.parametrize(
    ("partitions", "tasks"), [(1, 12), (2, 6), (5, 12), (6, 2), (7, 6), (37, 1)]
)
def test_tasks_per_block_is_minimum_needed_to_utilize_cores(partitions, tasks):
    blocks_rdd = Mock(
        context=Mock(defaultParallelism=12), getNumPartitions=lambda: partitions
    )
    assert growing._tasks_per_block(blocks_rdd, 12) == tasks
