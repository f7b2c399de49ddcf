"""Test that shuffled postings reach their buckets intact and rows stay densely packed at any bucket count."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cohortwatch.llm.postings import (
    POSTING_DTYPE,
    ShuffleStage,
    plan_shuffle_stages,
    receive,
    relay,
    partition_postings,
)

SCHEMA = pa.schema({"bucket": pa.int64(), "postings": pa.binary()})
SENDERS, EACH = 64, 500


def group_by_bucket(batches):
    groups = defaultdict(list)
    for row in pa.Table.from_batches(batches).to_pylist():
        groups[row["bucket"]].append(row)
    return [pa.Table.from_pylist(rows, SCHEMA) for _, rows in sorted(groups.items())]


@pytest.mark.parametrize("fan_out", [SENDERS, 8, 5])
def test_shuffle_delivers_all_postings_in_order_without_intermediate_bucket_skew(
    fan_out,
):
    rng = np.random.default_rng(1)
    stages = plan_shuffle_stages(SENDERS, fan_out)
    expected, batches = [], []
    for sender in range(SENDERS):
        shingles = np.sort(rng.integers(2**64, size=EACH, dtype=np.uint64))
        shingles[0], shingles[-1] = 0, 2**64 - 1
        postings = np.array([(0, sender << 32, 3)] * EACH, POSTING_DTYPE)
        expected += [(shingle, sender << 32, 3) for shingle in shingles.tolist()]
        batches.append(
            partition_postings(shingles, postings, stages[0], sender, SCHEMA)
        )
    for current_stage, next_stage in pairwise(stages):
        assert (
            max(len(receive(rows)[0]) for rows in group_by_bucket(batches)) < 1.3 * EACH
        )
        batches = [
            batch
            for rows in group_by_bucket(batches)
            for batch in relay(current_stage, next_stage, rows)
        ]
        assert max(map(len, batches)) <= fan_out
    shingles, postings = map(
        np.concatenate, zip(*map(receive, group_by_bucket(batches)))
    )
    assert (shingles[1:] >= shingles[:-1]).all()
    assert sorted(
        zip(
            shingles.tolist(), postings["circle"].tolist(), postings["holders"].tolist()
        )
    ) == sorted(expected)


def test_plans_one_shuffle_stage_for_few_buckets_and_two_for_millions():
    assert plan_shuffle_stages(1, 2) == [ShuffleStage(1, 1)] and plan_shuffle_stages(
        16_384, 16_384
    ) == [ShuffleStage(16_384, 1)]
    assert plan_shuffle_stages(12_500_000, 16_384) == [
        ShuffleStage(3536, 3536),
        ShuffleStage(12_500_000, 1),
    ]


def test_relay_passes_through_rows_with_null_postings():
    rows = pa.Table.from_pylist([{"bucket": 7, "postings": None}], SCHEMA)
    assert pa.Table.from_batches(relay(*plan_shuffle_stages(16, 4), rows)).equals(rows)
