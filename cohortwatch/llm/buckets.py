"""Anchor (minimum item) selection for hash buckets, optimised for mostly singleton buckets.

One row per item and hash table would be larger than the items themselves. Instead, tasks pack each batch's
entries by *shard*, a subset of buckets small enough for one task, at about five bytes per entry. Only the two
smallest items of a bucket in each batch are anchor candidates. The rest (*followers*) later inherit the smallest
item's anchor, so even a skewed bucket with a third of all items adds only two entries per batch to its shard.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    build_batch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    find_run_offsets,
    splitmix64,
    flatten_lists,
)
from cohortwatch.llm.frames import (
    Batches,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from cohortwatch.runtime import stage

# Target entries per shard, keyed by 32-bit hash codes. Collisions add false positives but never false negatives.
SHARD_ENTRIES = 1 << 20

BucketHasher = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]

# Followers are shuffled together with the packed entries so that items are hashed only once.
_FOLLOWER_FIELDS = {
    "item": pa.int64(),
    "bucket": pa.int64(),
    "followers": pa.list_(pa.int64()),
}
_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "codes": pa.list_(pa.int32()), "steps": pa.list_(pa.int64())}
    | _FOLLOWER_FIELDS
)
_ANCHOR_SCHEMA = pa.schema({"anchor": pa.int64()} | _FOLLOWER_FIELDS)


def assign_bucket_anchors(
    rows: DataFrame, hashing: BucketHasher, num_entries: int
) -> DataFrame:
    """Return ``item, anchor`` for each entry in a non-singleton bucket. The anchor is the bucket's minimum item.

    ``hashing`` maps a batch of ``rows`` to chunks of items, each paired with a matrix of 64-bit bucket keys
    with one row per item. ``num_entries`` is the estimated total number of keys.
    """
    min_shards = num_entries // SHARD_ENTRIES + 1
    shards = max(min_shards, 4 * get_shuffle_partitions(rows.sparkSession))
    sharded_df = map_batches(
        rows, partial(_hash_to_shards, hashing, min_shards << 32, shards), _SHARD_SCHEMA
    )
    anchors_df = stage(
        map_groups(
            sharded_df,
            ["shard"],
            partial(_assign_shard_anchors, shards),
            _ANCHOR_SCHEMA,
        )
    )
    assigned_df = anchors_df.dropna(subset="anchor").drop("followers")
    followers_df = (
        anchors_df.dropna(subset="followers")
        .drop("anchor")
        .join(assigned_df.distinct(), ["item", "bucket"])
    )
    return assigned_df.select("item", "anchor").union(
        followers_df.select(F.explode("followers"), "anchor")
    )


def _hash_to_shards(
    hashing: BucketHasher, all_buckets: int, shards: int, batches: Batches
) -> Batches:
    for batch in batches:
        for items, keys in hashing(batch):
            order = items.argsort()
            buckets = (splitmix64(keys[order].ravel()) % np.uint64(all_buckets)).view(
                np.int64
            )
            items = np.repeat(items[order], keys.shape[1])
            leader_idx, follower_idx = _find_followers(buckets)
            offsets = find_run_offsets(leader_idx)
            unique_leader_idx = leader_idx[offsets[:-1]]
            yield build_batch(
                _SHARD_SCHEMA,
                shard=splitmix64(items[unique_leader_idx] + buckets[unique_leader_idx])
                % np.uint64(shards),
                item=items[unique_leader_idx],
                bucket=buckets[unique_leader_idx],
                followers=pa.ListArray.from_arrays(offsets, items[follower_idx]),
            )
            yield _pack_shards(
                np.delete(items, follower_idx), np.delete(buckets, follower_idx), shards
            )


def _find_followers(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (leader, follower) indices, pairing each bucket's first entry with every entry after its second."""
    order = buckets.argsort()
    sizes = np.diff(find_run_offsets(buckets[order]))
    large_bucket_idx = order[np.repeat(sizes > 2, sizes)]
    large_bucket_idx = large_bucket_idx[
        np.lexsort([large_bucket_idx, buckets[large_bucket_idx]])
    ]
    offsets = lengths_to_offsets(sizes[sizes > 2])
    bucket_starts = offsets[offsets_to_segment_ids(offsets)]
    is_follower = np.arange(len(large_bucket_idx)) >= bucket_starts + 2
    return large_bucket_idx[bucket_starts[is_follower]], large_bucket_idx[is_follower]


def _pack_shards(items: np.ndarray, buckets: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack entries into one row per shard, delta-encoding the sorted items so they compress well."""
    codes, shard_ids = np.divmod(buckets, shards)
    order = shard_ids.astype(np.min_scalar_type(shards)).argsort(kind="stable")
    items = items[order]
    offsets = find_run_offsets(shard_ids[order])
    deltas = np.diff(items, prepend=0)
    deltas[offsets[:-1]] = items[offsets[:-1]]
    return build_batch(
        _SHARD_SCHEMA,
        shard=shard_ids[order[offsets[:-1]]],
        codes=pa.ListArray.from_arrays(offsets, codes[order].astype(np.int32)),
        steps=pa.ListArray.from_arrays(offsets, deltas),
    )


def _assign_shard_anchors(shards: int, rows: pa.Table) -> Batches:
    follower_rows = rows.filter(rows["followers"].is_valid())
    yield build_batch(
        _ANCHOR_SCHEMA, **{name: follower_rows[name] for name in _FOLLOWER_FIELDS}
    )
    packed_rows = rows.filter(rows["codes"].is_valid())
    if not len(packed_rows):
        return
    (codes, offsets), (deltas, _) = flatten_lists(packed_rows["codes"]), flatten_lists(
        packed_rows["steps"]
    )
    prefix_sums = lengths_to_offsets(deltas)
    items = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))

    order = codes.argsort()
    sizes = np.diff(find_run_offsets(codes[order]))
    collision_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    yield build_batch(
        _ANCHOR_SCHEMA,
        item=items[collision_idx],
        bucket=codes[collision_idx].view(np.uint32).astype(np.int64) * shards
        + rows["shard"][0].as_py(),
        anchor=np.repeat(
            reduce_segments(
                np.minimum, items[collision_idx], lengths_to_offsets(sizes)
            ),
            sizes,
        ),
    )
